"""Parse CSV file contents stored in a string column.

Lines end in LF or CRLF. Double-quoted fields may contain commas and backslash-escaped quotes.
The patterns use possessive quantifiers to match fields of any length without backtracking.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstrata.functions.text import to_lower

LINE_END = r"\r?\n"
# An optional byte-order mark (BOM) and any blank lines before the header.
PREAMBLE = r"\A\x{FEFF}?+(?:[ \t]*+\r?\n)*+"
QUOTED_FIELD = r'"(?:[^"\\]++|\\.)*+"'
FIELD_AND_COMMA = rf"(?s)({QUOTED_FIELD}|[^,]*+),"


def split_lines(content: Column) -> Column:
    """Split file content into lines, removing line endings and keeping blank lines."""
    return F.split(content, LINE_END)


def has_text(line: Column) -> Column:
    """Check whether a line contains anything other than spaces and tabs."""
    return line.rlike(r"[^ \t]")


def find_header_index(content: Column) -> Column:
    """Return the zero-based index of the header, which is the first non-blank line."""
    return F.regexp_count(F.regexp_extract(content, PREAMBLE, 0), F.lit("\n"))


def extract_header_line(content: Column) -> Column:
    """Return the header line without a BOM, or null if the file has no non-blank lines."""
    line = F.regexp_extract(content, PREAMBLE + r"((?:[^\r\n]++|\r(?!\n))*+)", 1)
    return F.when(has_text(line), line)


def parse_header_names(line: Column) -> Column:
    """Parse a header line into trimmed, lowercase column names."""
    return F.transform(split_fields(line), lambda name: to_lower(F.trim(name)))


def split_fields(line: Column) -> Column:
    """Split a line into any number of unquoted fields, keeping empty fields as empty strings.

    `from_csv` pads or truncates each line to fit a schema, so it loses the original field count.
    """
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_AND_COMMA))
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    return F.when(is_quoted, F.regexp_replace(inner, r'\\(["\\])', "$1")).otherwise(
        field
    )
