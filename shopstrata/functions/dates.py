"""Parse order dates in the four formats used by the shop's source systems."""

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstrata.functions.text import anchor_pattern


class DateFormat(NamedTuple):
    """A date format's regex and an optional replacement that reorders it to year-month-day."""

    name: str
    shape: str
    reorder: str | None = None

    def parse(self, text: Column) -> Column:
        """Parse the entire string as a date in this format, returning null on failure.

        Reordering and casting is faster than `to_date`, and doesn't depend on the session's
        time zone or parser policy.
        """
        pattern = anchor_pattern(self.shape)
        ymd_text = (
            F.regexp_replace(text, pattern, self.reorder) if self.reorder else text
        )
        return F.when(text.rlike(pattern), ymd_text.try_cast("date"))


# Exclude 0000, which is not a valid calendar year.
YEAR = r"(?!0000)(\d{4})"

# Supported formats, in the order they are tried. Two-digit years map to 2000-2099.
ISO_FORMAT = DateFormat("yyyy-MM-dd", rf"{YEAR}-(\d\d)-(\d\d)")
DATE_FORMATS = (
    ISO_FORMAT,
    DateFormat("MM/dd/yyyy", rf"(\d\d)/(\d\d)/{YEAR}", "$3-$1-$2"),
    DateFormat("dd-MM-yyyy", rf"(\d\d)-(\d\d)-{YEAR}", "$3-$2-$1"),
    DateFormat("M/d/yy", r"(\d\d?)/(\d\d?)/(\d\d)", "20$3-$1-$2"),
)


def parse_date(column: Column | str) -> Column:
    """Parse the trimmed string as a date in any supported format, returning null if invalid."""
    text = F.trim(column)
    return F.coalesce(*(date_format.parse(text) for date_format in DATE_FORMATS))


def detect_date_format(column: Column | str) -> Column:
    """Return the name of the format `parse_date` uses for the string, or null if none applies."""
    text = F.trim(column)
    return F.coalesce(
        *(F.when(fmt.parse(text).isNotNull(), fmt.name) for fmt in DATE_FORMATS)
    )


def truncate_to_month(column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(column, "month")


def date_or_today(value: date | None) -> Column:
    """Return the given date as a literal, defaulting to the session's current date."""
    return F.lit(value) if value else F.current_date()


def timestamp_or_now(value: datetime | None) -> Column:
    """Return the given timestamp as a literal, defaulting to the query start time."""
    return F.lit(value) if value else F.current_timestamp()
