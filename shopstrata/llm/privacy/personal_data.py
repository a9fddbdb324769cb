"""Detect PII in a corpus and replace it with placeholder tags. Neither step requires a shuffle."""

from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.privacy.identifiers import (
    PII_KINDS,
    Span,
    find_formatted_spans,
    find_literal_spans,
)
from shopstrata.llm.privacy.transducers import deobfuscate
from shopstrata.llm.tasks import make_row_udf, valid_text

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, literal: boolean>>"


def find_pii(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `spans` (`kind`, `start`, `end`, `literal`) for each row.

    Literal spans match the unmodified text; the rest are found after deobfuscation or by a common
    format. Offsets are in code points of the original text. Spans are sorted by kind in PII_KINDS
    order, then by start and end, and may overlap. Texts are never truncated, and null text has no
    spans. Null ids and duplicate rows are preserved, empty input returns no rows, and other columns
    are ignored.
    """
    spans = make_row_udf(docs.sparkSession, _find_span_tuples, _SPANS_SCHEMA)(
        valid_text()
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace each span from `find_pii` with a tag such as [EMAIL].

    Overlapping spans are merged under the first span's tag. All rows and columns are preserved.
    `n_chars`, if present, is updated for redacted texts. Other texts, including nulls, are unchanged.
    """
    redacted = make_row_udf(docs.sparkSession, redact, "string")(valid_text())
    wrapped_df = docs.select(F.struct("*").alias("row"), redacted.alias("redacted"))
    row = F.col("row").withField("text", F.coalesce("redacted", "row.text"))
    if "n_chars" in docs.columns:
        length = F.char_length("redacted").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return wrapped_df.select(row.alias("row")).select("row.*")


def find_spans(text: str) -> dict[Span, bool]:
    """Return all PII spans in sorted order, each mapped to whether it is a literal match."""
    literal_spans = find_literal_spans(text)
    deobfuscated = deobfuscate(text)
    candidates = (
        find_literal_spans(deobfuscated.text) if deobfuscated.layers else literal_spans
    )
    candidates = candidates + _drop_contained_spans(
        find_formatted_spans(deobfuscated.text), candidates
    )
    source_spans = [
        Span(kind, *deobfuscated.source_span(start, end))
        for kind, start, end in candidates
    ]
    spans = dict.fromkeys(
        _drop_contained_spans(source_spans, literal_spans), False
    ) | dict.fromkeys(literal_spans, True)
    return {
        span: spans[span]
        for span in sorted(spans, key=lambda s: (PII_KINDS.index(s.kind), s))
    }


def redact(text: str) -> str | None:
    """Return the text with PII spans replaced by tags, or None if no PII is found."""
    parts, cursor = [], 0
    for kind, start, end in sorted(
        find_spans(text), key=lambda span: (span.start, -span.end)
    ):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None


def _find_span_tuples(text: str) -> list[tuple]:
    return [(*span, is_literal) for span, is_literal in find_spans(text).items()]


def _drop_contained_spans(spans: list[Span], known_spans: list[Span]) -> list[Span]:
    """Drop spans contained in a known span of the same kind.

    Assumes that known spans of the same kind do not overlap.
    """
    known_spans = sorted(known_spans)

    def is_contained(span: Span) -> bool:
        index = bisect_right(known_spans, span[:2], key=lambda other: other[:2])
        return (
            index > 0
            and known_spans[index - 1].kind == span.kind
            and known_spans[index - 1].end >= span.end
        )

    return [span for span in spans if not is_contained(span)]
