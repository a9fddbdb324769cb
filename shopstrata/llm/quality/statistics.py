"""Full-text document statistics used as quality signals."""

import string
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from shopstrata.llm.tasks import make_row_udf, text_bytes

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8

_UPPERCASE = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_PUNCTUATION = string.punctuation.encode()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_IGNORED_BYTES = string.whitespace.encode() + _CONTINUATION_BYTES


class TextCounts(NamedTuple):
    """Counts for one text. Capitals, digits and punctuation are ASCII only."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int
    n_capitals: int
    n_digits: int
    n_punctuation: int
    n_lines: int  # non-blank lines
    n_dup_lines: int  # non-blank lines that duplicate an earlier line
    n_distinct_words: int
    n_top_word: int  # occurrences of the most frequent word
    n_stutters: int  # words identical to the previous word
    n_repeat_words: (
        int  # words in any window of WINDOW_WORDS words that occurs more than once
    )


def counts_column(spark: SparkSession) -> Column:
    """Return the `TextCounts` of `text` as a struct, with all zeros for null or empty text."""
    schema = ", ".join(f"{name} long" for name in TextCounts._fields)
    return make_row_udf(spark, compute_text_counts, schema)(text_bytes())


def compute_document_counts(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `counts` struct for every row."""
    return docs.select("doc_id", counts_column(docs.sparkSession).alias("counts"))


def compute_ratios(counts: Column, padding: int) -> dict[str, Column]:
    """Compute length-normalised ratios from 0 to 1, which are low for normal prose.

    Each is smoothed as if the text had `padding` extra ordinary words, so that one capital in a
    two-word text doesn't produce an extreme ratio.
    """
    smoothed_words = counts["n_words"] + padding
    smoothed_chars = counts["word_chars"] + 5 * padding
    return {
        "symbols": counts["n_symbols"] / smoothed_chars,
        "capitals": counts["n_capitals"] / smoothed_chars,
        "digits": counts["n_digits"] / smoothed_chars,
        "punctuation": counts["n_punctuation"] / smoothed_chars,
        "duplicate_lines": counts["n_dup_lines"] / (counts["n_lines"] + 1),
        "top_word": counts["n_top_word"] / smoothed_words,
        "stutters": counts["n_stutters"] / smoothed_words,
        "repeated_windows": counts["n_repeat_words"] / smoothed_words,
    }


def compute_text_counts(text: bytes) -> TextCounts:
    """Compute the counts for one UTF-8 encoded text."""
    words = text.split()
    word_to_id = dict(zip(words, range(len(words))))
    word_ids = np.fromiter(map(word_to_id.__getitem__, words), np.int64, len(words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)

    def count_bytes(byte_values: bytes) -> int:
        return int(byte_counts[np.frombuffer(byte_values, np.uint8)].sum())

    return TextCounts(
        n_words=len(words),
        word_chars=len(text) - count_bytes(_IGNORED_BYTES),
        n_symbols=count_bytes(SYMBOLS),
        n_capitals=count_bytes(_UPPERCASE),
        n_digits=count_bytes(_DIGITS),
        n_punctuation=count_bytes(_PUNCTUATION),
        n_lines=len(lines),
        n_dup_lines=len(lines) - len(set(lines)),
        n_distinct_words=len(word_to_id),
        n_top_word=int(np.bincount(word_ids, minlength=1).max()),
        n_stutters=int(np.count_nonzero(word_ids[1:] == word_ids[:-1])),
        n_repeat_words=_count_words_in_repeated_windows(word_ids),
    )


def _count_words_in_repeated_windows(ids: np.ndarray) -> int:
    """Count the words covered by repeated windows, using prefix doubling.

    Windows of 2, 4 and 8 words are assigned ids in turn, each from the ids of its two halves.
    """
    n_words, width = len(ids), 1
    if n_words <= WINDOW_WORDS:
        return 0
    while width < WINDOW_WORDS:
        distinct, ids = np.unique(
            ids[:-width] * n_words + ids[width:], return_inverse=True
        )
        if len(distinct) == len(ids):
            return 0
        width *= 2
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    return WINDOW_WORDS + int(np.minimum(np.diff(starts), WINDOW_WORDS).sum())
