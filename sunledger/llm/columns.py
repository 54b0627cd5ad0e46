"""Native Spark column expressions for text and word arrays. No Python UDFs are used."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.values import let

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty`, replacing invalid UTF-8 that Spark allows but Python rejects."""
    return F.make_valid_utf8(text_or_empty())


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), valid_utf8_text().alias("text")
    )


def row_key(*extra_cols: Column) -> Column:
    """Build a short, non-null string key that distinguishes different rows with the same ID."""
    return F.concat_ws(":", F.col("doc_id"), F.xxhash64(text_or_empty(), *extra_cols))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def regex_matches(text: Column, pattern: str) -> Column:
    """Extract all non-overlapping matches of ``pattern``, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_windows(words: Column, width: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine(*window)`` to each sliding window of ``width`` words.

    ``words`` must be bound with ``let``.
    """
    first_words = F.slice(words, 1, F.greatest(F.size(words) - (width - 1), F.lit(0)))
    return F.transform(
        first_words,
        lambda first, i: combine(first, *[words[i + k] for k in range(1, width)]),
    )


def indices_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based indices of the array elements that satisfy ``predicate``."""
    return F.array_remove(
        F.transform(values, lambda x, i: F.when(predicate(x), i).otherwise(-1)), -1
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array using an associative ``combine``.

    The stride doubles on each pass (Hillis-Steele scan). Appending results one at a time would
    copy the array once per element.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(bound_values: Column) -> Column:
        last_pass = F.ceil(F.log2(F.greatest(F.size(bound_values), F.lit(1)))).cast(
            "int"
        )
        return F.aggregate(F.sequence(F.lit(0), last_pass), bound_values, scan_step)

    return let(values.cast("array<int>"), scan)


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")
