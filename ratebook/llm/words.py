"""Words, shingles and size checks that several corpus operators share.

A word is a run of characters other than space and the ASCII controls 9 to 13.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE_RUN = "[ \\x09-\\x0D]+"
WORD = "[^ \\x09-\\x0D]+"

#: Rows of at most a few short columns that are safe to broadcast.
BROADCAST_ROWS = 200_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def word_count(text: Column) -> Column:
    """The number of words of a text; 0 for NULL."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def shingles(word_array: Column, length: int) -> Column:
    """64-bit hashes of every run of ``length`` words, in order, repeats kept."""

    def runs(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - length)
        return F.when(
            F.size(h) >= length,
            F.transform(starts, lambda i: F.xxhash64(*[h[i + k] for k in range(length)])),
        ).otherwise(F.array().cast("array<bigint>"))

    return let(F.transform(word_array, lambda w: F.xxhash64(w)), runs)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcasting if it has at most ``rows`` rows; otherwise
    leave the join to Spark. Pass a materialised table: it is counted first."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
