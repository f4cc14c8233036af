"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    floor,
    get,
    greatest,
    lit,
    log2,
    regexp_count,
    sequence,
    size,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NUM_FOLDS = 5


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null with an empty string and alias the result as ``text``."""
    return coalesce(column, lit("")).alias("text")


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def in_fold(fold: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, one of five stable folds. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding re-evaluation per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Doubling the stride on each pass is O(n log n); appending to an accumulator would be O(n^2).
    """

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def inclusive_scan(values: Column) -> Column:
        max_exponent = floor(log2(greatest(size(values), lit(1))))
        return aggregate(sequence(lit(0), max_exponent), values, scan_step)

    return let(numbers.cast("array<long>"), inclusive_scan)
