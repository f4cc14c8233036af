"""Arrow and NumPy helpers for code that runs inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Batches = Iterable[pa.RecordBatch]

# Intermediate arrays are about 20x the input size, so limit how much text a task processes at once.
SLICE_BYTES = 2**21
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words, in order: ``vocabulary[codes[i]]`` occurs in text ``owners[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    def sum_per_text(self, vocab_weights: np.ndarray | None = None) -> np.ndarray:
        """Sum ``vocab_weights`` over each text's words, or count words if no weights are given."""
        weights = None if vocab_weights is None else vocab_weights[self.codes]
        return np.bincount(self.owners, weights, self.n_texts)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_word)
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_indices.to_numpy(),
        len(texts),
    )


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few slices, unless the session already sets a limit.

    The JVM and Python both buffer several batches off-heap, and the default batch size is 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(4 * SLICE_BYTES))


def slice_batches(
    batches: Batches, column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries; a slice exceeds ``max_bytes`` by at most its last value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = lengths_to_offsets(sizes)[:-1] // max_bytes
        for start, stop in pairwise(
            [*np.flatnonzero(is_run_start(slice_ids)), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def to_int64_batches(
    rows: Iterator[tuple[int, ...]], *names: str
) -> Iterator[pa.RecordBatch]:
    """Convert rows of integers to int64 record batches with the given column names."""
    while chunk := list(islice(rows, 10_000)):
        yield pa.record_batch(dict(zip(names, np.array(chunk, np.int64).T)))


def to_numpy(column: pa.Array) -> np.ndarray:
    """Convert an Arrow array of any type to NumPy; much faster than ``to_pylist`` for strings."""
    return column.to_numpy(zero_copy_only=False)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets of their boundaries."""
    binary = texts.cast(pa.large_binary())
    _, offset_buf, data = binary.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
