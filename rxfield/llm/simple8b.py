"""Simple-8b integer encoding, based on Anh and Moffat, "Index compression using 64-bit words".

The top four bits of a word are a selector, which gives the count and bit width of the values in
the 60-bit payload. Selector 0 is an escape: it stores only the top four bits of the value in the
next word, so that any 64-bit integer can be encoded, including negative ones.

Each block of ``BLOCK_SIZE`` values starts on a word boundary, and the block offsets are stored.
Packing can therefore be vectorised across blocks, and any range can be decoded without reading
the preceding blocks.
"""

from typing import NamedTuple

import numpy as np

from rxfield.llm.batches import lengths_to_offsets

BLOCK_SIZE = 480
WORD_TYPE = np.dtype("<u8")

# Values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_ESCAPE, _SINGLE = 0, 15
_PAYLOAD_BITS = 60
_PAYLOAD_MASK = 2**_PAYLOAD_BITS - 1


class PackedBlocks(NamedTuple):
    """Encoded values. Block ``b`` is ``words[block_offsets[b] : block_offsets[b + 1]]``."""

    words: np.ndarray
    block_offsets: np.ndarray


def encode(integers: np.ndarray) -> PackedBlocks:
    """Pack integers greedily, fitting as many consecutive values as possible into each word."""
    values = np.asarray(integers, np.int64).view(np.uint64)
    best_selectors = _densest_selectors(values)
    starts = _word_starts(best_selectors)
    selectors = best_selectors[starts]
    words = selectors.astype(WORD_TYPE) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        value_offsets = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(SELECTOR_COUNTS[selector]):
            payload |= values[value_offsets + slot] << slot * SELECTOR_WIDTHS[selector]
        words[word_indices] |= payload & _PAYLOAD_MASK

    overflow_indices = np.flatnonzero(values[starts] > _PAYLOAD_MASK)
    block_offsets = np.searchsorted(
        starts, np.arange(0, len(values) + BLOCK_SIZE, BLOCK_SIZE)
    )
    return PackedBlocks(
        np.insert(
            words, overflow_indices, values[starts[overflow_indices]] >> _PAYLOAD_BITS
        ),
        block_offsets + np.searchsorted(overflow_indices, block_offsets),
    )


def decode(packed: PackedBlocks, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values in ``[start, stop)``, unpacking only the blocks that contain them."""
    n_blocks = len(packed.block_offsets) - 1
    stop = n_blocks * BLOCK_SIZE if stop is None else stop
    start_block = min(start // BLOCK_SIZE, n_blocks)
    stop_block = min(-(-stop // BLOCK_SIZE), n_blocks)
    values = _unpack(
        packed.words[
            packed.block_offsets[start_block] : packed.block_offsets[stop_block]
        ]
    )
    return values[start - start_block * BLOCK_SIZE : stop - start_block * BLOCK_SIZE]


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position, within its block."""
    max_bits = np.full(-(-len(values) // BLOCK_SIZE) * BLOCK_SIZE, 255, np.uint8)
    max_bits[: len(values)] = np.frexp(values.astype(np.float64))[1]
    max_bits = max_bits.reshape(-1, BLOCK_SIZE)
    best_selectors = np.full(max_bits.shape, _SINGLE, np.uint8)
    for selector in range(_SINGLE - 1, _ESCAPE, -1):
        extra_slots = SELECTOR_COUNTS[selector] - SELECTOR_COUNTS[selector + 1]
        max_bits = np.maximum(max_bits[:, :-extra_slots], max_bits[:, extra_slots:])
        fits = max_bits <= SELECTOR_WIDTHS[selector]
        if not fits.any():
            break
        best_selectors[:, : fits.shape[1]] -= fits
    return best_selectors.ravel()[: len(values)]


def _word_starts(best_selectors: np.ndarray) -> np.ndarray:
    is_start = np.zeros(len(best_selectors), bool)
    positions = np.arange(0, len(best_selectors), BLOCK_SIZE)
    while len(positions):
        is_start[positions] = True
        positions = positions + SELECTOR_COUNTS[best_selectors[positions]]
        positions = positions[
            (positions % BLOCK_SIZE != 0) & (positions < len(best_selectors))
        ]
    return np.flatnonzero(is_start)


def _unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    values = np.zeros(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        value_offsets = starts[word_indices]
        payload = words[word_indices]
        width = SELECTOR_WIDTHS[selector]
        for slot in range(SELECTOR_COUNTS[selector]):
            values[value_offsets + slot] = (payload >> slot * width) & (2**width - 1)
    escape_indices = np.flatnonzero(selectors == _ESCAPE)
    values[starts[escape_indices]] |= words[escape_indices] << _PAYLOAD_BITS
    return values.view(np.int64)
