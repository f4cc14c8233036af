"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rxfield.llm.batches import lengths_to_offsets, concat_ranges, to_numpy, utf8_bytes

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 500_000
_WORDS_PER_CALL = 512
_PROBE_TEXT = (
    "It's a  test, of the\n\n cuts.\nOf 12 345 , e.g.,\nx\n. \tİ é ́x   New York... "
)


def vocabulary_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[], "TextEncoder"]:
    """Return a function that tasks call to get their Python worker's encoder.

    The tokenizer definition is broadcast, so executors do not need a copy of the file. Workers
    retain broadcast values across tasks, so the encoder and its word cache are reused.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_worker_encoder() -> TextEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(
                broadcast.value["definition"], end_id
            )
        return broadcast.value["encoder"]

    return get_worker_encoder


class TextEncoder:
    """Encodes texts using a tokenizer's JSON ``definition``, appending ``end_id`` to each.

    In most tokenizers, tokens never cross word boundaries. For those, each distinct word is encoded
    once and cached, which produces the same ids several times faster. If word-level and full-text
    encoding disagree on a probe text, the encoder falls back to full-text encoding. Special token
    strings in the input are treated as ordinary text.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self._definition = definition
        self._end_id = end_id
        self._cache: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit them."""
        ids, offsets = (
            self._by_word(texts) if self._is_wordwise else self._by_text(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _is_wordwise(self) -> bool:
        probe = pa.array([_PROBE_TEXT])
        return np.array_equal(self._by_word(probe)[0], self._by_text(probe)[0])

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return ids, lengths_to_offsets([len(encoding) for encoding in encodings])

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        id_buffers = self._ids_of(to_numpy(dict_encoded.dictionary).tolist())
        lengths = (
            np.fromiter(map(len, id_buffers), np.int64, len(id_buffers))
            // ID_TYPE.itemsize
        )
        codes = dict_encoded.indices.to_numpy()
        tokens_per_word = lengths[codes]
        ids = np.frombuffer(b"".join(id_buffers), ID_TYPE)[
            concat_ranges(lengths_to_offsets(lengths)[codes], tokens_per_word)
        ]
        return ids, lengths_to_offsets(tokens_per_word)[text_offsets]

    def _ids_of(self, words: list[str]) -> list[bytes]:
        id_buffers = list(map(self._cache.get, words))
        cache_misses = [index for index, ids in enumerate(id_buffers) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            new_words = [words[index] for index in indices]
            new_ids = self._encode_words(new_words)
            for index, ids in zip(indices, new_ids):
                id_buffers[index] = ids
            if len(self._cache) < _WORD_CACHE_SIZE:
                self._cache.update(zip(new_words, new_ids))
        return id_buffers

    def _encode_words(self, words: Sequence[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        id_bytes = np.array(encoding.ids, ID_TYPE).tobytes()
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * ID_TYPE.itemsize
        )
        return [id_bytes[start:stop] for start, stop in pairwise(offsets.tolist())]


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into pre-tokens and return them with each text's pre-token offset.

    Splits occur before a space adjacent to a visible ASCII character, on both sides of a newline
    between two such characters, and between an ASCII letter and a following comma or full stop.
    """
    data, text_offsets = utf8_bytes(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    inner = data[1:-1]
    is_space = (inner == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_newline = (inner == ord("\n")) & is_visible[:-2] & is_visible[2:]
    is_punctuation = ((inner == ord(",")) | (inner == ord("."))) & is_letter[:-2]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = is_space | is_newline | is_punctuation
    is_boundary[2:-1] |= is_newline
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pretokens = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pretokens, np.searchsorted(boundaries, text_offsets)
