"""Dense document-level features that describe tone, computed from the text alone."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rxfield.llm.batches import (
    TokenizedTexts,
    split_words,
    is_run_start,
    to_numpy,
    utf8_bytes,
)
from rxfield.llm.toxicity.lexicon import (
    GRADE_THRESHOLDS,
    INSULTS,
    SECOND_PERSON,
    Lexicon,
    normalise_words,
    trim_punctuation,
)

_WORD_LIST_NAMES = (
    "insult",
    *(f"grade_{grade}" for grade in range(len(GRADE_THRESHOLDS))),
)
FEATURE_NAMES = (
    *(
        f"{name}_{measure}"
        for name in _WORD_LIST_NAMES
        for measure in ("density", "variety")
    ),
    "second_person_rate",
    "second_person_proximity",
    "capital_share",
    "shouted_word_rate",
    "punctuation_share",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_hit_rate",
    "log_words",
)

# Matches digits or symbols between letters, or single letters separated by punctuation.
_OBFUSCATED = r"\pL[0-9@$*#!]+\pL|^(?:\pL[._-]){3,}"


def text_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Build a feature matrix with one row per text and one column per ``FEATURE_NAMES`` entry.

    For each word list, density is the fraction of words that match, and variety is the number of
    distinct matches divided by the square root of the word count. Empty texts get all zeros.
    """
    words = split_words(texts)
    trimmed = trim_punctuation(words.vocabulary)
    normalised = normalise_words(trimmed)
    n_words = words.sum_per_text()
    length = np.maximum(n_words, 1)

    def match_rate(vocab_mask: np.ndarray) -> np.ndarray:
        return (
            np.bincount(words.owners[vocab_mask[words.codes]], minlength=len(texts))
            / length
        )

    word_list_masks = [_is_in_list(normalised, INSULTS), *lexicon.grade(normalised)]
    is_hit = np.any(word_list_masks, axis=0)
    is_second_person = _is_in_list(normalised, SECOND_PERSON)
    is_all_caps = to_numpy(pc.utf8_is_upper(trimmed)) & (
        pc.utf8_length(trimmed).to_numpy() > 2
    )
    is_obfuscated = to_numpy(pc.match_substring_regex(trimmed, _OBFUSCATED))
    n_uppercase, n_punctuation, n_exclamations, n_bytes = _count_char_classes(
        texts, string.ascii_uppercase, string.punctuation, "!"
    )
    return np.column_stack(
        [
            *(
                measure
                for mask in word_list_masks
                for measure in (
                    match_rate(mask),
                    _count_distinct_matches(words, mask) / np.sqrt(length),
                )
            ),
            match_rate(is_second_person),
            _second_person_proximity(words, is_hit, is_second_person),
            n_uppercase / np.maximum(n_bytes, 1),
            match_rate(is_all_caps),
            n_punctuation / np.maximum(n_bytes, 1),
            n_exclamations / length,
            match_rate(is_obfuscated),
            match_rate(is_obfuscated & is_hit),
            np.log1p(n_words),
        ]
    )


def _is_in_list(words: pa.Array, word_list: list[str]) -> np.ndarray:
    return to_numpy(pc.is_in(words, pa.array(word_list, words.type)))


def _count_distinct_matches(
    words: TokenizedTexts, vocab_mask: np.ndarray
) -> np.ndarray:
    """Count the distinct words selected by ``vocab_mask`` in each text."""
    positions = np.flatnonzero(vocab_mask[words.codes])
    pair_keys = np.sort(
        words.codes[positions].astype(np.int64) * words.n_texts
        + words.owners[positions]
    )
    return np.bincount(
        pair_keys[is_run_start(pair_keys)] % words.n_texts, minlength=words.n_texts
    )


def _second_person_proximity(
    words: TokenizedTexts, is_hit: np.ndarray, is_second_person: np.ndarray
) -> np.ndarray:
    """Return each text's inverse minimum distance from a listed word to a second-person pronoun."""
    positions = np.flatnonzero((is_hit | is_second_person)[words.codes])
    text_indices = words.owners[positions]
    is_pronoun = is_second_person[words.codes[positions]]
    is_pair = (text_indices[1:] == text_indices[:-1]) & (
        is_pronoun[1:] != is_pronoun[:-1]
    )
    proximity = np.zeros(words.n_texts)
    np.maximum.at(proximity, text_indices[1:][is_pair], 1 / np.diff(positions)[is_pair])
    return proximity


def _count_char_classes(texts: pa.Array, *char_classes: str) -> list[np.ndarray]:
    """Return per-text counts for each ASCII character class, followed by the total byte counts."""
    data, offsets = utf8_bytes(texts)
    counts = []
    for char_class in char_classes:
        lookup_table = bytes(chr(byte) in char_class for byte in range(256))
        positions = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(lookup_table), bool)
        )
        counts.append(np.diff(np.searchsorted(positions, offsets)))
    return [*counts, np.diff(offsets)]
