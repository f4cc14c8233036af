"""Word lists for the toxicity features: a small static list and graded lists learnt from labels.

Learnt entries are stems (word prefixes), so a few labelled texts are enough to cover a word's
inflections in any language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rxfield.llm.batches import Batches, slice_batches, split_words, is_run_start
from rxfield.llm.columns import NUM_FOLDS, word_count

# Common English insults and profanity.
INSULTS = """asshole bastard bitch bullshit crap cretin damn dumb dumbass fool fuck fucking idiot
    idiots imbecile jerk loser losers moron morons scum scumbag shit stupid""".split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    """you your yours youre yourself u ur du dich dir dein deine tu toi ton vous votre
    tú usted ustedes vosotros""".split()
)
# Leetspeak characters and the letters they stand for.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

# Per grade: (minimum log-likelihood ratio, minimum toxic-to-clean frequency ratio).
GRADE_THRESHOLDS = ((14, 100), (14, 20), (8, 30))

_STEM_LENGTHS = range(4, 10)
# Cap on the occurrences of a stem counted per text, so repeated lines do not inflate its score.
_MAX_USES_PER_TEXT = 4


@dataclass(frozen=True)
class Lexicon:
    """Learnt stems, with a boolean matrix of which stems qualify for each grade."""

    stems: pa.Array
    grades: np.ndarray

    def grade(self, words: pa.Array) -> np.ndarray:
        """Return one mask per grade, marking the normalised words with a stem of that grade."""
        grade_masks = np.zeros((len(GRADE_THRESHOLDS), len(words)), bool)
        prefixes = pc.utf8_slice_codeunits(self.stems, 0, _STEM_LENGTHS[0]).unique()
        is_candidate = pc.is_in(_extract_stems(words, _STEM_LENGTHS[0]), prefixes)
        candidates = pc.indices_nonzero(is_candidate).to_numpy()
        for length in _STEM_LENGTHS:
            stem_indices = pc.index_in(
                _extract_stems(words.take(candidates), length), self.stems
            )
            matched = candidates[pc.indices_nonzero(stem_indices.is_valid()).to_numpy()]
            grade_masks[:, matched] |= self.grades[
                :, stem_indices.drop_null().to_numpy()
            ]
        return grade_masks


@dataclass(frozen=True)
class StemCounts:
    """Stem statistics by fold and label.

    ``texts`` and ``uses`` hold each stem's document and term frequencies, and ``words`` holds the
    total word counts.
    """

    stems: pa.Array
    texts: np.ndarray
    uses: np.ndarray
    words: np.ndarray

    def lexicon(self, without_fold: int | None = None) -> Lexicon:
        """Build a lexicon of stems associated with toxic texts, optionally holding out one fold."""
        fold_mask = np.arange(NUM_FOLDS) != without_fold
        observed = self.uses[:, fold_mask].sum(axis=1)
        word_totals = self.words[fold_mask].sum(axis=0) + 1
        expected = observed.sum(axis=1, keepdims=True) * word_totals / word_totals.sum()
        llr = (
            observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
        ).sum(axis=1)
        freq_ratio = (observed[:, 1] / word_totals[1]) / (
            (observed[:, 0] + 0.25) / word_totals[0]
        )
        has_min_support = self.texts[:, fold_mask, 1].sum(axis=1) >= 2
        grades = np.array(
            [
                has_min_support & (llr >= min_llr) & (freq_ratio >= min_ratio)
                for min_llr, min_ratio in GRADE_THRESHOLDS
            ]
        )
        has_grade = grades.any(axis=0)
        return Lexicon(self.stems.filter(has_grade), grades[:, has_grade])


def normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase words, map leetspeak characters to letters and remove other non-letters."""
    lowercased = pc.utf8_lower(words)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(lowercased))
    cleaned = lowercased.filter(has_non_alpha)
    for symbol, letter in LEET_SUBSTITUTIONS.items():
        cleaned = pc.replace_substring(cleaned, symbol, letter)
    cleaned = pc.replace_substring_regex(cleaned, r"[^\pL\pM]+", "")
    return pc.replace_with_mask(lowercased, has_non_alpha, cleaned)


def count_stems(examples_df: DataFrame) -> StemCounts:
    """Count stems in a DataFrame with ``text``, ``toxic`` and ``fold`` columns.

    Stems are graded on the executors. A stem is kept if it qualifies for a grade either on the
    full data or with any one fold held out.
    """
    cells_df = examples_df.select("text", expr("int(2 * fold + toxic) AS cell"))
    word_totals = np.zeros(2 * NUM_FOLDS)
    for cell, n_words in (
        cells_df.groupBy("cell").agg(F.sum(word_count(col("text")))).collect()
    ):
        word_totals[cell] = n_words

    def sum_by_cell(column: str) -> str:
        sums = ", ".join(
            f"sum(if(cell = {cell}, {column}, 0))" for cell in range(2 * NUM_FOLDS)
        )
        return f"array({sums}) AS {column}"

    def filter_graded_stems(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _to_stem_counts(pa.table(batch), word_totals)
            graded_stems = [
                counts.lexicon(without_fold=fold).stems
                for fold in (None, *range(NUM_FOLDS))
            ]
            yield batch.filter(pc.is_in(batch["stem"], pa.concat_arrays(graded_stems)))

    counts_df = (
        cells_df.sortWithinPartitions("cell")
        .mapInArrow(
            _count_stems_in_batches, "stem string, cell long, texts long, uses long"
        )
        .groupBy("stem")
        .agg(
            *map(
                expr,
                (sum_by_cell("texts"), sum_by_cell("uses"), "sum(cell % 2 * texts) n"),
            )
        )
        .filter("n >= 2")
    )
    graded_table = counts_df.mapInArrow(filter_graded_stems, counts_df.schema).toArrow()
    return _to_stem_counts(graded_table.sort_by("stem"), word_totals)


def _to_stem_counts(table: pa.Table, word_totals: np.ndarray) -> StemCounts:
    doc_freqs = pc.list_flatten(table["texts"]).to_numpy().reshape(-1, NUM_FOLDS, 2)
    term_freqs = pc.list_flatten(table["uses"]).to_numpy().reshape(-1, NUM_FOLDS, 2)
    return StemCounts(
        table["stem"].combine_chunks(),
        doc_freqs,
        term_freqs,
        word_totals.reshape(NUM_FOLDS, 2),
    )


def _extract_stems(words: pa.Array, length: int) -> pa.Array:
    """Return each word's prefix. Shorter words are space-padded so they only match exactly."""
    return pc.utf8_rpad(pc.utf8_slice_codeunits(words, 0, length), length)


def _count_stems_in_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        text_cells = batch["cell"].to_numpy()
        normalised = normalise_words(trim_punctuation(words.vocabulary))
        word_lengths = pc.utf8_length(normalised).to_numpy()[words.codes]
        for length in _STEM_LENGTHS:
            stems = _extract_stems(normalised, length).dictionary_encode()
            has_min_length = word_lengths >= length - 1
            codes = stems.indices.to_numpy().astype(np.int64)[
                words.codes[has_min_length]
            ]
            pair_keys, term_freqs = _value_counts(
                codes * len(batch) + words.owners[has_min_length]
            )
            stem_cell_keys = (
                pair_keys // len(batch) * 2 * NUM_FOLDS
                + text_cells[pair_keys % len(batch)]
            )
            unique_keys, doc_freqs = _value_counts(stem_cell_keys)
            _, term_freqs = _value_counts(
                np.repeat(stem_cell_keys, np.minimum(term_freqs, _MAX_USES_PER_TEXT))
            )
            code, cell = np.divmod(unique_keys, 2 * NUM_FOLDS)
            yield pa.record_batch(
                {
                    "stem": stems.dictionary.take(code),
                    "cell": cell,
                    "texts": doc_freqs,
                    "uses": term_freqs,
                }
            )


def trim_punctuation(words: pa.Array) -> pa.Array:
    """Strip common leading and trailing punctuation from each word."""
    return pc.ascii_trim(words, ".,;:!?\"'()[]")


def _value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(is_run_start(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))
