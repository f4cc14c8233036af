"""Score documents with a subword unigram language model, marginalising over all segmentations.

The subword pieces come from an existing, fixed vocabulary. Their scores are initialised from that
vocabulary and fitted to the training documents by expectation maximisation (EM). Pieces never cross
word boundaries, so a document's lattice factorises by word and each distinct word is scored once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from rxfield.llm.batches import (
    SLICE_BYTES,
    Batches,
    lengths_to_offsets,
    slice_batches,
    split_words,
    to_numpy,
)
from rxfield.llm.columns import doc_id, text_or_empty
from rxfield.llm.lattice import Lattice, Vocabulary, read_vocabulary
from rxfield.sources.scratch import materialise, temporary_steps

# Weight of the vocabulary's prior scores, as an equivalent number of training pieces.
_PRIOR_PSEUDOCOUNT = 1000
_LATTICE_BYTES = 2**17
# Scores are summed in fixed point with this unit, so results do not depend on summation order.
_SCORE_UNIT = 2.0**-32
_MEASURES = ("n_known", "base_score", "score")


@dataclass(frozen=True)
class _TrainingStats:
    """Training set counts. Tokens include all words plus one end token per document."""

    documents: int
    tokens: int
    distinct: int

    def base_score(self, count: np.ndarray | int) -> np.ndarray:
        return np.log10((count + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))


def score_documents(
    docs: DataFrame,
    held_out: Column,
    vocabulary_path: str,
    iterations: int = 2,
    frequent_words: int = 2**18,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score every ``text``.

    Tokens are the ASCII-lowercased words plus one end token. Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (seen in training), ``train_tokens`` and two log10 probabilities:
    ``base_score`` from word counts with add-0.5 smoothing, and ``score`` from the subword lattice.
    If ``iterations`` is 0, the vocabulary's scores are used unchanged.

    Up to ``frequent_words`` of the most frequent words are broadcast to avoid shuffling hot keys,
    and the rest are joined; this setting does not affect results. Null or empty text is scored as
    a single end token. Rows with null or duplicate ids are counted and scored individually. With no
    training rows, ``score`` falls back to the vocabulary prior.
    """
    texts = docs.select(
        doc_id(), held_out.eqNullSafe(True).alias("held_out"), text_or_empty()
    )
    vocabulary, prior = read_vocabulary(vocabulary_path)
    with temporary_steps() as persist_result:
        word_counts = materialise(
            texts.mapInArrow(_count_words, "word string, seen long, trained long")
            .groupBy("word")
            .agg(F.sum("seen").alias("seen"), F.sum("trained").alias("trained"))
        )
        train_counts = word_counts.filter("trained > 0").select("word", "trained")
        n_words, n_distinct = train_counts.agg(F.sum("trained"), F.count("*")).first()
        n_train_docs = texts.filter("NOT held_out").count()
        stats = _TrainingStats(
            n_train_docs, (n_words or 0) + n_train_docs, n_distinct + (n_train_docs > 0)
        )

        scores, n_pieces = prior, n_words or 0
        for _ in range(iterations):
            piece_counts = _expected_piece_counts(train_counts, vocabulary, scores)
            n_pieces = piece_counts.sum()
            scores = np.log(
                (piece_counts + _PRIOR_PSEUDOCOUNT * np.exp(prior))
                / (n_pieces + _PRIOR_PSEUDOCOUNT)
            )
        end_prob = (n_train_docs + 1) / (
            n_train_docs + 1 + n_pieces + _PRIOR_PSEUDOCOUNT
        )
        word_scores = _score_words(
            word_counts, vocabulary, scores + math.log1p(-end_prob), stats
        )
        doc_totals = persist_result(
            _sum_word_measures(texts, materialise(word_scores), frequent_words)
        )

    return doc_totals.select(
        "doc_id",
        "held_out",
        (col("n_words") + 1).alias("n_tokens"),
        (col("n_known") + int(n_train_docs > 0)).alias("n_known"),
        lit(stats.tokens).cast("long").alias("train_tokens"),
        (col("base_score") * _SCORE_UNIT + stats.base_score(n_train_docs)).alias(
            "base_score"
        ),
        (col("score") * _SCORE_UNIT + math.log10(end_prob)).alias("score"),
    )


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, max_bytes=4 * SLICE_BYTES):
        words = split_words(pc.ascii_lower(batch["text"]))
        is_train = ~to_numpy(batch["held_out"])[words.owners]
        total_counts = np.bincount(words.codes)
        train_counts = np.bincount(words.codes[is_train], minlength=len(total_counts))
        yield pa.record_batch(
            {"word": words.vocabulary, "seen": total_counts, "trained": train_counts}
        )


def _expected_piece_counts(
    train_counts: DataFrame, vocabulary: Vocabulary, scores: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts (the E-step). The driver collects at most one row per piece."""

    def count_pieces(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(scores))
        for batch in slice_batches(batches, "word", _LATTICE_BYTES):
            lattice = Lattice(batch["word"], vocabulary)
            counts += lattice.expected_counts(scores, batch["trained"].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = train_counts.mapInArrow(count_pieces, "piece long, uses double")
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    # Round to remove floating-point noise caused by summation order.
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(scores)
    ).round(2)


def _score_words(
    word_counts: DataFrame,
    vocabulary: Vocabulary,
    scores: np.ndarray,
    stats: _TrainingStats,
) -> DataFrame:
    def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "word", _LATTICE_BYTES):
            train_counts = batch["trained"].to_numpy()
            log10_probs = Lattice(batch["word"], vocabulary).log_probabilities(
                scores
            ) / math.log(10)
            yield pa.record_batch(
                {
                    "word": batch["word"],
                    "seen": batch["seen"],
                    "n_known": (train_counts > 0).astype(np.int64),
                    "base_score": _to_fixed_point(stats.base_score(train_counts)),
                    "score": _to_fixed_point(log10_probs),
                }
            )

    schema = "word string, seen long, n_known long, base_score long, score long"
    return word_counts.mapInArrow(score_partition, schema)


def _to_fixed_point(scores: np.ndarray) -> np.ndarray:
    return np.rint(scores / _SCORE_UNIT).astype(np.int64)


def _sum_word_measures(
    texts: DataFrame, word_scores: DataFrame, frequent_words: int
) -> DataFrame:
    """Return each row's word count and the sum of each measure over its words."""
    frequent_broadcast = texts.sparkSession.sparkContext.broadcast(
        _most_frequent_words(word_scores, frequent_words)
    )

    def sum_frequent_measures(batches: Batches) -> Iterator[pa.RecordBatch]:
        lookup = frequent_broadcast.value
        for batch in slice_batches(batches, max_bytes=4 * SLICE_BYTES):
            words = split_words(pc.ascii_lower(batch["text"]))
            lookup_indices = pc.index_in(words.vocabulary, lookup["word"])
            is_rare = to_numpy(lookup_indices.is_null())
            rare_offsets = lengths_to_offsets(
                words.sum_per_text(is_rare).astype(np.int64)
            ).astype(np.int32)
            rare_words = words.vocabulary.take(words.codes[is_rare[words.codes]])
            n_words = words.sum_per_text()
            sums = {}
            for name in _MEASURES:
                word_values = (
                    lookup[name]
                    .take(lookup_indices)
                    .fill_null(0)
                    .to_numpy()[words.codes]
                )
                sums[name] = np.diff(
                    lengths_to_offsets(word_values)[lengths_to_offsets(n_words)]
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_words": n_words,
                    **sums,
                    "rare": pa.ListArray.from_arrays(rare_offsets, rare_words),
                }
            )

    schema = """doc_id long, held_out boolean, n_words long, n_known long, base_score long,
        score long, rare array<string>"""
    partial_sums = texts.mapInArrow(sum_frequent_measures, schema)
    partial_sums = materialise(
        partial_sums.withColumn("row", monotonically_increasing_id())
    )
    rare_sums = (
        partial_sums.select("row", explode("rare").alias("word"))
        .join(word_scores, "word")
        .groupBy("row")
        .agg(struct(*(F.sum(name).alias(name) for name in _MEASURES)).alias("rest"))
    )
    total_exprs = (f"{name} + coalesce(rest.{name}, 0) AS {name}" for name in _MEASURES)
    return partial_sums.join(rare_sums, "row", "left").selectExpr(
        "doc_id", "held_out", "n_words", *total_exprs
    )


def _most_frequent_words(word_scores: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent words (128 bytes or less) with their measures.

    The frequency threshold comes from a histogram, so tasks need not sort or send any other words.
    """
    eligible_words = word_scores.filter(octet_length("word") <= 128)
    bucket = floor(8 * log2("seen")).alias("band")
    histogram = sorted(eligible_words.groupBy(bucket).count().collect(), reverse=True)
    n_buckets = np.searchsorted(
        np.cumsum([row["count"] for row in histogram]), limit, "right"
    )
    top_buckets = [row.band for row in histogram[:n_buckets]]
    return (
        eligible_words.filter(bucket.isin(top_buckets))
        .select("word", *_MEASURES)
        .toArrow()
        .combine_chunks()
    )
