"""Train the toxicity model on labelled documents and apply it to a corpus."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, pmod, xxhash64

from rxfield.llm.batches import Batches, slice_batches
from rxfield.llm.columns import NUM_FOLDS, doc_id, text_or_empty
from rxfield.llm.toxicity.boosting import TreeEnsemble, fit_isotonic, fit_trees, sigmoid
from rxfield.llm.toxicity.features import FEATURE_NAMES, text_features
from rxfield.llm.toxicity.lexicon import Lexicon, StemCounts, count_stems
from rxfield.sources.scratch import materialise, temporary_steps

# Weight of the raw probability, blended in to preserve ranking where the calibration curve is flat.
_RAW_SCORE_WEIGHT = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """A learnt lexicon, a tree ensemble and a calibration curve from margins to probabilities."""

    lexicon: Lexicon
    trees: TreeEnsemble
    calibration: tuple[np.ndarray, np.ndarray]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is toxic."""
        margins = self.trees.margins(text_features(texts, self.lexicon))
        calibrated = np.interp(margins, *self.calibration)
        return (1 - _RAW_SCORE_WEIGHT) * calibrated + _RAW_SCORE_WEIGHT * sigmoid(
            margins
        )

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability as a column. Null text is scored as an empty string."""

        def score_batch(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate([[], *(self.probabilities(b["text"]) for b in batches)])
            )

        return arrow_udf(score_batch, "double")(text_or_empty(text))


def train(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Train a model on the texts whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``max_examples`` distinct texts are sampled by hash; their features, not the texts, are
    collected to the driver. Features use out-of-fold lexicons and calibration uses out-of-fold
    predictions, so both reflect the model's behaviour on unseen texts.

    Null ids and labels are ignored, and a text with conflicting labels counts as toxic. If there
    are no toxic examples, every text scores near 0.
    """
    with temporary_steps():
        examples_df = materialise(
            _select_training_examples(docs_df, labels_df, max_examples)
        )
        stem_counts = count_stems(examples_df)
        features, labels, folds = _cross_fitted_features(examples_df, stem_counts)

    margins = np.zeros(len(labels))
    for fold in np.unique(folds):
        is_held_out = folds == fold
        margins[is_held_out] = fit_trees(
            features[~is_held_out], labels[~is_held_out]
        ).margins(features[is_held_out])
    calibration = (
        fit_isotonic(margins, labels) if len(labels) else (np.zeros(1), np.zeros(1))
    )
    return ToxicityModel(
        stem_counts.lexicon(), fit_trees(features, labels), calibration
    )


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``text`` scores below ``threshold``, with all columns and no shuffle."""
    return docs_df.filter(model.score("text") < threshold)


def _select_training_examples(
    docs_df: DataFrame, labels_df: DataFrame, limit: int
) -> DataFrame:
    texts_df = docs_df.select(
        doc_id(), text_or_empty(), xxhash64(text_or_empty()).alias("text_hash")
    )
    max_label = F.max(col("toxic").cast("int")).alias("toxic")
    doc_labels_df = (
        labels_df.filter("int(toxic) IN (0, 1)").groupBy(doc_id()).agg(max_label)
    )
    labelled_df = texts_df.drop("text").distinct().join(doc_labels_df, "doc_id")
    sampled_df = (
        labelled_df.groupBy("text_hash")
        .agg(max_label)
        .orderBy("text_hash")
        .limit(limit)
    )
    return (
        texts_df.join(broadcast(materialise(sampled_df)), "text_hash")
        .dropDuplicates(["text_hash"])
        .select(
            "text_hash", "text", "toxic", pmod("text_hash", NUM_FOLDS).alias("fold")
        )
    )


def _cross_fitted_features(
    examples_df: DataFrame, stem_counts: StemCounts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return out-of-fold features, labels and folds, in an order independent of partitioning."""
    lexicons = [stem_counts.lexicon(without_fold=fold) for fold in range(NUM_FOLDS)]

    def extract_features(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            folds = batch["fold"].to_numpy()
            for fold in np.unique(folds):
                fold_batch = batch.filter(folds == fold)
                features = pa.array(
                    list(text_features(fold_batch["text"], lexicons[fold]))
                )
                yield fold_batch.drop_columns("text").append_column(
                    "features", features
                )

    schema = "text_hash long, toxic int, fold long, features array<double>"
    table = (
        examples_df.mapInArrow(extract_features, schema).toArrow().sort_by("text_hash")
    )
    features = table["features"].combine_chunks().flatten().to_numpy()
    labels = table["toxic"].to_numpy()
    folds = table["fold"].to_numpy()
    return features.reshape(-1, len(FEATURE_NAMES)), labels, folds
