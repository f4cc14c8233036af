"""Predict a prescriber's potential score from their specialty, calls and prescriptions."""

from dataclasses import dataclass

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, when

from rxfield.functions.numbers import nan_to_null
from rxfield.measures import CHANNEL_CALLS
from rxfield.models import linear
from rxfield.models.features import is_held_out, with_activity
from rxfield.operators.joins import salted_left_join
from rxfield.schemas import MAX_SCORE, MIN_SCORE
from rxfield.sources.scratch import materialise
from rxfield.sources.tables import write_table

_TOTAL_CALLS = " + ".join(CHANNEL_CALLS)
_TRX_PER_ROW = "greatest(total_trx, 0) / greatest(positive_rows, 1)"
# Specialties are mean-encoded on these expressions, as offsets from the global training means.
_SPECIALTY_MEANS = {
    "specialty_score": "label",
    "specialty_volume": f"log1p({_TRX_PER_ROW})",
}
# A specialty with this many training prescribers has its offsets shrunk by half.
_SMOOTHING = 10
# Volume per row separates practice size from the number of products and months. The ratios
# saturate at 1, so a pooled account cannot dominate the fit.
_FEATURES = (
    "log_trx",
    "if(total_trx > 0, 0, 1)",
    f"log1p({_TRX_PER_ROW})",
    f"1 - 30 / (30 + {_TRX_PER_ROW})",
    f"1 - 2 / (2 + {_TOTAL_CALLS})",
    f"1 - 10 / (10 + {_TOTAL_CALLS})",
    *(f"coalesce({name}, 0)" for name in _SPECIALTY_MEANS),
)


@dataclass(frozen=True)
class PotentialModel:
    """A fitted regression and the lookup table of specialty encodings from the training set."""

    regression: linear.Model
    specialties: DataFrame

    def save(self, path: str) -> None:
        """Save the regression and specialty table to ``path``, overwriting any existing model."""
        self.regression.write().overwrite().save(f"{path}/regression")
        write_table(self.specialties, path, "specialties")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PotentialModel":
        """Load a model written by :meth:`save`."""
        regression = linear.Model.load(f"{path}/regression")
        return cls(regression, spark.read.parquet(f"{path}/specialties"))


def build_hcp_features(hcps: DataFrame, calls: DataFrame, rx: DataFrame) -> DataFrame:
    """Build prescriber features and ``data_split``. Scores in ``hcps`` must not be imputed."""
    score = nan_to_null("potential_score").cast("bigint")
    split = (
        when(score.isNull(), "missing").when(is_held_out(), "test").otherwise("train")
    )
    labelled_df = hcps.select(
        "hcp_id",
        "specialty",
        _clip_score(score).alias("label"),
        split.alias("data_split"),
    )
    return materialise(with_activity(labelled_df, calls, rx))


def train(features_df: DataFrame) -> PotentialModel | None:
    """Fit a ridge regression on the 'train' split, or return None if it is empty."""
    train_df = features_df.filter("data_split = 'train'")
    if train_df.isEmpty():
        return None
    specialties = materialise(_build_specialty_features(train_df))
    train_df = salted_left_join(
        train_df, specialties, ["specialty"], spread_by="hcp_id"
    )
    regression = linear.fit(
        train_df, _FEATURES, GeneralizedLinearRegression(regParam=0.1)
    )
    return PotentialModel(regression, specialties)


def predict(model: PotentialModel | None, features_df: DataFrame) -> DataFrame:
    """Return each prescriber's ``predicted_score``, clipped to the valid range.

    The score is null without a model. Specialties unseen in training default to the global mean.
    """
    score = lit(None).cast("double")
    if model:
        features_df = salted_left_join(
            features_df, model.specialties, ["specialty"], spread_by="hcp_id"
        )
        score = _clip_score(linear.score(model.regression, _FEATURES))
    return features_df.select(
        "hcp_id", "data_split", "total_trx", score.alias("predicted_score")
    )


def _build_specialty_features(train_df: DataFrame) -> DataFrame:
    global_means = train_df.selectExpr(
        *(f"avg({expr})" for expr in _SPECIALTY_MEANS.values())
    ).first()
    offset_exprs = (
        f"round(sum({expr} - {mean:.9f}D) / (count(*) + {_SMOOTHING}), 6) AS {name}"
        for (name, expr), mean in zip(
            _SPECIALTY_MEANS.items(), global_means, strict=True
        )
    )
    return train_df.groupBy("specialty").agg(*map(F.expr, offset_exprs))


def _clip_score(score: Column) -> Column:
    return least(greatest(score, lit(MIN_SCORE)), lit(MAX_SCORE))
