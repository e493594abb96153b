"""Predict which active users will lapse or purchase in the next 30 days."""

import math
from dataclasses import dataclass
from datetime import datetime
from typing import Literal, Self

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.features import FEATURES, HORIZON_DAYS, build_user_snapshots
from tallyhouse.sources.frames import create_small_dataframe
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.tables import USER_KEY, Table
from tallyhouse.sources.warehouse import Warehouse

Outcome = Literal["lapsed", "purchased"]

TRAINING_PERIODS = 4
# If either class has fewer examples than this, fall back to an intercept-only (base rate) model.
MIN_EXAMPLES = 20

_INTERCEPT = "intercept"


def weights_table(outcome: Outcome) -> Table:
    """Return the table that stores the model weights for ``outcome``."""
    columns = {"feature": "string", "weight": "double"}
    return Table(f"{outcome}_model", columns, key=("feature",), derived=True)


def evaluation_table(outcome: Outcome) -> Table:
    """Return the table of holdout metrics for ``outcome``. ``auc`` requires both classes."""
    columns = {
        "users": "bigint",
        "positives": "bigint",
        "brier_score": "double",
        "auc": "double",
    }
    return Table(f"{outcome}_model_quality", columns, key=(), derived=True)


@dataclass(frozen=True)
class PropensityModel:
    """A logistic regression, stored as plain weights so that scoring is a column expression."""

    weights: dict[str, float]

    @classmethod
    def fit(cls, training_data: DataFrame, outcome: Outcome) -> Self:
        """Fit a model for ``outcome`` on rows from :func:`build_user_snapshots`."""
        label = F.col(outcome)
        positives, negatives = training_data.agg(
            F.count_if(label), F.count_if(~label)
        ).first()
        if min(positives, negatives) < MIN_EXAMPLES:
            return cls({_INTERCEPT: math.log((positives + 1) / (negatives + 1))})
        vectors = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(training_data.withColumn("label", label.cast("double")))
        # With few features, IRLS converges in a few passes over the data rather than a hundred.
        model = GeneralizedLinearRegression(family="binomial", regParam=1e-4).fit(
            vectors
        )
        weights = dict(zip(FEATURES, map(float, model.coefficients), strict=True))
        return cls({_INTERCEPT: model.intercept, **weights})

    @classmethod
    def load(cls, warehouse: Warehouse, outcome: Outcome) -> Self:
        """Load the model that :func:`train_and_test` saved to ``warehouse``."""
        return cls(dict(warehouse.read(weights_table(outcome)).collect()))

    def chance(self) -> Column:
        """Return the predicted probability, ``score``, for a :func:`build_user_snapshots` row."""
        terms = (
            F.col(name) * self.weights[name]
            for name in FEATURES
            if name in self.weights
        )
        return (1 / (1 + F.exp(-sum(terms, F.lit(self.weights[_INTERCEPT]))))).alias(
            "score"
        )

    def score(self, events: DataFrame, as_of: datetime) -> DataFrame:
        """Return a ``score`` for every user active in the 30 days before ``as_of``."""
        return build_user_snapshots(events, as_of, [0]).select(*USER_KEY, self.chance())


def train_and_test(
    events: DataFrame,
    cutoff: datetime,
    outcome: Outcome,
    warehouse: Warehouse,
    training_periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Train on the periods before ``cutoff``, then score the users active at ``cutoff``.

    Training examples are the users active at the start of each of the last ``training_periods``
    30-day periods. More periods give more examples; fewer adapt faster to changes in behavior.

    Every training period ends by ``cutoff``, so later events affect only the ``outcome`` label
    returned with each ``score``. The model and its holdout metrics are saved to ``warehouse``.
    """
    spark = events.sparkSession
    days_back = [HORIZON_DAYS * period for period in range(training_periods + 1)]
    snapshots = ScratchDir(spark).keep(build_user_snapshots(events, cutoff, days_back))
    is_holdout = F.col("days_back") == 0
    model = PropensityModel.fit(snapshots.where(~is_holdout), outcome)
    scores = snapshots.where(is_holdout).select(*USER_KEY, outcome, model.chance())
    weights = create_small_dataframe(
        spark, list(model.weights.items()), weights_table(outcome).schema
    )
    warehouse.commit(
        replace={
            weights_table(outcome): weights,
            evaluation_table(outcome): _evaluate_scores(scores, outcome),
        }
    )
    return scores


def _evaluate_scores(scores: DataFrame, outcome: Outcome) -> DataFrame:
    labelled = scores.withColumn("label", F.col(outcome).cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)
    user_count = F.count("*")
    positive_count = F.count_if(outcome)
    return labelled.agg(
        user_count.alias("users"),
        positive_count.alias("positives"),
        F.avg(F.pow(F.col("score") - F.col("label"), 2)).alias("brier_score"),
        F.when((positive_count > 0) & (positive_count < user_count), auc).alias("auc"),
    )
