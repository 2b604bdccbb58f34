"""Logistic regression scoring, shared by the decline and cancellation models."""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.session import cached
from tallyworks.sinks.scratch import new_scratch_path

TRAIN = "train"
TEST = "test"

_MAX_ITERATIONS = 30

log = logging.getLogger(__name__)


def with_predicted_probability(
    examples: DataFrame,
    encoder: FeatureHasher | VectorAssembler,
    prior_deviation: float,
) -> DataFrame:
    """Fit on the train ``split`` and add ``score``, the probability that ``label`` is true.

    ``encoder`` builds ``features`` from the input columns. Duplicate examples are collapsed into
    weighted rows, so the cost of a solver iteration scales with the number of distinct examples.

    Coefficients have a Gaussian prior with standard deviation ``prior_deviation`` (an L2 penalty),
    so rare values have little effect and the penalty weakens as data grows. If the training set
    lacks either class, every score is the Laplace-smoothed positive rate.
    """
    train_df = examples.filter(F.col("split") == TRAIN)
    weighted = train_df.groupBy(*encoder.getInputCols(), "label").agg(
        F.count("*").alias("n")
    )
    target = F.col("label").cast("double").alias("target")
    with cached(encoder.transform(weighted).select("features", target, "n")) as encoded:
        sums = [
            F.zeroifnull(F.sum(F.col("n") * factor)) for factor in (1, F.col("target"))
        ]
        n_examples, n_positive = encoded.select(sums).first()
        if n_positive in (0, n_examples):
            return examples.withColumn(
                "score", F.lit((n_positive + 1) / (n_examples + 2))
            )
        estimator = LogisticRegression(
            labelCol="target",
            weightCol="n",
            regParam=1 / (n_examples * prior_deviation**2),
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=1e-4,
        )
        fitted_model = estimator.fit(encoded)
    if fitted_model.summary.totalIterations >= _MAX_ITERATIONS:
        log.warning(
            "the solver stopped after %d iterations, short of converging",
            _MAX_ITERATIONS,
        )
    # A newly fitted model serialises its session into every task; reload to keep only coefficients.
    path = new_scratch_path(examples.sparkSession, "model")
    fitted_model.save(path)
    model = LogisticRegressionModel.load(path).setRawPredictionCol("")
    scored = model.transform(encoder.transform(examples))
    return scored.select(
        *examples.columns, vector_to_array(F.col("probability"))[1].alias("score")
    )
