"""A nonlinear reward model: a multilayer perceptron over context and shown offer.

Training rows are the labelled impressions: the eleven context features followed by a
one-hot of the shown offer, labelled by conversion. MLlib's perceptron fits with L-BFGS,
whose gradient is a distributed tree aggregate, so the log never leaves the executors. The
hold-out split uses a keyed uniform of the event id, so it does not move with partitioning.
Scoring pairs each prospect with the catalog's offers (a fixed fan-out of one row per offer)
and keeps the predicted conversion probability.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassifier, MultilayerPerceptronClassificationModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerflow.functions.columns import keyed_uniform
from offerflow.operators.catalog import Offer
from offerflow.operators.features import N_FEATURES


def model_input(features: Column, arm_index: Column, n_arms: int) -> Column:
    """Vector of the context features followed by a one-hot of the offer's arm index."""
    onehot = [F.when(arm_index == F.lit(k), F.lit(1.0)).otherwise(F.lit(0.0)) for k in range(n_arms)]
    return array_to_vector(F.concat(features, F.array(*onehot)))


def training_rows(joined: DataFrame, offers: list[Offer]) -> DataFrame:
    """(event_id, x, label) from labelled impressions joined to their contexts."""
    n_arms = max(o.arm_index for o in offers) + 1
    return joined.select("event_id", model_input(F.col("features"), F.col("arm_index"), n_arms).alias("x"),
                         F.col("conversion").cast("double").alias("label"))


def holdout_split(rows: DataFrame, seed: int = 42, train_share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Seeded split by event id: (train, held out)."""
    u = keyed_uniform(f"holdout:{seed}", "event_id")
    return rows.filter(u < F.lit(train_share)), rows.filter(u >= F.lit(train_share))


def fit_perceptron(train: DataFrame, n_inputs: int, hidden: tuple[int, ...] = (8,), seed: int = 42,
                   step_iter: int = 5, max_steps: int = 12, patience: int = 2,
                   validation_share: float = 0.15) -> MultilayerPerceptronClassificationModel:
    """Perceptron with a sigmoid hidden layer and a two-class softmax output, early-stopped.

    MLlib's perceptron has no weight penalty, so it is regularised by stopping: training
    resumes from the previous weights ``step_iter`` L-BFGS iterations at a time, and the
    weights with the lowest log loss on a validation slice of the training rows are kept.
    """
    u = keyed_uniform(f"validation:{seed}", "event_id")
    # Every step reads the rows again: keep them on the executors (spilling to disk) meanwhile.
    fit_rows = train.filter(u >= F.lit(validation_share)).persist(StorageLevel.MEMORY_AND_DISK)
    valid = train.filter(u < F.lit(validation_share)).persist(StorageLevel.MEMORY_AND_DISK)
    layers = [n_inputs, *hidden, 2]
    best, best_loss, weights, stale = None, float("inf"), None, 0
    try:
        for _ in range(max_steps):
            mlp = MultilayerPerceptronClassifier(featuresCol="x", labelCol="label", layers=layers,
                                                 maxIter=step_iter, seed=seed, blockSize=512)
            if weights is not None:
                mlp.setInitialWeights(weights)
            model = mlp.fit(fit_rows)
            weights = model.weights
            loss = log_loss(model, valid)
            if loss < best_loss - 1e-7:
                best, best_loss, stale = model, loss, 0
            else:
                stale += 1
                if stale >= patience:
                    break
    finally:
        fit_rows.unpersist()
        valid.unpersist()
    return best


def log_loss(model: MultilayerPerceptronClassificationModel, rows: DataFrame) -> float:
    """Mean log loss of the model's class-1 probability on labelled rows."""
    p = F.get(vector_to_array(F.col("probability")), 1)
    pc = F.least(F.greatest(p, F.lit(1e-12)), F.lit(1 - 1e-12))
    ll = -(F.col("label") * F.ln(pc) + (F.lit(1.0) - F.col("label")) * F.ln(F.lit(1.0) - pc))
    value = model.transform(rows).agg(F.avg(ll)).first()[0]
    return float("inf") if value is None else float(value)


def positive_probability(model: MultilayerPerceptronClassificationModel, rows: DataFrame) -> DataFrame:
    """Rows with ``p``, the predicted probability of class 1, clipped to [0, 1]."""
    scored = model.transform(rows)
    p = F.get(vector_to_array(F.col("probability")), 1)
    return scored.withColumn("p", F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))) \
        .drop("rawPrediction", "probability", "prediction")


def holdout_quality(model: MultilayerPerceptronClassificationModel, held_out: DataFrame,
                    base_rate: float) -> dict:
    """Log loss of the model and of the constant base rate, and ROC area, on held-out rows."""
    scored = model.transform(held_out)
    p = F.get(vector_to_array(F.col("probability")), 1)
    eps = 1e-12
    pc = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    b = min(max(base_rate, eps), 1 - eps)
    ll = -(F.col("label") * F.ln(pc) + (F.lit(1.0) - F.col("label")) * F.ln(F.lit(1.0) - pc))
    ll_base = -(F.col("label") * F.lit(float(math.log(b)))
                + (F.lit(1.0) - F.col("label")) * F.lit(float(math.log(1 - b))))
    row = scored.agg(F.avg(ll).alias("log_loss"), F.avg(ll_base).alias("base_log_loss"),
                     F.count(F.lit(1)).alias("n")).collect()[0]
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                        metricName="areaUnderROC").evaluate(scored)
    return {"log_loss": row.log_loss, "base_log_loss": row.base_log_loss, "n": row.n, "auc": auc}


def score_offers(model: MultilayerPerceptronClassificationModel, contexts: DataFrame,
                 offers: list[Offer]) -> DataFrame:
    """(prospect_id, offer_id, p) for every prospect and every catalog offer."""
    n_arms = max(o.arm_index for o in offers) + 1
    catalog = F.array(*[F.struct(F.lit(o.offer_id).alias("offer_id"), F.lit(o.arm_index).alias("arm_index"))
                        for o in offers])
    pairs = contexts.select("prospect_id", "features", F.explode(catalog).alias("_o")).select(
        "prospect_id", F.col("_o.offer_id").alias("offer_id"),
        model_input(F.col("features"), F.col("_o.arm_index"), n_arms).alias("x"))
    return positive_probability(model, pairs).select("prospect_id", "offer_id", "p")


def n_inputs(offers: list[Offer]) -> int:
    return N_FEATURES + max(o.arm_index for o in offers) + 1
