"""Shared classifier utilities: holdout split, bounded sampling of labelled rows, and linear model fitting."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, crc32, row_number, xxhash64

from callweave.storage.scratch import Measured, materialize

FOLDS = 5
MAX_CLASSES = 1_000

_OVERSAMPLE_MARGIN = 50
_NEWTON_STEPS = 30


def held_out() -> Column:
    """Return a boolean column marking rows whose ``doc_id`` is in the 20% holdout fold; false for nulls."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(0)


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the rows where ``column`` is 0 or 1."""
    return labels.filter(col(column).isin(0, 1)).select(
        "doc_id", col(column).cast("int").alias("label")
    )


def sample_labelled_rows(df: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Return the rows of ``df`` for at most ``per_class`` documents per class, sampled by id hash.

    ``labels`` has ``doc_id`` and ``label``. Null and unmatched labels are ignored, and a document with
    several takes the highest. Adds ``label``, ``class_size`` (the number of labelled documents in the
    class) and ``draw`` (the rank within the class's sample). Only ids are shuffled, and only the
    sampled ids, bounded by ``per_class`` and ``MAX_CLASSES``, are broadcast.
    """
    valid_df = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    valid_df = materialize(valid_df.join(df.select("doc_id"), "doc_id", "left_semi"))
    classes = Measured(valid_df.groupBy("label").agg(count("*").alias("class_size")))
    if classes.count > MAX_CLASSES:
        raise ValueError(
            f"the labels have {classes.count} values; at most {MAX_CLASSES} can be learned"
        )
    ids_df = valid_df.join(broadcast(classes.rows), "label")
    return df.join(
        broadcast(
            stratified_hash_sample(ids_df, ["label"], per_class, xxhash64("doc_id"))
        ),
        "doc_id",
    )


def stratified_hash_sample(
    ids: DataFrame, class_cols: Sequence[str], per_class: int, hash_col: Column
) -> DataFrame:
    """Keep the ``per_class`` distinct rows with the lowest hashes in each class, with their rank as ``draw``.

    ``ids`` has ``doc_id`` and ``class_size``, which may be an estimate. Rows are prefiltered to about
    twice the sample size before ranking, so a large class is never shuffled to a single task.
    """
    candidates_df = ids.filter(
        (hash_col / 2.0**64 + 0.5) * col("class_size")
        < 2 * per_class + _OVERSAMPLE_MARGIN
    )
    rank = row_number().over(
        Window.partitionBy(*class_cols).orderBy(hash_col, "doc_id")
    )
    return (
        candidates_df.distinct()
        .withColumn("draw", rank)
        .filter(col("draw") <= per_class)
    )


def limit_to_budget(
    df: DataFrame, block: Column, tiebreak_col: str, size: Column, budget: int
) -> DataFrame:
    """Keep the first rows of each ``label`` that fit in ``budget``, with their cumulative size as ``filled``.

    Rows are ordered by ``block``, then ``tiebreak_col``. Per-block totals locate the cutoff first, so
    a task receives at most the budget plus one block for each label.
    """
    sized_df = materialize(df.withColumns({"block": block, "size": size}))
    window = Window.partitionBy("label").orderBy("block")
    totals_df = sized_df.groupBy("label", "block").agg(F.sum("size").alias("size"))
    offsets_df = totals_df.withColumn(
        "before", F.sum("size").over(window) - col("size")
    )
    cutoffs_df = (
        offsets_df.filter(col("before") <= budget)
        .groupBy("label")
        .agg(F.max("block").alias("last"))
    )
    # Safe to broadcast: one row per label, bounded by ``MAX_CLASSES``.
    pruned_df = sized_df.join(broadcast(cutoffs_df), "label").filter(
        col("block") <= col("last")
    )
    cumulative_size = F.sum("size").over(window.orderBy("block", tiebreak_col))
    return pruned_df.select(*df.columns, cumulative_size.alias("filled")).filter(
        col("filled") <= budget
    )


@dataclass(frozen=True)
class LinearModel:
    """A linear decision function; positive values predict label 1."""

    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float, row_weights=1.0
) -> LinearModel:
    """Fit an L2-regularized logistic regression to 0/1 labels."""

    def loss(margins: np.ndarray) -> tuple[np.ndarray, ...]:
        error_prob = sigmoid(-margins)
        return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)

    return _minimize(loss, features, labels, penalty, row_weights)


def fit_svm(
    features: np.ndarray, labels: np.ndarray, penalty: float, row_weights=1.0
) -> LinearModel:
    """Fit a linear support vector machine (squared hinge loss) to 0/1 labels."""

    def loss(margins: np.ndarray) -> tuple[np.ndarray, ...]:
        slack = np.maximum(1 - margins, 0)
        return slack**2, -2 * slack, 2.0 * (slack > 0)

    return _minimize(loss, features, labels, penalty, row_weights)


def _minimize(
    loss: Callable,
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    row_weights,
) -> LinearModel:
    """Fit with Newton's method; ``loss`` returns each margin's loss and its first and second derivatives."""
    signed_features = np.ones((len(features), features.shape[1] + 1))
    signed_features[:, :-1] = features
    signed_features[labels == 0] *= -1
    ridge = np.append(np.full(features.shape[1], float(penalty)), penalty / 100)

    def objective(coefs: np.ndarray) -> float:
        return (
            np.sum(row_weights * loss(signed_features @ coefs)[0])
            + ridge @ coefs**2 / 2
        )

    coefs = np.zeros(len(ridge))
    for _ in range(_NEWTON_STEPS):
        _, slope, curvature = (
            row_weights * term for term in loss(signed_features @ coefs)
        )
        gradient = slope @ signed_features + ridge * coefs
        is_active = curvature > 1e-7
        scaled = signed_features[is_active]
        scaled *= np.sqrt(curvature[is_active])[:, None]
        step = np.linalg.solve(scaled.T @ scaled + np.diag(ridge), gradient)
        if gradient @ step < 1e-4:
            break
        current_objective = objective(coefs)
        while objective(coefs - step) > current_objective:
            step /= 2
        coefs -= step
    return LinearModel(coefs[:-1], float(coefs[-1]))
