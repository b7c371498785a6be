"""Tests for running Python functions in Spark tasks and for bounded sampling of classifier training data."""

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col

from callweave.llm import training
from callweave.llm.tasks import SLICE_BYTES, append_columns
from callweave.llm.training import fit_logistic, fit_svm, sample_labelled_rows, sigmoid
from tests.support import collect_sorted_rows


def test_batches_are_sliced_by_bytes_and_other_columns_pass_through_unchanged(spark):
    def compute_batch_bytes(texts):
        return [[pc.sum(pc.binary_length(texts)).as_py()] * len(texts)]

    passthrough_exprs = (
        "id",
        "id * 2 AS id",
        "map('a', id) AS `x.y`",
        "timestamp_seconds(id) AS at",
        "NULL AS nothing",
    )
    input_df = spark.range(40, numPartitions=1).selectExpr(
        *passthrough_exprs, "repeat('x', 500000) AS Text", "0 AS SIZE"
    )
    result_df = append_columns(
        input_df, ["text"], compute_batch_bytes, "size long", consume=True
    )
    assert result_df.columns == [*input_df.columns[:5], "size"]
    result_rows = result_df.collect()
    assert [row[:5] for row in result_rows] == [row[:5] for row in input_df.collect()]
    assert max(row.size for row in result_rows) <= SLICE_BYTES + 500_000


def test_samples_are_bounded_per_class_and_independent_of_partitioning(spark):
    docs_df = spark.range(3_000).toDF("doc_id")
    labels_df = spark.range(-500, 3_000).select(
        col("id").alias("doc_id"), (col("id") < 7).alias("label")
    )
    sample_df = sample_labelled_rows(docs_df, labels_df, 100)
    assert collect_sorted_rows(sample_df.groupBy("label", "class_size").count()) == [
        (False, 2_993, 100),
        (True, 7, 7),
    ]
    assert collect_sorted_rows(
        sample_labelled_rows(docs_df.repartition(7), labels_df.union(labels_df), 100)
    ) == collect_sorted_rows(sample_df)


def test_sampling_rejects_too_many_classes(spark, monkeypatch):
    monkeypatch.setattr(training, "MAX_CLASSES", 2)
    labels_df = spark.range(3).selectExpr("id AS doc_id", "id AS label")
    with pytest.raises(ValueError, match="3 values"):
        sample_labelled_rows(labels_df.select("doc_id"), labels_df, 5)


def test_linear_models_converge_to_optimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5)
    logistic_model = fit_logistic(features, labels, 0.01)
    assert [*logistic_model.weights, logistic_model.bias] == pytest.approx(
        [2, -1, 0.5], abs=0.1
    )
    svm_model = fit_svm(
        np.array([[0.0], [1.0], [3.0], [9.0]]), np.array([0, 0, 1, 1]), 0.01
    )
    assert [*svm_model.weights, svm_model.bias] == pytest.approx([1, -2], abs=0.02)
