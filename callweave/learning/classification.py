"""Text classification jobs that predict missing speaker types and company sectors."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnotnull, isnull, lit, sqrt, when

from callweave.learning.text_classifier import (
    TextClassifier,
    accuracy_report,
    get_distinct_labels,
)
from callweave.operators.joins import SMALL_SALT_BUCKETS, salted_join
from callweave.plans.calls import get_listings_between
from callweave.plans.companies import industry_tags, primary_industry
from callweave.plans.speakers import SPEAKER_SOURCES, version_companies
from callweave.sources.schemas import ANALYSTS, EXECUTIVES, OPERATOR
from callweave.sources.tables import Sources
from callweave.storage.scratch import materialize
from callweave.storage.warehouse import Warehouse

SPEAKER_ROLES = (ANALYSTS, EXECUTIVES, OPERATOR)

_PASSAGE_ID_COLUMN = "transcriptcomponentid"


def predict_speaker_type(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    held_out_from: date = date(2022, 1, 1),
) -> DataFrame:
    """Predict the speaker type from the text of passages with missing or conflicting types.

    Passages from calls on or after ``held_out_from`` are held out for evaluation. Saves the model
    and its accuracy per type. Returns predictions for the held-out and unlabelled passages.
    """
    sources = Sources.at(spark, source_dir).check(*SPEAKER_SOURCES)
    warehouse = Warehouse(spark, warehouse_dir)
    passages = _with_texts(
        sources, _build_speaker_type_labels(sources, held_out_from), _PASSAGE_ID_COLUMN
    )
    is_held_out = col("held_out")
    label = col("label")
    train_df = passages.filter(~is_held_out & label.isin(*SPEAKER_ROLES)).withColumn(
        "weight", lit(1.0)
    )
    inference_df = passages.filter(is_held_out | label.isNull())
    predicted_type = lit(EXECUTIVES)
    if model := _train(train_df, warehouse.new_model_path("speaker_type")):
        inference_df = model.with_evidence(inference_df)
        predicted_type = model.best_class(col("evidence"))
    output_df = inference_df.select(
        _PASSAGE_ID_COLUMN,
        is_held_out,
        label.alias("actual_type"),
        predicted_type.alias("predicted_type"),
    )
    predictions = warehouse.publish("research/speaker_types", output_df)

    eval_df = predictions.filter(
        col("held_out") & col("actual_type").isin(*SPEAKER_ROLES)
    )
    warehouse.report(
        "speaker_type_accuracy",
        accuracy_report(eval_df, "actual_type", "predicted_type"),
    )
    return predictions


def predict_company_sector(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    held_out_one_in: int = 5,
) -> DataFrame:
    """Predict the sector of companies without an industry code from their call transcripts.

    The sector is the first digit of the code. Companies whose id is divisible by
    ``held_out_one_in`` are held out for evaluation. Saves the model and its accuracy.
    Returns predictions for the held-out companies and those without a sector.

    Passages are scored individually and their log-likelihoods summed per company, which avoids
    collecting a company's text in a single partition.
    """
    sources = Sources.at(spark, source_dir)
    sources.check(
        "transcript_detail", "transcript_component", "company_industry", "industry_sic"
    )
    warehouse = Warehouse(spark, warehouse_dir)
    versions = materialize(_build_sector_labels(sources))
    train_label = when(col("companyid") % held_out_one_in != 0, col("actual_sector"))
    # Each version's text is needed once per training label, plus once if it is used for inference.
    version_labels = versions.groupBy("transcriptid", train_label.alias("label")).agg(
        F.sum("weight").alias("weight")
    )
    passages = _with_texts(sources, version_labels, "transcriptid")
    train_df = passages.filter(isnotnull("label"))
    inference_df = passages.filter(isnull("label"))

    version_scores = inference_df.select("transcriptid").distinct()
    predicted_sector = lit(None).cast("string")
    if model := _train(train_df, warehouse.new_model_path("company_sector")):
        summed_scores = array(
            *(F.sum(col("evidence")[index]) for index in range(len(model.classes)))
        )
        version_scores = (
            model.with_evidence(inference_df)
            .groupBy("transcriptid")
            .agg(summed_scores.alias("evidence"))
        )
        predicted_sector = model.best_class(summed_scores)
    inference_versions = versions.filter(train_label.isNull())
    company_scores = salted_join(
        inference_versions,
        version_scores,
        ["transcriptid"],
        spread_by=["companyid"],
        salts=SMALL_SALT_BUCKETS,
    )
    by_company = company_scores.groupBy("companyid", "actual_sector")
    predictions = warehouse.publish(
        "research/sectors", by_company.agg(predicted_sector.alias("predicted_sector"))
    )

    eval_df = predictions.filter(col("actual_sector").isNotNull())
    warehouse.report(
        "company_sector_accuracy",
        accuracy_report(eval_df, "actual_sector", "predicted_sector"),
    )
    return predictions


def _build_speaker_type_labels(sources: Sources, held_out_from: date) -> DataFrame:
    """Return each passage's ``held_out`` flag and speaker type ``label`` (null if missing or conflicting)."""
    held_out_versions = (
        get_listings_between(sources, held_out_from).select("transcriptid").distinct()
    )
    held_out_flags = held_out_versions.withColumn("held_out", lit(True))
    passages = sources["transcript_component"]
    flagged = salted_join(
        passages,
        held_out_flags,
        ["transcriptid"],
        "left",
        spread_by=[_PASSAGE_ID_COLUMN],
        salts=SMALL_SALT_BUCKETS,
    )
    min_type = F.min("speakertypename")
    max_type = F.max("speakertypename")
    label = when(min_type == max_type, min_type).alias("label")
    labelled = flagged.join(
        sources["component_person"].groupBy(_PASSAGE_ID_COLUMN).agg(label),
        _PASSAGE_ID_COLUMN,
        "left",
    )
    return labelled.select(_PASSAGE_ID_COLUMN, "held_out", "label").fillna(
        {"held_out": False}
    )


def _build_sector_labels(sources: Sources) -> DataFrame:
    """Return each version-company pair with the company's ``actual_sector`` and a sample ``weight``.

    A company's weights sum to the square root of its version count, so companies with many
    transcripts contribute more without dominating their sector.
    """
    versions = version_companies(sources)
    sector = primary_industry()["siccode"].substr(1, 1).alias("actual_sector")
    companies = (
        versions.groupBy("companyid")
        .agg((1 / sqrt(count("*"))).alias("weight"))
        .join(
            industry_tags(sources).groupBy("companyid").agg(sector), "companyid", "left"
        )
    )
    return salted_join(versions, companies, ["companyid"], spread_by=["transcriptid"])


def _with_texts(sources: Sources, labels: DataFrame, join_key: str) -> DataFrame:
    """Join the text once for both training and inference; the shuffle also balances the partitions."""
    texts = sources["transcript_component"].select(
        join_key, col("componenttext").alias("text")
    )
    return materialize(
        texts.filter(col("text").isNotNull()).hint("merge").join(labels, join_key)
    )


def _train(train_df: DataFrame, model_path: str) -> TextClassifier | None:
    """Fit and save a model, or return None if the training set is empty."""
    classes = get_distinct_labels(train_df)
    if not classes:
        return None
    model = TextClassifier.fit(train_df, classes)
    model.save(model_path)
    return model
