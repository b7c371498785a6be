"""Training corpus pipeline: quality filtering, line and fuzzy deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve the columns of
``docs`` and pass extra columns through unchanged. Texts of any length are processed without
truncation, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct

from callweave.llm.decontamination import decontaminate, split_items
from callweave.llm.line_dedup import drop_repeated_lines
from callweave.llm.quality import drop_low_quality, train_quality
from callweave.llm.queries import read_documents, read_table, with_tokens
from callweave.llm.simhash import drop_near_duplicates
from callweave.storage.scratch import Measured


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents rejected by the co-trained classifier, including those with null text or no words.

    If either class has no labels, all other documents are kept. Duplicate rows get the same result.
    """
    return drop_low_quality(
        docs, train_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each line shared by at least ten documents, and update ``n_chars``.

    A heavily duplicated text therefore keeps its lines in the copy with the lowest ID. Documents
    reduced to whitespace are dropped. Null text stays null and keeps its ``n_chars``.
    """
    row_without_text = struct("*").withField("text", lit(""))
    deduped = drop_repeated_lines(
        docs.select("doc_id", "text", row_without_text.alias("row")), keep_first=True
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", coalesce(length("text"), "row.n_chars"))
    became_blank = (col("n_dropped") > 0) & ~coalesce(
        col("text").rlike(r"\S"), lit(False)
    )
    return deduped.filter(~became_blank).select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents that contain a benchmark item. Null and empty texts never match.

    Duplicate rows are either all dropped or all kept.
    """
    return decontaminate(docs, split_items(read_table(spark, sf_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token IDs, with digests of the IDs and of the decoded text.

    Null text is treated as empty, and duplicate rows are preserved.
    """
    return with_tokens(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage.

    A stage's materialized input is released as soon as its output is written.
    """
    (_, first_stage), *remaining_stages = STAGES
    docs = Measured(first_stage(spark, read_documents(spark, sf_dir), sf_dir))
    for _, stage in remaining_stages:
        docs = docs.advance(stage(spark, docs.rows, sf_dir))
    return docs.rows
