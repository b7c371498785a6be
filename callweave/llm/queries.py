"""Queries that run each operator with production settings on a folder of ``<table>.parquet`` datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    lpad,
    sha1,
    sha2,
    substring_index,
)

from callweave.llm.bpe import round_trip_documents, tokenizer_file
from callweave.llm.conversation_repair import repair_conversations
from callweave.llm.decontamination import find_leaks, split_items
from callweave.llm.embedding_dedup import MIN_COSINE, embedding_groups
from callweave.llm.inner_product import quantize, top_inner_products
from callweave.llm.language import (
    calibrate,
    is_calibration_row,
    identify_languages,
    train_dictionaries,
)
from callweave.llm.line_dedup import drop_repeated_lines
from callweave.llm.quality import METADATA, score_quality, train_quality
from callweave.llm.simhash import near_duplicate_groups
from callweave.llm.spelling import count_words, group_spellings, word_occurrences
from callweave.llm.toxicity import score_toxicity, train_toxicity
from callweave.llm.training import held_out
from callweave.llm.warc import find_orphaned_revisits, read_archives, write_archives
from callweave.operators.keys import require_empty
from callweave.sources.tables import table_path
from callweave.storage import files
from callweave.storage.scratch import materialize, scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
VECTOR_SCALE = 1024
QUERY_EVERY = 100

_SMALL_FILE_BYTES = 1 << 30


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(table_path(folder, table))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, repartitioning a single small file so it is not processed by only one task."""
    docs = read_table(spark, folder, "documents")
    file_system, hadoop_path = files.get_filesystem_and_path(
        spark, table_path(folder, "documents")
    )
    status = file_system.getFileStatus(hadoop_path)
    if status.isFile() and status.getLen() < _SMALL_FILE_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark items it contains."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    items = split_items(read_table(spark, source_dir, "benchmark"))
    return find_leaks(docs, items).select("doc_id", "contaminated", "leaks")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a toxicity model, excluding held-out labels, and score every document."""
    docs = _read_texts(spark, source_dir)
    model = train_toxicity(
        docs, read_table(spark, source_dir, "labels").filter(~held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        "predicted",
        "n_sentences",
        "n_toxic_sentences",
    )


def token_digests(
    spark: SparkSession, source_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return its token count and digests of both results."""
    return with_tokens(_read_texts(spark, source_dir), tokenizer_path).drop("token_ids")


def with_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return the columns of ``token_digests`` for ``docs``, followed by the packed ``token_ids``."""
    path = tokenizer_path or tokenizer_file(WORD_TOKENIZER)
    return round_trip_documents(docs.select("doc_id", "text"), path).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def nearest_embeddings(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Find the top ``k`` other embeddings by inner product, using every hundredth id as a query."""
    embeddings = read_table(spark, source_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), VECTOR_SCALE).alias("vector")
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors, k
    )


def archived_pages(
    spark: SparkSession, source_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read back each record's metadata, and validate the revisit records."""
    folder = archive_dir or scratch_path(spark)
    write_archives(read_table(spark, source_dir, "pages"), folder)
    digest = coalesce(sha1("payload"), substring_index("payload_digest", ":", -1))
    output_cols = [
        "page_id",
        "payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        "refers_to",
    ]
    records = materialize(read_archives(spark, folder).select(output_cols))
    require_empty(
        find_orphaned_revisits(records),
        "revisits, whose response is not in the archive",
    )
    return records


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop lines found in at least ten documents; return line counts and a digest of each remaining text."""
    cleaned_df = drop_repeated_lines(_read_texts(spark, source_dir))
    digest = sha2(coalesce("text", lit("")), 256)
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a quality model, excluding held-out labels, and score every document."""
    docs = read_documents(spark, source_dir).select("doc_id", "text", *METADATA)
    model = train_quality(
        docs, read_table(spark, source_dir, "labels").filter(~held_out())
    )
    return score_quality(docs, model).select(
        "doc_id",
        "keep",
        "score",
        "content_score",
        "metadata_score",
        held_out().alias("held_out"),
    )


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group id."""
    groups = near_duplicate_groups(_read_texts(spark, source_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language and flag low-margin results. Training excludes held-out rows."""
    train_df = read_documents(spark, source_dir).filter(~held_out())
    dictionaries = train_dictionaries(train_df.filter(~is_calibration_row()))
    calibration = calibrate(train_df.filter(is_calibration_row()), dictionaries)
    return identify_languages(
        _read_texts(spark, source_dir), dictionaries, calibration=calibration
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        col("best_language").alias("lang_pred"),
        "score",
        "margin",
        (col("language") != col("best_language")).alias("rejected"),
    )


def repaired_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair each conversation's structure and return the errors found, edits applied and repaired turns."""
    return repair_conversations(read_table(spark, source_dir, "conversations"))


def spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each recurring word in the documents to its more frequent spelling, if any."""
    return group_spellings(
        count_words(word_occurrences(_read_texts(spark, source_dir)))
    )


def embedding_components(
    spark: SparkSession, source_dir: str, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Return each embedding's near-duplicate count and group. The lowest id in each group is kept."""
    return embedding_groups(read_table(spark, source_dir, "embeddings"), min_cosine)


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_documents(spark, folder).select("doc_id", "text")
