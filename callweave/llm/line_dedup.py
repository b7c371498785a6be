"""Line-level deduplication across documents, using only DataFrame operations.

Lines are shuffled as 128-bit hashes. They are range-partitioned by hash and document and sorted by
position, so each document's first occurrence is read first, and a hot key, such as a line in a third of
the corpus, is spread over as many partitions as needed. The result is one run-length-encoded keep
bitmap per document; the text is only read again to apply it.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from callweave.llm.text_joins import prepare_text_join
from callweave.operators.joins import salted_join
from callweave.storage.scratch import Measured, materialize

MIN_DOCUMENTS = 10

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_HASH_COLUMNS = ["hash_high", "hash_low"]
_BYTES_PER_RUN = 32


def build_keep_bitmaps(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, *, keep_first=False
) -> DataFrame:
    """Build a bitmap of the lines to keep in each document.

    Texts are split on ``\\n``; a null or empty text counts as one empty line. Lines are compared after
    trimming ASCII whitespace and lowercasing A-Z. A non-blank line that occurs in at least
    ``min_documents`` documents is dropped from all of them. With ``keep_first``, its first occurrence in
    the corpus, ordered by ``doc_id`` and position, is kept.

    Returns ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and ``keep_bitmap``, which lists the runs
    of kept lines by zero-based ``start`` and ``length``. Rows that share a ``doc_id``, including null,
    count as one document and get one bitmap per distinct text. Other columns are ignored.
    """
    lines = materialize(_hash_lines(docs))
    duplicates = materialize(_find_duplicate_lines(lines, min_documents))
    joined = salted_join(lines, duplicates, _HASH_COLUMNS, "left", spread_by=["doc_id"])
    should_drop = col("earliest").isNotNull()
    if keep_first:
        should_drop &= col("earliest") != struct("doc_id", "position")
    # Always include the first line so that documents with no dropped lines still produce a row.
    per_document = (
        joined.filter(should_drop | (col("position") == 0))
        .groupBy("doc_id", "text_hash", "n_lines")
        .agg(sort_array(collect_set(when(should_drop, col("position")))).alias("gaps"))
    )
    return per_document.select(
        "doc_id",
        "text_hash",
        col("n_lines").cast("long"),
        size("gaps").cast("long").alias("n_dropped"),
        _runs_between(col("gaps"), col("n_lines")).alias("keep_bitmap"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each ``text`` to its kept lines and add ``n_lines`` and ``n_dropped``, preserving all rows.

    A text without a bitmap is unchanged, a null text stays null, and a text whose lines are all
    dropped becomes empty. Existing ``n_lines`` and ``n_dropped`` columns are overwritten.
    """
    changes = bitmaps.filter(col("n_dropped") > 0).select(
        col("doc_id").alias("id"), "text_hash", "n_lines", "n_dropped", "keep_bitmap"
    )
    join_condition = col("doc.doc_id").eqNullSafe(col("change.id")) & (
        xxhash64("doc.text") == col("change.text_hash")
    )
    text = col("doc.text")
    bitmap = col("change.keep_bitmap")
    updated_columns = {
        "text": when(bitmap.isNull(), text).otherwise(
            _filter_text_by_bitmap(text, bitmap)
        ),
        "n_lines": coalesce("change.n_lines", size(_split_lines(text)).cast("long")),
        "n_dropped": coalesce("change.n_dropped", lit(0)),
    }
    columns = {
        name.lower(): col(f"doc.`{name.replace('`', '``')}`") for name in docs.columns
    }
    columns |= {name: column.alias(name) for name, column in updated_columns.items()}
    measured_changes = Measured(changes, runs=zeroifnull(F.sum(size("keep_bitmap"))))
    prepared_changes = prepare_text_join(
        measured_changes, measured_changes.measures["runs"] * _BYTES_PER_RUN
    )
    return (
        docs.alias("doc")
        .join(prepared_changes.alias("change"), join_condition, "left")
        .select(*columns.values())
    )


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, *, keep_first=False
) -> DataFrame:
    """Deduplicate lines across documents. See ``build_keep_bitmaps`` and ``apply_bitmaps`` for details."""
    return apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_documents, keep_first=keep_first)
    )


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n", -1)


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row of hashes per non-blank line, and for each document's first line even if blank."""
    split_docs = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        _split_lines(col("text")).alias("lines"),
    )
    lines = split_docs.select(
        "doc_id",
        "text_hash",
        size("lines").alias("n_lines"),
        posexplode("lines").alias("position", "line"),
    ).withColumn("line", btrim("line", lit(_WHITE_SPACE)))
    # lower is much faster than translate but also changes letters outside A-Z, so use it only on ASCII lines.
    dedup_key = when(octet_length("line") == length("line"), lower("line")).otherwise(
        translate("line", ascii_uppercase, ascii_lowercase)
    )
    hashed = lines.withColumn("key", dedup_key).select(
        "doc_id",
        "text_hash",
        "n_lines",
        "position",
        (col("line") == "").alias("blank"),
        xxhash64("key").alias("hash_high"),
        xxhash64(lit(1), "key").alias("hash_low"),
    )
    return hashed.filter((col("position") == 0) | ~col("blank"))


def _find_duplicate_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return the hashes found in at least ``min_documents`` documents, with their ``earliest`` occurrence."""
    sorted_lines = (
        lines.filter(~col("blank"))
        .select(*_HASH_COLUMNS, "doc_id", "position")
        .repartitionByRange(*_HASH_COLUMNS, "doc_id")
        .sortWithinPartitions(*_HASH_COLUMNS, "doc_id", "position")
    )
    # This window reuses the existing partitioning and ordering, so it adds no shuffle or sort.
    occurrence = row_number().over(
        Window.partitionBy(*_HASH_COLUMNS, "doc_id").orderBy("position")
    )
    first_occurrences = sorted_lines.withColumn("occurrence", occurrence).filter(
        col("occurrence") == 1
    )
    doc_frequencies = first_occurrences.groupBy(*_HASH_COLUMNS).agg(
        count("*").alias("documents"),
        F.min(struct("doc_id", "position")).alias("earliest"),
    )
    return doc_frequencies.filter(col("documents") >= min_documents).drop("documents")


def _runs_between(dropped_positions: Column, n_lines: Column) -> Column:
    runs = zip_with(
        array_prepend(dropped_positions, -1),
        array_append(dropped_positions, n_lines),
        lambda prev_pos, next_pos: struct(
            (prev_pos + 1).alias("start"), (next_pos - prev_pos - 1).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run["length"] > 0)


def _filter_text_by_bitmap(text: Column, bitmap: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return flatten(
            transform(
                bitmap, lambda run: F.slice(lines, run["start"] + 1, run["length"])
            )
        )

    # Bind the lines to a lambda variable so the text is split once rather than once per run.
    return array_join(transform(array(_split_lines(text)), filter_lines)[0], "\n")
