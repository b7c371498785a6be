"""Lexicon-based sentiment (tone) scoring for calls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode_outer, lit, try_divide

from callweave.archive import open_archive
from callweave.functions.conditions import first_matching_condition
from callweave.functions.text import terms
from callweave.operators.joins import look_up
from callweave.operators.sequence import with_previous
from callweave.plans.calls import CALL_ORDER
from callweave.sources.schemas import ANALYSTS, EXECUTIVES
from callweave.storage.scratch import materialize

# Minimal default word lists; pass a financial sentiment lexicon for research use.
POSITIVE_WORDS = ("rose", "improved", "grew", "beat", "recovered")
NEGATIVE_WORDS = ("fell", "slipped", "missed", "weaker", "tough")


def call_tone(
    spark: SparkSession,
    source_dir: str,
    *,
    positive_words: Sequence[str] = POSITIVE_WORDS,
    negative_words: Sequence[str] = NEGATIVE_WORDS,
) -> DataFrame:
    """Score the tone of each call's prepared ``remarks``, ``questions`` and ``answers``.

    ``tone`` is the net sentiment from -1 to 1, or null if no lexicon word occurs; case and negation
    are ignored. ``previous_tone`` comes from the company's latest prior call with the same section.
    """
    archive = open_archive(spark, source_dir)
    section_keys = ["keydevid", "section", "companyid", "datetime_utc"]
    tokens = archive.with_text(_assign_sections(archive.turns())).select(
        *section_keys, "statement_id", explode_outer(terms(col("text"))).alias("term")
    )
    lexicon = _build_lexicon(spark, positive_words, negative_words)
    positive_count = count_if(col("is_positive"))
    negative_count = count_if(col("is_negative"))
    scores = materialize(
        look_up(tokens, "term", lexicon, "left", spread_by="statement_id")
        .groupBy(*section_keys)
        .agg(
            count("term").alias("terms"),
            positive_count.alias("positive"),
            negative_count.alias("negative"),
            try_divide(
                positive_count - negative_count, positive_count + negative_count
            ).alias("tone"),
        )
    )
    has_timestamp = col("datetime_utc").isNotNull()
    lagged_scores = with_previous(
        scores.filter(has_timestamp), ["companyid", "section"], CALL_ORDER, ["tone"]
    )
    all_scores = lagged_scores.unionByName(
        scores.filter(~has_timestamp), allowMissingColumns=True
    )
    return all_scores.withColumn("previous_tone", col("previous.tone")).drop(
        "previous", "datetime_utc"
    )


def _assign_sections(turns: DataFrame) -> DataFrame:
    """Add a ``section`` column; executive statements after the first analyst statement are answers."""
    position = col("statement_order")
    is_analyst = col("speaker_type") == ANALYSTS
    eligible_turns = turns.filter(
        position.isNotNull() & col("speaker_type").isin(ANALYSTS, EXECUTIVES)
    )
    first_questions = (
        eligible_turns.filter(is_analyst)
        .groupBy("keydevid")
        .agg(F.min(position).alias("first_question"))
    )
    section = first_matching_condition(
        questions=is_analyst,
        answers=position > col("first_question"),
        remarks=lit(True),
    )
    joined = look_up(
        eligible_turns, "keydevid", first_questions, "left", spread_by="statement_id"
    )
    return joined.withColumn("section", section)


def _build_lexicon(
    spark: SparkSession, positive_words: Sequence[str], negative_words: Sequence[str]
) -> DataFrame:
    positive, negative = (
        {word.lower() for word in words} for words in (positive_words, negative_words)
    )
    entries = [
        (term, term in positive, term in negative)
        for term in sorted(positive | negative)
    ]
    # Materialize the lexicon so Spark has size statistics to decide whether to broadcast it.
    return materialize(
        spark.createDataFrame(
            entries, "term string, is_positive boolean, is_negative boolean"
        )
    )
