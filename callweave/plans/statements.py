"""The latest statements and speakers of each call.

A call has several transcript versions, each with its own passages. The *statements* of a call are
the latest passage at each position. Text is by far the widest column, so deduplication runs on ids
and names only, and the text is joined to the selected passages last.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    isnull,
    lit,
    pmod,
    shiftright,
    size,
    when,
    zeroifnull,
)

from callweave.functions.conditions import first_matching_condition, total
from callweave.operators.bitmaps import bitmap_count, can_use_bitmaps, bitmap_semi_join
from callweave.operators.bloom import filter_by_bitmap_or_bloom, prefilter_by_keys
from callweave.operators.joins import (
    deduplicate_by_id_run,
    has_clustered_ids,
    semi_join,
    prefilter_by_ids,
    join_by_id_run,
    salted_join,
    shuffled,
    repartition_if_needed,
    estimate_sort_partitions,
    filter_by_id_range,
)
from callweave.operators.ranking import keep_first, keep_first_within_blocks
from callweave.operators.stacking import union_with_label
from callweave.plans.calls import get_listings_between
from callweave.session import allows_broadcasts, run_concurrently
from callweave.sources.schemas import TRANSCRIPT_SOURCES
from callweave.sources.tables import Sources
from callweave.storage.scratch import Measured, materialize

COMPONENT_ID_COLUMN = "c_transcriptcomponentid"
PERSON_ID_COLUMN = "c_transcriptpersonid"
POSITION_COLUMN = "c_componentorder"
SPEAKER_ATTRIBUTE_COLUMNS = ["transcriptpersonname", "speakertypename"]

# Sort order of a company's statements. It determines which row is a speaker's first.
STATEMENT_ORDER = ["transcriptid", COMPONENT_ID_COLUMN]

# Joint calls and duplicate rows give a version a few listings. More than this indicates skew.
MAX_ORDINARY_LISTINGS = 16
# A version with more passages than this is too large for a single task.
MAX_ORDINARY_PASSAGES = 100_000
# With at least this many statements, unneeded passage texts are filtered out before the shuffle.
MIN_FILTERED_PASSAGES = 1_000
# Broadcasting this many excluded companies takes about 50 MB. Larger sets use a shuffle join.
MAX_BROADCAST_COMPANIES = 1_000_000

# A position block ("stretch") holds 64 positions, one per bit of a long. Null positions get their own block.
_POSITION_BLOCK_BITS = 6
_NULL_POSITION_SENTINEL = 2**32
_STAGED_NAMES = {
    "transcriptcomponentid": COMPONENT_ID_COLUMN,
    "transcriptpersonid": PERSON_ID_COLUMN,
    "componentorder": POSITION_COLUMN,
}
_STATEMENT_COLUMNS = [
    "companyid",
    COMPONENT_ID_COLUMN,
    "transcriptid",
    POSITION_COLUMN,
    PERSON_ID_COLUMN,
]
_APPEARANCE_COLUMNS = [
    "companyid",
    PERSON_ID_COLUMN,
    "keydevid",
    *SPEAKER_ATTRIBUTE_COLUMNS,
]


@dataclass(frozen=True)
class Transcripts:
    """The statements and speakers of a set of companies. A joint call appears under each company."""

    passages: DataFrame
    """One row per company and statement; includes the text only if both are stored together."""
    participations: DataFrame
    """One row per company, person and call."""
    participants: DataFrame
    """One row per company and person."""
    texts: DataFrame
    """``componenttext`` for at least the ``passages``; the remaining columns form a unique key."""
    bad_ids: DataFrame | None = None
    """Invalid source ids that affect a company's statements; see ``trace_bad_ids_to_companies``."""
    extent: tuple[int, int] | None = None
    """Upper bounds on the id and bitmap counts of ``passages``; set if ``texts`` should be prefiltered to them."""
    partitions: int | None = None
    """Partition count for shuffling the text by component; None uses the session default."""

    def with_text(self, df: DataFrame, *, by_component: bool = False) -> DataFrame:
        """Join ``componenttext`` to rows with a company and component id, unless it is already present.

        Adjacent passages stay co-located, unless ``by_component`` requests partitioning by component id.
        """
        if "componenttext" in df.columns:
            return df
        texts = self.texts
        join_keys = self.texts.drop("componenttext").columns
        if self.extent:
            texts = filter_by_bitmap_or_bloom(
                texts, self.passages.select(COMPONENT_ID_COLUMN), *self.extent
            )
        if join_keys != [COMPONENT_ID_COLUMN]:
            return df.join(texts, join_keys)
        if by_component:
            return df.join(
                repartition_if_needed(texts, self.partitions, COMPONENT_ID_COLUMN),
                join_keys,
            )
        return join_by_id_run(
            df,
            texts,
            COMPONENT_ID_COLUMN,
            estimate_sort_partitions(texts, self.extent[0]) if self.extent else None,
        )

    def statements(self, passages: DataFrame | None = None) -> DataFrame:
        """Return all passages, or the given ones, with every column of a staged statement."""
        df = self.with_text(self.passages if passages is None else passages)
        return df.withColumns({"c_transcriptid": col("transcriptid"), "rn": lit(1)})

    def failed_companies(self) -> DataFrame:
        """Return the companies that cannot be loaded: a statement belongs to no call, or an id is bad."""
        failed = self.passages.filter(col("keydevid").isNull()).select("companyid")
        return (
            failed
            if self.bad_ids is None
            else failed.union(self.bad_ids.select("companyid"))
        ).distinct()

    def without(self, companies: DataFrame) -> "Transcripts":
        """Exclude all rows of the given companies. ``companies`` is counted, so it should be cheap to read."""
        use_broadcast = (
            allows_broadcasts(companies.sparkSession)
            and companies.count() <= MAX_BROADCAST_COMPANIES
        )

        def exclude_companies(df: DataFrame, *salt_columns: str) -> DataFrame:
            if use_broadcast:
                return df.join(broadcast(companies), "companyid", "left_anti")
            return salted_join(
                df, companies, ["companyid"], "left_anti", spread_by=salt_columns
            )

        return replace(
            self,
            passages=exclude_companies(self.passages, COMPONENT_ID_COLUMN),
            participations=exclude_companies(
                self.participations, PERSON_ID_COLUMN, "keydevid"
            ),
            participants=exclude_companies(self.participants, PERSON_ID_COLUMN),
        )


def company_listings(sources: Sources, companies: DataFrame, since: date) -> DataFrame:
    """Return the listings of ``companies`` for calls held on or after ``since``."""
    listings = get_listings_between(sources, since)
    company_ids = companies.select("companyid")
    return salted_join(
        listings, company_ids, ["companyid"], "left_semi", spread_by=["transcriptid"]
    )


def published_versions(sources: Sources, listings: DataFrame) -> DataFrame:
    """Return one row per company, call and published version, with its count of ``listings``."""
    published = listings.join(sources["transcript"], "transcriptid", "left_semi")
    return published.groupBy("companyid", "keydevid", "transcriptid").agg(
        count("*").alias("listings")
    )


def has_skewed_version(sources: Sources) -> bool:
    """Return whether any version has unusually many listings, as a placeholder id would."""
    return _max_rows_per_version(sources["transcript_detail"]) > MAX_ORDINARY_LISTINGS


def build_passage_candidates(
    passages: DataFrame, speakers: DataFrame, versions: DataFrame, crowded: bool
) -> DataFrame:
    """Join passages, without their text, to their single speaker row and each listing of their version.

    The listing join fans out passages. If a version is skewed (``crowded``), it is worth a shuffle to
    first deduplicate each version to one passage per position, since no other can be selected.
    """
    passages = passages.drop("componenttext")
    if not crowded:
        return passages.join(versions, "transcriptid").join(
            speakers, "transcriptcomponentid"
        )
    with_speakers = passages.join(speakers, "transcriptcomponentid")
    deduplicated = keep_first(
        with_speakers, ["transcriptid", "componentorder"], ["transcriptcomponentid"]
    )
    return deduplicated.join(versions, "transcriptid")


def get_latest_passages(sources: Sources, listings: DataFrame) -> DataFrame:
    """Select the statements of the listed calls: one row per company and component, without text.

    A passage without a speaker row is not eligible, and an older passage is kept wherever newer
    versions have no eligible one at its position. A version listed under several calls of one company
    is assigned to the lowest call id; ``copies`` counts the calls for which the passage was selected.
    """
    sources.check("transcript_detail", *TRANSCRIPT_SOURCES)
    passages, speakers = (
        sources["transcript_component"].drop("componenttext"),
        sources["component_person"],
    )
    is_skewed, max_version_passages, is_clustered, fits_bitmaps = run_concurrently(
        sources.spark,
        lambda: has_skewed_version(sources),
        lambda: _max_rows_per_version(passages),
        lambda: has_clustered_ids(speakers, "transcriptcomponentid"),
        lambda: can_use_bitmaps(speakers, "transcriptcomponentid"),
    )
    versions = published_versions(sources, listings)
    has_typical_distribution = (
        is_clustered and not is_skewed and max_version_passages <= MAX_ORDINARY_PASSAGES
    )
    if has_typical_distribution and not fits_bitmaps:
        # Orphaned speaker rows don't affect the result, but their outlier ids can each take up a bitmap.
        speakers = filter_by_id_range(speakers, passages, "transcriptcomponentid")
        fits_bitmaps = can_use_bitmaps(speakers, "transcriptcomponentid")
    if has_typical_distribution and fits_bitmaps:
        return select_latest_by_version(passages, speakers, versions)
    return select_latest_by_passage(passages, speakers, versions, is_skewed)


def select_latest_by_passage(
    passages: DataFrame, speakers: DataFrame, versions: DataFrame, crowded: bool
) -> DataFrame:
    """Select the latest passages by ranking all candidates per position. Handles sparse and skewed ids."""
    # Deduplication leaves the speakers sorted by passage id, so a merge join need not sort them again.
    speakers = keep_first(
        speakers, ["transcriptcomponentid"], SPEAKER_ATTRIBUTE_COLUMNS
    ).hint("merge")
    candidates = build_passage_candidates(
        passages, speakers, versions, crowded
    ).withColumnsRenamed(_STAGED_NAMES)
    latest = keep_first(
        candidates,
        ["keydevid", "companyid", POSITION_COLUMN],
        [desc("transcriptid"), COMPONENT_ID_COLUMN],
    )
    return _deduplicate_per_company(latest, *SPEAKER_ATTRIBUTE_COLUMNS)


def select_latest_by_version(
    passages: DataFrame, speakers: DataFrame, versions: DataFrame
) -> DataFrame:
    """Select the same rows as ``select_latest_by_passage`` while shuffling very few superseded passages.

    Each version encodes the positions of its eligible passages as bitmasks, and keeps those that no newer
    version of the call covers. The passage ids in ``speakers`` must be clustered and fit in bitmaps.
    """
    passages, speakers = (
        df.withColumnsRenamed(_STAGED_NAMES) for df in (passages, speakers)
    )
    position = coalesce(
        col(POSITION_COLUMN).cast("bigint"), lit(_NULL_POSITION_SENTINEL)
    )
    block_keys = ["transcriptid", "stretch"]
    bit_offset = pmod(position, 2**_POSITION_BLOCK_BITS).cast("int")
    position_bit = call_function("shiftleft", lit(1).cast("bigint"), bit_offset)
    with_blocks = passages.withColumn(
        "stretch", shiftright(position, _POSITION_BLOCK_BITS)
    )
    eligible = bitmap_semi_join(with_blocks, speakers, COMPONENT_ID_COLUMN)

    version_masks = (
        eligible.groupBy(block_keys)
        .agg(bit_or(position_bit).alias("offered"))
        .join(versions, "transcriptid")
    )
    version_window = Window.partitionBy("keydevid", "companyid", "stretch").orderBy(
        desc("transcriptid")
    )
    superseded_mask = bit_or("offered").over(
        version_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_mask = (
        col("offered").bitwiseAND(bitwise_not(zeroifnull(superseded_mask))).alias("won")
    )
    nonempty_blocks = version_masks.select(
        *block_keys, "companyid", "keydevid", latest_mask
    ).filter(col("won") != 0)
    measured = Measured(nonempty_blocks, statements=total(bit_count("won")))
    latest_blocks = measured.rows
    num_partitions = estimate_sort_partitions(passages, measured.measures["statements"])

    candidates = prefilter_by_keys(eligible, latest_blocks.select("transcriptid"))
    deduplicated = keep_first_within_blocks(
        shuffled(candidates, num_partitions, *block_keys),
        block_keys,
        POSITION_COLUMN,
        [COMPONENT_ID_COLUMN],
    )
    # A version may be selected for several calls of a company. Assign each passage to the lowest call id.
    call_window = Window.partitionBy(*block_keys, "companyid").orderBy(
        asc_nulls_last("keydevid")
    )
    preceding_mask = bit_or("won").over(
        call_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    following_masks = collect_list("won").over(
        call_window.rowsBetween(1, Window.unboundedFollowing)
    )
    assigned_mask = col("won").bitwiseAND(bitwise_not(zeroifnull(preceding_mask)))
    assigned_blocks = shuffled(latest_blocks, num_partitions, *block_keys).withColumns(
        {"kept": assigned_mask, "higher": following_masks}
    )
    call_count = (
        size(F.filter("higher", lambda mask: mask.bitwiseAND(position_bit) != 0)).cast(
            "bigint"
        )
        + 1
    )
    latest = (
        deduplicated.join(assigned_blocks, block_keys)
        .filter(col("kept").bitwiseAND(position_bit) != 0)
        .withColumn("copies", call_count)
    )
    passage_speakers = deduplicate_by_id_run(
        bitmap_semi_join(speakers, candidates, COMPONENT_ID_COLUMN),
        COMPONENT_ID_COLUMN,
        SPEAKER_ATTRIBUTE_COLUMNS,
        num_partitions,
    )
    statements = join_by_id_run(latest, passage_speakers, COMPONENT_ID_COLUMN)
    return statements.select(
        *_STATEMENT_COLUMNS, *SPEAKER_ATTRIBUTE_COLUMNS, "keydevid", "copies"
    )


def build_transcripts(sources: Sources, listings: DataFrame) -> Transcripts:
    """Derive the statements and speakers of the listed calls, for all companies at once."""
    return build_transcripts_from_passages(
        sources, get_latest_passages(sources, listings), listings
    )


def build_transcripts_from_passages(
    sources: Sources, passages: DataFrame, listings: DataFrame
) -> Transcripts:
    """Materialize a subset of ``get_latest_passages`` for ``listings`` and derive the transcripts from it."""
    measured = Measured(
        passages,
        first=F.min(COMPONENT_ID_COLUMN),
        last=F.max(COMPONENT_ID_COLUMN),
        maps=bitmap_count(COMPONENT_ID_COLUMN),
    )
    components = sources["transcript_component"].withColumnRenamed(
        "transcriptcomponentid", COMPONENT_ID_COLUMN
    )
    # Ids tend to increase over time, so a range filter lets the scan skip the files of unrelated calls.
    in_range = col(COMPONENT_ID_COLUMN).between(
        lit(measured.measures["first"]), lit(measured.measures["last"])
    )
    should_prefilter = measured.count >= MIN_FILTERED_PASSAGES and allows_broadcasts(
        sources.spark
    )
    return Transcripts(
        passages=measured.rows,
        participations=build_participations(measured.rows),
        participants=build_participants(measured.rows),
        texts=components.filter(in_range).select(COMPONENT_ID_COLUMN, "componenttext"),
        bad_ids=trace_bad_ids_to_companies(sources, measured.rows, listings),
        extent=(
            (measured.count, measured.measures["maps"]) if should_prefilter else None
        ),
    )


def build_transcripts_with_shared_texts(
    sources: Sources, selections: Sequence[Transcripts]
) -> list[Transcripts]:
    """Make several passage selections from ``sources`` share one texts DataFrame and partition count.

    A query over all their Statement nodes then shuffles each text once and reuses that shuffle in the joins.
    """
    component_ids = reduce(
        DataFrame.union,
        (selection.passages.select(COMPONENT_ID_COLUMN) for selection in selections),
    )
    num_ids, num_bitmaps = component_ids.agg(
        count("*"), bitmap_count(COMPONENT_ID_COLUMN)
    ).first()
    components = sources["transcript_component"].withColumnRenamed(
        "transcriptcomponentid", COMPONENT_ID_COLUMN
    )
    texts = components.select(COMPONENT_ID_COLUMN, "componenttext")
    if num_ids >= MIN_FILTERED_PASSAGES and allows_broadcasts(sources.spark):
        texts = filter_by_bitmap_or_bloom(texts, component_ids, num_ids, num_bitmaps)
    num_partitions = estimate_sort_partitions(texts, num_ids)
    return [
        replace(selection, texts=texts, extent=None, partitions=num_partitions)
        for selection in selections
    ]


def lookup_passage_texts(sources: Sources, passages: DataFrame) -> DataFrame:
    """Return the texts of a small, sparse set of ``passages``, possibly with a few false positives."""
    texts = sources["transcript_component"].select(
        "transcriptcomponentid", "componenttext"
    )
    return prefilter_by_keys(
        texts.toDF(COMPONENT_ID_COLUMN, "componenttext"),
        passages.select(COMPONENT_ID_COLUMN),
    )


def trace_bad_ids_to_companies(
    sources: Sources, passages: DataFrame, listings: DataFrame
) -> DataFrame | None:
    """Map invalid source ids to the companies whose statements they affect; return None if there are none.

    An invalid speaker or call id yields one row for each statement derived from its source row.
    An invalid passage id in a published version, or an invalid version id in ``listings``, may hide a
    statement and yields a row without a component id. An invalid position in a published version makes it
    impossible to tell which passage is superseded. Other invalid ids are ignored: their rows are superseded,
    outside the date range, or not attributable to a company.
    """
    affected_by_table = {}
    if (bad_ids := sources.bad_ids("transcript_component")) is not None:
        bad_speaker_ids = bad_ids.filter("column_name = 'transcriptpersonid'").drop(
            "transcriptid"
        )
        invalid_statements = passages.join(
            bad_speaker_ids, col(COMPONENT_ID_COLUMN) == col("transcriptcomponentid")
        )
        bad_passage_keys = bad_ids.filter(
            "column_name IN ('transcriptcomponentid', 'componentorder')"
        )
        renamed = bad_passage_keys.withColumnRenamed(
            "transcriptcomponentid", COMPONENT_ID_COLUMN
        )
        unresolved = renamed.join(published_versions(sources, listings), "transcriptid")
        affected_by_table["transcript_component"] = invalid_statements.unionByName(
            unresolved, allowMissingColumns=True
        )
    if (bad_ids := sources.bad_ids("transcript_detail")) is not None:
        bad_listing_ids = semi_join(
            bad_ids, listings, ["companyid", "keydevid", "transcriptid"]
        )
        bad_call_ids = bad_listing_ids.filter("column_name = 'keydevid'").drop(
            "keydevid"
        )
        invalid_statements = passages.filter(isnull("keydevid")).join(
            bad_call_ids, ["companyid", "transcriptid"]
        )
        unresolved = bad_listing_ids.filter("column_name = 'transcriptid'")
        affected_by_table["transcript_detail"] = invalid_statements.unionByName(
            unresolved, allowMissingColumns=True
        )
    columns = [
        "companyid",
        "transcriptid",
        COMPONENT_ID_COLUMN,
        "table_name",
        "column_name",
        "raw_value",
    ]
    return (
        materialize(
            union_with_label(affected_by_table, "table_name").select(columns).distinct()
        )
        if affected_by_table
        else None
    )


def prefilter_sources(sources: Sources, listings: DataFrame) -> Sources:
    """Prefilter passages and speaker rows to approximately those of ``listings``, before any shuffle."""
    sources.check(*TRANSCRIPT_SOURCES)
    passages = prefilter_by_ids(
        sources["transcript_component"], listings, "transcriptid"
    )
    speakers = prefilter_by_ids(
        sources["component_person"], passages, "transcriptcomponentid"
    )
    return sources.replacing(transcript_component=passages, component_person=speakers)


def first_appearances(passages: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each identified speaker's first statement per company and ``extra_keys``."""
    return keep_first(
        passages.filter(_has_identified_speaker()),
        ["companyid", PERSON_ID_COLUMN, *extra_keys],
        STATEMENT_ORDER,
    )


def build_participations(passages: DataFrame) -> DataFrame:
    """Return each call's speakers, with the name and type from their first statement in that call."""
    return first_appearances(passages, "keydevid").select(_APPEARANCE_COLUMNS)


def build_participants(passages: DataFrame) -> DataFrame:
    """Return each company's speakers, with the name, type and call of their first statement."""
    return first_appearances(passages).select(_APPEARANCE_COLUMNS)


def add_company_status(companies: DataFrame, transcripts: Transcripts) -> DataFrame:
    """Add each company's ``status`` and its counts of statements, participations and speakers."""
    person_id = when(_has_identified_speaker(), col(PERSON_ID_COLUMN)).alias("person")
    call_counts = transcripts.passages.groupBy(
        "companyid", person_id, "keydevid"
    ).count()
    person_counts = call_counts.groupBy("companyid", "person").agg(
        F.sum("count").alias("statements"), count("person").alias("participations")
    )
    company_counts = person_counts.groupBy("companyid").agg(
        F.sum("statements").alias("statements"),
        F.sum("participations").alias("participations"),
        count("person").alias("participants"),
    )
    failed = transcripts.failed_companies().withColumn("failed", lit(True))
    status = first_matching_condition(
        failed=col("failed"), no_data=isnull("statements"), loaded=lit(True)
    )
    count_columns = ["statements", "participations", "participants"]
    return (
        companies.join(company_counts, "companyid", "left")
        .join(failed, "companyid", "left")
        .select(*companies.columns, status.alias("status"), *count_columns)
        .fillna(0, count_columns)
    )


def _deduplicate_per_company(latest: DataFrame, *extra_columns: str) -> DataFrame:
    # The grouping columns after the first two are functionally dependent on the component id.
    grouped = latest.groupBy(*_STATEMENT_COLUMNS, *extra_columns)
    return grouped.agg(F.min("keydevid").alias("keydevid"), count("*").alias("copies"))


def _max_rows_per_version(df: DataFrame) -> int:
    return df.groupBy("transcriptid").count().agg(F.max("count")).first()[0] or 0


def _has_identified_speaker() -> Column:
    name, speaker_type = map(col, SPEAKER_ATTRIBUTE_COLUMNS)
    return (
        col(PERSON_ID_COLUMN).isNotNull() & name.isNotNull() & speaker_type.isNotNull()
    )
