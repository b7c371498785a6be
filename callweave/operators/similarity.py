"""Exact set similarity joins that avoid comparing every pair of sets with a shared member.

Sets are given as distinct ``(owner, member)`` rows and are never collected into arrays, so they
can be of any size. All joins order each set from its least to its most frequent member and
generate candidates from a prefix only (the prefix filter of Chaudhuri et al., 2006, and Xiao
et al., 2008). The frequent members in the suffix, which would cause a quadratic number of pairs,
are looked up afterwards for the candidate pairs only.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from callweave.operators.joins import (
    SMALL_SALT_BUCKETS,
    look_up,
    salted_join,
    tiled_join,
)
from callweave.operators.ranking import top_k
from callweave.operators.sequence import (
    RunningAggregate,
    with_running_aggregates,
    number_rows,
    running_sum,
    running_xor,
)
from callweave.storage.scratch import Measured, materialize

MAX_RARE_FREQUENCY = 32

# A set is identified by two independent 64-bit hashes, each XORed over its members.
_FINGERPRINT_COLUMNS = ("fingerprint_1", "fingerprint_2")
_PAIR_COLUMNS = ["a", "b", "size_a", "size_b"]


class Neighbourhoods(NamedTuple):
    """A similarity graph stored as links between groups, which avoids enumerating the pairs."""

    memberships: DataFrame
    """``owner`` and ``group``. An owner belongs to multiple groups."""
    links: DataFrame
    """Groups ``src`` and ``dst``, in both directions. Every owner in one is similar to every owner in the other."""


def similar_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the owners ``a`` and ``b``, once per pair, whose Jaccard ``similarity`` is at least ``threshold``."""
    members = materialize(_with_suffix_aggregates(sets, later=running_sum(lit(1))))
    candidates = _candidate_pairs(_prefix_filter(members, threshold), threshold).filter(
        col("a") != col("b")
    )
    overlaps = (
        _find_shared_members(candidates, members, members)
        .groupBy(*_PAIR_COLUMNS)
        .count()
    )
    overlap = col("count")
    similarity = (overlap / _union_size(overlap)).alias("similarity")
    return overlaps.filter(_meets_threshold(overlap, threshold)).select(
        "a", "b", similarity
    )


def similar_groups(sets: DataFrame, threshold: Fraction) -> Neighbourhoods:
    """Return the same pairs as ``similar_pairs``, plus self-pairs, encoded as linked groups.

    Counting the shared members of two similar sets from the most frequent, the overlap reaches the
    threshold at exactly one member. This depends only on the set sizes and their suffixes after that
    member, so sets that agree on these form a group and exactly one link covers each pair. A million
    small sets that are all similar through one frequent member reduce to a few groups and links.
    """
    members = materialize(
        _with_suffix_aggregates(
            sets, later=running_sum(lit(1)), **_suffix_fingerprint()
        )
    )
    prefixes = _prefix_filter(members, threshold)
    group_cols = ["member", "size", "later", *_FINGERPRINT_COLUMNS]
    representatives = materialize(
        prefixes.groupBy(*group_cols).agg(F.min("owner").alias("owner"))
    )

    shared_members = _find_shared_members(
        _candidate_pairs(representatives, threshold), members, members, "later"
    )
    overlap = col("shared")
    threshold_crossings = number_rows(
        shared_members, ["a", "b"], ["later"], "shared"
    ).filter(
        _meets_threshold(overlap, threshold) & ~_meets_threshold(overlap - 1, threshold)
    )
    for side in ("a", "b"):
        representative_keys = representatives.select("member", col("owner").alias(side))
        threshold_crossings = threshold_crossings.join(
            representative_keys, ["member", side], "left_semi"
        )

    def build_group_key(representative_col: str) -> Column:
        return struct("member", col(representative_col).alias("head"))

    directions = (
        struct(build_group_key(src).alias("src"), build_group_key(dst).alias("dst"))
        for src, dst in ("ab", "ba")
    )
    group_lookup = representatives.withColumnRenamed("owner", "head")
    grouped = salted_join(
        prefixes,
        group_lookup,
        group_cols,
        spread_by=["owner"],
        salts=SMALL_SALT_BUCKETS,
    )
    return Neighbourhoods(
        memberships=materialize(
            grouped.select("owner", build_group_key("head").alias("group"))
        ),
        links=materialize(
            threshold_crossings.select(inline(array_distinct(array(*directions))))
        ),
    )


def nearest_sets(sets: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest neighbours of each ``owner`` by Jaccard similarity.

    Columns are ``owner``, ``peer``, ``rank``, ``shared`` and ``similarity``. Ties go to the lower
    peer, and disjoint sets are never peers.

    Low-frequency members are joined in full, which is linear in the input and gives each owner a
    lower bound on its top-k similarity. A *hub*, or high-frequency member, is then joined only where
    the set sizes and the suffixes after the hub allow a pair to reach that bound.
    """
    frequency = col("frequency")
    is_hub = frequency > MAX_RARE_FREQUENCY
    hub_share = try_divide(F.sum(when(is_hub, frequency)), F.sum(frequency))
    members = Measured(
        _with_size(_with_frequency(sets)), hub_share=zeroifnull(hub_share)
    )
    # Handling hubs separately is not worth the extra stages if they would at most double the matches.
    separate_hubs = members.measures["hub_share"] > 0.5
    join_input = members.rows.filter((frequency > 1) & ~(is_hub & lit(separate_hubs)))
    overlaps = (
        _join_on_member(join_input, join_input, "size")
        .filter(_a_precedes_b("size"))
        .groupBy(*_PAIR_COLUMNS)
        .count()
    )
    if separate_hubs:
        overlaps = _add_hub_overlaps(overlaps, members.rows.filter(is_hub), k)
    return _top_k_peers(overlaps, k)


def multi_member_overlaps(sets: DataFrame) -> DataFrame:
    """Return ``a``, ``b`` and each shared ``member`` for all owner pairs that share at least two.

    ``a`` is the lower owner. Some pairs that share only one member are included, so filter by count
    before use. Of any two shared members, at least one is not the most frequent in either set, so the
    join can skip each set's most frequent member. A single huge group therefore produces no pairs.
    """
    with_frequency = _with_frequency(sets)
    last_members = with_frequency.groupBy("owner").agg(
        F.max(struct("frequency", "member")).alias("end")
    )
    members = materialize(
        salted_join(
            with_frequency,
            last_members,
            ["owner"],
            spread_by=["member"],
            salts=SMALL_SALT_BUCKETS,
        )
    )
    is_last_member = col("member") == col("end.member")
    prefixes = members.filter(~is_last_member)
    # The last member of a sorts no later than that of b, so it is the only shared member the join can miss.
    matches = _join_on_member(prefixes, prefixes, "end").filter(_a_precedes_b("end"))
    prefix_matches = materialize(matches.select("a", "b", "member"))
    suffix_matches = _find_shared_members(
        prefix_matches.select("a", "b").distinct(),
        members.filter(is_last_member),
        members,
    )
    return prefix_matches.unionByName(suffix_matches).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b"), "member"
    )


def _with_frequency(sets: DataFrame) -> DataFrame:
    members = materialize(sets.toDF("owner", "member"))
    frequencies = members.groupBy("member").agg(F.count("*").alias("frequency"))
    return salted_join(
        members, frequencies, ["member"], spread_by=["owner"], salts=SMALL_SALT_BUCKETS
    )


def _with_size(members: DataFrame) -> DataFrame:
    sizes = members.groupBy("owner").agg(F.count("*").alias("size"))
    return look_up(members, "owner", sizes, spread_by="member")


def _with_suffix_aggregates(
    sets: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    """Add the set's ``size`` and ``aggregates`` over each row's suffix, the set's more frequent members."""
    return with_running_aggregates(
        _with_size(_with_frequency(sets)),
        ["owner"],
        _descending_frequency_order(),
        **aggregates,
    )


def _descending_frequency_order() -> list[Column]:
    return [desc("frequency"), desc("member")]


def _top_k_peers(overlaps: DataFrame, k: int) -> DataFrame:
    directions = (
        struct(col(owner).alias("owner"), col(peer).alias("peer"))
        for owner, peer in ("ab", "ba")
    )
    overlap = col("count")
    scored = overlaps.select(
        inline(array(*directions)),
        overlap.alias("shared"),
        (overlap / _union_size(overlap)).alias("similarity"),
    )
    ranked = top_k(scored, ["owner"], [desc("similarity"), "peer"], k, "rank")
    return ranked.select("owner", "peer", "rank", "shared", "similarity")


def _add_hub_overlaps(rare_overlaps: DataFrame, hubs: DataFrame, k: int) -> DataFrame:
    """Add shared hubs to the overlap counts, plus the hub-only pairs that could rank in the top ``k``.

    Among sets with the same hub and the same suffix after it, the smallest are the most similar to any
    set whose rarest shared member is that hub, so only ``k + 1`` of them are kept as candidates. They
    also make good initial candidates for each other.
    """
    aggregates = {"later": running_sum(lit(1)), **_suffix_fingerprint()}
    hubs = materialize(
        with_running_aggregates(
            hubs, ["owner"], _descending_frequency_order(), **aggregates
        )
    )
    suffix_key = ["member", *_FINGERPRINT_COLUMNS]
    log_size_bins = (
        floor(2 * log2(count)) for count in (col("size"), col("later") + 1)
    )
    smallest_sets = top_k(hubs, suffix_key, ["size", "owner"], k + 1, "place")
    candidates = materialize(
        smallest_sets.withColumn("shelf", xxhash64("member", *log_size_bins))
    )
    seed_pairs = salted_join(
        _select_join_side(hubs, "b", suffix_key),
        _select_join_side(candidates, "a", suffix_key),
        suffix_key,
        spread_by=["b"],
        salts=SMALL_SALT_BUCKETS,
    )
    initial_overlaps = materialize(
        _with_shared_hubs(rare_overlaps.union(_unscored_pairs(seed_pairs)), hubs)
    )

    # Identical suffixes are already handled, so two of the same length differ in at least one member.
    max_overlap = least("later_a", "later_b") + (col("later_a") != col("later_b")).cast(
        "int"
    )
    can_reach_top_k = (max_overlap > 0) & (
        max_overlap / _union_size(least(max_overlap, "size_a")) >= zeroifnull("bar")
    )
    lower_bounds = (
        _top_k_peers(initial_overlaps, k)
        .filter(col("rank") == k)
        .select("owner", col("similarity").alias("bar"))
    )
    queries = look_up(
        _select_join_side(hubs, "b", ["member"]),
        "b",
        lower_bounds,
        "left",
        spread_by="member",
    )
    # ``shelf`` buckets a hub's candidates by approximate set size and suffix length, so most are pruned in bulk.
    bucket_bounds = candidates.groupBy("member", "shelf").agg(
        F.min("size").alias("size_a"), F.max("later").alias("later_a")
    )
    probes = (
        look_up(queries, "member", bucket_bounds, spread_by="b")
        .filter(can_reach_top_k)
        .drop("size_a", "later_a")
    )
    matches = tiled_join(
        _select_join_side(candidates, "a", ["shelf"]),
        materialize(probes),
        "shelf",
        "a",
        "b",
    )
    new_pairs = _unscored_pairs(matches.filter(can_reach_top_k)).join(
        initial_overlaps, ["a", "b"], "left_anti"
    )
    return initial_overlaps.union(_with_shared_hubs(new_pairs, hubs))


def _select_join_side(df: DataFrame, side: str, key_cols: list[str]) -> DataFrame:
    return df.select(*key_cols, "owner", "size", "later").toDF(
        *key_cols, side, f"size_{side}", f"later_{side}"
    )


def _unscored_pairs(matches: DataFrame) -> DataFrame:
    """Return the matches excluding self-pairs, with the smaller set as ``a`` and a ``count`` of zero."""
    set_structs = [
        struct(col(f"size_{side}").alias("size"), col(side).alias("owner"))
        for side in "ab"
    ]
    a = least(*set_structs)
    b = greatest(*set_structs)
    non_self_matches = matches.filter(col("a") != col("b"))
    return non_self_matches.select(
        a["owner"], b["owner"], a["size"], b["size"], lit(0)
    ).toDF(*_PAIR_COLUMNS, "count")


def _with_shared_hubs(pairs: DataFrame, hubs: DataFrame) -> DataFrame:
    pairs = materialize(
        pairs.groupBy(*_PAIR_COLUMNS).agg(F.sum("count").alias("count"))
    )
    shared_hubs = _find_shared_members(pairs.select(_PAIR_COLUMNS), hubs, hubs).select(
        *_PAIR_COLUMNS, lit(1)
    )
    return (
        pairs.union(shared_hubs)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("count").alias("count"))
    )


def _suffix_fingerprint() -> dict[str, RunningAggregate]:
    return {
        name: running_xor(xxhash64(lit(name), "member"))
        for name in _FINGERPRINT_COLUMNS
    }


def _prefix_filter(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep each set's prefix: the members that, together with their suffix, can still reach the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return members.filter(
        (col("later") + 1) * threshold.denominator >= col("size") * threshold.numerator
    )


def _candidate_pairs(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs that could meet the threshold, with set ``a`` no larger than set ``b``.

    The overlap of two sets is bounded by their rarest shared member plus the shorter suffix after it.
    """
    is_ordered = _a_precedes_b("size") | (col("a") == col("b"))
    can_meet_threshold = _meets_threshold(least("later_a", "later_b") + 1, threshold)
    return (
        _join_on_member(prefixes, prefixes, "size", "later")
        .filter(is_ordered & can_meet_threshold)
        .select(_PAIR_COLUMNS)
        .distinct()
    )


def _join_on_member(left: DataFrame, right: DataFrame, *columns: str) -> DataFrame:
    """Join owners ``a`` and ``b`` on ``member``, suffixing each side's ``columns`` with ``_a`` or ``_b``."""

    def select_side(df: DataFrame, side: str) -> DataFrame:
        suffixed_cols = (f"{column}_{side}" for column in columns)
        return df.select("member", "owner", *columns).toDF(
            "member", side, *suffixed_cols
        )

    return tiled_join(
        select_side(left, "a"), select_side(right, "b"), "member", "a", "b"
    )


def _find_shared_members(
    pairs: DataFrame, members_of_a: DataFrame, members: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one row per pair and ``member`` in ``members_of_a`` that also belongs to ``b``.

    Callers pass the side with fewer members as ``a``, so a huge set is probed but never expanded.
    """
    probes = look_up(
        pairs, "a", members_of_a.select("owner", "member", *extra_cols), spread_by="b"
    )
    members_of_b = members.select(col("owner").alias("b"), "member")
    return salted_join(
        probes,
        members_of_b,
        ["b", "member"],
        "left_semi",
        spread_by=["a"],
        salts=SMALL_SALT_BUCKETS,
    )


def _meets_threshold(overlap: Column, threshold: Fraction) -> Column:
    return overlap * threshold.denominator >= _union_size(overlap) * threshold.numerator


def _union_size(overlap: Column) -> Column:
    return col("size_a") + col("size_b") - overlap


def _a_precedes_b(column: str) -> Column:
    value_a = col(f"{column}_a")
    value_b = col(f"{column}_b")
    return (value_a < value_b) | ((value_a == value_b) & (col("a") < col("b")))
