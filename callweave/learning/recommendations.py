"""Recommendations for the companies an analyst is likely to cover next."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    struct,
    try_divide,
)

from callweave.operators.joins import look_up, salted_join
from callweave.operators.ranking import top_k
from callweave.operators.sequence import number_rows
from callweave.operators.similarity import nearest_sets
from callweave.operators.stacking import union_with_label
from callweave.plans.speakers import build_coverage
from callweave.session import run_concurrently
from callweave.sources.tables import Sources
from callweave.storage.scratch import materialize
from callweave.storage.warehouse import Warehouse

_MIN_COMPANIES = 3


def recommend_analyst_coverage(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    suggestions: int = 10,
    neighbours: int = 30,
) -> DataFrame:
    """Recommend the companies most similar to those each analyst already covers.

    Uses item-based collaborative filtering: each covered company casts similarity-weighted votes for
    its ``neighbours`` nearest neighbours, and the most popular companies fill any remaining slots.
    Each analyst's most recently added company is held out for evaluation. The hit rate on those
    companies is stored alongside that of a popularity baseline.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    coverage = materialize(
        build_coverage(Sources.at(spark, source_dir)).drop("calls", "last_date")
    )
    analysts = materialize(
        coverage.groupBy("analyst_id")
        .agg(
            F.max(struct("first_date", "companyid"))["companyid"].alias(
                "held_out_companyid"
            ),
            count("*").alias("companies"),
        )
        .filter(col("companies") >= _MIN_COMPANIES)
    )
    coverage_keys = ["analyst_id", "companyid"]
    held_out_df = analysts.select("analyst_id", "held_out_companyid")
    train_df = materialize(
        coverage.select(coverage_keys).join(
            held_out_df.toDF(*coverage_keys), coverage_keys, "left_anti"
        )
    )

    neighbour_votes, popular_candidates = run_concurrently(
        spark,
        lambda: _compute_neighbour_votes(train_df, neighbours),
        lambda: _get_popular_candidates(train_df, analysts, suggestions),
    )
    candidates = materialize(
        neighbour_votes.unionByName(popular_candidates, allowMissingColumns=True)
        .groupBy(*coverage_keys)
        .agg(
            F.round(F.sum("similarity"), 9).alias("votes"),
            F.min("popularity").alias("popularity"),
        )
        .join(train_df, coverage_keys, "left_anti")
    )

    def select_top_candidates(*order_by) -> DataFrame:
        ranked = top_k(
            candidates,
            ["analyst_id"],
            [*order_by, "companyid"],
            suggestions,
            "suggestion_rank",
        )
        return ranked.select("analyst_id", "suggestion_rank", "companyid").join(
            held_out_df, "analyst_id"
        )

    recommendations = warehouse.publish(
        "research/coverage_suggestions",
        select_top_candidates(desc("votes"), "popularity"),
    )
    results_by_method = {
        "similar_companies": recommendations,
        "most_followed": select_top_candidates("popularity"),
    }
    report = union_with_label(
        {
            method: _compute_hit_rate(analysts, df)
            for method, df in results_by_method.items()
        },
        "method",
    )
    warehouse.report("coverage_hit_rate", report)
    return recommendations


def _compute_neighbour_votes(train_df: DataFrame, num_neighbours: int) -> DataFrame:
    neighbours = materialize(
        nearest_sets(train_df.select("companyid", "analyst_id"), num_neighbours)
    )
    votes = look_up(train_df, "companyid", neighbours, spread_by="analyst_id")
    return votes.select("analyst_id", col("peer").alias("companyid"), "similarity")


def _get_popular_candidates(
    train_df: DataFrame, analysts: DataFrame, num_suggestions: int
) -> DataFrame:
    """Return enough of the most popular companies to give each analyst ``num_suggestions`` new ones."""
    analyst_counts = train_df.groupBy("companyid").count()
    popularity_ranking = number_rows(
        analyst_counts, [], [desc("count"), "companyid"], "popularity"
    ).drop("count")
    top_ranks = analysts.select(
        "analyst_id", explode(sequence(lit(1), lit(num_suggestions)))
    )
    # Companies an analyst already covers are filtered out later, so add one extra rank for each.
    extra_ranks = number_rows(
        train_df, ["analyst_id"], ["companyid"], "popularity", start=num_suggestions + 1
    )
    candidate_ranks = extra_ranks.select("analyst_id", "popularity").union(top_ranks)
    return salted_join(
        candidate_ranks, popularity_ranking, ["popularity"], spread_by=["analyst_id"]
    )


def _compute_hit_rate(analysts: DataFrame, recommendations: DataFrame) -> DataFrame:
    hits = recommendations.filter(col("companyid") == col("held_out_companyid"))
    return analysts.join(
        hits.select("analyst_id", "suggestion_rank"), "analyst_id", "left"
    ).agg(
        count("*").alias("analysts"),
        try_divide(count("suggestion_rank"), count("*")).alias("hit_rate"),
    )
