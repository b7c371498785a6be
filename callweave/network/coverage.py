"""Company similarity and segmentation based on analyst coverage.

Analysts specialise, so companies covered by the same analysts tend to be in the same business, often
more closely than their industry codes suggest. *Similarity* here is Jaccard similarity: the number of
analysts that two companies share, divided by the number that cover either.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, greatest, least

from callweave.operators.connectivity import bipartite_core
from callweave.operators.joins import SMALL_SALT_BUCKETS, salted_join
from callweave.operators.propagation import propagate_labels
from callweave.operators.similarity import nearest_sets, similar_groups, similar_pairs
from callweave.operators.stacking import union_with_label
from callweave.plans.speakers import analysts_by_company
from callweave.sources.tables import Sources
from callweave.storage.scratch import materialize


def company_peers(spark: SparkSession, source_dir: str, *, peers: int = 5) -> DataFrame:
    """Find each company's nearest peers by shared analysts. The ranking is exact."""
    nearest = nearest_sets(analysts_by_company(Sources.at(spark, source_dir)), peers)
    return nearest.toDF(
        "companyid", "peer_companyid", "peer_rank", "shared_analysts", "similarity"
    )


def approx_similar_coverage(
    spark: SparkSession, source_dir: str, *, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Find the pairs of companies that are covered by largely the same analysts.

    An approximate result would be acceptable, but a high threshold leaves few enough candidates to
    check them all, so the result is exact.
    """
    pairs = similar_pairs(analysts_by_company(Sources.at(spark, source_dir)), threshold)
    ordered = pairs.select(least("a", "b"), greatest("a", "b"), "similarity")
    return ordered.toDF("company_a", "company_b", "similarity")


def coverage_communities(
    spark: SparkSession,
    source_dir: str,
    *,
    threshold: Fraction = Fraction(1, 5),
    iterations: int = 10
) -> DataFrame:
    """Detect market segments by label propagation among companies with similar coverage.

    Each company starts in its own community, then repeatedly adopts the most frequent label among
    itself and its neighbours. Ties go to the lowest label.
    """
    neighbourhoods = similar_groups(
        analysts_by_company(Sources.at(spark, source_dir)), threshold
    )
    companies = materialize(
        propagate_labels(neighbourhoods, iterations).toDF("companyid", "community")
    )
    sizes = companies.groupBy("community").agg(count("*").alias("community_size"))
    with_sizes = salted_join(
        companies,
        sizes,
        ["community"],
        spread_by=["companyid"],
        salts=SMALL_SALT_BUCKETS,
    )
    return with_sizes.select("companyid", "community", "community_size")


def analyst_coverage_core(
    spark: SparkSession,
    source_dir: str,
    *,
    min_companies: int = 4,
    min_analysts: int = 6
) -> DataFrame:
    """Select the densely covered companies and their analysts, as a panel for comparative studies.

    The panel is the bipartite core: the largest subgraph in which every analyst covers at least
    ``min_companies`` companies and every company has at least ``min_analysts`` analysts.
    """
    edges = analysts_by_company(Sources.at(spark, source_dir))
    core = bipartite_core(
        edges, {"analyst_id": min_companies, "companyid": min_analysts}
    )
    members = {
        member_type: core.groupBy(column).count().toDF("member_id", "core_degree")
        for member_type, column in (("analyst", "analyst_id"), ("company", "companyid"))
    }
    return union_with_label(members, "member_type")
