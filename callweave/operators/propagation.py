"""Iterative message-passing graph algorithms."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from callweave.functions.conditions import total
from callweave.operators.connectivity import symmetrize_edges
from callweave.operators.joins import (
    hash_bucket,
    explode_buckets,
    look_up,
    get_shuffle_partitions,
)
from callweave.operators.keys import assign_ids
from callweave.operators.similarity import Neighbourhoods
from callweave.storage.scratch import Measured, materialize

ARCS_PER_SLICE = 10_000
_STEPS_PER_CHECKPOINT = 5
_MIN_ARCS_PER_TASK = 100_000
_ROUTE = ["sender", "slice"]


class Network:
    """An undirected graph, partitioned and cached for repeated message passing.

    Each node's ``key``, which may be of any type, is mapped to a compact integer id, ``node``. The
    arcs of a high-degree node are split into slices and its value is replicated to each, so no task
    handles more than about ``arcs_per_slice`` arcs of one node. Other nodes incur no overhead.
    """

    def __init__(self, arcs: DataFrame, arcs_per_slice: int = ARCS_PER_SLICE):
        """Build the graph from ``src``, ``dst`` and any extra columns, with each edge in both directions."""
        self._arcs_per_slice = arcs_per_slice
        degrees = arcs.groupBy(col("src").alias("key")).agg(count("*").alias("degree"))
        nodes = assign_ids(degrees, ["key"]).withColumnRenamed("id", "node")
        measured_nodes = Measured(
            nodes, arcs=total("degree"), hubs=count_if(self._slices() > 1)
        )
        self._arc_count = measured_nodes.measures["arcs"]
        self._hub_count = measured_nodes.measures["hubs"]
        self.nodes = measured_nodes.rows
        self.node_count = measured_nodes.count
        extra_cols = [name for name in arcs.columns if name not in ("src", "dst")]
        with_sender = look_up(
            arcs, "src", self.nodes.toDF("src", "degree", "sender"), spread_by="dst"
        )
        sliced_arcs = materialize(
            look_up(
                with_sender,
                "dst",
                self.nodes.toDF("dst", "receiver_degree", "receiver"),
                spread_by="sender",
            )
            .withColumn("slice", hash_bucket(["receiver"], self._slices()))
            .select("sender", "slice", "receiver", "receiver_degree", *extra_cols)
        )
        # Caching this layout avoids shuffling and sorting the arcs again. Lost partitions are rebuilt from storage.
        self._arcs = self._laid_out(sliced_arcs).persist()
        # Spark only knows the partitioning and sort order once the cache is populated.
        self._arcs.count()

    @classmethod
    def of_edges(
        cls, edges: DataFrame, arcs_per_slice: int = ARCS_PER_SLICE
    ) -> "Network":
        """Build a network from undirected ``(src, dst)`` edges, each listed once."""
        return cls(symmetrize_edges(materialize(edges)), arcs_per_slice)

    def send(self, state: DataFrame) -> DataFrame:
        """Send each node's values to all its neighbours.

        ``state`` has ``node``, ``degree`` and the value columns. The result has one row per arc, with the
        receiver's ``node`` and ``degree``, the sender's values and the arc's extra columns.
        """
        replicated = state.withColumn("slice", explode_buckets(self._slices()))
        senders = replicated.withColumnRenamed("node", "sender").drop("degree")
        messages = self._arcs.join(senders, _ROUTE).drop(*_ROUTE)
        return messages.withColumnsRenamed(
            {"receiver": "node", "receiver_degree": "degree"}
        )

    def finish(self, state: DataFrame) -> DataFrame:
        """Materialize the final state with ``key`` in place of ``node`` and ``degree``, and unpersist the arcs."""
        try:
            return materialize(
                self.nodes.select("node", "key")
                .join(state, "node")
                .drop("node", "degree")
            )
        finally:
            self._arcs.unpersist()

    def _laid_out(self, arcs: DataFrame) -> DataFrame:
        num_partitions = min(
            get_shuffle_partitions(arcs), self._arc_count // _MIN_ARCS_PER_TASK + 2
        )
        return arcs.repartition(num_partitions, *_ROUTE).sortWithinPartitions(*_ROUTE)

    def _slices(self) -> Column:
        return ceil(col("degree") / self._arcs_per_slice)


class BundledNetwork(Network):
    """A network that shuffles wide values, such as vectors, once per node and bundle instead of per arc.

    Each arc has an integer ``bundle``; if it is null, the arc joins another bundle of its sender. A value is
    shuffled once to each bundle containing its node's arcs and only then replicated per arc, so a downstream
    aggregation shuffles one row per receiver and bundle. Bundle assignment does not affect the result, but
    bundles that share fewer nodes shuffle less. Adaptive execution splits bundles too large for one task.
    """

    def send(self, state: DataFrame) -> DataFrame:
        replicated = (
            state.withColumn("slice", explode_buckets(self._slices()))
            if self._hub_count
            else state
        )
        senders = replicated.withColumnRenamed("node", "sender").drop("degree")
        bundled = (
            self._arcs.join(senders, self._route())
            .drop(*_ROUTE)
            .hint("rebalance", "bundle")
        )
        messages = bundled.select(
            inline("arcs"), *bundled.drop("bundle", "arcs").columns
        )
        return messages.withColumnsRenamed(
            {"receiver": "node", "receiver_degree": "degree"}
        )

    def _laid_out(self, arcs: DataFrame) -> DataFrame:
        partition_cols = self._route()
        arc = struct(*arcs.drop(*_ROUTE, "bundle").columns)
        bundle = coalesce(
            "bundle", F.min("bundle").over(Window.partitionBy(partition_cols)), "sender"
        )
        partitioned = arcs.repartition(
            get_shuffle_partitions(arcs), *partition_cols
        ).withColumn("bundle", bundle)
        bundled = partitioned.groupBy(*partition_cols, "bundle").agg(
            collect_list(arc).alias("arcs")
        )
        return bundled.sortWithinPartitions(partition_cols)

    def _route(self) -> list[str]:
        """Return the join key. Without slices, state grouped by ``node`` is already co-partitioned with the arcs."""
        return _ROUTE if self._hub_count else ["sender"]


def repeat(
    step: Callable[[DataFrame], DataFrame], state: DataFrame, iterations: int
) -> DataFrame:
    """Apply ``step`` repeatedly, checkpointing the state periodically to truncate its lineage."""
    checkpoint = None
    for iteration in range(iterations):
        if iteration and iteration % _STEPS_PER_CHECKPOINT == 0:
            checkpoint = checkpoint.advance(state) if checkpoint else Measured(state)
            state = checkpoint.rows
        state = step(state)
    return state


def pagerank(network: Network, iterations: int, damping: float) -> DataFrame:
    """Return each ``key`` with its PageRank ``score`` after ``iterations`` steps from a uniform distribution."""
    uniform_score = 1 / max(network.node_count, 1)

    def update_scores(scores: DataFrame) -> DataFrame:
        contributions = scores.withColumn("score", col("score") / col("degree"))
        score = (1 - damping) * uniform_score + damping * F.sum("score")
        return (
            network.send(contributions)
            .groupBy("node", "degree")
            .agg(score.alias("score"))
        )

    initial_scores = network.nodes.select(
        "node", "degree", lit(uniform_score).alias("score")
    )
    return network.finish(repeat(update_scores, initial_scores, iterations))


def propagate_labels(neighbourhoods: Neighbourhoods, iterations: int) -> DataFrame:
    """Return each ``owner`` with its ``label`` after ``iterations`` rounds of label propagation.

    Each owner starts with its own id. In each round, all owners synchronously adopt the most frequent
    label in their neighbourhood, with ties going to the lowest. Votes are aggregated per group before
    being propagated, so neighbour pairs are never enumerated.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    memberships, links = neighbourhoods
    linked_groups = links.select("src").toDF("group").distinct()
    senders = look_up(
        memberships, "group", linked_groups, "left_semi", spread_by="owner"
    )
    incoming_links = links.select("dst", col("src").alias("group"))
    receivers = look_up(
        memberships.toDF("owner", "dst"), "dst", incoming_links, spread_by="owner"
    )

    def build_key(node_type: str) -> Column:
        """Build a node key. Owners and groups share one network, so only the ``node_type`` field is set."""
        fields = (
            when(lit(name == node_type), col(name)).alias(name)
            for name in ("owner", "group")
        )
        return struct(*fields)

    arcs = senders.select(build_key("owner"), build_key("group")).union(
        receivers.select(build_key("group"), build_key("owner"))
    )
    network = Network(materialize(arcs.toDF("src", "dst")))

    def propagate_min_label(state: DataFrame) -> DataFrame:
        return (
            network.send(state)
            .groupBy("node", "degree")
            .agg(F.min("label").alias("label"))
        )

    def propagate_votes(state: DataFrame) -> DataFrame:
        return (
            network.send(state)
            .groupBy("node", "degree", "label")
            .agg(F.sum("votes").alias("votes"))
        )

    def update_labels(state: DataFrame) -> DataFrame:
        votes_by_node = propagate_votes(
            propagate_votes(state.withColumn("votes", lit(1)))
        ).groupBy("node", "degree")
        return votes_by_node.agg(
            F.min(struct(-col("votes"), "label"))["label"].alias("label")
        )

    initial_labels = network.nodes.select(
        "node", "degree", col("key.owner").alias("label")
    ).dropna()
    # Initial labels are all distinct, so the first round is always a tie and needs no vote count.
    labels = repeat(
        update_labels,
        propagate_min_label(propagate_min_label(initial_labels)),
        iterations - 1,
    )
    return network.finish(labels).select("key.owner", "label")
