"""Iterative message passing along arcs, the basis of most link graph analyses.

Arcs are rows with ``src`` and ``dst`` columns; a state DataFrame has one row per ``node``. The arcs
are by far the larger side of the join, so they are partitioned once and each hop shuffles only the
state.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup, union_by_name
from footfall.runtime import materialize, materialize_and_measure, settings

FEWEST_ARCS_PER_TASK = 10_000
MOST_ARCS_PER_TASK = 2_000_000
_HOPS_PER_JOB = 3

Combine = Callable[[Column, Column], Column]

# Reuse one generated class across hops, and skip constraint propagation, which is expensive on
# long query plans.
_REPEATED_STAGES = {
    "spark.sql.codegen.useIdInClassName": False,
    "spark.sql.constraintPropagation.enabled": False,
}


@dataclass(frozen=True)
class PartitionedGraph:
    """Arcs partitioned by source for repeated joins. Hub arcs are salted across all partitions."""

    arcs: DataFrame
    hubs: Sequence[object]
    partitions: int

    def send(self, state: DataFrame) -> DataFrame:
        """Join each node's state to its outgoing arcs, returning the destination as ``node``."""
        src_state = state.withColumnRenamed("node", "src")
        join_keys = ["src"]
        if self.hubs:
            last_shard = F.when(
                F.col("src").isin(self.hubs), self.partitions - 1
            ).otherwise(0)
            src_state = src_state.withColumn(
                "shard", F.explode(F.sequence(F.lit(0), last_shard))
            )
            join_keys.append("shard")
        joined = self.arcs.join(src_state.hint("shuffle_hash"), join_keys)
        return joined.withColumnRenamed("dst", "node")

    def gather(self, state: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate incoming messages into the next state, omitting nodes that receive none."""
        return self.send(state).groupBy("node").agg(*aggregates)


@contextmanager
def network(arcs: DataFrame) -> Iterator[PartitionedGraph]:
    """Materialize arcs, partition them by source and cache them for the duration of the context.

    Within the context, the shuffle partition count matches that of the arcs and automatic
    broadcast joins are disabled, so a chain of hops runs as one job with co-partitioned stages.
    A hub is a skewed node with more arcs than an average partition, so there are fewer hubs than
    partitions. Hub detection is skipped if the graph is too small to use all cores.
    """
    spark = arcs.sparkSession
    arcs, (size,) = materialize_and_measure(arcs, F.count("*"))
    num_partitions, hubs = _plan_partitions_and_hubs(arcs, size, "src")

    partition_keys = ["src"]
    if hubs:
        shard = F.when(
            F.col("src").isin(hubs), F.pmod(F.hash("dst"), F.lit(num_partitions))
        )
        arcs = arcs.withColumn("shard", shard.otherwise(0))
        partition_keys = ["src", "shard"]

    spark_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": num_partitions,
        **_REPEATED_STAGES,
    }
    with settings(spark, spark_conf):
        cached_arcs = arcs.repartition(num_partitions, *partition_keys).persist()
        try:
            yield PartitionedGraph(cached_arcs, hubs, num_partitions)
        finally:
            cached_arcs.unpersist()


def _plan_partitions_and_hubs(arcs: DataFrame, size: int, end: str) -> tuple[int, list]:
    """Return the partition count for ``size`` arcs and the hubs (skewed keys) in column ``end``."""
    num_cores = arcs.sparkSession.sparkContext.defaultParallelism
    usable_cores = min(num_cores, math.ceil(size / FEWEST_ARCS_PER_TASK))
    num_partitions = max(1, usable_cores, math.ceil(size / MOST_ARCS_PER_TASK))
    if num_partitions < num_cores:
        return num_partitions, []
    skewed_keys = (
        arcs.groupBy(end).count().filter(F.col("count") > size / num_partitions)
    )
    return num_partitions, [row[end] for row in skewed_keys.collect()]


@dataclass(frozen=True)
class DestinationPartitionedGraph:
    """Arcs partitioned by destination, so incoming messages are aggregated locally.

    Each row of ``nodes`` has a partition ID, ``block``, and the IDs of the partitions that hold its
    outgoing arcs, ``readers``. Arcs into a hub are spread across all partitions to avoid skew.
    """

    arcs: DataFrame
    nodes: DataFrame
    hubs: Sequence[object]
    blocks: int

    def gather(
        self, state: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Join each node to the aggregate of its incoming messages.

        A state row is shuffled once to each of its ``readers``, regardless of the number of arcs.
        ``aggregate_fn`` receives rows in the format of :meth:`PartitionedGraph.send`. If it always
        groups by ``node`` and ``block``, it shuffles only the partial aggregates of hubs.
        """
        src_state = state.withColumn("block", F.explode("readers")).drop("readers")
        src_state = src_state.withColumnRenamed("node", "src").repartitionById(
            self.blocks, "block"
        )
        messages = self.arcs.join(src_state.hint("shuffle_hash"), ["block", "src"])
        messages = messages.withColumnRenamed("dst", "node")
        splits = [(messages, self.nodes)]
        if self.hubs:
            is_hub = F.col("node").isin(self.hubs)
            hub_messages = messages.filter(is_hub).withColumn(
                "block", _block("node", self.blocks)
            )
            splits = [
                (messages.filter(~is_hub), self.nodes),
                (hub_messages, self.nodes.filter(is_hub)),
            ]
        join_keys = ["block", "node"]
        return union_by_name(
            *(
                aggregate_fn(df).join(nodes.hint("shuffle_hash"), join_keys)
                for df, nodes in splits
            )
        )


@contextmanager
def inboxes(arcs: DataFrame, nodes: DataFrame) -> Iterator[DestinationPartitionedGraph]:
    """Partition a materialized graph by destination and cache it for the duration of the context.

    Every ``node`` must have a self-loop. Automatic broadcast joins are disabled within the context.
    """
    spark = arcs.sparkSession
    num_blocks, hubs = _plan_partitions_and_hubs(arcs, arcs.count(), "dst")
    hub_arc_block = F.when(F.col("dst").isin(hubs), _block("src", num_blocks))
    arcs = arcs.withColumn("block", hub_arc_block.otherwise(_block("dst", num_blocks)))
    readers = arcs.groupBy(F.col("src").alias("node")).agg(
        F.collect_set("block").alias("readers")
    )
    nodes = nodes.join(readers, "node").withColumn("block", _block("node", num_blocks))

    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": num_blocks,
        **_REPEATED_STAGES,
    }
    with settings(spark, spark_conf):
        # Disable AQE: Spark only knows a cached table's partitioning if its plan cannot change.
        with settings(spark, {"spark.sql.adaptive.enabled": False}):
            cached_dfs = [
                df.repartitionById(num_blocks, "block").persist()
                for df in (arcs, nodes)
            ]
        try:
            yield DestinationPartitionedGraph(*cached_dfs, hubs, num_blocks)
        finally:
            for df in cached_dfs:
                df.unpersist()


def _block(node: str, num_blocks: int) -> Column:
    return F.pmod(F.hash(node), F.lit(num_blocks))


def add_self_loops(arcs: DataFrame) -> DataFrame:
    """Add a self-loop to every node so that it retains its own state between hops."""
    nodes = arcs.select(F.explode(F.array("src", "dst")).alias("src")).distinct()
    return union_by_name(arcs, nodes.withColumn("dst", F.col("src")))


def to_bidirectional_arcs(pairs: DataFrame) -> DataFrame:
    """Emit an arc in each direction between the first two columns, copying the other columns."""
    node_a, node_b, *extra_cols = map(F.col, pairs.columns)
    return pairs.select(
        F.stack(F.lit(2), node_a, node_b, node_b, node_a).alias("src", "dst"),
        *extra_cols,
    )


def compute_shortest_paths(
    arcs: DataFrame, starts: DataFrame, combine: Combine
) -> DataFrame:
    """Return the minimum ``cost`` from ``starts`` to each reachable ``node``, with no hop limit.

    ``combine`` returns the cost of two consecutive segments, such as a path's cost and an arc's
    ``length``. It must be associative and never return less than either input.

    Only the *frontier*, the nodes whose cost just improved, sends messages. The search runs in
    phases that double in length, and each hop shuffles only the nodes visited in that phase.
    Between phases, arcs that can no longer improve a cost are pruned and chains are contracted to
    half their length.
    """
    best_costs = starts.withColumn("improved", F.lit(True))
    arcs = arcs.withColumn("to_beat", F.lit(None).cast("bigint"))
    jobs_per_phase = 2
    while True:
        phase_costs = best_costs.filter("improved")
        with network(arcs) as graph:
            for _ in range(jobs_per_phase):
                for _ in range(_HOPS_PER_JOB):
                    phase_costs = _relax_arcs(graph, phase_costs, combine)
                phase_costs, (frontier_size,) = materialize_and_measure(
                    phase_costs, F.count_if("improved")
                )
                if not frontier_size:
                    return _select_min_costs(
                        union_by_name(best_costs, phase_costs)
                    ).drop("improved")
        min_frontier_cost = F.min(F.when(F.col("improved"), F.col("cost")))
        best_costs, (lower_bound,) = materialize_and_measure(
            _select_min_costs(union_by_name(best_costs, phase_costs)), min_frontier_cost
        )
        arcs = _prune_arcs(graph.arcs, best_costs, lower_bound, combine)
        jobs_per_phase = 2 * jobs_per_phase


def _relax_arcs(
    graph: PartitionedGraph, costs: DataFrame, combine: Combine
) -> DataFrame:
    new_cost = combine(F.col("cost"), F.col("length"))
    candidates = graph.send(costs.filter("improved")).filter(_improves_cost(new_cost))
    candidates = candidates.select("node", new_cost.alias("cost"), "improved")
    return _select_min_costs(
        union_by_name(costs.withColumn("improved", F.lit(False)), candidates)
    )


def _improves_cost(cost: Column) -> Column:
    return F.col("to_beat").isNull() | (cost < F.col("to_beat"))


def _select_min_costs(costs: DataFrame) -> DataFrame:
    """Return each node's minimum cost, flagged as ``improved`` unless an unflagged row ties it."""
    previous_cost = F.min(F.when(~F.col("improved"), F.col("cost")))
    improved = F.coalesce(F.min("cost") < previous_cost, F.lit(True))
    return costs.groupBy("node").agg(
        F.min("cost").alias("cost"), improved.alias("improved")
    )


def _prune_arcs(
    arcs: DataFrame, best_costs: DataFrame, lower_bound: int, combine: Combine
) -> DataFrame:
    """Keep the arcs that can still improve a node, given a ``lower_bound`` on frontier costs.

    Chains are also contracted: an unreached node with a single incoming arc can only be reached
    through that arc, so its outgoing arcs are rewritten to start at its predecessor.
    """
    pruned_arcs = materialize(
        arcs.select("src", "dst", "length")
        .join(best_costs.select("node", "cost").toDF("dst", "to_beat"), "dst", "left")
        .filter(
            _improves_cost(combine(F.lit(lower_bound), F.col("length")))
            & (F.col("src") != F.col("dst"))
        )
    )
    predecessors = (
        pruned_arcs.filter(F.col("to_beat").isNull())
        .groupBy("dst")
        .agg(F.count("*"), F.min("src"), F.min("length"))
        .toDF("src", "ways", "earlier", "lead")
    )
    contracted_length = F.when(
        F.col("lead").isNotNull(), combine(F.col("lead"), F.col("length"))
    )
    return lookup(pruned_arcs, predecessors.filter("ways = 1"), ["src"]).select(
        F.coalesce("earlier", "src").alias("src"),
        "dst",
        F.coalesce(contracted_length, "length").alias("length"),
        "to_beat",
    )
