"""Use prefix filtering to co-locate potentially similar sets in bounded-size tasks.

Each set is indexed in one cell, where it is a host. Sets are partitioned by their smallest element, so
near-duplicates tend to share a cell. Each set then probes, as a visitor, the cells where a set of equal or smaller
size has one of its rarest elements. Two similar sets must share one of those elements, so no match is missed, and
each pair is compared at most once, in the cell that indexes the smaller set.
"""

from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evalframe.llm.planning import materialise_lookup_table, salt_groups
from evalframe.operators.joins import join_skewed_groups
from evalframe.session import fixed_task_count
from evalframe.sources.scratch import materialise

_CELL_KEY = ["slot", "part"]
# Identifies a cell and one slice of its probe nodes.
SLICE_KEY = [*_CELL_KEY, "slice"]

# Per-set overhead added to its element count, and the weight below which a cell isn't worth splitting.
_SET_WEIGHT, _SMALL_CELL = 128, 2**16
_LARGE_COMPONENT = 32


@dataclass(frozen=True)
class CellPlan:
    """Partitioning plan for the similarity join.

    ``hosts`` maps nodes to cells, ``postings`` is an inverted index from elements to cells, and ``seekers`` lists
    the nodes that probe each element.
    """

    nodes: DataFrame
    hosts: DataFrame
    postings: DataFrame
    seekers: DataFrame
    limit: int

    @classmethod
    def of_sets(
        cls, sets: DataFrame, threshold: Fraction, max_cell_weight: int
    ) -> "CellPlan":
        """Build a plan from ``sets`` with ``node``, ``size`` and ``shingles`` (shared ones only, rarest first)."""
        # Matching a larger set requires a higher overlap, so the index prefix is shorter than the probe prefix.
        nodes = sets.filter(F.size("shingles") > 0).select(
            "node",
            "size",
            _min_overlap(threshold).alias("least_size"),
            (F.size("shingles") + _SET_WEIGHT).alias("weight"),
            F.array_min("shingles").alias("anchor"),
            _prefix(2 * threshold / (1 + threshold)).alias("offered"),
            _prefix(threshold).alias("sought"),
            F.lit(None).cast("bigint").alias("component"),
        )
        return cls._of_nodes(nodes, max_cell_weight)

    @classmethod
    def _of_nodes(cls, nodes: DataFrame, max_cell_weight: int) -> "CellPlan":
        total_weight = nodes.agg(F.sum("weight")).first()[0] or 0
        limit = min(
            max_cell_weight,
            max(_SMALL_CELL, total_weight // fixed_task_count(nodes.sparkSession)),
        )
        bucket = F.pmod(
            F.xxhash64("anchor", "component"), F.lit(2 * total_weight // limit + 1)
        )
        bucketed = nodes.filter(F.size("offered") > 0).withColumn("slot", bucket)
        hosts = salt_groups(bucketed, ["slot"], F.col("weight"), limit, "node", "part")
        is_single_component = (F.count("component") == F.count("*")) & (
            F.min("component") == F.max("component")
        )
        postings = (
            hosts.withColumn("shingle", F.explode("offered"))
            .groupBy("shingle", *_CELL_KEY)
            .agg(
                F.min("size").alias("smallest"),
                F.max("size").alias("largest"),
                F.count("*").alias("n_hosts"),
                F.struct(
                    F.when(is_single_component, F.min("component")).alias("component")
                ).alias("owner"),
            )
        )
        return cls(
            nodes,
            hosts,
            postings,
            nodes.withColumn("shingle", F.explode("sought")),
            limit,
        )

    def meetings(self) -> DataFrame:
        """Assign each ``node`` to cell slices, flagged as indexed (``is_host``), probing (``is_visitor``) or both."""
        join_keys = [
            name for name in ("shingle", "owner") if name in self.seekers.columns
        ]
        probes = materialise(
            self.seekers.join(self.postings, join_keys)
            .filter(
                (F.col("smallest") <= F.col("size"))
                & (F.col("largest") >= F.col("least_size"))
            )
            .select(*_CELL_KEY, "node", "weight")
            .distinct()
        )
        probes = salt_groups(
            probes, _CELL_KEY, F.col("weight"), self.limit, "node", "slice"
        ).select(*SLICE_KEY, "node")
        indexed = self.hosts.select(*_CELL_KEY, "node").join(
            probes.select(*SLICE_KEY).distinct(), _CELL_KEY
        )
        return (
            probes.withColumn("visiting", F.lit(True))
            .unionByName(indexed.withColumn("visiting", F.lit(False)))
            .groupBy("node", *SLICE_KEY)
            .agg(
                F.bool_or("visiting").alias("is_visitor"),
                F.bool_or(~F.col("visiting")).alias("is_host"),
            )
        )

    def first_look(self, n_cells: int) -> tuple["CellPlan", DataFrame]:
        """Return a plan capped at ``n_cells`` cells per element, and each ``shingle`` whose postings were truncated.

        The cost is linear no matter how many sets are similar. Cells with the most hosts rank first, in the same
        order for every probe.
        """
        window = Window.partitionBy("shingle").orderBy(
            F.floor(F.log(4.0, "n_hosts")).desc(), *_CELL_KEY
        )
        ranked = self.postings.drop("owner").withColumn(
            "place", F.row_number().over(window)
        )
        top_postings = materialise(ranked.filter(F.col("place") <= n_cells + 1))
        hot_shingles = top_postings.filter(F.col("place") > n_cells).select("shingle")
        return (
            replace(self, postings=top_postings.filter(F.col("place") <= n_cells)),
            hot_shingles,
        )

    def remainder(self, hot_shingles: DataFrame, roots: DataFrame) -> "CellPlan":
        """Return a plan for all pairs that share a hot shingle, except those already in the same large component.

        Large components get their own cells, which their members don't probe.
        """
        large_roots = (
            roots.groupBy("root")
            .count()
            .filter(F.col("count") >= _LARGE_COMPONENT)
            .select("root")
        )
        members = join_skewed_groups(
            roots, large_roots, ["root"], "left_semi"
        ).unionByName(large_roots.withColumn("node", F.col("root")))
        in_index_prefix = F.col("place") < F.col("n_offered")
        nodes = (
            self.nodes.withColumn("n_offered", F.size("offered"))
            .select("*", F.posexplode("sought").alias("place", "shingle"))
            .join(materialise_lookup_table(hot_shingles), "shingle", "left_semi")
            .groupBy("node", "size", "least_size", "weight", "anchor")
            .agg(
                F.collect_list(F.when(in_index_prefix, F.col("shingle"))).alias(
                    "offered"
                ),
                F.collect_list("shingle").alias("sought"),
            )
            .join(members.withColumnRenamed("root", "component"), "node", "left")
        )
        plan = self._of_nodes(materialise(nodes), self.limit)
        # Join to each element's few owners first, so probes never fan out to their own component's many cells.
        owners = plan.postings.select("shingle", "owner").distinct()
        is_other_component = F.coalesce(
            F.col("owner.component") != F.col("component"), F.lit(True)
        )
        return replace(
            plan,
            seekers=plan.seekers.join(owners, "shingle").filter(is_other_component),
        )


def _min_overlap(overlap_ratio: Fraction) -> Column:
    """Return ``ceil(size * overlap_ratio)`` using integer arithmetic."""
    return F.expr(
        f"(size * {overlap_ratio.numerator} + {overlap_ratio.denominator - 1}) div {overlap_ratio.denominator}"
    )


def _prefix(overlap_ratio: Fraction) -> Column:
    """Return the shortest rarest-first prefix that must intersect any set whose overlap reaches ``overlap_ratio``."""
    length = F.size("shingles") - _min_overlap(overlap_ratio) + 1
    return F.slice("shingles", 1, F.greatest(length, F.lit(0)).cast("int"))
