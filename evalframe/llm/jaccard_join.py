"""Exact Jaccard similarity self-join on word shingles, with no false positives or false negatives.

1. Collapse exact duplicates into a single node.
2. Keep only the shingles that a node shares with other nodes, rarest first. Nodes with too few shared shingles
   can't reach the threshold and are pruned, which eliminates most documents (see ``shingles``).
3. Use prefix filtering to co-locate the remaining candidates in bounded-size cells (see ``prefix_cells``).
4. In each cell, generate candidate pairs with an R-tree of count vectors and verify them (see ``count_tree``).

Tasks emit only a spanning forest of the matches, unless the matching pairs themselves are requested.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evalframe.llm.components import connected_components, union_components
from evalframe.llm.count_tree import CountTree
from evalframe.llm.planning import materialise_lookup_table, unused_column_names
from evalframe.llm.prefix_cells import SLICE_KEY, CellPlan
from evalframe.llm.ragged import Ragged
from evalframe.llm.shingles import find_shared_shingles
from evalframe.operators.joins import join_skewed_groups
from evalframe.sources.scratch import materialise

# Takes a cell's nodes, the tree of its indexed nodes (hosts) and the row indices of its probe nodes (visitors).
CellProcessor = Callable[[pa.Table, CountTree, np.ndarray], Iterator[pa.RecordBatch]]

# Per-row overhead in bytes, added to the text size.
_ROW_WEIGHT = 128
_INITIAL_CELLS = 4


class JaccardJoin:
    """Self-join documents whose ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    A text shorter than ``width`` words has one shingle. A null or blank text has none and never matches, even
    another blank text. Texts are never truncated. Only ``doc_id`` and ``text`` are read, and rows with a null id are
    ignored. Duplicate ids resolve to the row whose text has the greatest SHA-256. Empty input gives empty results.

    ``chunk_bytes`` and ``cell_shingles`` bound per-task memory and don't affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.75,
        chunk_bytes: int = 2**24,
        cell_shingles: int = 2**20,
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "the width must be positive and the threshold above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._cell_shingles = cell_shingles

        text = F.coalesce("text", F.lit(""))
        texts = docs.select(
            F.col("doc_id").cast("bigint"),
            _text_digest().alias("digest"),
            text.alias("text"),
        ).dropna()
        self._members = materialise(
            texts.groupBy("doc_id").agg(
                F.max("digest").alias("digest"),
                F.count("*").alias("n_rows"),
                F.sum(F.octet_length("text").cast("bigint") + _ROW_WEIGHT).alias(
                    "bytes"
                ),
            )
        )
        nodes = self._members.groupBy("digest").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies")
        )
        n_chunks = math.ceil(
            (self._members.agg(F.sum("bytes")).first()[0] or 1) / chunk_bytes
        )
        self._sets = materialise(
            find_shared_shingles(texts, nodes, n_chunks, width, self._threshold)
        )

    def representatives(self) -> DataFrame:
        """Map each ``doc_id`` to its ``representative``, the smallest id with identical text."""
        nodes = self._sets.select("digest", F.col("node").alias("representative"))
        return join_skewed_groups(self._members, nodes, ["digest"]).select(
            "doc_id", "representative"
        )

    def pairs(self) -> DataFrame:
        """Return matching pairs of representatives (``left_id`` < ``right_id``) with ``n_shared`` and ``n_union``."""
        return self._meet(
            self._plan(),
            _list_links,
            "left_id bigint, right_id bigint, n_shared bigint, n_union bigint",
        )

    def groups(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

        A large cluster of near-duplicates has far more edges than are needed to connect it. The first pass
        therefore probes only a few cells per shingle, and a second checks the skipped pairs that remain disconnected.
        """
        plan = self._plan()
        initial_plan, hot_shingles = plan.first_look(_INITIAL_CELLS)
        roots = connected_components(self._forests(initial_plan))
        if not hot_shingles.isEmpty():
            roots = connected_components(
                roots.union(self._forests(plan.remainder(hot_shingles, roots)))
            )
        component = F.when(F.col("size") > 0, F.coalesce("root", "node")).otherwise(
            F.col("doc_id")
        )
        with_sizes = self._per_document(roots).withColumn("n_shingles", F.col("size"))
        return with_sizes.select(
            "doc_id", "n_shingles", component.alias("component_id")
        )

    def link_counts(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_links``, its number of matching documents, including exact duplicates.

        Like ``pairs``, this enumerates every match: about ``n * n / 2`` for ``n`` near-duplicates of one text.
        """
        per_cell = self._meet(self._plan(), _count_links, "node bigint, n_links bigint")
        counts = per_cell.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        n_links = F.when(
            F.col("size") > 0, F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
        ).otherwise(0)
        return self._per_document(counts).select("doc_id", n_links.alias("n_links"))

    def repeated_ids(self) -> DataFrame:
        """Return each ``doc_id`` that appears in more than one row."""
        return self._members.filter(F.col("n_rows") > 1).select("doc_id")

    def _plan(self) -> CellPlan:
        return CellPlan.of_sets(self._sets, self._threshold, self._cell_shingles)

    def _meet(self, plan: CellPlan, processor: CellProcessor, schema: str) -> DataFrame:
        threshold = self._threshold

        def process_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cell = pa.Table.from_batches(batches).sort_by(
                [("size", "ascending"), ("node", "ascending")]
            )
            hosts, visitors = (
                np.flatnonzero(cell[role].to_numpy())
                for role in ("is_host", "is_visitor")
            )
            tree = CountTree(
                Ragged.of_lists(cell["shingles"]),
                cell["size"].to_numpy(),
                hosts,
                threshold,
            )
            return processor(cell, tree, visitors)

        assigned_sets = plan.meetings().join(self._sets.drop("digest"), "node")
        return assigned_sets.groupBy(*SLICE_KEY).applyInArrow(process_cell, schema)

    def _forests(self, plan: CellPlan) -> DataFrame:
        return materialise(
            self._meet(plan, _spanning_forest, "node bigint, root bigint")
        )

    def _per_document(self, per_node: DataFrame) -> DataFrame:
        return join_skewed_groups(
            self._members,
            self._sets.drop("shingles").join(per_node, "node", "left"),
            ["digest"],
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the document with the smallest id in each ``JaccardJoin`` component, preserving all columns.

    Rows with a null id or no words are never near-duplicates. Of rows with the same id, at most one is kept: the
    one whose text has the greatest SHA-256.
    """
    join = JaccardJoin(docs, width, threshold)
    ids_to_drop = materialise_lookup_table(
        join.groups().filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    repeated_ids = materialise_lookup_table(join.repeated_ids())
    filtered = docs.join(ids_to_drop, "doc_id", "left_anti")
    [rank_col] = unused_column_names(docs, "place")
    ranked = filtered.join(repeated_ids, "doc_id", "left_semi").withColumn(
        rank_col,
        F.row_number().over(
            Window.partitionBy("doc_id").orderBy(_text_digest().desc())
        ),
    )
    deduped = filtered.join(repeated_ids, "doc_id", "left_anti").union(
        ranked.filter(F.col(rank_col) == 1).drop(rank_col)
    )
    return deduped.to(docs.schema)


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _list_links(
    cell: pa.Table, tree: CountTree, visitors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    nodes = cell["node"].to_numpy()
    sizes = cell["size"].to_numpy()
    for probes, matches, overlaps in tree.matches(visitors):
        left, right = np.sort([nodes[probes], nodes[matches]], axis=0)
        unions = sizes[probes] + sizes[matches] - overlaps
        yield pa.record_batch(
            {
                "left_id": left,
                "right_id": right,
                "n_shared": overlaps,
                "n_union": unions,
            }
        )


def _count_links(
    cell: pa.Table, tree: CountTree, visitors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    copies = cell["copies"].to_numpy()
    n_links = np.zeros(len(cell), np.int64)
    for probes, matches, _ in tree.matches(visitors):
        np.add.at(n_links, probes, copies[matches])
        np.add.at(n_links, matches, copies[probes])
    yield pa.record_batch({"node": cell["node"].to_numpy(), "n_links": n_links}).filter(
        n_links > 0
    )


def _spanning_forest(
    cell: pa.Table, tree: CountTree, visitors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each non-root node to the smallest node in its connected component within this cell."""
    nodes = cell["node"].to_numpy()
    roots = np.arange(len(cell))
    for probes, matches, _ in tree.matches(visitors, labels=roots):
        union_components(roots, probes, matches)
    min_ids = nodes.copy()
    np.minimum.at(min_ids, roots, nodes)
    yield pa.record_batch({"node": nodes, "root": min_ids[roots]}).filter(
        nodes != min_ids[roots]
    )
