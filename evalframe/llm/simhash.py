"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints close in Hamming distance.

Texts are read once and never shuffled. All later stages process eight bytes per distinct fingerprint, so this is
much cheaper than ``jaccard_join``, but uses a coarser similarity measure.
"""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evalframe.functions import ColumnOrName, to_column
from evalframe.llm import covering
from evalframe.llm.components import connected_components
from evalframe.llm.planning import salted_join, materialise_lookup_table
from evalframe.operators.joins import join_skewed_groups
from evalframe.sources.scratch import materialise

WIDTH = 4
RADIUS = 4
# This seed makes shingle hashes match Spark's built-in xxhash64.
_SEED = 42


def fingerprint(text: ColumnOrName, width: int = WIDTH) -> Column:
    """Compute the SimHash fingerprint of a text as a bigint.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, including duplicates.
    Text is split on ASCII whitespace, with A-Z lowercased, and a shingle is ``width`` words joined by spaces. A text
    with fewer words yields one shingle. The fingerprint is 0 if the text is null or has no words.
    """
    if width < 1:
        raise ValueError("width must be positive")

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(content.as_py() or b"", width) for content in texts],
            pa.int64(),
        )

    return simhash(to_column(text).cast("binary"))


def _fingerprint(text: bytes, width: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *[
            itertools.islice(words, start, None)
            for start in range(min(width, len(words)))
        ]
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(_SEED)),
        ">u8",
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def groups(
    docs: DataFrame,
    radius: int = RADIUS,
    width: int = WIDTH,
    bucket_limit: int = covering.BUCKET_LIMIT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``radius``. Texts with no words get no special
    treatment. The output has one row per input row, so empty input yields an empty result and duplicate rows are
    preserved. Rows with the same id are connected only if their fingerprints are. Rows with a null id are included,
    and a component containing only such rows has a null ``component_id``. Other columns are ignored.
    """
    fingerprints = materialise(
        docs.select("doc_id", fingerprint("text", width).alias("fingerprint"))
    )
    aggregates = F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
    distinct = materialise(fingerprints.groupBy("fingerprint").agg(*aggregates))
    node_roots = connected_components(
        covering.connecting_edges(distinct.select("fingerprint"), radius, bucket_limit)
    )
    with_roots = distinct.join(
        node_roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    min_ids = with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = materialise(
        join_skewed_groups(with_roots, min_ids, ["root"]).select(
            "fingerprint", "copies", "component_id"
        )
    )
    return salted_join(fingerprints, components, "fingerprint")


def drop_near_duplicates(
    docs: DataFrame, radius: int = RADIUS, width: int = WIDTH
) -> DataFrame:
    """Keep the document with the minimum id in each component from ``groups``, preserving all columns.

    Rows are dropped by id, so rows with a null id are kept, as are all rows whose id is the minimum of any component.
    """
    is_canonical = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("leads")
    duplicates = (
        groups(docs, radius, width)
        .groupBy("doc_id")
        .agg(is_canonical)
        .filter(~F.col("leads"))
    )
    return docs.join(
        materialise_lookup_table(duplicates.select("doc_id")), "doc_id", "left_anti"
    ).select(docs["*"])
