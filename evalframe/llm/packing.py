"""Pack documents into training sequences, splitting only those that exceed the sequence length.

A single shuffle hash-partitions the pieces into bounded-size pools, and each pool is packed independently (see
``bin_packing``). A pool is a representative sample of the lengths and fills thousands of sequences, so the
overhead is about one partially filled sequence per pool.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.llm.bin_packing import pack_lengths
from evalframe.llm.chunks import sanitise_text
from evalframe.llm.planning import group_round_robin
from evalframe.llm.ragged import Ragged, slice_by_bytes, slice_by_weight, ranges
from evalframe.llm.tokenizer import make_document_encoder

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Per-row overhead added to the text size, so that a pool's piece count is bounded as well as its token count.
_ROW_BYTES = 256
# A token id takes four bytes and encodes at least one byte of text.
_MAX_EXPANSION_FACTOR = 6
_BATCH_TOKENS = 2**20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 1,
    pool_bytes: int = 2**25,
) -> DataFrame:
    """Tokenise documents (``doc_id``, ``text``) and pack them into sequences of at most ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``end_id``. Only documents that exceed the capacity are
    split, into full pieces and a remainder. Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start``
    (within the document), ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``sequence_id`` and
    ``offset`` (within the sequence).

    A null or empty text encodes to just ``end_id``. Every row is a document, even if its id is null or duplicated,
    and other columns are ignored. Empty input gives no pieces. Ties in length are broken by id, so the result is
    independent of input order and partitioning. The one exception is when fully identical rows, id included, grow a
    pool to six times ``pool_bytes``. That pool is packed in several chunks in arrival order, which preserves every
    piece and costs about one partially filled sequence per chunk.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    total_bytes = docs.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + _ROW_BYTES)
    ).first()[0]
    n_pools = math.ceil((total_bytes or 1) / pool_bytes)

    def pack_pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Only skew from many identical rows can push a pool over the limit. It is then packed in several chunks.
        sequence_ids = itertools.count()
        for pool in _coalesce_batches(batches, _MAX_EXPANSION_FACTOR * pool_bytes):
            yield from _place(pool, capacity, sequence_ids)

    pieces = tokenise_into_pieces(docs, tokenizer_path, capacity, end_id)
    pooled = pieces.withColumn(
        "pool", F.pmod(F.xxhash64("doc_id", "piece", "ids"), F.lit(n_pools)).cast("int")
    )
    return group_round_robin(pooled, "pool").applyInArrow(
        pack_pool, f"{_PIECES_SCHEMA}, sequence_id bigint, offset bigint"
    )


def tokenise_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each document and split it into pieces of ``capacity`` tokens. The last piece may be shorter."""
    encode = make_document_encoder(docs.sparkSession, tokenizer_path, end_id)

    def split_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                ids = encode(batch["text"][rows])
                n_pieces = -(-ids.lengths // capacity)
                doc_idx = np.repeat(np.arange(len(ids)), n_pieces)
                piece_idx = ranges(0, n_pieces)
                pieces = Ragged(
                    ids.values,
                    np.append(
                        ids.offsets[doc_idx] + piece_idx * capacity, len(ids.values)
                    ),
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * capacity,
                        "length": pieces.lengths,
                        "ids": pieces.to_bytes(),
                    }
                )

    return docs.select(
        F.col("doc_id").cast("bigint"), sanitise_text("text").alias("text")
    ).mapInArrow(split_docs, _PIECES_SCHEMA)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        if (
            sum(buffered.nbytes + _ROW_BYTES * len(buffered) for buffered in buffer)
            > target_bytes
        ):
            yield pa.concat_batches(buffer)
            buffer = []
        buffer.append(batch)
    pool, buffer = pa.concat_batches(buffer), None
    yield pool


def _place(
    pool: pa.RecordBatch, capacity: int, sequence_ids: Iterator[int]
) -> Iterator[pa.RecordBatch]:
    """Bin-pack a pool and yield its pieces in sequence order, with ``sequence_id`` and ``offset`` added."""
    bins = pack_lengths(pool["length"].to_pylist(), capacity)
    slots = Ragged.of_lengths(
        np.fromiter(itertools.chain(*bins), np.int64),
        [len(lengths) for lengths in bins],
    )
    bin_idx = slots.owners()
    slot_starts = np.cumsum(slots.values) - slots.values
    offset = slot_starts - slot_starts[slots.offsets[bin_idx]]
    sequence_id = (pool["pool"][0].as_py() << 32) + np.fromiter(
        sequence_ids, np.int64, len(bins)
    )[bin_idx]

    sort_keys = [(name, "ascending") for name in ("length", "doc_id", "piece", "ids")]
    slot_to_row = np.empty(len(pool), np.int64)
    slot_to_row[np.argsort(slots.values, kind="stable")] = pc.sort_indices(
        pool, sort_keys
    )
    pieces = pool.drop_columns("pool")
    for rows in slice_by_weight(slots.values, _BATCH_TOKENS):
        packed = pieces.take(slot_to_row[rows]).append_column(
            "sequence_id", pa.array(sequence_id[rows])
        )
        yield packed.append_column("offset", pa.array(offset[rows]))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per sequence, with ``ids``, ``doc_ids`` and ``lengths``.

    A trainer needs the piece lengths to mask attention across document boundaries.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )
