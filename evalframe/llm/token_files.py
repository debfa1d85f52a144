"""Read and write a tokenised corpus as compact binary files, ordered by document id.

A ``.s8b`` file is a sequence of segments, each holding whole documents that total about 4 MiB of text. A segment
has the following layout, with all numbers little-endian::

    8 bytes     b"S8BTOK1\\n"
    uint64      CRC-32 of the rest of the segment
    uint64 x 7  the number of entries in each array below
    int64       doc_ids         non-null ids only; documents with a null id come first
    int64       doc_offsets     each document's starting token offset, plus a final end offset
    uint64      words           see ``simple8b`` for this and the remaining arrays
    int64       word_offsets
    int64       escape_offsets
    uint32      escapes
    uint32      id_of_code

The manifest records each segment's location, document id range and ``start``, its global token offset.
"""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.llm import segment_files, simple8b
from evalframe.llm.chunks import sanitise_text
from evalframe.llm.ragged import Ragged, slice_by_bytes
from evalframe.llm.tokenizer import make_document_encoder
from evalframe.operators.ordering import SortOrder, with_prefix_sums
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Commit, Store

_MAGIC = b"S8BTOK1\n"
_SECTIONS = ("<i8", "<i8", "<u8", "<i8", "<i8", "<u4", "<u4")
_HEAD = "<8sQ"
_SECTION_SIZES = f"<{len(_SECTIONS)}Q"


class Segment(NamedTuple):
    doc_ids: np.ndarray
    doc_offsets: np.ndarray
    tokens: simple8b.Packed

    def to_bytes(self) -> bytes:
        sections = [self.doc_ids, self.doc_offsets, *self.tokens]
        arrays = [
            section.astype(dtype, copy=False).tobytes()
            for section, dtype in zip(sections, _SECTIONS)
        ]
        body = b"".join([struct.pack(_SECTION_SIZES, *map(len, sections)), *arrays])
        return struct.pack(_HEAD, _MAGIC, zlib.crc32(body)) + body

    @classmethod
    def from_bytes(cls, content: bytes) -> "Segment":
        body = memoryview(content)[struct.calcsize(_HEAD) :]
        if not content.startswith(struct.pack(_HEAD, _MAGIC, zlib.crc32(body))):
            raise ValueError("a segment of a token file is damaged")
        sections = []
        offset = struct.calcsize(_SECTION_SIZES)
        for size, dtype in zip(struct.unpack_from(_SECTION_SIZES, body), _SECTIONS):
            sections.append(np.frombuffer(body, dtype, size, offset))
            offset += sections[-1].nbytes
        return cls(*sections[:2], simple8b.Packed(*sections[2:]))


def write_token_files(
    docs: DataFrame, store: Store, tokenizer_path: str, eos_id: int = 1
) -> Commit:
    """Tokenise ``text``, append ``eos_id`` to each document and commit the tokens in ascending ``doc_id`` order.

    The texts are range-partitioned in a single shuffle, then each task tokenises its partition and writes one file.
    Null or empty text is encoded as just ``eos_id``. Every row is treated as a document: null ids sort first, and
    rows with duplicate ids are ordered by text hash. Other columns are ignored, and empty input yields a commit
    with no token files.
    """
    encode = make_document_encoder(docs.sparkSession, tokenizer_path, eos_id)

    def encode_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[bytes, dict]]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                doc_ids = batch["doc_id"][rows]
                ids = encode(batch["text"][rows])
                segment = Segment(
                    doc_ids.drop_null().to_numpy(),
                    ids.offsets,
                    simple8b.pack(ids.values),
                )
                doc_id_range = {
                    "first_doc_id": doc_ids[0].as_py(),
                    "last_doc_id": doc_ids[-1].as_py(),
                }
                yield segment.to_bytes(), {
                    **doc_id_range,
                    "n_docs": len(ids),
                    "n_tokens": len(ids.values),
                }

    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitise_text("text").alias("text")
    )
    stats_schema = (
        "first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint"
    )
    with store.commit("tokens") as commit:
        output_dir = segment_files.get_files_dir(commit)
        manifest = texts.orderBy("doc_id", F.xxhash64("text")).mapInArrow(
            lambda batches: segment_files.write_segments(
                output_dir, ".s8b", encode_segments(batches)
            ),
            f"{segment_files.MANIFEST_SCHEMA}, {stats_schema}",
        )
        segment_order = SortOrder(["segment"], [F.shiftright("segment", 32)])
        with_offsets = with_prefix_sums(
            materialise(manifest), [], segment_order, {"start": F.col("n_tokens")}
        )
        commit.write(segment_files.MANIFEST, with_offsets)
    return commit


def read_token_files(
    commit: Commit, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Read the documents whose first token is at an offset in ``[start, stop)``; by default, all documents.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids`` (little-endian
    unsigned 32-bit integers). Only segments that overlap the range are read, and only the required blocks are
    decoded. A corrupt or truncated file raises an error.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, content in segment_files.read_segments(batches):
            segment = Segment.from_bytes(content)
            starts = row["start"] + segment.doc_offsets[:-1]
            first, end = np.searchsorted(starts, [start, stop])
            offsets = segment.doc_offsets[first : end + 1]
            ids = Ragged(
                simple8b.unpack(segment.tokens, offsets[0], offsets[-1]),
                offsets - offsets[0],
            )
            null_doc_ids = pa.nulls(len(starts) - len(segment.doc_ids), pa.int64())
            doc_ids = pa.concat_arrays([null_doc_ids, pa.array(segment.doc_ids)])
            columns = [
                doc_ids[first:end],
                starts[first:end],
                ids.lengths,
                ids.to_bytes(),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    in_range = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_tokens"), F.lit(stop)
    )
    segments = segment_files.list_segments(commit).filter(in_range)
    return segments.mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
