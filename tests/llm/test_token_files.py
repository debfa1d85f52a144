"""Round-trip tests for Simple-8b encoding and token files."""

import itertools
import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from evalframe.llm import segment_files, simple8b
from evalframe.llm.queries import WORD_TOKENIZER
from evalframe.llm.token_files import read_token_files, write_token_files
from evalframe.llm.tokenizer import get_tokenizer_path
from evalframe.sources.store import Store
from tests.llm.corpus import (
    with_conflicting_columns,
    make_documents,
    reference_token_ids,
    edge_case_rows,
    random_words,
    unpack_ids,
)
from tests.support import assert_same_rows, records, collect_tuples


def make_mixed_width_ids():
    """Return runs of token ids of decreasing frequency, then ids that occur once, including the uint32 maximum."""
    rng = np.random.default_rng(0)
    runs = [rng.integers(0, 2**bit_width, 3000) for bit_width in range(13)]
    return np.concatenate(
        [*runs, np.tile(np.arange(70_000), 2), 2**32 - 1 - np.arange(200)]
    ).astype(np.uint32)


@pytest.mark.parametrize(
    "length", [0, 1, 2, 239, 240, 241, 2047, 2048, 2049, 4096, None]
)
def test_ids_round_trip_at_any_length(length):
    ids = make_mixed_width_ids()[:length]
    assert np.array_equal(simple8b.unpack(simple8b.pack(ids), 0, len(ids)), ids)


def test_pack_uses_densest_selector_for_each_word():
    packed = simple8b.pack(np.array([9] * 240 + [7, 7, 123_456] + [9] * 27, np.uint32))
    assert packed.words.tolist() == [0, 3 << 60 | 1 << 4 | 2 << 2 | 2]
    assert packed.escapes.tolist() == [123_456]
    assert set((simple8b.pack(make_mixed_width_ids()).words >> 60).tolist()) >= set(
        range(14)
    )


def test_unpacking_a_range_does_not_depend_on_earlier_blocks():
    ids = make_mixed_width_ids()
    rng = random.Random(0)
    packed = simple8b.pack(ids)
    packed.words[: packed.word_offsets[3]] = 0
    for _ in range(50):
        start, stop = sorted(
            rng.randint(3 * simple8b.BLOCK_IDS, len(ids)) for _ in range(2)
        )
        assert np.array_equal(simple8b.unpack(packed, start, stop), ids[start:stop])


def test_documents_round_trip_in_doc_id_order(spark, tmp_path, many_tasks):
    rng = random.Random(0)
    rows = edge_case_rows() + [
        (rng.randint(-(2**63), 2**63 - 1), " ".join(random_words(rng, 30)))
        for _ in range(300)
    ]
    store = Store(spark, str(tmp_path / "with space \xe9"))
    commit = write_token_files(
        with_conflicting_columns(make_documents(rows)),
        store,
        get_tokenizer_path(WORD_TOKENIZER),
    )
    assert len(list(Path(commit.path).rglob("*.s8b"))) == 16

    actual = sorted(
        records(read_token_files(store.latest())), key=lambda row: row["start"]
    )
    expected = reference_token_ids(WORD_TOKENIZER, [text for _, text in rows])
    assert_same_rows(
        [(row["doc_id"], unpack_ids(row["ids"]), row["n_tokens"]) for row in actual],
        [(doc_id, [*ids, 1], len(ids) + 1) for (doc_id, _), ids in zip(rows, expected)],
    )
    assert [row["doc_id"] for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row["start"] for row in actual] == [
        0,
        *itertools.accumulate(row["n_tokens"] for row in actual[:-1]),
    ]
    assert_same_rows(
        records(read_token_files(commit, actual[40]["start"] + 1, actual[90]["start"])),
        actual[41:90],
    )


def test_empty_table_round_trips(store):
    assert read_token_files(
        write_token_files(make_documents([]), store, get_tokenizer_path(WORD_TOKENIZER))
    ).isEmpty()


def test_read_detects_corrupt_and_truncated_files(store):
    commit = write_token_files(
        make_documents([(1, "some text")]), store, get_tokenizer_path(WORD_TOKENIZER)
    )
    (path,) = Path(commit.path).rglob("*.s8b")
    # The file is corrupted on purpose.
    for content, expected_error in (
        (path.read_bytes()[:-1] + b"x", "damaged"),
        (b"cut", "shorter"),
    ):
        path.write_bytes(content)
        with pytest.raises(PythonException, match=expected_error):
            read_token_files(commit).collect()


def test_task_retry_after_write_does_not_duplicate_manifest_entries(spark, store):
    def write_and_crash_once(batches):
        rows = list(
            segment_files.write_segments(
                files_dir, ".bin", [(b"first", {}), (b"second", {})]
            )
        )
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return iter(rows)

    with store.commit() as commit:
        files_dir = segment_files.get_files_dir(commit)
        commit.write(
            segment_files.MANIFEST,
            spark.range(0, 1, 1, 1).mapInArrow(
                write_and_crash_once, segment_files.MANIFEST_SCHEMA
            ),
        )
    assert len(list(Path(commit.path).rglob("*.bin"))) == 2
    assert collect_tuples(segment_files.list_segments(commit), "offset", "length") == [
        (0, 5),
        (5, 6),
    ]
