"""Test the corpus queries and pipeline on the sample tables."""

import collections
import hashlib
import itertools
import math
import random
import re
import struct
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from evalframe.llm import equivalents, queries
from evalframe.sources.scratch import materialise
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    reference_token_ids,
    random_words,
)
from tests.support import arrow_table, assert_matches_sql, records, collect_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def tables(data_folder):
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="module")
def texts(tables):
    documents = pq.read_table(f"{tables}/documents.parquet").sort_by("doc_id")
    return {row["doc_id"]: row["text"] or "" for row in documents.to_pylist()}


@pytest.fixture(scope="module")
def word_ids(texts):
    return {
        doc_id: [*ids, 1]
        for doc_id, ids in zip(
            texts, reference_token_ids(queries.WORD_TOKENIZER, list(texts.values()))
        )
    }


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def test_near_duplicate_groups(spark, tables):
    groups_df = queries.near_duplicate_groups(spark, tables)
    assert assert_matches_sql(groups_df, equivalents.NEAR_DUPLICATE_GROUPS_SQL, tables)


def test_exact_neighbours(spark, tables):
    assert assert_matches_sql(
        queries.exact_neighbours(spark, tables),
        equivalents.EXACT_NEIGHBOURS_SQL,
        tables,
    )


def test_approximate_neighbours(spark, tables):
    embeddings = pq.read_table(f"{tables}/embeddings.parquet")
    ids = embeddings["vec_id"].to_numpy()
    matrix = np.array(embeddings["embedding"].to_pylist())
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    exact = {
        (query_id, vec_id)
        for query_id, row in zip(ids, scores)
        if query_id % 20 == 0
        for vec_id in ids[row.argsort()[-20:]]
    }
    actual = collect_tuples(
        queries.approximate_neighbours(spark, tables), "query_id", "vec_id"
    )
    assert len(actual) == len(exact) and len(exact.intersection(actual)) >= 0.9 * len(
        exact
    )


def test_toxicity_on_held_out_labels(spark, data_folder):
    tables = f"{data_folder}/sf0.1"
    scored_df = queries.toxicity_scores(spark, tables).join(
        queries.read_corpus_table(spark, tables, "labels"), "doc_id"
    )
    rows = records(scored_df)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    confusion_matrix = collections.Counter(
        (row["toxic"], row["predicted"]) for row in rows if row["held_out"]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + max(confusion_matrix[1, 0], confusion_matrix[0, 1])
    )


def test_bpe_round_trip(spark, tables, texts):
    token_ids = reference_token_ids(queries.BYTE_TOKENIZER, list(texts.values()))
    assert collect_tuples(queries.bpe_round_trip(spark, tables)) == [
        (doc_id, len(ids), sha256(pack_ids(ids)), sha256(texts[doc_id].encode()))
        for doc_id, ids in zip(texts, token_ids)
    ]


def test_packed_pieces(spark, tables, word_ids):
    pieces = collect_tuples(queries.packed_pieces(spark, tables))
    assert [piece[:5] for piece in pieces] == [
        (doc_id, piece_idx, 4096 * piece_idx, len(piece), zlib.crc32(pack_ids(piece)))
        for doc_id, ids in word_ids.items()
        for piece_idx, piece in enumerate(
            ids[start : start + 4096] for start in range(0, len(ids), 4096)
        )
    ]
    assert (
        len({piece[5] for piece in pieces})
        <= math.ceil(sum(map(len, word_ids.values())) / 4096) + 1
    )


def test_token_file_round_trip(spark, tables, word_ids):
    offsets = itertools.accumulate(map(len, word_ids.values()), initial=0)
    assert collect_tuples(queries.token_file_round_trip(spark, tables)) == [
        (doc_id, offset, len(ids), zlib.crc32(pack_ids(ids)))
        for (doc_id, ids), offset in zip(word_ids.items(), offsets)
    ]


def test_balanced_shards(spark, tables, texts):
    rows = collect_tuples(queries.balanced_shards(spark, tables))
    shard_sizes = collections.Counter()
    encoded_docs = [(doc_id, text.encode()) for doc_id, text in texts.items()]
    assert [row[:4] for row in rows] == [
        (key, len(text) + 8, zlib.crc32(text), "bytes") for key, text in encoded_docs
    ]
    for _, size, _, _, shard, *_ in rows:
        shard_sizes[shard] += size
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 24)
        <= max(row[1] for row in rows)
        for shard in range(24)
    )


def test_secret_report(spark, tables, texts):
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    ]
    for doc_id, *counts, digest, reported_spans in collect_tuples(
        queries.secret_report(spark, tables)
    ):
        spans = sorted(
            (match.start(), rule_idx, f"{kind}:{match.start()}:{match.end()}")
            for rule_idx, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, texts[doc_id])
            if len(match[group]) >= min_length
        )
        assert counts == [
            sum(span[1] == rule_idx for span in spans) for rule_idx in range(3)
        ]
        assert digest == sha256(",".join(span[2] for span in spans).encode())
        assert {span[2] for span in spans} <= set(reported_spans.split(","))


def write_tables(output_dir, documents, labels):
    pq.write_table(
        arrow_table(DOCUMENTS_SCHEMA, documents), output_dir / "documents.parquet"
    )
    pq.write_table(arrow_table(LABELS_SCHEMA, labels), output_dir / "labels.parquet")
    return str(output_dir)


def test_each_pipeline_stage_changes_only_targeted_data(spark, tmp_path):
    # The texts, insult and password are synthetic test data.
    rng = random.Random(0)
    clean = {doc_id: " ".join(random_words(rng, 80)) for doc_id in range(100, 200)}
    toxic = {
        doc_id: " ".join(random_words(rng, 80)) + " Blix, you b1ix!"
        for doc_id in range(200, 220)
    }
    clean[
        102
    ] += f" https://a.example/u/550e8400-e29b-41d4-a716-446655440000/view at {hashlib.sha1().hexdigest()}"
    duplicates = {300: clean[100], 301: clean[101].upper() + " more"}
    texts = {
        **dict(enumerate(EDGE_CASE_TEXTS)),
        **clean,
        **toxic,
        **duplicates,
        400: "log in with password=hunter2 now",
    }
    rows = [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in texts.items()
    ]
    rows += [rows[3], (None, "no id", "en", "web", 5)]
    tables = write_tables(
        tmp_path, rows, [(doc_id, int(doc_id in toxic)) for doc_id in range(100, 215)]
    )

    docs_df = with_conflicting_columns(
        queries.read_corpus_table(spark, tables, "documents")
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialise(stage(spark, docs_df, tables))
        assert name == "packing" or result_df.dtypes == docs_df.dtypes
        docs_df, results[name] = result_df, records(result_df)
    id_counts = {
        name: collections.Counter(row["doc_id"] for row in stage_rows)
        for name, stage_rows in results.items()
    }
    assert id_counts["toxicity"] == collections.Counter(
        doc_id for doc_id, *_ in rows if doc_id not in toxic
    )
    assert (
        id_counts["near_duplicates"]
        == id_counts["secrets"]
        == collections.Counter(id_counts["toxicity"].keys() - duplicates.keys())
    )
    assert id_counts["packing"].keys() == id_counts["secrets"].keys()
    redacted = {
        row["doc_id"]: (row["text"], row["n_chars"]) for row in results["secrets"]
    }
    assert redacted[400] == ("log in with password=<SECRET> now", 33) and redacted[
        0
    ] == (None, None)
    assert all(redacted[doc_id] == (text, len(text)) for doc_id, text in clean.items())
    assert collect_tuples(corpus_pipeline.run(spark, tables)) == collect_tuples(docs_df)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [])).isEmpty()
