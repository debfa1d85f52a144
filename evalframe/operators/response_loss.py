"""Tokenise training texts and compute a model's loss on the response tokens only.

Tokens are UTF-8 bytes. A model is a table of bigram logits: the ``weight`` of each ``next_token`` given the preceding
``token``. Loss is measured in nats.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.functions.numbers import finite
from evalframe.operators.joins import join_skewed_groups
from evalframe.session import fixed_task_count
from evalframe.settings import SEQUENCE_LIMIT
from evalframe.sources.scratch import materialise

N_TOKENS = 256

_CHUNK_TOKENS = 2**21
_MARKER_COLUMNS = ["user_marker", "model_marker"]


def tokenise(texts: DataFrame, max_length: int = SEQUENCE_LIMIT) -> DataFrame:
    """Replace ``text`` with byte-level ``tokens``, truncated to ``max_length``, and the untruncated ``n_tokens``."""
    if max_length < 1:
        raise ValueError("the sequence limit must be positive")
    encoded = F.col("text").cast("binary")
    token_columns = {
        "n_tokens": F.length(encoded).cast("bigint"),
        "tokens": F.substring(encoded, 1, max_length),
    }
    return texts.withColumns(token_columns).drop("text")


def compute_loss(
    sequences: DataFrame, weights: DataFrame, chunk_tokens: int = _CHUNK_TOKENS
) -> DataFrame:
    """Compute ``target_mask``, ``n_targets`` and ``loss`` for rows with ``tokens``, a ``model`` and its chat markers.

    Targets are the tokens between a model marker and the next complete user marker, or the end of the sequence. The
    mask has one byte per token, 1 for a target. The loss is the mean over the targets, or null if there are none.
    Missing or non-finite weights default to 0, so a model without weights predicts a uniform distribution.

    Each model's rows are hashed into chunks of about ``chunk_tokens``, and its weights (at most 65,536) are replicated
    to every chunk. This scales to any number of models and avoids skew from heavily used ones. The rows are read twice.
    """
    chunk_key = ["model", "chunk"]
    passthrough = sequences.drop("model", *_MARKER_COLUMNS)
    columns = passthrough.columns
    schema = f"{passthrough.schema.toDDL()}, target_mask binary, n_targets bigint, loss double"

    def compute_chunk_loss(rows: pa.Table, logits: pa.Table) -> pa.Table:
        return pa.table(
            {name: rows[name] for name in columns}
            | _compute_batch_loss(rows, _negative_log_softmax(logits))
        )

    n_chunks = F.floor(F.sum(F.length("tokens")) / chunk_tokens) + 1
    chunk_counts = materialise(
        sequences.groupBy("model").agg(n_chunks.alias("n_chunks"))
    )
    salted = join_skewed_groups(sequences, chunk_counts, ["model"]).withColumn(
        "chunk", F.pmod(F.xxhash64(*columns), "n_chunks")
    )
    is_byte = [F.col(name).between(0, N_TOKENS - 1) for name in ("token", "next_token")]
    valid_weights = weights.filter(
        is_byte[0] & is_byte[1] & finite("weight").isNotNull()
    )
    chunk_ids = F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1))
    replicated = join_skewed_groups(valid_weights, chunk_counts, ["model"]).withColumn(
        "chunk", chunk_ids
    )
    n_tasks = fixed_task_count(sequences.sparkSession)
    rows, logits = (
        df.drop("n_chunks").repartition(n_tasks, *chunk_key).groupBy(*chunk_key)
        for df in (salted, replicated)
    )
    return rows.cogroup(logits).applyInArrow(compute_chunk_loss, schema)


def run_losses(row_losses: DataFrame) -> DataFrame:
    """Compute the mean loss per target for each run and split, and count rows that are truncated or lack targets."""
    total_loss = F.sum(F.col("loss") * F.col("n_targets"))
    return row_losses.groupBy("run_id", "split").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("n_tokens") > F.length("tokens")).alias("n_truncated"),
        F.count_if(F.col("n_targets") == 0).alias("n_without_target"),
        F.sum("n_targets").alias("n_targets"),
        F.try_divide(total_loss, F.sum("n_targets")).alias("loss"),
    )


def target_mask(tokens: bytes, user_marker: bytes, model_marker: bytes) -> bytes:
    """Return a mask with 1 for each response token. The first token has no predecessor, so it is never a target."""
    mask, marker_index = bytearray(len(tokens)), -1
    while (marker_index := tokens.find(model_marker, marker_index + 1)) >= 0:
        start = max(marker_index + len(model_marker), 1)
        next_turn = tokens.find(user_marker, start)
        end = len(tokens) if next_turn < 0 else next_turn
        mask[start:end] = b"\x01" * (end - start)
    return bytes(mask)


def _negative_log_softmax(weights: pa.Table) -> np.ndarray:
    """Return the row-wise negative log-softmax of the logit matrix."""
    logits = np.zeros((N_TOKENS, N_TOKENS))
    logits[weights["token"].to_numpy(), weights["next_token"].to_numpy()] = weights[
        "weight"
    ].to_numpy()
    logits -= logits.max(axis=1, keepdims=True)
    return np.log(np.exp(logits).sum(axis=1, keepdims=True)) - logits


def _compute_batch_loss(rows: pa.Table, loss_matrix: np.ndarray) -> dict[str, pa.Array]:
    sequences, *markers = (
        rows[name].cast(pa.binary()).to_pylist()
        for name in ("tokens", *_MARKER_COLUMNS)
    )
    masks = list(map(target_mask, sequences, *markers))
    tokens, is_target = (
        np.frombuffer(b"".join(parts), np.uint8) for parts in (sequences, masks)
    )
    target_indices = np.flatnonzero(is_target)
    counts = np.array([mask.count(1) for mask in masks], np.int64)
    row_indices = np.repeat(np.arange(len(rows)), counts)
    totals = np.bincount(
        row_indices,
        loss_matrix[tokens[target_indices - 1], tokens[target_indices]],
        len(rows),
    )
    means = pa.array(totals / np.maximum(counts, 1), mask=counts == 0)
    return {
        "target_mask": pa.array(masks, pa.binary()),
        "n_targets": pa.array(counts),
        "loss": means,
    }
