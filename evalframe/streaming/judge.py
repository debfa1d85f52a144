"""Streaming queries for judge usage, token debt, call outcomes, reply validation and scoring of new answers."""

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.functions.calls import classify_attempt, attempt_tokens, call_outcome
from evalframe.models import JudgeLoader
from evalframe.models.identity import fingerprint
from evalframe.operators.batches import repartition_by_key
from evalframe.operators.cases import to_test_cases, find_unmatched_rows
from evalframe.operators.judging import JUDGED_SCHEMA, measure, measurement_rows
from evalframe.operators.ledger import minute_charges, minute_ledger
from evalframe.operators.replies import (
    PARSED_COLUMNS,
    VALID,
    filter_validatable_replies,
    validate_replies,
)
from evalframe.settings import ATTEMPT_KEY, CASE_KEY, Budget
from evalframe.sources.keyed_table import KeyedTable
from evalframe.sources.store import Store
from evalframe.streaming.live_table import PUBLISHED, LiveTable, cached
from evalframe.streaming.touched import AffectedBlocks


def _build_upsert_table(
    changes_df: DataFrame, store: Store, key: list[str], **settings: object
) -> LiveTable:
    table = KeyedTable(store / PUBLISHED, changes_df.schema.toDDL(), key)
    return LiveTable(changes_df, store, table.upsert, table.read, settings)


def live_usage(
    attempts_df: DataFrame, store: Store, budget: Budget = Budget()
) -> LiveTable:
    """Count each judge's calls and tokens over one-minute windows that slide every ten seconds."""
    usage_df = (
        attempts_df.select(
            *ATTEMPT_KEY, "judge", "ts", attempt_tokens(budget).alias("tokens")
        )
        .dropDuplicates(ATTEMPT_KEY)
        .groupBy(
            "judge",
            F.window("ts", "60 seconds", "10 seconds")["start"].alias("window_start"),
        )
        .agg(F.count("*").alias("n_calls"), F.sum("tokens").alias("tokens"))
        .withColumn(
            "over_budget",
            (F.col("n_calls") > budget.calls) | (F.col("tokens") > budget.tokens),
        )
    )
    return _build_upsert_table(
        usage_df, store, ["judge", "window_start"], budget=budget
    )


def live_debt(
    attempts_df: DataFrame, store: Store, budget: Budget = Budget()
) -> LiveTable:
    """Track each judge's charges and token debt per minute, across all jobs that call it.

    A late attempt may increase the debt of every subsequent minute, but changes the charges of its own minute only.
    Therefore only the charges are stored, and the debt is computed on read, for any token limit.
    """
    charges = _build_upsert_table(
        minute_charges(attempts_df, budget),
        store,
        ["judge", "minute"],
        reply_tokens=budget.reply_tokens,
    )
    return dataclasses.replace(
        charges, read=lambda: minute_ledger(charges.read(), budget)
    )


def live_call_outcomes(attempts_df: DataFrame, store: Store) -> LiveTable:
    """Track each call's outcome, based on the error of its highest-numbered attempt so far.

    Duplicate rows don't affect these aggregates, so one small state row per call is enough.
    """
    calls_df = (
        attempts_df.select(*ATTEMPT_KEY, "ts", classify_attempt().alias("kind"))
        .groupBy("call_id")
        .agg(
            F.size(F.collect_set("attempt")).cast("bigint").alias("n_attempts"),
            F.max("attempt").alias("last_attempt"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            call_outcome(F.max_by("kind", "attempt"), F.max("attempt")).alias(
                "outcome"
            ),
        )
    )
    return _build_upsert_table(calls_df, store, ["call_id"])


def live_reply_routing(attempts_df: DataFrame, store: Store) -> LiveTable:
    """Route each reply exactly once to the ``valid`` or ``quarantine`` table. The result counts replies in both."""
    output_store = store / PUBLISHED
    group_cols = ["judge", "reply_schema", "status"]
    replies_df = filter_validatable_replies(attempts_df).select(
        *ATTEMPT_KEY, "judge", "reply_schema", "reply"
    )

    def apply_batch(batch_df: DataFrame, batch_name: str) -> None:
        is_valid = F.col("status") == VALID
        tables = {
            "valid": batch_df.filter(is_valid).select(
                *ATTEMPT_KEY, *group_cols, *PARSED_COLUMNS
            ),
            "quarantine": batch_df.filter(~is_valid).select(
                *ATTEMPT_KEY, *group_cols, "reply"
            ),
        }
        with cached(batch_df), output_store.commit(batch_name) as commit:
            commit.write_all(tables)

    def read_counts() -> DataFrame:
        schema = ", ".join(f"{name} string" for name in group_cols)
        routed_df = output_store.read_log("valid", schema).union(
            output_store.read_log("quarantine", schema)
        )
        return routed_df.groupBy(*group_cols).agg(F.count("*").alias("n_replies"))

    return LiveTable(
        validate_replies(replies_df.dropDuplicates(ATTEMPT_KEY)).drop("payload"),
        store,
        apply_batch,
        read_counts,
    )


def live_scores(
    answers_df: DataFrame, cases_df: DataFrame, store: Store, load_judge: JudgeLoader
) -> LiveTable:
    """Score a stream of fine-tuned answers against a static table of cases, once per case.

    Scores are written to the ``entries`` table and unmatched answers to ``quarantine``. Each judge requires its own
    store.
    """
    output_store = store / PUBLISHED

    def apply_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df), output_store.commit(batch_name) as commit:
            affected = AffectedBlocks(batch_df)
            matched_df = affected.blocks(cases_df.filter(affected.nearby())).join(
                batch_df, CASE_KEY
            )
            test_cases_df = to_test_cases(matched_df, "finetuned_answer")
            entries_df = commit.write(
                "entries",
                measure(repartition_by_key(test_cases_df, *CASE_KEY), load_judge),
            )
            commit.write("quarantine", find_unmatched_rows(batch_df, entries_df))

    def read_scores() -> DataFrame:
        return measurement_rows(output_store.read_log("entries", JUDGED_SCHEMA))

    return LiveTable(
        answers_df.dropDuplicates(CASE_KEY),
        store,
        apply_batch,
        read_scores,
        {"judge": fingerprint(load_judge)},
    )
