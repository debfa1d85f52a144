"""Check response losses against a byte-level reference implementation and hand-computed values. Chats are synthetic."""

import functools
import math

import pytest

from evalframe.jobs import response_loss
from evalframe.operators.response_loss import compute_loss, tokenise
from evalframe.plans.jobs import response_loss_job
from tests.support import assert_same_rows, make_df, run_sql, collect_tuples
from tests.test_jobs import qa_rows, runs, templates

UNIFORM_LOSS = math.log(256)


def reference_losses(tables):
    weights = {
        tuple(row.values())[:3]: row["weight"]
        for row in run_sql("FROM base_weights", tables)
    }

    @functools.cache
    def next_token_losses(model, token):
        logits = [
            weights.get((model, token, next_token)) or 0.0 for next_token in range(256)
        ]
        logits = [logit if math.isfinite(logit) else 0.0 for logit in logits]
        max_logit = max(logits)
        normaliser = math.log(sum(math.exp(logit - max_logit) for logit in logits))
        return [normaliser + max_logit - logit for logit in logits]

    statement = """
        FROM eval_runs JOIN chat_templates USING (model) JOIN qa_rows USING (dataset_id)
        WHERE split IN ('train', 'validation') AND question IS NOT NULL AND answer IS NOT NULL
    """
    for row in run_sql(statement, tables):
        user_marker = row["user_marker"]
        model_marker = row["model_marker"]
        end_marker = row["end_marker"]
        system_prompt, question, answer = (
            row[name].strip() for name in ("system_prompt", "question", "answer")
        )
        tokens = f"{user_marker}{system_prompt}\n\n{question}{end_marker}{model_marker}{answer}{end_marker}".encode()
        truncated = tokens[:1024]
        in_response = False
        losses = []
        for position in range(len(truncated)):
            in_response |= truncated.endswith(model_marker.encode(), 0, position)
            in_response &= not truncated.startswith(user_marker.encode(), position)
            if in_response:
                losses.append(
                    next_token_losses(row["model"], truncated[position - 1])[
                        truncated[position]
                    ]
                )
        mean_loss = sum(losses) / len(losses) if losses else None
        yield row["run_id"], row["row_id"], row["split"], len(tokens), len(
            losses
        ), mean_loss


@pytest.mark.parametrize("source", ["sample_tables", "awkward_tables"])
def test_response_loss_matches_reference_for_every_tuning_row(spark, request, source):
    tables = request.getfixturevalue(source)
    actual = collect_tuples(response_loss_job(spark, tables))
    assert actual
    assert_same_rows(actual, reference_losses(tables))


def test_target_mask_respects_embedded_markers_and_ignores_truncated_markers():
    cases = {
        "<u>q<m>ab": "000000011",
        "<m>a<m>b<u>c<m>d": "0001111100000001",
        "<m>aaaaaaaaaaa<u>": "000" + "1" * 13,
    }
    cases |= {"<m><u>": "000000", "<u>qqqqqqqqqqq<m>a": "0" * 16, "": ""}
    rows = [(row_id, "m", "<u>", "<m>", text) for row_id, text in enumerate(cases)]
    texts = make_df(
        "id int, model string, user_marker string, model_marker string, text string",
        rows,
    )
    losses = compute_loss(
        tokenise(texts, 16),
        make_df("base_weights", [("other", 97, 98, 5.0)]),
        chunk_tokens=10,
    )
    expected = [
        (bytes(map(int, mask)), UNIFORM_LOSS if "1" in mask else None)
        for mask in cases.values()
    ]
    assert_same_rows(
        collect_tuples(losses, "id", "target_mask", "loss"),
        [(n, *row) for n, row in enumerate(expected)],
    )


def test_job_weights_target_tokens_equally_and_reports_unusable_inputs(store):
    # The prompt template adds 35 bytes to the question. The weights give P("a" | "a") = 0.5.
    rows = qa_rows(
        train=[("q", "aaaa"), ("qqq", "a"), ("q" * 5, "a"), ("q", None)],
        validation=[("q", "b")],
    )
    weights = make_df(
        "base_weights", [("small", 97, 97, math.log(255)), ("small", 10, 97, math.nan)]
    )
    eval_runs = runs({}, {"run_id": 2}, {"run_id": 3, "model": "unknown"})
    sequences = response_loss.run(
        eval_runs, templates(), rows, weights, store, limit=40
    )
    first = sequences.filter("run_id = 2 AND row_id = 0").first()
    assert (first.tokens[-5:], first.target_mask[-5:], first.n_tokens) == (
        b"\naaaa",
        bytes([0, 1, 1, 1, 1]),
        48,
    )
    train_loss = (UNIFORM_LOSS + 3 * math.log(2) + UNIFORM_LOSS + math.log(510)) / 6
    expected = [
        ("train", 3, 3, 1, 6, train_loss),
        ("validation", 1, 1, 0, 4, UNIFORM_LOSS),
    ]
    commit = store.latest()
    assert_same_rows(
        collect_tuples(commit.read("run_losses")),
        [(run_id, *row) for run_id in (1, 2) for row in expected],
    )
    assert collect_tuples(commit.read("rows_without_target"), "run_id", "row_id") == [
        (1, 2),
        (2, 2),
    ]
    assert collect_tuples(commit.read("quarantined_rows"), "row_id", "reason") == [
        (3, "no_answer")
    ]
    assert collect_tuples(commit.read("runs_without_template")) == [(3, "unknown")]
    assert commit.read("sequences/split=validation").count() == 2
