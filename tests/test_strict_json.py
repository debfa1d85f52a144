"""Tests for JSON handling, using Python's parser as the reference. The malformed inputs are synthetic."""

import collections
import json
import random
import re

import pyarrow.parquet as pq
import pytest

from evalframe.functions.json_walk import Cursor
from evalframe.functions.strict_json import (
    INTEGER,
    NUMBER,
    SCORE,
    STRING,
    ArrayShape,
    MapShape,
    StructShape,
    NormalizedJson,
    with_json,
)
from evalframe.operators.replies import (
    extract_payloads,
    normalise_payloads,
    validate_replies,
    classify_faults,
)
from evalframe.plans import jobs, judge_calls, scoring, streams
from evalframe.sources import archives
from tests.support import (
    arrow_table,
    assert_same_rows,
    timestamp_at,
    make_df,
    records,
    collect_tuples,
)

INVALID = object()
KINDS = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}
SEEDS = [
    '{"a": [1, -2.50, 3e2, true, null], "b": {"c": "d\\n\\u00e9\\"", "c": 0}}',
    '[{"score": 7, "reason": "x 1, y"}, [], {}]',
    '"text"',
    "-0.5",
]


def parse(text, **options):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant, **options)
    except ValueError:
        return INVALID


@pytest.fixture(scope="module")
def mutated():
    """Return a DataFrame of JSON strings with up to two random mutations each; about a third remain valid."""
    rng = random.Random(1)
    insertions = [
        *"{}[]\",:\\ \n\t\x00\x0c'0-+.ex/",
        "NaN",
        "Infinity",
        "//",
        "",
        "",
        "]",
        ",1",
    ]
    texts = set()
    for _ in range(8000):
        text = rng.choice(SEEDS)
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(text))
            text = text[:pos] + rng.choice(insertions) + text[pos + rng.randint(0, 1) :]
        texts.add(text)
    return make_df("text string", [(text,) for text in texts])


@pytest.mark.parametrize("control_characters", [False, True])
def test_with_json_matches_python_parser(mutated, control_characters):
    parsed_df = with_json(mutated, "json", "text", NormalizedJson(), control_characters)
    for text, parsed in collect_tuples(parsed_df):
        actual = INVALID if parsed is None else json.loads(parsed["value"] or text)
        assert actual == parse(text, strict=not control_characters), text


@pytest.mark.parametrize("control_characters", [False, True])
def test_cursor_grammar_check_matches_python_parser(mutated, control_characters):
    def parse_with_cursor(text):
        cursor = Cursor(text, control_characters)
        try:
            strict_text = cursor.rewritten()
            cursor.expect("")
        except ValueError:
            return INVALID
        return json.loads(strict_text)

    for (text,) in collect_tuples(mutated):
        assert parse_with_cursor(text) == parse(
            text, strict=not control_characters
        ), text


def reference_fault(text, **options):
    """Classify the JSON fault using Python's parser, or return None if the text is valid.

    Text is truncated ("cut") if completing its last token makes it parse, or fail only at the end of input.
    """

    def get_parse_error(candidate):
        try:
            json.loads(
                candidate.replace("NaN", "???").replace("Infinity", "????????"),
                **options,
            )
        except json.JSONDecodeError as error:
            return error

    if not get_parse_error(text):
        return None
    if not text.strip(" \t\n\r"):
        return "blank"
    for suffix in [
        "",
        '"',
        'n"',
        '0000"',
        "0",
        "rue",
        "ue",
        "e",
        "alse",
        "lse",
        "se",
        "ull",
        "ll",
        "l",
    ]:
        if not (error := get_parse_error(text + suffix)) or error.pos == len(
            text + suffix
        ):
            return "cut"
    return "trailing" if get_parse_error(text).msg == "Extra data" else "syntax"


@pytest.mark.parametrize("control_characters", [False, True])
def test_fault_classification_matches_python_parser(mutated, control_characters):
    rng = random.Random(2)
    texts = [
        variant
        for (text,) in collect_tuples(mutated)
        for variant in (text, text[: rng.randint(0, len(text))])
    ]
    fault_counts = collections.Counter()
    for text in texts:
        fault = Cursor(text, control_characters).fault()
        assert (fault and fault.kind) == reference_fault(
            text, strict=not control_characters
        ), text
        assert not fault or reference_fault(text[: fault.position], strict=False) in (
            None,
            "blank",
            "cut",
        ), text
        fault_counts[fault and fault.kind] += 1
    assert len(fault_counts) == 5 and min(fault_counts.values()) > 50


def test_invalid_replies_report_fault_kind_and_position():
    expected = [
        ('Here: {"score": 7, "reason": "it stops', "cut", 38),
        ('{"score": 7, "why": {"a": 1}, "reason": "a\nb', "cut", 44),
        ("\U0001f600 {'score': 7}", "syntax", 3),
        ('{"score": 7, "reason": ""} or [8]', "trailing", 27),
        ("I can't rate this.", "no_json", 18),
        ('{"score": "7", "reason": ""}', "shape", None),
        ('So: {"score": 7, "reason": ""}. Done.', None, None),
    ]
    replies_df = make_df(
        "reply string, reply_schema string",
        [(reply, "score") for reply, *_ in expected],
    )
    assert collect_tuples(
        classify_faults(validate_replies(replies_df)),
        "reply",
        "fault",
        "fault_position",
    ) == sorted(expected)


@pytest.mark.parametrize("source", ["sample_tables", "awkward_tables"])
def test_log_line_and_reply_faults_match_reference(spark, request, source):
    def is_valid_entry(line):
        entry = parse(line)
        return (
            isinstance(entry, dict)
            and type(entry.get("idx")) is int
            and -(2**63) <= entry["idx"] < 2**63
        )

    def classify_reply_fault(status, reply):
        if status in ("valid", "bad_shape"):
            return {"bad_shape": "shape"}.get(status)
        return reference_fault(re.sub(r"^[^{\[]*", "", reply), strict=False).replace(
            "blank", "no_json"
        )

    tables_dir = request.getfixturevalue(source)
    lines = collect_tuples(
        spark.read.parquet(f"{tables_dir}/checkpoint_lines.parquet"), "line_id", "line"
    )
    expected_faults = [
        (line_id, reference_fault(line) or "no_idx")
        for line_id, line in lines
        if not is_valid_entry(line)
    ]
    assert (
        expected_faults
        and collect_tuples(
            scoring.damaged_log_lines(spark, tables_dir), "line_id", "fault"
        )
        == expected_faults
    )

    calls_df = spark.read.parquet(f"{tables_dir}/judge_calls.parquet").distinct()
    call_ids = collections.defaultdict(list)
    totals = collections.Counter()
    for row in records(
        judge_calls.validate_json(spark, tables_dir).join(
            calls_df, ["call_id", "attempt"]
        )
    ):
        call_ids[
            row["judge"],
            row["reply_schema"],
            classify_reply_fault(row["status"], row["reply"]),
        ].append(row["call_id"])
        totals[row["judge"], row["reply_schema"]] += 1
    expected_report = [
        (*key, len(ids), min(ids), len(ids) / totals[key[:2]])
        for key, ids in call_ids.items()
        if key[2]
    ]
    assert expected_report and collect_tuples(
        judge_calls.reply_faults(spark, tables_dir)
    ) == sorted(expected_report)


def test_jvm_and_fallback_parsers_return_same_values():
    scalars = [
        '"7"',
        '"\\u00e9\\ud83d"',
        "7",
        "7.0",
        "7e0",
        "0.1",
        "1e999",
        "9" * 19,
        "9" * 40,
        "true",
        "null",
    ]
    values = [
        *scalars,
        "[]",
        "{}",
        *[f"[{text}]" for text in scalars],
        *[f'{{"a": {text}}}' for text in scalars],
    ]
    values += [f"[{text}, {text}]" for text in values]
    shapes = dict(
        s=STRING,
        n=NUMBER,
        i=INTEGER,
        b=SCORE,
        items=ArrayShape(StructShape(a=NUMBER)),
        members=MapShape(SCORE),
    )
    object_bodies = [
        ", ".join(f'"{name}": {value}' for name in shapes) for value in values
    ]

    def parse_with_prefix(prefix):
        texts_df = make_df(
            "id int, text string",
            enumerate(f"{{{prefix}{text}}}" for text in object_bodies),
        )
        return collect_tuples(
            with_json(texts_df, "json", "text", StructShape(**shapes)),
            "id",
            "json.value.*",
        )

    # The duplicate key makes the JVM parser reject every input, forcing the fallback.
    jvm_rows = parse_with_prefix("")
    fallback_rows = parse_with_prefix('"s": "hidden", ')
    assert_same_rows(jvm_rows, fallback_rows)
    assert jvm_rows[2] == (2, None, 7.0, 7, 7.0, None, []) and jvm_rows[9] == (
        9,
        None,
        None,
        None,
        1.0,
        None,
        [],
    )


@pytest.fixture(scope="module")
def outsized_tables(tmp_path_factory):
    """Write replies and log lines with one oversized, unused field each. Rows 0-3 are valid; 4-7 are truncated."""
    nested_array = "[" * 9999 + "]" * 9999
    extra_fields = [
        f'"x": {"9" * 5001}',
        f'"{"n" * 60_000}": 1',
        f'"x": "{"s" * 21_000_000}"',
        f'"x": {nested_array}',
    ]
    suffixes = [f"{field}}}" for field in extra_fields] + [
        f'"open": {{{field}}}' for field in extra_fields
    ]
    base_call = {
        "attempt": 0,
        "run_id": 1,
        "judge": "j",
        "ts": timestamp_at(0),
        "reply_schema": "score",
        "prompt": "",
    }
    tables = {
        "judge_calls": [
            {
                **base_call,
                "call_id": n,
                "reply": f'{{"score": 7, "reason": "r", {suffix}',
            }
            for n, suffix in enumerate(suffixes)
        ],
        "checkpoint_lines": [
            (n, 1, f'{{"idx": {n}, "scores": {{"m": 1}}, {suffix}')
            for n, suffix in enumerate(suffixes)
        ],
        "baseline_answers": [(1, n, n, "q", "a", "a") for n in range(8)],
        "metric_scores": [],
    }
    tables_dir = tmp_path_factory.mktemp("outsized")
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), tables_dir / f"{name}.parquet")
    return str(tables_dir)


WHOLE = [(n,) for n in range(4)]
CUT = [(n,) for n in range(4, 8)]


@pytest.mark.parametrize(
    ("query", "condition", "column", "expected"),
    [
        (judge_calls.validate_json, "status = 'valid' AND score = 7", "call_id", WHOLE),
        (judge_calls.normalise_json, "kind = 'object'", "call_id", WHOLE),
        (jobs.judge_log_job, "score = 7", "call_id", WHOLE),
        (
            streams.stream_judge_replies,
            "status IN ('valid', 'bad_json')",
            "n_replies",
            [(4,), (4,)],
        ),
        (scoring.checkpoint_read, "scores[0].score = 1", "idx", WHOLE),
        (
            scoring.damaged_log_lines,
            "fault = 'cut' AND position = length(line)",
            "line_id",
            CUT,
        ),
        (scoring.pending_cases, "true", "idx", CUT),
        (scoring.merge_scored, "source = 'checkpoint'", "idx", WHOLE),
        (jobs.resume_scoring_job, "metric = 'm'", "n_resumed", [(4,)]),
        (streams.stream_summary, "avg_score = 1", "n", [(4,)]),
    ],
)
def test_large_or_deeply_nested_json_is_not_treated_as_malformed(
    spark, outsized_tables, query, condition, column, expected
):
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert (
        collect_tuples(query(session, outsized_tables).filter(condition), column)
        == expected
    )
    assert session.conf.getAll == original_conf


def test_parses_oversized_selected_fields():
    name, reason = "n" * 60_000, "line\n" * 4_200_000
    text = f'{{"scores": {{"{name}": 0.{"5" * 2000}}}, "reason": "{reason}"}}'
    shape = StructShape(scores=MapShape(SCORE), reason=STRING)
    [(actual,)] = collect_tuples(
        with_json(make_df("text string", [(text,)]), "json", "text", shape, True),
        "json.value",
    )
    assert actual == {"scores": [{"name": name, "value": 5 / 9}], "reason": reason}


def test_parses_deeply_nested_archive_file():
    nested_array = "[" * 100_000 + "]" * 100_000
    files_df = make_df(
        "archive_files",
        [
            (
                1,
                archives.ANSWERS_FILE,
                f'[{{"question": "q", "extra": {nested_array}}}, {nested_array}]',
            )
        ],
    )
    cases_df = archives.extract_answer_cases(
        archives.parse_files(files_df, [archives.ANSWERS_FILE])
    )
    assert collect_tuples(cases_df, "idx", "question") == [(0, "q"), (1, "")]


@pytest.mark.parametrize(
    ("file_name", "kind"),
    [(archives.ANSWERS_FILE, list), (archives.BASE_SUMMARY_FILE, dict)],
)
def test_archive_file_validation_matches_python_parser(mutated, file_name, kind):
    texts = [text for (text,) in collect_tuples(mutated)]
    texts += [f'{{"per_case": {text}}}' for text in texts] + ["[" * 100_000]
    files_df = make_df(
        "archive_files",
        [(archive_id, file_name, text) for archive_id, text in enumerate(texts)],
    )
    unreadable_df = archives.unreadable_files(
        archives.parse_files(files_df, [file_name])
    )
    expected = [
        (archive_id,)
        for archive_id, text in enumerate(texts[:-1])
        if not isinstance(parse(text), kind)
    ]
    assert collect_tuples(unreadable_df, "archive_id") == [*expected, (len(texts) - 1,)]


def assert_normalised(rows):
    assert rows
    for row in rows:
        value = parse(row["payload"], strict=False)
        if value is INVALID:
            assert (row["kind"], row["json_text"]) == ("invalid", row["payload"])
        else:
            assert (row["kind"], parse(row["json_text"])) == (
                KINDS.get(type(value), "null"),
                value,
            )


def test_normalisation_preserves_values(mutated):
    values = ["1e999", "9" * 60, '"\\ud83d"']
    edge_cases_df = make_df(
        "text string",
        [
            (text,)
            for value in values
            for text in (value, f'["a\n\\"\x01",\n\t{value}]')
        ],
    )
    replies_df = mutated.union(edge_cases_df).toDF("reply")
    assert_normalised(records(normalise_payloads(extract_payloads(replies_df))))


@pytest.mark.parametrize("source", ["sample_tables", "awkward_tables"])
def test_every_logged_reply_is_normalised(spark, request, source):
    tables_dir = request.getfixturevalue(source)
    payloads_df = judge_calls.extract_json(spark, tables_dir)
    normalised_df = judge_calls.normalise_json(spark, tables_dir)
    assert_normalised(
        records(payloads_df.join(normalised_df, ["call_id", "attempt"], "full"))
    )
