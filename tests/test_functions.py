"""Test column expressions against their Python equivalents and hand-computed values."""

import itertools
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from evalframe.functions import calls, chat, grading, numbers, text
from tests.support import make_df, records


def evaluate(expression, schema, rows):
    return [
        row["value"]
        for row in records(make_df(schema, rows).select(expression.alias("value")))
    ]


def evaluate_each(function, data_type, values):
    return evaluate(function("x"), f"x {data_type}", [(value,) for value in values])


def test_strip_matches_python_strip():
    padded = [
        f"{chr(code)}a{chr(code)}b{chr(code)}" for code in [*range(0x3100), 0xFEFF]
    ]
    assert evaluate_each(text.strip, "string", padded) == [
        value.strip() for value in padded
    ]


def test_is_filled_accepts_whitespace_and_array_of_nulls():
    assert evaluate_each(text.is_filled, "string", [None, "", " ", "x"]) == [
        False,
        False,
        True,
        True,
    ]
    actual = evaluate_each(
        lambda name: text.is_filled(name, text.TEXT_LIST),
        "array<string>",
        [None, [], [None]],
    )
    assert actual == [False, False, True]


def test_to_text_joins_stripped_items_with_newlines():
    lists = [None, [], ["a", "", None, " b "], [" ", "c"]]
    assert evaluate_each(
        lambda name: text.to_text(name, text.TEXT_LIST), "array<string>", lists
    ) == [
        "",
        "",
        "a\nb",
        "\nc",
    ]
    assert evaluate_each(text.to_text, "int", [None, 25]) == ["", "25"]


def test_lengths_count_code_points():
    long_text = "\N{WRENCH}" * 103
    assert evaluate_each(text.preview, "string", [long_text]) == [long_text[:100]]
    assert evaluate_each(text.estimated_tokens, "string", [long_text, "abc"]) == [25, 0]


def test_training_text_matches_rendered_chat_and_starts_with_inference_prompt():
    columns = [
        "system_prompt",
        "question",
        "answer",
        "user_marker",
        "model_marker",
        "end_marker",
    ]
    # Synthetic chat data.
    row = (" Be brief. ", "Why?\n", " Wear. ", "<u>", "<m>", "<e>")
    rendered = F.array(
        chat.inference_prompt(),
        chat.training_text(),
        chat.render(chat.training_messages()),
    )
    prompt = "<u>Be brief.\n\nWhy?<e><m>"
    assert evaluate(
        rendered, ", ".join(f"{name} string" for name in columns), [row]
    ) == [[prompt, f"{prompt}Wear.<e>", f"{prompt}Wear.<e>"]]


def test_common_prefix_length():
    base_text = "\N{WRENCH}ab" * 30
    pairs = [
        (base_text[:length] + suffix, base_text)
        for length in range(len(base_text) + 1)
        for suffix in ("", "x")
    ]
    actual = evaluate(text.common_prefix_length("a", "b"), "a string, b string", pairs)
    assert actual == [len(os.path.commonprefix(pair)) for pair in pairs]


@pytest.mark.parametrize("places", [0, 2, 3, 4, 9])
def test_round_exact_matches_python_round_including_near_ties(places):
    rng = random.Random(places)
    midpoints = [(2 * step + 1) / (2 * 10**places) for step in range(-2000, 2000)]
    neighbours = [
        math.nextafter(midpoint, direction)
        for midpoint in midpoints
        for direction in (-math.inf, math.inf)
    ]
    random_values = [
        rng.uniform(-1, 1) * 10 ** rng.randint(-12, 20) for _ in range(4000)
    ]
    values = [*midpoints, *neighbours, *random_values, 0.0, 1e308, 5e-324, math.inf]
    rounded = evaluate_each(
        lambda name: numbers.round_exact(name, places), "double", values
    )
    assert rounded == [round(value, places) for value in values]


def test_running_sums():
    lists = [list(range(1, size + 1)) for size in range(70)]
    assert evaluate_each(numbers.running_sums, "array<int>", lists) == [
        [*itertools.accumulate(row)] for row in lists
    ]


def test_finite_replaces_nan_and_infinity_with_null():
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate_each(numbers.finite, "double", values) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_ceil_div_is_exact_beyond_double_precision():
    assert evaluate_each(
        lambda name: numbers.ceil_div(name, 2), "bigint", [0, 1, 2**60 + 1]
    ) == [0, 1, 2**59 + 1]


def test_verdict_uses_rounded_gain_and_treats_regression_as_flat():
    expected = {
        0.85 - 0.7: grading.SIGNIFICANT,
        0.14996: grading.SIGNIFICANT,
        0.14994: grading.MODERATE,
        0.35 - 0.3: grading.MODERATE,
        0.04994: grading.FLAT,
        -0.5: grading.FLAT,
        None: grading.FLAT,
    }
    assert evaluate_each(grading.verdict, "double", expected) == list(expected.values())


def test_irrelevant_answer_is_in_cluster_c_regardless_of_correctness():
    scores = [(0.7, 0.7), (0.7, 0.6996), (0.6996, 1.0), (0.0, 0.0)]
    assert evaluate(grading.cluster("r", "c", 0.7), "r double, c double", scores) == [
        "A",
        "B",
        "C",
        "C",
    ]


def test_has_enough_context_accepts_exactly_80_percent():
    counts = [(4, 5), (799, 1000), (0, 3)]
    assert evaluate(
        grading.has_enough_context("a", "b"), "a bigint, b bigint", counts
    ) == [True, False, False]


def test_retry_rules():
    expected = {
        (None, 4): ("replied", 0, "replied"),
        ("", 0): ("retry", 5, "open"),
        ("rate limit", 3): ("retry", 5, "open"),
        ("code 14290", 3): ("rate_limit", 20, "open"),
        ("Rate_Limit", 4): ("rate_limit", 20, "exhausted"),
        ("timeout", 4): ("terminal", 0, "terminal"),
    }
    kind = calls.classify_attempt()
    result = F.struct(
        kind, calls.backoff_seconds(kind), calls.call_outcome(kind, "attempt")
    )
    actual = evaluate(result, "error string, attempt int", expected)
    assert [tuple(row.values()) for row in actual] == list(expected.values())


def test_bracket_span_is_empty_without_closing_bracket():
    assert evaluate_each(
        calls.bracket_span, "string", ["{" * 2_000_000, "a [b} c] d"]
    ) == ["", "[b} c]"]
