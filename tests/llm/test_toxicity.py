"""Tests for character folding, term matching and lexicon learning. All texts and insults are synthetic."""

import math
import random

import pytest

from evalframe.llm.folding import fold, strip_accents
from evalframe.llm.lexicon_fit import learn_lexicon
from evalframe.llm.toxicity import (
    THRESHOLD,
    Lexicon,
    Matcher,
    drop_toxic,
    toxicity_score,
)
from tests.llm.corpus import (
    with_conflicting_columns,
    make_documents,
    edge_case_rows,
    random_words,
)
from tests.support import make_df, collect_tuples

LEXICON = Lexicon(
    {"idiot": 2.0, "trash": 1.5, "loser*": 1.0, "shut up": 3.0}, bias=-4.0
)
LABELS_SCHEMA = "doc_id bigint, toxic int"


def match_terms(text, lexicon=LEXICON):
    return [
        list(lexicon.weights)[term_index]
        for term_index in Matcher(lexicon).hits(fold(text))
    ]


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT!",
        "1d10t",
        "id!o7",
        "\u0456d\u0456\u043et",
        "\u0399D\u0399\u039fT",
        "\xedd\xefot",
        "id\u200bio\xadt",
        "\uff49\uff44\uff49\uff4f\uff54",
        "\U0001d422diot",
        "you_idiot_you",
    ],
)
def test_matches_obfuscated_terms(disguise):
    assert match_terms(disguise) == ["idiot"]


def test_fold_is_idempotent():
    folded = fold(
        " ".join(
            chr(code_point)
            for code_point in range(0x20000)
            if not 0xD800 <= code_point < 0xE000
        )
    )
    assert fold(folded) == folded and len(strip_accents(folded)) == len(folded)


def test_accented_term_requires_matching_accents():
    assert (
        match_terms("anos A\xd1OS an\u0303os a\u0144os", Lexicon({"a\xf1o*": 1.0}))
        == ["a\xf1o*"] * 2
    )


def test_matches_whole_words_stems_and_phrases():
    text = "idiotic trashcan closer; 1o$ers, idiot idiot. Shut\n up"
    assert match_terms(text) == ["loser*", "idiot", "idiot", "shut up"]


def test_exception_suppresses_only_matches_within_its_span():
    assert match_terms("An idiot-proof trash can, idiot; trash cannot") == [
        "idiot",
        "trash",
    ]
    assert match_terms(
        "scumble scumbled scumbag", Lexicon({"scum*": 1, "scumbled": 1}, 0, ["scumbl*"])
    ) == ["scum*"]
    with pytest.raises(ValueError, match="needs a word"):
        Matcher(Lexicon({"*": 1.0}))


def test_automaton_agrees_with_naive_matcher_including_cjk_text():
    # Two Han characters form an insult; appending a third makes the phrase harmless.
    insult = "\u7b28\u86cb"
    harmless = "\u7b28\u86cb\u7cd5"
    lexicon = Lexicon(
        {**LEXICON.weights, insult: 4.0, "up up": 1.0},
        exceptions=["trash can*", "loser x", harmless],
    )
    fragments = [
        "idiot ",
        "1d10t ",
        "trash ",
        "can",
        "loser",
        "s ",
        "x ",
        "shut ",
        "up ",
        " ",
        insult,
        *harmless,
    ]

    def find_spans(entry, words):
        *entry_head, entry_last = fold(entry).split()
        for start in range(len(words) - len(entry_head)):
            *window_head, window_last = words[start : start + len(entry_head) + 1]
            if window_head == entry_head and (
                window_last.startswith(entry_last)
                if entry.endswith("*")
                else window_last == entry_last
            ):
                yield set(range(start, start + len(entry_head) + 1))

    rng = random.Random(0)
    for _ in range(300):
        text = "".join(rng.choices(fragments, k=40))
        words = fold(text).split()
        exempt_positions = set().union(
            *[
                span
                for phrase in lexicon.exceptions
                for span in find_spans(phrase, words)
            ]
        )
        expected = [
            term
            for term in lexicon.weights
            for span in find_spans(term, words)
            if not span <= exempt_positions
        ]
        assert sorted(match_terms(text, lexicon)) == sorted(expected), text
    assert match_terms(f"\u4f60\u662f{insult}\u5417 {harmless}", lexicon) == [insult]


def test_learns_lexicon_from_cjk_text():
    rng = random.Random(0)
    characters = [chr(0x4E00 + i) for i in range(40)]
    insult = characters[0] + characters[1]

    def make_text(toxic):
        sentence = "".join(rng.choices(characters, k=80)).replace(insult, characters[2])
        return sentence + (characters[3] + insult) * toxic

    rows = [
        (doc_id, make_text(doc_id % 4 == 0), int(doc_id % 4 == 0))
        for doc_id in range(300)
    ]
    labels = make_df(
        LABELS_SCHEMA, [(doc_id, toxic) for doc_id, _, toxic in rows[:200]]
    )
    score = Matcher(learn_lexicon(make_documents(rows), labels)).score
    assert all((score(text) >= THRESHOLD) == toxic for _, text, toxic in rows[200:])


def test_weights_are_normalised_by_length():
    score = Matcher(LEXICON).score
    assert score("idiot trash" + " fine" * 198) == pytest.approx(
        1 / (1 + math.exp(4 - 3.5))
    )
    assert (
        score("idiot trash")
        > THRESHOLD
        > score("idiot trash" + " fine" * 5000)
        > score("")
    )
    assert (
        Matcher(Lexicon({"idiot": 1e9}, -1e6)).score("idiot") == 1
        and Matcher(Lexicon({}, -1e6, [])).score("a") == 0
    )


def test_scores_full_text_and_keeps_edge_case_documents(spark):
    toxic_suffix_row = (50, "fine " * 200_000 + "shut up " * 20_000)
    docs = with_conflicting_columns(
        make_documents([*edge_case_rows(), toxic_suffix_row])
    )
    scores = {
        score
        for (score,) in collect_tuples(docs.select(toxicity_score(spark, LEXICON)))
    }
    assert sorted(scores) == pytest.approx([1 / (1 + math.exp(4)), 1])
    assert collect_tuples(drop_toxic(docs, LEXICON)) == collect_tuples(
        with_conflicting_columns(make_documents(edge_case_rows()))
    )
    assert drop_toxic(make_documents([]), LEXICON).isEmpty()


def make_labelled_corpus(n_docs):
    rng = random.Random(0)
    for doc_id in range(100, 100 + n_docs):
        words = random_words(rng, rng.choice([20, 100, 400]))
        toxic = doc_id % 6 == 0
        for _ in range(toxic * (2 + len(words) // 50)):
            insult = rng.choice(["blix", "skolp" + random_words(rng, 1)[0]])
            words.insert(rng.randrange(len(words)), insult)
        yield doc_id, " ".join(words), int(toxic)


def test_learned_lexicon_generalises_to_unseen_obfuscated_documents():
    rows = list(make_labelled_corpus(1200))
    docs = with_conflicting_columns(
        make_documents([*edge_case_rows(), *[row[:2] for row in rows]])
    )
    edge_case_labels = [
        (0, 0),
        (1, 1),
        (2, None),
        (None, 1),
        (-7, 0),
        (-7, 0),
        (10**6, 1),
    ]
    labels = make_df(
        LABELS_SCHEMA,
        [(doc_id, toxic) for doc_id, _, toxic in rows[:800]] + edge_case_labels,
    )
    lexicon = learn_lexicon(docs, labels, max_examples=400)
    assert (
        learn_lexicon(docs.repartition(3), labels.repartition(2), max_examples=400)
        == lexicon
    )
    score = Matcher(lexicon).score
    is_correct = [
        (score(text.replace("o", "0").replace("l", "1")) >= THRESHOLD) == toxic
        for _, text, toxic in rows[800:]
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
    assert score("skolpish") >= THRESHOLD > score("skolar blixen")


@pytest.mark.parametrize(
    "labels", [[], [(3, 0), (4, 0)], [(3, 1), (4, 1), (0, 0)], [(3, 0), (4, 1)]]
)
def test_insufficient_labels_yield_empty_lexicon(labels):
    lexicon = learn_lexicon(
        make_documents(edge_case_rows()), make_df(LABELS_SCHEMA, labels)
    )
    assert not lexicon.weights and Matcher(lexicon).score("anything") < THRESHOLD
