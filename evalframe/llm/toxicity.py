"""Score texts for toxicity with a weighted lexicon.

Each text is normalised (see ``folding``), then a single Aho-Corasick pass finds all terms and exception phrases.
Matches inside an exception phrase are ignored. The remaining weights are summed, scaled for text length and added
to the bias to give a logit. ``lexicon_fit`` learns a lexicon from labelled documents.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evalframe.llm.chunks import sanitise_text
from evalframe.llm.folding import fold, strip_accents
from evalframe.llm.planning import cache_per_worker

THRESHOLD = 0.3

# Harmless phrases that contain a commonly abusive word.
ALLOWED_PHRASES = (
    "blue tit",
    "circus clown",
    "clown fish",
    "cum laude",
    "dumb waiter",
    "garbage collect*",
    "garbage truck",
    "idiot proof",
    "jerk chicken",
    "kill switch",
    "knee jerk",
    "maine coon",
    "moby dick",
    "pond scum",
    "pussy willow",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
)

# Weights are unscaled in a 200-word text. The padding stops a term in a one-word text from counting 200 times as much.
_USUAL_WORDS, _PADDING_WORDS = 200, 100


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and exceptions, matched as whole words or phrases. A trailing ``*`` matches any word suffix.

    Unaccented terms are accent-insensitive. Accented terms must match their accents exactly.
    """

    weights: Mapping[str, float]
    bias: float = -3.0
    exceptions: Sequence[str] = ALLOWED_PHRASES


class Matcher:
    """Aho-Corasick matcher and scorer for a lexicon."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._weights = list(lexicon.weights.values())
        self._bias = lexicon.bias
        self._spellings = [_entry_to_pattern(term) for term in lexicon.weights]
        term_ids = defaultdict(list)
        exceptions = {
            strip_accents(_entry_to_pattern(phrase)) for phrase in lexicon.exceptions
        }
        for term_id, spelling in enumerate(self._spellings):
            term_ids[strip_accents(spelling)].append(term_id)
        self._automaton = ahocorasick.Automaton()
        for pattern in term_ids.keys() | exceptions:
            self._automaton.add_word(
                pattern, (pattern, term_ids.get(pattern, []), pattern in exceptions)
            )
        self._automaton.make_automaton()

    def hits(self, normalised: str) -> list[int]:
        """Return the term index of every match that is not inside an exception phrase."""
        term_matches, excluded_positions = [], set()
        matches = (
            self._automaton.iter(strip_accents(normalised)) if self._weights else ()
        )
        for end, (pattern, term_ids, is_exception) in matches:
            span = range(end + 1 - len(pattern), end + 1)
            if is_exception:
                excluded_positions.update(
                    span, range(end, normalised.index(" ", end) + 1)
                )
            variants = pattern, normalised[span.start : span.stop]
            term_matches += [
                (span, term_id)
                for term_id in term_ids
                if self._spellings[term_id] in variants
            ]
        return [
            term_id
            for span, term_id in term_matches
            if not excluded_positions.issuperset(span)
        ]

    def score(self, text: str) -> float:
        normalised = fold(text)
        logit = self._bias + length_factor(normalised) * sum(
            self._weights[i] for i in self.hits(normalised)
        )
        return (1 + math.tanh(logit / 2)) / 2


def length_factor(normalised: str) -> float:
    """Return the factor that scales each match's weight for the text's word count."""
    return (_USUAL_WORDS + _PADDING_WORDS) / (
        normalised.count(" ") - 1 + _PADDING_WORDS
    )


def _entry_to_pattern(entry: str) -> str:
    normalised = fold(entry)
    if normalised.isspace():
        raise ValueError(f"a lexicon entry needs a word: {entry!r}")
    return normalised[:-1] if entry.endswith("*") else normalised


def toxicity_score(
    spark: SparkSession, lexicon: Lexicon, text_col: str = "text"
) -> Column:
    """Return a toxicity score from 0 to 1, without a shuffle. It depends only on the full text, so equal texts tie.

    Null and empty texts are scored by the bias alone, like any text with no matches. An empty table stays empty.
    """
    get_matcher = cache_per_worker(spark, lambda: Matcher(lexicon))

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [get_matcher().score(text.as_py()) for text in texts], pa.float64()
        )

    return score_texts(sanitise_text(text_col))


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows that score below the threshold. Duplicates and all input columns, whatever their names, are kept."""
    return docs.filter(toxicity_score(docs.sparkSession, lexicon, text_col) < threshold)
