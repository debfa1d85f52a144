"""Learn a toxicity lexicon, in any language, from labelled documents.

Spark computes per-class document frequencies for words and stems, and selects the terms significantly associated
with the toxic class. A stem qualifies only if it has several distinct continuations in toxic documents, so
"worthless" doesn't cause "worth" to be flagged. Weights are fitted by logistic regression on the same sum that the
lexicon uses for scoring, so a term that merely co-occurs with toxic terms gets little weight.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evalframe.llm.chunks import sanitise_text
from evalframe.llm.folding import UNSPACED_SCRIPT_PATTERN, fold
from evalframe.llm.planning import bounded_sample, cache_per_worker
from evalframe.llm.ragged import Ragged
from evalframe.llm.toxicity import ALLOWED_PHRASES, Lexicon, Matcher, length_factor
from evalframe.sources.scratch import materialise

_STEM_LENGTHS = range(4, 11)
# Minimum toxic-to-clean frequency ratio and minimum log-likelihood ratio for a candidate term.
_MIN_LIFT, _MIN_EVIDENCE = 3, 5
_SMOOTHING = 5
_PENALTY, _STEPS, _STEP_SIZE = 0.1, 300, 0.3


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 25_000,
    exceptions: Sequence[str] = ALLOWED_PHRASES,
) -> Lexicon:
    """Fit a lexicon on at most ``max_examples`` rows of ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1).

    Every term that passes the significance test is fitted, so only the sample bounds the size of the lexicon.

    Null labels, labels without a document and all other columns are ignored. Null texts are treated as empty, and
    examples are deduplicated by text and label. If either class has no words, the lexicon is empty and flags nothing.
    """
    labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    sample = F.broadcast(bounded_sample(labels, labels.count(), max_examples))

    @F.arrow_udf("string")
    def fold_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            (fold(text.as_py()) for text in texts), pa.string(), size=len(texts)
        )

    labelled = docs.select("doc_id", "text").join(sample, "doc_id")
    examples = materialise(
        labelled.select(
            fold_texts(sanitise_text("text")).alias("folded"), "toxic"
        ).distinct()
    )
    scores = _candidate_terms(examples)
    if not scores:
        return Lexicon({}, exceptions=exceptions)
    features = _term_rates(examples, Lexicon(scores, exceptions=exceptions)).toArrow()
    weights, bias = _fit(features, np.array(list(scores.values())))
    return Lexicon(
        {term: weight for term, weight in zip(scores, weights.tolist()) if weight > 0},
        bias,
        exceptions,
    )


def _candidate_terms(examples: DataFrame) -> dict[str, float]:
    """Return the significant terms, each with a score that increases with its lift and log-likelihood ratio."""
    # Unspaced scripts are tokenised per character, so use character bigrams to approximate words.
    bigrams = F.regexp_extract_all(
        "folded", F.lit(f" (?=({UNSPACED_SCRIPT_PATTERN} {UNSPACED_SCRIPT_PATTERN}))")
    )
    tokenised = examples.select(
        "toxic",
        F.array_remove(F.array_union(F.split("folded", " "), bigrams), "").alias(
            "words"
        ),
    )
    class_totals = dict(
        tokenised.groupBy("toxic").agg(F.sum(F.size("words"))).collect()
    )
    if not (class_totals.get(True) and class_totals.get(False)):
        return {}
    word_counts = (
        tokenised.select("toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            F.count_if("toxic").alias("in_toxic"),
            F.count_if(~F.col("toxic")).alias("in_clean"),
        )
    )
    # A stem length of 0 denotes the whole word.
    word, stem_len = F.col("word"), F.col("cut")
    next_char = F.when(
        F.col("in_toxic") > 0, F.ascii(F.substr(word, stem_len + 1, F.lit(1)))
    )
    terms = (
        word_counts.withColumn("cut", F.explode(F.lit([0, *_STEM_LENGTHS])))
        .filter(stem_len <= F.length(word))
        .groupBy(
            stem_len,
            F.when(stem_len > 0, F.concat(F.left(word, stem_len), F.lit("*")))
            .otherwise(word)
            .alias("term"),
        )
        .agg(
            F.sum("in_toxic").alias("in_toxic"),
            F.sum("in_clean").alias("in_clean"),
            (F.min(next_char) < F.max(next_char)).alias("branches"),
        )
        .filter((stem_len == 0) | F.col("branches"))
    )

    # Divide each count by its class's share of all words to correct for class imbalance.
    toxic_share = class_totals[True] / sum(class_totals.values())
    toxic_freq = F.col("in_toxic") / toxic_share
    clean_freq = F.col("in_clean") / (1 - toxic_share)

    def class_llr(count_col: str, scaled: Column) -> Column:
        return F.coalesce(
            F.col(count_col) * F.log(scaled / (F.col("in_toxic") + F.col("in_clean"))),
            F.lit(0.0),
        )

    llr = class_llr("in_toxic", toxic_freq) + class_llr("in_clean", clean_freq)
    score = (
        F.log((toxic_freq + _SMOOTHING) / (clean_freq + _SMOOTHING))
        / 2
        * (llr / (2 * _MIN_EVIDENCE)) ** 0.25
    )
    significant_terms = terms.filter(
        (toxic_freq >= _MIN_LIFT * clean_freq) & (llr >= _MIN_EVIDENCE)
    )
    return dict(sorted(significant_terms.select("term", score).collect()))


def _term_rates(examples: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each example's label, matched ``terms`` and length-normalised term frequencies (``rates``)."""
    get_matcher = cache_per_worker(examples.sparkSession, lambda: Matcher(lexicon))

    @F.arrow_udf("terms array<int>, rates array<float>")
    def match_terms(texts: pa.Array) -> pa.Array:
        results = []
        for folded in (text.as_py() for text in texts):
            terms, counts = np.unique(
                np.array(get_matcher().hits(folded), np.int32), return_counts=True
            )
            results.append((terms, (counts * length_factor(folded)).astype(np.float32)))
        return pa.array(
            results,
            pa.struct({"terms": pa.list_(pa.int32()), "rates": pa.list_(pa.float32())}),
        )

    # A deterministic sort key makes the floating-point results of the fit exactly reproducible.
    features = examples.select(
        "toxic",
        F.xxhash64("folded", "toxic").alias("order"),
        match_terms("folded").alias("found"),
    )
    return features.select("toxic", "order", "found.*")


def _fit(features: pa.Table, scores: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias with projected Adam. Higher-scoring terms are regularised less."""
    features = features.sort_by("order")
    terms = Ragged.of_lists(features["terms"])
    labels = features["toxic"].to_numpy()
    rows = terms.owners()
    values = Ragged.of_lists(features["rates"]).values * scores[terms.values]
    parameters, momentum, variance = np.zeros((3, len(scores) + 1))
    weights = parameters[:-1]
    parameters[-1] = np.log(labels.mean() / (1 - labels.mean()))
    for step in range(1, _STEPS + 1):
        logits = parameters[-1] + np.bincount(
            rows, values * weights[terms.values], len(labels)
        )
        errors = (1 + np.tanh(logits / 2)) / 2 - labels
        weight_gradient = (
            np.bincount(terms.values, values * errors[rows], len(weights))
            + _PENALTY * weights
        )
        gradient = np.append(weight_gradient, errors.sum())
        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        direction = (
            momentum / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.99**step)) + 1e-9)
        )
        parameters -= _STEP_SIZE * (1 - step / (_STEPS + 1)) * direction
        np.maximum(weights, 0, out=weights)
    return weights * scores, float(parameters[-1])
