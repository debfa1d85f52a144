"""Predict from an answer's text whether the judge will pass it, to reduce the number of judge calls."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evalframe.functions.text import words
from evalframe.sources.store import Store

_DEFAULT_PROBABILITY = 0.5


def with_features(answers: DataFrame) -> DataFrame:
    """Replace the question and both answer columns with a ``features`` array of token overlap and length metrics."""
    text_columns = {
        "asked": "question",
        "expected": "expected_answer",
        "given": "generated_answer",
    }
    tokenised = answers.withColumns(
        {name: words(column) for name, column in text_columns.items()}
    )
    token_sets = {name: F.array_distinct(name) for name in text_columns}
    token_sets |= {
        f"{name}_pairs": _hash_bigrams(name) for name in ("expected", "given")
    }
    token_sets |= {
        f"{name}_news": F.array_except(name, "asked") for name in ("expected", "given")
    }
    features = [
        *[
            _overlap_ratio(f"expected{suffix}", f"given{suffix}")
            for suffix in ("", "_pairs", "_news")
        ],
        *[
            _overlap_ratio(f"given{suffix}", f"expected{suffix}")
            for suffix in ("", "_pairs", "_news")
        ],
        _overlap_ratio("asked", "given"),
        *[F.log1p(F.size(name)) for name in ("expected", "given")],
        *[(F.size(name) == 0).cast("double") for name in ("expected", "given")],
    ]
    passthrough_columns = [
        name for name in answers.columns if name not in text_columns.values()
    ]
    return tokenised.withColumns(token_sets).select(
        *passthrough_columns, F.array(*features).alias("features")
    )


def _hash_bigrams(tokens_col: str) -> Column:
    next_tokens = F.slice(tokens_col, 2, F.size(tokens_col))
    return F.array_distinct(
        F.zip_with(
            tokens_col, next_tokens, lambda first, second: F.xxhash64(first, second)
        )
    )


def _overlap_ratio(reference_col: str, other_col: str) -> Column:
    return F.size(F.array_intersect(reference_col, other_col)) / F.greatest(
        F.size(reference_col), F.lit(1)
    )


def train(examples: DataFrame, store: Store) -> None:
    """Fit a logistic regression of ``passed`` on ``features`` and save it.

    Training requires both classes; otherwise the commit is written without a model.
    """
    labelled = examples.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("passed").cast("double").alias("label"),
    )
    with store.commit() as commit:
        if examples.select("passed").distinct().count() == 2:
            LogisticRegression(regParam=0.01, tol=1e-3).fit(labelled).save(
                f"{commit.path}/model"
            )


def predict(examples: DataFrame, store: Store) -> DataFrame:
    """Replace ``features`` with the predicted pass ``probability``, defaulting to 0.5 if no model was saved."""
    commit = store.latest()
    if "model" not in commit.tables():
        return examples.withColumn("probability", F.lit(_DEFAULT_PROBABILITY)).drop(
            "features"
        )
    model = LogisticRegressionModel.load(f"{commit.path}/model")
    predictions = model.transform(
        examples.withColumn("features", array_to_vector(F.col("features")))
    )
    pass_probability = vector_to_array(F.col("probability"))[1]
    return predictions.select(
        *examples.columns, pass_probability.alias("probability")
    ).drop("features")
