"""Least-squares regressions computed from Spark aggregates."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evalframe.functions.numbers import EPSILON, finite
from evalframe.functions.text import estimate_tokens_from_length
from evalframe.operators.attempts import deduplicate_attempts
from evalframe.operators.comparison import mean_correctness
from evalframe.operators.joins import join_skewed_groups
from evalframe.settings import Budget


def fit_token_use(log: DataFrame, budget: Budget = Budget()) -> DataFrame:
    """Regress reported token usage on prompt length per judge, and compare the fit with the fixed estimate.

    Slope and intercept are null if all of a judge's prompts have the same length. RMSE is computed in a
    second pass, because the one-pass formula loses precision when the residuals are small.
    """
    with_usage = log.filter(F.col("total_tokens").isNotNull())
    points = deduplicate_attempts(
        with_usage,
        "judge",
        F.length("prompt").alias("x"),
        F.col("total_tokens").alias("y"),
    )
    has_variance = F.min("x") < F.max("x")
    coefficients = points.groupBy("judge").agg(
        F.when(has_variance, F.regr_slope("y", "x")).alias("slope"),
        F.when(has_variance, F.regr_intercept("y", "x")).alias("intercept"),
    )

    def rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("y").cast("double") - prediction, 2)))

    fixed_estimate = estimate_tokens_from_length("x") + budget.reply_tokens
    metrics = (
        join_skewed_groups(points, coefficients, ["judge"])
        .groupBy("judge", "slope", "intercept")
        .agg(
            F.count("*").alias("n"),
            rmse(F.expr("intercept + slope * x")).alias("fit_rmse"),
            rmse(fixed_estimate).alias("rule_rmse"),
            F.count_if(F.col("y") > fixed_estimate).alias("n_underestimated"),
        )
    )
    return metrics.select(
        "judge", "n", "slope", "intercept", "fit_rmse", "rule_rmse", "n_underestimated"
    )


def fit_gain(
    runs: DataFrame, measurements: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge regression of a run's correctness gain on its learning rate, epochs and adapter rank.

    The learning rate is expressed in orders of magnitude above 1e-5. The intercept isn't penalised. Spark
    aggregates the normal equations into a single row, regardless of the number of runs.
    """
    log_rate = "(log10(learning_rate) + 5)"
    log_epochs = "log10(epochs)"
    terms = {
        "intercept": "1D",
        "rate": log_rate,
        "rate_squared": f"{log_rate} * {log_rate}",
        "epochs": log_epochs,
        "rate_epochs": f"{log_rate} * {log_epochs}",
        "rank": "log2(lora_r)",
    }
    gains = mean_correctness(measurements).filter("n_base > 0 AND n_post > 0")
    design_matrix = (
        runs.filter((finite("learning_rate") > 0) & F.expr("epochs > 0 AND lora_r > 0"))
        .join(gains, "run_id")
        .selectExpr(
            *[f"{expr} AS {term}" for term, expr in terms.items()],
            "post_avg - base_avg AS gain",
        )
    )
    cross_products = [
        f"sum({left} * {right})" for left in terms for right in [*terms, "gain"]
    ]
    n_runs, *sums = design_matrix.selectExpr("count(*)", *cross_products).first()
    rows = []
    if n_runs:
        normal_equations = np.reshape(sums, (len(terms), -1))
        penalty_matrix = np.diag(
            [0.0 if term == "intercept" else penalty for term in terms]
        )
        coefficients = np.linalg.solve(
            normal_equations[:, :-1] + penalty_matrix, normal_equations[:, -1]
        )
        coefficients[np.abs(coefficients) <= EPSILON] = 0.0
        rows = [
            (term, value, n_runs) for term, value in zip(terms, coefficients.tolist())
        ]
    return runs.sparkSession.createDataFrame(
        rows, "term string, coefficient double, n_runs bigint"
    )
