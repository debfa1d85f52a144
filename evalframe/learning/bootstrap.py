"""Bootstrap confidence intervals for each run's correctness gain."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.functions.numbers import snap_to_zero
from evalframe.operators.batches import repartition_by_key
from evalframe.operators.comparison import score_pairs
from evalframe.settings import CORRECTNESS, SEED

# Log-scale bins, each 2% wide. The full range of doubles needs fewer than 150,000 bins.
_BIN_RATIO = 1.02
_RESAMPLE_BATCH_SIZE = 100


def gain_intervals(
    measurements: DataFrame,
    n_resamples: int = 1000,
    min_pairs: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Compute the 95% bootstrap confidence interval of the mean correctness change for runs with enough paired cases.

    ``clear_gain`` is true when the entire interval is above 0. Spark aggregates each run's score changes into a
    histogram, and each resample is one multinomial draw from it, so resampling cost depends on the number of bins
    rather than cases. Judges produce few distinct scores, so most bins hold a single value and are sampled exactly.
    Variance within the remaining bins is approximated with Gaussian noise.
    """
    change = F.col("change")
    bins = (
        score_pairs(measurements, CORRECTNESS)
        .groupBy(
            "run_id",
            F.signum(change).alias("sign"),
            F.rint(F.log(_BIN_RATIO, F.abs(change))).alias("size"),
        )
        .agg(
            F.count("*").alias("n"),
            F.avg(change).alias("mean"),
            F.var_pop(change).alias("variance"),
        )
    )
    histograms = (
        bins.groupBy("run_id")
        .agg(
            F.sum("n").alias("n_pairs"),
            snap_to_zero(F.sum(F.col("mean") * F.col("n")) / F.sum("n")).alias(
                "mean_change"
            ),
            F.sort_array(
                F.collect_list(F.struct("sign", "size", "n", "mean", "variance"))
            ).alias("bins"),
        )
        .where(F.col("n_pairs") >= min_pairs)
    )

    @F.pandas_udf("array<double>")
    def compute_interval(
        run_ids: pd.Series, counts: pd.Series, means: pd.Series, variances: pd.Series
    ) -> pd.Series:
        rngs = (
            np.random.default_rng([seed, int(run_id) % 2**64]) for run_id in run_ids
        )
        return pd.Series(
            [
                _interval(*args, n_resamples)
                for args in zip(rngs, counts, means, variances)
            ]
        )

    # Round so that floating-point summation order does not affect the bounds.
    low, high = [
        snap_to_zero(F.round(F.get("interval", index), 12)) for index in (0, 1)
    ]
    bounds = compute_interval("run_id", "bins.n", "bins.mean", "bins.variance")
    return (
        repartition_by_key(histograms, "run_id")
        .withColumn("interval", bounds)
        .select(
            "run_id",
            "n_pairs",
            "mean_change",
            low.alias("ci_low"),
            high.alias("ci_high"),
            (low > 0).alias("clear_gain"),
        )
    )


def _interval(
    rng: np.random.Generator,
    counts: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
    n_resamples: int,
) -> np.ndarray:
    sample_size = counts.sum()
    totals = []
    for offset in range(0, n_resamples, _RESAMPLE_BATCH_SIZE):
        draws = rng.multinomial(
            sample_size,
            counts / sample_size,
            min(_RESAMPLE_BATCH_SIZE, n_resamples - offset),
        )
        totals.append(
            draws @ means + np.sqrt(draws @ variances) * rng.standard_normal(len(draws))
        )
    return np.quantile(np.concatenate(totals) / sample_size, [0.025, 0.975])
