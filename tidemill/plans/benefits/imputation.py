"""Impute a county's prevalence of a condition from its other conditions, so missing values need not score as zero.

The model consists of the conditions' means and covariance matrix. These give the best linear predictor of any
condition from those observed in a county, so a single training pass covers every missingness pattern.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.holdout import held_out
from tidemill.plans.benefits.inputs import condition_names
from tidemill.plans.benefits.landscape import COUNTY_KEY
from tidemill.plans.benefits.score_reports import county_prevalence
from tidemill.runtime import materialize

# Inflate each variance as if this many extra counties had shown no correlation, to stabilize small samples.
_SHRINKAGE_COUNTIES = 5.0


def impute_prevalence(prevalence: DataFrame) -> DataFrame:
    """Return the ``observed`` mean per county and condition, with an ``estimate`` predicted from the other conditions.

    20% of counties are marked ``held_out`` and excluded from training so they can be used for evaluation.
    """
    conditions = condition_names(prevalence)
    counties = materialize(county_prevalence(prevalence, "avg"))
    counties = counties.withColumn("held_out", held_out(counties, COUNTY_KEY))
    means, covariance = _fit_mean_and_covariance(
        counties.where("NOT held_out"), len(conditions)
    )

    @F.pandas_udf("array<double>")
    def estimate_prevalence(observed: pd.Series) -> pd.Series:
        return pd.Series(
            list(_estimate_cells(np.stack(observed), means, covariance).clip(0, 100))
        )

    return (
        counties.withColumn("estimates", estimate_prevalence("prevalence"))
        .select("*", F.posexplode(F.lit(conditions)).alias("place", "cms_data"))
        .selectExpr(
            *COUNTY_KEY,
            "cms_data",
            "prevalence[place] AS observed",
            "nanvl(estimates[place], NULL) AS estimate",
            "held_out",
        )
    )


def compute_holdout_errors(imputed: DataFrame) -> DataFrame:
    """Compute the holdout MSE per condition. A ``relative_error`` of 1 is equivalent to predicting the mean."""
    return (
        imputed.where("held_out AND observed IS NOT NULL")
        .groupBy("cms_data")
        .agg(
            F.count("*").alias("counties"),
            F.expr("avg(pow(estimate - observed, 2)) AS mean_squared_error"),
            F.var_pop("observed").alias("variance"),
        )
        .withColumn("relative_error", F.try_divide("mean_squared_error", "variance"))
    )


def _fit_mean_and_covariance(
    train_df: DataFrame, num_conditions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the condition means (NaN if never observed) and the regularized covariance of the mean-imputed data."""
    partial_sums = train_df.select("prevalence").mapInPandas(
        _compute_batch_moments, "entry int, value double"
    )
    moments = np.zeros(3 * num_conditions * num_conditions)
    for flat_idx, value in partial_sums.groupBy("entry").sum("value").collect():
        moments[flat_idx] = value
    counts, sums, products = moments.reshape(3, num_conditions, num_conditions)

    means = sums.diagonal() / np.maximum(counts.diagonal(), 1)
    scatter = (
        products - sums * means - (sums * means).T + counts * np.outer(means, means)
    )
    ridge = (
        scatter.diagonal() * _SHRINKAGE_COUNTIES / np.maximum(counts.diagonal(), 1)
        + 1e-6
    )
    return np.where(counts.diagonal() > 0, means, np.nan), (
        scatter + np.diag(ridge)
    ) / max(counts.max(), 1)


def _compute_batch_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield per-batch counts, sums and cross products for each condition pair, over counties with both observed."""
    for batch in batches:
        values = np.stack(batch["prevalence"])
        is_observed = np.isfinite(values).astype(float)
        zero_filled = np.where(is_observed, values, 0.0)
        moments = np.stack(
            [
                is_observed.T @ is_observed,
                zero_filled.T @ is_observed,
                zero_filled.T @ zero_filled,
            ]
        ).ravel()
        yield pd.DataFrame(
            {"entry": np.arange(len(moments), dtype=np.int32), "value": moments}
        )


def _estimate_cells(
    values: np.ndarray, means: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    """Estimate each value from the others in its row. Rows with the same missingness pattern share coefficients."""
    deviations = values - means
    estimates = np.tile(means, (len(values), 1))
    patterns, pattern_ids = np.unique(
        np.isfinite(deviations), axis=0, return_inverse=True
    )
    for pattern_id, is_observed in enumerate(patterns):
        precision = np.linalg.inv(covariance[np.ix_(is_observed, is_observed)])
        coefficients = precision @ covariance[is_observed]
        # Regress each observed value on the other observed values, with its own coefficient exactly 0.
        coefficients[:, is_observed] = (
            np.eye(len(precision)) - precision / precision.diagonal()
        )
        row_mask = pattern_ids == pattern_id
        estimates[row_mask] += deviations[np.ix_(row_mask, is_observed)] @ coefficients
    return estimates
