"""Two-sample and paired t-tests as aggregates; the t distribution is evaluated on the one-row
result by a vectorised pandas UDF."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.distributions import t_quantile, t_two_sided_p


class TooFewValuesError(ValueError):
    """A test sample is smaller than the minimum."""


def welch_test(samples: DataFrame, group: str, value: str, a, b, min_n: int = 3) -> DataFrame:
    """Welch two-sample t-test of mean(a) - mean(b).

    The interval uses t(0.975, min(n_a, n_b) - 1); the p-value uses Welch-Satterthwaite degrees
    of freedom. One row.
    """
    g, v = F.col(group), F.col(value)
    stats = samples.where(g.isin(a, b) & v.isNotNull()).agg(
        F.count_if(g == a).alias("n_a"), F.count_if(g == b).alias("n_b"),
        F.avg(F.when(g == a, v)).alias("mean_a"), F.avg(F.when(g == b, v)).alias("mean_b"),
        F.var_samp(F.when(g == a, v)).alias("var_a"), F.var_samp(F.when(g == b, v)).alias("var_b"))
    row = stats.collect()[0]
    if row["n_a"] < min_n or row["n_b"] < min_n:
        raise TooFewValuesError(f"each sample needs at least {min_n} values (got {row['n_a']}, {row['n_b']})")
    va, vb = F.col("var_a") / F.col("n_a"), F.col("var_b") / F.col("n_b")
    se = F.sqrt(va + vb)
    dfw = F.pow(va + vb, 2) / (F.pow(va, 2) / (F.col("n_a") - 1) + F.pow(vb, 2) / (F.col("n_b") - 1))
    out = stats.select("n_a", "n_b", (F.col("mean_a") - F.col("mean_b")).alias("mean_difference"),
                       se.alias("standard_error"), dfw.alias("_df"),
                       (F.least("n_a", "n_b") - 1).cast("double").alias("_ci_df"))
    out = out.withColumn("test_statistic", F.col("mean_difference") / F.col("standard_error"))
    margin = t_quantile(F.lit(0.975), F.col("_ci_df")) * F.col("standard_error")
    return out.select("n_a", "n_b", "mean_difference", "standard_error", "test_statistic",
                      (F.col("mean_difference") - margin).alias("ci_low"),
                      (F.col("mean_difference") + margin).alias("ci_high"),
                      t_two_sided_p(F.col("test_statistic"), F.col("_df")).alias("p_value"),
                      F.lit("welch_t_test").alias("test_name"))


def paired_test(pairs: DataFrame, diff: str = "d", min_n: int = 3) -> DataFrame:
    """Paired t-test on a column of within-pair differences. One row."""
    d = F.col(diff)
    stats = pairs.where(d.isNotNull()).agg(F.count(d).alias("n_pairs"), F.avg(d).alias("mean_difference"),
                                           F.stddev_samp(d).alias("_sd"))
    n = stats.collect()[0]["n_pairs"]
    if n < min_n:
        raise TooFewValuesError(f"a paired test needs at least {min_n} pairs (got {n})")
    out = stats.select("n_pairs", "mean_difference",
                       (F.col("_sd") / F.sqrt(F.col("n_pairs"))).alias("standard_error"),
                       (F.col("n_pairs") - 1).cast("double").alias("_df"))
    out = out.withColumn("test_statistic", F.col("mean_difference") / F.col("standard_error"))
    margin = t_quantile(F.lit(0.975), F.col("_df")) * F.col("standard_error")
    return out.select("n_pairs", "mean_difference", "standard_error", "test_statistic",
                      (F.col("mean_difference") - margin).alias("ci_low"),
                      (F.col("mean_difference") + margin).alias("ci_high"),
                      t_two_sided_p(F.col("test_statistic"), F.col("_df")).alias("p_value"),
                      F.lit("paired_t_test").alias("test_name"))
