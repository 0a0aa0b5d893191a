"""Distribution drift between a reference and a current sample, per feature.

Features are stacked long -- (feature, side, value) -- so all columns are handled by one grouped
job instead of a loop. Quantile edges and KS running totals come from the distributed
ordered-prefix primitive; no feature's values are gathered in one place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from marketlens.functions.cleaning import finite_or_null
from marketlens.operators.frames import materialize
from marketlens.operators.ordered import exact_quantiles, interpolated, prefix_sums

PSI_FLOOR = 1e-6
PSI_QUANTILES = tuple(round(0.1 * i, 1) for i in range(1, 10))
ALERT, WARNING = 0.25, 0.10
EXACT_KS_ROWS = 2_000  # samples up to this size get exact p-values, larger ones the limit distribution


def stack_features(df: DataFrame, columns, side: Column) -> DataFrame:
    """(feature, side, value) rows; null, NaN and infinite values are dropped."""
    long = df.select(side.alias("side"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), finite_or_null(F.col(c)).alias("value")) for c in columns
    ])).alias("_f"))
    return long.select("_f.feature", "side", "_f.value").where(F.col("value").isNotNull())


def ks_p_value(d: Column, n: Column, m: Column, terms: int = 100) -> Column:
    """Two-sided asymptotic Kolmogorov p-value with Stephens' small-sample correction."""
    en = F.sqrt(n * m / (n + m))
    lam = (en + 0.12 + 0.11 / en) * d
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)), F.lit(0.0),
        lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(-2.0 * k * k * lam * lam))
    return F.when(lam < 0.2, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), 2 * series)))


def exact_ks_p_value(d: float, n: int, m: int) -> float:
    """Chance that two samples of ``n`` and ``m`` values from one distribution are ``d`` or more apart.

    Sorted together, the samples are a path from (0, 0) to (n, m), and all paths are equally likely.
    The last step to (i, j) came from the left with chance i / (i + j), so the chance of having been
    too far from the diagonal spreads from one line i + j = k to the next.
    """
    limit = round(d * n * m)
    if limit <= 0:
        return 1.0
    strayed = np.zeros(n + 1)  # by i, for the current i + j
    for k in range(1, n + m + 1):
        i = np.arange(max(0, k - m), min(n, k) + 1)
        from_left = np.where(i > 0, strayed[i - 1], 0.0)
        chance = (i * from_left + (k - i) * strayed[i]) / k
        strayed[i] = np.where(np.abs(i * m - (k - i) * n) >= limit, 1.0, chance)
    return float(strayed[n])


@F.pandas_udf(DoubleType())
def _exact_ks_p_values(d: pd.Series, n: pd.Series, m: pd.Series) -> pd.Series:
    return pd.Series([exact_ks_p_value(*sample) if max(sample[1:]) <= EXACT_KS_ROWS else None for sample in zip(d, n, m)],
                     dtype=float)


def split_point(dated: DataFrame, day_col: str, q: float = 0.8):
    """The q-quantile (linear interpolation) of a day-number column over all rows.

    Rows reduce to one count per distinct day, and the number of days is bounded by the
    observation span, so the day histogram is small enough to finish on the driver."""
    days = dated.groupBy(day_col).count().orderBy(day_col).collect()
    if not days:
        return None
    values = np.array([float(r[day_col]) for r in days])
    cum = np.cumsum([int(r["count"]) for r in days])
    pos = q * (cum[-1] - 1)
    lo = values[np.searchsorted(cum, np.floor(pos) + 1)]
    hi = values[np.searchsorted(cum, np.ceil(pos) + 1)]
    return float(lo + (hi - lo) * (pos - np.floor(pos)))


def drift_report(long: DataFrame | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Per feature: reference and current means, PSI on reference deciles, KS statistic and
    p-value, and a status. Features with an empty side are skipped.

    Input is either ``long`` rows (feature, side, value) or per-value ``counts``
    (feature, value, ref, cur). Everything derives from one reduced table of per-value counts by
    side with running counts, written once: the means, the KS gaps, and the reference order
    statistics that are the decile edges.
    """
    if counts is None:
        counts = (long.groupBy("feature", "value")
                  .agg(F.count_if(F.col("side") == "reference").alias("ref"),
                       F.count_if(F.col("side") == "current").alias("cur")))
    ranked = (prefix_sums(counts, "value", ["ref", "cur"], by=["feature"])
              .where((F.col("total_ref") > 0) & (F.col("total_cur") > 0)))
    ranked = materialize(ranked)

    # KS: the largest gap between the two empirical distribution functions.
    gap = F.abs(F.col("cum_ref") / F.col("total_ref") - F.col("cum_cur") / F.col("total_cur"))
    sides = materialize(ranked.groupBy("feature").agg(
        (F.sum(F.col("value") * F.col("ref")) / F.sum("ref")).alias("reference_mean"),
        (F.sum(F.col("value") * F.col("cur")) / F.sum("cur")).alias("current_mean"),
        F.sum("ref").alias("n_ref"), F.sum("cur").alias("n_cur"), F.max(gap).alias("ks_statistic")))

    # PSI edges: reference deciles (linear interpolation at q(n-1)) from reference order statistics.
    def position(q):
        return F.lit(q) * (F.col("total_ref") - 1)

    ranks = F.array_distinct(F.array(*[step(position(q)).cast("bigint") + 1 for q in PSI_QUANTILES for step in (F.floor, F.ceil)]))
    lo = F.col("cum_ref") - F.col("ref")
    hits = ranked.where(F.col("ref") > 0).select(
        "feature", "value", "total_ref", F.explode(F.filter(ranks, lambda k: (k > lo) & (k <= F.col("cum_ref")))).alias("k"))
    at = hits.groupBy("feature", "total_ref").agg(F.map_from_entries(F.collect_list(F.struct("k", "value"))).alias("m"))
    edges = materialize(at.select("feature", F.array_sort(F.array_distinct(F.array(
        *[interpolated("m", position(q)) for q in PSI_QUANTILES]))).alias("edges")))

    # Bins [e_i, e_(i+1)) with -inf/+inf ends: bin = number of interior edges <= value. ``edges`` and
    # ``sides`` hold one row per feature column named by the caller: a fixed, tiny bound.
    binned = (ranked.join(F.broadcast(edges), "feature")
              .withColumn("bin", F.size(F.filter("edges", lambda e: e <= F.col("value"))))
              .groupBy("feature", "bin").agg(F.sum("ref").alias("ref"), F.sum("cur").alias("cur")))
    all_bins = edges.select("feature", F.explode(F.sequence(F.lit(0), F.size("edges"))).alias("bin"))
    shares = (all_bins.join(binned, ["feature", "bin"], "left").join(F.broadcast(sides), "feature")
              .select("feature",
                      F.greatest(F.coalesce(F.col("ref"), F.lit(0)) / F.col("n_ref"), F.lit(PSI_FLOOR)).alias("p"),
                      F.greatest(F.coalesce(F.col("cur"), F.lit(0)) / F.col("n_cur"), F.lit(PSI_FLOOR)).alias("q")))
    psi = shares.groupBy("feature").agg(F.sum((F.col("q") - F.col("p")) * F.log(F.col("q") / F.col("p"))).alias("psi"))

    out = sides.join(psi, "feature")
    status = F.when(F.col("psi") >= ALERT, "alert").when(F.col("psi") >= WARNING, "warning").otherwise("stable")
    return out.select("feature", "reference_mean", "current_mean", "psi", "ks_statistic",
                      F.coalesce(_exact_ks_p_values("ks_statistic", "n_ref", "n_cur"),
                                 ks_p_value(F.col("ks_statistic"), F.col("n_ref"), F.col("n_cur"))).alias("ks_p_value"),
                      status.alias("status"))


def psi_by_period(rows: DataFrame, group: str, period: str, value: str) -> DataFrame:
    """``psi`` of every period of a group against the group's reference rows, whose ``period`` is null.

    Values are sorted into the reference deciles of their group, so only counts per bin are
    compared. Groups without reference rows, and null values, are left out.
    """
    rows = rows.select(group, period, finite_or_null(value).alias("_value")).filter("_value is not null")
    deciles = exact_quantiles(rows.where(F.col(period).isNull()), "_value", PSI_QUANTILES, by=[group])
    edges = deciles.select(group, F.array_sort(F.array_distinct(F.array(*[f"q_{i}" for i in range(len(PSI_QUANTILES))]))).alias("_edges"))
    counts = (rows.join(edges, group).withColumn("_bin", F.size(F.filter("_edges", lambda e: e <= F.col("_value"))))
              .groupBy(group, period, "_edges", "_bin").count().groupBy(group, period, "_edges")
              .agg(F.sum("count").alias("_n"), F.map_from_entries(F.collect_list(F.struct("_bin", "count"))).alias("_bins")))
    counts = materialize(counts)  # a row per group and period
    reference = counts.where(F.col(period).isNull()).select(group, F.col("_n").alias("_n_ref"), F.col("_bins").alias("_ref"))

    def share(bins: str, n: str, i: Column) -> Column:
        return F.greatest(F.coalesce(F.try_element_at(F.col(bins), i), F.lit(0)) / F.col(n), F.lit(PSI_FLOOR))

    def part(total: Column, i: Column) -> Column:
        p, q = share("_ref", "_n_ref", i), share("_bins", "_n", i)
        return total + (q - p) * F.log(q / p)

    return (counts.where(F.col(period).isNotNull()).join(reference, group)
            .select(group, period, F.aggregate(F.sequence(F.lit(0), F.size("_edges")), F.lit(0.0), part).alias("psi")))


def alert_runs(psi: DataFrame, group: str, month: str, alert: float = ALERT) -> DataFrame:
    """Per group: ``latest_psi``, ``alert_months`` and ``longest_alert_run``, the most alert months in a row.

    ``month`` counts months; one that is missing ends a run.
    """
    order = Window.partitionBy(group).orderBy(month)
    # Alert months that follow one another have the same distance to their number among the alerts.
    runs = psi.withColumn("_alert", F.col("psi") >= alert)
    runs = runs.withColumn("_run", F.when(F.col("_alert"), F.col(month) - F.sum(F.col("_alert").cast("int")).over(order)))
    sizes = runs.groupBy(group, "_run").agg(F.count_if("_alert").alias("_size"), F.max(F.struct(month, "psi")).alias("_last"))
    return sizes.groupBy(group).agg(F.max("_last")["psi"].alias("latest_psi"), F.sum("_size").cast("int").alias("alert_months"),
                                    F.max("_size").cast("int").alias("longest_alert_run"))
