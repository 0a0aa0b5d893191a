"""Market co-movement networks from daily price returns.

Returns live in long form (group, market, date index, return). All-pairs correlation is computed
as a blocked matrix product: markets of a group are cut into blocks of ``block_size``; each task
receives two blocks (every market row is replicated once per block of its group, never once per
partner) and computes the masked sums of the block pair with NumPy. No step emits one row per
market pair per day, and a task's input is bounded by 2 * block_size * days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 256


def daily_prices(accepted: DataFrame, group=("commodity",)) -> DataFrame:
    """Median modal price per (group, market, date): several rows of a market on a day collapse."""
    return (accepted.groupBy(*group, "market", "arrival_date")
            .agg(F.percentile("modal_price", 0.5).alias("price")))


def index_returns(prices: DataFrame, group=("commodity",)) -> DataFrame:
    """Returns on the group's date index: idx numbers every date with any price in the group;
    a return needs the market's price on the previous index date (no filling)."""
    group = list(group)
    # Distinct dates of a group are bounded by the observation span, so this window is small.
    dates = prices.select(*group, "arrival_date").distinct()
    idx = dates.withColumn("idx", F.dense_rank().over(Window.partitionBy(*group).orderBy("arrival_date")))
    p = prices.join(idx, group + ["arrival_date"])
    w = Window.partitionBy(*group, "market").orderBy("idx")
    prev_price, prev_idx = F.lag("price").over(w), F.lag("idx").over(w)
    ret = F.when(prev_idx == F.col("idx") - 1, F.col("price") / prev_price - 1)
    out = p.select(*group, "market", "idx", ret.alias("ret"))
    return out.where(F.col("ret").isNotNull() & ~F.isnan("ret") & (F.abs("ret") != float("inf")))


def _blocked(returns: DataFrame, group, block_size: int) -> DataFrame:
    """One row per market with its whole series, tagged with the market's block and replicated to every
    block pair of its group."""
    series = returns.groupBy(*group, "market").agg(F.collect_list(F.struct("idx", "ret")).alias("series"))
    markets = returns.select(*group, "market").distinct()
    rank = F.row_number().over(Window.partitionBy(*group).orderBy("market")) - 1
    blocks = markets.select(*group, "market", F.floor(rank / block_size).cast("int").alias("block"))
    blocks = blocks.withColumn("blocks", F.max("block").over(Window.partitionBy(*group)) + 1)
    tagged = series.join(blocks, list(group) + ["market"])
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    rep = tagged.select("*", other)
    return rep.select(*group, "market", "series.idx", "series.ret", "block",
                      F.least("block", "other").alias("bi"), F.greatest("block", "other").alias("bj"))


def _pair_sums(xa, ma, xb, mb):
    n = ma.T @ mb
    sa = xa.T @ mb
    sb = ma.T @ xb
    saa = (xa * xa).T @ mb
    sbb = ma.T @ (xb * xb)
    sab = xa.T @ xb
    with np.errstate(divide="ignore", invalid="ignore"):
        cov = sab - sa * sb / n
        va = saa - sa * sa / n
        vb = sbb - sb * sb / n
        degenerate = (va <= 1e-9 * np.maximum(saa, 1e-300)) | (vb <= 1e-9 * np.maximum(sbb, 1e-300))
        r = cov / np.sqrt(va * vb)
    r = np.where(degenerate | (n < 2), np.nan, np.clip(r, -1.0, 1.0))
    return n, r


def _matrix(series: pd.DataFrame, lo: int, size: int, shift: int):
    x = np.zeros((size, len(series)))
    m = np.zeros((size, len(series)))
    for col, (idx, ret) in enumerate(zip(series["idx"], series["ret"])):
        rows = idx + shift - lo
        keep = (rows >= 0) & (rows < size)
        x[rows[keep], col] = ret[keep]
        m[rows[keep], col] = 1.0
    # Centre each market on its own mean: correlation is unchanged, cancellation is reduced.
    counts = m.sum(axis=0)
    means = np.divide(x.sum(axis=0), counts, out=np.zeros_like(counts), where=counts > 0)
    x = (x - means) * m
    return x, m


def pair_correlations(returns: DataFrame, group=("commodity",), lag: int = 0, ordered: bool = False,
                      min_pairs: int = 30, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Pearson correlation per market pair over pairwise-complete returns.

    lag = 0, unordered: pairs (a, b) with a < b by code point, sharing index dates.
    ordered: every source != target, pairing source return at idx - lag with target at idx.
    Output: group..., source_market, target_market, n, correlation (pairs with n >= min_pairs
    and a defined correlation only).
    """
    group = list(group)
    rep = _blocked(returns, group, block_size)
    schema = ", ".join([f"{g} string" for g in group]
                       + ["source_market string", "target_market string", "n bigint", "correlation double"])
    keys = group + ["bi", "bj"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        bi, bj = int(pdf["bi"].iloc[0]), int(pdf["bj"].iloc[0])
        gvals = {g: pdf[g].iloc[0] for g in group}
        lo = min(int(idx.min()) for idx in pdf["idx"])
        size = max(int(idx.max()) for idx in pdf["idx"]) - lo + lag + 1
        pdf = pdf.sort_values("market")
        left, right = pdf[pdf["block"] == bi], pdf[pdf["block"] == bj]
        out = []

        def emit(source, target, same_block):
            src_names, tgt_names = list(source["market"]), list(target["market"])
            xa, ma = _matrix(source, lo, size, lag)
            xb, mb = _matrix(target, lo, size, 0)
            n, r = _pair_sums(xa, ma, xb, mb)
            ii, jj = np.nonzero((n >= min_pairs) & ~np.isnan(r))
            for i, j in zip(ii, jj):
                a, b = src_names[i], tgt_names[j]
                if a == b:
                    continue
                if not ordered:
                    if same_block and not a < b:
                        continue
                    a, b = (a, b) if a < b else (b, a)
                out.append((a, b, int(n[i, j]), float(r[i, j])))

        if bi == bj:
            emit(left, left, True)
        else:
            emit(left, right, False)
            if ordered:
                emit(right, left, False)
        res = pd.DataFrame(out, columns=["source_market", "target_market", "n", "correlation"])
        for g, v in gvals.items():
            res.insert(0, g, v)
        return res[group + ["source_market", "target_market", "n", "correlation"]]

    return rep.groupBy(*keys).applyInPandas(run, schema)


def correlation_edges(returns: DataFrame, group=("commodity",), min_days: int = 30,
                      min_abs_correlation: float = 0.55, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    pairs = pair_correlations(returns, group, 0, False, min_days, block_size)
    return (pairs.where(F.abs("correlation") >= min_abs_correlation)
            .select(*group, "source_market", "target_market", "correlation",
                    F.abs("correlation").alias("absolute_weight"), F.col("n").alias("shared_days")))


def lead_lag_edges(returns: DataFrame, group=("commodity",), lag: int = 1, min_pairs: int = 30,
                   min_correlation: float = 0.25, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    pairs = pair_correlations(returns, group, lag, True, min_pairs, block_size)
    return (pairs.where(F.col("correlation") >= min_correlation)
            .select(*group, "source_market", "target_market", F.lit(lag).cast("int").alias("lag_days"),
                    "correlation"))


def centrality(edges: DataFrame, group=()) -> DataFrame:
    """Weighted degree and number of linked markets, from both ends of every edge."""
    group = list(group)
    ends = (edges.select(*group, F.col("source_market").alias("market"), F.col("target_market").alias("other"),
                         "absolute_weight")
            .unionByName(edges.select(*group, F.col("target_market").alias("market"),
                                      F.col("source_market").alias("other"), "absolute_weight")))
    return ends.groupBy(*group, "market").agg(F.sum("absolute_weight").alias("weighted_degree"),
                                              F.count_distinct("other").alias("connected_markets"))
