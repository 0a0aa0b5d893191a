"""Selling campaigns read as multi-armed bandits: arm scoreboard and regret on logged steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def arm_scoreboard(log: DataFrame, exploration: float = 2.0) -> DataFrame:
    """Per (run, market): pulls with a settled reward, mean reward, run total and UCB.

    ucb = mean + sqrt(c * ln(total_pulls + 1) / pulls); null for an arm never settled.
    """
    reward = F.col("net_price_per_qtl")
    arms = log.groupBy("run_id", "market").agg(F.count(reward).alias("pulls"), F.avg(reward).alias("mean_reward"))
    run = Window.partitionBy("run_id")
    total = F.sum("pulls").over(run)
    return arms.select(
        "run_id", "market", "pulls", "mean_reward", total.alias("total_pulls"),
        F.when(F.col("pulls") > 0, F.col("mean_reward") + F.sqrt(
            F.lit(exploration) * F.log(total + 1) / F.col("pulls"))).alias("ucb"))


def cumulative_regret(log: DataFrame) -> DataFrame:
    """Per settled step: regret against the run's best arm in hindsight and its running sum."""
    settled = log.where(F.col("net_price_per_qtl").isNotNull())
    run = Window.partitionBy("run_id")
    arm = Window.partitionBy("run_id", "market")
    scored = settled.select(
        "run_id", "step", "market",
        F.avg("net_price_per_qtl").over(arm).alias("arm_mean"))
    scored = scored.withColumn("regret", F.max("arm_mean").over(run) - F.col("arm_mean"))
    running = run.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return scored.select("run_id", "step", "market", "regret",
                         F.sum("regret").over(running).alias("cumulative_regret"))
