"""Streaming quality gate and forecast/outcome join: results after deliveries and restarts equal
the batch answers, whatever the batch boundaries."""

from __future__ import annotations

import datetime as dt

from marketlens.operators import monitoring, quality
from marketlens.streaming import outcomes

TODAY = dt.date(2026, 1, 1)


def test_outcome_join_matches_batch(spark, tmp_path):
    log_rows, out_rows = [], []
    t = dt.datetime(2024, 3, 1)
    for i in range(12):
        target = dt.date(2024, 2, 1 + i % 4)
        log_rows.append((i, "v1", t, t + dt.timedelta(hours=i), "S", f"m{i % 2}", "Onion", target, target, 7,
                         100.0, 100.0 + i, 90.0, 110.0, 100.0, 0.1 * (i % 10), 0.0))
    log_rows.append(log_rows[0])  # a logging retry repeats a row
    for j in range(8):
        out_rows.append((j, f"m{j % 2}", "Onion", dt.date(2024, 2, 1 + j % 4), 120.0 + j, j % 2,
                         t + dt.timedelta(days=j)))  # later recordings correct earlier ones
    log = spark.createDataFrame(log_rows, outcomes.LOG_SCHEMA)
    outs = spark.createDataFrame(out_rows, outcomes.OUTCOME_SCHEMA)
    ld, od, res, ckpt = (str(tmp_path / n) for n in ("log", "outs", "res", "ckpt"))
    log.where("prediction_id < 6").write.parquet(ld + "/a")
    outs.where("outcome_id >= 4").write.parquet(od + "/a")
    outcomes.run_outcome_join(spark, ld + "/*", od + "/*", res, ckpt)
    log.where("prediction_id >= 6").repartition(2).write.parquet(ld + "/b")
    outs.where("outcome_id < 4").write.parquet(od + "/b")  # an older recording arrives late
    outcomes.run_outcome_join(spark, ld + "/*", od + "/*", res, ckpt)
    got = sorted(tuple(r) for r in outcomes.matched_view(spark, res).collect())
    latest = monitoring.latest_outcomes(outs)
    expect = (monitoring.unique_predictions(log).join(latest, ["market", "commodity", "target_date"])
              .select("prediction_id", "market", "commodity", "target_date", "predicted_price",
                      "shock_probability", "actual_price", "actual_shock"))
    assert got == sorted(tuple(r) for r in expect.collect())
