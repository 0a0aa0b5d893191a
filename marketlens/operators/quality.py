"""Row quality rules, quarantine, key deduplication and the validation report.

Rule semantics: a comparison with a missing value counts as false, so a row with a null price is
inconsistent (the order test fails) but not non-positive; a row with a null date is not future.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.prices import CANONICAL_COLUMNS, KEY, LINEAGE, PRICE_COLUMNS, TEXT_COLUMNS

# Rule labels in the order they appear in a quarantine reason.
RULES = ("missing_required", "non_positive_price", "inconsistent_price_order", "future_date")
# Columns whose absence makes an observation unusable (min and max price are not required).
REQUIRED = ("state", "district", "market", "commodity", "variety", "arrival_date", "modal_price")

# A later report of a key wins: compare landing time, then file, then line.
REPORT_ORDER = ("landed_at", "batch_id", "line_no")

ACCEPTED_COLUMNS = TEXT_COLUMNS + ("arrival_date",) + PRICE_COLUMNS + ("arrival_quantity",) + LINEAGE


def _false_if_null(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def rule_flags(today: dt.date | None = None) -> dict[str, Column]:
    """Boolean column per rule; never null."""
    return {
        "missing_required": F.greatest(*[F.col(c).isNull() for c in REQUIRED]),
        "non_positive_price": F.greatest(*[_false_if_null(F.col(c) <= 0) for c in PRICE_COLUMNS]),
        "inconsistent_price_order": ~_false_if_null(
            (F.col("min_price") <= F.col("modal_price")) & (F.col("modal_price") <= F.col("max_price"))),
        "future_date": _false_if_null(F.col("arrival_date") > F.lit(today or dt.date.today())),
    }


def with_rule_flags(canonical: DataFrame, today: dt.date | None = None) -> DataFrame:
    """Canonical rows plus one ``_<rule>`` flag per rule and ``_failed`` (any rule)."""
    flags = rule_flags(today)
    out = canonical.select("*", *[flag.alias(f"_{name}") for name, flag in flags.items()])
    return out.withColumn("_failed", F.greatest(*[F.col(f"_{r}") for r in RULES]))


def quarantine_reason() -> Column:
    """Labels of the broken rules in rule order, joined by ';'."""
    return F.concat_ws(";", *[F.when(F.col(f"_{r}"), F.lit(r)) for r in RULES])


def quarantine(flagged: DataFrame) -> DataFrame:
    """Every row that breaks a rule, repeats included, with its reasons."""
    return (flagged.where(F.col("_failed"))
            .select(*CANONICAL_COLUMNS, quarantine_reason().alias("quality_failure")))


def latest_per_key(flagged: DataFrame) -> DataFrame:
    """One row per observation key among rows passing every rule: the greatest
    (landed_at, batch_id, line_no).

    Pass rows dealt by series: they are sorted by day here, the layout that windows over a series
    need too, so neither this step nor features built on the result cost a further shuffle. Failed
    rows sort last within their key and are dropped after the window, which spares parsing every
    row twice for a filter at the scan.
    """
    newest = Window.partitionBy(*KEY).orderBy("_failed", *[F.desc(c) for c in REPORT_ORDER])
    return (flagged.select(*ACCEPTED_COLUMNS, "_failed")
            .withColumn("_nth", F.row_number().over(newest))
            .where((F.col("_nth") == 1) & ~F.col("_failed"))
            .select(*ACCEPTED_COLUMNS))


def accept(flagged: DataFrame) -> DataFrame:
    """Rows that pass every rule, deduplicated to the latest report per key."""
    return latest_per_key(flagged)


def quality_report(flagged: DataFrame, accepted: DataFrame) -> DataFrame:
    """Eight counters of one validation run, as a single row.

    rows_received = rows_accepted + rows_quarantined + duplicate_rows_removed.
    """
    counts = flagged.agg(
        F.count(F.lit(1)).alias("rows_received"),
        F.count_if(F.col("_failed")).alias("rows_quarantined"),
        F.count_if(~F.col("_failed")).alias("_clean"),
        *[F.count_if(F.col(f"_{r}")).alias(f"{r}_rows") for r in RULES],
        F.lit(0).cast("bigint").alias("rows_accepted"),
    )
    kept = accepted.agg(F.count(F.lit(1)).alias("rows_accepted"))
    both = counts.unionByName(kept, allowMissingColumns=True).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in counts.columns])
    return both.select(
        "rows_received", "rows_accepted", "rows_quarantined",
        (F.col("_clean") - F.col("rows_accepted")).alias("duplicate_rows_removed"),
        F.col("missing_required_rows"),
        F.col("non_positive_price_rows"),
        F.col("inconsistent_price_order_rows").alias("inconsistent_price_rows"),
        F.col("future_date_rows"),
    )


def quality_report_one_pass(flagged: DataFrame) -> DataFrame:
    """The eight counters from a single scan: rule counts are summed per observation key in the
    same aggregate that tells whether the key keeps a clean row (an accepted row), then summed
    over keys."""
    per_key = flagged.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_failed")).alias("failed"),
        *[F.count_if(F.col(f"_{r}")).alias(r) for r in RULES])
    clean = F.col("n") - F.col("failed")
    totals = per_key.agg(
        F.sum("n").alias("rows_received"),
        F.count_if(clean > 0).alias("rows_accepted"),
        F.sum("failed").alias("rows_quarantined"),
        F.sum(clean).alias("_clean"),
        *[F.sum(r).alias(f"{r}_rows") for r in RULES])
    return totals.select(
        F.col("rows_received").cast("bigint"), F.col("rows_accepted").cast("bigint"),
        F.col("rows_quarantined").cast("bigint"),
        (F.col("_clean") - F.col("rows_accepted")).cast("bigint").alias("duplicate_rows_removed"),
        F.col("missing_required_rows").cast("bigint"), F.col("non_positive_price_rows").cast("bigint"),
        F.col("inconsistent_price_order_rows").cast("bigint").alias("inconsistent_price_rows"),
        F.col("future_date_rows").cast("bigint"))


def constraint_audit(canonical: DataFrame) -> DataFrame:
    """Violations of the observation table's declared constraints, one row per rule."""
    not_null_cols = ("state", "district", "market", "commodity", "variety", "arrival_date") + PRICE_COLUMNS
    row_rules = canonical.agg(
        F.count_if(F.greatest(*[F.col(c).isNull() for c in not_null_cols])).alias("not_null"),
        F.count_if(F.greatest(*[_false_if_null(F.col(c) <= 0) for c in PRICE_COLUMNS])).alias("positive_price"),
        F.count_if(F.col("min_price").isNotNull() & F.col("max_price").isNotNull()
                   & F.col("modal_price").isNotNull()
                   & ~((F.col("min_price") <= F.col("modal_price"))
                       & (F.col("modal_price") <= F.col("max_price")))).alias("price_order"),
    )
    repeated = (canonical.where(F.greatest(*[F.col(c).isNull() for c in KEY]) == F.lit(False))
                .groupBy(*KEY).count().where(F.col("count") > 1)
                .agg(F.count(F.lit(1)).alias("unique_key")))
    stacked = row_rules.unpivot([], ["not_null", "positive_price", "price_order"], "rule", "violations")
    return stacked.unionByName(
        repeated.select(F.lit("unique_key").alias("rule"), F.col("unique_key").alias("violations")))
