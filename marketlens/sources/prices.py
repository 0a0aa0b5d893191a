"""Landed price lines -> canonical observation rows.

Every raw value is read as text and coerced explicitly (never inferred); a value that cannot be
read becomes null so that the quality rules can quarantine the row with a reason instead of
losing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.cleaning import clean_text, finite_or_null, mixed_date, plain_number
from marketlens.operators.frames import require_columns
from marketlens.sources.tables import read_table

# Text columns of an observation, in canonical order.
TEXT_COLUMNS = ("state", "district", "market", "commodity", "variety", "grade")
PRICE_COLUMNS = ("min_price", "max_price", "modal_price")
# A series is one commodity variety at one market.
SERIES = ("state", "district", "market", "commodity", "variety")
# An observation key: one series on one calendar day.
KEY = SERIES + ("arrival_date",)
# Lineage columns: landing file, line in file and landing time.
LINEAGE = ("batch_id", "line_no", "landed_at")

CANONICAL_COLUMNS = (
    LINEAGE + TEXT_COLUMNS + ("arrival_date",) + PRICE_COLUMNS + ("arrival_quantity",)
)


def canonicalise_prices(raw: DataFrame, by_series: bool = False) -> DataFrame:
    """Bring raw price lines to the canonical schema; one output row per input row.

    With ``by_series`` the lines are dealt by series before dates and numbers are parsed, so that
    all tasks share the parsing however few splits the input has, and everything computed per
    series afterwards needs no further shuffle.
    """
    text = [clean_text(F.col(c).cast("string")).alias(c) for c in TEXT_COLUMNS]
    lines = raw.select(
        F.col("batch_id").cast("bigint").alias("batch_id"),
        F.col("line_no").cast("int").alias("line_no"),
        F.col("landed_at").cast("timestamp").alias("landed_at"),
        *text, "arrival_date", *PRICE_COLUMNS, "arrivals_tonnes")
    if by_series:
        lines = lines.repartition(*SERIES)
    prices = [plain_number(F.col(c).cast("string")).alias(c) for c in PRICE_COLUMNS]
    return lines.select(
        *LINEAGE, *TEXT_COLUMNS, mixed_date(F.col("arrival_date").cast("string")).alias("arrival_date"),
        *prices, finite_or_null("arrivals_tonnes").alias("arrival_quantity"))


def read_price_records(spark: SparkSession, data_dir: str, filters: dict | None = None) -> DataFrame:
    """The raw landed lines, only the columns canonicalisation needs.

    ``filters`` keeps lines whose named columns, any of the table, hold exactly the given values
    as landed; the scan applies them. An unknown column is an error.
    """
    raw = read_table(spark, data_dir, "price_records")
    require_columns(raw, filters or {}, "price_records")
    for column, value in (filters or {}).items():
        raw = raw.where(F.col(column) == F.lit(value))
    return raw.select(*LINEAGE, *TEXT_COLUMNS, "arrival_date", *PRICE_COLUMNS, "arrivals_tonnes")


def canonical_observations(spark: SparkSession, data_dir: str, commodity: str | None = None,
                           by_series: bool = False) -> DataFrame:
    """Canonical rows of every landed price line (of one commodity if given), repeats included.

    With ``commodity``, lines whose raw commodity text does not contain it are skipped at the
    scan (a pushed-down ``Contains`` filter). Cleaning only strips outer white space, so this keeps
    every line that can canonicalise to the commodity, and keys include the commodity, so
    deduplication of the kept lines is unchanged.
    """
    raw = read_price_records(spark, data_dir)
    if commodity is None:
        return canonicalise_prices(raw, by_series)
    return canonicalise_prices(raw.where(F.col("commodity").contains(commodity)), by_series).where(F.col("commodity") == commodity)
