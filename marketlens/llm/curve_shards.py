"""Shards cut from a Hilbert curve over document metadata.

Language, source and length are quantised to equally filled levels, and documents are ordered
by the Hilbert index of their levels. Runs of near equal size along that order become shards
whose files have narrow ranges in all dimensions at once, so a reader that filters on any of
them skips most files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.frames import materialize
from marketlens.operators.ordered import ranked_values
from marketlens.sources.tables import read_table

BITS = 5                  # levels per dimension: 2 ** BITS
ORDERED_TOGETHER = 50_000  # rows that one window task puts in order, on average


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def hilbert_index(coordinates: list[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a cell, its coordinates in ``[0, 2 ** bits)``.

    Neighbours along the curve differ by one in a single coordinate.
    """
    n = len(coordinates)
    turns = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("axis"))
                      for b in range(bits - 1, 0, -1) for i in range(n)])

    def turn(x: Column, step: Column) -> Column:
        axis, low = step["axis"], step["bit"] - 1
        value = F.get(x, axis)
        flip = value.bitwiseAND(step["bit"]) != 0
        swap = x[0].bitwiseXOR(value).bitwiseAND(low)
        first = F.when(flip, x[0].bitwiseXOR(low)).otherwise(x[0].bitwiseXOR(swap))
        return F.transform(x, lambda v, i: F.when(i == 0, first).when((i == axis) & ~flip, v.bitwiseXOR(swap)).otherwise(v))

    def number(x: Column) -> Column:
        gray = [reduce(Column.bitwiseXOR, [x[j] for j in range(i + 1)]) for i in range(n)]
        undo = reduce(Column.bitwiseXOR, [F.when(gray[-1].bitwiseAND(F.lit(1 << b)) != 0, (1 << b) - 1).otherwise(0)
                                          for b in range(1, bits)], F.lit(0))
        return _let(undo, lambda t: reduce(Column.__add__, [
            F.shiftleft(F.shiftright(gray[i].bitwiseXOR(t), b).bitwiseAND(F.lit(1)).cast("long"), b * n + n - 1 - i)
            for b in range(bits) for i in range(n)]))

    start = F.array(*[c.cast("int") for c in coordinates])
    return _let(F.aggregate(turns, start, turn), number) if bits > 1 else number(start)


def name_knots(df: DataFrame, column: str, parts: int) -> list[str]:
    """Names that end each of ``parts`` equally filled levels but the last, in the order of whole names."""
    names = ranked_values(df, column)
    ends = names.agg(*[F.min(F.when(F.col("cum_count") * parts >= F.col("n") * i, F.col(column))).alias(f"end{i}")
                       for i in range(1, parts)]).first()
    return [x for x in ends if x is not None]


def with_levels(df: DataFrame, dimensions: dict[str, Column], bits: int = BITS) -> DataFrame:
    """Replace each dimension by its level among ``2 ** bits`` equally filled ones (null: 0)."""
    wide = df.select("*", *[v.alias(k) for k, v in dimensions.items()])
    parts = 1 << bits
    names = {k: name_knots(wide, k, parts) for k in dimensions if wide.schema[k].dataType == T.StringType()}
    knots = wide.agg(*[F.percentile_approx(k, [i / parts for i in range(1, parts)], 10_000).alias(k)
                       for k in dimensions if k not in names]).first().asDict() | names
    return wide.withColumns({k: reduce(Column.__add__, [F.coalesce((F.col(k) > x).cast("int"), F.lit(0))
                                                        for x in knots[k] or [0]]) for k in dimensions})


def shard_along_curve(docs: DataFrame, shards: int, bits: int = BITS) -> DataFrame:
    """Assign each document a shard in ``[0, shards)`` and a gapless slot there.

    Returns ``doc_id, size, text_crc32, curve, shard, slot``, one row per input row. ``size`` is
    the UTF-8 length of the text plus 1 (null text: 1). Shards are near equal in size: a cut
    falls at most one document away from the exact share. Null metadata counts as the lowest
    level, repeated rows get slots of their own, and no document may be too large to be a unit.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    facts = materialize(docs.select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")))
    rows = facts.count()
    levels = with_levels(facts, {"_lang": F.col("lang"), "_source": F.col("source"), "_size": F.col("size")}, bits)
    part = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(rows // ORDERED_TOGETHER + 1))
    placed = materialize(levels.select(
        "doc_id", "size", "text_crc32", hilbert_index([F.col("_lang"), F.col("_source"), F.col("_size")], bits).alias("curve"),
        part.alias("_part")))

    earlier = (Window.unboundedPreceding, -1)
    runs = placed.groupBy("curve", "_part").agg(F.count("*").alias("_n"), F.sum("size").alias("_bytes"))
    # One row per occupied cell, at most 2 ** (3 * bits) of them, in one window.
    cells = runs.groupBy("curve").agg(F.sum("_n").alias("_cn"), F.sum("_bytes").alias("_cb"))
    along = Window.orderBy("curve").rowsBetween(*earlier)
    cells = cells.select("curve", F.coalesce(F.sum("_cn").over(along), F.lit(0)).alias("_n0"),
                         F.coalesce(F.sum("_cb").over(along), F.lit(0)).alias("_b0"))
    inside = Window.partitionBy("curve").orderBy("_part").rowsBetween(*earlier)
    starts = runs.select("curve", "_part", F.coalesce(F.sum("_n").over(inside), F.lit(0)).alias("_n1"),
                         F.coalesce(F.sum("_bytes").over(inside), F.lit(0)).alias("_b1")).join(cells, "curve")

    order = Window.partitionBy("curve", "_part").orderBy("doc_id", "text_crc32", "size")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    total = placed.agg(F.sum("size")).first()[0] or 1
    ordered = (placed.withColumns({"_row": F.row_number().over(order) - 1, "_sum": F.sum("size").over(running)})
               .join(starts, ["curve", "_part"])
               .withColumn("_at", F.col("_row") + F.col("_n0") + F.col("_n1"))
               .withColumn("_middle", F.col("_sum") - F.col("size") / 2 + F.col("_b0") + F.col("_b1"))
               .withColumn("shard", F.least(F.floor(F.col("_middle") * shards / F.lit(total)), F.lit(shards - 1)).cast("int"))
               .select("doc_id", "size", "text_crc32", "curve", "shard", "_at"))
    ordered = materialize(ordered)
    first = ordered.groupBy("shard").agg(F.min("_at").alias("_first"))
    return (ordered.join(F.broadcast(first), "shard")  # one row per shard
            .select("doc_id", "size", "text_crc32", "curve", "shard", (F.col("_at") - F.col("_first")).alias("slot")))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str) -> None:
    """Write ``docs`` into one folder per shard, each sorted along the curve."""
    places = assigned.select(F.col("doc_id").alias("_id"), F.col("text_crc32").alias("_crc"), "shard", "curve")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.crc32(F.coalesce("text", F.lit("")).cast("binary")) == F.col("_crc"))
    keyed = docs.join(places.dropDuplicates(["_id", "_crc"]), same).drop("_id", "_crc")
    (keyed.repartitionByRange("shard", "curve", "doc_id").sortWithinPartitions("shard", "curve", "doc_id")
     .drop("curve").write.partitionBy("shard").parquet(path))


def curve_sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document of a data folder into one of eight shards of near equal bytes."""
    shards = shard_along_curve(read_table(spark, data_dir, "documents"), 8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")
