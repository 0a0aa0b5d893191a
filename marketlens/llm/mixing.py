"""Mixing of sources to target weights.

Each source's share of the tokens is raised to an exponent between 1 (as found) and 0 (all
sources alike); halving the interval finds the exponent that meets a target entropy or a limit
on repetition. The normalised weights are realised by passes over the sources: every pass takes
a source's blocks in a new order, and the last one stops when the source's budget is used up.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.frames import materialize
from marketlens.sources.tables import read_table

BLOCK_TOKENS = 1_000_000
LEAST_BLOCKS = 64  # so that a small corpus meets its weights too
MAX_REPEATS = 1.5
SEED = 17
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
HALVINGS = 5  # halvings of the exponent's interval that one job settles


def tokens(text: Column) -> Column:
    """Size of a text for the shares: its words and an end mark, so that empty texts count too.

    In scripts that put no blanks between words, every letter counts. Looking up a letter's script
    is slow, so the pattern passes over ASCII first.
    """
    word, letter = rf"(?:[!-~]++|[^\s{UNSPACED}])++", rf"[[^\x00-\x7F]&&[{UNSPACED}]]"
    return F.coalesce(F.regexp_count(text, F.lit(f"{word}|{letter}")), F.lit(0)).cast("long") + 1


def entropy_at_least(target: float) -> Callable[[float, float, float, float, float], bool]:
    """Weights have an entropy (in nats) of at least ``target``."""
    return lambda a, total, weighted_log, low, high: log(total) - a * weighted_log / total >= target


def repeats_at_most(limit: float) -> Callable[[float, float, float, float, float], bool]:
    """No source is passed over more than ``limit`` times when every source is used whole."""
    return lambda a, total, weighted_log, low, high: exp((1 - a) * (log(high) - log(low))) <= limit


def find_exponent(shares: DataFrame, meets: Callable[..., bool], largest: bool) -> float:
    """The largest (or smallest) exponent in [0, 1] whose weights ``meets`` accepts.

    ``shares`` has one row per source with its ``share``. Each job sums over the sources for all
    the midpoints that the next few halvings can reach. If no exponent is accepted, the result is
    the end of the interval nearest to the target.
    """
    low, high, parts = 0.0, 1.0, 2 ** HALVINGS
    for _ in range(4):
        tries = [low + (high - low) * i / parts for i in range(parts + 1)]
        sums = [s for a in tries for s in (F.sum(F.pow("share", F.lit(a))), F.sum(F.pow("share", F.lit(a)) * F.log("share")))]
        row = shares.agg(F.min("share"), F.max("share"), *sums).first()
        good = [meets(a, row[2 + 2 * i], row[3 + 2 * i], row[0], row[1]) for i, a in enumerate(tries)]
        first, last = 0, parts
        while last - first > 1:
            middle = (first + last) // 2
            first, last = (middle, last) if good[middle] == largest else (first, middle)
        low, high = tries[first], tries[last]
    return low if largest else high


def mix_sources(docs: DataFrame, max_repeats: float = MAX_REPEATS, target_entropy: float | None = None,
                budget: int | None = None, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Repeat and order ``docs`` (``doc_id, source, text``) so that sources meet target weights.

    Returns the input columns with ``mix_pass`` (from 0) and ``mix_order``: reading by ascending
    ``mix_order`` gives the mixture at every point of the stream. By default the flattest weights
    are taken that repeat no source more than ``max_repeats`` times, and the budget (in tokens)
    is the smallest that uses every document at least once. ``target_entropy`` asks for weights
    nearest to the natural ones with at least that entropy instead. A null source is a source of
    its own, a null text counts one token, an empty table gives an empty one.
    """
    size = tokens(F.col("text"))
    total = docs.agg(F.sum(size)).first()[0]
    if not total:
        return docs.select("*", F.lit(0).alias("mix_pass"), F.lit(0.0).alias("mix_order"))
    block = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(total // block_tokens + LEAST_BLOCKS))
    blocks = materialize(docs.groupBy("source", block.alias("_block")).agg(F.sum(size).alias("_tokens")))
    shares = materialize(blocks.groupBy("source").agg((F.sum("_tokens") / total).alias("share")))
    if target_entropy is None:
        exponent = find_exponent(shares, repeats_at_most(max_repeats), largest=False)
    else:
        exponent = find_exponent(shares, entropy_at_least(target_entropy), largest=True)
    # A source's passes are budget * weight / tokens, that is share ** (exponent - 1) times a constant.
    rate = F.pow("share", F.lit(exponent - 1))
    scale = shares.agg(F.min(rate), F.sum(F.pow("share", F.lit(exponent)))).first()
    unit = 1 / scale[0] if budget is None else budget / total / scale[1]
    passes = shares.select(F.col("source").alias("_of"), F.col("share"), F.round(rate * unit, 9).alias("_passes"))

    turn = F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("_passes") - 1, F.lit(0)).cast("int")))
    dealt = (blocks.join(passes, F.col("source").eqNullSafe(F.col("_of"))).withColumn("_pass", turn)
             .withColumn("_place", F.shiftrightunsigned(F.xxhash64("source", "_pass", "_block", F.lit(SEED)), 11) / 2 ** 53))
    so_far = Window.partitionBy("source", "_pass").orderBy("_place", "_block").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.sum("_tokens").over(so_far) - F.col("_tokens") / 2
    taken = (dealt.withColumn("_middle", middle)
             .filter((F.col("_pass") + 1 <= F.col("_passes"))
                     | (F.col("_middle") <= (F.col("_passes") - F.col("_pass")) * F.col("share") * total))
             .groupBy(F.col("source").alias("_of"), F.col("_block").alias("_in"))
             .agg(F.collect_list(F.struct(F.col("_pass").alias("mix_pass"),
                                          ((F.col("_pass") + F.col("_middle") / F.col("share") / total) / F.col("_passes")).alias("mix_order"))).alias("_turns")))
    columns = [c for c in docs.columns if c not in ("mix_pass", "mix_order")]
    return (docs.select(F.struct(*columns).alias("_row"), block.alias("_block"))
            .join(taken, F.col("_row.source").eqNullSafe(F.col("_of")) & (F.col("_block") == F.col("_in")))
            .select("_row", F.explode("_turns").alias("_turn")).select("_row.*", "_turn.*"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order of reading and passes for every document of a data folder, sources mixed to target weights."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", tokens(F.col("text")).alias("tokens"), "mix_pass", "mix_order")
