"""Merkle manifest of a dataset: one root digest per source and for all, and a proof per document.

A source's leaves stand in the order of their ids. The ids are a bitmap, kept as its words that are
not empty and merged from all tasks before anything is shuffled; a directory holds the set bits
before each word. A document's place is then the count of bits before its own, so the documents are
never sorted. Sixteen places in a row share a parent, whose digest is made from the array of their
slots, and so on until one node is left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.frames import materialize
from marketlens.operators.ordered import prefix_sums

FAN = 16                                             # nodes that share a parent
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NO_ID = -2 ** 63                                     # the place of a null doc_id
ALL = ""                                             # the group of the sources' own tree
STEP = "struct<left: string, right: string>"         # digests beside a node, of those that share its parent


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def group_key(source: Column) -> Column:
    """A source's name in the order of the sources: null first, then by bytes."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit("-"))


def with_word(leaves: DataFrame) -> DataFrame:
    """Split each ``doc_id`` into the number of its bitmap word and the bit inside it."""
    at = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    return leaves.withColumn("_word", F.shiftright(at, 6)).withColumn("_bit", at.bitwiseAND(F.lit(63)).cast("int"))


def rank_directory(leaves: DataFrame) -> DataFrame:
    """The bitmap words of every group with ``_before`` (bits set in earlier words) and ``of`` (all bits)."""
    words = (with_word(leaves.select("group", "doc_id")).groupBy("group", "_word")
             .agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits")).withColumn("_set", F.bit_count("_bits")))
    return prefix_sums(words, "_word", ["_set"], by=["group"]).select(
        "group", "_word", "_bits", (F.col("cum__set") - F.col("_set")).alias("_before"), F.col("total__set").alias("of"))


def with_place(leaves: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``place``, the number of smaller ids in the group, and ``of``, that of all its ids.

    An id that the directory does not hold gets no place.
    """
    below = F.col("_bits").bitwiseAND(F.expr("~shiftleft(-1L, _bit)"))
    known = F.expr("shiftrightunsigned(_bits, _bit) & 1") == 1
    found = with_word(leaves).join(directory, ["group", "_word"], "left")
    return (found.withColumn("place", F.when(known, F.col("_before") + F.bit_count(below)))
            .drop("_word", "_bit", "_bits", "_before"))


def parents(nodes: DataFrame) -> DataFrame:
    """The parents of ``group, place, of, digest``, with the digests of their ``slots``; none for a lone node."""
    slot = F.struct((F.col("place") % FAN).alias("at"), "digest")
    slots = F.transform(F.array_sort(F.collect_list(slot)), lambda x: x["digest"])
    return (nodes.filter("of > 1").groupBy("group", F.floor(F.col("place") / FAN).alias("place"))
            .agg(F.ceil(F.first("of") / FAN).alias("of"), slots.alias("slots"))
            .withColumn("digest", F.sha2(F.array_join("slots", ""), 256)))


def grow(nodes: DataFrame) -> list[DataFrame]:
    """All levels of parents above ``nodes``, the lowest first."""
    levels, most = [], nodes.agg(F.max("of")).first()[0] or 0
    while most > 1:
        levels.append(materialize(parents(levels[-1] if levels else nodes)))
        most = -(-most // FAN)
    return levels


def beside(slots: Column, at: Column) -> Column:
    """The digests left and right of a slot."""
    return F.struct(F.array_join(F.slice(slots, F.lit(1), at), "").alias("left"),
                    F.array_join(F.slice(slots, at + 2, F.lit(FAN)), "").alias("right"))


def with_way(levels: list[DataFrame], tops: DataFrame) -> DataFrame | None:
    """The lowest parents with their ``way``: what stands beside each node from there to the root.

    ``tops`` has the way of each group's last node. Goes down level by level, from parents to
    those of their slots that are parents themselves.
    """
    above = None
    for level in reversed(levels):
        found = level.filter("of = 1").join(tops, "group")
        if above is not None:
            slot = above.select("group", F.col("place").alias("_up"), "slots", "way", F.explode(F.sequence(F.lit(0), F.size("slots") - 1)).alias("_at"))
            ways = slot.select("group", (F.col("_up") * FAN + F.col("_at")).alias("place"),
                               F.concat(F.array(beside(F.col("slots"), F.col("_at"))), F.col("way")).alias("way"))
            found = found.select("group", "place", "slots", "way").unionByName(
                level.filter("of > 1").join(ways, ["group", "place"]).select("group", "place", "slots", "way"))
        above = found.select("group", "place", "slots", "way")
    return above


class Manifest:
    """The tree over ``leaves`` (``source, doc_id, digest``).

    A null source is a source of its own, and null ids share the first place of their source. Rows
    of one source with the same id share a place too, which holds the smallest of their digests: a
    row that repeats an id with other content is not what the manifest vouches for and fails
    ``verify``. Without rows, ``root`` is null.
    """

    def __init__(self, leaves: DataFrame):
        leaves = leaves.select(group_key(F.col("source")).alias("group"), "doc_id", "digest")
        self.directory = materialize(rank_directory(leaves))
        placed = with_place(leaves, self.directory)
        self.nodes = materialize(placed.groupBy("group", "place").agg(F.first("of").alias("of"), F.min("digest").alias("digest")))
        levels = grow(self.nodes)
        lone = [x.filter("of = 1").select("group", F.col("digest").alias("subroot")) for x in (self.nodes, *levels)]
        # The sources stand in the order of their names and make a tree of their own.
        sources = prefix_sums(reduce(DataFrame.unionByName, lone).withColumn("_one", F.lit(1)), "group", ["_one"])
        self.sources = materialize(sources.select("group", "subroot", (F.col("cum__one") - 1).alias("place"), F.col("total__one").alias("of")))
        heads = self.sources.select(F.lit(ALL).alias("group"), "place", "of", F.col("subroot").alias("digest"))
        upper = grow(heads)
        last = (upper[-1] if upper else heads).select("digest").first()
        self.root = last["digest"] if last else None
        none = F.array().cast(f"array<{STEP}>")
        if upper:
            over = with_way(upper, heads.sparkSession.createDataFrame([(ALL,)], "group string").withColumn("way", none))
            at = (F.col("_place") % FAN).cast("int")
            tops = (self.sources.select("group", "subroot", F.col("place").alias("_place"), F.floor(F.col("place") / FAN).alias("place"))
                    .join(over.drop("group"), "place")
                    .select("group", "subroot", F.concat(F.array(beside(F.col("slots"), at)), F.col("way")).alias("way")))
        else:
            tops = self.sources.select("group", "subroot", none.alias("way"))
        tops = materialize(tops)
        ways = with_way(levels, tops.select("group", "way"))
        only = (self.nodes.filter("of = 1").join(tops.select("group", "way"), "group")
                .select("group", F.lit(0).cast("long").alias("place"), F.lit(None).cast("array<string>").alias("slots"), "way"))
        self.lowest = materialize((only if ways is None else ways.unionByName(only)).join(tops.select("group", "subroot"), "group"))

    def verify(self, rows: DataFrame, digest: str = "digest") -> DataFrame:
        """Check the ``digest`` of ``rows`` (``source, doc_id``) against the tree.

        Adds ``subroot``, ``root``, ``proof_sha256`` (digest of what stands beside the row's place,
        level by level), ``folded_root`` (the root that the row's digest leads to) and ``verified``.
        A row whose id the manifest does not hold is not verified and has no proof.
        """
        placed = with_place(rows.withColumn("group", group_key(F.col("source"))), self.directory)
        at = (F.col("_place") % FAN).cast("int")
        whole = F.when(F.col("slots").isNull(), F.col("way")).otherwise(F.concat(F.array(beside(F.col("slots"), at)), F.col("way")))
        found = (placed.withColumn("_place", F.col("place")).withColumn("place", F.floor(F.col("place") / FAN))
                 .join(self.lowest, ["group", "place"], "left").withColumn("_way", whole))
        folded = F.aggregate("_way", F.col(digest), lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
        proof = F.sha2(F.array_join(F.transform("_way", lambda step: F.concat(step["left"], step["right"])), ""), 256)
        root = F.lit(self.root).cast("string")
        return (found.select(*rows.columns, "subroot", root.alias("root"), proof.alias("proof_sha256"), folded.alias("folded_root"))
                .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))
