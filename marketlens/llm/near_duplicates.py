"""Near-duplicate documents by a chosen-path similarity join over word shingles.

Texts with the same shingles fall together first. Each distinct set has a signature of minwise
hashes; independent random trees branch the sets by the values of a few signature places chosen
at each node, so that similar sets meet in a node of some tree while others part quickly. Sets
in the same small node are compared by signature, which yields loose clusters. Inside these all
full shingle sets are compared exactly, and the links that hold make up the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, exp, log

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.components import connected_components
from marketlens.llm.texts import map_texts
from marketlens.operators.frames import materialize
from marketlens.sources.tables import read_table

PLACES = 64          # minwise hashes in a signature
SIMILARITY = 80      # per cent of the union that two sets share at least
RECALL = 0.9999      # chance that two sets exactly at the threshold meet in some tree
NODE_SETS = 20       # unrelated sets expected in a node of the last level, at most
APART = 25           # unrelated sets thin out by at least this factor per level
TIGHT = 61           # equal places of sets so alike that one speaks for the other
BLOCK_SETS = 1000    # sets of a cluster compared in one task
NO_ID = -2 ** 63     # stands for a null doc_id


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles of ``width`` words.

    Words are runs without ASCII white space, ASCII case ignored. Fewer words than ``width`` are
    one shingle; a text without words has none.
    """
    from xxhash import xxh3_64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = (total ^ hashes[k:len(words) - width + 1 + k]) * np.uint64(0x9FB21C651E98DF25)
        total ^= total >> np.uint64(29)
    return np.unique(total)


def signature(hashes: np.ndarray) -> np.ndarray:
    """Minwise hashes of a set, 16 bits of each."""
    random = np.random.default_rng(11).integers(0, 2 ** 32, (2, PLACES, 1), dtype=np.uint32)
    short, least = (hashes >> np.uint64(32)).astype(np.uint32), np.full(PLACES, 2 ** 32 - 1, np.uint32)
    for at in range(0, len(short), 8192):
        least = np.minimum(least, ((short[at:at + 8192] ^ random[0]) * (random[1] | np.uint32(1))).min(axis=1))
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype("<u2")


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Per document: ``doc_id, text_hash, n_shingles, set_id`` (null without words) and ``signature``."""
    def start():
        from hashlib import blake2b

        def sets(texts: list) -> list:
            rows = []
            for text in texts:
                hashes = shingle_hashes(text, width)
                rows.append((len(hashes), int.from_bytes(blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True),
                             signature(hashes).tobytes()) if len(hashes) else (0, None, None))
            return list(zip(*rows))
        return sets

    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    return map_texts(docs, ["doc_id", "text_hash"], [T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.LongType()),
                                        T.StructField("signature", T.BinaryType())], start)


def plan_trees(sets: int, similarity: float, recall: float = RECALL) -> tuple[int, int]:
    """Depth of the trees and how many of them reach ``recall`` for a pair at the threshold.

    A node has ``1 / similarity`` branches on average, so a pair at the threshold shares one of
    them on average, and its chance to meet at depth d is that of a critical branching process.
    """
    depth = max(2, ceil(log(max(sets / NODE_SETS, 1)) / log(APART)))
    meet = 1.0
    for _ in range(depth):
        meet = 1 - exp(-meet)
    return depth, ceil(log(1 - recall) / log(1 - meet))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
    return (x ^ (x >> np.uint64(28))) * np.uint64(0xC2B2AE3D27D4EB4F)


def paths(signatures: np.ndarray, depth: int, trees: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the last level that each signature reaches: row numbers and node hashes."""
    rows = np.tile(np.arange(len(signatures)), trees)
    nodes = mixed(np.repeat(np.arange(1, trees + 1, dtype=np.uint64), len(signatures)))
    places = mixed(np.arange(100, 100 + PLACES, dtype=np.uint64))
    chance = np.uint64(2 ** 64 / (similarity * PLACES))
    for _ in range(depth):
        # The choice depends on the node alone, so all sets of a node branch by the same places.
        at, place = np.nonzero(mixed(nodes[:, None] ^ places) < chance)
        values = signatures[rows[at], place].astype(np.uint64)
        nodes = mixed(mixed(nodes[at] + places[place]) + values)
        rows = rows[at]
    return rows, nodes


def branch(sets: DataFrame, depth: int, trees: int, similarity: float) -> DataFrame:
    """One row per set and node it reaches: ``node, set_id, low`` (a byte of each minwise hash)."""
    def run(batches) -> Iterator:
        import pyarrow as pa

        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                signatures = np.frombuffer(b"".join(batch.column("signature").to_pylist()), "<u2").reshape(-1, PLACES)
                rows, nodes = paths(signatures, depth, trees, similarity)
                low = [x.tobytes() for x in signatures.astype("u1")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes.view("i8")), batch.column("set_id").take(pa.array(rows)),
                     pa.array([low[i] for i in rows], pa.binary())], names=["node", "set_id", "low"])

    return sets.select("set_id", "signature").mapInArrow(run, "node long, set_id long, low binary")


def loose_links(nodes: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` that connect the sets of each node whose signatures are nearly similar enough.

    Rows come sorted by node. A set is compared with the earlier sets of its node, but for those
    that a tight neighbour speaks for, so a node of any size needs memory for the others only.
    """
    enough = int((similarity - 3.5 * (similarity * (1 - similarity) / PLACES) ** 0.5) * PLACES)

    def run(batches) -> Iterator:
        import pyarrow as pa

        node, ids, lows = None, np.zeros(0, np.int64), np.zeros((0, PLACES), np.uint8)
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, sets = batch.column("node").to_numpy(), batch.column("set_id").to_numpy()
            bytes_ = np.frombuffer(b"".join(batch.column("low").to_pylist()), np.uint8).reshape(-1, PLACES)
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
            links: list[np.ndarray] = []
            for first, end in zip(cuts[:-1], cuts[1:]):
                if keys[first] != node:
                    node, ids, lows = keys[first], ids[:0], lows[:0]
                if end - first == 1 and not len(ids) and end < len(keys):
                    continue  # alone in its node
                own, theirs = np.concatenate([ids, sets[first:end]]), np.concatenate([lows, bytes_[first:end]])
                group, spoken = np.arange(len(own)), np.zeros(len(own), bool)
                for i in range(len(own)):
                    if spoken[i]:
                        continue
                    start = max(i + 1, len(ids))
                    equal = np.count_nonzero(theirs[start:] == theirs[i], axis=1)
                    near = start + np.flatnonzero(equal >= enough)
                    if len(near):
                        spoken[start + np.flatnonzero(equal >= TIGHT)] = True
                        new = near[np.unique(group[near], return_index=True)[1]]
                        new = new[group[new] != group[i]]
                        links.append(np.stack([np.full(len(new), own[i]), own[new]]))
                        group[np.isin(group, group[new])] = group[i]
                ids, lows = (own[~spoken], theirs[~spoken]) if end == len(keys) else (ids[:0], lows[:0])
            a, b = np.concatenate(links, axis=1) if links else np.zeros((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return nodes.repartition("node").sortWithinPartitions("node").mapInArrow(run, "a long, b long")


def exact_links(members: DataFrame, width: int, per_cent: int) -> DataFrame:
    """Links ``a, b`` that connect the sets of a cluster which are truly similar.

    ``members``: ``cluster, size, set_id, text``. Clusters beyond a block are compared block
    against block, so a task holds two blocks at most.
    """
    blocks = F.ceil(F.col("size") / BLOCK_SETS)
    block = F.pmod(F.xxhash64("set_id"), blocks)
    other = F.explode(F.when(blocks == 1, F.array(F.lit(0).cast("long")))
                      .otherwise(F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda j: j != F.col("_block"))))
    dealt = (members.withColumn("_block", block).withColumn("_other", other)
             .select("cluster", F.least("_block", "_other").alias("_i"), F.greatest("_block", "_other").alias("_j"), "set_id", "text"))

    def compare(table):
        import pyarrow as pa

        ids = table.column("set_id").to_numpy()
        hashes = [shingle_hashes(t, width) for t in table.column("text").to_pylist()]
        sizes = np.array([len(h) for h in hashes])
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        values, numbers = np.unique(np.concatenate(hashes), return_inverse=True)
        group, found = np.arange(len(ids)), []
        for i in range(len(ids) - 1):
            if (group == group[0]).all():
                break
            mark = np.zeros(len(values), np.int32)
            mark[numbers[starts[i]:starts[i] + sizes[i]]] = 1
            common = np.add.reduceat(mark[numbers[starts[i + 1]:]], starts[i + 1:] - starts[i + 1])
            for j in i + 1 + np.flatnonzero(100 * common >= per_cent * (sizes[i] + sizes[i + 1:] - common)):
                if group[j] != group[i]:
                    found.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return dealt.groupBy("cluster", "_i", "_j").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int = 5, per_cent: int = SIMILARITY) -> DataFrame:
    """Group documents (``doc_id, text``) that a chain of similar texts connects.

    Two documents are linked if their sets of shingles share at least ``per_cent`` of the union.
    Returns per row ``doc_id, n_shingles, component_id`` (the smallest ``doc_id`` of the group),
    ``kept`` (whether that is the row's own) and ``text_hash`` (xxhash64 of the text). Null,
    empty and blank texts are linked with nothing. Rows that repeat a ``doc_id`` count as documents of their own and share its fate if
    their texts are alike; a null id is smaller than any other.
    """
    similarity = per_cent / 100
    docs = docs.select("doc_id", "text")
    sets = materialize(shingle_sets(docs, width).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID))))
    distinct = materialize(sets.filter("set_id is not null").groupBy("set_id")
                           .agg(F.min(F.struct("doc_id", "text_hash")).alias("_first"), F.first("signature").alias("signature"))
                           .select("set_id", "signature", F.col("_first.doc_id").alias("first_id"), F.col("_first.text_hash").alias("first_text")))
    depth, trees = plan_trees(distinct.count(), similarity)
    loose = loose_links(branch(distinct, depth, trees, similarity), similarity)
    clusters = materialize(connected_components(loose).select(F.col("node").alias("set_id"), F.col("component").alias("cluster")))
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("size"))
    wanted = clusters.join(sizes, "cluster").join(distinct.select("set_id", "first_id", "first_text"), "set_id")
    # One text speaks for a set, however many rows repeat it.
    members = (docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("first_id"), F.xxhash64("text").alias("first_text"), "text")
               .join(wanted, ["first_id", "first_text"]).dropDuplicates(["set_id"]).select("cluster", "size", "set_id", "text"))
    groups = connected_components(exact_links(members, width, per_cent))
    linked = groups.select(F.col("node").alias("set_id"), "component").join(distinct.select("set_id", "first_id"), "set_id")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("_group"))
    of_set = (distinct.select("set_id", "first_id").join(linked.join(smallest, "component").select("set_id", "_group"), "set_id", "left")
              .select("set_id", F.coalesce("_group", "first_id").alias("_group")))
    joined = sets.join(of_set, "set_id", "left").withColumn("_group", F.coalesce("_group", "doc_id"))
    real = [F.when(F.col(c) != NO_ID, F.col(c)) for c in ("doc_id", "_group")]
    return joined.select(real[0].alias("doc_id"), "n_shingles", real[1].alias("component_id"),
                         (F.col("doc_id") == F.col("_group")).alias("kept"), "text_hash")


def drop_near_duplicates(docs: DataFrame, width: int = 5, per_cent: int = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows that repeat both ``doc_id`` and text are one document and stay or go together.
    """
    gone = (near_duplicate_groups(docs, width, per_cent).filter(~F.col("kept"))
            .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text")).distinct())
    same = docs["doc_id"].eqNullSafe(gone["_id"]) & (F.xxhash64(docs["text"]) == gone["_text"])
    return docs.join(gone, same, "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document of a data folder, on shingles of two words."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), width=2)
