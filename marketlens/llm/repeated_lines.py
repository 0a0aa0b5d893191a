"""Removal of lines that many documents repeat, by probing a compact index.

A minimal perfect hash function maps the n distinct repeated lines to the numbers 0 to n - 1
without storing them. Arrays at those places hold a fingerprint, which tells strangers apart,
the number of documents and the last document of each line. The index is cut into shards of
bounded size in the shared folder; documents look their lines up there, so neither texts nor
lines are shuffled against each other.
"""

from __future__ import annotations

from collections import OrderedDict
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.store import create_file, open_file, shared_folder
from marketlens.llm.texts import map_texts
from marketlens.operators.frames import materialize
from marketlens.sources.tables import read_table

MIN_CHARS = 20
MIN_DOCS = 3
SHARD_LINES = 500_000  # about 11 MB of arrays
HELD_SHARDS = 8        # that a task keeps in memory
PROBE_BYTES = 16 << 20  # of documents that look their lines up together, so that shards are read less often
SPACE = " \t\n\v\f\r"
NO_ID = -2 ** 63       # stands for a null doc_id


def line_key(line: str, min_chars: int) -> bytes | None:
    """Digest of a line without outer white space and ASCII case; None for short lines."""
    bare = line.strip(SPACE)
    return blake2b(bare.encode().lower(), digest_size=16).digest() if len(bare) >= min_chars else None


class PerfectHash:
    """Minimal perfect hash over distinct pairs of 64-bit words.

    Each level hashes the keys left over into a bit array of twice their number; keys alone at
    their bit stay there, the others go on to the next level. A key's number is the count of set
    bits before its own.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        self.words, self.sizes = words, sizes
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @staticmethod
    def spot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        odd = np.uint64((0x9E3779B97F4A7C15 * (2 * level + 1)) % 2 ** 64)
        mixed = (keys[:, 0] ^ (keys[:, 1] * odd)) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        return ((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(20)) % np.uint64(size)

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels, sizes = [], []
        while len(keys):
            size = 64 * (len(keys) // 32 + 1)
            at = cls.spot(keys, len(sizes), size)
            taken = np.bincount(at.astype(np.int64), minlength=size)
            levels.append(np.packbits(taken == 1, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[taken[at] > 1]
        return cls(np.concatenate(levels) if levels else np.zeros(0, "<u8"), np.array(sizes, np.int64))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; some number or -1 for keys that were not built in."""
        out, rest, first = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = self.spot(keys[rest], level, int(size)).astype(np.int64)
            word, bit = self.words[first + at // 64], (at % 64).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[rest[hit]] = (self.before[first + at // 64] + below)[hit]
            rest, first = rest[~hit], first + size // 64
        return out


def count_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """Lines found in at least ``min_docs`` documents: ``high, low`` (digest), ``docs, last``."""
    def start():
        def keys(doc_ids: list, texts: list) -> list:
            rows = []
            for doc_id, text in zip(doc_ids, texts):
                found = {line_key(line, min_chars) for line in (text or "").split("\n")} - {None}
                rows.append([(int.from_bytes(k[:8], "little", signed=True), int.from_bytes(k[8:], "little", signed=True))
                             for k in found])
            return [rows]
        return keys

    pair = T.ArrayType(T.StructType([T.StructField("high", T.LongType()), T.StructField("low", T.LongType())]))
    lines = map_texts(docs, ["doc_id"], [T.StructField("lines", pair)], start, ("doc_id", "text"))
    return (lines.select("doc_id", F.inline("lines")).groupBy("high", "low")
            .agg(F.count("*").alias("docs"), F.coalesce(F.max("doc_id"), F.lit(NO_ID)).alias("last"))
            .filter(F.col("docs") >= min_docs))


def build_index(lines: DataFrame, folder: str) -> list[str]:
    """Write the index of ``lines`` in shards; returns their files, shard by shard."""
    lines = materialize(lines)
    shards = lines.count() // SHARD_LINES + 1

    def write(table):
        import uuid

        import pyarrow as pa

        columns = {c: table.column(c).to_numpy() for c in ("high", "low", "docs", "last", "shard")}
        keys = np.stack([columns["high"].view("u8"), columns["low"].view("u8")], axis=1)
        hashing = PerfectHash.build(keys)
        at = np.argsort(hashing.numbers(keys))
        path = f"{folder}/{uuid.uuid4().hex}.npz"  # a repeated task writes a file of its own
        with create_file(path) as out:
            np.savez(out, words=hashing.words, sizes=hashing.sizes, prints=keys[at, 1],
                     docs=np.minimum(columns["docs"][at], 2 ** 32 - 1).astype("u4"), last=columns["last"][at])
        return pa.table({"shard": pa.array([int(columns["shard"][0])], pa.int64()), "path": [path]})

    written = (lines.withColumn("shard", F.pmod("high", F.lit(shards)))
               .groupBy("shard").applyInArrow(write, "shard long, path string").collect())
    found = {r["shard"]: r["path"] for r in written}
    return [found.get(i, "") for i in range(shards)]


class LineIndex:
    """Looks lines up in the shards, of which the latest few stay in memory."""

    def __init__(self, paths: list[str]):
        self.paths = paths
        self.held: OrderedDict[int, tuple] = OrderedDict()

    def shard(self, i: int) -> tuple:
        if i not in self.held:
            if len(self.held) >= HELD_SHARDS:
                self.held.popitem(last=False)
            with open_file(self.paths[i]) as f:
                arrays = np.load(f)
                self.held[i] = PerfectHash(arrays["words"], arrays["sizes"]), arrays["prints"], arrays["docs"], arrays["last"]
        self.held.move_to_end(i)
        return self.held[i]

    def last_documents(self, keys: np.ndarray, min_docs: int) -> tuple[np.ndarray, np.ndarray]:
        """Whether each digest is a repeated line, and the last document that holds it.

        Shards in memory come first, so each call reads only the others.
        """
        repeated, last = np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        shard = keys[:, 0].view("i8") % len(self.paths)
        for i in sorted(np.unique(shard).tolist(), key=lambda i: i not in self.held):
            if self.paths[i]:
                hashing, prints, docs, ends = self.shard(i)
                rows = np.flatnonzero(shard == i)
                numbers = hashing.numbers(keys[rows])
                known = (numbers >= 0) & (prints[numbers] == keys[rows, 1]) & (docs[numbers] >= min_docs)
                repeated[rows[known]], last[rows[known]] = True, ends[numbers[known]]
        return repeated, last


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                        keep: list[str] | None = None) -> DataFrame:
    """Texts without the lines that at least ``min_docs`` documents share.

    Lines are compared without outer ASCII white space and ASCII case; those under ``min_chars``
    characters always stay. A repeated line stays in the document with the largest ``doc_id``
    that holds it, wherever it stands there, and goes from all others. Returns the columns
    ``keep`` (default: all) with ``text`` cleaned, ``n_lines`` (before) and ``n_dropped``. A null
    text is one empty line. Rows with the same ``doc_id`` count as documents of their own; null
    ids come before all others.
    """
    folder = shared_folder(docs.sparkSession, "line-index")
    paths = build_index(count_lines(docs, min_chars, min_docs), folder)

    def start():
        index = LineIndex(paths)

        def clean(doc_ids: list, texts: list) -> list:
            lines = [(text or "").split("\n") for text in texts]
            keys = [[line_key(line, min_chars) for line in part] for part in lines]
            flat = np.frombuffer(b"".join(k for part in keys for k in part if k), "<u8").reshape(-1, 2)
            found = iter(zip(*(x.tolist() for x in index.last_documents(flat, min_docs))))
            kept = []
            for doc_id, part, own in zip(doc_ids, lines, keys):
                here = NO_ID if doc_id is None else doc_id
                rows = [(line, next(found) if key else (False, 0)) for line, key in zip(part, own)]
                kept.append([line for line, (repeated, last) in rows if not repeated or last == here])
            return [["\n".join(x) for x in kept], [len(x) for x in lines], [len(x) - len(k) for x, k in zip(lines, kept)]]
        return clean

    fields = [T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()),
              T.StructField("n_dropped", T.LongType())]
    return map_texts(docs, keep or docs.columns, fields, start, ("doc_id", "text"), PROBE_BYTES)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and the digest of the cleaned text for every document of a data folder."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (drop_repeated_lines(docs, keep=["doc_id"])
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))
