"""Packing of tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut into full pieces and a rest. Pieces above a third of
the capacity can share a sequence with at most one other such piece, so they are matched
greedily, largest with the largest partner that fits; smaller pieces then go, longest first,
into the tightest gap that holds them. Only lengths matter for the layout, so it is worked out
once on the count of pieces per length (at most ``capacity`` numbers whatever the corpus size)
and every piece finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.texts import KnownWords, byte_slices, in_small_batches
from marketlens.operators.frames import materialize
from marketlens.sources.tables import read_table

CAPACITY = 4096
END_OF_TEXT = 1
VOCABULARY = "word_bpe_49k.json"
RANKED_TOGETHER = 50_000   # pieces of one length that one window task ranks


def word_encoder(vocabulary: str) -> KnownWords:
    """The ids of single words, each as the bytes of 32-bit numbers."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_str(vocabulary)
    return KnownWords(lambda words: [array("i", x.ids).tobytes() for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)])


def encode_texts(words_known: KnownWords, texts) -> tuple[np.ndarray, np.ndarray]:
    """Ids of an Arrow array of texts, one after the other, and where each text's begin and end.

    The vocabulary drops white space and case, so a text's ids are those of its words in turn and
    every distinct word is encoded once. A mark at a word's end is a word of its own.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    # Only the vocabulary's special tokens, written <|...|>, heed case.
    plain = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.replace_substring_regex(plain, r"([a-z])([.,])(\s|$)", r"\1 \2\3"))
    coded = words.flatten().dictionary_encode()
    found = words_known.look_up(coded.dictionary.to_pylist())
    ends = np.cumsum([0, *map(len, found)], dtype=np.int32) // 4
    of_word = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
    run = of_word.take(coded.indices)
    starts = words.offsets.to_numpy()
    return run.values.to_numpy(), run.offsets.to_numpy()[starts - starts[0]]


def encode_pieces(docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY,
                  keep_ids: bool = False) -> DataFrame:
    """Token pieces of every document: ``doc_id, piece, start, length, ids_crc32`` (+ ``token_ids``).

    A null text counts as empty and gives the end-of-text id alone.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast({"text": f.read()})
    fields = [T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("piece", T.IntegerType()),
              T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
              T.StructField("ids_crc32", T.LongType())]
    if keep_ids:
        fields.append(T.StructField("token_ids", T.ArrayType(T.IntegerType())))

    def encode(batches) -> Iterator:
        from zlib import crc32

        import pyarrow as pa
        import pyarrow.compute as pc
        from pyspark.sql.pandas.types import to_arrow_schema

        shared = vocabulary.value  # a worker holds it from task to task, with what is added
        if "words" not in shared:
            shared["words"] = word_encoder(shared["text"])
        schema, end = to_arrow_schema(T.StructType(fields)), np.array([END_OF_TEXT], np.int32)
        for whole in batches:
            for batch in byte_slices(whole, "text"):
                every, starts = encode_texts(shared["words"], pc.fill_null(batch.column("text"), ""))
                rows = []
                for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                    ids = np.concatenate([every[starts[i]:starts[i + 1]], end])
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start:start + capacity]
                        row = (doc_id, piece, start, len(part), crc32(part.astype("<i4", copy=False)))
                        rows.append((*row, part) if keep_ids else row)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return in_small_batches(docs.select("doc_id", "text")).mapInArrow(encode, T.StructType(fields))


def lay_out(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces: runs ``(length, rank_from, rank_to, sequence, per_sequence, offset)``.

    The pieces of a length with ranks in ``[rank_from, rank_to)`` go to consecutive sequences
    from ``sequence`` on, ``per_sequence`` in each, the first at ``offset``.
    """
    left = {n: c for n, c in counts.items() if c}
    placed: dict[int, int] = defaultdict(int)
    runs: list[tuple[int, int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free space: (first sequence, how many)
    free: list[int] = []                                        # the spaces with sequences, ascending
    made = 0

    def put(length: int, pieces: int, sequence: int, each: int, offset: int) -> None:
        runs.append((length, placed[length], placed[length] + pieces, sequence, each, offset))
        placed[length] += pieces

    def leave(space: int, sequence: int, n: int) -> None:
        if space and n:
            if not gaps[space]:
                insort(free, space)
            gaps[space].append((sequence, n))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        length = large[-1]
        n = left[length]
        at = bisect_left(large, capacity - length + 1) - 1
        if at >= 0 and large[at] == length and n == 1:
            at -= 1
        partner = large[at] if at >= 0 else None
        pairs = n if partner is None else n // 2 if partner == length else min(n, left[partner])
        put(length, pairs, made, 1, 0)
        if partner is not None:
            put(partner, pairs, made, 1, length)
            left[partner] -= pairs
        left[length] -= pairs
        leave(capacity - length - (partner or 0), made, pairs)
        made += pairs
        large = [x for x in large if left[x]]

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        rest = left[length]
        while rest:
            at = bisect_left(free, length)
            if at == len(free):
                new = -(-rest // (capacity // length))
                leave(capacity, made, new)
                made += new
                continue
            space = free[at]
            sequence, n = gaps[space].pop()
            if not gaps[space]:
                free.pop(at)
            each = space // length
            full = min(n, rest // each)
            if full:
                put(length, full * each, sequence, each, capacity - space)
                leave(space - each * length, sequence, full)
                rest -= full * each
            if full < n and rest:
                put(length, rest, sequence + full, rest, capacity - space)
                leave(space - rest * length, sequence + full, 1)
                full, rest = full + 1, 0
            leave(space, sequence + full, n - full)
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, piece, length, ids_crc32``.

    Repeated rows are packed as often as they occur. An empty table gives an empty one.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = spark.createDataFrame(lay_out(counts, capacity),
                                 "length long, rank_from long, rank_to long, first long, each long, base long")
    groups = sum(counts.values()) // RANKED_TOGETHER + 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy("length", "_group").count()
              .select("length", "_group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")))
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (dealt.withColumn("_rank", F.row_number().over(order) - 1).join(before, ["length", "_group"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    nth = F.col("_rank") - F.col("rank_from")
    # The runs describe at most `capacity` lengths, whatever the number of pieces.
    return (ranked.join(F.broadcast(runs), "length")
            .filter((F.col("_rank") >= F.col("rank_from")) & (F.col("_rank") < F.col("rank_to")))
            .select(*pieces.columns, (F.col("first") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                    (F.col("base") + nth % F.col("each") * F.col("length")).alias("offset")))


def pack_documents(docs: DataFrame, vocabulary_path: str | None = None, capacity: int = CAPACITY,
                   keep_ids: bool = False) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id, text``; other columns are not used)."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_pieces(encode_pieces(docs, path, capacity, keep_ids), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document of a data folder in training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))
