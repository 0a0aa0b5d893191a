"""Token counts of whole texts, of which the huge ones are encoded in overlapping chunks.

The vocabulary splits a text into pieces (a word with the blank before it, a number, a run of
signs or of white space) and encodes each on its own, so a text has as many tokens as its pieces.
Where a piece ends depends on nothing before it. If two chunks that overlap both begin a piece at
the same character, away from the end of the first, all later pieces are those of the whole text:
there the counts are spliced. If they share no such boundary, the overlap is widened to all of the
second chunk, so the two are encoded as one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.texts import KnownWords, byte_slices, in_small_batches
from marketlens.operators.frames import materialize
from marketlens.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
CHUNK_CHARS = 65_536   # of a text that is encoded whole
OVERLAP = 256          # characters that a chunk shares with the next
CLEARANCE = 3          # characters that a piece's end may depend on, beside special tokens
LIMIT = 512

END = "\x01"           # put after each piece of a text
BLANK = r"\s\x0b\x{85}\pZ"
SPLIT_BLANKS = rf"([{BLANK}]+)([{BLANK}][^{BLANK}])"   # the last blank of a run belongs to the next piece
PIECE = rf"'(?:[stmd]|re|ve|ll)| ?(?:\pL+|\pN+|[^{BLANK}\pL\pN{END}]+)|[{BLANK}]+"
# Letters that editions of Unicode disagree on; texts with them are split by the vocabulary's own rules.
UNSETTLED = rf"{END}|[\x{{1c80}}-\x{{1c8f}}\x{{a7c0}}-\x{{a7ff}}\x{{10000}}-\x{{1efff}}]"

CODED = "_row long, at long, n_tokens long, head map<long,long>, tail map<long,long>"


class PieceCounter:
    """Splits texts into pieces and counts the tokens of each, remembering those met before."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.clearance = CLEARANCE + max(map(len, self.special), default=0)
        self.unsettled = "|".join([UNSETTLED, *(re.escape(s) for s in self.special)])
        self.apart = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.known = KnownWords(lambda new: [len(x) for x in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)])

    def own_pieces(self, text: str) -> list[str]:
        """The pieces of a text by the vocabulary's own rules."""
        pieces = []
        for part in self.apart.split(text) if self.apart else [text]:
            if part in self.special:
                pieces.append(part)
            else:
                pieces += [part[i:j] for _, (i, j) in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)]
        return pieces

    def count(self, texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For an Arrow array of texts: tokens and characters of every piece, and where each text's pieces begin and end."""
        import pyarrow as pa
        import pyarrow.compute as pc

        slow = pc.match_substring_regex(texts, self.unsettled)
        marked = pc.replace_substring_regex(pc.if_else(slow, "", texts), SPLIT_BLANKS, rf"\1{END}\2")
        pieces = pc.split_pattern(pc.replace_substring_regex(marked, PIECE, rf"\0{END}"), END)
        if pc.any(slow).as_py():
            own, fast = [self.own_pieces(t) for t in texts.filter(slow).to_pylist()], pieces.filter(pc.invert(slow))
            order = np.argsort(np.argsort(slow.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
            pieces = pa.concat_arrays([fast, pa.array(own, pieces.type)]).take(pa.array(order))
        coded = pieces.flatten().dictionary_encode()
        at = coded.indices.to_numpy()
        tokens = np.array(self.known.look_up(coded.dictionary.to_pylist()), np.int64)
        chars = pc.utf8_length(coded.dictionary).to_numpy().astype(np.int64)
        starts = pieces.offsets.to_numpy()
        return tokens[at], chars[at], starts - starts[0]


def with_counter(spark: SparkSession, vocabulary_path: str):
    """A function that gives a task its worker's ``PieceCounter``."""
    with open(vocabulary_path, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast({"text": f.read()})

    def counter() -> PieceCounter:
        held = shared.value  # a worker holds it from task to task, with what is added
        if "counter" not in held:
            held["counter"] = PieceCounter(held["text"])
        return held["counter"]
    return counter


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]


def encode_chunks(chunks: DataFrame, counter) -> DataFrame:
    """Tokens of every chunk with what follows it, and those before each boundary that it may share.

    ``head`` holds the boundaries in the first characters, which the chunk before has too, ``tail``
    those in ``after``: position in the text and tokens of the chunk before it.
    """
    def run(batches) -> Iterator:
        import pyarrow as pa

        count, boundaries = counter(), pa.map_(pa.int64(), pa.int64())
        for batch in batches:
            for row in batch.to_pylist():
                own, after = len(row["text"]), row["after"] or ""
                tokens, chars, _ = count.count(pa.array([row["text"] + after], pa.string()))
                begins, before = np.cumsum(chars) - chars, np.cumsum(tokens) - tokens
                head = (begins <= OVERLAP) & (chars > 0)
                tail = (begins >= own) & (begins <= own + len(after) - count.clearance) & (chars > 0)
                maps = [pa.array([list(zip((begins[x] + row["at"]).tolist(), before[x].tolist()))], boundaries) for x in (head, tail)]
                numbers = [pa.array([x], pa.int64()) for x in (row["_row"], row["at"], int(tokens.sum()))]
                yield pa.RecordBatch.from_arrays([*numbers, *maps], names=["_row", "at", "n_tokens", "head", "tail"])

    return chunks.mapInArrow(run, CODED)


def splice(chunks: DataFrame, counter) -> DataFrame:
    """``_row, n_tokens`` of the texts whose chunks are given (``_row, at, text, after``)."""
    order, done = Window.partitionBy("_row").orderBy("at"), []
    while True:
        coded = encode_chunks(chunks.repartition("_row", "at"), counter)
        following = F.lead("head").over(order)
        shared = F.array_min(F.array_intersect(F.map_keys("tail"), F.map_keys("_next")))
        # Up to the boundary the first chunk counts, from there on the second.
        part = F.when(F.col("_next").isNull(), F.col("n_tokens")).otherwise(F.col("tail")[F.col("_shared")] - F.col("_next")[F.col("_shared")])
        met = materialize(coded.withColumn("_next", following).withColumn("_shared", shared)
                          .select("_row", "at", part.alias("n_tokens"), (F.col("_next").isNotNull() & F.col("_shared").isNull()).alias("apart")))
        texts = met.groupBy("_row").agg(F.sum("n_tokens").alias("n_tokens"), F.max("apart").alias("apart"))
        done.append(texts.filter("not apart").select("_row", "n_tokens"))
        again = texts.filter("apart").select("_row")
        if again.isEmpty():
            break
        joined = F.coalesce(F.lag("apart").over(order), F.lit(False))
        groups = (met.join(again, "_row").withColumn("_joined", joined)
                  .withColumn("_group", F.sum((~F.col("_joined")).cast("int")).over(order)).select("_row", "at", "_group"))
        run = F.array_sort(F.collect_list(F.struct("at", "text", "after")))
        chunks = materialize(chunks.join(groups, ["_row", "at"]).groupBy("_row", "_group").agg(run.alias("_run"))
                             .select("_row", F.col("_run")[0]["at"].alias("at"), F.array_join(F.col("_run")["text"], "").alias("text"),
                                     F.element_at("_run", -1)["after"].alias("after")))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """The columns of ``docs`` but ``text``, with ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    Counts are those of the vocabulary's library without begin, end or padding tokens; special
    tokens written out in a text count as one. A null text counts as empty: 0 bytes and tokens.
    Repeated rows stay. New columns replace those of the same name.
    """
    spark = docs.sparkSession
    counter = with_counter(spark, vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    keep = [c for c in docs.columns if c not in ("text", "n_bytes", "n_tokens")]
    rows = docs.select(F.struct(*keep).alias("_kept"), F.monotonically_increasing_id().alias("_row"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("n_bytes", F.octet_length("text").cast("long"))
    kept = rows.schema["_kept"].dataType.simpleString()

    def run(batches) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc

        count = counter()
        chunk = pa.list_(pa.struct([("at", pa.int64()), ("text", pa.string()), ("after", pa.string())]))
        for whole in batches:
            for batch in byte_slices(whole, "text"):
                texts = batch.column("text")
                huge = pc.greater(pc.utf8_length(texts), chunk_chars)
                tokens, _, starts = count.count(pc.if_else(huge, "", texts))
                chunks = [None if not h else [
                    {"at": i, "text": t[i:j], "after": t[j:j + OVERLAP]} for i, j in pairwise([*range(0, len(t), chunk_chars), len(t)])]
                    for h, t in zip(huge.to_pylist(), pc.if_else(huge, texts, None).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_kept"), batch.column("_row"), batch.column("n_bytes"),
                     pc.if_else(huge, None, pa.array(sums(tokens, starts))), pa.array(chunks, chunk)],
                    names=["_kept", "_row", "n_bytes", "n_tokens", "chunks"])

    counted = materialize(in_small_batches(rows).mapInArrow(run, f"_kept {kept}, _row long, n_bytes long, n_tokens long, "
                                               "chunks array<struct<at: long, text: string, after: string>>"))
    huge = counted.filter("chunks is not null")
    if huge.isEmpty():
        return counted.select("_kept.*", "n_bytes", "n_tokens")
    spliced = splice(huge.select("_row", F.inline("chunks")), counter)
    return (counted.filter("chunks is null").select("_kept.*", "n_bytes", "n_tokens")
            .unionByName(huge.drop("n_tokens").join(spliced, "_row").select("_kept.*", "n_bytes", "n_tokens")))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document of a data folder, and whether it has more than a short context holds."""
    counts = count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
