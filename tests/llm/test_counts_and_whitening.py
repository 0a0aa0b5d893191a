"""Token counts, whitening and manifests against plain recomputation on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.manifest import FIELDS, Manifest, leaf_digest
from marketlens.llm.token_counts import VOCABULARY, PieceCounter, count_tokens, sums
from marketlens.llm.whitening import whiten

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
# Made-up texts: blanks of all kinds, contractions, numbers, marks, other scripts, special tokens.
ODD = ["I'll  say:\tit's\n\n  42 kg ...", "<|endoftext|> a<|endoftext|>\n<|endo", "\x01\x0b\x1c x \x85\xa0 y 　z", "日本語の文、です。", "é́ 'S 'll''re",
       "𐐀𐐁 \U000105c0 Ɤ 😀😀", " ", "\n", "a \n b", "x" * 500, "    '  'd _-_ ² ½ ١٢٣"]


def tokens_of(text: str | None) -> int:
    return len(Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def counter():
    with open(PATH, encoding="utf-8") as f:
        return PieceCounter(f.read())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(ODD), st.text(max_size=30)), max_size=5))
def test_pieces_have_the_tokens_of_the_text(counter, parts):
    text = "".join(parts)
    tokens, chars, starts = counter.count(pa.array([text, "a b"], pa.string()))
    assert sums(tokens, starts).tolist() == [len(counter.tokenizer.encode(text, add_special_tokens=False).ids), 2]
    assert sums(chars, starts).tolist() == [len(text), 3]


def test_spliced_counts_are_those_of_whole_texts(spark):
    rng = random.Random(4)
    mixed = "".join(rng.choice([*ODD, " word", " word", "'ll", "\n"]) for _ in range(3000))
    unbroken = "before " + "".join(rng.choices("abcdef", k=9000)) + " after. " * 400  # no boundary in several chunks
    rows = [(1, mixed, "x"), (2, unbroken, "x"), (2, unbroken, "x"), (3, "<|endoftext|>" * 900, "x"), (4, " " * 5000 + "a", "x"), (None, mixed[:2500], "x"),
            *[(10 + i, t, "x") for i, t in enumerate([*ODD, None, ""])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_tokens"]) for r in count_tokens(docs, chunk_chars=1000).collect())
    assert found == sorted((i or 0, len((t or "").encode()), tokens_of(t)) for i, t, _ in rows)
    assert count_tokens(docs.limit(0)).count() == 0


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(1500, 6)) * [5, 4, 3, 2, 1, 0] + 1).astype(np.float32).astype(float)
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    rows += [(7, rows[7][1]), (None, rows[8][1]), (9000, None), (9001, []), (9002, [1.0] * 5), (9003, [None] * 6), (9004, [float("nan")] * 6), (9005, [float("inf")] * 6)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, n int")
    found = whiten(df, 8).toPandas()

    x = np.floor(1024 * np.array([v for _, v in rows[:1502]])) + 100_000
    assert len(found) == 1502 * 5 and set(found.n) == {1502} and found.identity_error.max() < 1e-9  # the last has no variance
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    for component in range(1, 6):
        part = found[(found.component == component) & (found.vec_id.notna())].drop_duplicates("vec_id").sort_values("vec_id")
        wanted = ((x - x.mean(axis=0)) @ directions[:, -component] / np.sqrt(values[-component]))[:1500]
        assert np.allclose(part.whitened, wanted * np.sign(wanted[0] * part.whitened.iloc[0]), atol=1e-7)
        assert np.allclose(part.explained, values[-component] / values.sum())
        whole = [sum((1502 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x[:1500]]
        assert part.deviation.tolist() == whole
    assert whiten(df.limit(0)).count() == 0 and whiten(df.filter("vec_id = 7")).count() == 0


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a list of digests, and for each the digests beside it on the way there."""
    beside, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 16 * 16:place // 16 * 16 + 16]
            beside[i] += [x for j, x in enumerate(run) if j != place % 16]
            at[i] = place // 16
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], beside


def test_manifest_equals_a_plain_tree(spark):
    rng = random.Random(5)
    sizes = {None: 3, "": 1, "a": 700, "b": 17, "é": 16, "z": 257, **{f"s{i}": 1 for i in range(20)}}
    ids = rng.sample(range(-5000, 10 ** 12), sum(sizes.values()))
    rows = [(ids.pop(), f"text {source} {i}" if i % 9 else None, "en", source, i) for source, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(5)
    leaves = docs.select("source", "doc_id", leaf_digest(*[F.col(c) for c in FIELDS]).alias("digest"))
    manifest = Manifest(leaves)
    found = {r["doc_id"]: r for r in manifest.verify(leaves.withColumn(
        "digest", F.when(F.col("doc_id") % 5 == 0, F.sha2("digest", 256)).otherwise(F.col("digest")))).collect()}

    subroots, ways = {}, {}
    for source in sizes:
        own = sorted((doc_id, text, n) for doc_id, text, _, s, n in rows if s == source)
        parts = [[str(i), source, "en", str(n), text] for i, text, n in own]
        digests = [digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in p)) for p in parts]
        subroots[source], beside = plain_tree(digests)
        ways |= {i: (source, way) for (i, _, _), way in zip(own, beside)}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    root, above = plain_tree([subroots[s] for s in order])
    above = dict(zip(order, above))
    assert manifest.root == root and len(found) == len(rows)
    for i, (source, way) in ways.items():
        row = found[i]
        assert (row["subroot"], row["proof_sha256"]) == (subroots[source], digest("".join(way + above[source])))
        assert row["verified"] == (row["folded_root"] == root) == (i % 5 != 0)


def test_manifest_of_odd_rows(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", "x"), (None, None, "x"), (2, "a", None)]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, digest string").withColumn("digest", F.sha2("digest", 256))
    found = Manifest(leaves).verify(leaves.withColumn("place", F.lit("clash"))).collect()
    assert len(found) == 6 and sum(r["verified"] for r in found) == 4  # one of the two contents of id 1, and not the null digest
    lone = leaves.limit(1)
    assert Manifest(lone).verify(lone).first()["verified"] and Manifest(lone).root == lone.first()["digest"]
    assert not Manifest(lone).verify(leaves.filter("doc_id = 2")).first()["verified"]
    assert Manifest(leaves.limit(0)).root is None and Manifest(leaves.limit(0)).verify(leaves.limit(0)).count() == 0
