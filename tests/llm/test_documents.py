"""Line, near-duplicate, language, mixing, sketch and shard operators on small made-up documents."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import curve_shards, language, mixing, near_duplicates, repeated_lines, sketches
from marketlens.llm.store import shared_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_lines string"


def documents(spark, rows):
    """Made-up documents; the last column clashes with a name that an operator adds."""
    return spark.createDataFrame([(i, t, lang, source, "x") for i, t, lang, source in rows], SCHEMA)


def words(seed: int, n: int, letters: str = "abcdefgh") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(1).integers(0, 2 ** 63, (5000, 2), dtype=np.uint64)
    keys[:50, 0] = keys[0, 0]  # the first word alone does not tell keys apart
    hashing = repeated_lines.PerfectHash.build(keys)
    assert sorted(hashing.numbers(keys)) == list(range(5000))


def test_lines_in_many_shards_against_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(repeated_lines, "SHARD_LINES", 4)
    rng = random.Random(5)
    lines = [f"line number {i} of a made-up page" for i in range(60)] + ["short", "", "  LINE number 7 of a made-up page\t"]
    texts = {i: "\n".join(rng.choices(lines, k=rng.randrange(12))) for i in range(150)}
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[line.strip().lower()].add(i)
    expected = {i: "\n".join(line for line in text.split("\n") for ids in [holders[line.strip().lower()]]
                             if len(line.strip()) < 20 or len(ids) < 3 or max(ids) == i) for i, text in texts.items()}
    rows = [(i, text, None, None) for i, text in texts.items()]
    assert {r["doc_id"]: r["text"] for r in repeated_lines.drop_repeated_lines(documents(spark, rows)).collect()} == expected

    reads = []
    read = repeated_lines.open_file
    monkeypatch.setattr(repeated_lines, "open_file", lambda path: reads.append(path) or read(path))
    counted = spark.createDataFrame([(i, 3 * i, 5, i) for i in range(40)], "high long, low long, docs long, last long")
    index = repeated_lines.LineIndex(repeated_lines.build_index(counted, shared_folder(spark, "line-index")))
    keys = np.array([(i, 3 * i) for i in range(40)], "u8")
    for _ in range(5):
        found, last = index.last_documents(keys, 3)
        assert found.all() and last.tolist() == list(range(40))
    spare = len(index.paths) - repeated_lines.HELD_SHARDS
    assert spare > 0 and len(reads) == len(index.paths) + 4 * spare


def test_repeated_lines_stay_in_the_last_document(spark):
    shared = "This Line stands in many documents"
    rows = [(1, f"{shared}\nown", None, None), (2, f"\t{shared.upper()} \nshort\nshort", None, None), (3, f"a\n{shared}\nb\n{shared}", None, None),
            (4, None, None, None), (5, "", None, None), (6, "short\nonly twice, but long enough", None, None), (7, "short\nonly twice, but long enough", None, None)]
    found = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in repeated_lines.drop_repeated_lines(documents(spark, rows)).collect()}
    assert found[1] == ("own", 2, 1) and found[2] == ("short\nshort", 3, 1) and found[3] == (rows[2][1], 4, 0)
    assert found[4] == found[5] == ("", 1, 0) and found[6] == (rows[5][1], 2, 0)
    assert repeated_lines.drop_repeated_lines(documents(spark, [])).count() == 0


def test_near_duplicates_equal_comparing_all_pairs(spark):
    texts = []
    for base in range(12):
        own = words(base, 60)
        for copy in range(8):
            edited = list(own)
            for at in random.Random(100 * base + copy).sample(range(60), copy):
                edited[at] = f"edit{base}x{copy}x{at}"
            texts.append(" ".join(edited))
    texts += [None, "", " \n", "one", "One", "two words", texts[0]]
    ids = list(range(10, 10 + len(texts)))
    docs = documents(spark, [(i, t, None, None) for i, t in zip(ids, texts)])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicate_groups(docs, width=2).collect()}

    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 2]) for i in range(max(len(w) - 1, 1))} if w else set())
    group = list(ids)
    for _ in ids:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert found == {i: (len(s), g, i == g) for i, s, g in zip(ids, sets, group)}
    kept = near_duplicates.drop_near_duplicates(docs, width=2)
    assert {r["doc_id"] for r in kept.collect()} == {i for i, g in zip(ids, group) if i == g} and kept.columns == docs.columns


def test_rows_that_share_an_id_are_told_apart_by_their_text(spark):
    base = words(1, 60)
    near = " ".join([*base[:59], "edited"])
    rows = [(None, " ".join(base)), (None, near), (None, " ".join(words(2, 60))), (4, near), (4, " ".join(words(3, 60))), (None, near)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, _id string, _text string")
    found = near_duplicates.near_duplicate_groups(docs, width=2).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0)] * 4 + [(4, 0), (4, 4)]
    assert near_duplicates.drop_near_duplicates(docs, width=2).count() == 5


def test_language_of_unseen_texts(spark):
    alphabets = {"aa": "abcde", "bb": "defgh", "cc": "ghijk"}
    rows = [(100 * k + i, " ".join(words(1000 * k + i, 40, letters)), lang, None) for k, (lang, letters) in enumerate(alphabets.items()) for i in range(40)]
    model = language.fit_languages(documents(spark, rows + [(900, None, "aa", None), (901, "x", None, None)]))
    fresh = [(1, " ".join(words(7, 30, "abcde")), None, None), (2, " ".join(words(8, 30, "ghijk")), None, None), (3, None, None, None),
             (4, "12 !?", None, None), (5, " ".join(words(9, 60, "qrstuvwxyz")), None, None)]
    found = {r["doc_id"]: r for r in language.identify(documents(spark, fresh), model, ["doc_id", "lang"]).collect()}
    assert (found[1]["lang_pred"], found[2]["lang_pred"]) == ("aa", "cc") and not found[1]["rejected"] and found[1]["score"] > 0.9
    assert found[3]["lang_pred"] == found[4]["lang_pred"] == "und" and found[3]["score"] == 0
    assert found[5]["rejected"]
    assert language.fit_languages(documents(spark, [])) is None


def test_every_language_is_learned_beside_overlong_texts(spark):
    rows = [(i, " ".join(words(i, 40, "abcde")), "aa", None) for i in range(30)] + [(50, " ".join(words(50, 90_000, "abcde")), "aa", None)]
    rows += [(100 + i, " ".join(words(i, 1, "defgh")) + " defgh", f"single{i}", None) for i in range(30)]
    docs = documents(spark, rows)
    sample = language.sample_texts(docs, 10_000)
    assert set(sample) == {r[2] for r in rows} and len(sample["aa"]) == 31
    assert 9_900 <= sum(map(len, sample["aa"])) <= 10_000 and {r[1] for r in rows[:30]} <= set(sample["aa"])
    assert language.fit_languages(docs, 10_000).languages == sorted(sample)
    many = documents(spark, [(i, " ".join(words(i, 20)), "aa", None) for i in range(3000)])
    assert 9_000 <= sum(map(len, language.sample_texts(many, 10_000)["aa"])) <= 10_000


def test_a_few_wrong_labels_let_no_other_language_pass():
    def texts(letters, seeds):
        return [" ".join(words(seed, 40 + seed % 50, letters)) for seed in seeds]

    model = language.train({"aa": texts("abcdefgh", range(150)), "bb": texts("fghijklm", range(150))})
    foreign = texts("qrstuvwxyz", range(3))  # made up: texts of a third language under the label aa
    language.calibrate(model, {"aa": texts("abcdefgh", range(200, 230)) + foreign, "bb": texts("fghijklm", range(200, 230))})

    def rejected(text):
        return language.is_strange(model, text, *language.cross_entropies(model, text))
    assert all(map(rejected, texts("qrstuvwxyz", range(300, 340)) + texts("nopqrabc", range(300, 340))))
    assert not any(map(rejected, texts("abcdefgh", range(300, 500)) + texts("fghijklm", range(300, 500))))
    assert not rejected(" ".join(texts("abcdefgh", range(300, 310)) + texts("fghijklm", range(300, 310))))


def test_probabilities_sum_to_one():
    model = language.train({"aa": [" ".join(words(1, 300, "abc"))], "bb": [" ".join(words(2, 300, "bcd"))]})
    letters = np.frombuffer("abcd ".encode("utf-32-le"), "<u4")
    for start in ("ab", "cc"):
        total = np.zeros(2)
        for letter in letters:
            hashes = language.gram_hashes(np.array([32, *map(ord, start), letter], np.uint32))
            at, known = language.find(model.grams[1], hashes[1][-1:])
            total += np.exp(model.log_p[1][at[0]]) if known[0] else 0
        assert (total <= 1.001).all() and total.max() > 0.9


def test_sources_meet_their_weights(spark):
    rows = [(i, "w " * 20, None, "large" if i < 800 else "small" if i < 1000 else None) for i in range(1100)] + [(2000, None, None, "small")]
    mixed = mixing.mix_sources(documents(spark, rows), max_repeats=2.0, block_tokens=100).toPandas()
    times = mixed.groupby("doc_id").size()
    assert set(times.index) == {r[0] for r in rows} and times[times.index < 800].eq(1).all()
    assert times[(times.index >= 1000) & (times.index < 1100)].mean() == pytest.approx(2.0, abs=0.05)
    assert mixed.mix_order.between(0, 1).all()
    assert mixing.mix_sources(documents(spark, [])).count() == 0


def test_exponent_meets_a_target_entropy(spark):
    shares = spark.createDataFrame([(0.9,), (0.1,)], "share double")
    exponent = mixing.find_exponent(shares, mixing.entropy_at_least(0.6), largest=True)
    weights = np.array([0.9, 0.1]) ** exponent
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.6, abs=1e-4)


def test_sketches_estimate_containment(spark):
    long, other = " ".join(words(1, 4000)), " ".join(words(2, 4000))
    part = " ".join(long.split()[:1000])
    df = spark.createDataFrame([(long, part), (long, other), (None, " "), ("", "a"), ("A  b", "a b")], "a string, b string")
    near = [r[0] for r in df.select(sketches.containment(sketches.text_sketch(F.col("a")), sketches.text_sketch(F.col("b")))).collect()]
    assert near[0] == 1 and near[1] < 0.01 and near[2:] == [1, 0, 1]


def test_merged_sketches_are_that_of_all_shingles(spark):
    texts = [" ".join(words(seed, n)) for seed, n in enumerate([300, 5, 6, 40, 1, 3])] + ["", None]
    df = spark.createDataFrame([(i % 2, t) for i, t in enumerate(texts)], "part int, text string")
    merged = sketches.merge_sketches(df.select("part", sketches.text_sketch(F.col("text")).alias("sketch")), ["part"])
    shingles = [(i % 2, (w + [None] * 5)[at:at + 5]) for i, t in enumerate(texts) if t for w in [t.split()] for at in range(max(len(w) - 4, 1))]
    hashed = spark.createDataFrame(shingles, "part int, w array<string>").select("part", F.xxhash64(*[F.col("w")[k] for k in range(5)]).alias("hash"))
    wanted = hashed.filter(F.col("hash") < int(-2 ** 63 + sketches.FRACTION * 2 ** 64)).distinct()
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, wanted.collect())) and wanted.count() > 50
    prints = sketches.compare_with(df.filter("text <> ''"), {"same": F.upper("text"), "none": F.lit(None)}, keep=("part",)).collect()
    assert len({r["fingerprint"] for r in prints}) == 6 and all(r["near_same"] == 1 and r["near_none"] == 0 for r in prints)


def test_letters_count_where_no_blanks_part_words(spark):
    df = spark.createDataFrame([("two words",), ("日本語の文",), ("abc 日本",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(mixing.tokens(F.col("t"))).collect()] == [3, 6, 4, 1, 1]


def test_hilbert_curve_visits_neighbours(spark):
    cells = spark.range(512).select(*[(F.floor(F.col("id") / 8 ** i) % 8).alias(c) for i, c in enumerate("abc")])
    walk = cells.select("a", "b", "c", curve_shards.hilbert_index([F.col(c) for c in "abc"], 3).alias("at")).toPandas().sort_values("at")
    assert walk["at"].tolist() == list(range(512))
    assert (walk[["a", "b", "c"]].diff().abs().sum(axis=1)[1:] == 1).all()


def test_names_with_a_common_start_have_levels_of_their_own(spark):
    rows = [(i, "x", None, f"common_crawl_{2020 + i % 4}" if i else None) for i in range(81)]
    levels = curve_shards.with_levels(documents(spark, rows), {"_source": F.col("source"), "_size": F.length("text")}, 2).toPandas()
    assert levels.groupby("source")["_source"].unique().map(list).tolist() == [[0], [1], [2], [3]]
    assert levels[levels.source.isna()]["_source"].tolist() == [0]


def test_shards_are_near_equal_and_gapless(spark):
    rows = [(i, "x" * (i % 90), "en" if i % 3 else None, f"s{i % 7}") for i in range(999)] + [(5, None, None, None)]
    shards = curve_shards.shard_along_curve(documents(spark, rows), 4).toPandas()
    sizes = shards.groupby("shard")["size"].sum()
    assert len(shards) == 1000 and sizes.max() - sizes.min() <= 2 * 90
    assert all(sorted(part) == list(range(len(part))) for _, part in shards.groupby("shard").slot)
    assert curve_shards.shard_along_curve(documents(spark, []), 4).count() == 0
