"""Model laws: isolation-forest contamination, PNG decoding, text classifier and bundle contract."""

from __future__ import annotations

import struct
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.models import imagery
from marketlens.models.text import explanatory_terms, fit_text_model, term_counts, tfidf_vectors, vocabulary


def _png(rgb: np.ndarray, filters) -> bytes:
    h, w, _ = rgb.shape
    lines = rgb.reshape(h, -1).astype(int)

    def at(y: int, x: int) -> int:
        return int(lines[y, x]) if y >= 0 and x >= 0 else 0

    def nearest(left: int, above: int, corner: int) -> int:
        return min((left, above, corner), key=lambda v: abs(left + above - corner - v))

    guesses = [lambda *_: 0, lambda left, above, corner: left, lambda left, above, corner: above,
               lambda left, above, corner: (left + above) // 2, nearest]
    raw = b""
    for y in range(h):
        f = filters[y % len(filters)]
        raw += bytes([f, *((at(y, x) - guesses[f](at(y, x - 3), at(y - 1, x), at(y - 1, x - 3))) % 256 for x in range(w * 3))])

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)
    return (imagery.PNG_SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_png_decoding_and_features(spark):
    rng = np.random.default_rng(4)
    for shape in ((32, 20, 3), (5, 40, 3), (1, 1, 3)):
        picture = rng.integers(0, 256, size=shape, dtype=np.uint8)
        assert np.allclose(imagery.decode_png(_png(picture, [4, 3, 0, 1, 2, 4])), picture / 255.0)
    rgb = rng.integers(0, 256, size=(32, 32, 3), dtype=np.uint8)
    png = _png(rgb, [0, 1, 2, 3, 4])
    assert np.allclose(imagery.decode_png(png), rgb / 255.0)
    df = spark.createDataFrame([(1, 0, bytearray(png)), (2, 1, bytearray(png[:60]))],
                               "image_id long, grade_label int, content binary")
    feats = {r["image_id"]: r for r in imagery.image_features(df).collect()}
    assert feats[1]["decoded"] and not feats[2]["decoded"]
    for bars in ("hue", "saturation", "light"):
        assert sum(v for k, v in feats[1].asDict().items() if k.startswith(f"{bars}_share_")) == pytest.approx(1.0)


def test_damage_classifier_on_files(spark, tmp_path):
    rng = np.random.default_rng(6)
    for i in range(24):  # made-up photos: green ones are sound, brown ones damaged
        colour = (90, 60, 30) if i % 2 else (60, 180, 60)
        picture = np.clip(rng.normal(colour, 12, size=(8, 8, 3)), 0, 255).astype(np.uint8)
        folder = tmp_path / str(i % 3)
        folder.mkdir(exist_ok=True)
        (folder / f"{i}.png").write_bytes(_png(picture, [4]))
    (tmp_path / "broken.png").write_bytes(b"no picture")
    number = F.regexp_extract("path", "([0-9]+).png", 1).try_cast("long")
    photos = imagery.read_photos(spark, str(tmp_path)).withColumn("image_id", number)
    feats = imagery.image_features(photos.withColumn("grade_label", F.col("image_id").cast("int") % 2)).cache()
    assert feats.count() == 25 and feats.filter("not decoded").count() == 1
    model = imagery.fit_damage_classifier(feats.filter("image_id < 16"), trees=20)
    scored = imagery.score_damage(model, feats.filter("image_id >= 16")).collect()
    assert len(scored) == 8 and all(r["predicted_damaged"] == r["grade_label"] for r in scored)


def test_photo_description_of_plain_colours():
    green = dict(zip(imagery.FEATURES, imagery.describe_photo(np.tile([0.0, 1.0, 0.0], (8, 8, 1)))))
    assert len(green) == 33 and green["hue_share_4"] == 1 and green["saturation_share_5"] == 1
    assert green["red_green_level"] == -1 and green["fine_detail"] == 0 and green["light_range"] == 0
    stripes = np.zeros((8, 8, 3))
    stripes[::2] = 1.0
    striped = dict(zip(imagery.FEATURES, imagery.describe_photo(stripes)))
    assert striped["fine_detail"] > 0.4 and striped["light_level"] == pytest.approx(0.5)


def test_text_model_laws(spark):
    # Short made-up bulletins for the test.
    risky = ["heavy rain flood damage arrivals down", "flood closes mandi roads damage", "strike halts trucks shortage"]
    calm = ["arrivals steady prices stable", "normal trade good arrivals", "stable demand normal supply"]
    rows = [(i, t, 1) for i, t in enumerate(risky * 3)] + [(100 + i, t, 0) for i, t in enumerate(calm * 3)]
    rows += [(500, "flood damage", None), (501, "flood damage", None)]
    docs = spark.createDataFrame(rows, "bulletin_id long, text string, risk_label int")
    model = fit_text_model(docs)
    scored = {r["bulletin_id"]: r["risk_probability"] for r in model.score(docs).collect()}
    assert all(0.0 <= p <= 1.0 for p in scored.values())
    assert scored[500] == scored[501] and scored[0] > scored[100]
    terms = explanatory_terms(model, 3).collect()
    high = [r["coefficient"] for r in terms if r["direction"] == "higher_risk"]
    low = [r["coefficient"] for r in terms if r["direction"] == "lower_risk"]
    assert min(high) >= max(low) and len(terms) == 6


def test_long_bulletins_take_time_in_proportion(spark):
    words = [f"word{i}" for i in range(20_000)]  # a made-up text
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "calm trade")], "bulletin_id long, text string")
    start = time.monotonic()
    counts = term_counts(docs).cache()
    assert counts.groupBy("bulletin_id").count().orderBy("bulletin_id").collect() == [(1, 39_999), (2, 3)]
    vocab = vocabulary(counts, 2, 50_000).cache()
    lengths = [float(r["features"].norm(2)) for r in tfidf_vectors(docs, vocab, 50_000).collect()]
    assert lengths == pytest.approx([1.0, 1.0]) and time.monotonic() - start < 60


def test_terms_are_counted_without_moving_bulletins(spark, capsys):
    docs = spark.createDataFrame([(1, "Rain and rain and rain"), (2, ""), (3, "a b")], "bulletin_id long, text string")
    counts = term_counts(docs)
    assert {(r["bulletin_id"], r["term"], r["tf"]) for r in counts.collect()} == {
        (1, "rain", 3), (1, "and", 2), (1, "rain and", 2), (1, "and rain", 2)}
    counts.explain()
    assert "Exchange" not in capsys.readouterr().out
