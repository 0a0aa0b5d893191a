"""Produce-photo features and a damage classifier.

Photos arrive as PNG bytes in a table column. Each Arrow batch is decoded with a small PNG reader
(zlib plus scanline unfiltering) and reduced to 33 numbers with NumPy inside ``mapInPandas``;
everything after that is MLlib.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
HUES, SATURATIONS, LIGHTS = 12, 6, 6  # bars of the colour histograms
FEATURES = (["light_median", "light_range", "fine_detail"]
            + [f"{colour}_{what}" for colour in ("light", "red_green", "yellow_blue") for what in ("level", "spread")]
            + [f"hue_share_{i}" for i in range(HUES)] + [f"saturation_share_{i}" for i in range(SATURATIONS)]
            + [f"light_share_{i}" for i in range(LIGHTS)])
SAMPLES_PER_PIXEL = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


class DecodeError(ValueError):
    pass


def _unfilter(raw: bytes, width: int, height: int, samples: int) -> np.ndarray:
    """Undo the filters of all lines. A pixel needs those to its left and above it, so the pixels of
    one diagonal don't need one another and are restored together."""
    stride = width * samples + 1
    if len(raw) < height * stride:
        raise DecodeError("truncated image data")
    lines = np.frombuffer(raw, dtype=np.uint8, count=height * stride).reshape(height, stride)
    filters, coded = lines[:, 0], lines[:, 1:].reshape(height, width, samples)
    if filters.max(initial=0) > 4:
        raise DecodeError(f"unknown filter {filters.max()}")
    out = np.zeros((height + 1, width + 1, samples), dtype=np.int16)  # with a margin of zeros above and left
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left, above, corner = out[y + 1, x], out[y, x + 1], out[y, x]
        to_left, to_above, to_corner = (abs(above - corner), abs(left - corner), abs(left + above - 2 * corner))
        nearest = np.where((to_left <= to_above) & (to_left <= to_corner), left,
                           np.where(to_above <= to_corner, above, corner))
        guess = np.choose(filters[y, None], [np.zeros_like(left), left, above, (left + above) >> 1, nearest])
        out[y + 1, x + 1] = (coded[y, x] + guess) & 0xFF
    return out[1:, 1:].astype(np.uint8)


def decode_png(data: bytes) -> np.ndarray:
    """8-bit, non-interlaced PNG -> float RGB array in [0, 1] of shape (h, w, 3)."""
    if data is None or not bytes(data[:8]) == PNG_SIGNATURE:
        raise DecodeError("not a PNG")
    data = bytes(data)
    pos, idat, header, palette = 8, [], None, None
    while pos + 8 <= len(data):
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        body = data[pos + 8:pos + 8 + length]
        if len(body) < length:
            raise DecodeError("truncated chunk")
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            break
        pos += 12 + length
    if header is None or not idat:
        raise DecodeError("missing header or image data")
    width, height, depth, color, _, _, interlace = header
    if depth != 8 or interlace != 0 or color not in SAMPLES_PER_PIXEL:
        raise DecodeError("unsupported PNG layout")
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as exc:
        raise DecodeError(str(exc)) from exc
    spp = SAMPLES_PER_PIXEL[color]
    px = _unfilter(raw, width, height, spp)
    if color == 3:
        if palette is None:
            raise DecodeError("palette image without palette")
        rgb = palette[px[:, :, 0]]
    elif color in (0, 4):
        rgb = np.repeat(px[:, :, :1], 3, axis=2)
    else:
        rgb = px[:, :, :3]
    return rgb.astype(float) / 255.0


def describe_photo(rgb: np.ndarray) -> np.ndarray:
    """The 33 numbers of a photo, in the order of ``FEATURES``.

    Damage shows as brown or dark patches and rough skin, so colours are described on the axes
    that separate ripe from spoiled produce (red against green, yellow against blue) and by the
    share of the surface with each hue, saturation and light. Hues count by their saturation, as
    grey pixels have none. Fine detail is the mean step between a pixel and its surroundings.
    """
    red, green, blue = np.moveaxis(rgb, 2, 0)
    light = rgb @ [0.2126, 0.7152, 0.0722]  # as bright as the eye sees each primary
    low, median, high = np.quantile(light, [0.1, 0.5, 0.9])
    around = np.pad(light, 1, mode="edge")
    around = (around[:-2, 1:-1] + around[2:, 1:-1] + around[1:-1, :-2] + around[1:-1, 2:]) / 4
    axes = np.stack([light, red - green, (red + green) / 2 - blue]).reshape(3, -1)
    strength = rgb.max(axis=2) - rgb.min(axis=2)
    saturation = strength / np.maximum(rgb.max(axis=2), 1e-9)
    hue = np.arctan2(np.sqrt(3) * (green - blue), 2 * red - green - blue) / (2 * np.pi) % 1

    def shares(values: np.ndarray, bars: int, weights: np.ndarray) -> np.ndarray:
        bar = np.minimum((values * bars).astype(int), bars - 1).ravel()
        return np.bincount(bar, weights.ravel(), minlength=bars) / max(weights.sum(), 1e-9)

    every = np.ones_like(light)
    return np.concatenate([[median, high - low, np.abs(light - around).mean()],
                           np.stack([axes.mean(axis=1), axes.std(axis=1)], axis=1).ravel(),
                           shares(hue, HUES, strength), shares(saturation, SATURATIONS, every), shares(light, LIGHTS, every)])


def _extract(batches):
    for pdf in batches:
        rows = []
        for content in pdf["content"]:
            try:
                rows.append([True, *describe_photo(decode_png(content)).tolist()])
            except (DecodeError, ValueError, IndexError, struct.error):
                rows.append([False] + [None] * len(FEATURES))
        feats = pd.DataFrame(rows, columns=["decoded"] + FEATURES, index=pdf.index)
        yield pd.concat([pdf.drop(columns=["content"]), feats], axis=1)


def read_photos(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``content`` of every PNG file in a folder and those inside it."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.{png,PNG}").option("recursiveFileLookup", True)
            .load(folder).select("path", "content"))


def image_features(images: DataFrame, keep=("image_id", "grade_label")) -> DataFrame:
    """One row per photo: kept columns, ``decoded`` flag and the 33 features (null if undecodable)."""
    cols = list(keep) + ["content"]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in images.select(*keep).schema.fields]
                       + ["decoded boolean"] + [f"{c} double" for c in FEATURES])
    return images.select(*cols).mapInPandas(_extract, schema)


def fit_damage_classifier(feats: DataFrame, label: str = "grade_label", trees: int = 300, seed: int = 42):
    from marketlens.models.suite import balanced_weights

    train = feats.where(F.col("decoded") & F.col(label).isNotNull())
    weighted, _ = balanced_weights(train, label)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        RandomForestClassifier(featuresCol="features", labelCol=label, weightCol="class_weight", numTrees=trees,
                               seed=seed)])
    return pipe.fit(weighted)


def score_damage(model, feats: DataFrame) -> DataFrame:
    scored = model.transform(feats.where("decoded"))
    p = vector_to_array("probability")[1]
    return scored.select("image_id", "grade_label", p.alias("damage_probability"),
                         (p >= 0.5).cast("int").alias("predicted_damaged"))
