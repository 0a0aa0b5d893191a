"""Vegetation indices from per-pixel reflectance arrays.

Scenes are rows holding pixel arrays, so indices and per-scene summaries are computed with
array higher-order functions inside each row: no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GUARD = 1e-12


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def normalised_difference(a: Column, b: Column) -> Column:
    """(a - b) / (a + b); null when an input is missing or non-finite or |a + b| <= 1e-12."""
    den = a + b
    return F.when(_finite(a) & _finite(b) & (F.abs(den) > GUARD), (a - b) / den)


def evi(nir: Column, red: Column, blue: Column) -> Column:
    """2.5 (nir - red) / (nir + 6 red - 7.5 blue + 1), same guards."""
    den = nir + 6 * red - 7.5 * blue + 1
    return F.when(_finite(nir) & _finite(red) & _finite(blue) & (F.abs(den) > GUARD), 2.5 * (nir - red) / den)


def pixel_indices(scenes: DataFrame) -> DataFrame:
    """One row per scene and pixel with NDVI and EVI."""
    bands = F.transform("nir", lambda nir, i: F.struct(
        i.cast("int").alias("pixel"), nir.cast("double").alias("nir"), F.get("red", i).cast("double").alias("red"),
        F.get("blue", i).cast("double").alias("blue")))
    px = scenes.select("scene_id", F.inline(bands))
    return px.select("*", normalised_difference(F.col("nir"), F.col("red")).alias("ndvi"),
                     evi(F.col("nir"), F.col("red"), F.col("blue")).alias("evi"))


def _quantile(sorted_arr: Column, n: Column, q: float) -> Column:
    pos = F.lit(q) * (n - 1)
    lo = F.element_at(sorted_arr, (F.floor(pos) + 1).cast("int"))
    hi = F.element_at(sorted_arr, (F.ceil(pos) + 1).cast("int"))
    return lo + (hi - lo) * (pos - F.floor(pos))


def field_summary(scenes: DataFrame, healthy: float = 0.5, keep=("scene_id", "field_id", "acquired_on")) -> DataFrame:
    """Per scene with a valid pixel: the columns ``keep``, NDVI mean, median, population std, p10, p90
    and healthy share."""
    ndvi = F.filter(F.zip_with("nir", "red", lambda n, r: normalised_difference(n.cast("double"), r.cast("double"))),
                    lambda x: x.isNotNull())
    s = scenes.select(*keep, F.array_sort(ndvi).alias("v"))
    s = s.withColumn("valid_pixels", F.size("v")).where(F.col("valid_pixels") > 0)
    n = F.col("valid_pixels")
    s = s.withColumn("mean", F.aggregate("v", F.lit(0.0), lambda acc, x: acc + x) / n)
    var = F.aggregate("v", F.lit(0.0), lambda acc, x: acc + (x - F.col("mean")) * (x - F.col("mean"))) / n
    return s.select(*keep, F.col("valid_pixels").cast("int"), "mean",
                    _quantile(F.col("v"), n, 0.5).alias("median"), F.sqrt(var).alias("std"),
                    _quantile(F.col("v"), n, 0.1).alias("p10"), _quantile(F.col("v"), n, 0.9).alias("p90"),
                    (F.size(F.filter("v", lambda x: x >= healthy)) / n).alias("healthy_fraction"))
