"""Market segmentation: k-means on standardised market profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.frames import materialize

PROFILE_FEATURES = ("mean_price", "price_volatility", "mean_arrivals")


class TooFewProfilesError(ValueError):
    """Fewer profiles than clusters."""


def segment_markets(profiles: DataFrame, k: int = 3, restarts: int = 20, seed: int = 42) -> DataFrame:
    """k-means with ``restarts`` random starts on standardised features, keeping the lowest
    within-cluster sum of squares. Sample and population scaling differ by one constant factor
    for every feature, so the partition is the same under either."""
    profiles = materialize(profiles)  # every start and the result read them
    n = profiles.count()
    if n < k:
        raise TooFewProfilesError(f"{n} profiles cannot form {k} segments")
    assembled = VectorAssembler(inputCols=list(PROFILE_FEATURES), outputCol="raw").transform(profiles)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True) \
        .fit(assembled).transform(assembled).cache()
    best = None
    for r in range(restarts):
        model = KMeans(k=k, seed=seed + r, initMode="random", maxIter=300, tol=1e-6).fit(scaled)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    out = best[1].transform(scaled).withColumnRenamed("prediction", "cluster")
    result = out.select("state", "market", "mean_price", "price_volatility", "observation_count", "mean_arrivals",
                        F.col("cluster").cast("int"))
    scaled.unpersist()
    return result
