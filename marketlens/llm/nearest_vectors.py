"""Nearest vectors by inner product with a navigable small-world graph per shard.

Equal vectors are one node. The nodes of a shard are numbered so that those of the upper layers
come first: a layer is a prefix of the numbers, and its graph is one flat array of neighbours. A
search starts from the top layer, walks down through the layers, and shard results are merged.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.frames import materialize
from marketlens.sources.tables import read_table

LINKS = 16             # neighbours of a node, twice as many in the lowest layer
BUILD_BEAM = 64        # candidates kept while a node is linked
SEARCH_BEAM = 160      # candidates kept while a query is searched
STEPS_AT_ONCE = 4      # candidates whose neighbours are looked at together
INSERT_TOGETHER = 512
SHARD_VECTORS = 10_000
QUERY_BLOCK = 20_000   # queries that one task searches in one shard


def products(many: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Inner products of each row's vectors with the row's own."""
    return (many @ one[:, :, None])[:, :, 0]


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``beam`` nodes found per query from its start nodes: numbers (-1: none) and products."""
    n = len(queries)
    rows = np.arange(n)[:, None]
    seen = np.zeros((n, len(links) + 1), bool)
    seen[:, -1] = True  # stands for a missing neighbour
    seen[rows, start] = True
    nodes = np.full((n, beam), -1)
    scores = np.full((n, beam), -np.inf, np.float32)
    first = products(vectors[start], queries)
    nodes[:, :start.shape[1]], scores[:, :start.shape[1]] = start, np.where(start >= 0, first, -np.inf)
    done = nodes < 0
    active = np.arange(n)
    while len(active):
        open_scores = np.where(done[active], -np.inf, scores[active])
        best = np.argpartition(-open_scores, STEPS_AT_ONCE, axis=1)[:, :STEPS_AT_ONCE]
        use = np.isfinite(np.take_along_axis(open_scores, best, 1))
        going = use.any(axis=1)
        active, best, use = active[going], best[going], use[going]
        if not len(active):
            break
        at = active[:, None]
        near = np.where(use[:, :, None], links[nodes[at, best]], -1).reshape(len(active), -1)
        done[at, best] = True
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[at, near]] = -1
        seen[at, near] = True
        found = np.where(near >= 0, products(vectors[near], queries[active]), -np.inf)
        all_scores = np.concatenate([scores[active], found], axis=1)
        keep = np.argpartition(-all_scores, beam - 1, axis=1)[:, :beam]
        scores[active] = np.take_along_axis(all_scores, keep, 1)
        nodes[active] = np.take_along_axis(np.concatenate([nodes[active], near], axis=1), keep, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], near < 0], axis=1), keep, 1)
    order = np.argsort(-scores, axis=1)
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)


def spread_out(vectors: np.ndarray, own: np.ndarray, nodes: np.ndarray, count: int) -> np.ndarray:
    """Of each row's candidates, up to ``count`` that are nearer to ``own`` than to one another."""
    scores = np.where(nodes >= 0, products(vectors[nodes], vectors[own]), -np.inf)
    order = np.argsort(-scores, axis=1, kind="stable")
    nodes, scores = np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)
    between = vectors[nodes] @ vectors[nodes].transpose(0, 2, 1)
    taken = np.zeros(nodes.shape, bool)
    for i in range(nodes.shape[1]):
        hidden = (taken[:, :i] & (between[:, i, :i] > scores[:, i:i + 1])).any(axis=1)
        taken[:, i] = (nodes[:, i] >= 0) & ~hidden & (taken.sum(axis=1) < count)
    # Places left over go to the nearest of the others.
    rank = np.argsort(~taken * 2 + (nodes < 0), axis=1, kind="stable")[:, :count]
    out = np.take_along_axis(nodes, rank, 1)
    return np.pad(out, ((0, 0), (0, count - out.shape[1])), constant_values=-1)


def build_layer(vectors: np.ndarray, width: int, upper: list[np.ndarray]) -> np.ndarray:
    """Flat neighbour array of one layer over all of ``vectors``; ``upper``: the layers above it.

    While nodes are added, a list may grow to twice its width before it is cut back.
    """
    n = len(vectors)
    links, count = np.full((n, 2 * width), -1), np.zeros(n, int)

    def cut(nodes: np.ndarray, more: np.ndarray) -> None:
        for at in range(0, len(nodes), INSERT_TOGETHER):
            own = nodes[at:at + INSERT_TOGETHER]
            kept = spread_out(vectors, own, np.concatenate([links[own], more[at:at + INSERT_TOGETHER]], axis=1), width)
            links[own], count[own] = np.pad(kept, ((0, 0), (0, width)), constant_values=-1), (kept >= 0).sum(axis=1)

    for begin in range(0, n, INSERT_TOGETHER):
        new = np.arange(begin, min(begin + INSERT_TOGETHER, n))
        among = vectors[new] @ vectors[new].T
        np.fill_diagonal(among, -np.inf)
        near = np.argsort(-among, axis=1)[:, :min(width, len(new) - 1)] + begin
        if begin:
            start = descend(vectors, upper, vectors[new], begin)
            near = np.concatenate([beam_search(vectors, links[:begin], vectors[new], start, BUILD_BEAM)[0][:, :width + 8], near], axis=1)
        if not near.shape[1]:
            continue
        cut(new, near)
        # The chosen neighbours link back.
        source, target = np.repeat(new, width), links[new, :width].ravel()
        fresh = (target >= 0) & ~(links[target] == source[:, None]).any(axis=1)
        order = np.argsort(target[fresh], kind="stable")
        source, target = source[fresh][order], target[fresh][order]
        hit, first, added = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, added)
        full = count[hit] + added > 2 * width
        fits = ~np.repeat(full, added)
        links[target[fits], (count[target] + place)[fits]] = source[fits]
        count[hit[~full]] += added[~full]
        if full.any():
            more = np.full((full.sum(), added[full].max()), -1)
            more[np.repeat(np.arange(len(more)), added[full]), place[~fits]] = source[~fits]
            cut(hit[full], more)
    over = np.flatnonzero(count > width)
    cut(over, np.zeros((len(over), 0), int))
    return links[:, :width].copy()


def descend(vectors: np.ndarray, upper: list[np.ndarray], queries: np.ndarray, below: int) -> np.ndarray:
    """Start nodes for a layer, numbers under ``below``: the best of the top layer, followed down."""
    top = min(len(upper[0]) if upper else 64, below)
    start = np.argmax(queries @ vectors[:top].T, axis=1)[:, None]
    for links in upper[1:]:
        if len(links) <= below:
            start = beam_search(vectors, links, queries, start, STEPS_AT_ONCE + 4)[0][:, :1]
    return start


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbour arrays of all layers, top first; each layer has ``LINKS`` times the nodes of the last."""
    sizes = [len(vectors)]
    while sizes[0] > 4 * LINKS:
        sizes.insert(0, sizes[0] // LINKS)
    layers: list[np.ndarray] = []
    for size in sizes:
        layers.append(build_layer(vectors[:size], 2 * LINKS if size == sizes[-1] else LINKS, layers))
    return layers


def level_norms(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component that brings them to equal length.

    Among these the nearest by direction are those with the largest inner product with a query
    whose extra component is 0. The equal length is 1, so that single precision is enough.
    """
    vectors = unit_scale(vectors)
    norms = (vectors ** 2).sum(axis=1)
    longest = norms.max()
    return (np.concatenate([vectors, np.sqrt(np.maximum(longest - norms, 0))[:, None]], axis=1) / np.sqrt(longest)).astype(np.float32)


def unit_scale(vectors: np.ndarray) -> np.ndarray:
    """Vectors times a factor that makes their largest component 1."""
    return vectors / np.abs(vectors).max()


def length_level(embedding: Column) -> Column:
    """The binary order of a vector's length, found without squares that overflow."""
    largest = F.array_max(F.transform(embedding, F.abs))
    squares = F.aggregate(embedding, F.lit(0.0), lambda total, x: total + (x / largest) * (x / largest))
    return F.round(F.log2(largest) + F.log2(squares) / 2).cast("int")


def index_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """One row per shard with its graph, from ``vec_id, embedding``.

    Of equal vectors only the ``k + 1`` with the smallest ids can be among the ``k`` nearest of
    any query, so a node lists no more.
    """
    order = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = (vectors.distinct().withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= k + 1)
             .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    nodes = materialize(nodes.withColumn("level", length_level(F.col("embedding"))))
    # A shard holds vectors of similar length; beside one much longer, all others look alike.
    levels = nodes.groupBy("level").count().collect()
    shards = F.create_map(*[F.lit(x) for level, count in levels for x in (level, count // SHARD_VECTORS + 1)]) if levels else None

    def build(table):
        import pyarrow as pa

        original = np.array(table.column("embedding").to_pylist(), np.float64)
        mixed = np.random.default_rng(3).permutation(len(original))  # any node may be in the upper layers
        layers = build_graph(level_norms(original[mixed]))
        return pa.table({
            "shard": table.column("shard").slice(0, 1), "size": pa.array([len(original)], pa.int64()),
            "vectors": [original[mixed].tobytes()], "ids": pa.array([[table.column("ids")[int(i)].as_py() for i in mixed]], pa.list_(pa.list_(pa.int64()))),
            "layers": [[x.astype("<i4").tobytes() for x in layers]]})

    shard = F.lit(0).cast("long")
    if levels:
        shard = F.shiftleft(F.col("level").cast("long"), 32) + F.pmod(F.xxhash64("embedding"), shards[F.col("level")])
    return materialize(nodes.withColumn("shard", shard).groupBy("shard").applyInArrow(
        build, "shard long, size long, vectors binary, ids array<array<long>>, layers array<binary>"))


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best candidates of every shard for ``query_id, embedding``, the query's own id left out."""
    shards = [r["shard"] for r in index.select("shard").collect()]
    if not shards:
        return queries.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
    blocks = queries.count() // QUERY_BLOCK + 1
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
             .withColumn("shard", F.explode(F.array(*[F.lit(s).cast("long") for s in shards]))))
    spread = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))

    def search(asked, shard):
        import pyarrow as pa

        found: list[tuple] = []
        if asked.num_rows and shard.num_rows:
            size, ids = shard.column("size")[0].as_py(), shard.column("ids")[0].as_py()
            original = np.frombuffer(shard.column("vectors")[0].as_py()).reshape(size, -1)
            layers = [np.frombuffer(x, "<i4") for x in shard.column("layers")[0].as_py()]
            sizes = [size]
            while len(sizes) < len(layers):
                sizes.insert(0, sizes[0] // LINKS)
            layers = [x.reshape(n, -1) for x, n in zip(layers, sizes)]
            vectors = level_norms(original)
            for at in range(0, asked.num_rows, INSERT_TOGETHER):
                part = asked.slice(at, INSERT_TOGETHER)
                exact = np.array(part.column("embedding").to_pylist(), np.float64)
                scaled = exact / np.abs(exact).max(axis=1, keepdims=True)
                queries = np.pad(scaled, ((0, 0), (0, 1))).astype(np.float32)
                start = descend(vectors, layers[:-1], queries, size)
                nodes = beam_search(vectors, layers[-1], queries, start, SEARCH_BEAM)[0][:, :2 * k]
                scores = products(original[nodes], exact)
                for query, own, near_scores in zip(part.column("query_id").to_pylist(), nodes.tolist(), scores.tolist()):
                    near = sorted((-s, i) for n, s in zip(own, near_scores) if n >= 0 for i in ids[n] if i != query)[:k]
                    found += [(query, i, -s) for s, i in near]
        return pa.table([pa.array([x[i] for x in found], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"])

    return asked.groupBy("shard", "block").cogroup(spread.groupBy("shard", "block")).applyInArrow(
        search, "query_id long, vec_id long, score double")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each row of ``queries``.

    Both have ``vec_id, embedding``. Returns ``query_id, rank, vec_id, score``, nearest first,
    ties to the smaller ``vec_id``; a query is no candidate of its own. Vectors that are null,
    zero, or hold null or non-finite components take no part, nor do those with another number of
    components than most of ``vectors`` (ties: the larger number). Repeated rows count once.
    """
    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
                .filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)))

    width = F.size("embedding")
    most = usable(vectors).groupBy(width.alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    alike = width == (most["width"] if most else 0)
    index = index_vectors(usable(vectors).filter(alike), k)
    found = search_index(index, usable(queries).filter(alike).select(F.col("vec_id").alias("query_id"), "embedding").distinct(), k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding of a data folder."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))
