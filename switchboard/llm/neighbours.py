"""Nearest neighbours by cosine: one kd-tree over random projections tells which vectors to verify."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, exp, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchboard.llm.vectors import as_matrix, unit_rows, usable
from switchboard.llm.workspace import Workspace

PROJECTED = 6
#: Chance with which the stopping test wants each true neighbour to have been seen.
CONFIDENCE = 0.98
#: About so many vectors, whatever the table's size, place the tree's cuts and give each query its first bound.
SAMPLE = 20_000
#: Vectors that a cell of the tree should hold, and the most levels of the tree.
CELL = 1_000
LEVELS = 10
#: Vectors, and queries, that one task compares at once; larger cells are split.
BLOCK = 20_000


def chi_square_quantile(chance: float, degrees: int = PROJECTED) -> float:
    """Value that a chi-square variable with an even number of degrees of freedom stays below with this chance."""

    def below(x: float) -> float:
        term, total = 1.0, 1.0
        for i in range(1, degrees // 2):
            term *= x / 2 / i
            total += term
        return 1 - exp(-x / 2) * total

    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < chance else (low, middle)
    return high


LIMIT = chi_square_quantile(CONFIDENCE)


def directions(width: int) -> np.ndarray:
    """Gaussian directions that vectors of this length are projected on.

    For two vectors at distance ``d``, the squared projected distance over
    ``d * d`` follows a chi-square law.
    """
    return np.random.default_rng([5, width]).standard_normal((width, PROJECTED))


class CellTree:
    """A kd-tree of ``2 ** levels`` cells, cut at the medians of some projected points."""

    def __init__(self, points: np.ndarray, levels: int):
        self.levels = levels
        self.axes, self.cuts = np.zeros(2**levels, np.int64), np.zeros(2**levels)
        members = {0: points}
        for node in range(2**levels - 1):
            rows = members.pop(node)
            if len(rows):
                self.axes[node] = np.ptp(rows, axis=0).argmax()
                self.cuts[node] = np.median(rows[:, self.axes[node]])
            right = rows[:, self.axes[node]] > self.cuts[node]
            members[2 * node + 1], members[2 * node + 2] = rows[~right], rows[right]

    def cells(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        for _ in range(self.levels):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axes[node]] > self.cuts[node])
        return node - (2**self.levels - 1)


def best_rows(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Rows of the ``k`` different ids with the largest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores))
    first = np.unique(ids[order], return_index=True)[1]
    return order[np.sort(first)[:k]]


def search_block(
    ids: np.ndarray, units: np.ndarray, points: np.ndarray, query: tuple[int, np.ndarray, np.ndarray], reach: float, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Ids and scores of the nearest rows found, and how many rows were verified.

    ``query`` is its id, unit vector and projected point. Rows are verified by
    growing projected distance. The search stops when a row nearer than the
    ``k``-th found would, with the wanted confidence, have had a smaller projected
    distance than the next one. ``reach`` is a squared distance within which ``k``
    rows of the whole table are known to lie, so farther ones are left out.
    """
    query_id, unit, point = query
    far = ((points - point) ** 2).sum(axis=1)
    order = np.flatnonzero(far <= LIMIT * reach + 1e-9)
    order = order[np.lexsort((ids[order], far[order].round(9)))]
    near, scores, at, step = np.empty(0, np.int64), np.empty(0), 0, 64
    while at < len(order) and far[order[at]] <= LIMIT * reach + 1e-9:
        new = order[at : at + step]
        # A sum over each row gives equal vectors equal scores.
        found = (units[new] * unit).sum(axis=1)
        close = (found >= 1 - reach / 2 - 1e-9) & (ids[new] != query_id)
        if close.any():
            near, scores = np.r_[near, new[close]], np.r_[scores, found[close]]
            best = best_rows(ids[near], scores, k)
            near, scores = near[best], scores[best]
            if len(near) == k:
                reach = min(reach, max(2 - 2 * scores[-1], 0))
        at += step
        step *= 2
    return ids[near], scores, min(at, len(order))


def _by_width(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Rows of equal length with their unit vectors and projected points."""
    for batch in batches:
        for width, rows in batch.groupby("width"):
            units = unit_rows(as_matrix(rows["embedding"]))
            yield rows, units, units @ directions(int(width))


def _first_bounds(sample: pd.DataFrame, k: int):
    """A function that finds each query's ``k`` nearest in the sample: their farthest squared distance, ids and scores."""
    known = {len(units[0]): (rows["vec_id"].to_numpy(), units) for rows, units, _ in _by_width([sample])}

    def bounds(ids: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, list, list]:
        others, matrix = known.get(units.shape[1], (np.empty(0, np.int64), np.empty((0, units.shape[1]))))
        if len(others) <= k:
            return np.full(len(ids), 4.0), [[]] * len(ids), [[]] * len(ids)
        near, found = [], []
        for start in range(0, len(ids), 256):
            scores = units[start : start + 256] @ matrix.T
            scores[ids[start : start + 256, None] == others] = -1
            best = np.argpartition(scores, -k, axis=1)[:, -k:]
            near.append(others[best])
            found.append((matrix[best] * units[start : start + 256, None]).sum(axis=2))
        near, found = np.concatenate(near), np.concatenate(found)
        return np.maximum(2 - 2 * found.min(axis=1), 0), list(near), list(found)

    return bounds


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of ``vectors`` nearest to each query by cosine.

    Both inputs have ``vec_id`` and ``embedding``; a query never finds its own
    id. Equal scores rank by the smaller id. With fewer candidates all are
    returned. Vectors that are null, zero or hold a null or non-finite component
    take no part, and only vectors of equal length are compared. Rows that
    repeat an id count once, with their largest score. Other columns are ignored.

    Every vector falls into a cell of one shared tree. A query's distance to its
    ``k``-th neighbour in a sample bounds the search, so it is sent only to cells
    that pass the stopping test at that distance, and each cell returns its best.
    """
    spark = vectors.sparkSession
    columns = ["vec_id", "embedding", F.size("embedding").alias("width")]
    data, asked = usable(vectors).select(*columns), usable(queries).select(*columns)
    rows = data.count()
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, ceil(rows / SAMPLE)))) == 0
    sample = data.where(chosen).dropDuplicates(["vec_id"]).toPandas()
    points = [points for _, _, points in _by_width([sample])]
    tree = CellTree(np.concatenate([np.empty((0, PROJECTED)), *points]), min(LEVELS, ceil(log2(max(1, rows / CELL)))))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, _, points in _by_width(batches):
            yield rows.assign(cell=tree.cells(points), point=list(points))

    placed = data.mapInPandas(place, "vec_id long, embedding array<double>, width int, cell int, point array<double>")
    edge = lambda pick: F.array(*[pick(F.col("point")[i]) for i in range(PROJECTED)])
    # One row a cell, at most 2 ** LEVELS.
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), edge(F.min).alias("low"), edge(F.max).alias("high")).toPandas()
    numbers = cells["cell"].to_numpy()
    low, high = (as_matrix(cells[c]).reshape(-1, PROJECTED) for c in ("low", "high"))
    shared = spark.sparkContext.broadcast(sample)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bounds = _first_bounds(shared.value, k)
        for rows, units, points in _by_width(batches):
            reach, near, scores = bounds(rows["vec_id"].to_numpy(), units)
            to = []
            for point, most in zip(points, reach):
                gap = np.maximum(low - point, 0) + np.maximum(point - high, 0)
                to.append(numbers[(gap * gap).sum(axis=1) <= LIMIT * most + 1e-9])
            yield rows.assign(reach=reach, cells=to, near=near, scores=scores)

    def search(part: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(part) and len(wanted):
            ids, units = part["vec_id"].to_numpy(), unit_rows(as_matrix(part["embedding"]))
            asked_units, across = unit_rows(as_matrix(wanted["embedding"])), directions(units.shape[1])
            points = units @ across
            for *query, reach in zip(wanted["vec_id"], asked_units, asked_units @ across, wanted["reach"]):
                near, scores, _ = search_block(ids, units, points, tuple(query), reach, k)
                found.append((np.full(len(near), query[0]), near, scores))
        columns = map(np.concatenate, zip(*found)) if found else ([], [], [])
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))

    with Workspace(spark, "neighbours") as work:
        kinds = "vec_id long, embedding array<double>, width int, reach double, cells array<int>, near array<long>, scores array<double>"
        bounded = work.stage(asked.mapInPandas(send, kinds))
        sent = bounded.withColumn("cell", F.explode("cells"))
        wanted = {r["cell"]: r["count"] for r in sent.groupBy("cell").count().collect()}
        parts = [(int(c), ceil(n / BLOCK), ceil(wanted.get(c, 0) / BLOCK)) for c, n in zip(numbers, cells["n"])]
        split = F.broadcast(spark.createDataFrame(parts, "cell int, data_parts int, query_parts int").where("query_parts > 0"))
        part = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        keys = ["width", "cell", "data_part", "query_part"]
        left = placed.drop("point").join(split, "cell").withColumn("data_part", part("data_parts"))
        left = left.withColumn("query_part", every("query_parts")).select(*keys, "vec_id", "embedding")
        right = sent.join(split, "cell").withColumn("query_part", part("query_parts"))
        right = right.withColumn("data_part", every("data_parts")).select(*keys, "vec_id", "embedding", "reach")
        near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
        # Those of the sample count too, so that a query whose search stops early still gets k rows.
        known = bounded.select(F.col("vec_id").alias("query_id"), F.inline(F.arrays_zip("near", "scores")).alias("vec_id", "score"))
        near = near.unionByName(known).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        return ranked.select("query_id", "rank", "vec_id", "score").checkpoint()
