"""Link near-equal embeddings through a neighbour graph refined by NN-descent."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchboard.llm.vectors import as_matrix, unit_rows, usable
from switchboard.llm.workspace import Workspace, connected_components

THRESHOLD = 0.98
NEIGHBOURS = 8
#: Random orderings that a graph is drawn from, and the hyperplanes behind each.
ORDERINGS = 10
PLANES = 24
#: Vectors whose true links are computed to audit the result.
AUDITED = 2_048
#: Members of a neighbourhood, or of a block of a group, that are compared at once.
JOINED = 32
BLOCK = 1_000
PAIR = "x long, y long, score double, own boolean"


def _best(pairs: DataFrame) -> DataFrame:
    """Each vector's ``NEIGHBOURS`` nearest in its own component, and as many in others."""
    order = Window.partitionBy("x", "own").orderBy(F.desc("score"), "y")
    unique = pairs.groupBy("x", "y", "own").agg(F.max("score").alias("score"))
    return unique.withColumn("place", F.row_number().over(order)).where(F.col("place") <= NEIGHBOURS).drop("place")


def _drawn_pairs(units: DataFrame, partitions: int, seed: int) -> DataFrame:
    """Neighbours from different components in orderings by random hyperplane signs, which keep similar vectors close."""

    def signs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = as_matrix(batch["unit"])
            bits = np.int64(1) << np.arange(PLANES, dtype=np.int64)
            rng = np.random.default_rng(seed)
            for ordering in range(ORDERINGS):
                planes = rng.standard_normal((matrix.shape[1], PLANES)) if len(matrix) else np.empty((0, PLANES))
                yield batch.assign(ordering=ordering, code=(matrix @ planes > 0) @ bits if len(matrix) else [])

    def adjacent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried = None
        for batch in batches:
            rows = batch if carried is None else pd.concat([carried, batch])
            carried = rows.tail(NEIGHBOURS)
            ids, matrix = rows["vec_id"].to_numpy(), as_matrix(rows["unit"])
            place, component = rows[["ordering", "group_id"]].to_numpy(), rows["component"].to_numpy()
            found = []
            for step in range(1, min(NEIGHBOURS, len(rows) - 1) + 1):
                same = (place[step:] == place[:-step]).all(axis=1) & (component[step:] != component[:-step])
                score = (matrix[step:][same] * matrix[:-step][same]).sum(axis=1)
                found.append(pd.DataFrame({"x": ids[:-step][same], "y": ids[step:][same], "score": score, "own": False}))
            if found:
                near = pd.concat(found).sort_values("score", ascending=False)
                yield pd.concat([near.groupby("x").head(2), near.groupby("y").head(2)]).drop_duplicates()

    kinds = "vec_id long, group_id long, component long, unit array<double>"
    spread = units.select("vec_id", "group_id", "component", "unit").mapInPandas(signs, f"{kinds}, ordering int, code long")
    # Vectors with equal signs are shuffled, so that components mix.
    order = ["ordering", "group_id", "code", F.xxhash64("ordering", "vec_id", F.lit(seed))]
    ordered = spread.repartitionByRange(partitions, *order)
    pairs = ordered.sortWithinPartitions(*order).mapInPandas(adjacent, PAIR)
    return pairs.unionByName(pairs.select(F.col("y").alias("x"), F.col("x").alias("y"), "score", "own"))


def _marked(graph: DataFrame, units: DataFrame) -> DataFrame:
    """The graph with ``own`` brought up to date with the components."""
    of = lambda end: units.select(F.col("vec_id").alias(end), F.col("component").alias(f"{end}_component"))
    own = F.col("x_component") == F.col("y_component")
    return graph.join(of("x"), "x").join(of("y"), "y").select("x", "y", "score", own.alias("own"))


def _refined(graph: DataFrame, units: DataFrame) -> DataFrame:
    """One round of NN-descent: vectors that share a neighbour are compared with each other."""

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for ids, components, flat in zip(batch["ids"], batch["components"], batch["flat"]):
                matrix = flat.reshape(len(ids), -1)
                scores = matrix @ matrix.T
                np.fill_diagonal(scores, -2)
                same = components[:, None] == components
                for own in (True, False):
                    chosen = np.where(same == own, scores, -2)
                    best = np.argsort(-chosen, axis=1)[:, :3]
                    rows = np.repeat(np.arange(len(ids)), best.shape[1])
                    score = chosen[rows, best.ravel()]
                    real = score > -2
                    found.append((ids[rows][real], ids[best.ravel()][real], score[real], np.full(real.sum(), own)))
            if found:
                yield pd.DataFrame(dict(zip(("x", "y", "score", "own"), map(np.concatenate, zip(*found)))))

    around = graph.select(F.col("y").alias("z"), "x", "score", "own").unionByName(
        graph.select(F.col("x").alias("z"), F.col("y").alias("x"), "score", "own")
    )
    itself = graph.select(F.col("x").alias("z"), "x", F.lit(2.0).alias("score"), F.lit(True).alias("own"))
    around = around.unionByName(itself).groupBy("z", "x", "own").agg(F.max("score").alias("score"))
    # A vector near to very many others has its neighbourhood joined in parts, each with both kinds of neighbours.
    order = Window.partitionBy("z", "own").orderBy(F.desc("score"), "x")
    parts = around.withColumn("part", F.floor((F.row_number().over(order) - 1) / JOINED))
    members = F.collect_list(F.struct("x", "component", "unit"))
    groups = parts.join(units.select(F.col("vec_id").alias("x"), "component", "unit"), "x").groupBy("z", "part").agg(members.alias("m"))
    flat = groups.select(F.col("m.x").alias("ids"), F.col("m.component").alias("components"), F.flatten("m.unit").alias("flat"))
    return _best(graph.unionByName(flat.mapInPandas(join, PAIR)))


def _audit(units: DataFrame) -> DataFrame:
    """``(x, y)``: links of the audited vectors to other components than their own.

    The audited vectors, a fixed number, are compared with all rows.
    """
    sample = units.orderBy(F.xxhash64("vec_id"), "vec_id").limit(AUDITED).toPandas()
    ids, groups, components = (sample[c].to_numpy() for c in ("vec_id", "group_id", "component"))
    audited = list(sample["unit"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, rows in batch.groupby("group_id"):
                at = np.flatnonzero(groups == group)
                if len(at):
                    scores = np.stack([audited[i] for i in at]) @ as_matrix(rows["unit"]).T
                    apart = components[at][:, None] != rows["component"].to_numpy()
                    one, other = np.nonzero((scores >= THRESHOLD) & apart)
                    yield pd.DataFrame({"x": ids[at][one], "y": rows["vec_id"].to_numpy()[other]})

    return units.select("vec_id", "group_id", "component", "unit").mapInPandas(compare, "x long, y long")


def _count_links(members: DataFrame, units: DataFrame) -> DataFrame:
    """``(vec_id, n_links)`` within each connected group, compared in pairs of blocks of its members.

    Each member counts as often as it has ``copies``, its own left out.
    """

    def count(part: pd.DataFrame) -> pd.DataFrame:
        left, right = part[part["at"] == part["i"]], part[part["at"] == part["j"]]
        near = as_matrix(left["unit"]) @ as_matrix(right["unit"]).T >= THRESHOLD
        near &= left["vec_id"].to_numpy()[:, None] != right["vec_id"].to_numpy()
        links = near @ right["copies"].to_numpy()
        if part["i"].iat[0] == part["j"].iat[0]:
            return pd.DataFrame({"vec_id": left["vec_id"], "n_links": links})
        ids = np.r_[left["vec_id"], right["vec_id"]]
        return pd.DataFrame({"vec_id": ids, "n_links": np.r_[links, left["copies"].to_numpy() @ near]})

    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(sizes, "component").withColumn("at", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    others = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = others.withColumns({"i": F.least("at", "other"), "j": F.greatest("at", "other")})
    full = pairs.join(units.select("vec_id", "copies", "unit"), "vec_id").select(
        "component", "i", "j", "at", "vec_id", "copies", "unit"
    )
    counted = full.groupBy("component", "i", "j").applyInPandas(count, "vec_id long, n_links long")
    return counted.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))


def near_equal_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``: vectors of one label linked by a cosine of 0.98 or more.

    ``n_links`` counts the vectors linked directly, ``component_id`` is the
    smallest id reachable by links, and ``kept`` marks the rows that carry it.

    Equal vectors collapse first, so any number of copies costs one comparison.
    A graph of each vector's nearest neighbours is refined until it finds no more
    links. Lists full of links may hide others, so the search is repeated from new
    random orderings for links between the groups connected so far, which have
    lists of their own. It ends when neither that nor an audit of some vectors
    against all rows finds another link. Links are then counted between all
    members of each connected group, in blocks.

    Vectors without a label, and ones that are null, zero or hold a null or
    non-finite component, link with nothing. Vectors of different length aren't
    compared. Rows that repeat an id count once, with one of their vectors.
    A row with a null id is left out. Other columns are ignored.
    """
    spark = vectors.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def scale(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = [unit_rows(np.asarray(v, np.float64)[None, :])[0] for v in batch["embedding"]]
            yield batch.drop(columns="embedding").assign(unit=units)

    with Workspace(spark, "vector-dedup") as work:
        chosen = usable(vectors).where("label IS NOT NULL").dropDuplicates(["vec_id"])
        group = F.xxhash64("label", F.size("embedding")).alias("group_id")
        scaled = chosen.select("vec_id", group, "embedding").mapInPandas(scale, "vec_id long, group_id long, unit array<double>")
        # Two differently seeded hashes stand for the vector.
        same = ["group_id", "h1", "h2"]
        rows = work.stage(scaled.withColumns({"h1": F.xxhash64("unit"), "h2": F.xxhash64(F.lit(1), "unit")}))
        units = work.stage(
            rows.groupBy(*same).agg(
                F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.any_value("unit").alias("unit")
            )
        )
        placed, graph, edges = units.withColumn("component", F.col("vec_id")), None, None
        new = (F.col("score") >= THRESHOLD) & ~F.col("own")
        for seed in count():
            pairs = _drawn_pairs(placed, partitions, seed)
            graph = work.stage(_best(pairs if graph is None else pairs.unionByName(_marked(graph, placed))))
            before, links = -1, graph.where(new).count()
            while links != before:
                graph = work.stage(_refined(graph, placed))
                before, links = links, graph.where(new).count()
            found = graph.where(new).select(F.col("x").alias("a"), F.col("y").alias("b"))
            if seed and not links:
                found = work.stage(_audit(placed).toDF("a", "b"))
                if found.isEmpty():
                    break
            edges = found if edges is None else edges.unionByName(found)
            members = work.stage(connected_components(edges, work).withColumnRenamed("id", "vec_id"))
            component = F.coalesce("component", "vec_id").alias("component")
            placed = work.stage(units.join(members, "vec_id", "left").select("vec_id", "group_id", "unit", component))
        linked = members.join(_count_links(members, units), "vec_id")
        groups = units.drop("unit").join(linked, "vec_id", "left").select(
            *same,
            F.coalesce("component", "vec_id").alias("component"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        counted = rows.select("vec_id", *same).join(groups, same).drop(*same).checkpoint()
    component = F.coalesce("component", "vec_id")
    every = vectors.where("vec_id IS NOT NULL").select("vec_id").distinct()
    return every.join(counted, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
