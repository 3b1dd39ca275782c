"""Near-duplicate vectors: all pairs above a cosine threshold, by cover trees."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.llm.graph import components
from scorekit.llm.store import Scratch
from scorekit.llm.words import Forest, runs_of

BLOCK, LEAST_BLOCKS = 50_000, 8
"""Most vectors of one block, and the blocks into which smaller tables are cut.  A task compares
two blocks at a time, and a vector may be sent once for each block, so few large ones are best
as long as every core has some."""

MOST_CELLS, SAMPLE = 2_048, 20_000
"""Bounds of the tree's shared upper part: cells, and vectors from which they are chosen."""

_SLACK = 1e-6

_WHOLE = 64
"""Points up to which a node isn't split."""


def near_vectors(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link all vectors whose cosine is at least ``cosine``, exactly, in double precision.

    Returns one row per row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest vec_id reachable over links, itself included) and ``kept``
    (true for the vector that stands for its group).  Vectors that are NULL or zero, or hold
    NULL or non-finite components, link with nothing; nor do vectors of different lengths.
    Repeated rows count as other vectors.  A row without vec_id links with nothing.

    1. Equal directions become one class with a count.
    2. The upper part of a cover tree is chosen from a bounded sample, in an order in which
       each further centre is the point farthest from those before.  Every class goes to its
       nearest centre, and the covering radius of each cell is measured over all of them.
       Cells above the size of a block are split into several blocks.
    3. A class is sent to another cell's blocks only if its distance from the centre is within
       the cell's covering radius plus the threshold distance; no other can hold a match.
    4. For each pair of blocks, a task builds the lower levels, with halving radii, and
       walks both trees together, leaving out node pairs that are too far apart.  Nodes whose
       points a smaller radius would leave alone are compared by products.  It returns
       one row per linked vector with its number of links and its group, never the pairs.
    """
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    units = scratch.write(rows.mapInPandas(_unit_vectors, "vec_id long, class binary, size int, unit binary"))
    classes = scratch.write(
        units.where("class is not null").groupBy("class", "size").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("n"), F.min("unit").alias("unit"))
    )
    found = None
    for size, n in [tuple(r) for r in classes.groupBy("size").count().orderBy("size").collect()]:
        part = _matches(classes.where(F.col("size") == size).select("first_id", "n", "unit"), n, cosine)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return units.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = scratch.write(found)
    groups = components(found.select(F.col("first_id").alias("a"), F.col("root").alias("b")), scratch)
    links = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    known = (
        classes.select("class", "first_id", "n").join(links, "first_id", "left")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("class", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    )
    return (
        units.select("vec_id", "class").join(known, "class", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _unit_vectors(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each vector divided by its length, and a digest that equal ones share."""
    for batch in batches:
        out = []
        for vec_id, v in zip(batch["vec_id"], batch["v"], strict=True):
            v = np.array([] if v is None else v, dtype=np.float64)
            most = np.abs(v).max() if len(v) else 0.0
            if pd.isna(vec_id) or not np.isfinite(most) or most == 0:
                out.append((vec_id, None, 0, None))
                continue
            v = v / most + 0.0  # keeps squares in range, and makes -0.0 equal to 0.0
            unit = (v / np.sqrt(v @ v)).tobytes()
            out.append((vec_id, xxhash.xxh3_128_digest(unit), len(v), unit))
        yield pd.DataFrame(out, columns=["vec_id", "class", "size", "unit"]).astype({"vec_id": "Int64"})


def _stack(units: Iterable[bytes]) -> np.ndarray:
    units = list(units)
    return np.frombuffer(b"".join(units), dtype=np.float64).reshape(len(units), -1)


def _distance(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Euclidean distances between unit vectors."""
    d = x @ y.T
    d *= -2
    d += 2
    return np.sqrt(np.maximum(d, 0, out=d), out=d)


def _matches(classes: DataFrame, n: int, cosine: float) -> DataFrame:
    """For each block pair and linked class: first_id, links (vectors), root (a linked id)."""
    reach = math.sqrt(max(0.0, 2 - 2 * cosine)) + _SLACK
    block = min(BLOCK, math.ceil(n / LEAST_BLOCKS))
    sample = _stack(r["unit"] for r in classes.orderBy(F.xxhash64("first_id")).select("unit").limit(min(SAMPLE, 8 * math.ceil(n / block))).collect())
    centres = sample[_spread(sample, min(MOST_CELLS, math.ceil(n / block)))]

    def cells(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                d = _distance(_stack(batch["unit"]), centres)
                yield pd.DataFrame({"cell": d.argmin(axis=1), "away": d.min(axis=1)})

    sizes = {r["cell"]: r for r in classes.select("unit").mapInPandas(cells, "cell int, away double").groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()}
    radius = np.array([sizes[c]["radius"] if c in sizes else -9.0 for c in range(len(centres))])
    blocks = np.array([math.ceil(sizes[c]["n"] / block) if c in sizes else 0 for c in range(len(centres))])
    first = np.concatenate([[0], np.cumsum(blocks)])  # number of each cell's first block

    def send(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            d = _distance(_stack(batch["unit"]), centres)
            home = d.argmin(axis=1)
            own = first[home] + (batch["first_id"].to_numpy() * 0x9E3779B1 % (1 << 32) >> 7) % blocks[home]
            row, cell = np.nonzero(d <= radius + reach)
            row, other = np.repeat(row, blocks[cell]), np.concatenate([np.arange(first[c], first[c + 1]) for c in cell])
            low, high = np.minimum(own[row], other), np.maximum(own[row], other)
            out = batch.iloc[row].assign(pair=low * int(first[-1]) + high, side=(own[row] > other).astype(np.int32))
            for k in range(0, len(out), 20_000):
                yield out.iloc[k : k + 20_000]

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pair in runs_of(batches, "pair"):
            sides = [part for _, part in pair.groupby("side")]
            low = pair["pair"].iloc[0] // int(first[-1]) == pair["pair"].iloc[0] % int(first[-1])
            if len(sides) == 2 or low:
                yield link_blocks(sides[0], sides[-1], cosine, reach)

    sent = classes.mapInPandas(send, "first_id long, n long, unit binary, pair long, side int")
    return sent.repartition("pair").sortWithinPartitions("pair").mapInPandas(compare, "first_id long, links long, root long")


def _spread(points: np.ndarray, k: int) -> list[int]:
    """Positions of k points, each the farthest from those before it."""
    chosen, away = [0], _distance(points, points[:1])[:, 0]
    while len(chosen) < min(k, len(points)):
        chosen.append(int(away.argmax()))
        away = np.minimum(away, _distance(points, points[chosen[-1:]])[:, 0])
    return chosen


class CoverTree:
    """Levels of nodes over a block of unit vectors.

    The first level is one node with all points, and each further one has half the radius of
    the one above.  Its centres are farther apart than its radius, every point lies within
    that of its node's centre, and each node lies within one node of the level above.
    ``reach`` is a node's covering radius as measured.  A node stays whole if it is small, or
    if most of its points would become centres: comparing those costs as much as all points.
    """

    def __init__(self, points: np.ndarray, lowest: float):
        self.points, self.rough = points, points.astype(np.float32)
        self.levels: list[tuple[np.ndarray, np.ndarray, list[np.ndarray]]] = []
        nodes, radius = [np.arange(len(points))], 2.0
        while True:
            centres = np.array([node[0] for node in nodes])
            reach = np.array([_distance(points[node], points[node[:1]]).max() for node in nodes])
            self.levels.append((centres, reach, nodes))
            radius /= 2
            if radius < lowest:
                return
            nodes = [part for node in nodes for part in (self._cover(node, radius) if len(node) > _WHOLE else [node])]

    def _cover(self, node: np.ndarray, radius: float) -> list[np.ndarray]:
        """Split a node's points among centres; each part begins with its centre."""
        centres = np.empty(0, dtype=np.int64)
        owner = np.empty(len(node), dtype=np.int64)
        for k in range(0, len(node), 512):
            some = node[k : k + 512]
            near = np.full(len(some), -1)
            if len(centres):
                d = _distance(self.points[some], self.points[centres])
                near = np.where(d.min(axis=1) <= radius, d.argmin(axis=1), -1)
            left = np.flatnonzero(near < 0)
            within = _distance(self.points[some[left]], self.points[some[left]]) <= radius
            free = np.ones(len(left), dtype=bool)
            new = []
            for i in range(len(left)):
                if free[i]:
                    mine = free & within[i]
                    mine[i] = True
                    near[left[mine]] = len(centres) + len(new)
                    free &= ~mine
                    new.append(some[left[i]])
            centres = np.concatenate([centres, np.array(new, dtype=np.int64)])
            if 2 * len(centres) > k + len(some):
                return [node]
            owner[k : k + 512] = near
        order = np.argsort(owner, kind="stable")  # a centre comes before the points it covers
        return np.split(node[order], np.flatnonzero(np.diff(owner[order])) + 1)


def link_blocks(left: pd.DataFrame, right: pd.DataFrame, cosine: float, reach: float) -> pd.DataFrame:
    """Links between two blocks, or within one if both are the same object."""
    same = left is right
    x = CoverTree(_stack(left["unit"]), reach)
    y = x if same else CoverTree(_stack(right["unit"]), reach)
    ids = left["first_id"].to_numpy() if same else np.concatenate([left["first_id"], right["first_id"]])
    counts = (left["n"].to_numpy(), right["n"].to_numpy())
    least = cosine - _SLACK - 2 * x.points.shape[1] * np.finfo(np.float32).eps  # single precision errs by less
    links, forest, shift = np.zeros(len(ids), dtype=np.int64), Forest(len(ids)), 0 if same else len(left)

    def compare(a: np.ndarray, b: np.ndarray) -> None:
        """Compare all points of two nodes, in double precision where single finds a link possible."""
        rough = y.rough[b].T
        for some in _parts(a, len(b)):
            near = x.rough[some] @ rough >= least
            rows = np.flatnonzero(near.any(axis=1))
            if not len(rows):
                continue
            columns = np.flatnonzero(near[rows].any(axis=0))
            some, others = some[rows], b[columns]
            hit = x.points[some] @ y.points[others].T >= cosine
            if same:
                hit &= some[:, None] != others[None, :]
            links[some] += hit @ counts[1][others]
            if not same:
                links[others + shift] += counts[0][some] @ hit
            for i in np.flatnonzero(hit.any(axis=1)):
                for j in {forest.find(int(j)) for j in np.unique(forest.root[others[hit[i]] + shift])}:
                    forest.join(int(some[i]), j)

    def walk(level: int, inside_x: np.ndarray, inside_y: np.ndarray) -> None:
        """Compare the given nodes of one level, and what is left of them on the next."""
        (cx, rx, nx), (cy, ry, ny) = x.levels[min(level, len(x.levels) - 1)], y.levels[min(level, len(y.levels) - 1)]
        for some in _parts(inside_x, len(inside_y)):
            close = _distance(x.points[cx[some]], y.points[cy[inside_y]]) <= rx[some][:, None] + ry[inside_y][None, :] + reach
            for i in np.flatnonzero(close.any(axis=1)):
                others = inside_y[close[i]]
                node = nx[some[i]]
                points = np.concatenate([ny[j] for j in others])
                if len(node) * len(points) <= 65_536 or level + 1 >= max(len(x.levels), len(y.levels)):
                    compare(node, points)
                else:
                    walk(level + 1, _within(x, level + 1, node), _within(y, level + 1, points))

    walk(0, np.arange(len(x.levels[0][0])), np.arange(len(y.levels[0][0])))
    some = np.flatnonzero(links)
    return pd.DataFrame({"first_id": ids[some], "links": links[some], "root": ids[forest.labels()[some]]})


def _parts(rows: np.ndarray, columns: int) -> list[np.ndarray]:
    """Rows in parts whose products with so many columns fit into some dozen megabytes."""
    step = max(1, min(1024, (1 << 22) // max(1, columns)))
    return [rows[k : k + step] for k in range(0, len(rows), step)]


def _within(tree: CoverTree, level: int, points: np.ndarray) -> np.ndarray:
    """Nodes of a level that lie within the given points of a higher one."""
    centres = tree.levels[min(level, len(tree.levels) - 1)][0]
    return np.flatnonzero(np.isin(centres, points))
