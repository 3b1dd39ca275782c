"""Vector links against a brute-force comparison of all pairs."""

import numpy as np
import pandas as pd
import pytest

from scorekit.llm import covertree

SCHEMA = "vec_id long, embedding array<double>, label string, n long"


@pytest.mark.parametrize("block", [40, 6000])
def test_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(covertree, "BLOCK", block)
    draw = np.random.default_rng(1)
    base = draw.normal(size=(12, 16))
    v = base[draw.integers(0, 12, 300)] + draw.normal(size=(300, 16)) * draw.choice([0.02, 0.12, 0.3], 300)[:, None]
    v = np.concatenate([v, draw.normal(size=(60, 16)), np.repeat(base[:3], 9, axis=0)])
    ids = draw.permutation(len(v)) * 3 + 5
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    group = ids.copy()
    for _ in ids:
        group = np.array([group[row].min() for row in links])
    expected = {int(i): (int(n) - 1, int(g)) for i, n, g in zip(ids, links.sum(axis=1), group, strict=True)}
    odd = [(0, None), (1, []), (2, [0.0] * 16), (3, [float("nan")] + [1.0] * 15), (4, [None] + [1.0] * 15), (2000, [1.0, 2.0]), (2001, [2.0, 4.0])]
    rows = [(int(i), x.tolist()) for i, x in zip(ids, v, strict=True)] + odd
    got = {r.vec_id: (r.n_links, r.component_id) for r in covertree.near_vectors(spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)).collect()}
    assert got == expected | {k: (0, k) for k in range(5)} | {2000: (1, 2000), 2001: (1, 2000)}


def block(v, first_id):
    return pd.DataFrame({"first_id": np.arange(len(v)) + first_id, "n": 1, "unit": [x.tobytes() for x in v / np.linalg.norm(v, axis=1, keepdims=True)]})


@pytest.mark.parametrize("groups", [15, 4000])
def test_blocks_take_fewer_distances_than_pairs(monkeypatch, groups):
    """Trees split grouped vectors, and unrelated ones aren't measured one by one."""
    draw, measured, distance = np.random.default_rng(2), [], covertree._distance
    monkeypatch.setattr(covertree, "_distance", lambda x, y: measured.append(len(x) * len(y)) or distance(x, y))
    base = draw.normal(size=(groups, 32))
    x, y = (base[draw.integers(0, groups, 3000)] + 0.15 * draw.normal(size=(3000, 32)) for _ in range(2))
    left, right = block(x, 0), block(y, 3000)
    hit = np.array([np.frombuffer(u) for u in left["unit"]]) @ np.array([np.frombuffer(u) for u in right["unit"]]).T >= 0.95
    got = covertree.link_blocks(left, right, 0.95, 0.1**0.5 + 1e-6).set_index("first_id")["links"].to_dict()
    links = np.concatenate([hit.sum(axis=1), hit.sum(axis=0)])
    assert got == {i: n for i, n in enumerate(links.tolist()) if n} and len(got) > 1000
    assert sum(measured) < 3000 * 3000 / 4


def test_no_vectors(spark):
    assert covertree.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
