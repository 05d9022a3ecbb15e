"""Near-duplicate vectors against the cosines of all pairs."""

from __future__ import annotations

import numpy as np

from parcelworks.llm.embeddings import near_duplicate_vectors


def made_vectors():
    """Clusters of near copies at cosines around the limit, among unrelated vectors."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(150, 32))
    rows = []
    for i, c in enumerate(centres):
        for _ in range(1 if i % 3 else 8):
            rows.append((len(rows), (c + rng.normal(size=32) * rng.choice([0.02, 0.2, 0.27])).astype(np.float32).tolist(), i % 4))
    rows += [(len(rows) + i, rows[0][1], rows[0][2]) for i in range(5)]
    bad = [None, [], [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [float("inf")] + [1.0] * 31]
    rows += [(1000 + i, v, 1) for i, v in enumerate(bad)] + [(1010, rows[0][1], None), (1011, rows[0][1], None), (1012, [1.0] * 8, 1), (1013, [1.0] * 8, 1)]
    return rows


def test_links_and_components(spark):
    rows = made_vectors()
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, id string")
    got = {r["id"]: r for r in near_duplicate_vectors(table).collect()}
    assert len(got) == len(rows)
    links = {i: set() for i, _, _ in rows}
    sound = [(i, np.array(v, np.float64), l) for i, v, l in rows if l is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    for i, v, l in sound:
        for j, u, m in sound:
            if i != j and l == m and len(u) == len(v) and u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= 0.93:
                links[i].add(j)
    found, there = sum(got[i]["n_links"] for i in links), sum(map(len, links.values()))
    assert there > 500 and 0.97 * there <= found <= there
    assert all(got[i]["n_links"] <= len(near) for i, near in links.items())
    component = dict.fromkeys(links)
    for i in sorted(links):
        reached = [i] if component[i] is None else []
        for j in reached:
            if component[j] is None:
                component[j] = i
                reached += links[j]
    same = sum(got[i]["component_id"] == c for i, c in component.items())
    assert same >= 0.97 * len(rows)
    assert near_duplicate_vectors(table.where("false")).count() == 0
    assert near_duplicate_vectors(table.where("vec_id = 3")).collect()[0]["n_links"] == 0


def test_short_and_tiny_vectors(spark):
    rows = [(i, [float(i % 3 + 1) * (-1) ** (i % 2)], 0) for i in range(40)]
    rows += [(100, [1e-200, 2e-200], 0), (101, [2e-200, 4e-200], 0), (102, [1e200, -1e200], 0), (103, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["id"]: (r["n_links"], r["component_id"]) for r in near_duplicate_vectors(table).collect()}
    assert got == {i: (19, i % 2) for i in range(40)} | {100: (2, 100), 101: (2, 100), 102: (0, 102), 103: (2, 100)}


def test_a_link_counts_for_both_vectors(spark):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(1500):
        one, turn = rng.normal(size=(2, 16))
        turn -= one * (turn @ one) / (one @ one)
        two = 0.94 * one / np.linalg.norm(one) + np.sqrt(1 - 0.94 ** 2) * turn / np.linalg.norm(turn)
        # The second vector of a pair stands for three equal rows.
        rows += [(4 * i + j, v.tolist(), i) for j, v in enumerate((one, two, two, two))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    # A short search radius leaves many pairs that only one side finds.
    got = {r["id"]: r for r in near_duplicate_vectors(table, target_recall=0.5).collect()}
    linked = {i for i in range(1500) if got[4 * i + 1]["component_id"] == 4 * i}
    assert 300 < len(linked) < 1500
    assert all([got[4 * i + j]["n_links"] for j in range(4)] == ([3] * 4 if i in linked else [0, 2, 2, 2]) for i in range(1500))
