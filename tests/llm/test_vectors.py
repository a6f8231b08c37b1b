"""Vector deduplication and connected components, against brute force on made-up rows."""

from __future__ import annotations

import numpy as np

from shelfwise.llm.components import connected_components
from shelfwise.llm.embeddings import near_duplicate_vectors


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 16))
    vectors = [centres[i % 12] + rng.standard_normal(16) * 0.02 * (i % 7) for i in range(300)]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(300, rows[0][1], 0), (301, rows[0][1], None), (302, None, 0), (303, [0.0] * 16, 0), (304, [float("nan")] * 16, 0),
             (305, [None] + [1.0] * 15, 0), (306, [], 0), (307, [1.0, 2.0], 0), (308, [2.0, 4.0], 0)]
    got = {r["vec_id"]: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    good = {i: np.array(v, np.float32).astype(float) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: set() for i, _, _ in rows}
    label = {i: x for i, _, x in rows}
    for i, a in good.items():
        for j, b in good.items():
            if i != j and label[i] == label[j] and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98:
                links[i].add(j)
    lowest = {i: i for i in links}
    for _ in range(20):
        lowest = {i: min([lowest[i], *(lowest[j] for j in links[i])]) for i in links}
    assert {i: r["n_links"] for i, r in got.items()} == {i: len(x) for i, x in links.items()}
    assert {i: r["component_id"] for i, r in got.items()} == lowest
    assert all(r["kept"] == (i == lowest[i]) for i, r in got.items())


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_duplicate_vectors(none).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    extra = [(7, 7), (None, 3), (500, 499), (499, 500)]
    rows = connected_components(spark.createDataFrame(chain + star + extra, "a long, b long")).collect()
    found = {r["node"]: r["component"] for r in rows}
    assert len(rows) == len(found)
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {499: 499, 500: 499}
