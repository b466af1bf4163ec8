"""Links between embeddings against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from pollwise.llm.embedding_dedup import link_embeddings

COLUMNS = "vec_id long, embedding array<float>, x int"


def test_links_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(150, 64))
    vectors = np.concatenate([centres[rng.integers(0, 150, 700)] + rng.normal(size=(700, 64)) * rng.choice([0, 0.15, 0.24], (700, 1)), rng.normal(size=(300, 64))])
    vectors = (vectors * rng.uniform(0.1, 5, (1000, 1))).astype(np.float32).astype(float)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group = np.arange(1000)
    while (new := np.where(near, group, 1000).min(axis=1)).tolist() != group.tolist():
        group = new
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] + [1.0] * 63, [1.0, 2.0]]
    rows += [(2000 + i, v, 0) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in link_embeddings(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert [got[i].n_links for i in range(1000)] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(1000)] == group.tolist()
    assert all(got[2000 + i].n_links == 0 and got[2000 + i].kept for i in range(6))


def test_repeated_ids_and_no_rows(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (None, [1.0, 0.01], 0), (2, [0.0, 1.0], 0)], COLUMNS)
    got = sorted((r.vec_id or 0, r.n_links, r.kept) for r in link_embeddings(frame).collect())
    assert got == [(0, 2, False), (1, 2, True), (1, 2, True), (2, 0, True)]
    assert link_embeddings(frame.limit(0)).count() == 0


def test_different_vectors_with_one_id_keep_their_own_links(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (3, [1.0, 0.01], 0), (None, [-1.0, 0.0], 0)], COLUMNS)
    got = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in link_embeddings(frame).collect())
    assert got == [(0, 0, None), (1, 0, 1), (1, 1, 1), (3, 1, 1)]
