"""Links of near vectors against all exact cosines; small vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from meterflow.llm import near_vectors
from meterflow.llm.near_vectors import MIN_COSINE, link_near_vectors, near_duplicate_vectors


def _exact_links(rows) -> dict[int, set[int]]:
    usable = [r for r in rows if r.label is not None and r.embedding and None not in r.embedding
              and np.isfinite(r.embedding).all() and any(r.embedding)]
    unit = np.array([r.embedding for r in usable], dtype=float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r.label for r in usable])
    near = (unit @ unit.T >= MIN_COSINE) & (label[:, None] == label)
    return {r.vec_id: {usable[j].vec_id for j in np.flatnonzero(near[i]) if j != i} for i, r in enumerate(usable)}


def _noisy_copies(groups: int, copies: int, dimensions: int = 64) -> list[tuple]:
    """Made-up vectors whose pairwise cosines within a group lie around the limit."""
    random = np.random.default_rng(3)
    centre = random.standard_normal((groups, 1, dimensions))
    vectors = (centre + 0.24 * random.standard_normal((groups, copies, dimensions))).reshape(-1, dimensions)
    return [(i, v.tolist(), i // copies % 3) for i, v in enumerate(vectors)]


def test_recall_and_no_false_link(spark):
    vectors = spark.createDataFrame(_noisy_copies(200, 6), "vec_id int, embedding array<double>, label int")
    truth = _exact_links(vectors.collect())
    rows = link_near_vectors(vectors).collect()
    total = sum(map(len, truth.values()))
    assert total > 1000 and all(r.n_links <= len(truth[r.vec_id]) for r in rows)
    assert sum(r.n_links for r in rows) >= 0.93 * total


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_given_vectors(spark, request, folder):
    at = request.getfixturevalue(folder)
    truth = _exact_links(spark.read.parquet(f"{at}/embeddings.parquet").collect())
    rows = near_duplicate_vectors(spark, at).collect()
    assert len(rows) == spark.read.parquet(f"{at}/embeddings.parquet").count()
    assert all(r.n_links <= len(truth.get(r.vec_id, ())) for r in rows)
    assert all(r.kept == (r.vec_id == r.component_id) and r.component_id <= r.vec_id for r in rows)


def test_copies_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 7)
    rows = [(i, [1.0, 2.0, 3.0 + i / 1000], 1) for i in range(40)] + [(50, [1.0, 2.0, 3.0], 2), (51, [-1.0, 2.0, 3.0], 1)]
    rows += [(60, None, 1), (61, [0.0, 0.0, 0.0], 1), (62, [1.0, None, 3.0], 1), (63, [1.0, 2.0, 3.0], None),
             (64, [1.0, 2.0], 1), (65, [1.0, float("inf"), 3.0], 1), (66, [], 1)]
    vectors = spark.createDataFrame(rows, "vec_id int, embedding array<float>, label int").selectExpr("*", "1 AS keys")
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_near_vectors(vectors).collect()}
    assert got == {i: ((39, 0) if i < 40 else (0, i)) for i, *_ in rows}
    assert link_near_vectors(vectors.limit(0)).count() == 0


def test_vectors_of_two_lengths_in_one_cell():
    hashed = [np.array(v, dtype=float) / np.linalg.norm(v) for v in ([1, 2, 3], [1, 2], [1, 2, 3.01], [1, 2.01])]
    group, cell = np.zeros(4, dtype=np.int64), np.zeros(4, dtype=bool)
    a, b = near_vectors._linked_pairs([v.tobytes() for v in hashed], group, group, cell)
    assert sorted(zip(a.tolist(), b.tolist())) == [(0, 2), (1, 3)]


def test_length_is_part_of_the_bucket(monkeypatch):
    monkeypatch.setattr(near_vectors, "_projections", lambda n: (np.zeros((near_vectors.TABLES * near_vectors.PROJECTIONS, n)), 0.0))
    label = np.zeros(1, dtype=np.uint64)
    assert (near_vectors.bucket_keys(np.ones((1, 2)), label) != near_vectors.bucket_keys(np.ones((1, 3)), label)).all()
