"""Near copies of embeddings against comparing all vectors."""

from __future__ import annotations

import numpy as np
import pytest

from sparkmirror.llm import vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, size string, copies string"


def brute_force(rows, threshold=0.93):
    """vec_id to (n_links, component_id)."""
    good = [
        (i, np.array(v, np.float64), label)
        for i, v, label in rows
        if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    ]
    result = {i: (0, i) for i, *_ in rows}
    for label in {x[2] for x in good}:
        ids = np.array([i for i, _, x in good if x == label])
        unit = np.stack([v / np.linalg.norm(v) for _, v, x in good if x == label])
        near = unit @ unit.T >= threshold
        np.fill_diagonal(near, False)
        component = ids.copy()
        while True:
            after = np.minimum(component, np.where(near, component, ids.max()).min(axis=1))
            if (after == component).all():
                break
            component = after
        result.update({int(i): (int(n), int(c)) for i, n, c in zip(ids, near.sum(axis=1), component)})
    return result


def run(spark, rows):
    table = spark.createDataFrame([(i, v, label, "x", "y") for i, v, label in rows], SCHEMA)
    found = vectors.near_vectors(table).collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in found) and len(found) == len(rows)
    return {r.vec_id: (r.n_links, r.component_id) for r in found}


def invented(seed: int, groups: int, dense: int = 0):
    """Random vectors, some with near copies, and one group of ``dense`` near copies and as many equal ones."""
    pick = np.random.default_rng(seed)
    base = pick.normal(size=(groups, 16))
    copies = np.repeat(base, pick.integers(1, 5, groups), axis=0)
    copies += pick.normal(size=copies.shape) * pick.choice([0.02, 0.1, 0.3], (len(copies), 1))
    centre = pick.normal(size=16)
    many = centre + pick.normal(size=(dense, 16)) * 0.1
    whole = np.vstack([copies, many, np.tile(centre, (dense, 1))]).astype(np.float32)
    order = pick.permutation(len(whole))
    return [(int(i), whole[i].tolist(), 1 if i >= len(copies) else int(i % 2)) for i in order]


def test_equals_comparing_all_vectors(spark):
    rows = invented(1, 300, 120)
    odd = [[0.0] * 16, [], None, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, rows[0][1]]
    rows += [(10_000 + i, v, 1) for i, v in enumerate(odd)] + [(20_000 + i, rows[0][1], None) for i in range(3)]
    assert run(spark, rows) == brute_force(rows)


def test_many_clusters_and_areas_find_nearly_all(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CLUSTER_ROWS", 60)
    monkeypatch.setattr(vectors, "AREA_CLUSTERS", 4)
    rows = invented(2, 600, 400)
    found, true = run(spark, rows), brute_force(rows)
    assert all(found[i][0] <= true[i][0] for i in true)
    assert sum(n for n, _ in found.values()) >= 0.98 * sum(n for n, _ in true.values())


def test_stored_embeddings(spark, data_root_dir):
    folder = f"{data_root_dir}/sf0.1"
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    true = brute_force([(r.vec_id, r.embedding, r.label) for r in table.collect()])
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.embedding_groups(spark, folder).collect()}
    assert found == true


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], 3)], [(1, None, None)]])
def test_few_rows(spark, rows):
    assert run(spark, rows) == {i: (0, i) for i, *_ in rows}


def test_repeated_rows_and_ids(spark):
    rows = [(1, [1.0, 0.0], 3), (1, [1.0, 0.0], 3), (1, [0.0, 1.0], 3), (2, [0.1, 5.0], 3), (None, [0.0, 1.0], 3)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    found = sorted((str(r.vec_id), r.n_links, str(r.component_id)) for r in vectors.near_vectors(table).collect())
    assert found == [("1", 1, "1"), ("1", 1, "1"), ("1", 1, "1"), ("2", 1, "1"), ("None", 0, "None")]
