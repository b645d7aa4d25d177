import numpy as np
import pytest

from roadwatch.llm import vector_groups as vg

SCHEMA = "vec_id bigint, embedding array<float>, label int, key string"  # a clashing extra column


def made_up_vectors():
    rng = np.random.default_rng(2)
    seeds = rng.standard_normal((12, 16))
    rows = []
    for i in range(240):
        v = seeds[i % 12] + rng.standard_normal(16) * rng.choice([0.1, 0.25, 0.4])
        rows.append((i, v.astype(np.float32).tolist(), int(i % 12 < 8)))
    rows += [(300 + i, rows[0][1], rows[0][2]) for i in range(5)]
    bad = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(400 + i, b, 1) for i, b in enumerate(bad)]
    rows += [(500, rows[0][1], None), (501, [1.0, 2.0], 1), (502, [2.0, 4.0], 1)]
    return rows


def slow_groups(rows, min_cosine):
    def unit(v):
        if not v or any(x is None for x in v) or not np.isfinite(v).all() or not np.any(v):
            return None
        return np.array(v, np.float64) / np.linalg.norm(np.array(v, np.float64))
    units = [unit(v) for _, v, _ in rows]
    near = [{j for j in range(len(rows)) if i != j and units[i] is not None and units[j] is not None
             and rows[i][2] is not None and rows[i][2] == rows[j][2] and len(units[i]) == len(units[j])
             and units[i] @ units[j] >= min_cosine} for i in range(len(rows))]
    out = {}
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        least = min(rows[j][0] for j in seen)
        out[rows[i][0]] = (len(near[i]), least, least == rows[i][0])
    return out


@pytest.mark.parametrize("cell_rows", [20, 4096])
def test_matches_comparison_of_all_pairs(spark, cell_rows):
    rows = made_up_vectors()
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in vg.vector_groups(table, cell_rows=cell_rows).collect()}
    assert got == slow_groups(rows, vg.MIN_COSINE)


def test_rows_without_id_and_repeated_rows_stay(spark):
    rows = [(None, [1.0, 0.0], 1, "x"), (3, [1.0, 0.0], 1, "x"), (3, [1.0, 0.0], 1, "x"),
            (None, None, None, None)]
    got = vg.vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(None, 2, 3, False), (3, 2, 3, True), (3, 2, 3, True), (None, 0, None, True)], key=repr)


def test_empty_table(spark):
    assert vg.vector_groups(spark.createDataFrame([], SCHEMA)).collect() == []
