import numpy as np
import pytest

from keelson.llm.queries import whitened_embeddings
from keelson.llm.whitening import eigenpairs_inside, eigenvalues_above, principal_components, spectrum_intervals


def symmetric(values, seed=3):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return turn @ np.diag(values) @ turn.T


def test_inertia_counts_eigenvalues():
    matrix = symmetric(np.linspace(-3, 7, 21))
    assert [eigenvalues_above(matrix, shift) for shift in (-4, -0.25, 0.3, 6.9, 8)] == [21, 15, 14, 1, 0]
    assert eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


@pytest.mark.parametrize("values", [
    np.linspace(50, 51, 40), np.repeat([9.0, 5.0, 5.0, 1.0], 10), [4.0, 1e-3, 0.0, 0.0], np.geomspace(1, 1e-9, 30), [2.0], [0.0, 0.0]])
def test_components_match_a_full_decomposition(spark, values):
    matrix = symmetric(np.array(values))
    found, directions = principal_components(spark, matrix, 25)
    wanted = [v for v in sorted(values, reverse=True) if v > 1e-13][:25]
    assert len(found) == len(wanted) and np.allclose(found, wanted, rtol=1e-9, atol=1e-13)
    assert np.allclose(matrix @ directions, directions * found, atol=1e-11)
    assert np.allclose(directions.T @ directions, np.eye(len(found)), atol=1e-7)
    assert sum(count for _, _, count in spectrum_intervals(matrix, 25)) >= len(wanted)


@pytest.mark.parametrize("low, high, count", [(68.07, 164.36, 3), (67.9, 164.36, 5), (68.1, 120.0, 2), (68.0, 150.0, 4)])
def test_many_eigenvalues_just_outside_an_interval(low, high, count):
    values = np.array([150.0, 106.0, 68.1, 68.0, 67.95, *np.linspace(67.8, 60, 59)])
    matrix = symmetric(values)
    wanted = {3: values[:3], 5: values[:5], 2: values[1:3], 4: values[:4]}[count]
    found, directions = eigenpairs_inside(matrix, low, high, count)
    assert np.allclose(np.sort(found)[::-1], wanted, rtol=1e-12)
    assert np.allclose(matrix @ directions, directions * found, atol=1e-10)


def test_whitened_rows_match_numpy(spark, tmp_path):
    draw = np.random.default_rng(1)
    vectors = (draw.normal(size=(300, 40)) * np.linspace(1, 3, 40)).astype(np.float32)
    rows = [(k, v.tolist(), k) for k, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [float("nan")] * 40, 1), (902, [None] * 40, 1), (903, [1.0], 1), (904, [], 1), (905, [float("inf")] * 40, 1)]
    spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, component int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_embeddings(spark, str(tmp_path)).toPandas().sort_values(["component", "vec_id"])
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 300)
    white = centred @ directions[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    ours = found["whitened"].to_numpy().reshape(32, 300).T
    assert np.allclose(np.abs(ours), np.abs(white), atol=1e-8) and found["identity_error"].max() < 1e-9
    assert np.allclose(found["explained"].to_numpy()[::300], values[::-1][:32] / values.sum(), rtol=1e-9)
    assert found["deviation"].to_numpy()[:300].tolist() == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert set(found["n"]) == {300}


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, None)]])
def test_tables_without_variance_have_no_components(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).isEmpty()
