import numpy as np
import pytest

from roadweave.llm import queries, whitening

KIND = "vec_id long, embedding array<float>, x string"


def odd_vectors():
    rng = np.random.default_rng(2)
    mixing = rng.normal(size=(6, 6))
    good = (rng.normal(size=(2500, 6)) @ mixing / 3 + 0.5).astype("f4").tolist()
    bad = [None, [], [None] * 6, [float("nan"), *[1.0] * 5], [float("inf")] * 6, [1.0, 2.0]]
    return [*enumerate(good * 2), (None, good[0]), *[(9000, good[1])] * 900, *[(-k, b) for k, b in enumerate(bad, 1)]], good


def test_rows_are_whitened(spark):
    rows, good = odd_vectors()
    made, fit = whitening.whiten(spark.createDataFrame([(*r, "old") for r in rows], KIND).repartition(5), components=3)
    made = made.collect()
    assert len(made) == len(rows) - 6 and not any(r["id"] is not None and r["id"] < 0 for r in made)
    steps = np.floor(np.array(good, dtype="f4").astype(float) * 256)
    distinct = np.unique(steps, axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert fit.n == len(distinct) and fit.sums.tolist() == distinct.sum(axis=0).tolist()
    assert np.allclose(fit.variances, values[::-1], rtol=1e-10)
    wanted = (steps - distinct.mean(axis=0)) @ (axes[:, ::-1] / np.sqrt(values[::-1]))[:, :3]
    by_id = {r["id"]: r for r in made}
    found = np.array([by_id[k]["whitened"] for k in range(len(good))])
    assert np.allclose(found * np.sign(found[0]), wanted * np.sign(wanted[0]), atol=1e-9)
    assert [by_id[k]["x"] for k in range(5)] == steps[:5].astype(int).tolist()
    assert by_id[None]["whitened"] == by_id[0]["whitened"] and by_id[9000]["whitened"] == by_id[1]["whitened"]


@pytest.mark.parametrize("vectors", [[], [None, []], [[1.0, 2.0]] * 3])
def test_nothing_to_fit(spark, vectors):
    made, fit = whitening.whiten(spark.createDataFrame([(k, v, "") for k, v in enumerate(vectors)], KIND))
    assert [r["whitened"] for r in made.collect()] == [[] for v in vectors if v]
    assert (fit is None) == (not any(vectors))


def test_query(spark, tmp_path):
    rows, good = odd_vectors()
    spark.createDataFrame([(*r, "") for r in rows], "vec_id long, embedding array<float>, other string").write.parquet(f"{tmp_path}/embeddings.parquet")
    made = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(made) == 4 * (len(rows) - 6)
    x = np.unique(np.floor(np.array(good, dtype="f4").astype(float) * 256).astype(int), axis=0)
    row = next(r for r in made if r["vec_id"] == 7 and r["component"] == 2)
    mine = np.floor(np.array(good[7], dtype="f4").astype(float) * 256).astype(int)
    assert (row["n"], row["deviation"]) == (len(x), int(((len(x) * mine - x.sum(axis=0)) ** 2).sum()))
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))
    assert row["explained"] == pytest.approx(values[-2] / values.sum(), rel=1e-9) and row["identity_error"] < 1e-9
