"""Whitening against numpy's eigenvectors of the covariance."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from costlens.llm import jobs
from costlens.llm.whitening import distinct_vectors, fit_whitening, whiten


def frame(spark, vectors):
    return spark.createDataFrame([(v,) for v in vectors], "x array<long>").repartition(3)


@pytest.mark.parametrize("kind", ["plain", "flat direction", "equal variances", "fewer rows than dimensions"])
def test_same_as_eigenvectors(spark, kind):
    random = np.random.default_rng(3)
    x = np.floor(random.standard_normal((60, 6)) * [900, 500, 300, 100, 50, 20] + 1000).astype(int)
    if kind == "flat direction":
        x[:, 1] = 2 * x[:, 0]
    if kind == "equal variances":
        x = np.vstack([np.eye(6, dtype=int) * 40, -np.eye(6, dtype=int) * 40])
    if kind == "fewer rows than dimensions":
        x = x[:3]
    fitted = fit_whitening(frame(spark, x.tolist()), 4)
    covariance = np.cov(x.T, bias=True)
    largest = np.linalg.eigvalsh(covariance)[::-1]
    held = min(4, int((largest > 1e-9 * largest[0]).sum()))
    assert np.allclose(fitted.variances, largest[:held], rtol=1e-12)
    assert np.abs(covariance @ fitted.components.T - fitted.components.T * fitted.variances).max() < 1e-10 * largest[0]
    assert np.isclose(fitted.total_variance, np.trace(covariance)) and fitted.identity_error < 1e-10
    row = whiten(frame(spark, x[:1].tolist()), "x", fitted).first()
    assert np.allclose(row.whitened, (x[0] - x.mean(axis=0)) @ fitted.components.T / np.sqrt(fitted.variances))
    assert int(row.deviation) == sum((len(x) * int(c) - int(s)) ** 2 for c, s in zip(x[0], x.sum(axis=0)))


def test_tables_without_variance(spark):
    for vectors in ([], [[5, 7]], [[5, 7]] * 3):
        rows = frame(spark, vectors)
        fitted = fit_whitening(distinct_vectors(rows), 4)
        assert len(fitted.variances) == 0
        assert [(r.whitened, r.deviation) for r in whiten(rows, "x", fitted).collect()] == [([], 0)] * len(vectors)


def test_job_skips_unusable_vectors(spark, scratch):
    inf, nan = float("inf"), float("nan")
    good = [[0.5, -0.001], [0.25, 1.0], [0.25, 1.0], [-1.5, 0.75]]
    bad = [None, [None, 1.0], [nan, 1.0], [inf, 0.0], [0.0, -inf]]
    rows = list(enumerate(good + bad))
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = jobs.whitening_job(spark, scratch)
    assert sorted((r.vec_id, r.component) for r in found.collect()) == [(v, c) for v in range(4) for c in (1, 2)]
    assert {r.n for r in found.collect()} == {3}
    x = np.array([[128, -1], [64, 256], [-384, 192]])
    assert found.where("vec_id = 0").first().deviation == ((3 * x[0] - x.sum(axis=0)) ** 2).sum()
    shares = found.groupBy("component").agg(F.first("explained").alias("share")).agg(F.sum("share")).first()[0]
    assert np.isclose(shares, 1)
