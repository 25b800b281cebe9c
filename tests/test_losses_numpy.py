"""Row losses restated with NumPy on 20 rows made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from postsift.functions import losses


def _rows(rng):
    p = rng.dirichlet(np.ones(4), size=20)
    p[0] = [0.0, 1.0, 0.0, 0.0]
    y = rng.integers(0, 4, size=20)
    y[0] = 0
    w = np.array([0.5, 1.5, 2.0, 0.75])
    return p, y, w


def test_losses_match_numpy(spark):
    rng = np.random.default_rng(7)
    p, y, w = _rows(rng)
    rows = [(i, [float(x) for x in p[i]], int(y[i]), float(w[y[i]])) for i in range(20)]
    df = spark.createDataFrame(rows, "i int, probs array<double>, y int, w double") \
        .withColumn("p_t", F.element_at("probs", F.col("y") + 1))
    got = df.select(
        "i", losses.cross_entropy(F.col("p_t")).alias("ce"), losses.cross_entropy(F.col("p_t"), F.col("w")).alias("wce"),
        losses.focal(F.col("p_t"), 2.0).alias("fl"), losses.focal_smoothed(F.col("probs"), F.col("y"), 2.0, 0.1)
        .alias("sfl"), losses.focal_smoothed(F.col("probs"), F.col("y"), 2.0, 0.0).alias("sfl0"),
        losses.focal(F.col("p_t"), 0.0).alias("fl0"), losses.dice(F.col("p_t"), 2.0, 1.0).alias("dl")
    ).orderBy("i").collect()
    with np.errstate(divide="ignore"):
        pt = p[np.arange(20), y]
        ce = -np.log(pt)
        fl = (1 - pt) ** 2 * ce
        logp = np.log(p)
        smooth = np.full((20, 4), 0.1 / 3)
        smooth[np.arange(20), y] = 0.9
        mod = np.ones((20, 4))
        mod[np.arange(20), y] = (1 - pt) ** 2
        sfl = -np.sum(np.where(smooth > 0, smooth * mod * logp, 0.0), axis=1)
        q = (1 - pt) ** 2 * pt
        dl = 1 - (2 * q + 1) / (q + 1 + 1)
    for i, r in enumerate(got):
        assert np.isclose(r["ce"], ce[i]) or (np.isinf(ce[i]) and np.isinf(r["ce"]))
        assert np.isclose(r["wce"], w[y[i]] * ce[i]) or np.isinf(ce[i])
        assert np.isclose(r["fl"], fl[i]) or np.isinf(fl[i])
        assert np.isclose(r["sfl"], sfl[i]) or (np.isinf(sfl[i]) and np.isinf(r["sfl"]))
        assert np.isclose(r["fl0"], r["ce"]) or np.isinf(r["ce"])
        assert np.isclose(r["sfl0"], r["fl"]) or np.isinf(r["fl"])
        assert np.isclose(r["dl"], dl[i]) and 0 <= r["dl"] < 1


def test_coupled_focal_is_product_of_means():
    rng = np.random.default_rng(3)
    pt = rng.uniform(0.05, 0.95, size=16)
    a, b = (1 - pt) ** 2, -np.log(pt)
    coupled = np.mean(a[:, None] * b[None, :])
    assert np.isclose(coupled, a.mean() * b.mean())
    assert not np.isclose(coupled, np.mean(a * b))


def test_unknown_loss_name_is_an_error():
    import pytest
    with pytest.raises(ValueError):
        losses.loss_by_name("nope")
    assert losses.loss_by_name("CEL") is losses.cross_entropy
