"""Files the jobs leave behind, checked against the returned rows and brute-force Python."""

import glob
import json
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from postsift.plans import learning, postings, scores


def _only_run(out_dir: str) -> str:
    runs = sorted(glob.glob(os.path.join(out_dir, "*")))
    assert len(runs) == 1, runs
    return runs[0]


def _record(path: str) -> dict:
    lines = [ln for f in sorted(glob.glob(os.path.join(path, "part-*"))) for ln in open(f) if ln.strip()]
    assert len(lines) == 1
    return json.loads(lines[0])


def _csv_rows(path: str) -> list[tuple[int, int]]:
    rows = []
    for f in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        for ln in open(f):
            a, b = ln.strip().split(",")
            rows.append((int(a), int(b)))
    return rows


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="job-out-")


def test_validation_writes_labelled_set_and_quarantine(spark, odd, out_dir):
    status = postings.validate_labelled_posts(spark, odd, out_dir).toPandas()
    run = _only_run(out_dir)
    labelled = spark.read.parquet(f"{run}/labelled").toPandas()
    quarantine = spark.read.parquet(f"{run}/quarantine").toPandas()
    raw = pd.read_parquet(f"{odd}/train_posts.parquet")
    assert len(status) == len(raw)
    ok_ids = sorted(status.loc[status.status == "ok", "id"])
    assert sorted(labelled.id) == ok_ids and labelled.id.is_unique
    assert len(quarantine) == (status.status != "ok").sum()
    assert sorted(quarantine.status.unique()) == sorted(status.loc[status.status != "ok", "status"].unique())
    # The accepted row of an id is its latest export.
    latest = raw.groupby("id").posted_at.max().dt.tz_convert("UTC").dt.tz_localize(None)
    kept = pd.to_datetime(labelled.posted_at)
    kept = kept.dt.tz_convert("UTC").dt.tz_localize(None) if kept.dt.tz is not None else kept
    assert all(latest[i] == t for i, t in zip(labelled.id, kept))


def test_fold_table_written_by_fold_with_report(spark, sf001, out_dir):
    folds = postings.prepare_folds(spark, sf001, out_dir).toPandas()
    run = _only_run(out_dir)
    assert sorted(os.path.basename(p) for p in glob.glob(f"{run}/folds/fold=*")) == [f"fold={i}" for i in range(4)]
    report = spark.read.parquet(f"{run}/fold_report").toPandas()
    counts = folds.groupby(["fold", "jobflag"]).size()
    for r in report.itertuples():
        assert r.n == counts.get((r.fold, r.jobflag), 0)
    assert report.n.sum() == len(folds)


def test_store_reports_match_brute_force(spark, odd, out_dir):
    loaded = scores.load_prediction_store(spark, odd, out_dir)
    run = _only_run(out_dir)
    raw = pd.read_parquet(f"{odd}/predictions.parquet")
    raw["good"] = raw.probs.map(lambda p: p is not None and len(p) == 4)
    report = spark.read.parquet(f"{run}/store_report").toPandas().set_index(["model", "run", "split"])
    for key, g in raw.groupby(["model", "run", "split"]):
        per_id = g.groupby("id").good.sum()
        r = report.loc[key]
        assert r.n_kept == (per_id > 0).sum()
        assert r.n_repeats == (per_id - 1).clip(lower=0).sum()
        assert r.n_failed == (~g.good).sum()
    assert report.n_kept.sum() == loaded.count()
    test_ids = set(pd.read_parquet(f"{odd}/test_posts.parquet").id)
    missing = spark.read.parquet(f"{run}/missing_test_ids").toPandas()
    good_test = raw[raw.good & (raw.split == "test")]
    want = {(m, r, i) for (m, r), g in good_test.groupby(["model", "run"]) for i in test_ids - set(g.id)}
    assert set(zip(missing.model, missing.run, missing.id)) == want


def test_missing_oof_ids_match_brute_force(spark, odd, out_dir):
    rows = scores.assemble_oof(spark, odd, out_dir).toPandas()
    run = _only_run(out_dir)
    labelled = set(postings.labelled_set(spark, odd).toPandas().id)
    missing = spark.read.parquet(f"{run}/missing_oof_ids").toPandas()
    want = {(m, i) for m, g in rows.groupby("model") for i in labelled - set(g.id)}
    assert set(zip(missing.model, missing.id)) == want


def test_blend_records_hold_the_returned_weights(spark, sf001, out_dir):
    f1 = scores.blend_ensemble(spark, sf001, out_dir=out_dir).toPandas()
    rec = _record(f"{_only_run(out_dir)}/result")
    assert rec["models"] == list(f1.model) and rec["objective"] == "F1" and rec["method"]
    assert rec["weights"] == pytest.approx(list(f1.weight)) and rec["score"] == pytest.approx(f1.score[0])
    other = tempfile.mkdtemp(prefix="job-out-")
    ll = scores.blend_weights_logloss(spark, sf001, out_dir=other).toPandas()
    rec = _record(f"{_only_run(other)}/result")
    assert rec["objective"] == "CE" and rec["objective_value"] == pytest.approx(ll.objective[0])
    assert sum(rec["weights"]) == pytest.approx(1.0, abs=1e-9)


def test_submission_csv_is_sorted_without_header(spark, sf001, out_dir):
    blended = scores.blend_submission(spark, sf001, out_dir=out_dir).select("id", "label").toPandas()
    rows = _csv_rows(f"{_only_run(out_dir)}/submission")
    assert rows == sorted(zip(blended.id, blended.label))
    assert [r[0] for r in rows] == sorted(r[0] for r in rows)


def test_training_stores_models_metrics_and_scores(spark, tiny, out_dir):
    oof = learning.train_cross_validated(spark, tiny, out_dir)
    run = _only_run(out_dir)
    assert sorted(os.listdir(f"{run}/models")) == ["0", "1", "2", "3", "A"]
    log = spark.read.parquet(f"{run}/metric_log").toPandas()
    assert set(log.run) == {"0", "1", "2", "3", "A"}
    assert set(log.loc[log.run == "A", "name"]) == {"train_loss"}
    stored = spark.read.parquet(f"{run}/predictions").where(F.col("split") == "valid")
    assert stored.count() == oof.count() == oof.select("id").distinct().count()
    per_fold = log[log.name == "valid_f1"].set_index("run").value
    rec = _record(f"{run}/cv_score")
    assert rec["cv_f1"] == pytest.approx(per_fold.mean())
    # Scoring the test postings with the stored models reads them back.
    sub_dir = tempfile.mkdtemp(prefix="job-out-")
    sub = learning.predict_test_submission(spark, tiny, model_dir=run, out_dir=sub_dir).toPandas()
    test_ids = pd.read_parquet(f"{tiny}/test_posts.parquet").id
    assert sorted(sub.id) == sorted(test_ids) and sub.label.between(1, 4).all()
    sub_run = _only_run(sub_dir)
    assert _csv_rows(f"{sub_run}/submission") == sorted(zip(sub.id, sub.label))
    store = spark.read.parquet(f"{sub_run}/predictions").toPandas()
    assert set(store.run) == {"0", "1", "2", "3", "A", "avg"}


def test_outputs_never_replace_an_existing_folder(spark, out_dir):
    from postsift.session import materialize, run_folder
    first, second = run_folder(spark, "job", out_dir), run_folder(spark, "job", out_dir)
    assert first != second
    df = spark.range(3)
    assert materialize(df, f"{first}/t").count() == 3
    with pytest.raises(Exception):
        materialize(df, f"{first}/t")
    assert spark.read.parquet(f"{first}/t").count() == 3
