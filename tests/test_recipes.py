"""Full training runs, the store that runs share, and blends with stored models."""

import glob
import json
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from postsift.operators import augment, embed, language
from postsift.operators.folds import run_names
from postsift.plans import learning, recipes, scores
from postsift.sources import tables
from postsift.sources.runs import STORE_SETTING, added_rows


@pytest.fixture
def store(spark, tmp_path):
    spark.conf.set(STORE_SETTING, str(tmp_path / "store"))
    yield tmp_path / "store"
    spark.conf.unset(STORE_SETTING)


def one_file(pattern):
    found = glob.glob(str(pattern))
    assert len(found) == 1
    return found[0]


def test_full_recipe_blend_and_shared_store(spark, tiny, store, tmp_path):
    stored_before = tables.predictions(spark, tiny).count()
    own = recipes.train_full_recipe(spark, tiny, str(tmp_path / "run"))
    rows = own.toPandas()
    labelled = scores.labelled_set(spark, tiny).select("id", "jobflag").toPandas().set_index("id").jobflag
    test_ids = pd.read_parquet(f"{tiny}/test_posts.parquet").id
    valid = rows[rows.split == "valid"]
    assert sorted(valid.id) == sorted(labelled.index) and set(valid.run) <= set("0123")
    assert all(sorted(own_rows.id) == sorted(test_ids) for _, own_rows in rows[rows.split == "test"].groupby("run"))
    assert set(rows[rows.split == "test"].run) == {"0", "1", "2", "3", "A"}
    probs = np.stack(rows.probs)
    assert (probs >= 0).all() and np.allclose(probs.sum(axis=1), 1, atol=1e-9, rtol=0)

    def f1(pred):
        truth = labelled[valid.id].to_numpy()
        return np.mean([2 * np.sum((truth == c) & (pred == c)) / max(1, np.sum(truth == c) + np.sum(pred == c)) for c in set(truth) | set(pred)])
    assert f1(np.stack(valid.probs).argmax(axis=1) + 1) > f1(np.full(len(valid), labelled.mode()[0]))

    # The run has been added to the store, which score jobs now read.
    assert tables.predictions(spark, tiny).count() == stored_before + len(rows)
    board = scores.model_leaderboard(spark, tiny).toPandas().set_index("model")
    assert board.loc["own", "coverage"] == 1 and board.loc["own", "has_all_run"]

    blend = recipes.ensemble_submission(spark, tiny, own=own, out_dir=str(tmp_path / "blend")).toPandas()
    assert sorted(blend.id) == sorted(test_ids)
    record = json.loads(open(one_file(tmp_path / "blend/*/result/part*")).read())
    assert record["models"][0] == "own" and sum(record["weights"]) == pytest.approx(1)
    averaged = scores.average_folds(spark, tiny).toPandas()
    by_model = {m: dict(zip(r.id, r.probs)) for m, r in averaged.groupby("model")}
    for row in blend.itertuples():
        parts = [w * np.array(by_model[m].get(row.id, [0] * 4)) for m, w in zip(record["models"], record["weights"])]
        assert np.allclose(row.probs, sum(parts), atol=1e-9) and row.label == np.argmax(row.probs) + 1
        assert np.allclose(row.own_probs, by_model["own"][row.id], atol=1e-9)


def test_runs_add_to_one_log_and_half_runs_stay_unseen(spark, tiny, store, tmp_path):
    before = tables.metric_log(spark, tiny)
    n = before.count()
    first = learning.train_metric_log(spark, tiny, str(tmp_path / "a")).toPandas()
    assert len(first) == 17 and first.value.notna().all() and set(first.epoch) == {0}
    learning.train_metric_log(spark, tiny, str(tmp_path / "b"))
    assert tables.metric_log(spark, tiny).count() == n + 34
    # Rows without a note that their run is complete.
    before.limit(5).write.parquet(f"{store}/metric_log/addition=run-half")
    assert tables.metric_log(spark, tiny).count() == n + 34
    spark.conf.unset(STORE_SETTING)
    assert tables.metric_log(spark, tiny).count() == n


def test_store_without_runs(spark, tiny, store):
    table = tables.predictions(spark, tiny)
    assert added_rows(table, "predictions").count() == 0 and table.count() > 0


def vectors(spark, folds, texts, k=2):
    rows = spark.createDataFrame([(i, f, t) for i, (f, t) in enumerate(zip(folds, texts))], "id long, fold int, tokens array<string>")
    rows = rows.withColumn("words", embed.word_hashes(F.col("tokens"))).drop("tokens")
    tables_ = embed.run_tables(embed.fold_sums(rows), k)
    got = embed.posting_vectors(rows.withColumn("runs", F.lit(run_names(k))), tables_).collect()
    return {(r["id"], r["run"]): np.array(r["vector"]) for r in got}


def test_vectors_learn_from_the_training_side_only(spark):
    texts = [["data", "model"], ["data", "server"], ["desk", "model", "model"], ["paper"], []] * 3
    folds = [i % 2 for i in range(len(texts))]
    got = vectors(spark, folds, texts)
    assert len(got) == 3 * len(texts) and all(len(v) == embed.SIZE for v in got.values())
    assert not got[4, "A"].any()  # no words
    # Other held-out texts change neither the run's words nor the vectors of its training rows.
    changed = vectors(spark, folds, [t if f == 1 else [*t, "new", "data"] for f, t in zip(folds, texts)])
    for i, f in enumerate(folds):
        if f == 1:
            assert np.allclose(got[i, "0"], changed[i, "0"]) and (not texts[i] or texts[i] == ["paper"] or not np.allclose(got[i, "A"], changed[i, "A"]))


def test_each_run_is_balanced_by_itself(spark):
    rows = [(i, 1 + (i % 7 == 0) + (i % 11 == 0), i % 4) for i in range(200)]
    folds = spark.createDataFrame(rows, "id long, jobflag int, fold int")
    got = recipes.balanced_training_rows(folds).toPandas().explode("runs")
    for run in run_names(4):
        side = pd.Series([y for _, y, f in rows if str(f) != run]).value_counts()
        assert (got[got.runs == run].jobflag.value_counts() == side.max()).all()


def test_masked_words_are_those_of_the_encoding(spark):
    words = list(range(100, 140))
    row = spark.createDataFrame([(7, 2, words)], "id long, copy int, words array<int>")
    left = row.select(augment.masked_words(F.col("words"), 0.25)).first()[0]
    encoded = row.select("id", "copy", F.concat(F.array(F.lit(2)), "words", F.array(F.lit(3)), F.array_repeat(F.lit(0), 470)).alias("input_ids"),
                         F.concat(F.array_repeat(F.lit(1), 42), F.array_repeat(F.lit(0), 470)).alias("attention_mask"))
    masked = augment.mask_tokens(encoded, 0.25).first()["input_ids"][1:41]
    assert sorted(left) == [w for w, m in zip(words, masked) if m == w] and len(left) == 30


def test_a_run_without_some_class_keeps_the_places_of_all(spark):
    rows = [(run, y, [float(y == c) + i / 100 for c in (1, 2, 3)]) for run, classes in (("0", (1, 3)), ("1", (2,)), ("2", (1, 2, 3, 4)))
            for y in classes for i in range(6)]
    data = spark.createDataFrame(rows, "run string, jobflag int, vector array<double>")
    got = recipes.score_vectors(data.unionByName(spark.createDataFrame([("3", 1, [0.0, 0.0, 0.0])], data.schema)), recipes.fit_vectors(data))
    for r in got.collect():
        assert len(r["probs"]) == 4 and sum(r["probs"]) == pytest.approx(1, abs=1e-9)
        assert r["run"] == "3" and r["probs"] == [0.25] * 4 or np.argmax(r["probs"]) == r["jobflag"] - 1


def test_hidden_words_are_guessed_from_their_neighbours(spark):
    texts = [[5, 6, 7], [5, 6, 7, 8], [9, 5, 6], [8, 8], []] * 4
    size, vocabulary = 8, 12

    def encode(t):
        return [2, *t, 3] + [0] * (size - 2 - len(t)), [1] * (len(t) + 2) + [0] * (size - 2 - len(t))
    rows = [(i % 2, *encode(t)) for i, t in enumerate(texts)]
    pairs, tokens = language.train(spark.createDataFrame(rows, "fold int, input_ids array<int>, attention_mask array<int>"), 2)
    # Two hidden words: one known, between known neighbours, and one that no text has, next to another hidden one.
    hidden = [("0", [2, 5, 4, 7, 3], [-100, -100, 6, -100, -100]), ("0", [2, 4, 4, 3, 0], [-100, 11, -100, -100, -100])]
    masked = spark.createDataFrame(hidden, "run string, input_ids array<int>, labels array<int>")
    got = language.fill_in_loss(language.hidden_tokens(masked), pairs, tokens, vocabulary).first()

    train = [[2, *t, 3] for i, t in enumerate(texts) if i % 2 != 0]
    seen = Counter(p for t in train for p in zip(t, t[1:]))
    counts = Counter(w for t in train for w in t[1:-1])
    frequency = {w: (counts[w] + 1) / (counts.total() + vocabulary) for w in range(vocabulary)}

    def share(context, at, word):
        own = {p[1 - at]: n for p, n in seen.items() if p[at] == context}
        if not own:
            return frequency[word]
        return (max(own.get(word, 0) - 0.75, 0) + 0.75 * len(own) * frequency[word]) / sum(own.values())
    probs = [{w: (share(a, 0, w) + share(b, 1, w)) / 2 for w in range(vocabulary)} for a, b in ((5, 7), (2, 4))]
    assert all(sum(p.values()) == pytest.approx(1) for p in probs)
    assert got["n_masked"] == 2 and got["loss"] == pytest.approx(-np.mean(np.log([probs[0][6], probs[1][11]])))
    assert got["loss_frequency"] == pytest.approx(-np.mean(np.log([frequency[6], frequency[11]])))


def test_language_models_beat_word_frequency(spark, tiny):
    got = learning.evaluate_language_model(spark, tiny).toPandas()
    assert sorted(got.run) == ["0", "1", "2", "3"] and (got.n_masked > 0).all() and np.isfinite(got.loss).all()
    assert (got.loss < got.loss_frequency).all()


def test_vectors_of_many_words_are_made_in_pieces():
    postings = pd.DataFrame({"id": range(60), "words": [np.arange(k % 7 * 10) for k in range(60)]})
    parts = list(embed.pieces(postings, 100))
    assert [i for part in parts for i in part["id"]] == list(range(60))
    assert len(parts) > 10 and max(part["words"].map(len).sum() for part in parts) < 100 + 60
    assert not list(embed.pieces(postings[:0]))


def test_rows_are_made_once_to_score_all_runs(spark):
    made = spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            made.add(len(frame))
            yield frame

    rows = spark.createDataFrame([(run, 1, [0.0, 1.0]) for run in run_names(4)], "run string, jobflag int, vector array<double>")
    assert len(recipes.score_vectors(rows.mapInPandas(count, rows.schema), {}).collect()) == 5 and made.value == 5


def test_vectors_keep_missing_and_very_long_ids(spark):
    ids = [None, (1 << 60) + 1, 3]
    rows = spark.createDataFrame([(i, n, [n, 7], ["0", "A"] if n else ["A"]) for n, i in enumerate(ids)],
                                 "id long, fold int, words array<long>, runs array<string>")
    got = embed.posting_vectors(rows, embed.run_tables(embed.fold_sums(rows), 2)).collect()
    assert {(r["id"], r["run"]) for r in got} == {(i, "A") for i in ids} | {(i, "0") for i in ids[1:]} and len(got) == 5
