"""Jobs on the prediction store: loading, out-of-fold scores, fold averages and blends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.operators import blend as blend_ops
from postsift.operators import metrics as m
from postsift.operators import store as st
from postsift.operators import weights as weight_ops
from postsift.plans import sql_parts as sp
from postsift.plans.postings import labelled_set
from postsift.session import materialize, run_folder
from postsift.sources import sinks, tables

BLEND_MODELS = list(blend_ops.DEFAULT_BLEND)
SUBMISSION_BLEND = {
    "acme/encoder-large_bs8_FL": 0.5,
    "lingo-xl_bs4_FL_awp": 0.3,
    "encoder-v3-large_bs8_FL_mlm": 0.2,
}
PSEUDO_LABEL_MODEL = "acme/encoder-large_bs8_FL"
PSEUDO_LABEL_THRESHOLD = 0.9


def store(spark: SparkSession, table_dir: str) -> DataFrame:
    return st.load_prediction_store(tables.predictions(spark, table_dir))


def oof(spark: SparkSession, table_dir: str) -> DataFrame:
    return st.assemble_oof(store(spark, table_dir), labelled_set(spark, table_dir))


def load_prediction_store(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Restart-safe load: one row per (model, run, split, id) with four probabilities.

    The loaded store is written to a new run folder (`store`, partitioned by
    model and split) and returned from there; next to it go `store_report`
    (per model, run and split: rows kept, repeats dropped, failed rows dropped)
    and `missing_test_ids` (model, run, id of every test id a run lacks).
    """
    run = run_folder(spark, "load_prediction_store", out_dir)
    raw = tables.predictions(spark, table_dir)
    sinks.write_table(st.store_report(raw), f"{run}/store_report")
    loaded = materialize(st.load_prediction_store(raw), f"{run}/store", ("model", "split"))
    loaded = loaded.select(*st.STORE_KEY, "probs", "written_at")
    test_ids = tables.test_posts(spark, table_dir).select("id")
    sinks.write_table(st.missing_test_ids(loaded, test_ids, raw), f"{run}/missing_test_ids")
    return loaded


def store_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows kept, repeated and failed per model, run and split of the stored predictions."""
    return st.store_report(tables.predictions(spark, table_dir))


def missing_test_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    """Test postings that a model's run must score again."""
    return st.missing_test_ids(store(spark, table_dir), tables.test_posts(spark, table_dir).select("id"),
                               tables.predictions(spark, table_dir))


def missing_oof_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    """Accepted labelled postings for which a model has no out-of-fold row."""
    return st.missing_oof_ids(oof(spark, table_dir), labelled_set(spark, table_dir), tables.predictions(spark, table_dir))


def softmax_logits(spark: SparkSession, table_dir: str) -> DataFrame:
    return st.softmax_logits(store(spark, table_dir))


def argmax_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    return st.argmax_labels(store(spark, table_dir))


def average_folds(spark: SparkSession, table_dir: str) -> DataFrame:
    return st.average_folds(store(spark, table_dir))


def align_models(spark: SparkSession, table_dir: str) -> DataFrame:
    return st.align_models(store(spark, table_dir), labelled_set(spark, table_dir))


def assemble_oof(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """One out-of-fold row per (model, id of L), written to a new run folder.

    Next to it, `missing_oof_ids` lists per model the ids of L without an
    out-of-fold row.
    """
    run = run_folder(spark, "assemble_oof", out_dir)
    rows = materialize(oof(spark, table_dir), f"{run}/oof")
    sinks.write_table(st.missing_oof_ids(rows, labelled_set(spark, table_dir),
                                         tables.predictions(spark, table_dir)), f"{run}/missing_oof_ids")
    return rows


def confusion_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    return m.confusion_matrix(oof(spark, table_dir))


def confusion_rate(spark: SparkSession, table_dir: str) -> DataFrame:
    return m.confusion_rate(m.confusion_matrix(oof(spark, table_dir)))


def label_transition_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    return m.label_transition(m.confusion_matrix(oof(spark, table_dir)))


def accuracy_by_model(spark: SparkSession, table_dir: str) -> DataFrame:
    return m.accuracy_by_model(oof(spark, table_dir))


def per_class_f1(spark: SparkSession, table_dir: str) -> DataFrame:
    return m.per_class_f1(m.confusion_matrix(oof(spark, table_dir)))


def macro_f1_by_model(spark: SparkSession, table_dir: str) -> DataFrame:
    return m.macro_f1_by_model(oof(spark, table_dir))


def cv_macro_f1(spark: SparkSession, table_dir: str) -> DataFrame:
    return m.cv_macro_f1(oof(spark, table_dir))


def batch_mean_metric(spark: SparkSession, table_dir: str) -> DataFrame:
    return m.batch_mean_metric(oof(spark, table_dir))


def probability_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    return m.probability_histogram(oof(spark, table_dir))


def _all_rows_class_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    return weight_ops.all_rows_weights(labelled_set(spark, table_dir))


def log_loss(spark: SparkSession, table_dir: str) -> DataFrame:
    labelled = labelled_set(spark, table_dir)
    return m.log_loss_by_model(oof(spark, table_dir), weight_ops.all_rows_weights(labelled))


def cross_entropy(spark: SparkSession, table_dir: str) -> DataFrame:
    return m.cross_entropy_by_model(oof(spark, table_dir), _all_rows_class_weights(spark, table_dir))


def focal_loss(spark: SparkSession, table_dir: str) -> DataFrame:
    return m.focal_by_model(oof(spark, table_dir), 2.0)


def focal_loss_coupled(spark: SparkSession, table_dir: str) -> DataFrame:
    return m.focal_loss_coupled(oof(spark, table_dir), 2.0, 16)


def focal_loss_smoothed(spark: SparkSession, table_dir: str) -> DataFrame:
    return m.focal_smoothed_by_model(oof(spark, table_dir), 2.0, 0.1)


def dice_loss(spark: SparkSession, table_dir: str) -> DataFrame:
    return m.dice_by_model(oof(spark, table_dir), 2.0, 1.0)


def loss_by_row(spark: SparkSession, table_dir: str) -> DataFrame:
    return m.loss_by_row(oof(spark, table_dir), _all_rows_class_weights(spark, table_dir))


def model_leaderboard(spark: SparkSession, table_dir: str) -> DataFrame:
    """Models ranked by cross-validated macro F1, with accuracy, log loss, coverage and run A."""
    sizes = labelled_set(spark, table_dir).groupBy("jobflag").agg(F.count(F.lit(1)).alias("n")).collect()
    board = m.leaderboard(oof(spark, table_dir), {r["jobflag"]: r["n"] for r in sizes})
    has_a = (tables.predictions(spark, table_dir).where((F.col("split") == "test") & (F.col("run") == st.ALL_RUN) & st.usable(F.col("probs")))
             .select("model").distinct().withColumn("has_all_run", F.lit(True)))
    rank = F.row_number().over(Window.orderBy(F.col("cv_f1").desc(), F.col("model").asc()))
    return board.join(has_a, "model", "left").select(
        "model", "n_folds", "coverage", "cv_f1", "pooled_f1", "accuracy", "log_loss",
        F.coalesce("has_all_run", F.lit(False)).alias("has_all_run"), rank.cast("int").alias("rank"))


def model_agreement(spark: SparkSession, table_dir: str) -> DataFrame:
    return m.model_agreement(oof(spark, table_dir))


def predicted_class_shares(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predicted class shares per model on out-of-fold and fold-averaged test rows."""
    valid = oof(spark, table_dir).select("model", F.lit("valid").alias("split"), "pred", "jobflag")
    test = average_folds(spark, table_dir).select("model", F.lit("test").alias("split"), "pred",
                                                  F.lit(None).cast("int").alias("jobflag"))
    rows = valid.unionByName(test)
    preds = rows.groupBy("model", "split", F.col("pred").alias("cls")).agg(F.count(F.lit(1)).alias("n_pred"))
    truth = rows.where(F.col("split") == "valid").groupBy("model", F.col("jobflag").alias("cls")) \
        .agg(F.count(F.lit(1)).alias("n_true"))
    totals = rows.groupBy("model", "split").agg(F.count(F.lit(1)).alias("n_rows"))
    grid = totals.select("model", "split", "n_rows", F.explode(F.array(*[F.lit(c) for c in m.CLASSES])).alias("cls"))
    valid_total = totals.where(F.col("split") == "valid").select("model", F.col("n_rows").alias("n_valid"))
    out = (grid.join(preds, ["model", "split", "cls"], "left")
           .join(truth.withColumn("split", F.lit("valid")), ["model", "split", "cls"], "left")
           .join(valid_total, "model", "left"))
    return out.select(
        "model", "split", F.col("cls").alias("jobflag"),
        F.coalesce("n_pred", F.lit(0)).cast("long").alias("n_pred"),
        (F.coalesce("n_pred", F.lit(0)) / F.col("n_rows")).alias("share_pred"),
        F.when(F.col("split") == "valid", F.coalesce("n_true", F.lit(0)) / F.col("n_valid")).cast("double")
        .alias("share_true"))


def hardest_texts(spark: SparkSession, table_dir: str, k: int = 100) -> DataFrame:
    """Per model the k labelled postings with the lowest probability of the true class."""
    rows = oof(spark, table_dir)
    top = m.top_k_per_group(rows, ["model"], [F.col("p_true").asc(), F.col("id").asc()], k)
    text = labelled_set(spark, table_dir).select("id", "description")
    return top.join(text, "id").select("model", F.col("rank").cast("int"), "id", "jobflag", "p_true", "pred",
                                       "description")


def misclassified_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = oof(spark, table_dir).where(F.col("pred") != F.col("jobflag"))
    names = tables.class_names(spark, table_dir)
    true_code = names.select(F.col("jobflag"), F.col("code").alias("true_code"))
    pred_code = names.select(F.col("jobflag").alias("pred"), F.col("code").alias("pred_code"))
    return (rows.join(F.broadcast(true_code), "jobflag", "left").join(F.broadcast(pred_code), "pred", "left")
            .select("model", "id", "true_code", "pred_code", "p_true", F.array_max("probs").alias("p_pred")))


def pseudo_labels(spark: SparkSession, table_dir: str, model: str = PSEUDO_LABEL_MODEL,
                  threshold: float = PSEUDO_LABEL_THRESHOLD) -> DataFrame:
    """Confident fold-averaged test predictions of one model as extra labelled postings."""
    avg = average_folds(spark, table_dir).where(F.col("model") == model)
    confident = avg.select("id", F.col("pred").alias("jobflag"), F.array_max("probs").alias("confidence")) \
        .where(F.col("confidence") >= threshold)
    test = tables.test_posts(spark, table_dir).where(F.col("description").isNotNull()) \
        .dropDuplicates(["id"]).select("id", "description")
    return confident.join(test, "id").select("id", "jobflag", "confidence", "description")


def blend_probs(spark: SparkSession, table_dir: str) -> DataFrame:
    return blend_ops.blend_probs(oof(spark, table_dir), blend_ops.DEFAULT_BLEND)


def score_blends(spark: SparkSession, table_dir: str) -> DataFrame:
    return blend_ops.score_blends(oof(spark, table_dir), BLEND_MODELS, 0.1)


RESULT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
])


def blend_ensemble(spark: SparkSession, table_dir: str, models: list[str] | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Blend weights maximising out-of-fold macro F1 over the listed models.

    The result record (models, objective, method, weights, score) is written
    as JSON to a new run folder.
    """
    models = models or BLEND_MODELS
    weights, score = blend_ops.search_weights_f1(oof(spark, table_dir), models)
    record = {"models": models, "objective": "F1", "method": blend_ops.F1_SEARCH_METHOD,
              "weights": [float(w) for w in weights], "score": float(score)}
    sinks.write_result_record(spark, record, f"{run_folder(spark, 'blend_ensemble', out_dir)}/result")
    return spark.createDataFrame([(mo, float(w), float(score)) for mo, w in zip(models, weights)], RESULT_SCHEMA)


def blend_weights_logloss(spark: SparkSession, table_dir: str, models: list[str] | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Blend weights minimising the class-balanced log loss over the listed models.

    The result record (models, objective, method, weights, objective value) is
    written as JSON to a new run folder.
    """
    models = models or BLEND_MODELS
    labelled = labelled_set(spark, table_dir)
    weights, objective = blend_ops.search_weights_logloss(
        oof(spark, table_dir), models, weight_ops.sample_weights(labelled))
    record = {"models": models, "objective": "CE", "method": blend_ops.LOGLOSS_SEARCH_METHOD,
              "weights": [float(w) for w in weights], "objective_value": objective}
    sinks.write_result_record(spark, record, f"{run_folder(spark, 'blend_weights_logloss', out_dir)}/result")
    schema = T.StructType([T.StructField("model", T.StringType()), T.StructField("weight", T.DoubleType()),
                           T.StructField("objective", T.DoubleType())])
    return spark.createDataFrame([(mo, float(w), objective) for mo, w in zip(models, weights)], schema)


def blend_submission(spark: SparkSession, table_dir: str, weights: dict[str, float] | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Blend of fold-averaged test probabilities; the submission CSV (id, label by id) goes to a new run folder."""
    run = run_folder(spark, "blend_submission", out_dir)
    blended = materialize(blend_ops.blend_submission(average_folds(spark, table_dir), weights or SUBMISSION_BLEND),
                          f"{run}/blend")
    sinks.write_submission(blended, f"{run}/submission")
    return blended


# SQL statements (DuckDB, tables as views) stating what the jobs above return.

LOAD_PREDICTION_STORE_SQL = "WITH " + sp.STORE_CTE + "\nSELECT model, run, split, id, probs, written_at FROM store"

ARGMAX_LABELS_SQL = "WITH " + sp.STORE_CTE + """
SELECT model, run, split, id, CAST(list_position(probs, list_max(probs)) AS INTEGER) AS pred,
       list_max(probs) AS confidence FROM store
"""

SOFTMAX_LOGITS_SQL = "WITH " + sp.STORE_CTE + """,
z AS (SELECT model, run, split, id, list_transform(probs, lambda p: ln(greatest(p, 1e-15))) AS z FROM store),
e AS (SELECT model, run, split, id, list_transform(z, lambda x: exp(x - list_max(z))) AS e FROM z)
SELECT model, run, split, id, list_transform(e, lambda x: x / list_sum(e)) AS probs FROM e
"""

AVERAGE_FOLDS_SQL = "WITH " + sp.STORE_CTE + """,
t AS (SELECT *, CASE WHEN run = 'A' THEN 2.0 ELSE 1.0 END AS w FROM store WHERE split = 'test'),
a AS (
  SELECT model, id, CAST(count(*) AS INTEGER) AS n_runs,
         [sum(w * probs[1]) / sum(w), sum(w * probs[2]) / sum(w), sum(w * probs[3]) / sum(w),
          sum(w * probs[4]) / sum(w)] AS probs
  FROM t GROUP BY model, id
)
SELECT model, id, n_runs, probs, CAST(list_position(probs, list_max(probs)) AS INTEGER) AS pred FROM a
"""

ALIGN_MODELS_SQL = "WITH " + sp.LABELLED_CTE + "," + sp.STORE_CTE + """,
v AS (SELECT id, count(DISTINCT model) AS n_models FROM store WHERE split = 'valid' GROUP BY id),
m AS (SELECT count(DISTINCT model) AS m FROM store WHERE split = 'valid')
SELECT coalesce(v.id, L.id) AS id, L.jobflag, CAST(coalesce(v.n_models, 0) AS INTEGER) AS n_models,
       coalesce(v.n_models, 0) = (SELECT m FROM m) AND L.jobflag IS NOT NULL AS complete
FROM v FULL OUTER JOIN L ON v.id = L.id
"""

ASSEMBLE_OOF_SQL = "WITH " + sp.OOF_CTE + "\nSELECT model, id, fold, jobflag, probs, pred, p_true, correct FROM oof"

CONFUSION_MATRIX_SQL = "WITH " + sp.CONFUSION_CTE + "\nSELECT model, jobflag, pred, n FROM cm"

CONFUSION_RATE_SQL = "WITH " + sp.CONFUSION_CTE + """
SELECT model, jobflag, pred, n / nullif(sum(n) OVER (PARTITION BY model, jobflag), 0) AS rate FROM cm
"""

LABEL_TRANSITION_SQL = "WITH " + sp.CONFUSION_CTE + """
SELECT model, pred, jobflag, n, n / nullif(sum(n) OVER (PARTITION BY model, pred), 0) AS share FROM cm
"""

ACCURACY_BY_MODEL_SQL = "WITH " + sp.OOF_CTE + """
SELECT model, count(*) AS n, sum(CAST(correct AS BIGINT)) AS n_correct,
       sum(CAST(correct AS BIGINT)) / count(*) AS accuracy FROM oof GROUP BY model
"""

PER_CLASS_F1_SQL = "WITH " + sp.CONFUSION_CTE + """
SELECT model, CAST(jobflag AS INTEGER) AS jobflag, tp, fp, fn,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       CASE WHEN 2*tp + fp + fn = 0 THEN 0.0 ELSE 2.0*tp / (2*tp + fp + fn) END AS f1
FROM pcf
"""

MACRO_F1_BY_MODEL_SQL = "WITH " + sp.CONFUSION_CTE + "\nSELECT model, n_classes, macro_f1 FROM mf1"

# Macro F1 per (model, fold): classes occurring in the fold's truth or prediction.
FOLD_F1_CTE = """
ff AS (
  SELECT model, fold, avg(CASE WHEN 2*tp + fp + fn = 0 THEN 0.0 ELSE 2.0*tp / (2*tp + fp + fn) END) AS f1
  FROM (
    SELECT model, fold, c.cls,
           sum(CASE WHEN jobflag = c.cls AND pred = c.cls THEN 1 ELSE 0 END) AS tp,
           sum(CASE WHEN jobflag <> c.cls AND pred = c.cls THEN 1 ELSE 0 END) AS fp,
           sum(CASE WHEN jobflag = c.cls AND pred <> c.cls THEN 1 ELSE 0 END) AS fn
    FROM oof, (SELECT range AS cls FROM range(1, 5)) c GROUP BY model, fold, c.cls)
  WHERE tp + fp + fn > 0 GROUP BY model, fold
)"""

CV_MACRO_F1_SQL = "WITH " + sp.CONFUSION_CTE + "," + FOLD_F1_CTE + """
SELECT ff.model, CAST(count(*) AS INTEGER) AS n_folds, avg(f1) AS cv_f1, any_value(mf1.macro_f1) AS pooled_f1,
       min(f1) AS f1_min, max(f1) AS f1_max
FROM ff JOIN mf1 USING (model) GROUP BY ff.model
"""

LOG_LOSS_SQL = "WITH " + sp.OOF_CTE + "," + sp.WEIGHTS_CTE + """,
r AS (SELECT oof.model, sw.weight,
             -ln(least(greatest(oof.p_true / list_sum(oof.probs), 1e-15), 1 - 1e-15)) AS nll
      FROM oof JOIN sw USING (id))
SELECT model, count(*) AS n, sum(weight * nll) / sum(weight) AS log_loss, avg(nll) AS log_loss_unweighted
FROM r GROUP BY model
"""

MODEL_LEADERBOARD_SQL = "WITH " + sp.CONFUSION_CTE + "," + FOLD_F1_CTE + "," + sp.WEIGHTS_CTE + """,
cv AS (SELECT model, CAST(count(*) AS INTEGER) AS n_folds, avg(f1) AS cv_f1 FROM ff GROUP BY model),
acc AS (SELECT model, count(*) AS n, avg(CAST(correct AS DOUBLE)) AS accuracy FROM oof GROUP BY model),
ll AS (SELECT oof.model, sum(sw.weight * -ln(least(greatest(oof.p_true / list_sum(oof.probs), 1e-15), 1 - 1e-15)))
              / sum(sw.weight) AS log_loss
       FROM oof JOIN sw USING (id) GROUP BY oof.model),
a AS (SELECT DISTINCT model FROM store WHERE split = 'test' AND run = 'A')
SELECT cv.model, cv.n_folds, acc.n / (SELECT count(*) FROM L) AS coverage, cv.cv_f1, mf1.macro_f1 AS pooled_f1,
       acc.accuracy, ll.log_loss, a.model IS NOT NULL AS has_all_run,
       CAST(row_number() OVER (ORDER BY cv.cv_f1 DESC, cv.model) AS INTEGER) AS rank
FROM cv JOIN acc USING (model) JOIN mf1 USING (model) LEFT JOIN ll USING (model) LEFT JOIN a USING (model)
"""

PREDICTED_CLASS_SHARES_SQL = "WITH " + sp.OOF_CTE + """,
t AS (SELECT model, id, CASE WHEN run = 'A' THEN 2.0 ELSE 1.0 END AS w, probs FROM store WHERE split = 'test'),
avg_probs AS (
  SELECT model, id, [sum(w * probs[1]) / sum(w), sum(w * probs[2]) / sum(w), sum(w * probs[3]) / sum(w),
                     sum(w * probs[4]) / sum(w)] AS probs
  FROM t GROUP BY model, id
),
rows_ AS (
  SELECT model, 'valid' AS split, pred, jobflag FROM oof
  UNION ALL
  SELECT model, 'test' AS split, CAST(list_position(probs, list_max(probs)) AS INTEGER) AS pred, NULL AS jobflag
  FROM avg_probs
),
totals AS (SELECT model, split, count(*) AS n_rows FROM rows_ GROUP BY model, split),
grid AS (SELECT model, split, n_rows, range AS cls FROM totals, range(1, 5))
SELECT g.model, g.split, CAST(g.cls AS INTEGER) AS jobflag,
       (SELECT count(*) FROM rows_ r WHERE r.model = g.model AND r.split = g.split AND r.pred = g.cls) AS n_pred,
       (SELECT count(*) FROM rows_ r WHERE r.model = g.model AND r.split = g.split AND r.pred = g.cls)
         / g.n_rows AS share_pred,
       CASE WHEN g.split = 'valid' THEN
         (SELECT count(*) FROM rows_ r WHERE r.model = g.model AND r.split = 'valid' AND r.jobflag = g.cls)
         / g.n_rows END AS share_true
FROM grid g
"""

CROSS_ENTROPY_SQL = "WITH " + sp.OOF_CTE + "," + sp.WEIGHTS_CTE + f""",
r AS (SELECT oof.model, cw.weight AS w, {sp.CE_ROW} AS ce FROM oof JOIN cw USING (jobflag))
SELECT model, sum(w * ce) AS ce_sum, sum(w * ce) / sum(w) AS ce_mean, avg(ce) AS ce_plain FROM r GROUP BY model
"""

FOCAL_LOSS_SQL = "WITH " + sp.OOF_CTE + f"""
SELECT model, avg({sp.FOCAL_ROW}) AS focal_mean, sum({sp.FOCAL_ROW}) AS focal_sum FROM oof GROUP BY model
"""

FOCAL_LOSS_SMOOTHED_SQL = "WITH " + sp.OOF_CTE + f"""
SELECT model, avg({sp.SMOOTHED_ROW}) AS loss_mean, sum({sp.SMOOTHED_ROW}) AS loss_sum FROM oof GROUP BY model
"""

DICE_LOSS_SQL = "WITH " + sp.OOF_CTE + f"""
SELECT model, avg({sp.DICE_ROW}) AS dice_mean, sum({sp.DICE_ROW}) AS dice_sum FROM oof GROUP BY model
"""

LOSS_BY_ROW_SQL = "WITH " + sp.OOF_CTE + "," + sp.WEIGHTS_CTE + f"""
SELECT oof.model, oof.id, {sp.CE_ROW} AS ce, cw.weight * {sp.CE_ROW} AS ce_weighted, {sp.FOCAL_ROW} AS focal,
       {sp.SMOOTHED_ROW} AS focal_smoothed, {sp.DICE_ROW} AS dice
FROM oof JOIN cw USING (jobflag)
"""

BATCHES_CTE = """
bt AS (SELECT *, CAST((row_number() OVER (PARTITION BY model, fold ORDER BY id) - 1) // 16 AS INTEGER) AS batch
       FROM oof)"""

FOCAL_LOSS_COUPLED_SQL = "WITH " + sp.OOF_CTE + "," + BATCHES_CTE + f"""
SELECT model, fold, batch, CAST(count(*) AS INTEGER) AS n, avg(pow(1 - p_true, 2)) * avg({sp.CE_ROW}) AS loss,
       avg({sp.FOCAL_ROW}) AS loss_per_row
FROM bt GROUP BY model, fold, batch
"""

BATCH_MEAN_METRIC_SQL = "WITH " + sp.CONFUSION_CTE + "," + FOLD_F1_CTE + "," + BATCHES_CTE + """,
bf AS (
  SELECT model, fold, batch, avg(CASE WHEN 2*tp + fp + fn = 0 THEN 0.0 ELSE 2.0*tp / (2*tp + fp + fn) END) AS f1
  FROM (
    SELECT model, fold, batch, c.cls,
           sum(CASE WHEN jobflag = c.cls AND pred = c.cls THEN 1 ELSE 0 END) AS tp,
           sum(CASE WHEN jobflag <> c.cls AND pred = c.cls THEN 1 ELSE 0 END) AS fp,
           sum(CASE WHEN jobflag = c.cls AND pred <> c.cls THEN 1 ELSE 0 END) AS fn
    FROM bt, (SELECT range AS cls FROM range(1, 5)) c GROUP BY model, fold, batch, c.cls)
  WHERE tp + fp + fn > 0 GROUP BY model, fold, batch
),
ba AS (SELECT model, fold, batch, avg(CAST(correct AS DOUBLE)) AS acc FROM bt GROUP BY ALL),
pa AS (SELECT model, fold, avg(CAST(correct AS DOUBLE)) AS acc_pooled FROM oof GROUP BY ALL)
SELECT ba.model, ba.fold, CAST(count(*) AS INTEGER) AS n_batches, avg(ba.acc) AS acc_batch_mean,
       avg(bf.f1) AS f1_batch_mean, any_value(pa.acc_pooled) AS acc_pooled, any_value(ff.f1) AS f1_pooled
FROM ba JOIN bf USING (model, fold, batch) JOIN pa USING (model, fold) JOIN ff USING (model, fold)
GROUP BY ba.model, ba.fold
"""

PROBABILITY_HISTOGRAM_SQL = "WITH " + sp.OOF_CTE + """,
v AS (SELECT model, jobflag, correct, unnest(probs) AS v FROM oof),
b AS (SELECT model, jobflag, correct,
             CAST(len(list_filter([0.1, 0.2, 0.30000000000000004, 0.4, 0.5, 0.6000000000000001,
                                   0.7000000000000001, 0.8, 0.9], lambda e: e <= v)) AS INTEGER)
             AS bin
      FROM v WHERE v >= 0 AND v <= 1),
g AS (SELECT m.model, CAST(j.range AS INTEGER) AS jobflag, c.correct, CAST(bb.range AS INTEGER) AS bin
      FROM (SELECT DISTINCT model FROM oof) m, range(1, 5) j, (SELECT unnest([true, false]) AS correct) c,
           range(0, 10) bb),
n AS (SELECT g.*, coalesce(cnt.n, 0) AS n FROM g
      LEFT JOIN (SELECT model, jobflag, correct, bin, count(*) AS n FROM b GROUP BY ALL) cnt
      USING (model, jobflag, correct, bin))
SELECT model, jobflag, correct, bin, n,
       n / nullif(0.1 * sum(n) OVER (PARTITION BY model, jobflag, correct), 0) AS density FROM n
"""

MODEL_AGREEMENT_SQL = "WITH " + sp.OOF_CTE + """,
p AS (SELECT a.model AS model_a, b.model AS model_b, a.pred AS pa, b.pred AS pb, a.jobflag,
             a.p_true AS ta, b.p_true AS tb
      FROM oof a JOIN oof b ON a.id = b.id AND a.model < b.model)
SELECT model_a, model_b, count(*) AS n, sum(CAST(pa = pb AS BIGINT)) AS agree,
       sum(CAST(pa = pb AS BIGINT)) / count(*) AS agreement,
       sum(CAST(pa <> jobflag AND pb <> jobflag AS BIGINT)) AS both_wrong,
       CASE WHEN count(*) < 2 OR var_samp(ta) = 0 OR var_samp(tb) = 0 THEN NULL ELSE corr(ta, tb) END AS corr_p_true
FROM p GROUP BY model_a, model_b
"""

HARDEST_TEXTS_SQL = "WITH " + sp.OOF_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY p_true, id) AS rank FROM oof)
SELECT r.model, CAST(r.rank AS INTEGER) AS rank, r.id, r.jobflag, r.p_true, r.pred, L.description
FROM r JOIN L USING (id) WHERE r.rank <= 100
"""

MISCLASSIFIED_TEXTS_SQL = "WITH " + sp.OOF_CTE + """
SELECT o.model, o.id, t.code AS true_code, p.code AS pred_code, o.p_true, list_max(o.probs) AS p_pred
FROM oof o LEFT JOIN class_names t ON t.jobflag = o.jobflag LEFT JOIN class_names p ON p.jobflag = o.pred
WHERE o.pred <> o.jobflag
"""

PSEUDO_LABELS_SQL = AVERAGE_FOLDS_SQL.replace(
    "SELECT model, id, n_runs, probs, CAST(",
    "SELECT af.id, af.pred AS jobflag, list_max(af.probs) AS confidence, t.description FROM (\n"
    "SELECT model, id, n_runs, probs, CAST(", 1) + """) af
JOIN (SELECT DISTINCT ON (id) id, description FROM test_posts WHERE description IS NOT NULL) t USING (id)
WHERE af.model = 'acme/encoder-large_bs8_FL' AND list_max(af.probs) >= 0.9
"""

BLEND_PROBS_SQL = "WITH " + sp.OOF_CTE + """,
w AS (SELECT * FROM (VALUES ('acme/encoder-large_bs8_FL', 0.4), ('lingo-xl_bs4_FL_awp', 0.3),
                            ('encoder-v3-large_bs8_FL_mlm', 0.3)) t(model, w)),
b AS (SELECT o.id, any_value(o.jobflag) AS jobflag, count(DISTINCT o.model) AS m,
             [sum(w.w * o.probs[1]), sum(w.w * o.probs[2]), sum(w.w * o.probs[3]), sum(w.w * o.probs[4])] AS probs
      FROM oof o JOIN w USING (model) GROUP BY o.id)
SELECT id, jobflag, probs, CAST(list_position(probs, list_max(probs)) AS INTEGER) AS pred FROM b WHERE m = 3
"""

BLEND_SUBMISSION_SQL = AVERAGE_FOLDS_SQL.replace("SELECT model, id, n_runs, probs, CAST(", "SELECT * FROM (SELECT model, id, n_runs, probs, CAST(", 1) \
    + """) af
JOIN (VALUES ('acme/encoder-large_bs8_FL', 0.5), ('lingo-xl_bs4_FL_awp', 0.3),
             ('encoder-v3-large_bs8_FL_mlm', 0.2)) w(model, w) USING (model)
"""
BLEND_SUBMISSION_SQL = "SELECT id, probs, CAST(list_position(probs, list_max(probs)) AS INTEGER) AS label FROM (" \
    "SELECT id, [sum(w * probs[1]), sum(w * probs[2]), sum(w * probs[3]), sum(w * probs[4])] AS probs FROM (" \
    + BLEND_SUBMISSION_SQL + ") GROUP BY id)"

SCORE_BLENDS_SQL = "WITH " + sp.OOF_CTE + """,
a AS (SELECT id, any_value(jobflag) AS jobflag,
             max(CASE WHEN model = 'acme/encoder-large_bs8_FL' THEN probs END) AS p1,
             max(CASE WHEN model = 'lingo-xl_bs4_FL_awp' THEN probs END) AS p2,
             max(CASE WHEN model = 'encoder-v3-large_bs8_FL_mlm' THEN probs END) AS p3
      FROM oof GROUP BY id HAVING p1 IS NOT NULL AND p2 IS NOT NULL AND p3 IS NOT NULL),
c AS (SELECT i.range AS i, j.range AS j, 10 - i.range - j.range AS k FROM range(0, 11) i, range(0, 11) j
      WHERE i.range + j.range <= 10),
r AS (SELECT c.i, c.j, c.k, a.jobflag,
             list_transform(range(1, 5), lambda x: (c.i / 10.0) * a.p1[x] + (c.j / 10.0) * a.p2[x]
                                                     + (c.k / 10.0) * a.p3[x]) AS b
      FROM a, c),
pr AS (SELECT i, j, k, jobflag, list_position(b, list_max(b)) AS pred FROM r),
pc AS (SELECT i, j, k, cls.range AS cls,
              sum(CASE WHEN jobflag = cls.range AND pred = cls.range THEN 1 ELSE 0 END) AS tp,
              sum(CASE WHEN jobflag <> cls.range AND pred = cls.range THEN 1 ELSE 0 END) AS fp,
              sum(CASE WHEN jobflag = cls.range AND pred <> cls.range THEN 1 ELSE 0 END) AS fn
       FROM pr, range(1, 5) cls GROUP BY i, j, k, cls.range),
f AS (SELECT i, j, k, avg(CASE WHEN tp + fp + fn > 0 THEN 2.0*tp / (2*tp + fp + fn) END) AS macro_f1
      FROM pc GROUP BY i, j, k)
SELECT round(i / 10.0, 1) AS w1, round(j / 10.0, 1) AS w2, round(k / 10.0, 1) AS w3, macro_f1,
       CAST(row_number() OVER (ORDER BY macro_f1 DESC, i DESC, j DESC, k DESC) AS INTEGER) AS rank
FROM f
"""
