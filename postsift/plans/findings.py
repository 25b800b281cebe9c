"""Jobs that look behind the scores: how sure they are, which words and folds they hang on, and what to change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsift.functions.text import clean_description, split_items, strip_html, words
from postsift.operators import blend as blend_ops
from postsift.operators import epochs as ep
from postsift.operators import metrics as m
from postsift.operators import model as ml
from postsift.operators.folds import ALL_RUN
from postsift.plans import scores
from postsift.plans import sql_parts as sp
from postsift.plans import texts as tx
from postsift.plans.learning import test_rows, training_folds
from postsift.plans.postings import FOLD_SEED, K_FOLDS, labelled_set
from postsift.plans.training import RESOLVED_CTE
from postsift.session import keep
from postsift.sources import tables


def score_uncertainty(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far each model's macro F1 could move by chance: model, n, macro_f1, se, lo, hi."""
    return m.macro_f1_spread(m.confusion_matrix(scores.oof(spark, table_dir)))


def select_ensemble_members(spark: SparkSession, table_dir: str) -> DataFrame:
    """Models worth blending, in the order in which they help: step, model, macro_f1."""
    chosen = blend_ops.select_members(scores.oof(spark, table_dir))
    return spark.createDataFrame([(k, model, score) for k, (model, score) in enumerate(chosen, 1)],
                                 "step int, model string, macro_f1 double")


def explain_predictions(spark: SparkSession, table_dir: str, k: int = 5) -> DataFrame:
    """The words that decided each test posting's class, by the classifier trained on all rows."""
    model = ml.fit_runs(training_folds(spark, table_dir), K_FOLDS, runs=[ALL_RUN])[ALL_RUN]
    return ml.deciding_words(model, test_rows(spark, table_dir), k)


def by_model(oof: DataFrame, value) -> tuple[list[str], DataFrame]:
    """The models, a short list, and one row per id with a column m0, m1, ... of `value` for each; null where it lacks the id."""
    models = sorted(r["model"] for r in oof.select("model").distinct().collect())
    columns = [F.max(F.when(F.col("model") == name, value)).alias(f"m{k}") for k, name in enumerate(models)]
    return models, oof.groupBy("id").agg(F.count(F.lit(1)).alias("n_models"), *columns)


def model_rows(models: list[str], *values: str):
    """A row per model from columns <value>0, <value>1, ... of one row."""
    return F.inline(F.array(*[F.struct(F.lit(name).alias("model"), *[F.col(f"{v}{k}").alias(v) for v in values])
                              for k, name in enumerate(models)]))


def error_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """Words of the postings that a model gets wrong: model, word, docs, wrong, error_rate, lift.

    Each posting carries the outcomes of all models, which are added up per word, so
    words aren't repeated for every model. lift compares the error rate of postings
    with the word with that of all the model's postings.
    """
    oof = scores.oof(spark, table_dir).select("model", "id", "pred", "jobflag")
    models, outcomes = by_model(oof, (F.col("pred") != F.col("jobflag")).cast("long"))
    if not models:
        return spark.createDataFrame([], "model string, word string, docs bigint, wrong bigint, error_rate double, lift double")
    found = tx.labelled_texts(spark, table_dir).select("id", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
    sums = found.join(outcomes, "id").groupBy("word").agg(
        *[F.count(f"m{k}").alias(f"docs{k}") for k in range(len(models))],
        *[F.sum(f"m{k}").alias(f"wrong{k}") for k in range(len(models))])
    share = oof.groupBy("model").agg(F.avg((F.col("pred") != F.col("jobflag")).cast("double")).alias("share"))
    rate = F.col("wrong") / F.col("docs")
    return (sums.select("word", model_rows(models, "docs", "wrong")).where("docs > 0").join(F.broadcast(share), "model")
            .select("model", "word", "docs", "wrong", rate.alias("error_rate"), F.try_divide(rate, F.col("share")).alias("lift")))


def fold_seed_check(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored fold table that each model was trained on: model, k, seed, n_common, n_same, status.

    It is the table that puts most of the common postings in the model's folds.
    'prepared': all of them, and the table has the seed of prepare_folds; 'other_seed':
    all, with another seed; 'differs': not all, so the model's table was changed or lost.
    """
    oof = scores.oof(spark, table_dir).select("model", "id", "fold")
    models, folds = by_model(oof, F.coalesce("fold", F.lit(-1)))
    schema = "model string, k int, seed int, n_common bigint, n_same bigint, status string"
    if not models:
        return spark.createDataFrame([], schema)
    stored = tables.fold_tables(spark, table_dir).dropDuplicates(["id", "k", "seed"])
    sums = stored.join(folds, "id").groupBy("k", "seed").agg(
        *[F.count(f"m{i}").alias(f"n_common{i}") for i in range(len(models))],
        *[F.count_if(F.col(f"m{i}") == F.col("fold")).alias(f"n_same{i}") for i in range(len(models))])
    pairs = sums.select("k", "seed", model_rows(models, "n_common", "n_same")).where("n_common > 0")
    best = pairs.groupBy("model").agg(F.min(F.struct(
        (-F.col("n_same") / F.col("n_common")).alias("r"), (-F.col("n_common")).alias("c"), "k", "seed", "n_common", "n_same")).alias("b"))
    status = F.when(F.col("n_same") < F.col("n_common"), "differs").when(F.col("seed") == FOLD_SEED, "prepared").otherwise("other_seed")
    return best.select("model", "b.k", "b.seed", "b.n_common", "b.n_same").withColumn("status", status)


def first_fold_screening(spark: SparkSession, table_dir: str) -> DataFrame:
    """Would it have paid to stop weak models after their first fold? One row per model, in training order.

    A model is stopped when the score of its run '0' is below the median of all
    models before it; epochs_saved counts the epochs of its other runs.
    """
    log = tables.metric_log(spark, table_dir)
    resolved = ep.metric_log_resolved(log)
    best = ep.select_checkpoint(resolved).where("run <> 'A'").select("model", "run", F.col("best_epoch").alias("epoch"))
    score = F.when(~F.isnan("value"), F.col("value"))
    runs = resolved.where("name = 'valid_f1'").join(best, ["model", "run", "epoch"]).groupBy("model").agg(
        F.max(F.when(F.col("run") == "0", score)).alias("f1_first"), F.avg(score).alias("f1_cv"))
    models = log.groupBy("model").agg(F.min("logged_at").alias("began"), F.count_distinct(
        F.when(F.col("run") != "0", F.struct("run", "epoch"))).alias("other_epochs"))
    # As many rows as there are models.
    order = Window.orderBy("began", "model")
    earlier = F.sort_array(F.collect_list("f1_first").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    rows = models.join(runs, "model", "left").select("*", F.row_number().over(order).alias("position"), earlier.alias("earlier"))
    n = F.size("earlier")
    middle = (F.try_element_at("earlier", F.floor((n + 1) / 2).cast("int")) + F.try_element_at("earlier", F.floor(n / 2 + 1).cast("int"))) / 2
    rows = rows.withColumn("median_before", F.when(n > 0, middle))
    rows = rows.withColumn("stop", F.coalesce(F.col("f1_first") < F.col("median_before"), F.lit(False)))
    return rows.select("position", "model", "f1_first", "median_before", "stop", "f1_cv",
                       F.when(F.col("stop"), F.col("other_epochs")).otherwise(0).cast("long").alias("epochs_saved"))


SAME = 1e-9  # means that differ by no more are equal


def audit_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """Labels that are probably wrong, by all models together: one row per labelled posting.

    A class is likely for a posting if its mean probability reaches the average that
    postings labelled with the class have, and is the largest of those that do. A
    posting whose likely class isn't its label is suspect.
    """
    oof = scores.oof(spark, table_dir)
    means = [F.avg(F.element_at("probs", c)).alias(f"p{c}") for c in m.CLASSES]
    per_id = keep(oof.groupBy("id").agg(F.first("jobflag").alias("jobflag"), F.count(F.lit(1)).cast("int").alias("n_models"),
                                        F.count_if(F.col("pred") != F.col("jobflag")).cast("int").alias("n_against"), *means), "audit_rows")
    bars = per_id.agg(*[F.avg(F.when(F.col("jobflag") == c, F.col(f"p{c}"))) for c in m.CLASSES]).first()
    reached = F.array(*[F.when(F.col(f"p{c}") >= bar - SAME, F.col(f"p{c}")) if bar is not None else F.lit(None).cast("double")
                        for c, bar in zip(m.CLASSES, bars)])
    top = F.array_max("reached")
    likely = F.coalesce(*[F.when(F.element_at("reached", c) >= top - SAME, c) for c in m.CLASSES])
    p = F.array(*[F.col(f"p{c}") for c in m.CLASSES])
    return per_id.withColumn("reached", reached).withColumn("likely", likely).select(
        "id", "jobflag", "likely", "n_models", "n_against", F.element_at(p, F.col("jobflag")).alias("p_label"),
        F.element_at(p, F.col("likely")).alias("p_likely"), F.coalesce(F.col("likely") != F.col("jobflag"), F.lit(False)).alias("suspect"))


MEASURES = ("chars", "words", "items")


def train_test_shift(spark: SparkSession, table_dir: str, width: int = 1024) -> DataFrame:
    """Do test postings differ in length from labelled ones? One row per measure, with the largest gap of their shares.

    ks is the Kolmogorov-Smirnov distance: over all values, the largest difference of
    the shares of postings up to it. Postings are counted per value first; the counts
    are summed up within ranges of `width` values, and these from range to range.
    """
    both = labelled_set(spark, table_dir).select("description", F.lit(1).alias("train")).unionByName(
        tables.test_posts(spark, table_dir).select("description", F.lit(0).alias("train"))).where("description is not null")
    cleaned = both.select("train", clean_description(F.col("description")).alias("c")).select("train", "c", strip_html(F.col("c")).alias("t"))
    sizes = [F.length("t"), F.size(words(F.col("t"))), F.size(split_items(F.col("c")))]
    values = cleaned.select("train", F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), size.cast("long").alias("v")) for name, size in zip(MEASURES, sizes)])))
    counts = values.groupBy("measure", "v").agg(F.sum("train").alias("a"), F.sum(1 - F.col("train")).alias("b")) \
        .withColumn("part", F.floor(F.col("v") / width))
    parts = counts.groupBy("measure", "part").agg(F.sum("a").alias("pa"), F.sum("b").alias("pb"), F.sum(F.col("a") * F.col("v")).alias("va"),
                                                  F.sum(F.col("b") * F.col("v")).alias("vb"))
    before = Window.partitionBy("measure").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("measure")
    parts = parts.select("measure", "part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("pa", "pb")],
                         *[F.sum(c).over(whole).alias(f"{c}_all") for c in ("pa", "pb", "va", "vb")])
    up_to = Window.partitionBy("measure", "part").orderBy("v")
    shares = [F.try_divide(F.col(f"p{c}_before") + F.sum(c).over(up_to), F.col(f"p{c}_all")) for c in "ab"]
    gaps = counts.join(parts, ["measure", "part"]).withColumn("gap", F.abs(shares[0] - shares[1])).groupBy("measure").agg(
        F.max("gap").alias("ks"), *[F.first(f"{c}_all").alias(c) for c in ("pa", "pb", "va", "vb")])
    every = spark.range(1).select(F.explode(F.lit(list(MEASURES))).alias("measure"))
    return every.join(gaps, "measure", "left").select(
        "measure", F.coalesce("pa", F.lit(0)).alias("n_train"), F.coalesce("pb", F.lit(0)).alias("n_test"),
        F.try_divide("va", "pa").alias("mean_train"), F.try_divide("vb", "pb").alias("mean_test"), "ks")


# SQL statements (DuckDB, tables as views) stating what the jobs above return.

ERROR_WORDS_SQL = "WITH " + sp.OOF_CTE + "," + sp.PLAIN_CTE.replace(sp.LABELLED_CTE + ",", "", 1) + """,
w AS (SELECT DISTINCT id, unnest(w) AS word FROM worded WHERE jobflag > 0),
s AS (SELECT model, avg(CAST(pred <> jobflag AS INTEGER)) AS share FROM oof GROUP BY model),
c AS (SELECT model, word, count(*) AS docs, count(*) FILTER (pred <> oof.jobflag) AS wrong FROM oof JOIN w USING (id) GROUP BY model, word)
SELECT model, word, docs, wrong, wrong / docs AS error_rate, wrong / docs / nullif(share, 0) AS lift FROM c JOIN s USING (model)
"""

AUDIT_LABELS_SQL = "WITH " + sp.OOF_CTE + """,
p AS (SELECT id, any_value(jobflag) AS jobflag, CAST(count(*) AS INTEGER) AS n_models,
             CAST(count(*) FILTER (pred <> jobflag) AS INTEGER) AS n_against,
             [avg(probs[1]), avg(probs[2]), avg(probs[3]), avg(probs[4])] AS p FROM oof GROUP BY id),
b AS (SELECT jobflag AS c, avg(p[jobflag]) AS bar FROM p GROUP BY jobflag),
r AS (SELECT id, c, p[c] AS v, max(p[c]) OVER (PARTITION BY id) AS top FROM p, b WHERE p[c] >= bar - 1e-9),
k AS (SELECT id, CAST(min(c) AS INTEGER) AS likely FROM r WHERE v >= top - 1e-9 GROUP BY id)
SELECT id, jobflag, likely, n_models, n_against, p[jobflag] AS p_label, p[likely] AS p_likely,
       coalesce(likely <> jobflag, false) AS suspect
FROM p LEFT JOIN k USING (id)
"""

FOLD_SEED_CHECK_SQL = "WITH " + sp.OOF_CTE + """,
f AS (SELECT DISTINCT ON (id, k, seed) * FROM fold_tables),
p AS (SELECT model, k, seed, count(*) AS n_common, count(*) FILTER (oof.fold = f.fold) AS n_same FROM oof JOIN f USING (id)
      GROUP BY model, k, seed),
r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY n_same / n_common DESC, n_common DESC, k, seed) AS rn FROM p)
SELECT model, k, seed, n_common, n_same,
       CASE WHEN n_same < n_common THEN 'differs' WHEN seed = 3 THEN 'prepared' ELSE 'other_seed' END AS status
FROM r WHERE rn = 1
"""

FIRST_FOLD_SCREENING_SQL = "WITH " + RESOLVED_CTE + """,
b AS (SELECT model, run, epoch FROM (
        SELECT *, row_number() OVER (PARTITION BY model, run ORDER BY value, epoch) AS rn FROM res
        WHERE name = 'valid_loss' AND run <> 'A' AND NOT isnan(value)) WHERE rn = 1),
s AS (SELECT model, run, CASE WHEN NOT isnan(value) THEN value END AS f1 FROM res JOIN b USING (model, run, epoch) WHERE name = 'valid_f1'),
m AS (SELECT model, min(logged_at) AS began, count(DISTINCT (run, epoch)) FILTER (run <> '0') AS other FROM metric_log GROUP BY model),
p AS (SELECT m.*, CAST(row_number() OVER (ORDER BY began, model) AS INTEGER) AS position,
             (SELECT max(f1) FROM s WHERE s.model = m.model AND run = '0') AS f1_first,
             (SELECT avg(f1) FROM s WHERE s.model = m.model) AS f1_cv FROM m),
q AS (SELECT p.*, (SELECT median(e.f1_first) FROM p e WHERE e.position < p.position) AS median_before FROM p)
SELECT position, model, f1_first, median_before, coalesce(f1_first < median_before, false) AS stop, f1_cv,
       CASE WHEN f1_first < median_before THEN other ELSE 0 END AS epochs_saved
FROM q
"""

TRAIN_TEST_SHIFT_SQL = "WITH " + sp.PLAIN_CTE + """,
i AS (SELECT id, jobflag, len(string_split(""" + sp.clean_sql("description") + """, '<li>')) AS items FROM posts),
v AS (SELECT w.jobflag > 0 AS train, u.measure, u.v FROM worded w JOIN i USING (id, jobflag),
             unnest([{'measure': 'chars', 'v': length(text)}, {'measure': 'words', 'v': len(w.w)}, {'measure': 'items', 'v': i.items}]) t(u)
      WHERE text IS NOT NULL),
n AS (SELECT measure, count(*) FILTER (train) AS n_train, count(*) FILTER (NOT train) AS n_test, avg(v) FILTER (train) AS mean_train,
             avg(v) FILTER (NOT train) AS mean_test FROM v GROUP BY measure),
c AS (SELECT measure, v, sum(count(*) FILTER (train)) OVER w AS a, sum(count(*) FILTER (NOT train)) OVER w AS b
      FROM v GROUP BY measure, v WINDOW w AS (PARTITION BY measure ORDER BY v))
SELECT n.*, (SELECT max(abs(a / n_train - b / n_test)) FROM c WHERE c.measure = n.measure) AS ks FROM n
"""
