"""Jobs that train and apply classifiers, pre-train word representations and run grids.

Jobs that train write what they leave behind (fold table, models, prediction
store rows, metric log, scores) to a new run folder below the folder given by
the caller, or below the session's checkpoint folder; `load_run_models` reads
the models back for scoring.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.functions.probs import pred_label
from postsift.functions.text import clean_description, split_items, strip_html
from postsift.operators import augment as aug
from postsift.operators import embed
from postsift.operators import folds as fold_ops
from postsift.operators import grid as grid_ops
from postsift.operators import language
from postsift.operators import metrics as m
from postsift.operators import model as ml
from postsift.operators import trials
from postsift.operators import vocab as voc
from postsift.plans import texts as tx
from postsift.plans.postings import K_FOLDS, fold_table
from postsift.session import keep, materialize, run_folder
from postsift.sources import sinks, tables
from postsift.sources.runs import add_run

MODEL_NAME = "postsift/naive-bayes_hashed-words"
AVERAGED_RUN = "avg"


def training_folds(spark: SparkSession, table_dir: str, seed: int = 3) -> DataFrame:
    """Fold table with plain-text tokens: id, jobflag, fold, tokens."""
    folds = fold_table(spark, table_dir, K_FOLDS, seed)
    return ml.with_tokens(folds.withColumn("text", strip_html(F.col("description")))).select(
        "id", "jobflag", "fold", "tokens")


def test_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct test ids with tokens; a null description scores as empty text.

    Postings are dealt out by id first: a file of many short texts is read by one task,
    and all that is done with their words would stay in it.
    """
    test = tables.test_posts(spark, table_dir).repartition("id").select(
        "id", strip_html(clean_description(F.col("description"))).alias("text"))
    return ml.with_tokens(test).select("id", "tokens")


def train_cross_validated(spark: SparkSession, table_dir: str, out_dir: str | None = None,
                          model_name: str = MODEL_NAME) -> DataFrame:
    """Out-of-fold class probabilities of one classifier per fold (k = 4), plus run A on all rows.

    Everything a training run leaves behind is written to a new run folder;
    see `run_training`.
    """
    return run_training(spark, table_dir, run_folder(spark, "train_cross_validated", out_dir), model_name)


def leave_behind(out_dir: str, model_name: str, probs: DataFrame, log: DataFrame | None = None) -> None:
    """Write a run's probabilities (run, split, id, probs) and metrics (run, name, value) and add them to the shared store.

    They go to out_dir/predictions and out_dir/metric_log first, and are added from there, but for averages over runs.
    """
    now = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")
    spark, model = probs.sparkSession, F.lit(model_name).alias("model")
    sinks.append_predictions(probs.select(model, "run", "split", "id", "probs", now.alias("written_at")), f"{out_dir}/predictions")
    left = {"predictions": spark.read.schema(tables.PREDICTIONS).parquet(f"{out_dir}/predictions").select(*tables.PREDICTIONS.names)
            .where(F.col("run") != AVERAGED_RUN)}
    if log is not None:
        rows = log.select(model, "run", F.lit(0).alias("epoch"), F.lit(0).cast("long").alias("step"), "name", "value",
                          now.alias("logged_at"))
        sinks.append_metric_log(rows, f"{out_dir}/metric_log")
        left["metric_log"] = spark.read.schema(tables.METRIC_LOG).parquet(f"{out_dir}/metric_log")
    add_run(spark, **left)


def train_metric_log(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """run, epoch, name, value: what train_cross_validated adds to the metric log, one epoch per run.

    Every run has train_loss; the fold runs also have valid_loss, valid_f1 and valid_acc.
    """
    run_dir = run_folder(spark, "train_metric_log", out_dir)
    run_training(spark, table_dir, run_dir)
    return spark.read.schema(tables.METRIC_LOG).parquet(f"{run_dir}/metric_log").select("run", "epoch", "name", "value")


def run_training(spark: SparkSession, table_dir: str, out_dir: str, model_name: str = MODEL_NAME) -> DataFrame:
    """Fit runs 0..3 and A and store what they leave behind; return the out-of-fold rows.

    Layout below out_dir (a folder this run creates):
      folds/         the fold table with tokens, partitioned by fold
      models/<run>   one fitted pipeline per run, 0..3 and A
      oof/           id, fold, jobflag, probs, pred
      predictions/   out-of-fold rows in the prediction store layout (split 'valid')
      metric_log/    one epoch per run: train_loss, and valid_loss, valid_f1, valid_acc for fold runs
                     (both are also added to the store that all runs share, see sources.runs)
      cv_score/      JSON record: per-fold macro F1 and their mean
    """
    folds = materialize(training_folds(spark, table_dir), f"{out_dir}/folds", ("fold",))
    models = ml.fit_runs(folds, K_FOLDS)
    for run, model in models.items():
        model.write().save(f"{out_dir}/models/{run}")
    oof = materialize(ml.out_of_fold(models, folds, K_FOLDS), f"{out_dir}/oof")
    log = m.training_log(ml.both_sides(models, folds))
    leave_behind(out_dir, model_name, oof.select(F.col("fold").cast("string").alias("run"), F.lit("valid").alias("split"),
                                                 "id", "probs"), log)
    per_fold = {int(r["fold"]): float(r["macro_f1"]) for r in
                m.macro_f1(m.confusion_counts(oof, ["fold"]), ["fold"]).collect()}
    record = {"model": model_name, "per_fold_f1": {str(k): v for k, v in sorted(per_fold.items())},
              "cv_f1": sum(per_fold.values()) / len(per_fold) if per_fold else None}
    sinks.write_result_record(spark, record, f"{out_dir}/cv_score")
    return oof


def load_run_models(model_dir: str, k: int = K_FOLDS) -> dict[str, PipelineModel]:
    """Stored run models that exist below model_dir/models; missing runs are skipped."""
    found = {}
    for run in fold_ops.run_names(k):
        path = os.path.join(model_dir, "models", run)
        try:
            found[run] = PipelineModel.load(path)
        except Exception as e:
            if "does not exist" not in str(e) and "PATH_NOT_FOUND" not in str(e):
                raise
    return found


def predict_test_submission(spark: SparkSession, table_dir: str, model_dir: str | None = None,
                            out_dir: str | None = None, model_name: str = MODEL_NAME) -> DataFrame:
    """Score every test posting with runs 0..3 and A, average them, and write the submission.

    With `model_dir` (a folder left by train_cross_validated) its stored run
    models are used and missing runs are skipped; without it the runs are fitted
    here and stored in the run folder. The run folder receives folds/ and
    models/<run> (when fitted here), predictions/ (per-run rows and the average as run
    'avg', split 'test') and submission/ (CSV of id, label, no header, by id).
    """
    run_dir = run_folder(spark, "predict_test_submission", out_dir)
    if model_dir:
        models = load_run_models(model_dir)
    else:
        folds = materialize(training_folds(spark, table_dir), f"{run_dir}/folds", ("fold",))
        models = ml.fit_runs(folds, K_FOLDS)
        for run, model in models.items():
            model.write().save(f"{run_dir}/models/{run}")
    if not models:
        raise FileNotFoundError(f"no stored run model below {model_dir}/models")
    per_run = materialize(ml.score_runs(models, test_rows(spark, table_dir)), f"{run_dir}/per_run")
    averaged = ml.average_runs(per_run)
    store_rows = per_run.select("run", "id", "probs").unionByName(
        averaged.select(F.lit(AVERAGED_RUN).alias("run"), "id", "probs"))
    leave_behind(run_dir, model_name, store_rows.select("run", F.lit("test").alias("split"), "id", "probs"))
    stored = spark.read.parquet(f"{run_dir}/predictions").where(
        (F.col("split") == "test") & (F.col("run") == AVERAGED_RUN))
    submission = stored.select("id", pred_label(F.col("probs")).alias("label"))
    sinks.write_submission(submission, f"{run_dir}/submission")
    return submission


def item_level_predictions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Classify every list item with the all-rows model and average item probabilities per posting.

    Items without words are left out of the average; a posting without any
    worded item has n_items 0 and neither probabilities nor a prediction.
    """
    folds = training_folds(spark, table_dir)
    model = ml.fit_runs(folds, K_FOLDS, runs=[fold_ops.ALL_RUN])[fold_ops.ALL_RUN]
    docs = tx.cleaned_postings(spark, table_dir)
    items = docs.select("id", "jobflag", F.posexplode(split_items(F.col("description"))).alias("pos", "item"))
    items = ml.with_tokens(items.withColumn("text", strip_html(F.col("item")))).where(F.size("tokens") > 0)
    scored = ml.class_probs(model, items.select("id", "jobflag", "pos", "tokens"), "item_probs")
    sums = [F.avg(F.element_at("item_probs", j + 1)).alias(f"_p{j}") for j in range(4)]
    agg = docs.select("id", "jobflag").distinct().join(
        scored.groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("_n"), *sums), "id", "left").withColumn(
        "n_items", F.coalesce("_n", F.lit(0)))
    probs = F.when(F.col("n_items") > 0, F.array(*[F.col(f"_p{j}") for j in range(4)]))
    return agg.select("id", F.when(F.col("jobflag") > 0, F.col("jobflag")).alias("jobflag"), "n_items",
                      probs.alias("probs"), pred_label(probs).alias("pred"))


def pretrain_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per run, word vectors learned from that run's training text; every posting's vector made of them.

    Output: run, id, vector (array<double>) for every labelled and test posting.
    """
    # Read to learn the vectors and to apply them.
    folds = keep(training_folds(spark, table_dir).select("id", "fold", embed.word_hashes(F.col("tokens")).alias("words")), "embedding_folds")
    test = test_rows(spark, table_dir).select("id", embed.word_hashes(F.col("tokens")).alias("words"))
    everyone = folds.select("id", "words").unionByName(test).withColumn("runs", F.lit(fold_ops.run_names(K_FOLDS)))
    return embed.posting_vectors(everyone, embed.run_tables(embed.fold_sums(folds), K_FOLDS)).select("run", "id", "vector")


def evaluate_language_model(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well a language model per fold fills in hidden words of postings it never saw: run, n_masked, loss, loss_frequency.

    Each of runs 0..3 counts the encoded postings of its training side and guesses the
    words that the first epoch of mlm_examples hides in its held-out ones, from their
    neighbours. loss_frequency is what guessing by word frequency alone gives. The
    models of these runs and of run A (all labelled rows) go to pairs/ and tokens/ in
    a new run folder, and score new text with operators.language.
    """
    out = run_folder(spark, "evaluate_language_model", out_dir)
    vocab = keep(tx.vocabulary(spark, table_dir), "language_vocabulary")
    size = vocab.count()
    labelled = tx.encoding_input(spark, table_dir).where("label is not null")
    folds = fold_table(spark, table_dir).select("id", "fold")
    encoded = keep(voc.encode_sequences(labelled, vocab).join(folds, "id"), "language_rows")
    pairs, tokens = language.train(encoded, K_FOLDS)
    pairs, tokens = materialize(pairs, f"{out}/pairs"), materialize(tokens, f"{out}/tokens")
    masked = aug.mlm_examples(encoded, size - len(voc.RESERVED), 1).join(folds, "id").withColumn("run", F.col("fold").cast("string"))
    losses = language.fill_in_loss(language.hidden_tokens(masked), pairs, tokens, size)
    runs = spark.range(K_FOLDS).select(F.col("id").cast("string").alias("run"))
    return runs.join(losses, "run", "left").select("run", F.coalesce("n_masked", F.lit(0)).alias("n_masked"), "loss", "loss_frequency")


def bigram_language_model(texts: DataFrame, k: int = K_FOLDS, discount: float = 0.75) -> DataFrame:
    """run, context, word, n, prob, backoff for an interpolated absolute-discounting bigram model per run.

    texts: fold, tokens; a run learns from all folds but its own, and from texts of fold -1.
    P(w | c) = max(n(c,w) - d, 0) / n(c) + backoff(c) * P_uni(w), with
    backoff(c) = d * types(c) / n(c). Rows with a null context hold P_uni, so that pairs
    never seen can be scored too: backoff of the context times P_uni of the word.

    Each pair is counted and joined once, with the counts of all runs side by side.
    """
    runs = fold_ops.run_names(k)

    def counts(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.count_if(F.col("fold").cast("string") != run).alias(f"n{run}") for run in runs])

    following = F.greatest(F.size("tokens") - 1, F.lit(0))
    pairs = texts.select("fold", F.explode(F.arrays_zip(F.slice("tokens", 1, following).alias("context"),
                                                       F.slice("tokens", 2, following).alias("word"))).alias("z"))
    bigrams = counts(pairs.select("fold", "z.context", "z.word"), "context", "word")
    contexts = bigrams.groupBy("context").agg(*[F.sum(f"n{run}").alias(f"n_c{run}") for run in runs],
                                              *[F.count_if(F.col(f"n{run}") > 0).alias(f"types{run}") for run in runs])
    unigrams = keep(counts(texts.select("fold", F.explode("tokens").alias("word")), "word"), "language_words")
    totals = unigrams.agg(*[F.sum(f"n{run}").alias(f"n_all{run}") for run in runs])
    uni = unigrams.crossJoin(F.broadcast(totals)).select(
        "word", *[F.col(f"n{run}").alias(f"n_w{run}") for run in runs],
        *[F.try_divide(F.col(f"n{run}"), F.col(f"n_all{run}")).alias(f"p_uni{run}") for run in runs])

    def by_run(rows: DataFrame, context: Column, n: str, prob: Callable[[str], Column], backoff: Callable[[str], Column]) -> DataFrame:
        each = [F.struct(F.lit(run).alias("run"), context.alias("context"), "word", F.col(f"{n}{run}").cast("long").alias("n"),
                         prob(run).alias("prob"), backoff(run).alias("backoff")) for run in runs]
        return rows.select(F.inline(F.array(*each))).where("n > 0")

    def backoff(run: str) -> Column:
        return F.try_divide(F.lit(float(discount)) * F.col(f"types{run}"), F.col(f"n_c{run}"))

    def prob(run: str) -> Column:
        kept = F.greatest(F.col(f"n{run}") - F.lit(float(discount)), F.lit(0.0))
        return F.try_divide(kept, F.col(f"n_c{run}")) + backoff(run) * F.col(f"p_uni{run}")

    return by_run(bigrams.join(contexts, "context").join(uni, "word"), F.col("context"), "n", prob, backoff).unionByName(
        by_run(uni, F.lit(None).cast("string"), "n_w", lambda run: F.col(f"p_uni{run}"), lambda run: F.lit(1.0)))


def pretrain_language_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """A bigram language model per run on the postings' own text (training side plus all test text)."""
    test = test_rows(spark, table_dir).select(F.lit(-1).alias("fold"), "tokens")
    # Read to count words and to count pairs.
    return bigram_language_model(keep(training_folds(spark, table_dir).select("fold", "tokens").unionByName(test), "language_texts"))


GRID_RESULT = T.StructType([
    T.StructField("grid", T.StringType()), T.StructField("trial", T.IntegerType()),
    T.StructField("name", T.StringType()), T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("cv_f1", T.DoubleType()), T.StructField("unused", T.ArrayType(T.StringType())),
])


def grid_search_run(spark: SparkSession, table_dir: str, grid: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Cross-validated macro F1 of every trial of a grid (all grids when grid is None): grid, trial, name, params, cv_f1, unused.

    A trial is a classifier on the posting vectors that each run learns from its
    training side; its loss, learning rate, epochs, batch size, weight decay, dropout,
    adversarial training and seed follow the trial's parameters (operators.trials). All trials are judged on
    the same folds and trained together, in as many passes over the vectors as the
    longest has epochs. `unused` lists the parameters of a trial that set nothing here, such as the
    name of an encoder; trials that differ in these alone share one fit and its score.
    The result is recorded as a table (`trials`) in a new run folder and returned from there.
    """
    specs = grid_ops.expand_grid(tables.grid_specs(spark, table_dir))
    if grid is not None:
        specs = specs.where(F.col("grid") == grid)
    plan = [(r, *trials.trial_settings(dict(r["params"]))) for r in specs.orderBy("grid", "trial").collect()]
    different = sorted({settings for _, settings, _ in plan})
    found: dict[int, float] = {}
    if different:
        folds = keep(training_folds(spark, table_dir).select("id", "jobflag", "fold", embed.word_hashes(F.col("tokens")).alias("words")),
                     "grid_folds")
        learned = embed.run_tables(embed.fold_sums(folds), K_FOLDS)
        runs = F.lit([str(j) for j in range(K_FOLDS)])
        rows = keep(embed.posting_vectors(folds.withColumn("runs", runs), learned).drop("id"), "grid_vectors", spread=spark.sparkContext.defaultParallelism)
        held_out = F.col("run") == F.col("fold").cast("string")
        counts = trials.trial_predictions(rows.where(held_out), trials.fit_trials(rows.where(~held_out), different))
        per_fold = counts.groupBy("run", "trial").agg(*m.counted_pairs("n")).select("trial", m.macro_f1_of_pairs().alias("f1"))
        found = {r["trial"]: r["cv_f1"] for r in per_fold.groupBy("trial").agg(F.avg("f1").alias("cv_f1")).collect()}
    results = [(r["grid"], r["trial"], r["name"], r["params"], found.get(different.index(settings)), unused) for r, settings, unused in plan]
    return materialize(spark.createDataFrame(results, GRID_RESULT), f"{run_folder(spark, 'grid_search_run', out_dir)}/trials")
