"""Jobs that put the parts together: a full training run, a blend with stored models, and what each ingredient gains."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.probs import N_CLASSES
from postsift.functions.text import strip_html, words
from postsift.operators import augment as aug
from postsift.operators import blend as blend_ops
from postsift.operators import embed
from postsift.operators import metrics as m
from postsift.operators import store as st
from postsift.operators.folds import run_names
from postsift.plans import scores
from postsift.plans.learning import leave_behind, test_rows, training_folds
from postsift.plans.postings import K_FOLDS, fold_table, labelled_set
from postsift.plans.training import MASK_RATIO
from postsift.session import keep, materialize, run_folder
from postsift.sources import sinks, tables

OWN_MODEL = "own"
RECIPES = ("plain", "weighted", "l", "s", "m", "pretrained", "pseudo")
COMPARED_FEATURES = 1 << 14
PARALLEL_FITS = 4


def runs_without_own_fold(k: int = K_FOLDS):
    """The runs that train on a row: all but that of its own fold."""
    return F.filter(F.lit(run_names(k)), lambda run: run != F.col("fold").cast("string"))


def balanced_training_rows(folds: DataFrame, k: int = K_FOLDS) -> DataFrame:
    """id, copy, jobflag and `runs`, the runs that train on the row or copy; each run's classes are balanced.

    Within the training side of each run, smaller classes are repeated as in
    oversample_to_max. Copies that several runs need are listed once.
    """
    sides = folds.select(F.explode(runs_without_own_fold(k)).alias("run"), "id", "jobflag")
    balanced = aug.oversample_to_max(sides, keys=("run",))
    return balanced.groupBy("id", "copy", "jobflag").agg(F.array_sort(F.collect_list("run")).alias("runs"))


def features(rows: DataFrame) -> Column:
    """The column `vector` as classifiers read it: arrays are converted, vectors taken as they are."""
    return F.col("vector") if isinstance(rows.schema["vector"].dataType, VectorUDT) else array_to_vector("vector")


def fit_vectors(rows: DataFrame, max_iter: int = 50, reg: float = 1e-4) -> dict[str, LogisticRegressionModel]:
    """A multinomial logistic regression per run from rows (run, jobflag, vector), some at a time."""
    present = sorted(r["run"] for r in rows.select("run").distinct().collect())
    pipe = LogisticRegression(family="multinomial", maxIter=max_iter, regParam=reg)

    def fit(run: str) -> LogisticRegressionModel:
        return pipe.fit(rows.where(F.col("run") == run).select(
            features(rows).alias("features"), (F.col("jobflag") - 1).cast("double").alias("label")))

    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        return dict(zip(present, pool.map(fit, present)))


def score_vectors(rows: DataFrame, models: dict[str, LogisticRegressionModel], k: int = K_FOLDS) -> DataFrame:
    """rows (run, vector, ...) with `probs` in place of the vector.

    A model knows the classes up to the last one it saw; later ones have
    probability 0. A run that had nothing to train on gives all classes the same.
    """
    out = rows.where(F.col("run").isin(run_names(k))).withColumn("features", features(rows))
    probs = F.array_repeat(F.lit(1 / N_CLASSES), N_CLASSES)
    # Each row is read once and goes through the model of its own run only.
    for run, model in models.items():
        own = model.copy().setProbabilityCol(f"_p_{run}").setRawPredictionCol("").setPredictionCol("")
        out = own.transform(out)
        known = F.concat(vector_to_array(f"_p_{run}"), F.array_repeat(F.lit(0.0), N_CLASSES - model.numClasses))
        probs = F.when(F.col("run") == run, known).otherwise(probs)
    return out.select(*[c for c in rows.columns if c != "vector"], probs.alias("probs"))


def train_full_recipe(spark: SparkSession, table_dir: str, out_dir: str | None = None, model_name: str = OWN_MODEL) -> DataFrame:
    """model, run, split, id, probs of a full training run, in the form of the prediction store.

    Runs 0..3 hold out their fold, run A trains on all rows. Each run learns word
    vectors from its training side's text, balances that side's classes with masked
    copies, and fits a classifier on the posting vectors. Split 'valid' has each
    accepted posting once, scored by the run of its own fold; split 'test' has each
    test posting once per run. A null description counts as empty text.

    A new run folder gets folds/, representation/ (run, bucket, vector), models/<run>,
    predictions/ and metric_log/; the last two are also added to the store that all
    runs share.
    """
    out = run_folder(spark, "train_full_recipe", out_dir)
    folds = materialize(training_folds(spark, table_dir).withColumn("words", embed.word_hashes(F.col("tokens"))).drop("tokens"),
                        f"{out}/folds")
    learned = embed.run_tables(embed.fold_sums(folds), K_FOLDS)
    sinks.write_table(spark.createDataFrame(embed.as_table(learned)), f"{out}/representation")

    rows = balanced_training_rows(folds).join(folds.select("id", "words"), "id")
    rows = rows.withColumn("words", F.when(F.col("copy") > 0, aug.masked_words(F.col("words"), MASK_RATIO)).otherwise(F.col("words")))
    # Read by each step of each fit; every run reads its own part only.
    rows = keep(embed.posting_vectors(rows, learned).withColumn("vector", array_to_vector("vector")), "recipe_rows", ("run",))
    models = fit_vectors(rows)
    for run, model in models.items():
        model.write().save(f"{out}/models/{run}")

    held_out = folds.select("id", "jobflag", F.lit("valid").alias("split"), "words", F.array(F.col("fold").cast("string")).alias("runs"))
    test = test_rows(spark, table_dir).select("id", F.lit(None).cast("int").alias("jobflag"), F.lit("test").alias("split"),
                                              embed.word_hashes(F.col("tokens")).alias("words"), F.lit(run_names(K_FOLDS)).alias("runs"))
    scored = materialize(score_vectors(embed.posting_vectors(held_out.unionByName(test), learned), models), f"{out}/scored")
    trained = score_vectors(rows.where("copy = 0").select("run", "jobflag", "vector"), models)
    log = m.training_log(trained.withColumn("held_out", F.lit(False)).unionByName(
        scored.where("split = 'valid'").select("run", "jobflag", "probs", F.lit(True).alias("held_out"))))
    leave_behind(out, model_name, scored.select("run", "split", "id", "probs"), log)
    return scored.select(F.lit(model_name).alias("model"), "run", "split", "id", "probs")


def ensemble_submission(spark: SparkSession, table_dir: str, members: list[str] | None = None, own: DataFrame | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Blend the own model with stored ones and write the submission: id, own_probs, probs, label for all test postings.

    own: rows in the form of train_full_recipe, which is run if they aren't given. The
    weights (each 0 to 1, with sum 1) are those with the highest macro F1 on the
    out-of-fold rows that all members share; without such rows they are equal. They
    blend the test probabilities, averaged over each member's runs; a member without
    an id counts as 0 there. The run folder gets blend/, submission/ (CSV of id and
    label, by id) and result/ (models, objective, method, weights, score).
    """
    members = [OWN_MODEL, *(scores.BLEND_MODELS if members is None else members)]
    out = run_folder(spark, "ensemble_submission", out_dir)
    own = train_full_recipe(spark, table_dir) if own is None else own
    own = own.withColumn("model", F.lit(OWN_MODEL)).select(*st.STORE_KEY, "probs")
    stored = scores.store(spark, table_dir).where(F.col("model").isin(members[1:])).select(*st.STORE_KEY, "probs")
    # Read for the search and for the test set.
    everyone = keep(stored.unionByName(own), "ensemble_store", ("split",))
    weights, score = blend_ops.search_weights_f1(st.assemble_oof(everyone, labelled_set(spark, table_dir)), members)
    averaged = st.average_folds(everyone)
    blended = blend_ops.blend_submission(averaged, dict(zip(members, weights)))
    own_average = averaged.where(F.col("model") == OWN_MODEL).select("id", F.col("probs").alias("own_probs"))
    result = materialize(own_average.join(blended, "id").select("id", "own_probs", "probs", "label"), f"{out}/blend")
    sinks.write_submission(result, f"{out}/submission")
    record = {"models": members, "objective": "F1", "method": blend_ops.F1_SEARCH_METHOD, "weights": [float(w) for w in weights],
              "objective_value": float(score), "macro_f1": float(score)}
    sinks.write_result_record(spark, record, f"{out}/result")
    return result


def augmented_copies(folds: DataFrame, thesaurus: DataFrame) -> DataFrame:
    """kind ('l', 's' or 'm'), jobflag, runs, tokens: the balancing copies of each augmentation method.

    folds: id, description, text, tokens, jobflag, fold.
    """
    copies = balanced_training_rows(folds).where("copy > 0").join(folds.select("id", "description", "text", "tokens"), "id")
    shuffled = copies.withColumn("tokens", words(strip_html(aug.shuffled_items(F.col("description")))))
    masked = copies.withColumn("tokens", aug.masked_words(F.col("tokens"), MASK_RATIO))
    swapped = aug.substitute_synonyms(copies.select("id", "copy", "text"), thesaurus).select("id", "copy", words(F.col("text")).alias("tokens"))
    swapped = copies.drop("tokens").join(swapped, ["id", "copy"])
    parts = [rows.select(F.lit(kind).alias("kind"), "jobflag", "runs", "tokens") for kind, rows in zip("lsm", (shuffled, swapped, masked))]
    return reduce(DataFrame.unionByName, parts)


def compare_recipes(spark: SparkSession, table_dir: str, out_dir: str | None = None, threshold: float = 0.9) -> DataFrame:
    """What each ingredient of training gains on the same folds: recipe, fold, n_train, n_valid, macro_f1, gain.

    All recipes fit the same classifier (logistic regression) with the same settings.
    'plain' reads word counts of the other folds. 'weighted' adds balanced class
    weights; 'l', 's' and 'm' balance the classes with copies whose items are
    shuffled, whose words are swapped for synonyms, or masked; 'pretrained' reads
    vectors learned from the training side's text; 'pseudo' adds the test postings
    that the fold's plain classifier is sure of. Held-out rows are never changed.
    gain is the difference from 'plain'; without rows to fit or score, both scores are null.
    """
    rows = fold_table(spark, table_dir).withColumn("text", strip_html(F.col("description"))).withColumn("tokens", words(F.col("text")))
    folds = keep(rows, "compared_folds")
    hashed = HashingTF(inputCol="tokens", outputCol="features", numFeatures=COMPARED_FEATURES)
    copies = keep(hashed.transform(augmented_copies(folds, tables.thesaurus(spark, table_dir))).drop("tokens"), "compared_copies", ("kind",))
    test = keep(hashed.transform(test_rows(spark, table_dir)).select("features"), "compared_test")
    hashes = folds.select("id", "jobflag", "fold", embed.word_hashes(F.col("tokens")).alias("words"))
    learned = embed.posting_vectors(hashes.withColumn("runs", F.lit(run_names(K_FOLDS))), embed.run_tables(embed.fold_sums(hashes), K_FOLDS))
    learned = keep(learned.withColumn("features", array_to_vector("vector")).drop("vector"), "compared_vectors", ("run",))
    originals = keep(hashed.transform(folds.select("jobflag", "fold", "tokens")).drop("tokens"), "compared_rows")

    def score(recipe: str, fold: int, plain: LogisticRegressionModel | None = None) -> tuple[tuple, LogisticRegressionModel | None]:
        every = learned.where(F.col("run") == str(fold)) if recipe == "pretrained" else originals
        held_out, train = every.where(F.col("fold") == fold), every.where(F.col("fold") != fold).select("jobflag", "features")
        if recipe in "lsm":
            train = train.unionByName(copies.where((F.col("kind") == recipe) & F.array_contains("runs", str(fold))).select("jobflag", "features"))
        if plain:
            sure = plain.transform(test).where(F.array_max(vector_to_array("probability")) >= threshold)
            train = train.unionByName(sure.select((F.col("prediction") + 1).cast("int").alias("jobflag"), "features"))
        sizes = {r["jobflag"]: r["n"] for r in train.groupBy("jobflag").agg(F.count(F.lit(1)).alias("n")).collect()}
        n_train, n_valid = sum(sizes.values()), held_out.count()
        if not n_train:
            return (recipe, fold, 0, n_valid, None), None
        share = F.lit([n_train / N_CLASSES / sizes.get(c, n_train) if recipe == "weighted" else 1.0 for c in m.CLASSES])
        model = LogisticRegression(family="multinomial", maxIter=30, regParam=1e-3, weightCol="weight").fit(
            train.withColumn("label", (F.col("jobflag") - 1).cast("double")).withColumn("weight", F.element_at(share, F.col("jobflag"))))
        scored = model.transform(held_out).select("fold", "jobflag", (F.col("prediction") + 1).cast("int").alias("pred"))
        f1 = m.macro_f1(m.confusion_counts(scored, ["fold"]), ["fold"]).first()
        return (recipe, fold, n_train, n_valid, f1 and f1["macro_f1"]), model

    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        first = [pool.submit(score, recipe, fold) for recipe in RECIPES[:-1] for fold in range(K_FOLDS)]
        plain = [part.result()[1] for part in first[:K_FOLDS]]
        last = [pool.submit(score, "pseudo", fold, plain[fold]) for fold in range(K_FOLDS)]
        found = [part.result()[0] for part in [*first, *last]]
    base = {fold: f1 for _, fold, _, _, f1 in found[:K_FOLDS]}
    result = [(*row, None if row[4] is None or base[row[1]] is None else row[4] - base[row[1]]) for row in found]
    schema = "recipe string, fold int, n_train bigint, n_valid bigint, macro_f1 double, gain double"
    return materialize(spark.createDataFrame(result, schema), f"{run_folder(spark, 'compare_recipes', out_dir)}/scores")
