"""Stratified folds, training runs and their class balance.

Rows of a class are ordered by md5(seed:id) (ties by id) and dealt round-robin
over the k folds starting at a class offset, so per class the fold sizes differ
by at most one, and with the offsets the fold totals do too. The order only
depends on seed and id: the same seed gives the same folds whatever the
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsift.functions.hashing import md5_key
from postsift.operators.rank import two_level_rank_and_sizes

ALL_RUN = "A"
# Hex digits of the md5 sort key used as the rank bucket (16^4 buckets per class).
BUCKET_HEX_DIGITS = 4


def stratified_kfold(labelled: DataFrame, k: int = 4, seed: int = 3, label_col: str = "jobflag") -> DataFrame:
    """Add `fold` in 0..k-1 to labelled rows (one row per id)."""
    keyed = labelled.withColumn("_key", md5_key(F.lit(seed), F.col("id")))
    # Class sizes come from the rank's own (class, bucket) counts: no extra pass.
    ranked, sizes = two_level_rank_and_sizes(keyed, [label_col], [F.col("_key"), F.col("id")],
                                             F.substring("_key", 1, BUCKET_HEX_DIGITS), "_rank")
    before = Window.orderBy(label_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(label_col, (F.coalesce(F.sum("_size").over(before), F.lit(0)) % k).alias("_offset"))
    return (ranked.join(F.broadcast(offsets), label_col)
            .withColumn("fold", ((F.col("_offset") + F.col("_rank") - 1) % k).cast("int"))
            .drop("_key", "_rank", "_offset"))


def shares_of_new(sizes: list[int], n: int, first: int) -> list[int]:
    """How many of n new rows each fold gets, so that the smallest folds are filled up evenly.

    What is left over goes to the lowest folds one by one, from fold `first` on.
    """
    low, high = min(sizes), min(sizes) + n
    while low < high:  # the highest level that n rows can fill up to
        level = (low + high + 1) // 2
        low, high = (level, high) if sum(max(0, level - s) for s in sizes) <= n else (low, level - 1)
    out = [max(0, low - s) for s in sizes]
    open_folds = [f for f in ((first + i) % len(sizes) for i in range(len(sizes))) if sizes[f] <= low]
    for f in open_folds[:n - sum(out)]:
        out[f] += 1
    return out


def extend_folds(labelled: DataFrame, stored: DataFrame, k: int = 4, seed: int = 3, label_col: str = "jobflag") -> DataFrame:
    """Add `fold` and `added` to labelled rows: ids of `stored` (id, fold) keep their fold, others get one.

    New rows of a class fill up the folds that have the fewest of it. Only the
    class sizes of the folds reach the driver.
    """
    known = stored.where(F.col("fold").between(0, k - 1)).groupBy("id").agg(F.min("fold").alias("fold"))
    rows = labelled.join(known, "id", "left")
    counts = {(r[label_col], r["fold"]): r["n"] for r in rows.groupBy(label_col, "fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    limits, before = [], 0
    for c in sorted({c for c, _ in counts}):
        n = counts.get((c, None), 0)
        shares = shares_of_new([counts.get((c, f), 0) for f in range(k)], n, before % k)
        limits += [F.lit(c), F.lit([sum(shares[:f + 1]) for f in range(k)])]
        before += n
    new = rows.where("fold is null").drop("fold").withColumn("_key", md5_key(F.lit(seed), F.col("id")))
    ranked = two_level_rank_and_sizes(new, [label_col], [F.col("_key"), F.col("id")], F.substring("_key", 1, BUCKET_HEX_DIGITS), "_rank")[0]
    if limits:
        full = F.filter(F.element_at(F.create_map(*limits), F.col(label_col)), lambda limit: limit < F.col("_rank"))
        ranked = ranked.withColumn("fold", F.size(full).cast("int"))
    else:
        ranked = ranked.withColumn("fold", F.lit(None).cast("int"))
    return rows.where("fold is not null").withColumn("added", F.lit(False)).unionByName(
        ranked.drop("_key", "_rank").withColumn("added", F.lit(True)))


def run_names(k: int) -> list[str]:
    """Training runs: one per fold and 'A' on all rows."""
    return [str(i) for i in range(k)] + [ALL_RUN]


def cv_splits(folds: DataFrame, k: int = 4) -> DataFrame:
    """One row per (run, id): run, id, fold, role ('valid' when run is the row's fold)."""
    runs = F.array(*[F.lit(r) for r in run_names(k)])
    expanded = folds.select(F.explode(runs).alias("run"), "id", "fold")
    role = F.when(F.col("run") == F.col("fold").cast("string"), "valid").otherwise("train")
    return expanded.select("run", "id", "fold", role.alias("role"))


def fold_class_counts(folds: DataFrame, k: int = 4, n_classes: int = 4,
                      label_col: str = "jobflag") -> DataFrame:
    """Rows per (fold, class), every pair of fold 0..k-1 and class 1..n present (zeros kept)."""
    counts = folds.groupBy("fold", label_col).agg(F.count(F.lit(1)).alias("n"))
    grid = folds.sparkSession.range(k).select(F.col("id").cast("int").alias("fold")) \
        .withColumn(label_col, F.explode(F.sequence(F.lit(1), F.lit(n_classes))))
    return grid.join(counts, ["fold", label_col], "left").select(
        "fold", label_col, F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def fold_balance_report(folds: DataFrame, k: int = 4, n_classes: int = 4) -> DataFrame:
    """fold, jobflag, n, share = n / rows of the class (null for an empty class)."""
    counts = fold_class_counts(folds, k, n_classes)
    class_total = F.sum("n").over(Window.partitionBy("jobflag"))
    return counts.select("fold", "jobflag", "n",
                         F.try_divide(F.col("n").cast("double"), class_total.cast("double")).alias("share"))
