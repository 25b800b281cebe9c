"""The per-epoch training log after stops and restarts, and checkpoint choice.

A resumed run logs some epochs again; the latest logged value of each
(model, run, epoch, name) is the one that counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL_RUN = "A"
CURVE_NAMES = ["train_loss", "valid_loss", "valid_f1", "valid_acc", "lr"]
LOG_KEY = ["model", "run", "epoch", "name"]


def metric_log_resolved(log: DataFrame) -> DataFrame:
    """One row per (model, run, epoch, name): latest value and step, logged_at, n_logged."""
    latest = F.max(F.struct("logged_at", "value", "step")).alias("k")
    return log.groupBy(*LOG_KEY).agg(latest, F.count(F.lit(1)).cast("int").alias("n_logged")).select(
        *LOG_KEY, F.col("k.value").alias("value"), F.col("k.step").alias("step"),
        F.col("k.logged_at").alias("logged_at"), "n_logged")


def checkpoint_loss_name(run: Column) -> Column:
    """Fold runs choose by validation loss, the all-rows run by training loss."""
    return F.when(run == ALL_RUN, F.lit("train_loss")).otherwise(F.lit("valid_loss"))


def select_checkpoint(resolved: DataFrame) -> DataFrame:
    """model, run, best_epoch/best_loss (smallest loss, NaN ignored, earliest on ties), last_epoch/last_loss."""
    losses = resolved.where(F.col("name") == checkpoint_loss_name(F.col("run")))
    best = F.min(F.when(~F.isnan("value"), F.struct(F.col("value").alias("loss"), F.col("epoch").alias("epoch"))))
    last = F.max(F.struct(F.col("epoch").alias("epoch"), F.col("value").alias("loss")))
    agg = losses.groupBy("model", "run").agg(best.alias("b"), last.alias("l"))
    return agg.select("model", "run", F.col("b.epoch").cast("int").alias("best_epoch"),
                      F.col("b.loss").alias("best_loss"), F.col("l.epoch").cast("int").alias("last_epoch"),
                      F.col("l.loss").alias("last_loss"))


def training_curves(resolved: DataFrame) -> DataFrame:
    """One row per (model, run, epoch) with each logged metric as a column and a restart flag."""
    values = [F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in CURVE_NAMES]
    return resolved.groupBy("model", "run", "epoch").agg(
        *values, (F.max("n_logged") > 1).alias("restarted")).select(
        "model", "run", F.col("epoch").cast("int"), *CURVE_NAMES, "restarted")
