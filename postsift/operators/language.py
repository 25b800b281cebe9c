"""A language model that fills in hidden words from their neighbours, kept as counts of adjacent tokens.

The probability of a token is the mean of two bigram models, one from the token
before and one from the token after. Each takes a discount off the pairs it has seen
and gives it to all tokens by their frequency, so that every token of the vocabulary
has a probability above 0 and all of them sum to 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.operators.augment import IGNORE_INDEX
from postsift.operators.folds import run_names

DISCOUNT = 0.75


def run_counts(counts: DataFrame, keys: list[str], k: int) -> DataFrame:
    """run, keys, n: counts per fold (fold, keys, n) summed over the folds that each run trains on."""
    runs = F.filter(F.lit(run_names(k)), lambda run: run != F.col("fold").cast("string"))
    return counts.select(F.explode(runs).alias("run"), *keys, "n").groupBy("run", *keys).agg(F.sum("n").alias("n"))


def train(encoded: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Each run's model from encoded rows (fold, input_ids, attention_mask): its tables of pairs and of tokens.

    pairs: run, a, b, n (b stands right behind a, markers included); tokens: run, token,
    n (content positions only). Text is counted once, per fold.
    """
    length = F.aggregate("attention_mask", F.lit(0), lambda a, x: a + x)
    ids = encoded.select("fold", F.slice("input_ids", F.lit(1), length).alias("ids"), length.alias("size"))
    pairs = ids.select("fold", F.explode(F.arrays_zip(F.slice("ids", F.lit(1), F.col("size") - 1).alias("a"),
                                                      F.slice("ids", F.lit(2), F.col("size") - 1).alias("b"))).alias("p"))
    pairs = pairs.groupBy("fold", "p.a", "p.b").agg(F.count(F.lit(1)).alias("n"))
    tokens = ids.select("fold", F.explode(F.slice("ids", F.lit(2), F.col("size") - 2)).alias("token"))
    tokens = tokens.groupBy("fold", "token").agg(F.count(F.lit(1)).alias("n"))
    return run_counts(pairs, ["a", "b"], k), run_counts(tokens, ["token"], k)


def hidden_tokens(masked: DataFrame) -> DataFrame:
    """run, token, before, after, n: the hidden positions of masked rows (run, input_ids, labels), counted."""
    places = F.filter(F.transform("labels", lambda label, i: F.struct(
        label.alias("token"), F.get("input_ids", i - 1).alias("before"), F.get("input_ids", i + 1).alias("after"))),
        lambda place: place["token"] != IGNORE_INDEX)
    return masked.select("run", F.inline(places)).groupBy("run", "token", "before", "after").agg(F.count(F.lit(1)).alias("n"))


def fill_in_loss(hidden: DataFrame, pairs: DataFrame, tokens: DataFrame, vocabulary_size: int) -> DataFrame:
    """run, n_masked, loss, loss_frequency: means of -ln p of hidden tokens, by the model and by frequency alone."""
    def contexts(side: str) -> DataFrame:
        return pairs.groupBy("run", side).agg(F.sum("n").alias(f"n_{side}"), F.count(F.lit(1)).alias(f"types_{side}"))

    def share(seen: str, side: str, frequency: Column) -> Column:
        n = F.col(f"n_{side}")
        kept = F.greatest(F.coalesce(seen, F.lit(0)) - DISCOUNT, F.lit(0.0))
        return F.when(n.isNull(), frequency).otherwise((kept + DISCOUNT * F.col(f"types_{side}") * frequency) / n)

    totals = tokens.groupBy("run").agg(F.sum("n").alias("n_all"))
    rows = (hidden.join(tokens.withColumnRenamed("n", "n_token"), ["run", "token"], "left").join(F.broadcast(totals), "run", "left")
            .join(pairs.select("run", F.col("a").alias("before"), F.col("b").alias("token"), F.col("n").alias("seen_before")), ["run", "before", "token"], "left")
            .join(contexts("a").withColumnRenamed("a", "before"), ["run", "before"], "left")
            .join(pairs.select("run", F.col("b").alias("after"), F.col("a").alias("token"), F.col("n").alias("seen_after")), ["run", "after", "token"], "left")
            .join(contexts("b").withColumnRenamed("b", "after"), ["run", "after"], "left"))
    frequency = (F.coalesce("n_token", F.lit(0)) + 1.0) / (F.coalesce("n_all", F.lit(0)) + vocabulary_size)
    p = (share("seen_before", "a", frequency) + share("seen_after", "b", frequency)) / 2
    return rows.groupBy("run").agg(F.sum("n").alias("n_masked"), (F.sum(-F.col("n") * F.log(p)) / F.sum("n")).alias("loss"),
                                   (F.sum(-F.col("n") * F.log(frequency)) / F.sum("n")).alias("loss_frequency"))
