"""Words, vocabularies, fixed-length encodings and text profiles.

Word counting is an explode followed by an aggregate with map-side combine, so
a frequent word (or a class holding most rows) is summed per task before any
shuffle. Vocabularies are bounded by their size parameter and are the only
tables broadcast to the token rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.functions.text import words

PAD_ID, UNK_ID, CLS_ID, SEP_ID, MASK_ID = 0, 1, 2, 3, 4
# Reserved tokens and their ids, in id order.
RESERVED = [("[PAD]", PAD_ID), ("[UNK]", UNK_ID), ("[CLS]", CLS_ID), ("[SEP]", SEP_ID), ("[MASK]", MASK_ID)]
MAX_LEN = 512
WINDOW = MAX_LEN - 2


def word_counts(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Occurrences (n) and containing rows (docs) per (keys, token)."""
    per_doc = texts.select(*keys, "id", F.explode(words(F.col("text"))).alias("token")) \
        .groupBy(*keys, "id", "token").agg(F.count(F.lit(1)).alias("c"))
    return per_doc.groupBy(*keys, "token").agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("docs"))


def build_vocabulary(texts: DataFrame, n: int = 30000) -> DataFrame:
    """token, id, n: five reserved tokens, then the n most frequent words (count desc, word asc)."""
    counts = texts.select(F.explode(words(F.col("text"))).alias("token")) \
        .groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("token").asc()]
    top = counts.orderBy(*order).limit(n)
    ranked = top.select("token", (F.row_number().over(Window.orderBy(*order)) + len(RESERVED) - 1)
                        .cast("int").alias("id"), F.col("n").cast("long"))
    spark = texts.sparkSession
    reserved = spark.createDataFrame(RESERVED, "token string, id int").withColumn("n", F.lit(None).cast("long"))
    return reserved.unionByName(ranked)


def encode_sequences(docs: DataFrame, vocab: DataFrame, max_len: int = MAX_LEN,
                     keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """keys, input_ids, attention_mask, label for docs (keys, text, label).

    [CLS], the ids of the first max_len - 2 words (unknown words -> [UNK]), [SEP],
    then padding. Texts are cut before exploding, so a 20,000-word posting
    sends at most max_len - 2 tokens to the shuffle.
    """
    window = max_len - 2
    keys = list(keys)
    tokens = docs.select(*keys, "label", F.posexplode_outer(F.slice(words(F.col("text")), 1, window))
                         .alias("pos", "token"))
    lookup = F.broadcast(vocab.select("token", F.col("id").alias("tid")))
    joined = tokens.join(lookup, "token", "left")
    item = F.when(F.col("pos").isNotNull(), F.struct("pos", F.coalesce("tid", F.lit(UNK_ID)).alias("tid")))
    grouped = joined.groupBy(*keys, "label").agg(F.array_sort(F.collect_list(item)).alias("s"))
    ids = F.col("s.tid")
    n = F.size("s")
    return grouped.select(
        *keys,
        F.concat(F.array(F.lit(CLS_ID)), ids, F.array(F.lit(SEP_ID)), F.array_repeat(F.lit(PAD_ID), window - n))
        .alias("input_ids"),
        F.concat(F.array_repeat(F.lit(1), n + 2), F.array_repeat(F.lit(0), window - n)).alias("attention_mask"),
        F.col("label").cast("int").alias("label"))


def content_length(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """id, n_tokens (= sum of the attention mask - 2 = min(words, window)), truncated."""
    n = F.size(words(F.col("text")))
    return docs.select("id", F.least(n, F.lit(window)).cast("int").alias("n_tokens"),
                       (n > window).alias("truncated"))


def tfidf_features(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """id, token, tf, tfidf = tf * ln((N + 1) / (df + 1)) for vocabulary words of full texts."""
    n_docs = docs.select("id").distinct().count()
    words_only = F.broadcast(vocab.where(F.col("n").isNotNull()).select("token"))
    tf = docs.select("id", F.explode(words(F.col("text"))).alias("token")) \
        .join(words_only, "token", "left_semi") \
        .groupBy("id", "token").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((F.lit(n_docs) + 1.0) / (F.col("df") + 1.0))
    return tf.join(F.broadcast(df), "token").select(
        "id", "token", F.col("tf").cast("long"), (F.col("tf") * idf).alias("tfidf"))


def top_words_per_class(texts: DataFrame, k: int, exclude: DataFrame | None = None) -> DataFrame:
    """jobflag, rank, word, n, docs: the k most frequent words per class (n desc, word asc)."""
    counts = word_counts(texts, ["jobflag"])
    if exclude is not None:
        counts = counts.join(F.broadcast(exclude.select("token")), "token", "left_anti")
    w = Window.partitionBy("jobflag").orderBy(F.col("n").desc(), F.col("token").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "jobflag", F.col("rank").cast("int"), F.col("token").alias("word"), F.col("n").cast("long"),
        F.col("docs").cast("long"))


def class_grid(spark, classes: range) -> DataFrame:
    return spark.range(classes.start, classes.stop).select(F.col("id").cast("int").alias("jobflag"))


def text_length_profile(texts: DataFrame, classes: range = range(0, 5), window: int = WINDOW) -> DataFrame:
    """Per class: documents, empty texts, mean characters and words, longest, and share over the window."""
    present = texts.where(F.col("text").isNotNull())
    n_words = F.size(words(F.col("text")))
    agg = present.groupBy("jobflag").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum((n_words == 0).cast("long")).alias("n_empty"),
        F.avg(F.length("text").cast("double")).alias("chars_avg"),
        F.avg(n_words.cast("double")).alias("words_avg"),
        F.max(n_words).cast("long").alias("words_max"),
        F.sum((n_words > window).cast("long")).alias("over_510"))
    grid = class_grid(texts.sparkSession, classes)
    out = grid.join(agg, "jobflag", "left")
    n = F.coalesce("n_docs", F.lit(0)).cast("long")
    return out.select(
        "jobflag", n.alias("n_docs"), F.coalesce("n_empty", F.lit(0)).cast("long").alias("n_empty"),
        "chars_avg", "words_avg", "words_max", F.coalesce("over_510", F.lit(0)).cast("long").alias("over_510"),
        F.try_divide(F.col("over_510").cast("double"), n.cast("double")).alias("share_over_510"))


QUANTILES = [0.5, 0.9, 0.95, 0.99]


def token_length_quantiles(texts: DataFrame, quantiles: list[float] = QUANTILES,
                           accuracy: int = 10000) -> DataFrame:
    """Per class with texts: approximate word-count percentiles (rank error about 1 / accuracy)."""
    n_words = F.size(words(F.col("text")))
    agg = texts.where(F.col("text").isNotNull()).groupBy("jobflag").agg(
        F.percentile_approx(n_words, quantiles, accuracy).alias("v"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    return agg.select("jobflag", F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("words"))).alias("z")) \
        .select("jobflag", F.col("z.q").alias("q"), F.col("z.words").cast("long").alias("words"))


def vocabulary_size_estimate(texts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per class with rows: exact word occurrences and an HLL estimate of distinct words."""
    tokens = texts.select("jobflag", F.explode_outer(words(F.col("text"))).alias("token"))
    return tokens.groupBy("jobflag").agg(
        F.count("token").cast("long").alias("n_words"),
        F.approx_count_distinct("token", rsd).cast("double").alias("distinct_words"))
