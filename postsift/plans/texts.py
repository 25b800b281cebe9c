"""Jobs on posting text: plain text, list items, vocabularies, encodings and profiles.

Labelled texts are those of the accepted set L (one per id); unlabelled texts
are the test postings, which form class 0 in per-class profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.text import (U202F_MARK, URL_MARK, clean_description, count_non_space_runs,
                                     count_tokens_containing, remove_tags, split_items, strip_html)
from postsift.operators import vocab as voc
from postsift.plans import sql_parts as sp
from postsift.plans.postings import labelled_set
from postsift.sources import tables

VOCAB_SIZE = 30000
SMALL_VOCAB_SIZE = 2000


def cleaned_postings(spark: SparkSession, table_dir: str) -> DataFrame:
    """id, jobflag (0 for test postings), description cleaned: L and test_posts."""
    lab = labelled_set(spark, table_dir).select("id", "jobflag", "description")
    test = tables.test_posts(spark, table_dir).select("id", F.lit(0).alias("jobflag"), "description")
    both = lab.unionByName(test)
    return both.select("id", "jobflag", clean_description(F.col("description")).alias("description"))


def plain_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """id, jobflag (0 for test), text: the cleaned description without markup."""
    return cleaned_postings(spark, table_dir).select("id", "jobflag", strip_html(F.col("description")).alias("text"))


def labelled_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    return plain_texts(spark, table_dir).where(F.col("jobflag") > 0)


def vocabulary(spark: SparkSession, table_dir: str, n: int = VOCAB_SIZE) -> DataFrame:
    return voc.build_vocabulary(plain_texts(spark, table_dir), n)


def encoding_input(spark: SparkSession, table_dir: str) -> DataFrame:
    """id, text, label (jobflag - 1, null for test postings)."""
    return plain_texts(spark, table_dir).select(
        "id", "text", F.when(F.col("jobflag") > 0, F.col("jobflag") - 1).cast("int").alias("label"))


def strip_html_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """id, text: plain text of every cleaned posting."""
    return plain_texts(spark, table_dir).select("id", "text")


def list_items(spark: SparkSession, table_dir: str) -> DataFrame:
    """id, pos, item, n_words: the pieces of each cleaned posting split on '<li>'."""
    docs = cleaned_postings(spark, table_dir)
    items = docs.select("id", F.posexplode(split_items(F.col("description"))).alias("pos", "item"))
    return items.select("id", F.col("pos").cast("int"), "item",
                        count_non_space_runs(remove_tags(F.col("item"))).cast("int").alias("n_words"))


def url_token_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per class 0..4: descriptions and tokens hit by the URL and u202f token rules (raw text)."""
    lab = labelled_set(spark, table_dir).select("jobflag", "description")
    test = tables.test_posts(spark, table_dir).select(F.lit(0).alias("jobflag"), "description")
    rows = lab.unionByName(test)
    url = count_tokens_containing(F.col("description"), URL_MARK)
    u202f = count_tokens_containing(F.col("description"), U202F_MARK)
    agg = rows.groupBy("jobflag").agg(
        F.count("description").alias("n_docs"),
        F.sum((url > 0).cast("long")).alias("docs_url"),
        F.sum((u202f > 0).cast("long")).alias("docs_u202f"),
        F.sum(url.cast("long")).alias("tokens_url"),
        F.sum(u202f.cast("long")).alias("tokens_u202f"))
    grid = voc.class_grid(spark, range(0, 5))
    cols = ["n_docs", "docs_url", "docs_u202f", "tokens_url", "tokens_u202f"]
    return grid.join(agg, "jobflag", "left").select(
        "jobflag", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])


def build_vocabulary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Reserved tokens and the 30,000 most frequent words with their ids."""
    return vocabulary(spark, table_dir)


def encode_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """512-id sequences with [CLS]/[SEP], truncation, padding and an attention mask."""
    return voc.encode_sequences(encoding_input(spark, table_dir), vocabulary(spark, table_dir))


def content_length(spark: SparkSession, table_dir: str) -> DataFrame:
    return voc.content_length(encoding_input(spark, table_dir))


def tfidf_features(spark: SparkSession, table_dir: str) -> DataFrame:
    docs = encoding_input(spark, table_dir)
    return voc.tfidf_features(docs, vocabulary(spark, table_dir))


def oov_terms(spark: SparkSession, table_dir: str, n: int = SMALL_VOCAB_SIZE, k: int = 50) -> DataFrame:
    """Per class the k most frequent words outside a vocabulary of n words."""
    small = vocabulary(spark, table_dir, n)
    return voc.top_words_per_class(labelled_texts(spark, table_dir), k, exclude=small)


def class_term_frequencies(spark: SparkSession, table_dir: str, k: int = 20) -> DataFrame:
    """Per class the k most frequent words, with the share of the class's postings holding each."""
    texts = labelled_texts(spark, table_dir)
    top = voc.top_words_per_class(texts, k)
    sizes = texts.groupBy("jobflag").agg(F.count(F.lit(1)).alias("_rows"))
    return top.join(F.broadcast(sizes), "jobflag").select(
        "jobflag", "rank", "word", "n", "docs", (F.col("docs") / F.col("_rows")).alias("share"))


def text_length_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    return voc.text_length_profile(plain_texts(spark, table_dir))


def token_length_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    return voc.token_length_quantiles(plain_texts(spark, table_dir))


def vocabulary_size_estimate(spark: SparkSession, table_dir: str) -> DataFrame:
    return voc.vocabulary_size_estimate(plain_texts(spark, table_dir))


# SQL statements (DuckDB, tables as views) stating what the jobs above return.

URL_TOKEN_COUNTS_SQL = "WITH " + sp.LABELLED_CTE + """,
rows AS (SELECT jobflag, description FROM L UNION ALL SELECT 0 AS jobflag, description FROM test_posts),
t AS (SELECT jobflag, description,
             coalesce(len(list_filter(string_split(description, ' '), lambda x: contains(x, 'http'))), 0) AS u,
             coalesce(len(list_filter(string_split(description, ' '), lambda x: contains(x, 'u202f'))), 0) AS v
      FROM rows),
a AS (SELECT jobflag, count(description) AS n_docs, sum(CAST(u > 0 AS BIGINT)) AS docs_url,
             sum(CAST(v > 0 AS BIGINT)) AS docs_u202f, sum(u) AS tokens_url, sum(v) AS tokens_u202f
      FROM t GROUP BY jobflag)
SELECT CAST(g.range AS INTEGER) AS jobflag, coalesce(n_docs, 0) AS n_docs, coalesce(docs_url, 0) AS docs_url,
       coalesce(docs_u202f, 0) AS docs_u202f, coalesce(tokens_url, 0) AS tokens_url,
       coalesce(tokens_u202f, 0) AS tokens_u202f
FROM range(0, 5) g LEFT JOIN a ON a.jobflag = g.range
"""

LIST_ITEMS_SQL = "WITH " + sp.LABELLED_CTE + f""",
docs AS (SELECT id, {sp.clean_sql('description')} AS d FROM L
         UNION ALL SELECT id, {sp.clean_sql('description')} AS d FROM test_posts),
items AS (SELECT id, string_split(d, '<li>') AS parts FROM docs WHERE d IS NOT NULL),
x AS (SELECT id, unnest(parts) AS item, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos FROM items)
SELECT id, pos, item,
       CAST(len(regexp_extract_all(regexp_replace(item, '<[^>]*>', '', 'g'),
            '[^\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+')) AS INTEGER)
         AS n_words
FROM x
"""

STRIP_HTML_TEXT_SQL = "WITH " + sp.PLAIN_CTE + "\nSELECT id, text FROM plain"

# Word counts over every plain text, ranked by count then word (code-point order).
_VOCAB_CTE = sp.PLAIN_CTE + """,
counts AS (SELECT t AS token, count(*) AS n FROM (SELECT unnest(w) AS t FROM worded) GROUP BY t),
top AS (SELECT token, n, row_number() OVER (ORDER BY n DESC, token) AS r FROM counts)"""


def vocabulary_sql(size: int) -> str:
    return "WITH " + _VOCAB_CTE + f"""
SELECT * FROM (VALUES ('[PAD]', 0, NULL::BIGINT), ('[UNK]', 1, NULL), ('[CLS]', 2, NULL), ('[SEP]', 3, NULL),
                      ('[MASK]', 4, NULL)) v(token, id, n)
UNION ALL SELECT token, CAST(r + 4 AS INTEGER) AS id, n FROM top WHERE r <= {size}
"""


BUILD_VOCABULARY_SQL = vocabulary_sql(VOCAB_SIZE)

CONTENT_LENGTH_SQL = "WITH " + sp.PLAIN_CTE + """
SELECT id, CAST(least(len(w), 510) AS INTEGER) AS n_tokens, len(w) > 510 AS truncated FROM worded
"""

TEXT_LENGTH_PROFILE_SQL = "WITH " + sp.PLAIN_CTE + """,
agg AS (
  SELECT jobflag, count(*) AS n_docs, sum(CASE WHEN len(w) = 0 THEN 1 ELSE 0 END) AS n_empty,
         avg(length(text)) AS chars_avg, avg(len(w)) AS words_avg, max(len(w)) AS words_max,
         sum(CASE WHEN len(w) > 510 THEN 1 ELSE 0 END) AS over_510
  FROM worded WHERE text IS NOT NULL GROUP BY jobflag
)
SELECT CAST(g.range AS INTEGER) AS jobflag, coalesce(a.n_docs, 0) AS n_docs, coalesce(a.n_empty, 0) AS n_empty,
       a.chars_avg, a.words_avg, CAST(a.words_max AS BIGINT) AS words_max, coalesce(a.over_510, 0) AS over_510,
       a.over_510 / a.n_docs AS share_over_510
FROM range(0, 5) g LEFT JOIN agg a ON a.jobflag = g.range
"""

# Per class of L: occurrences and containing rows of every word.
_CLASS_WORDS_CTE = sp.PLAIN_CTE + """,
cw AS (
  SELECT jobflag, token, sum(c) AS n, count(*) AS docs FROM (
    SELECT jobflag, id, t AS token, count(*) AS c FROM (SELECT jobflag, id, unnest(w) AS t FROM worded WHERE jobflag > 0)
    GROUP BY jobflag, id, t) GROUP BY jobflag, token
)"""

CLASS_TERM_FREQUENCIES_SQL = "WITH " + _CLASS_WORDS_CTE + """,
sizes AS (SELECT jobflag, count(*) AS rows_ FROM worded WHERE jobflag > 0 GROUP BY jobflag),
ranked AS (SELECT *, row_number() OVER (PARTITION BY jobflag ORDER BY n DESC, token) AS r FROM cw)
SELECT CAST(r.jobflag AS INTEGER) AS jobflag, CAST(r.r AS INTEGER) AS rank, r.token AS word, r.n, r.docs,
       r.docs / s.rows_ AS share
FROM ranked r JOIN sizes s USING (jobflag) WHERE r.r <= 20
"""

OOV_TERMS_SQL = "WITH " + _VOCAB_CTE + """,
cw AS (
  SELECT jobflag, token, sum(c) AS n, count(*) AS docs FROM (
    SELECT jobflag, id, t AS token, count(*) AS c FROM (SELECT jobflag, id, unnest(w) AS t FROM worded WHERE jobflag > 0)
    GROUP BY jobflag, id, t) GROUP BY jobflag, token
),
outside AS (SELECT * FROM cw WHERE token NOT IN (SELECT token FROM top WHERE r <= """ + str(SMALL_VOCAB_SIZE) + """)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY jobflag ORDER BY n DESC, token) AS r FROM outside)
SELECT CAST(jobflag AS INTEGER) AS jobflag, CAST(r AS INTEGER) AS rank, token AS word, n, docs
FROM ranked WHERE r <= 50
"""

ENCODE_SEQUENCES_SQL = "WITH " + _VOCAB_CTE + """,
vocab AS (SELECT token, CAST(r + 4 AS INTEGER) AS tid FROM top WHERE r <= """ + str(VOCAB_SIZE) + """),
pos AS (SELECT id, u.t AS token, u.i AS i FROM worded, unnest(w[1:510]) WITH ORDINALITY AS u(t, i)),
ids AS (
  SELECT p.id, list(coalesce(v.tid, 1) ORDER BY p.i) AS content
  FROM pos p LEFT JOIN vocab v USING (token) GROUP BY p.id
)
SELECT w.id,
       [2] || coalesce(ids.content, []::INTEGER[]) || [3]
         || list_transform(range(510 - len(coalesce(ids.content, []))), lambda x: 0) AS input_ids,
       list_transform(range(len(coalesce(ids.content, [])) + 2), lambda x: 1)
         || list_transform(range(510 - len(coalesce(ids.content, []))), lambda x: 0) AS attention_mask,
       CASE WHEN w.jobflag > 0 THEN CAST(w.jobflag - 1 AS INTEGER) END AS label
FROM worded w LEFT JOIN ids USING (id)
"""
