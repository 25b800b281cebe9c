"""Shared pieces of the SQL statements that restate the jobs (DuckDB dialect).

The statements restate what a job returns, independently of the Spark code,
over the project's tables registered as views under their own names. They
serve as tests of the jobs: tests/ run both and compare the results.
"""

from __future__ import annotations


def clean_sql(expr: str) -> str:
    """The six cleaning rules as a DuckDB expression over `expr`."""
    s = f"replace(replace({expr}, '<li> ', '<li>'), ' </li>', '</li>')"
    s = f"regexp_replace({s}, '([a-z])</li>', '\\1.</li>', 'g')"
    s = f"replace(replace({s}, '</li>', ' </li>'), chr(92), '')"
    return ("array_to_string(list_transform(string_split(" + s + ", ' '), lambda t: CASE "
            "WHEN contains(t, 'u202f') THEN replace(t, 'u202f', ' ') "
            "WHEN contains(t, 'http') THEN 'URL' ELSE t END), ' ')")


# The kept row per id and the accepted labelled set L.
LABELLED_CTE = """
kept AS (
  SELECT id, description, jobflag, posted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY posted_at DESC, description DESC NULLS LAST, jobflag DESC NULLS LAST) AS rn
    FROM train_posts) WHERE rn = 1
),
L AS (
  SELECT id, description, jobflag, posted_at FROM kept
  WHERE jobflag BETWEEN 1 AND 4 AND description IS NOT NULL
)"""

# Stratified folds: rows of a class ordered by md5('3:' || id), dealt round-robin from a class offset.
FOLDS_CTE = LABELLED_CTE + """,
sizes AS (SELECT jobflag, count(*) AS n FROM L GROUP BY jobflag),
offsets AS (
  SELECT jobflag, coalesce(sum(n) OVER (ORDER BY jobflag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 4
    AS off FROM sizes
),
ranked AS (
  SELECT L.*, row_number() OVER (PARTITION BY jobflag ORDER BY md5('3:' || CAST(id AS VARCHAR)), id) AS r FROM L
),
folds AS (
  SELECT r.id, """ + clean_sql("r.description") + """ AS description, r.jobflag,
         CAST((o.off + r.r - 1) % 4 AS INTEGER) AS fold
  FROM ranked r JOIN offsets o USING (jobflag)
)"""

# The prediction store: one usable row per key, and out-of-fold rows of L.
STORE_CTE = """
store AS (
  SELECT model, run, split, id, max_by(probs, written_at) AS probs, max(written_at) AS written_at
  FROM predictions WHERE probs IS NOT NULL AND len(probs) = 4
  GROUP BY model, run, split, id
)"""

OOF_CTE = LABELLED_CTE + "," + STORE_CTE + """,
valid1 AS (
  SELECT model, id, run, probs FROM (
    SELECT *, row_number() OVER (PARTITION BY model, id
      ORDER BY coalesce(TRY_CAST(run AS INTEGER), 2147483647), run) AS rn
    FROM store WHERE split = 'valid') WHERE rn = 1
),
oof AS (
  SELECT v.model, v.id, TRY_CAST(v.run AS INTEGER) AS fold, L.jobflag, v.probs,
         CAST(list_position(v.probs, list_max(v.probs)) AS INTEGER) AS pred,
         v.probs[L.jobflag] AS p_true,
         list_position(v.probs, list_max(v.probs)) = L.jobflag AS correct
  FROM valid1 v JOIN L USING (id)
)"""

GRID16 = "(SELECT t.jobflag, p.pred FROM range(1, 5) t(jobflag), (SELECT range AS pred FROM range(1, 5)) p)"

CONFUSION_CTE = OOF_CTE + """,
cm AS (
  SELECT m.model, g.jobflag, g.pred, coalesce(c.n, 0) AS n
  FROM (SELECT DISTINCT model FROM oof) m
  CROSS JOIN """ + GRID16 + """ g
  LEFT JOIN (SELECT model, jobflag, pred, count(*) AS n FROM oof GROUP BY ALL) c
    ON c.model = m.model AND c.jobflag = g.jobflag AND c.pred = g.pred
),
pcf AS (
  SELECT model, cls AS jobflag,
         sum(CASE WHEN jobflag = cls AND pred = cls THEN n ELSE 0 END) AS tp,
         sum(CASE WHEN jobflag <> cls AND pred = cls THEN n ELSE 0 END) AS fp,
         sum(CASE WHEN jobflag = cls AND pred <> cls THEN n ELSE 0 END) AS fn
  FROM cm, (SELECT range AS cls FROM range(1, 5)) c GROUP BY model, cls
),
mf1 AS (
  SELECT model, CAST(sum(CASE WHEN tp + fp + fn > 0 THEN 1 ELSE 0 END) AS INTEGER) AS n_classes,
         avg(CASE WHEN tp + fp + fn > 0 THEN CASE WHEN 2*tp + fp + fn = 0 THEN 0.0
             ELSE 2.0*tp / (2*tp + fp + fn) END END) AS macro_f1
  FROM pcf GROUP BY model
)"""

# Class weights over all of L (the all-rows run) and per-row sample weights.
WEIGHTS_CTE = """
cw AS (SELECT jobflag, (SELECT count(*) FROM L) / (4.0 * count(*)) AS weight FROM L GROUP BY jobflag),
sw AS (SELECT L.id, L.jobflag, cw.weight FROM L JOIN cw USING (jobflag))"""

# Per-row losses (p_t = probability of the true class).
def ln_sql(x: str) -> str:
    return f"(CASE WHEN {x} <= 0 THEN -'inf'::DOUBLE ELSE ln({x}) END)"


CE_ROW = f"(-{ln_sql('p_true')})"
FOCAL_ROW = f"(pow(1 - p_true, 2) * {CE_ROW})"
SMOOTHED_ROW = ("(-list_sum(list_transform(range(1, 5), lambda c: CASE WHEN c = jobflag "
                f"THEN 0.9 * pow(1 - probs[c], 2) * {ln_sql('probs[c]')} "
                f"ELSE (0.1 / 3) * {ln_sql('probs[c]')} END)))")
DICE_ROW = ("(1 - (2 * (pow(1 - p_true, 2) * p_true) + 1) / ((pow(1 - p_true, 2) * p_true) + 1 + 1))")


def _entity_map_sql() -> str:
    """HTML named character references as a DuckDB MAP (the standard library's table plus apos)."""
    from html.entities import name2codepoint
    names = dict(name2codepoint)
    names.setdefault("apos", 0x27)
    pairs = ", ".join("'{}': '{}'".format(n, chr(c).replace("'", "''")) for n, c in sorted(names.items()))
    return "MAP {" + pairs + "}"


def decode_refs_sql(expr: str) -> str:
    """Character references decoded, piece by piece after each '&' (DuckDB)."""
    ref = "regexp_extract(p, '^(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*;)', 1)"
    body = f"regexp_replace({ref}, ';$', '')"
    is_hex = f"(starts_with({body}, '#x') OR starts_with({body}, '#X'))"
    is_dec = f"(starts_with({body}, '#') AND NOT {is_hex})"
    hex_digits, dec_digits = f"{body}[3:]", f"{body}[2:]"
    number = (f"(CASE WHEN {is_hex} AND length({hex_digits}) <= 8 THEN TRY_CAST(('0x' || {hex_digits}) AS BIGINT) "
              f"WHEN {is_dec} AND length({dec_digits}) <= 10 THEN TRY_CAST({dec_digits} AS BIGINT) END)")
    valid = f"({number} IS NOT NULL AND {number} > 0 AND {number} <= 1114111 AND NOT ({number} BETWEEN 55296 AND 57343))"
    char = f"chr(CAST(CASE WHEN {valid} THEN {number} ELSE 65533 END AS INTEGER))"
    named = f"{_entity_map_sql()}[{body}]"
    repl = f"(CASE WHEN {is_hex} OR {is_dec} THEN {char} ELSE {named} END)"
    piece = (f"(CASE WHEN length({ref}) > 0 AND {repl} IS NOT NULL THEN {repl} || p[length({ref}) + 1:] "
             f"ELSE '&' || p END)")
    parts = f"string_split({expr}, '&')"
    decoded = f"({parts}[1] || array_to_string(list_transform({parts}[2:], lambda p: {piece}), ''))"
    return f"(CASE WHEN contains({expr}, '&') THEN {decoded} ELSE {expr} END)"


def strip_html_sql(expr: str) -> str:
    """Plain text: script and style elements, comments and tags removed, references decoded (DuckDB)."""
    s = f"regexp_replace({expr}, '(?is)<script\\b[^>]*>.*?</script\\s*>', '', 'g')"
    s = f"regexp_replace({s}, '(?is)<style\\b[^>]*>.*?</style\\s*>', '', 'g')"
    s = f"regexp_replace({s}, '(?s)<!--.*?-->', '', 'g')"
    s = f"regexp_replace({s}, '<[A-Za-z/!][^>]*>', '', 'g')"
    return decode_refs_sql(s)


def words_sql(expr: str) -> str:
    """Lower-cased runs of letters, digits and '_' (empty list for null)."""
    return f"list_transform(regexp_extract_all(coalesce({expr}, ''), '[\\p{{L}}\\p{{Nd}}_]+'), lambda w: lower(w))"


# Plain text of L and of the test postings (class 0), as the text jobs read it.
PLAIN_CTE = LABELLED_CTE + """,
posts AS (
  SELECT id, jobflag, description FROM L
  UNION ALL SELECT id, 0 AS jobflag, description FROM test_posts
),
plain AS (SELECT id, jobflag, """ + strip_html_sql(clean_sql("description")) + """ AS text FROM posts),
worded AS (SELECT id, jobflag, text, """ + words_sql("text") + """ AS w FROM plain)"""
