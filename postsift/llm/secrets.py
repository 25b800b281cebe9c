"""Secrets in text and source code, found by patterns and by the names that literals are assigned to."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.session import table_path

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "named")

# name = literal, in the forms of common languages and configuration files:
# = or : or := or => after a plain, quoted or bracketed name, or : type =; the
# quotes may be triple and have a prefix, or stand in a bracket.
PREFIX = r"""(?:(?:[bBrRuUfFtTL]{1,2}|u8R?|[@$]{1,2}|b?r\#+)(?=["']))?+(?:""(?=")|''(?='))?+"""
PAIR = re.compile(rf"""(?<![\w.$-])([A-Za-z_$][\w.$-]*+)["'\]]*+[ \t]*+
                       (?:\??:[ \t]*+(?:&(?:'\w++[ \t]++)?)?[A-Za-z_][\w.:]*+(?:[\[<][^\n=;"']{{0,80}}[\]>])?\??(?:[ \t]*+\|[ \t]*+[\w.]++)*+
                          (?:[ \t]++=(?![=>])|=(?=[ \t]*+{PREFIX}["']))
                         |(?::=|=>|[=:])(?!=))[ \t]*+(?:\([ \t]*+\n?[ \t]*+(?=[\w\#]{{0,3}}["']))?+{PREFIX}
                       (?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|([^\s"',;(){{}}\[\]<>]++)(?![ \t]*+[(\[]))""", re.A | re.X)
# A further string that is joined to the one before, with an operator or by standing next to it.
JOINED = re.compile(r"""[ \t]*+(?:(?:[+.&]|\|\|)[ \t]*+)?+(?:\\?\n[ \t]*+)?+(?:(?:[+.&]|\|\|)[ \t]*+)?+
                        (?:"((?:[^"\\\n]|\\.)*+)"(?![ \t]*+[:=])|'((?:[^'\\\n]|\\.)*+)'(?![ \t]*+[:=]))""", re.A | re.X)
# <name>literal</name>, and name: | with the literal in the indented lines below.
TAGGED = re.compile(r"<([A-Za-z][\w.:-]*+)(?:[ \t][^<>\n]*+)?>([^<>]++)</\1[ \t]*+>", re.A)
BLOCK = re.compile(r"^([ \t]*+)(?:- )?([A-Za-z_][\w.-]*+)[ \t]*+:[ \t]*+[|>][+-]?[ \t]*+\n((?:\1[ \t]++\S.*+(?:\n|\Z))++)", re.A | re.M)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# How surely a name with this part, or pair of parts, names a secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.9,
             "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "bearer": 0.8, "signature": 0.5,
             "api key": 1.0, "private key": 1.0, "access key": 1.0, "signing key": 0.9, "encryption key": 0.9}
MIN_SCORE = 0.6
# From this score of its name on, a quoted literal may consist of plain words or letters, unless it is a placeholder.
STRONG_NAME = 0.9
PLACEHOLDER = re.compile(r"[$#]?\{.*\}|<.*>|\[.*\]|%.*%|%\(\w+\)s|\$\w+|\$\(.*\)", re.S)
PLACEHOLDER_WORDS = set("""a access an and api apikey auth below bearer change changeme confirm credential credentials current default
                           dummy empty encryption enter example field forgot here hidden incorrect input insert invalid is key me
                           missing must my new none not null of old optional or passphrase passwd password passwords placeholder
                           please private provide pwd redacted repeat replace required reset sample secret set signing string test
                           text the this to todo token type undefined unknown user username value with wrong your""".split())


def name_score(name: str) -> float:
    parts = [p.lower() for p in PART.findall(name)]
    return max((SENSITIVE.get(p, 0.0) for p in [*parts, *map(" ".join, zip(parts, parts[1:]))]), default=0.0)


def is_placeholder(value: str) -> bool:
    """Whether a value stands for a secret still to be put in, or speaks about one."""
    parts = [p.lower() for p in PART.findall(value)]
    return bool(PLACEHOLDER.fullmatch(value) or parts and PLACEHOLDER_WORDS.issuperset(parts))


def literal_score(value: str, any_words: bool = False) -> float:
    """0 for what reads like a word, a path or a placeholder; up to 1 for long varied strings.

    any_words: only placeholders and short values get 0.
    """
    plain = any(c.isspace() for c in value) or not any(c.isdigit() for c in value)
    if len(value) < 8 or plain and (not any_words or is_placeholder(value)):
        return 0.0
    return min(1.0, len(set(value)) / 8)


def literal_pairs(text: str) -> list[tuple[int, str, list[tuple[int, int]], str | None]]:
    """(place, name, spans of the literal's parts, another name if that is assigned), in the order of the text."""
    found = []
    for pair in PAIR.finditer(text):
        group = pair.lastindex
        spans = [pair.span(group)]
        if group < 4:
            while more := JOINED.match(text, spans[-1][1] + 1):
                spans.append(more.span(more.lastindex))
        found.append((pair.start(), pair[1], spans, pair[4]))
    found += [(m.start(), m[1], [m.span(2)], None) for m in TAGGED.finditer(text)]
    for m in BLOCK.finditer(text):
        lines = re.finditer(r"\S(?:.*\S)?", m[3])
        found.append((m.start(), m[2], [(m.start(3) + k.start(), m.start(3) + k.end()) for k in lines], None))
    return sorted(found, key=lambda pair: pair[0])


def named_literals(text: str) -> list[tuple[int, int]]:
    """Literals that a sensitive name gets, directly or through other names, wherever these are defined.

    Strings that are joined are judged as one, and all their parts are found.
    """
    pairs = literal_pairs(text)
    known: dict[str, tuple[list[tuple[int, int]], bool]] = {}
    for _, name, spans, other in reversed(pairs):  # what is defined later counts where nothing is before
        if other is None or other not in known:
            known[name] = spans, other is None
    found = set()
    for _, name, spans, other in pairs:
        spans, quoted = known.get(other, (spans, False)) if other else (spans, True)
        known[name] = spans, quoted
        if score := name_score(name):
            value = "".join(text[slice(*span)] for span in spans)
            if score * literal_score(value, quoted and score >= STRONG_NAME) >= MIN_SCORE:
                found.update(span for span in spans if span[1] > span[0])
    return sorted(found)


def find_spans(text: str | None) -> list[tuple[int, int, int, int]]:
    """(start, number of the kind, end, start of the secret itself), in this order."""
    if not text:
        return []
    found = [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    found += [(start, 3, end, start) for start, end in named_literals(text)]
    return sorted(found)


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))


@F.pandas_udf(SPANS)
def secret_spans(text: pd.Series) -> pd.Series:
    """Where a text holds secrets, by start and kind, in characters.

    assign: a secret's usual name with a value of 12 characters or more; access:
    cloud access keys; hex: 16 hexadecimal digits or more; named: any literal
    that reaches a variable, setting or tag with a sensitive name, also through
    constants; calls and expressions are no literals. Null and empty texts hold none.
    """
    return text.map(lambda t: [{"kind": KINDS[k], "start": s, "end": e} for s, k, e, _ in find_spans(t)])


@F.pandas_udf(T.StringType())
def without_secrets(text: pd.Series) -> pd.Series:
    """The text with [secret] in place of each secret; names and other text stay, and null stays null."""
    def redact(t):
        out, done = [], 0
        for start, end in sorted((begin, end) for _, _, end, begin in find_spans(t)):
            if start >= done:
                out += [t[done:start], "[secret]"]
            done = max(done, end)
        return "".join([*out, t[done:]]) if out else t
    return text.map(redact, na_action="ignore")


def find_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and the spans of secret_spans(); other columns are ignored."""
    return documents.select(F.col(id_col), secret_spans(F.col(text_col)).alias("spans"))


def document_secrets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Secrets in `documents`: counts by kind, all spans as kind:start:end, and a digest of the pattern ones."""
    found = find_secrets(spark.read.parquet(table_path(table_dir, "documents")))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "named")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"), count("named"))
