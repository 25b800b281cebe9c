"""License notices in text, found with an exact set-similarity join of word windows and templates."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.words import PLAIN, blocks, word_hashes
from postsift.session import table_path


class Template(NamedTuple):
    """A notice; `exact` ones must stand word for word, others need most of their words close together."""
    label: str
    text: str
    exact: bool = False


PHRASES = (Template("cc-by", "cc by", True), Template("gpl", "general public license", True),
           Template("reserved", "all rights reserved", True))
# Opening words and names of common licenses. Of up to four words all must be there.
NOTICES = (
    Template("apache", "licensed under the apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("cc", "licensed under a creative commons license"),
    Template("bsd", "redistributions of source code must retain the above copyright notice this list of conditions"),
    Template("bsd", "nor the names of its contributors may be used to endorse or promote products derived from this software"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
    Template("agpl", "affero general public license"),
    Template("epl", "eclipse public license"),
    Template("lgpl", "lesser general public license"),
    Template("mpl", "mozilla public license"),
)
MOST_TEMPLATES = 10_000


def templates_from(table: DataFrame, most: int = MOST_TEMPLATES) -> list[Template]:
    """Templates from rows (label, text), sorted; rows without a label or words are left out.

    Every task holds all templates, so a table of more than `most` is an error.
    """
    rows = table.select("label", "text").dropna().distinct().limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"more than {most} templates")
    return sorted(Template(r["label"], r["text"]) for r in rows if len(word_hashes(r["text"])))


def word_counts(documents: DataFrame, text_col: str, words: np.ndarray) -> np.ndarray:
    """How often each of the (sorted) word hashes occurs in all texts."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(len(words), np.int64)
        for frame in frames:
            for block in blocks(frame["text"], PLAIN):
                at = np.minimum(np.searchsorted(words, block.hashes), len(words) - 1)
                found += np.bincount(at[words[at] == block.hashes], minlength=len(words))
        yield pd.DataFrame({"word": np.arange(len(words)), "n": found})
    totals = (documents.select(F.col(text_col).alias("text")).mapInPandas(count, "word int, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(len(words), np.int64)
    out[totals["word"].to_numpy(int)] = totals["n"].to_numpy(int)
    return out


def find_notices(documents: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES, containment: float = 0.8,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of words that holds enough of a template's distinct words.

    Words are runs of letters and digits, A-Z in lower case. A template is compared
    with all windows of as many words as it has. Its words are put in order of
    their frequency in all documents; a window that shares `containment` of
    them must hold one of the rarest few (the prefix), so only windows around
    those are compared. A window with too few words before the text's end, or
    whose prefix word comes too late in the order for enough words to follow, is
    skipped as well.

    Returns one row per input row: the id, n_words, and notices: label, start (word
    number from 0), containment and exact, one for each place of an exact template
    and one for each stretch of overlapping windows of another. Null and empty
    texts have none. Other columns are ignored.
    """
    hashes = [word_hashes(t.text) for t in templates]
    vocabulary = np.unique(np.concatenate(hashes))
    counts = dict(zip(vocabulary.tolist(), word_counts(documents, text_col, vocabulary).tolist()))
    prefixes: dict[int, list[tuple[int, int]]] = {}
    needed = []
    for no, (template, words) in enumerate(zip(templates, hashes)):
        order = sorted(set(words.tolist()), key=lambda w: (counts[w], w))
        needed.append(len(order) if template.exact else math.ceil(containment * len(order) - 1e-9))
        for rank, word in enumerate(order[:len(order) - needed[no] + 1]):
            prefixes.setdefault(word, []).append((no, rank))
    known = np.zeros(1 << 16, bool)
    known[np.array(list(prefixes), np.uint64) & np.uint64(0xFFFF)] = True

    def search(words: np.ndarray, places: np.ndarray) -> list[dict]:
        best: dict[tuple[int, int], float] = {}
        for place in places.tolist():
            for no, rank in prefixes.get(int(words[place]), ()):
                own, distinct = hashes[no], set(hashes[no].tolist())
                for start in range(max(0, place - len(own) + 1), place + 1):
                    window = words[start:start + len(own)]
                    if min(len(window), len(distinct) - rank) < needed[no] or (no, start) in best:
                        continue
                    if templates[no].exact:
                        if np.array_equal(window, own):
                            best[no, start] = 1.0
                    elif (common := len(distinct.intersection(window.tolist()))) >= needed[no]:
                        best[no, start] = common / len(distinct)
        found, last = [], {}
        for (no, start), share in sorted(best.items()):
            if not templates[no].exact and start - last.get(no, (-len(words),))[0] < len(hashes[no]):
                notice = last[no][1]
                if share > notice["containment"]:
                    notice |= {"start": start, "containment": share}
            else:
                notice = {"label": templates[no].label, "start": start, "containment": share, "exact": templates[no].exact}
                found.append(notice)
            last[no] = (start, notice)
        return found

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts, notices = [], []
            for block in blocks(frame["text"], PLAIN):
                hits = np.flatnonzero(known[block.hashes & np.uint64(0xFFFF)])
                edges = np.searchsorted(hits, block.bounds)
                for (_, words), low, high in zip(block.texts(), edges[:-1], edges[1:]):
                    counts.append(words.stop - words.start)
                    notices.append(search(block.hashes[words], hits[low:high] - words.start) if high > low else [])
            yield pd.DataFrame({"id": frame["id"], "n_words": counts, "notices": notices})

    key = documents.schema[id_col].dataType.simpleString()
    return (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(scan, f"id {key}, n_words long, "
                               "notices array<struct<label string, start long, containment double, exact boolean>>")
            .withColumnRenamed("id", id_col))


def document_licences(spark: SparkSession, table_dir: str) -> DataFrame:
    """License phrases and notices in `documents`: places, labels and the best containment."""
    found = find_notices(spark.read.parquet(table_path(table_dir, "documents")))
    exact = F.filter("notices", lambda n: n["exact"])

    def labels(notices):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    starts = F.transform(exact, lambda n: n["start"])
    return found.select("doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(exact).alias("base_labels"), labels(F.col("notices")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("notices", lambda n: n["containment"])), F.lit(0.0)).alias("score"))
