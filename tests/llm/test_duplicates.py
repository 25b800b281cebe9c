"""Near-duplicate texts, benchmark passages and repeated passages against brute force on made-up rows."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from postsift.llm.decontamination import find_contaminated
from postsift.llm.minhash_dedup import near_duplicates
from postsift.llm.repeated_passages import remove_repeats

WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
SCHEMA = "doc_id long, text string, component_id string, node int"


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def changed(rng, text, n):
    words = text.split()
    for at in rng.sample(range(len(words)), n):
        words[at] = "changed"
    return " ".join(words)


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in rows], SCHEMA).repartition(3)


def components(sets, similar):
    ids = sorted(sets)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in combinations(ids, 2):
        if sets[a] and sets[b] and similar(sets[a], sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("width, percent", [(5, 80), (3, 85)])
def test_near_duplicates_match_all_pairs(spark, width, percent):
    rng = random.Random(width)
    texts = [None, "", " \t\n", "one", "One", "one two", "Ä b", "ä b", prose(rng, 30000)]
    for size in (12, 60, 300):
        base = prose(rng, size)
        texts += [base, base.upper(), *(changed(rng, base, n) for n in (1, 1, 2, 3, 5, 8))]
    chain = prose(rng, 200)
    for _ in range(8):
        chain = changed(rng, chain, 3)
        texts.append(chain)
    rng.shuffle(texts)
    rows = [(3 * i - 20, t) for i, t in enumerate(texts)]

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        width_here = min(width, len(words))
        return {tuple(words[k:k + width_here]) for k in range(len(words) - width_here + 1)} if words else set()
    sets = {i: shingles(t) for i, t in rows}
    expected = components(sets, lambda a, b: 100 * len(a & b) >= percent * len(a | b))
    got = near_duplicates(frame(spark, rows), width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), c, i == c) for i, c in expected.items()}
    assert len(got) == len(rows)


def test_near_duplicates_of_odd_rows(spark):
    rows = [(None, "a b c"), (None, "a b c"), (4, "a b c"), (4, "a b c"), (9, "A b c")]
    got = sorted(near_duplicates(frame(spark, rows)).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in got] == [
        (4, 4, True), (4, 4, True), (9, 4, False), (None, None, True), (None, None, True)]
    assert near_duplicates(frame(spark, []).where("false")).count() == 0


def test_passages_with_two_substitutions_are_found(spark):
    rng = random.Random(4)
    items = [(k, prose(rng, 13 + 3 * k)) for k in range(20)]
    odd_items = [(None, None), (50, ""), (51, "too short"), (None, prose(rng, 20)), (3, items[3][1])]
    cases = []
    for k, text in items:
        passage = " ".join(text.split()[-13:])
        for n in (0, 1, 2, 3):
            cases.append((f"{prose(rng, 20)}, {changed(rng, passage, n).upper()}. {prose(rng, 5)}", k, n))
    documents = [(i, t) for i, (t, _, _) in enumerate(cases)] + [
        (1000, None), (1001, ""), (1002, "too short"), (None, items[0][1]), (1003, odd_items[3][1]), (1003, "other")]
    benchmark = spark.createDataFrame(items + odd_items, "item_id long, text string").withColumn("doc_id", F.lit(1))
    got = {r.doc_id: r for r in find_contaminated(frame(spark, documents), benchmark).collect()}
    for i, (_, k, n) in enumerate(cases):
        assert (got[i].contaminated, got[i].item_ids) == ((n < 3), [k] if n < 3 else []), (i, k, n)
    assert [got[i].contaminated for i in (1000, 1001, 1002, None, 1003)] == [False, False, True, False, True]
    assert (got[1003].n_items, got[1003].item_ids) == (1, [])
    assert find_contaminated(frame(spark, documents), benchmark.where("false")).where("contaminated").count() == 0


def test_short_items_are_found_as_a_whole(spark):
    rng = random.Random(6)
    # Random signs, not real text.
    signs = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(n)) for n in (7, 20, 15)]
    items = [(n, prose(rng, n)) for n in range(2, 13)] + [(100, signs[0] + "\uff1f"), (101, signs[1])]
    documents = [(n, f"{prose(rng, 30)}: {t.upper()}? {prose(rng, n)}") for n, t in items[:11]]
    documents += [(20 + n, f"{prose(rng, 30)} {changed(rng, t, 1)} {prose(rng, 9)}") for n, t in items[:11]]
    documents += [(100, signs[2] + signs[0] + signs[2]), (101, f"{signs[2]}\u3002{signs[1][:9]}\u4e00{signs[1][10:]}{signs[2]}"), (102, signs[2]),
                  (103, items[10][1].rsplit(" ", 1)[0]), (104, items[10][1].rsplit(" ", 1)[1])]
    got = find_contaminated(frame(spark, documents), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: r.item_ids for r in got} == {i: [i] if i in dict(items) else [] for i, _ in documents}


def test_common_wording_is_found_but_not_telling(spark):
    documents = [(i, f"yes number {i}" + " the capital of Ruritania" * (i == 7)) for i in range(40)] + [(None, "yes"), (99, "no")]
    benchmark = spark.createDataFrame([(1, "Yes"), (2, "capital of Ruritania"), (3, None)], "item_id long, text string")
    got = {r.doc_id: r for r in find_contaminated(frame(spark, documents), benchmark).collect()}
    assert [got[i].item_ids for i in (0, 7, 99)] == [[1], [1, 2], []]
    assert [i for i, r in got.items() if r.telling] == [7] and sum(r.contaminated for r in got.values()) == 40


def test_repeated_passages_stay_once(spark):
    rng = random.Random(8)

    def sentences(*sizes):
        return " ".join(prose(rng, n).capitalize() + "." for n in sizes)
    passage, long_one = sentences(9, 10, 11, 12, 10), sentences(55)
    own = [sentences(8, 15, 9, 4) for _ in range(8)]
    documents = [
        (7, f"{own[0]} {passage}\n{own[1]}"), (2, f"{own[2]}\n{passage}"), (5, passage.upper()),
        (6, f"{own[3]}\n{long_one}\n{own[4]}"), (3, long_one),
        (8, f"{own[5]}\n{own[6]}\n{own[5]} Né."), (9, own[7]), (10, None), (11, ""), (None, passage), (12, "a. b. c. d."),
        (13, "a. b. c. d."), (14, sentences(5, 5)), (14, "...\n\n!")]
    got = remove_repeats(frame(spark, documents)).collect()
    left = {r.doc_id: r for r in got}
    assert len(got) == len(documents)
    assert left[7].text == f"{own[0]}\n{own[1]}" and left[7].n_removed == 1
    assert (left[2].text, left[2].n_removed, left[2].chars_removed) == (documents[1][1], 0, 0)
    assert (left[5].text, left[5].n_removed, left[5].chars_removed) == ("", 1, len(passage))
    assert left[6].text == f"{own[3]}\n{own[4]}"
    assert left[8].text == f"{own[5]}\n{own[6]} Né."
    for i in (3, 9, 10, 11, None, 12, 13):
        assert left[i].text == dict(documents)[i] and left[i].n_removed == 0
    assert remove_repeats(frame(spark, documents).where("false")).count() == 0


def test_passages_inside_long_sentences_stay_once(spark):
    rng = random.Random(9)
    documents, shared = [], []
    for k in range(0, 60, 2):
        passage = prose(rng, 51)
        shared.append(passage)
        documents += [(k, f"{prose(rng, 40 + k)} {passage} {prose(rng, 70)}"),
                      (k + 1, f"{prose(rng, 3)}. {prose(rng, k)} {passage}, {prose(rng, 9)}")]
    left = {r.doc_id: r for r in remove_repeats(frame(spark, documents)).collect()}
    for i, text in documents:
        if i % 2:
            words, kept = re.findall(r"\w+", text), re.findall(r"\w+", left[i].text)
            gone = len(words) - len(kept)
            start = next(k for k in range(len(words)) if words[:k] + words[k + gone:] == kept)
            assert left[i].n_removed == 1 and gone >= 30, i
            assert " ".join(words[start:start + gone]) in shared[i // 2]
        else:
            assert left[i].text == text


def test_passages_in_scripts_without_spaces(spark):
    rng = random.Random(10)

    def signs(n):
        # Random signs, not real text.
        return "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(n))
    passage = f"{signs(9)}\u3002{signs(8)}\uff0c{signs(7)}\uff01{signs(12)}\u3002"
    own = [f"{signs(14)}\u3002" for _ in range(4)]
    inside = signs(60)
    documents = [(1, own[0] + passage), (2, own[1] + passage + own[2]),
                 (3, signs(30) + inside + signs(20)), (4, signs(25) + inside + signs(30))]
    left = {r.doc_id: r.text for r in remove_repeats(frame(spark, documents)).collect()}
    assert (left[1], left[2], left[3]) == (documents[0][1], own[1] + own[2], documents[2][1])
    assert 55 <= len(left[4]) <= 85
