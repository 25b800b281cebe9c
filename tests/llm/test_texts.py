"""Secrets, license notices, page texts, chats, mixtures, toxicity and vectors on rows made up for the tests."""

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from postsift.llm import chat_format, licences, mixing, page_text, secrets, toxicity
from postsift.llm.embedding_dedup import near_vectors


def test_secrets_by_pattern_name_and_constant():
    # All credentials here are made up.
    text = ('BASE = "q7Zp2-m4Xw9k"\nservice.privateKey = BASE\nTOKEN: abcdefghijkl\npassword=short\n'
            'id AKIAABCDEFGHIJKLMN x 0123456789abcdef\nnote: 12345678abc\npwd := \'n0t-a-w0rd!\'')
    found = [(secrets.KINDS[k], text[s:e]) for s, k, e, _ in secrets.find_spans(text)]
    assert found == [("named", "q7Zp2-m4Xw9k"), ("assign", "TOKEN: abcdefghijkl"), ("access", "AKIAABCDEFGHIJKLMN"),
                     ("hex", "0123456789abcdef"), ("named", "n0t-a-w0rd!")]
    assert secrets.find_spans(None) == secrets.find_spans("") == secrets.find_spans("The secret: of it. " * 9999) == []


@pytest.mark.parametrize("text, secret", [
    # All credentials here are made up.
    ('password: str = "hunter2hunter2"', "hunter2hunter2"),
    ('const apiKey: string = "q7Zp2m4Xw9k"', "q7Zp2m4Xw9k"),
    ("db_password: Optional[str]='n0t-a-w0rd!'", "n0t-a-w0rd!"),
    ("pwd: str | None = BASE", None),
    ('pwd = b"n0t-a-w0rd!"', "n0t-a-w0rd!"),
    ('pwd = """n0t-a-w0rd!"""', "n0t-a-w0rd!"),
    ('pwd: "kqzvhwpxjm"', "kqzvhwpxjm"),
    ("passphrase = 'correct horse battery staple'", "correct horse battery staple"),
    ('WORDS = "violet umbrella orchard"\nprivate_key: str = WORDS', "violet umbrella orchard"),
    ("pwd: q7Zp2m4Xw9k= x", "q7Zp2m4Xw9k="),
    ("passphrase: somewhere", None), ('pwd = "Enter your password"', None), ('pwd = "${DB_PASSWORD}"', None),
    ('signature = "with kind regards"', None), ('pwd = "********"', None)])
def test_secrets_behind_types_and_prefixes_or_of_plain_words(text, secret):
    assert [text[s:e] for s, e in secrets.named_literals(text)] == ([secret] if secret else [])


# Made up for the test, no real credentials.
@pytest.mark.parametrize("text, secrets_found", [
    (r'pwd = "abc\"def12345xyz9"', [r'abc\"def12345xyz9']),
    ('password = "q7Zp2m" + "4Xw9kR81"', ["q7Zp2m", "4Xw9kR81"]),
    ('db_pwd = ("q7Zp2m"\n          "4Xw9kR81")', ["q7Zp2m", "4Xw9kR81"]),
    ("$pwd = 'q7Zp2m' .\n  '4Xw9kR81';", ["q7Zp2m", "4Xw9kR81"]),
    ("<password>q7Zp2m4Xw9</password>", ["q7Zp2m4Xw9"]),
    ('<db-password type="plain">q7Zp2m4Xw9</db-password>', ["q7Zp2m4Xw9"]),
    ("db:\n  private_key: |\n    q7Zp2m4Xw9kR81\n    mB5tY8vN3c\n  port: 5432", ["q7Zp2m4Xw9kR81", "mB5tY8vN3c"]),
    ('client.pwd = KEY_1\nKEY_1 = "q7Zp2m4Xw9"', ["q7Zp2m4Xw9"]),
    ("token = get_token2(user1)", []),
    ("token = tokens_by_id2[user1]", []),
    ('"passwd": "", "user": "somebody12345"', []),
    ("<p>password</p><p>q7Zp2m4Xw9</p>", []),
])
def test_secrets_in_the_syntax_of_code_and_settings(text, secrets_found):
    assert [text[s:e] for s, e in secrets.named_literals(text)] == secrets_found


def test_secret_search_takes_time_in_step_with_the_text():
    for piece in ("password: ", 'a = "', "<a>", "k: |\n  x\n", '"x" + ', "\\\"", "token = x"):
        text = piece * (200_000 // len(piece))
        start = time.perf_counter()
        secrets.find_spans(text)
        assert time.perf_counter() - start < 10


def test_redaction_keeps_the_rest(spark):
    rows = [(1, 'é token = "abcdefghijkl1234" z', 0), (2, None, 0), (None, "clean", 0)]
    got = spark.createDataFrame(rows, "doc_id long, text string, spans int").select(
        "doc_id", secrets.without_secrets("text").alias("t"))
    assert {r.doc_id: r.t for r in got.collect()} == {1: 'é token = "[secret]" z', 2: None, None: "clean"}


def test_license_windows_match_brute_force(spark):
    rng = random.Random(3)
    words = "cc by all rights reserved general public license the of to is licensed under apache version 2 0".split()
    texts = [None, "", "CC-BY", "cc.by cc,by", "All rights\nreserved", *(" ".join(rng.choices(words, k=60)) for _ in range(40))]
    got = {r.doc_id: r for r in licences.find_notices(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()}
    apache = set("licensed under the apache license version 2 0".split())
    for i, text in enumerate(texts):
        own = re.findall(r"[a-z0-9]+", (text or "").lower())
        exact = sorted((k, t.label) for t in licences.PHRASES for k in range(len(own))
                       if own[k:k + len(t.text.split())] == t.text.split())
        assert sorted((n.start, n.label) for n in got[i].notices if n.exact) == exact
        best = max((len(apache & set(own[k:k + 8])) / 8 for k in range(len(own))), default=0)
        assert max((n.containment for n in got[i].notices if n.label == "apache"), default=0) == (best if best >= 0.8 else 0)
        assert got[i].n_words == len(own)


def test_notices_of_similar_licenses_are_told_apart(spark):
    texts = ["under the GNU Lesser General Public License", "under the GNU Affero General Public License", "the GNU General Public License",
             "terms of the Eclipse Public License 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
             "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
             "This is free and unencumbered software released into the public domain.", "free software for the public good", "", None,
             "Neither the name of the author nor the names of its contributors may be used to endorse or promote products derived from this software"]
    frame = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, notices string")
    got = {r.doc_id: {n.label for n in r.notices} for r in licences.find_notices(frame).collect()}
    assert [got[k] for k in range(len(texts))] == [{"gpl", "lgpl"}, {"gpl", "agpl"}, {"gpl"}, {"epl"}, {"mpl"}, {"isc"}, {"unlicense"},
                                                   set(), set(), set(), {"bsd"}]
    assert licences.find_notices(frame.limit(0)).count() == 0


def test_templates_from_a_table(spark):
    table = spark.createDataFrame([("own", "for internal use only"), ("own", "for internal use only"), ("own", None), (None, "x"), ("none", "...")],
                                  "label string, text string")
    own = licences.templates_from(table)
    assert own == [licences.Template("own", "for internal use only")]
    frame = spark.createDataFrame([(1, "a b: For INTERNAL use only!"), (2, "for use")], "doc_id long, text string")
    got = {r.doc_id: [(n.label, n.start) for n in r.notices] for r in licences.find_notices(frame, own).collect()}
    assert got == {1: [("own", 2)], 2: []}
    with pytest.raises(ValueError):
        licences.templates_from(table, most=1)


def test_page_text(spark):
    page = ('<html><head><title>t</title></head><body><nav><a>menu</a></nav><div class="ad">buy</div><article><h1>A &amp; B</h1>'
            '<script>var t="</p>";</script><p>one <b>t</b>wo<br>three\n four<p>five</p><div id="comments"><p>reader</p></div>'
            '</article><footer>foot</footer></body></html>')
    site = [(k, f"http://a.org/{k}", f"<body><div>Same on all pages</div><section><p>text {k}</p></section></body>", "")
            for k in range(10, 18)]
    rows = [(1, "http://b.org/x", page, ""), (2, None, None, ""), (3, "x", "", ""), (3, "x", "<p>open <i", ""), *site]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    text = {r.page_id: r.text for r in got}
    assert text[1] == "A & B one two three four five" and text[2] == "" and len(got) == len(rows)
    assert all(text[k] == f"text {k}" for k in range(10, 18))


@pytest.mark.parametrize("page, expected", [
    ('<p class="ad">buy<p>one<p>two', "one two"),
    ('<p class="notice"><b>buy<p>one</p>two', "one two"),
    ('<article><p class="ad">buy<div>one</div></article>', "one"),
    ('<ul><li class="share"><p>buy<li>one<ul><li>two</ul>three</ul>', "one two three"),
    ('<table><tr><td class="ad">buy<td>one<tr><td>two</table>three', "one two three")])
def test_elements_without_closing_tags_end(page, expected):
    assert " ".join(text for _, text, _ in page_text.text_blocks(page)) == expected


@pytest.mark.parametrize("page, expected", [
    ('<body class="has-sidebar"><p>one</p><div class="sidebar">links</div></body>', "one"),
    ('<body class="menu"><div class="no-comments"><p>one</p></div></body>', "one"),
    ('<article class="post share"><p>one</p><div id="comments"><article class="comment">reader</article></div></article>', "one"),
    ('<div class="sidebar right"><main><p>one <span class="ad">buy</span>two</p></main></div><div class="ad">buy</div>', "one two"),
    ('<header class="x"><p>top</p></header><div class="header">top</div>one', "one")])
def test_names_do_not_drop_what_holds_the_article(page, expected):
    assert " ".join(text for _, text, _ in page_text.text_blocks(page)) == expected


def test_headings_stay_with_what_they_head(spark):
    page = ("<article><h2>Summary</h2><p>text {0}</p><h2 class='x'>More</h2><h3>Details</h3><p>more {0}</p>"
            "<div class='box'><h4>Follow us</h4><p>Every day at ten.</p></div></article>")
    rows = [(k, "http://a.b/%d" % k, page.format("word%d" % k)) for k in range(12)]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {k: f"Summary text word{k} More Details more word{k}" for k in range(12)}


def test_copies_of_pages_are_no_template(spark):
    def page(k):
        return "<body>" + "".join(f"<p>text {k} {n}</p>" for n in range(5)) + "</body>"
    copies = [(k, "http://a.org/", page(0)) for k in range(1000)] + [(k, "http://a.org/", page(k)) for k in range(1000, 1100)]
    alike = [(2000, "http://b.org/", "<p>so</p>" * 6)]
    notices = [(k, "http://c.org/", f"<article><p>text {k}</p><div>Same in all articles</div></article>") for k in range(3000, 3008)]
    frame = spark.createDataFrame(copies + alike + notices, "page_id long, url string, html string")
    text = {r.page_id: r.text for r in page_text.main_text(frame).collect()}
    assert text[0] == text[999] == " ".join(f"text 0 {n}" for n in range(5)) and text[1099].startswith("text 1099 0 ")
    assert text[2000] == "so so so so so so"
    assert all(text[k] == f"text {k}" for k in range(3000, 3008))


def test_chats_are_read_back(spark):
    texts = ["</s>[INST] ok [/INST]", "<\\s>\\</s>", "<\\\\/s>", "", None, "a\nb", "[\\INST]", "$1\\"]
    rows = [(k % 3, k, ["user", "assistant", None, "to\nol </s>"][k % 4], t) for k, t in enumerate(texts * 4)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    got = {r.conv_id: r for r in chat_format.read_chats(chat_format.format_chats(frame)).collect()}
    digests = {r.conv_id: r for r in chat_format.chat_digests(frame).collect()}
    for conv in range(3):
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert [tuple(t) for t in got[conv].turns] == turns
        loss = "".join(t for r, t in turns if r == "assistant")
        assert digests[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert re.findall(r"(?s)<s>(.*?)</s>", got[conv].formatted).__len__() == sum(r == "assistant" for r, _ in turns)


def test_layouts_give_the_same_chats(spark):
    one = spark.createDataFrame([(1, "hi", "there", 5)], "conv_id long, prompt string, response string, turn int")
    two = spark.sql("select 1L conv_id, array(struct('human' as `from`, 'hi' as value), struct('gpt' as `from`, 'there' as value)) conversations")
    three = spark.sql("select 1L conv_id, 'hi' instruction, '' input, 'there' output")
    results = {chat_format.format_chats(f).first().formatted for f in (one, two, three)}
    assert results == {"[INST]user\nhi[/INST]<s>there</s>"}
    with pytest.raises(ValueError):
        chat_format.format_chats(spark.sql("select 1L conv_id, 2 other"))


def test_layout_with_the_most_fields_wins(spark):
    # Turns made up for the test.
    frame = spark.createDataFrame([(1, 0, "user", "hi", "p", "r"), (1, 1, "assistant", "there", "p", "r")],
                                  "conv_id long, turn int, role string, text string, prompt string, response string")
    assert [type(layout) for layout in chat_format.fitting_layouts(frame.schema)] == [chat_format.TurnRow, chat_format.Exchange]
    assert chat_format.format_chats(frame).first().formatted == "[INST]user\nhi[/INST]<s>there</s>"
    own = (*chat_format.LAYOUTS, chat_format.Exchange(("question",), "reply"))
    asked = spark.sql("select 1L conv_id, 'hi' question, 'there' reply")
    assert [(r.role, r.text) for r in chat_format.canonical_turns(asked, "conv_id", own).orderBy("turn").collect()] == [
        ("user", "hi"), ("assistant", "there")]


def test_rows_of_several_layouts_share_a_table(spark):
    # Turns made up for the test.
    rows = [(1, [("user", "hi"), ("assistant", "there")], None, None, None), (2, None, "hi", "there", None),
            (3, [], "hi", None, "there"), (4, None, "hi", None, None)]
    frame = spark.createDataFrame(rows, "conv_id long, messages array<struct<role string, content string>>, "
                                        "prompt string, response string, completion string")
    got = {r.conv_id: r.formatted for r in chat_format.format_chats(frame).collect()}
    both = "[INST]user\nhi[/INST]<s>there</s>"
    assert got == {1: both, 2: both, 3: both, 4: "[INST]user\nhi[/INST]<s></s>"}


def test_shares_and_routes():
    assert mixing.share_out(90, [5, 2, 1], [20, 100, 100]) == pytest.approx([20, 140 / 3, 70 / 3])
    # Only the shared pattern can serve b; repeats are used where nothing else is left.
    taken = mixing.route({("a",): 100, ("a", "b"): 50}, {"a": 100, "b": 80}, 2)
    assert taken == {("a",): 100, ("a", "b"): 80}
    assert mixing.route({}, {}, 2) == {}


def test_mixture_meets_its_targets(spark):
    rng = random.Random(1)
    rows = [(i if i % 50 else None, " ".join("w" * rng.randint(0, 40)) or None, rng.choice(["a", "a", "a", "b", "ü", None]), i)
            for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mixing.mix_by_weight(frame.repartition(5)).collect()
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_by_weight(frame.repartition(2)).collect()))
    assert len(got) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in got)
    for target in {r.target for r in got}:
        assert abs(sum(r.taken for r in got if r.target == target) - target) <= 1
    assert sum(r.taken for r in got) == pytest.approx(1.5 * sum(r.size for r in got), abs=4)
    assert mixing.mix_by_weight(frame.where("false")).count() == 0


def test_toxicity_learns_from_every_labelled_text(spark):
    # Made-up words: each toxic one stands in two of the labelled texts only.
    def word(k: int) -> str:
        return hashlib.md5(str(k).encode()).hexdigest()[:9]

    n = 24000
    texts = [(i, f"{word(i % 500)} {word(1000 + i // 2) if i % 4 < 2 else word(i % 700)}", "en", int(i % 4 < 2)) for i in range(n)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, lang string, toxic int").repartition(4).cache()
    model = toxicity.train(frame.select("doc_id", "text", "lang"), frame.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(frame, model).join(frame.select("doc_id", F.col("toxic").alias("label")), "doc_id")
    found = scored.where("label = 1").agg(F.avg("predicted")).first()[0]
    assert found > 0.9 and scored.where("label = 0").agg(F.avg("predicted")).first()[0] < 0.1


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(2)
    words, bad = [f"w{k}" for k in range(300)], ["badone", "badtwo", "badthree"]
    rows = []
    for i in range(1500):
        text = rng.choices(words, k=rng.randint(5, 60))
        if i % 5 == 0:
            text[rng.randrange(len(text))] = rng.choice(bad)
        rows.append((i, " ".join(text), rng.choice(["en", None]), int(i % 5 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.train(frame, frame.where("doc_id < 1000").select("doc_id", "toxic"))
    odd = spark.createDataFrame([(None, None, None, 0), (-1, "", "xx", 1)], frame.schema)
    got = toxicity.score_toxicity(frame.where("doc_id >= 1000").unionByName(odd), model).collect()
    right = sum(r.predicted == (r.doc_id % 5 == 0) for r in got if r.doc_id is not None and r.doc_id >= 0)
    assert right >= 0.97 * 500 and len(got) == 502 and all(0 <= r.score <= 1 for r in got)
    assert toxicity.train(frame, frame.where("toxic = 0")) is None
    assert toxicity.score_toxicity(odd, None).where("score = 0").count() == 2


def test_toxicity_training_takes_little_of_the_driver(spark, monkeypatch):
    # Made-up texts of many different words, so that a pass changes most of the network.
    rng = random.Random(3)
    rows = [(i, " ".join(f"{rng.getrandbits(40):x}" for _ in range(60)), "en", i % 2) for i in range(2000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    collected, shared = [], []
    to_arrow, broadcast = type(frame).toArrow, SparkContext.broadcast
    monkeypatch.setattr(type(frame), "toArrow", lambda self: collected.append(to_arrow(self)) or collected[-1])
    monkeypatch.setattr(SparkContext, "broadcast", lambda self, value: shared.append(broadcast(self, value)) or shared[-1])
    network, _ = toxicity.train(frame, frame.select("doc_id", "toxic"))
    assert collected and all(t.num_rows > 0.5 * toxicity.ROWS for t in collected)
    # A row's number, and its parameters and sums of squares, no wider than in the network.
    assert all(t.nbytes <= 1.1 * t.num_rows * (4 + 2 * network.table[0].nbytes) for t in collected)
    assert shared and not any(os.path.exists(b._path) for b in shared)  # the driver keeps none of them


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(12, 8))
    vectors = [(centers[k % 12] + rng.normal(0, 0.15, 8)).tolist() for k in range(300)]
    rows = [(i, v, i % 3 if i % 20 else None) for i, v in enumerate(vectors)]
    rows += [(400, vectors[1], 1), (401, vectors[1], 1), (402, None, 1), (403, [0.0] * 8, 1), (404, [float("nan")] * 8, 1),
             (405, [], 1), (406, [None] * 8, 1), (None, vectors[1], 1)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, g in rows
            if i is not None and g is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    label = {i: g for i, _, g in rows}
    links = {i: {j for j in unit if j != i and label[j] == label[i] and unit[i] @ unit[j] >= 0.93} for i in unit}
    component = {i: i for i in label}
    for _ in range(50):
        component |= {i: min([component[i], *(component[j] for j in links[i])]) for i in unit}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("node", F.lit(1))
    got = near_vectors(frame.repartition(3), "vec_id", "embedding", "label", tile_rows=16).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.vec_id is not None:
            assert (r.n_links, r.component_id) == (len(links.get(r.vec_id, ())), component[r.vec_id])
