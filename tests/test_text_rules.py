"""Cleaning and markup rules on small rows built here (the texts are made up for the tests)."""

from pyspark.sql import functions as F

from postsift.functions.text import clean_description, decode_char_refs, strip_html, words

BS = "\\"
GOLDEN = [
    ("<li> abc </li><li>Def9</li>", "<li>abc. </li><li>Def9 </li>"),
    ("<li>see https://a.b/c </li>", "<li>see URL </li>"),
    (f"a{BS}u202fb http://x{BS}u202fy z", "a b http://x y z"),
    ("  two  sp </li>", "  two  sp. </li>"),
    ("<li>x)</li>", "<li>x) </li>"),
    ("ABC</li>", "ABC </li>"),
    ("", ""),
    (None, None),
    ("a b keeps the real narrow space", "a b keeps the real narrow space"),
    ("<li>  two spaces</li>", "<li> two spaces. </li>"),
]


def test_cleaning_golden_rows(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(GOLDEN)], "i int, t string")
    got = {r["i"]: r["c"] for r in df.select("i", clean_description(F.col("t")).alias("c")).collect()}
    for i, (_, want) in enumerate(GOLDEN):
        assert got[i] == want, (GOLDEN[i], got[i])


def test_cleaning_is_not_idempotent(spark):
    df = spark.createDataFrame([(f"a{BS}u202fb http://x{BS}u202fy z",)], "t string")
    once = df.select(clean_description(F.col("t")).alias("t"))
    twice = once.select(clean_description(F.col("t")).alias("t")).first()["t"]
    assert twice == "a b URL y z"


def test_strip_html(spark):
    rows = [
        ("<ul><li>abc. </li><li>x &amp; y </li></ul>", "abc. x & y "),
        ("<SCRIPT type='x'>var a = \"</li>\";</SCRIPT>kept", "kept"),
        ("<style>p {}</style>a<!-- note <b> -->b", "ab"),
        ("1 &lt; 2 &#65;&#x42; &copy; &bogus; & alone", "1 < 2 AB © &bogus; & alone"),
        ("plain text without markup", "plain text without markup"),
        ("a < b", "a < b"),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "t string, want string")
    for r in df.select(strip_html(F.col("t")).alias("got"), "want").collect():
        assert r["got"] == r["want"]


def test_decode_invalid_code_points(spark):
    df = spark.createDataFrame([("&#0;&#xD800;&#1114112;",)], "t string")
    assert df.select(decode_char_refs(F.col("t")).alias("d")).first()["d"] == "�" * 3


def test_words_are_lower_case_letter_digit_runs(spark):
    df = spark.createDataFrame([("Data-Scientist, Ｒust_2 café 東京 🙂x",), (None,)], "t string")
    got = [r["w"] for r in df.select(words(F.col("t")).alias("w")).collect()]
    assert got[0] == ["data", "scientist", "ｒust_2", "café", "東京", "x"]
    assert got[1] == []


def test_html5_references_are_decoded(spark):
    import html

    from postsift.functions.text import decode_char_refs
    texts = ["&check; &colon;&NewLine;", "&#150; &#x93;", "a &amp; b &unknown; &fjlig;", "&#0;&#xD800;"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(decode_char_refs(F.col("t")).alias("o"))
    assert [r.o for r in got.collect()] == [html.unescape(t) for t in texts]


def test_class_missing_from_a_training_side(spark):
    from postsift.operators.model import fit_runs, out_of_fold
    words = {1: "red", 2: "green", 3: "blue", 4: "black"}
    rows = [(10 * c + i, c, i % 2 if c != 2 else 0, [words[c], "the"]) for c in words for i in range(6)]
    folds = spark.createDataFrame(rows, "id long, jobflag int, fold int, tokens array<string>")
    got = out_of_fold(fit_runs(folds, 2), folds, 2).collect()
    assert all(len(r.probs) == 4 and abs(sum(r.probs) - 1) < 1e-9 for r in got)
    assert all(r.pred == r.jobflag for r in got if r.jobflag != 2)
    assert all(r.probs[1] == 0 for r in got if r.fold == 0)


def test_a_text_is_cleaned_once_for_all_rules(spark, capsys):
    df = spark.createDataFrame([("<li>a &amp; b</li>",)], "t string")
    df.select(words(strip_html(clean_description(F.col("t")))).alias("w")).explain(True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert plan.count("([a-z])</li>") == 1


def test_texts_of_one_file_are_dealt_to_several_tasks(spark, tmp_path):
    from postsift.plans.learning import test_rows as tokens_of_test_postings
    posts = spark.range(40).select("id", F.lit("a text").alias("description"), F.current_timestamp().alias("posted_at"))
    posts.coalesce(1).write.parquet(str(tmp_path / "test_posts.parquet"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # which would join parts as small as these
    try:
        got = tokens_of_test_postings(spark, str(tmp_path)).withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(got) == 40 and len({r["part"] for r in got}) > 1
