"""Filters of the corpus pipeline on rows made up for the tests."""

import random

import corpus_pipeline

WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]


def test_documents_without_an_id_are_filtered_too(spark, tmp_path):
    rng = random.Random(12)

    def prose(n):
        return " ".join(rng.choices(WORDS, k=n))
    rows = [(i, prose(20) + (" badone" if i % 5 == 0 else ""), "en") for i in range(1000)]
    leaked, copied, clean = prose(20), prose(40), prose(30)
    odd = [(None, prose(20) + " badone", "en"), (None, leaked, "en"), (None, copied, "en"), (None, copied, "en"),
           (None, clean, "en"), (None, None, None)]
    schema = "doc_id long, text string, lang string"
    documents = spark.createDataFrame(rows + odd, schema).repartition(3)
    spark.createDataFrame([(i, int(i % 5 == 0)) for i, _, _ in rows], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def unnamed(stage):
        left = stage(spark, documents, str(tmp_path))
        assert left.columns == documents.columns
        return sorted((r.text or "" for r in left.where("doc_id is null").collect()))
    texts = [t or "" for _, t, _ in odd]
    assert unnamed(corpus_pipeline.drop_toxic) == sorted(texts[1:])
    assert unnamed(corpus_pipeline.drop_near_duplicates) == sorted(texts[:3] + texts[4:])
    assert unnamed(corpus_pipeline.drop_contaminated) == sorted(texts[:1] + texts[2:])


def test_mixture_takes_each_document_by_its_own_size(spark):
    rows = [(None, "one", "a"), (None, "one two", "a"), (None, "word " * 300, "a"), (None, None, "a"), (4, "word " * 50, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix(spark, documents, "")
    assert mixed.columns == [*documents.columns, "words_taken"]
    got = [(r.doc_id, len(r.text.split()), r.words_taken) for r in mixed.collect()]
    assert len({n for _, n, _ in got}) == len(got) and all(0 < taken <= 2 * n for _, n, taken in got)
    assert 353 * 1.4 < sum(taken for *_, taken in got) < 353 * 1.6
