"""CSV readers, and augmentation composed from method letters."""

import pytest
from postsift.plans import texts
from postsift.sources import tables

# Made-up postings for the test: a quoted comma, a doubled quote and a line break inside a field.
LABELLED_CSV = 'id,description,jobflag\n1,"<li>a, b</li>",2\n2,"<li>say ""hi""</li>\n<li>next</li>",4\n3,,1\n'


def test_labelled_csv_reads_quoted_multiline_fields(spark, tmp_path):
    path = tmp_path / "train.csv"
    path.write_text(LABELLED_CSV)
    rows = {r["id"]: r for r in tables.read_labelled_csv(spark, str(path)).collect()}
    assert rows[1]["description"] == "<li>a, b</li>" and rows[1]["jobflag"] == 2
    assert rows[2]["description"] == '<li>say "hi"</li>\n<li>next</li>'
    assert rows[3]["description"] is None and rows[3]["posted_at"] is None
    assert tables.read_labelled_csv(spark, str(path)).columns == tables.TRAIN_POSTS.names


def test_csv_with_other_columns_fails_fast(spark, tmp_path):
    path = tmp_path / "other.csv"
    path.write_text("key,text,label\n1,x,2\n")
    with pytest.raises(Exception):
        tables.read_labelled_csv(spark, str(path)).collect()


def test_unlabelled_csv(spark, tmp_path):
    path = tmp_path / "test.csv"
    path.write_text('id,description\n7,"<li>x</li>"\n')
    assert [tuple(r) for r in tables.read_unlabelled_csv(spark, str(path)).collect()] == [(7, "<li>x</li>", None)]
