import pytest
from pyspark.sql import functions as F

from eddy.llm.quality import document_quality, held_out, train, with_scores
from eddy.sources.tables import load


def test_held_out_documents_are_told_apart(spark, sf_small):
    scored = document_quality(spark, sf_small)
    assert scored.count() == load(spark, sf_small, "documents").count()
    judged = scored.where("held_out").join(load(spark, sf_small, "labels"), "doc_id")
    assert judged.where("quality = 0").count() > 3
    assert judged.where("predicted <> quality").count() <= 0.02 * judged.count()


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, f"plain words number {i} in a calm order", True) for i in range(80)]
    rows += [(i, f"BUY!! NOW!! {i}!! " * 3, False) for i in range(100, 140)]
    return spark.createDataFrame(rows, "doc_id long, text string, good boolean")


def test_odd_rows_have_scores(spark, labelled):
    texts = [None, "", " ", "é", "BUY!! " * 50_000, "calm words in order"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "9 as score", "null as good")
    docs = docs.unionByName(docs)
    rows = with_scores(docs, train(labelled)).orderBy("doc_id").collect()
    assert len(rows) == 12 and all(0 <= r.score <= 1 and r.good is None for r in rows)
    assert rows[0].score == rows[1].score == rows[2].score == rows[3].score
    assert rows[8].score < 0.3 < rows[10].score


def test_missing_labels(spark, labelled):
    assert with_scores(labelled, train(labelled.limit(0))).where("score <> 0.5").count() == 0
    assert with_scores(labelled, train(labelled.where("good"))).where("score < 0.9").count() == 0
    assert with_scores(labelled.limit(0), train(labelled)).count() == 0


def test_fold_depends_on_the_id(spark):
    share = spark.range(10_000).agg(F.avg(held_out("id").cast("int"))).first()[0]
    assert abs(share - 0.2) < 0.02
    assert spark.sql("SELECT CAST(NULL AS bigint) AS id").select(held_out("id")).first()[0] is False
