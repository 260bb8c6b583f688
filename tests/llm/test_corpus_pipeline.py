import corpus_pipeline
from corpus_pipeline import STAGES
from eddy.sources.tables import load


def test_stages_take_effect(spark, sf_small):
    docs = load(spark, sf_small, "documents")
    item = load(spark, sf_small, "benchmark").where("length(text) > 100").first().text
    article = " ".join(f"calm{i} words in a plain order" for i in range(60))
    planted = spark.createDataFrame(
        [
            (900_001, article, "en", "s", 1), (900_002, article + " end", "en", "s", 1), (900_003, "Look: " + item, "en", "s", 1),
            (900_004, "Buy!! Now!! " * 90, "en", "s", 1), (900_005, "It is ann@mail.example.org, made up.", "en", "s", 1),
            (900_006, None, None, None, None), (900_007, "", "en", "s", 0),
        ],
        docs.schema,
    )
    kept = {}
    docs = docs.unionByName(planted)
    for name, stage in STAGES[:-1]:
        result = stage(spark, docs, sf_small)
        assert result.schema.names == docs.schema.names
        docs = corpus_pipeline.stored(result, "test")
        kept[name] = {r.doc_id: r.text for r in docs.where("doc_id > 900000").collect()}
    assert 900_004 not in kept["quality"] and len(kept["quality"]) == 6
    assert 900_002 not in kept["near_duplicates"] and len(kept["near_duplicates"]) == 5
    assert set(kept["decontamination"]) == {900_001, 900_005, 900_006, 900_007}
    assert kept["personal_data"][900_005] == "It is [EMAIL], made up."
    packed = STAGES[-1][1](spark, docs, sf_small)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_empty_table(spark, sf_small):
    docs = load(spark, sf_small, "documents").limit(0)
    for _, stage in STAGES:
        assert stage(spark, docs, sf_small).count() == 0
