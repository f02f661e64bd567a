import corpus_pipeline
from hirelake.llm.tables import read


def test_stages_take_effect(spark, data_root):
    docs = read(spark, f"{data_root}/sf0.001", "documents")
    # Repeated and odd rows, and a made-up credential.
    odd = spark.createDataFrame([(10_001, None, "en", "a", 0), (10_002, "12 !", None, None, 4), (10_003, "the and of there password=abcdefgh to the heed", "en", "a", 46)], docs.schema)
    docs = docs.unionByName(odd).unionByName(docs.limit(5))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
        assert kept.columns == docs.columns, name
        before, after = ({r["doc_id"]: r["text"] for r in x.collect()} for x in (docs, kept))
        if name == "language ID":
            assert {10_001, 10_002} <= before.keys() - after.keys() and len(after) > 0.97 * len(before)
        if name == "n-gram Jaccard join":
            assert kept.count() == len(after) <= len(before)
        if name == "secret scans":
            assert after[10_003] == "the and of there [secret] to the heed"
        docs = kept
    assert corpus_pipeline.pack_sequences(spark, docs, "").count() >= docs.count()
