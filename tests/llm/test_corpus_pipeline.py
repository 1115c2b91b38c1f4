import corpus_pipeline
from tests.llm.odd_documents import ROWS, documents


def test_stages_bear_odd_documents(spark, scratch):
    spark.createDataFrame([(1, 0), (2, None), (6, 1)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for rows in (ROWS, []):
        for name, stage in corpus_pipeline.STAGES:
            docs = documents(spark, rows)
            found = stage(spark, docs, scratch)
            assert name == "encoding" or found.columns == docs.columns
            assert found.count() <= 2 * len(rows)


def test_one_document_of_each_group_stays(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, data_root)
    again = corpus_pipeline.drop_near_duplicates(spark, kept, data_root)
    assert 0 < kept.count() == again.count() <= docs.count()


def test_repeated_rows_and_rows_without_id_leave_one(spark, scratch):
    # Made-up texts, loaded twice.
    texts = [(3, "one two three four"), (2, "one two three four"), (None, "five six seven eight"), (None, "one two three four"), (5, "nine ten")]
    docs = documents(spark, [(*t, "en", "a", 1, None, None) for t in texts * 2])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == [
        ("2", "one two three four"), ("5", "nine ten"), ("None", "five six seven eight")]


def test_encoding_knows_the_stored_order(spark, scratch):
    # Made-up texts that grow, so that the last files are the largest and are read first.
    rows = [(i, f"word{i} " * (1 + i * i), "en", "a", 1, None, None) for i in range(60)]
    documents(spark, rows).repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    corpus_pipeline.encode(spark, docs, scratch).write.parquet(f"{scratch}/encoded")
    encoded = spark.read.parquet(f"{scratch}/encoded")
    assert [r.doc_id for r in docs.collect()] != list(range(60))
    assert [r.doc_id for r in encoded.orderBy("place").collect()] == list(range(60))


def test_whole_run(spark, data_root):
    encoded = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert encoded.count() > 0 and encoded.where("length(ids) % 4 > 0").count() == 0
    assert encoded.where("size(split(decoded, ' ')) <> length(ids) / 4").count() == 0
