"""Every corpus query over whole tables: its columns, their types and one row for each input row."""

import pytest

from panelcast.llm import (binary_search, bpe, clustering, filter_audit, languages, line_dedup, mixing, quality, simhash,
                           syncmers, toxicity, warc)

COLUMNS = {
    simhash.document_groups: "doc_id bigint, fingerprint string, component_id bigint",
    warc.archived_pages: "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint",
    bpe.bpe_round_trip: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    toxicity.document_toxicity: "doc_id bigint, held_out boolean, score double, predicted int",
    syncmers.document_fingerprints: "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                    "edited_fingerprint string, near_edited double, near_next double",
    mixing.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    languages.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    line_dedup.deduplicated_lines: "doc_id bigint",
    quality.document_quality: "doc_id bigint, perplexity double, keep boolean",
    clustering.embedding_clusters: "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, "
                                   "centroid_sha256 string",
}


@pytest.mark.parametrize("query", COLUMNS, ids=lambda query: query.__name__)
def test_columns_and_rows(spark, data_root, query):
    found = query(spark, f"{data_root}/sf0.001")
    wanted = [tuple(column.split()) for column in COLUMNS[query].split(", ")]
    assert set(wanted) <= set(found.dtypes)
    key = wanted[0][0]
    table = {"doc_id": "documents", "page_id": "pages", "vec_id": "embeddings"}[key]
    ids = [r[0] for r in found.select(key).collect()]
    assert len(ids) == len(set(ids)) and set(ids) <= {r[0] for r in spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").select(key).collect()}
    if query is not clustering.embedding_clusters:
        assert len(ids) == spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").count()


def test_filter_audit_has_every_order_and_step(spark, data_root):
    found = filter_audit.document_filter_audit(spark, f"{data_root}/sf0.001")
    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    assert {("part", "string"), ("filter_order", "string"), ("step", "int"), *((c, "bigint") for c in counts)} <= set(found.dtypes)
    parts = found.select("part").distinct().count()
    assert found.select("part", "filter_order", "step").distinct().count() == found.count() == parts * 120 * 5


def test_code_search_asks_for_every_twentieth_row(spark, data_root):
    found = binary_search.nearest_embeddings(spark, f"{data_root}/sf0.001")
    vectors = spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet")
    asked = {r[0] for r in found.select(found.columns[0]).collect()}
    assert asked and asked <= {r[0] for r in vectors.where("vec_id % 20 = 0").select("vec_id").collect()}
