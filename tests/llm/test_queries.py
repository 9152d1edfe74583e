"""Test the built-in corpus queries on the sample tables."""

import hashlib
import re
import zlib
from html import unescape

import duckdb
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import collect_by_id, table
from tests.llm.test_pii import strict_spans
from tickloom.llm import queries
from tickloom.llm.__main__ import QUERIES, main


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return collect_by_id(queries.read_table(spark, folder, "documents"))


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.benchmark_overlap,
        queries.nearest_vectors,
        queries.near_duplicate_classes,
    ],
)
def test_queries_match_reference_sql(spark, folder, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings", "benchmark"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(queries.sql_for(query)).to_arrow_table()
    assert_same_rows(query(spark, folder), expected)


def test_language_detection_is_accurate_on_held_out_documents(spark, folder, docs):
    rows = queries.document_languages(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(
        row.lang_pred == docs[row.doc_id].lang for row in held_out
    ) >= 0.98 * len(held_out)
    assert sum(row.rejected for row in held_out) <= 0.05 * len(held_out)


def test_ngram_model_outperforms_unigram_baseline_on_held_out_documents(spark, folder):
    rows = queries.document_probabilities(spark, folder).filter("held_out").collect()
    assert sum(row.base_score for row in rows) < sum(row.score for row in rows) < 0


def test_page_texts_extracts_article_content(spark, folder):
    pages = collect_by_id(queries.read_table(spark, folder, "pages"), "page_id")
    rows = queries.page_texts(spark, folder).collect()
    assert len(rows) == len(pages)
    for row in rows:
        article = re.search(
            "<article>(.*)</article>", pages[row.page_id].html, re.DOTALL
        )[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        assert row.text == "\n".join(filter(None, blocks))
        assert row.n_chars == len(row.text)


def test_pii_digest_and_counts_match_reference(spark, folder, docs):
    rows = queries.personal_data(spark, folder).collect()
    assert len(rows) == len(docs)
    for row in rows:
        spans = strict_spans(docs[row.doc_id].text)
        labels = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert set(labels) <= set(row.spans.split(","))
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)


EDGE_CASE_TABLES = {
    "documents": (
        "doc_id long, text string, lang string",
        [(1, "a b", "en"), (2, "", "en")],
    ),
    "pages": (
        "page_id long, url string, html string",
        [(1, "http://a.com/", "<p>a"), (2, "", "")],
    ),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [(0, [0.5]), (1, [3e38]), (2, [])],
    ),
    "benchmark": ("item_id long, text string", [(1, "a"), (2, "")]),
}


@pytest.mark.parametrize("is_empty", [False, True])
def test_queries_handle_nulls_duplicates_and_column_name_collisions(
    spark, tmp_path, is_empty
):
    colliding_columns = (
        "held_out score spans host rank start n_chars n_words count".split()
    )
    for name, (schema, rows) in EDGE_CASE_TABLES.items():
        rows_with_nulls = [
            tuple(None if i == n else x for i, x in enumerate(rows[0]))
            for n in range(3)
        ]
        df = table(spark, [] if is_empty else 2 * (rows + rows_with_nulls), schema)
        df = df.selectExpr("*", *(f"'x' AS {column}" for column in colliding_columns))
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    counts = {query: len(query(spark, tmp_path).collect()) for query in QUERIES}
    expected = dict.fromkeys(QUERIES, 10) | {
        queries.nearest_vectors: 2,
        queries.packed_sequences: 16,
    }
    assert counts == (dict.fromkeys(QUERIES, 0) if is_empty else expected)


def test_query_runs_from_cli(spark, folder, tmp_path):
    main(["nearest_vectors", "--data", folder, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 50
