"""Predefined queries over a folder with ``documents``, ``pages``, ``embeddings`` and ``benchmark``.

Each table is stored at ``<folder>/<table>.parquet``. Queries that can be expressed in plain SQL
have a DuckDB equivalent in ``sql/<query>.sql``.
"""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.decontamination import find_contamination
from tickloom.llm.html_extraction import extract_main_text
from tickloom.llm.jaccard_join import near_duplicates
from tickloom.llm.language_id import fit_language_model, identify_languages
from tickloom.llm.lm_scoring import score_texts, train_ngram_model
from tickloom.llm.packing import pack_documents
from tickloom.llm.pii import detect_pii, fit_span_classifier
from tickloom.llm.pii_labelers import KINDS, STRICT_KINDS
from tickloom.llm.spans import let
from tickloom.llm.url_filter import classify_urls
from tickloom.llm.vector_search import top_k

URL_RULES = """
    VALUES ('com', '/', 'allow'),
           ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'),
           ('net', '/fr/', 'block') AS rules (host, path, verdict)
"""
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table}.parquet")


def sql_for(query: Callable[[SparkSession, str], DataFrame]) -> str | None:
    """Return the DuckDB SQL used to cross-check a query, or None if it has none."""
    sql_file = files(__package__) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Unmatched pages are allowed."""
    classified = classify_urls(read_table(spark, folder, "pages"), spark.sql(URL_RULES))
    return classified.select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 20% from training to measure accuracy."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _is_held_out(5)
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram language model, holding out 10% from training."""
    docs = read_table(spark, folder, "documents")
    docs = docs.select("doc_id", _is_held_out(10).alias("held_out"), "text")
    return score_texts(docs, train_ngram_model(docs.filter("NOT held_out"))).drop(
        "text"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by fixed-point inner product."""
    fixed_point = "x -> if(abs(x) < 1e15, floor(256 * double(x)), NULL)"
    vectors = read_table(spark, folder, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, {fixed_point}) AS embedding"
    )
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, 5)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and Jaccard similarity >= 0.8."""
    return near_duplicates(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into training sequences and return the position of each document piece."""
    docs = read_table(spark, folder, "documents")
    return build_piece_index(pack_documents(docs, end_id=END_OF_DOCUMENT_ID))


def build_piece_index(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each packed piece's position and token id checksum, plus any ``extra_columns``."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts and a digest of ``certain`` spans, plus all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")

    def format_spans(spans: Column) -> Column:
        keyed_spans = F.transform(
            spans,
            lambda span: F.struct(
                F.array_position(F.lit(list(KINDS)), span.kind).alias("kind"),
                span.start.alias("start"),
                F.concat_ws(":", span.kind, span.start, span.end).alias("label"),
            ),
        )
        return F.array_join(F.sort_array(keyed_spans).label, ",")

    def build_report(spans: Column) -> Column:
        certain_spans = F.filter(spans, lambda span: span.certain)

        def count_spans(kind: str) -> Column:
            return F.size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
                "long"
            )

        return F.struct(
            *(count_spans(kind).alias(f"n_{kind}") for kind in STRICT_KINDS),
            F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
            format_spans(spans).alias("spans"),
        )

    detections = detect_pii(docs, fit_span_classifier(docs))
    return detections.select(
        "doc_id", F.inline(F.array(let(F.col("spans"), build_report)))
    )


def _is_held_out(num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the first of ``num_folds`` folds. Null ids yield null."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == 0
