"""From raw documents to training sequences: filter, deduplicate, decontaminate, redact and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. All but the last preserve their input columns,
regardless of name. Texts are never truncated, and empty input produces empty output.

    spark-submit corpus_pipeline.py CORPUS_FOLDER TARGET_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.jaccard_join import drop_near_duplicates
from tickloom.llm.language_id import drop_rejected, fit_language_model
from tickloom.llm.packing import pack_documents
from tickloom.llm.pii import fit_span_classifier, redact
from tickloom.llm.queries import END_OF_DOCUMENT_ID, build_piece_index, read_table
from tickloom.session import build_session
from tickloom.sources.storage import Folder, generate_temp_path, write_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages.

    Texts that are null or contain no letters are also dropped. Unlabelled documents are classified
    like any other; if no document has a label, no language is known and all rows are dropped.
    """
    return drop_rejected(docs, fit_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Identical rows collapse to one, and null ids sort last. Texts without words are never treated
    as duplicates.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text.

    Null and empty texts are kept. If the benchmark is empty, all rows are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``.

    No rows are dropped. A null text remains null and has a null length.
    """
    redacted_df = redact(docs, fit_span_classifier(docs))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents, returning one row per sequence with its token ids.

    A null or empty text yields only the end-of-document token. Duplicate rows are each packed once.
    """
    return build_piece_index(
        pack_documents(docs, end_id=END_OF_DOCUMENT_ID), "token_ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each intermediate result is written as Parquet to the shared directory and deleted once the
    next one has been written.
    """
    temp_dir = Folder(spark, generate_temp_path(spark, "corpus"))
    previous_name = None
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        stage_df = stage(spark, docs, sf_dir)
        output_name = temp_dir.new_name(f"{name}-")
        write_parquet(stage_df, temp_dir / output_name)
        if previous_name:
            temp_dir.discard(previous_name)
        docs = spark.read.schema(stage_df.schema).parquet(temp_dir / output_name)
        previous_name = output_name
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "target", help="new folder for the sequences, one subfolder per length"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(
        arguments.target, partitionBy="length"
    )
