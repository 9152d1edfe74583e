"""Builders for small test corpora. All words, addresses and numbers are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "É é ü 😀 \x00",
    "a b c d",
    "A  b\nc\x0bD",
    "9 9 9 9 9 9",
]


def make_documents(
    spark: SparkSession, texts, ids=None, partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, numbered from 0 unless ``ids`` is given."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return table(spark, rows, "doc_id long, text string", partitions)


def table(spark: SparkSession, rows, schema: str, partitions: int = 3) -> DataFrame:
    """Build a JVM-backed DataFrame via Arrow, so that scanning it starts no Python worker."""
    arrow_schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
    arrow_table = arrow_schema.empty_table().from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(partitions)


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, ascii_lower(text))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def random_text(
    rng: random.Random, num_words: int, syllables: str = "ka to mi ru se no ba li"
) -> str:
    """Generate ``num_words`` random words of one to four syllables each."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word replacements to the text."""
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(20)}"
    return " ".join(words)


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
