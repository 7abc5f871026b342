"""Helpers for building small corpora in the corpus operator tests. All text is synthetic."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from meterflow.sources.literals import dataframe_from_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "wa", "hi"],
    "bb": ["sch", "en", "ung", "er", "ü", "ach", "pf"],
    "cc": ["ré", "oi", "que", "eau", "ç", "ment", "è"],
}


def table(spark, schema: str, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    return dataframe_from_rows(spark, list(rows), StructType.fromDDL(schema))


def make_documents(spark, texts):
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df, *names):
    """Add the named columns and one with a dot in its name, all set to the literal ``mine``."""
    return df.withColumns({name: lit("mine") for name in (*names, "odd.name")})


def collect_dicts(df) -> list[dict]:
    """Collect rows as dictionaries, in no particular order."""
    return df.toArrow().to_pylist()


def collect_by_id(df, key: str = "doc_id") -> dict:
    """Collect rows into a dictionary indexed by ``key``, asserting that the key is unique."""
    rows = collect_dicts(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a sample data table without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def words(rng: Random, count: int, language: str = "aa") -> list[str]:
    """Generate random words in a synthetic language."""
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(count)]


def generate_paragraph(rng: Random, n_sentences: int, language: str = "aa") -> str:
    """Generate a paragraph of ten-word sentences."""
    sentences = (" ".join(words(rng, 10, language)) for _ in range(n_sentences))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)
