"""Pipeline that turns raw documents into packed training windows.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the
last preserve the input schema and pass extra columns through unchanged, even when an operator uses
the same column names. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from meterflow.llm import jaccard, language, packing, pii, quality
from meterflow.llm.frames import workspace
from meterflow.llm.queries import read_table, with_checksums
from meterflow.llm.vocabulary import Vocabulary


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match none of the languages learned from the labels.

    Null and empty texts count as having no letters. Unlabeled documents are scored like any other,
    the score threshold is inclusive, and duplicate rows are kept or dropped together.
    """
    return language.filter_by_language(docs, language.train(docs))


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines, and drop null, short, repetitive or heavily filtered documents.

    Documents exactly at a threshold are kept. Rows are evaluated independently, even duplicates.
    """
    return _unwrap_with_text(
        quality.assess_quality(_wrap_rows(docs)).where("kept"), col("clean_text")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact or near duplicates.

    The similarity threshold is inclusive. Duplicate rows collapse to one, null ids sort last, and
    all null or blank texts are kept.
    """
    return jaccard.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null text stays null.

    Overlapping matches are merged into one placeholder, and duplicate rows are redacted identically.
    """
    pii_df = pii.find_personal_data(_wrap_rows(docs))
    return _unwrap_with_text(pii_df, pii.redact(col("text"), col("spans")))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into windows that each mix all sources.

    Null or empty text becomes a single end token, a null source is treated as its own source, and
    duplicate rows are all packed. Extra columns are ignored.
    """
    return with_checksums(packing.pack(docs, Vocabulary.load()))


STAGES = [
    ("language", keep_known_languages),
    ("quality", clean_lines),
    ("near_copies", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed segments.

    Each stage's output is materialized as Parquet in the shared directory and read by the next.
    A stage's temporary tables are removed when it finishes, and intermediate outputs are removed
    after the final stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    with workspace(spark) as materialize_result:
        for _, stage in upstream_stages:
            with workspace(spark) as materialize_stage:
                docs = materialize_stage(stage(spark, docs, sf_dir))
        return materialize_result(last_stage(spark, docs, sf_dir))


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a ``row`` struct so that operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _unwrap_with_text(wrapped_df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``row`` struct with the new text, recomputing ``n_chars`` where it changed."""
    new_text = col("new_text")
    n_chars = when(new_text != col("text"), length(new_text)).otherwise(
        col("row.n_chars")
    )
    row = col("row").withField("text", new_text).withField("n_chars", n_chars)
    return (
        wrapped_df.withColumn("new_text", text).select(row.alias("row")).select("row.*")
    )
