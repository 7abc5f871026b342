"""Input tables, each a Parquet file or folder named ``<table>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.sources.schemas import get_schema_ddl, enforce_schema

FILES_PER_BATCH_SETTING = "spark.meterflow.filesPerBatch"


def input_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table`` with its declared schema."""
    return spark.read.schema(get_schema_ddl(table)).parquet(
        _get_validated_path(spark, data_dir, table)
    )


def stream_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table`` as a file stream with its declared schema."""
    path = _get_validated_path(spark, data_dir, table)
    reader = spark.readStream.schema(get_schema_ddl(table))
    if files_per_batch := spark.conf.get(FILES_PER_BATCH_SETTING, None):
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(path.removesuffix(".parquet") + ".{parquet}")


def _get_validated_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return the path after validating its schema, as Spark would read missing columns as null."""
    path = input_path(data_dir, table)
    enforce_schema(spark.read.parquet(path), table)
    return path
