"""Small DataFrames embedded in the query plan, avoiding the Python tasks a plain list needs."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType


def dataframe_from_arrow(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Create a DataFrame from an Arrow table, mapping naive timestamps to ``timestamp_ntz``."""
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def dataframe_from_rows(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from tuples whose values follow the field order of ``schema``."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return dataframe_from_arrow(
        spark, pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))
    )
