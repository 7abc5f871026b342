"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    inline,
    lit,
    log2,
    make_valid_utf8,
    monotonically_increasing_id,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from meterflow.sources.scratch import create_scratch_folder, scratch_scope

MAX_BROADCAST_ROWS = 200_000
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_LEVELS_PER_DOUBLING = 32
# By default, Parquet buffers at least 100 rows on write and loads thousands at once on read.
_LARGE_ROW_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
    "parquet.enable.dictionary": False,
}
# monotonically_increasing_id() stores the row number in these low bits, below the partition ID.
_ROW_BITS = 33


def materialize(
    df: DataFrame, path: str | None = None, has_large_rows: bool = False
) -> DataFrame:
    """Write ``df`` to Parquet, in a scratch folder by default, and read it back.

    Set ``has_large_rows`` if a single row can be megabytes in size.

    Upstream shuffle files are not needed after materialization. Unless the session already
    configures it, this enables shuffle cleanup after each query instead of at garbage collection.
    """
    spark = df.sparkSession
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    path = path or f"{create_scratch_folder(spark)}/rows"
    options = _LARGE_ROW_OPTIONS if has_large_rows else {}
    df.write.options(**options).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope whose materialized tables are deleted on exit.

    Yields a function for materializing results that must outlive the scope.
    """
    output_dir = create_scratch_folder(spark)
    with scratch_scope(spark):
        yield lambda df: materialize(df, f"{output_dir}/{uuid4().hex}")


def add_row_numbers(
    df: DataFrame, name: str, *order: Column | str
) -> tuple[DataFrame, int]:
    """Add zero-based row numbers to a materialized DataFrame and return it with its row count.

    ``order`` must define a total ordering. Each task numbers one range partition.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [0, *(row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1))]
    )
    row_number = lit(offsets)[partition_id] + col(name) % (1 << _ROW_BITS)
    return sorted_df.withColumn(name, row_number), int(offsets[-1])


def broadcast_if_small(df: DataFrame, n_items: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame of narrow rows if it is small enough.

    Larger DataFrames use a shuffle join, where adaptive query execution handles skewed keys. For
    rows that contain arrays, pass the total element count as ``n_items``.
    """
    size = df.count() if n_items is None else n_items
    return broadcast(df) if size <= MAX_BROADCAST_ROWS else df


def top_rows_within_budget(
    df: DataFrame, weight: Column, budget: int, size: Column | int = 1
) -> DataFrame:
    """Return the rows with the highest positive weights whose total size is at most ``budget``.

    Ties are kept or dropped together. If all rows fit, ``df`` itself is returned. The threshold
    comes from a histogram, which avoids sorting the table or ranking it in a single task.
    """
    bucket = floor(log2(weight) * _LEVELS_PER_DOUBLING)
    total_size = 0
    for bucket_id, bucket_size in sorted(
        df.groupBy(bucket).agg(F.sum(lit(size))).collect(), reverse=True
    ):
        total_size += bucket_size
        if total_size > budget:
            return df.where(bucket > bucket_id)
    return df


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct is evaluated once per row, even if a downstream filter references its fields.
    """
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, explode(array(struct_col)))
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in field_names}
    ).drop(temp_col)


def with_projection_barrier(df: DataFrame) -> DataFrame:
    """Evaluate all columns here so a downstream explode does not recompute them per element."""
    return df.select(inline(array(struct("*"))))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return transform(array(value), lambda x: body(x))[0]


def document_key(text: Column) -> Column:
    """Build a non-null join key from ``doc_id`` and a hash of the text."""
    return struct(col("doc_id").alias("id"), xxhash64(text).alias("digest"))


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(col(name).cast("string"), lit(""))


def valid_text(name: str = "text") -> Column:
    """Apply :func:`text_or_empty` and replace invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(text_or_empty(name))


def literal_pattern(text: str) -> str:
    """Escape ``text`` so that it matches literally in a Java regex."""
    return "".join(rf"\x{{{ord(character):X}}}" for character in text)
