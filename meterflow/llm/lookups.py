"""Lookups from Arrow UDFs into tables of any size, combining a broadcast with a shuffle join."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    explode,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from meterflow.llm.arrays import list_parent_indices, to_list_array, iter_chunks
from meterflow.llm.frames import top_rows_within_budget, temp_column_name, materialize

# Maps each value to the list of lookup keys it needs. Null keys are ignored.
KeyExtractor = Callable[[pa.Array], pa.ListArray]
# Computes one result per value, given a table that includes all required lookup entries.
ComputeFn = Callable[[pa.Array, pa.Table], pa.Array]


class Lookup:
    """A materialized lookup table with a unique ``key`` and its frequency in ``count``.

    The most frequent entries (the *head*) are broadcast, since these hot keys would skew a join.
    The remaining entries are fetched with a shuffle join, so the size of the head does not affect
    the result.

    Args:
        table: The lookup entries.
        max_head_size: Maximum number of entries to broadcast.
        size: Weight of each entry towards ``max_head_size``, for entries that vary widely in size.
        megabytes: Size of the input chunks processed at a time.
    """

    def __init__(
        self,
        table: DataFrame,
        max_head_size: int,
        size: Column | int = 1,
        megabytes: float = 4,
    ):
        frequent_entries = top_rows_within_budget(
            table, col("count"), max_head_size, size
        )
        head = frequent_entries.drop("count").toArrow().combine_chunks()
        self.is_all_head = frequent_entries is table
        self._entries = table.drop("count")
        self._megabytes = megabytes
        self._head = table.sparkSession.sparkContext.broadcast(head)

    def from_head(self, value: Column, compute: ComputeFn, result_type: str) -> Column:
        """Apply ``compute`` to each value using only the broadcast entries."""
        return self._computing(compute, result_type)(value)

    def with_result(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        extract_keys: KeyExtractor,
        compute: ComputeFn,
        result_type: str,
    ) -> DataFrame:
        """Add ``output_col`` by applying ``compute`` to each value with all the entries it needs.

        Unless the whole table is broadcast, ``df`` is read twice and shuffled once.
        """
        if self.is_all_head:
            return df.withColumn(
                output_col, self.from_head(value, compute, result_type)
            )
        hash_col = temp_column_name()
        tail_col = temp_column_name()
        return (
            df.withColumn(hash_col, xxhash64(value))
            .join(
                self._fetched(df, value, extract_keys).toDF(hash_col, tail_col),
                hash_col,
                "left",
            )
            .withColumn(
                output_col, self._computing(compute, result_type)(value, tail_col)
            )
            .drop(hash_col, tail_col)
        )

    def _computing(self, compute: ComputeFn, result_type: str) -> Callable[..., Column]:
        head, megabytes = self._head, self._megabytes

        def compute_chunk(
            values: pa.Array, tail_entries: pa.Array | None = None
        ) -> pa.Array:
            if tail_entries is None:
                return compute(values, head.value)
            tail = pa.Table.from_struct_array(tail_entries.flatten()).cast(
                head.value.schema
            )
            return compute(
                values, pa.concat_tables([head.value, tail]).combine_chunks()
            )

        @arrow_udf(result_type)
        def compute_batch(*columns: pa.Array) -> pa.Array:
            batch = pa.record_batch(list(columns), ["value", "fetched"][: len(columns)])
            results = [
                compute_chunk(*chunk.columns) for chunk in iter_chunks(batch, megabytes)
            ]
            return pa.concat_arrays(results)

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
        return compute_batch.asNondeterministic()

    def _fetched(
        self, df: DataFrame, value: Column, extract_keys: KeyExtractor
    ) -> DataFrame:
        """Fetch the non-broadcast entries for each value's hash. Collisions only add extra entries."""
        head, megabytes = self._head, self._megabytes

        def extract_chunk_keys(values: pa.Array) -> pa.ListArray:
            key_lists = extract_keys(values)
            keys = key_lists.flatten()
            is_rare = pc.and_not(keys.is_valid(), pc.is_in(keys, head.value["key"]))
            parent_indices = list_parent_indices(key_lists)[
                is_rare.to_numpy(zero_copy_only=False)
            ]
            return to_list_array(
                keys.filter(is_rare), np.bincount(parent_indices, minlength=len(values))
            )

        @arrow_udf(ArrayType(self._entries.schema["key"].dataType))
        def extract_rare_keys(values: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [extract_chunk_keys(chunk) for chunk in iter_chunks(values, megabytes)]
            )

        return materialize(
            df.select(
                xxhash64(value).alias("digest"), extract_rare_keys(value).alias("keys")
            )
            .distinct()
            .select("digest", explode(array_distinct("keys")).alias("key"))
            .join(self._entries, "key")
            .repartition("digest")
            .groupBy("digest")
            .agg(collect_list(struct(*self._entries.columns)).alias("entries"))
        )
