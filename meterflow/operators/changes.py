"""Change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when


def diff(
    old: DataFrame, new: DataFrame, key_cols: Sequence[str], compare: str | None = None
) -> DataFrame:
    """Return one row per key in either snapshot, with ``change_type`` and ``old``/``new`` structs.

    The change type is ``insert``, ``delete``, ``update`` or ``unchanged``. Updates are detected
    using the ``compare`` column if given, otherwise all non-key columns.
    """
    values = struct(*new.drop(*key_cols).columns)

    def comparison_value(snapshot: str) -> Column:
        return col(snapshot)[compare] if compare else col(snapshot)

    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .when(comparison_value("old").eqNullSafe(comparison_value("new")), "unchanged")
        .otherwise("update")
    )
    return (
        old.select(*key_cols, values.alias("old"))
        .join(new.select(*key_cols, values.alias("new")), list(key_cols), "full")
        .withColumn("change_type", change_type)
    )


def changed_rows(diff_df: DataFrame) -> DataFrame:
    """Return the key, new values and ``change_type`` of each changed row in a :func:`diff`."""
    changed = diff_df.where(col("change_type") != "unchanged")
    return changed.select("*", "new.*").drop("old", "new")


def is_delete() -> Column:
    """Return whether a change record is a delete."""
    return col("change_type") == "delete"
