"""Entity resolution queries that determine which serials belong to the same machine."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import disputes, identity
from meterflow.plans.common import AS_OF, load_readings


def ambiguous_serial_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serials and alternate serials that do not map one-to-one."""
    return identity.ambiguous_pairs(load_readings(spark, data_dir))


def match_mistyped_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a correction for each serial that looks like a typo of a more frequent one."""
    return identity.mistyped_serials(load_readings(spark, data_dir))


def resolve_serial_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign readings with conflicting serials to the machine whose meter history fits best."""
    return disputes.resolve_by_meter(load_readings(spark, data_dir))


def machine_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of serials linked by readings, directly or transitively."""
    return identity.identity_groups(load_readings(spark, data_dir))


def usage_by_machine_identity(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the capped usage report with one merged history per group of linked serials."""
    return identity.usage_per_identity(load_readings(spark, data_dir), as_of)
