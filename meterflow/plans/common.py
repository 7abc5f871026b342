"""Default dates and input/output helpers shared by the named queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators.readings import normalize
from meterflow.sources.inputs import read_input
from meterflow.sources.scratch import create_scratch_folder

# Default report date, fixed so that results are reproducible.
AS_OF = datetime(2025, 2, 20)


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and normalize ``meter_readings`` from ``data_dir``."""
    return normalize(read_input(spark, data_dir, "meter_readings"))


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, falling back to a shared scratch directory for temporary tables."""
    return output_dir or create_scratch_folder(spark)


def month_starts(as_of: datetime, n_months: int) -> list[date]:
    """Return the last ``n_months`` month start dates on or before ``as_of``, oldest first."""
    last = as_of.year * 12 + as_of.month - 1
    return [
        date(month // 12, month % 12 + 1, 1)
        for month in range(last - n_months + 1, last + 1)
    ]
