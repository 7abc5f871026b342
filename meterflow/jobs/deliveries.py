"""Jobs that ingest a text delivery and export the reading history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from meterflow.operators import text_lines
from meterflow.operators.ranking import rank_history
from meterflow.sources.tables import Table

TYPED_TABLE = "typed_readings"
QUARANTINE_TABLE = "quarantined_lines"
HISTORY_TABLE = "reading_history"


def require_well_formed(lines_df: DataFrame) -> None:
    """Raise ``ValueError`` for the first line with a malformed timestamp or meter value."""
    rejected_df = text_lines.rejected_lines(lines_df)
    malformed_df = rejected_df.where(col("reason").isin(*text_lines.MALFORMED_VERDICTS))
    if line := malformed_df.orderBy("line_no").first():
        raise ValueError(
            f"line {line.line_no}: {line.reason} in {line.read_text!r}, {line.meter_text!r}"
        )


def load_text_delivery(
    lines_df: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Publish and return the parsed readings, and quarantine rejected lines.

    With ``strict``, a malformed line fails the run before anything is written.
    """
    if strict:
        require_well_formed(lines_df)
    spark = lines_df.sparkSession
    Table(spark, f"{output_dir}/{QUARANTINE_TABLE}").replace(
        text_lines.rejected_lines(lines_df)
    )
    typed_table = Table(spark, f"{output_dir}/{TYPED_TABLE}")
    typed_table.replace(text_lines.parse_valid_lines(lines_df))
    return typed_table.read()


def export_history(readings_df: DataFrame, output_dir: str) -> DataFrame:
    """Publish the ranked readings as files sorted by machine and time, and return them."""
    sort_cols = [asc_nulls_last(name) for name in ("alt_id", "time_rank")]
    history_table = Table(readings_df.sparkSession, f"{output_dir}/{HISTORY_TABLE}")
    history_table.replace(rank_history(readings_df).orderBy(*sort_cols))
    return history_table.read()
