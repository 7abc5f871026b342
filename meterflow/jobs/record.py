"""Job that publishes the consolidated meter record from all four feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterflow.jobs.staging import read_feeds
from meterflow.operators import feeds
from meterflow.operators.readings import normalize
from meterflow.repair import record
from meterflow.runlog import logged_stage
from meterflow.sources.scratch import materialize
from meterflow.sources.tables import Table

RECORD_TABLE = "meter_record"
QUARANTINE_TABLE = "out_of_sequence_points"


def publish_record(
    spark: SparkSession, data_dir: str, output_dir: str, as_of: datetime
) -> DataFrame:
    """Overwrite the meter record with the year ending at ``as_of`` and return it.

    Every point is either published or quarantined as out of sequence.
    """
    combined_df = feeds.combine_with_duplicates(read_feeds(spark, data_dir), as_of)
    readings_df = normalize(
        combined_df.select("asset_id", "read_ts", "meter", "feed_no")
    )
    points_df = record.flag_kept_points(materialize(readings_df))
    for table_name, output_df in (
        (QUARANTINE_TABLE, points_df.where("NOT is_kept").drop("is_kept")),
        (RECORD_TABLE, record.add_continuous_meter(points_df.where("is_kept"))),
    ):
        with logged_stage(table_name) as stage:
            table = Table(spark, f"{output_dir}/{table_name}")
            table.replace(output_df)
            stage.n_rows = table.read().count()
    return table.read()
