"""Incremental maintenance of a staging table that holds a rolling year of readings.

The table is partitioned by month. Its end timestamp and its row counts by feed and month are
committed together with the data, so each update is atomic and reads only the affected
partitions.
"""

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    expr,
    isnull,
    xxhash64,
)
from pyspark.sql.types import StructType

from meterflow.functions.times import in_lookback_year, moment, start_of_month
from meterflow.operators import feeds
from meterflow.sources.literals import dataframe_from_rows
from meterflow.sources.scratch import materialize
from meterflow.sources.tables import CommitMetadata, Table

# Maximum number of late-arriving rows whose key hashes (8 bytes each) are broadcast for the lookup.
MAX_BROADCAST_ARRIVALS = 2_000_000

# Row counts keyed by feed number and month start date.
Counts = Counter[tuple[int, str]]

_MOVE_SCHEMA = """feed_no int, read_month date, n_before bigint, n_removed bigint, n_added bigint,
    n_after bigint"""


@dataclass(frozen=True)
class ChangeSummary:
    """Row counts for a single table update, by feed and month."""

    before: Counts
    removed: Counts
    added: Counts

    @property
    def after(self) -> Counts:
        """Row counts after the update."""
        return self.before - self.removed + self.added

    def by_month(self, spark: SparkSession) -> DataFrame:
        """Return one row per feed and month present before or after the update."""
        counts = self.before, self.removed, self.added, self.after
        rows = [
            (
                feed_no,
                date.fromisoformat(month),
                *(counter[feed_no, month] for counter in counts),
            )
            for feed_no, month in sorted(self.before | self.added)
        ]
        return dataframe_from_rows(spark, rows, StructType.fromDDL(_MOVE_SCHEMA))


class StagedYear:
    """Staging table of the combined feeds for the one-year window ending at ``as_of``."""

    def __init__(self, table: Table):
        self.table = table

    @property
    def as_of(self) -> datetime | None:
        """The end of the staged window, or None if nothing has been staged."""
        return self._noted_time("as_of")

    @property
    def previous_as_of(self) -> datetime | None:
        """The end of the window before it was last advanced."""
        return self._noted_time("previous_as_of")

    @property
    def last_row_seqs(self) -> dict[str, int]:
        """High-water mark per feed table: all rows up to this sequence number are ingested."""
        return self.table.notes().get("last_row_seqs") or {}

    def note_row_seqs(self, high_water_marks: Mapping[str, int]) -> None:
        """Update :attr:`last_row_seqs` for the given feeds."""
        self.table.annotate(
            {"last_row_seqs": {**self.last_row_seqs, **high_water_marks}}
        )

    def counts(self) -> Counts:
        """Return row counts, computed once after an overwrite and then maintained incrementally."""
        if self.table.notes().get("counts") is None:
            self.table.annotate(
                _counts_to_notes(_count_by_feed_and_month(self.table.read()))
            )
        return Counter(
            {(feed_no, month): n for feed_no, month, n in self.table.notes()["counts"]}
        )

    def replace(self, df: DataFrame, as_of: datetime) -> None:
        """Overwrite the table with a full year of readings and reset its incremental state."""
        cleared_metadata = dict.fromkeys(["previous_as_of", "last_row_seqs", "counts"])
        self.table.replace(
            df, _reading_month(), {"as_of": as_of.isoformat(), **cleared_metadata}
        )

    def require_not_past(self, as_of: datetime) -> None:
        """Raise if the window already ends after ``as_of``, since expired rows have been dropped."""
        if self.as_of and as_of < self.as_of:
            raise ValueError(
                f"the staging table is already at {self.as_of}; restage it to go back"
            )

    def advance(
        self, incoming_df: DataFrame, as_of: datetime
    ) -> tuple[ChangeSummary, DataFrame]:
        """Advance the window to ``as_of``, dropping expired rows and inserting new in-window rows.

        Fully expired partitions are dropped without a scan. Only the month in which the new window
        starts and months with late-arriving rows are read. Incoming rows dated after the previous
        window end cannot already be stored, so they need no duplicate lookup.

        ``incoming_df`` is read several times, so it should be materialized. Returns the change
        summary and the table rows, inserted or existing, that correspond to the incoming rows.
        """
        self.require_not_past(as_of)
        inserts_df = staged_incoming_df = incoming_df.where(_in_staged_year(as_of))
        if (matched_df := self._stored_twins(inserts_df)) is not None:
            inserts_df = materialize(feeds.exclude_known_rows(inserts_df, matched_df))
            staged_incoming_df = inserts_df.unionByName(matched_df)

        counts_before = self.counts()
        first_month = as_of.date().replace(year=as_of.year - 1, day=1).isoformat()
        expired_counts = Counter(
            {key: n for key, n in counts_before.items() if key[1] < first_month}
        )
        output_df = inserts_df
        if as_of != self.as_of and first_month in self.table.partitions():
            boundary_df = self.table.read([first_month])
            if boundary_expired_counts := _count_by_feed_and_month(
                boundary_df.where(~_in_staged_year(as_of))
            ):
                expired_counts += boundary_expired_counts
                output_df = output_df.unionByName(
                    boundary_df.where(_in_staged_year(as_of))
                )

        summary = ChangeSummary(
            counts_before, expired_counts, _count_by_feed_and_month(inserts_df)
        )
        metadata = {"as_of": as_of.isoformat(), **_counts_to_notes(summary.after)}
        if as_of != self.as_of:
            metadata["previous_as_of"] = self.table.notes().get("as_of")
        self.table.append(
            output_df,
            _reading_month(),
            {month for _, month in expired_counts},
            metadata,
        )
        return summary, staged_incoming_df

    def restage_changes(self, source_df: DataFrame) -> ChangeSummary:
        """Sync the table with ``source_df`` by overwriting only the month partitions that differ.

        Changed months are detected by comparing sums of row hashes, which avoids a join.
        """
        columns = [col(name) for name in source_df.columns]
        row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(28,0)")
        month = _reading_month().alias("month")
        checksum_diff_df = (
            source_df.select(month, row_hash.alias("balance"))
            .union(self.table.read().select(month, -row_hash))
            .groupBy("month")
            .agg(F.sum("balance").alias("balance"))
        )
        changed_months = [
            row.month for row in checksum_diff_df.where("balance != 0").collect()
        ]
        if not changed_months:
            return ChangeSummary(self.counts(), Counter(), Counter())

        partitions = [month_start.isoformat() for month_start in changed_months]
        old_df = self.table.read(partitions)
        new_df = materialize(source_df.where(_in_months(changed_months)))
        summary = ChangeSummary(
            self.counts(),
            _count_by_feed_and_month(old_df.exceptAll(new_df)),
            _count_by_feed_and_month(new_df.exceptAll(old_df)),
        )
        self.table.append(
            new_df, _reading_month(), partitions, _counts_to_notes(summary.after)
        )
        return summary

    def _stored_twins(self, incoming_df: DataFrame) -> DataFrame | None:
        """Return stored rows whose dedup key hash matches a late row, or None if no row is late."""
        if self.as_of is None:
            return None
        read_ts = col("read_ts")
        late_df = incoming_df.where(read_ts <= moment(self.as_of))
        feed_stats = (
            late_df.groupBy("feed_no")
            .agg(
                F.min(read_ts).alias("first"),
                F.max(read_ts).alias("last"),
                count("*").alias("n"),
                collect_set(_reading_month().cast("string")).alias("months"),
            )
            .toArrow()
            .to_pylist()
        )
        if not feed_stats:
            return None
        # Use one range filter per feed; per-month ranges would cost more per row than the lookup.
        range_filters = (
            (col("feed_no") == stats["feed_no"])
            & read_ts.between(moment(stats["first"]), moment(stats["last"]))
            for stats in feed_stats
        )
        months = {month for stats in feed_stats for month in stats["months"]}
        existing_df = self.table.read(months).where(reduce(or_, range_filters))
        key_hash = xxhash64(feeds.dedup_key())
        late_hashes_df = late_df.select(key_hash.alias("mark"))
        if sum(stats["n"] for stats in feed_stats) <= MAX_BROADCAST_ARRIVALS:
            late_hashes_df = broadcast(late_hashes_df)
        return materialize(
            existing_df.join(late_hashes_df, key_hash == col("mark"), "left_semi")
        )

    def _noted_time(self, name: str) -> datetime | None:
        iso_timestamp = self.table.notes().get(name)
        return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None


def _count_by_feed_and_month(df: DataFrame) -> Counts:
    """Count rows by feed and month. Safe to collect, since a year spans at most 13 months."""
    counts_df = df.groupBy("feed_no", _reading_month().cast("string")).count()
    return Counter({(feed_no, month): n for feed_no, month, n in counts_df.collect()})


def _counts_to_notes(counts: Counts) -> CommitMetadata:
    return {"counts": sorted([*key, n] for key, n in counts.items())}


def _in_months(month_starts: Iterable[date]) -> Column:
    """Check whether ``read_ts`` is in any given month, using ranges to allow predicate pushdown."""
    read_ts = col("read_ts")
    one_month = expr("INTERVAL '1' MONTH")
    range_filters = (
        (read_ts >= start) & (read_ts < start + one_month)
        for start in map(moment, month_starts)
    )
    return reduce(or_, range_filters)


def _in_staged_year(as_of: datetime) -> Column:
    return in_lookback_year(col("read_ts"), moment(as_of))


def _reading_month() -> Column:
    return start_of_month(col("read_ts"))
