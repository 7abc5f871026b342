"""Validate each reading against the last accepted one, so rejected readings are never baselines."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lag, lit, max_by, when

from meterflow.functions.numbers import null_to_zero
from meterflow.functions.times import MICROS_PER_DAY, epoch_micros
from meterflow.operators.readings import points
from meterflow.rules import HOURS_PER_DAY
from meterflow.series import Series
from meterflow.series.cuts import SLICE_COLUMN
from meterflow.series.walks import walk, with_entry_states

_COLUMNS = ("asset_id", "read_ts", "meter", "is_accepted", "base_ts", "base_meter")

# A longer scan is more likely to converge to the correct exit state regardless of its entry state.
_SLICES_PER_WALK = 5


def accept_plausible(readings: DataFrame) -> DataFrame:
    """Return every point with ``is_accepted`` and its baseline, the previous accepted point.

    An asset's first point is accepted. Later points must not fall below the baseline or exceed it
    by more than 24 hours per elapsed day, with partial days rounded up.
    """
    unsliced, oversized = points(readings).split()
    initialized = unsliced.with_columns(
        entry_micros=lit(0).cast("long"), entry_meter=lit(None).cast("double")
    )
    validated = _validate_chains(initialized.rows, initialized.group).select(*_COLUMNS)
    if oversized:
        oversized = oversized.with_columns(
            **{SLICE_COLUMN: floor(col(SLICE_COLUMN) / _SLICES_PER_WALK)}
        )
        seeded = with_entry_states(
            oversized, _guess_entry_states(oversized), _compute_exit_states
        )
        validated = validated.unionByName(
            _validate_chains(seeded.rows, seeded.group).select(*_COLUMNS)
        )
    return validated


def _validate_chains(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Validate each group starting from its entry state. A null ``entry_meter`` means no baseline."""
    return walk(
        rows,
        group,
        order=["read_ts"],
        kernel=_chain_kernel,
        reads=["read_ts", "meter", "entry_micros", "entry_meter"],
        adds="is_accepted boolean, base_ts timestamp_ntz, base_meter double",
    )


def _chain_kernel(
    times: np.ndarray,
    meters: np.ndarray,
    entry_micros: np.ndarray,
    entry_meter: np.ndarray,
) -> tuple[np.ndarray, ...]:
    base_micros = int(entry_micros[0])
    base_meter = float(entry_meter[0])
    accepted, base_times, base_meters = [], [], []
    for micros, meter in zip(
        times.astype("int64").tolist(), meters.tolist(), strict=True
    ):
        is_first = math.isnan(base_meter)
        elapsed_days_ceil = -((base_micros - micros) // MICROS_PER_DAY)
        accepted.append(
            is_first or 0 <= meter - base_meter <= HOURS_PER_DAY * elapsed_days_ceil
        )
        base_times.append(None if is_first else base_micros)
        base_meters.append(base_meter)
        if accepted[-1]:
            base_micros, base_meter = micros, meter
    return (
        np.array(accepted),
        np.array(base_times, "datetime64[us]"),
        np.array(base_meters),
    )


def _guess_entry_states(oversized: Series) -> DataFrame:
    """Estimate each slice's entry state as the last point of the previous slice."""
    slice_window = Window.partitionBy("asset_id").orderBy(SLICE_COLUMN)
    return oversized.rows.groupBy(*oversized.group).agg(
        lag(epoch_micros(F.max("read_ts")), default=0)
        .over(slice_window)
        .alias("entry_micros"),
        lag(max_by("meter", "read_ts")).over(slice_window).alias("entry_meter"),
    )


def _compute_exit_states(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    accepted_ts = when(col("is_accepted"), col("read_ts"))
    is_candidate = col("meter") >= null_to_zero(col("entry_meter"))
    return (
        _validate_chains(rows.where(is_candidate), group)
        .groupBy(*group)
        .agg(
            coalesce(epoch_micros(F.max(accepted_ts)), F.max("entry_micros")),
            coalesce(max_by("meter", accepted_ts), F.max("entry_meter")),
        )
    )
