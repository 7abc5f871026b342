"""Fit the closest non-decreasing meter series for each asset using isotonic regression."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from meterflow.operators.readings import points
from meterflow.series import Series, scans
from meterflow.series.cuts import find_cuts, with_slice_number
from meterflow.series.walks import walk
from meterflow.sources.scratch import materialize

_COLUMNS = ("asset_id", "read_ts", "meter", "fitted_meter")


def fit_monotone(readings: DataFrame) -> DataFrame:
    """Return all points with ``fitted_meter``, the non-decreasing least-squares fit."""
    unsliced, oversized = points(readings).with_columns(weight=lit(1.0)).split()
    fitted_df = _fit_isotonic(unsliced.rows, unsliced.group).select(*_COLUMNS)
    if oversized:
        fitted_df = fitted_df.unionByName(_fit_in_bands(oversized).select(*_COLUMNS))
    return fitted_df


def _fit_in_bands(oversized: Series) -> DataFrame:
    """Compute the exact fit for oversized assets in three distributed steps.

    1. Fit each slice independently. Points pooled within a slice are also pooled in the global
       fit, so they are aggregated into one weighted block.
    2. Bucket the blocks by value into bands, forming a grid of slices and bands. The global fit
       can change band only between grid cells, so fitting the cell means determines each cell's
       final band.
    3. Fit each band independently. A cell reassigned to another band is pooled into one row, so a
       band holds at most its own blocks plus one row per cell.
    """
    slice_fits_df = _fit_isotonic(oversized.rows, oversized.group)
    blocks_df = materialize(
        _pool_groups(slice_fits_df, *oversized.group, "fitted_meter").drop(
            "fitted_meter"
        )
    )
    band_cuts = find_cuts(blocks_df, "asset_id", ["meter"])
    banded_df = with_slice_number(blocks_df, band_cuts, "band")

    cell_keys = [*oversized.group, "band"]
    cell_fits_df = _fit_isotonic(_pool_groups(banded_df, *cell_keys), ["asset_id"])
    final_bands_df = with_slice_number(
        cell_fits_df.select(*cell_keys, col("fitted_meter").alias("meter")),
        band_cuts,
        "final_band",
    ).drop("meter")

    block_key = when(col("band") == col("final_band"), col("read_ts")).alias("block")
    pooled_df = _pool_groups(
        banded_df.join(final_bands_df, cell_keys), *cell_keys, "final_band", block_key
    )
    pooled_fits_df = _fit_isotonic(pooled_df, ["asset_id", "final_band"]).select(
        *oversized.group, "read_ts", col("fitted_meter").alias("unit_fit")
    )
    joined_df = oversized.rows.join(
        materialize(pooled_fits_df), [*oversized.group, "read_ts"], "left"
    )
    forward_fill = scans.last_known(col("unit_fit"))
    return (
        replace(oversized, sliced=joined_df)
        .spread()
        .scan(fitted_meter=forward_fill)
        .rows
    )


def _pool_groups(df: DataFrame, *group: str | Column) -> DataFrame:
    """Aggregate each group to its earliest timestamp, weighted mean meter and total weight."""
    return df.groupBy(*group).agg(
        F.min("read_ts").alias("read_ts"),
        (F.sum(col("meter") * col("weight")) / F.sum("weight")).alias("meter"),
        F.sum("weight").alias("weight"),
    )


def _fit_isotonic(df: DataFrame, group: Sequence[str]) -> DataFrame:
    return walk(
        df,
        group,
        ["read_ts"],
        _pool_adjacent_violators,
        ["meter", "weight"],
        "fitted_meter double",
    )


def _pool_adjacent_violators(
    meters: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray]:
    block_means = []
    block_weights = []
    block_sizes = []
    for mean, weight in zip(meters.tolist(), weights.tolist(), strict=True):
        size = 1
        while block_means and block_means[-1] > mean:
            prev_weight = block_weights.pop()
            mean = (block_means.pop() * prev_weight + mean * weight) / (
                prev_weight + weight
            )
            weight += prev_weight
            size += block_sizes.pop()
        block_means.append(mean)
        block_weights.append(weight)
        block_sizes.append(size)
    return (np.repeat(block_means, block_sizes),)
