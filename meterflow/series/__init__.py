"""Ordered per-asset processing that stays parallel under data skew.

``Window.partitionBy("asset_id")`` sends all readings for a hot key, such as a malfunctioning
device or a placeholder serial number, to one task. A :class:`Series` splits these oversized keys
into slices of roughly equal size, evaluates the window within each slice and propagates one
summary row per slice across the boundaries (cuts). Results do not depend on the boundaries chosen.
"""

from meterflow.series.series import Series

__all__ = ["Series"]
