"""Models fitted on readings: blend weights, forecasts, usage clusters and source reliability."""
