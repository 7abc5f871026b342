"""Algorithms for repairing inconsistent meter histories.

``chain``, ``longest`` and ``monotone`` each use an asset's full history. Assets that fit in one
task are processed as a single group; oversized assets are processed in slices, with the same result.
"""
