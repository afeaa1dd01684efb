"""Common row frames for ordered windows."""

from pyspark.sql import Window, WindowSpec


def so_far(window: WindowSpec) -> WindowSpec:
    """Apply a cumulative frame, from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(window: WindowSpec) -> WindowSpec:
    """Apply a full-partition frame, keeping the ordering to share a sort with other windows."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
