"""Column expressions for relative, slash-separated paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def depth(path: Column) -> Column:
    """Return the number of path segments."""
    return F.size(F.split(path, "/"))


def parent(path: Column) -> Column:
    """Return the parent path, or null for a top-level entry."""
    return F.when(path.contains("/"), _path_prefix(path, depth(path) - 1))


def with_ancestors(path: Column) -> Column:
    """Return the path and its ancestors, e.g. ``[a, a/b, a/b/c]`` for ``a/b/c``."""
    return F.transform(
        F.sequence(F.lit(1), depth(path)), lambda level: _path_prefix(path, level)
    )


def _path_prefix(path: Column, num_segments: Column) -> Column:
    return F.call_function("substring_index", path, F.lit("/"), num_segments)
