"""Path helpers of the virtual file tree (``/``-separated, byte for byte)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def full_path(path="path", name="name") -> Column:
    """``path + '/' + name``, or ``'/' + name`` directly under the root."""
    p, n = _c(path), _c(name)
    return F.when(p == "/", F.concat(F.lit("/"), n)).otherwise(F.concat(p, F.lit("/"), n))


def ancestors(p) -> Column:
    """Every ancestor directory of a path: ``/a/b/c`` -> ``['/', '/a', '/a/b']``.

    Built from ``split`` and ``transform(sequence)`` so it stays inside codegen.
    """
    parts = F.split(F.substring(_c(p), 2, 1 << 30), "/")
    return F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda k: F.when(k == 0, F.lit("/")).otherwise(
            F.concat(F.lit("/"), F.array_join(F.slice(parts, 1, k), "/"))))


def depth(p) -> Column:
    """Number of segments below the root: ``/`` is 0, ``/a`` is 1, ``/a/b`` is 2."""
    c = _c(p)
    return F.when(c == "/", F.lit(0)).otherwise(
        F.length(c) - F.length(F.regexp_replace(c, "/", "")))


def parent(p) -> Column:
    """Parent directory of a path (``/`` for top-level entries)."""
    c = _c(p)
    base = F.regexp_extract(c, r"^(.*)/[^/]*$", 1)
    return F.when(base == "", F.lit("/")).otherwise(base)


def name_of(p) -> Column:
    """Last segment of a path."""
    return F.regexp_extract(_c(p), r"([^/]*)$", 1)
