"""Nested documents: flattening structs and arrays into flat rows.

Flattening is a chain of generators (``explode`` or ``explode_outer``) and
one projection of dotted paths.  It is row-local: no shuffle, and each
document is expanded inside the task that read it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flatten(
    df: DataFrame,
    arrays: Mapping[str, str],
    fields: Sequence[tuple[str, str]],
    outer: bool = False,
) -> DataFrame:
    """Explode ``arrays`` (alias -> array column) and lift ``fields``.

    ``fields`` are (path, output name) pairs; a path may start with an
    array alias (``item.price``).  Several arrays give their cross product.
    With ``outer`` a null or empty array keeps its row with nulls; without
    it such rows drop out.  A null struct gives null fields.
    """
    gen = F.explode_outer if outer else F.explode
    # Lift document-level fields first, so each generator carries only the
    # flat columns it repeats plus the arrays still to expand.
    def from_array(path: str) -> bool:
        return path.split(".")[0] in arrays

    plain = [(path, name) for path, name in fields if not from_array(path)]
    out = df.select(*[F.col(p).alias(n) for p, n in plain], *[F.col(c).alias(f"__arr_{a}") for a, c in arrays.items()])
    for alias in arrays:
        out = out.withColumn(alias, gen(F.col(f"__arr_{alias}"))).drop(f"__arr_{alias}")
    return out.select(*[F.col(name if not from_array(path) else path).alias(name) for path, name in fields])


def array_size(col: str | Column) -> Column:
    """Number of elements, 0 for a null array."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def element(col: str | Column, index: int) -> Column:
    """Zero-based element access; null when out of range."""
    c = F.col(col) if isinstance(col, str) else col
    return F.get(c, index)


def contains_field(col: str | Column, field: str, value) -> Column:
    """True when some element's ``field`` equals ``value``; false otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.exists(c, lambda x: x[field] == F.lit(value)), F.lit(False))
