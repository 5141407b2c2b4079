"""Scalar and aggregate column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(c: ColumnLike) -> Column:
    """Sum that is null when any input value of the group is null.

    Spark's ``sum`` skips nulls; the study's sums do not, so one missing value voids the group.
    Both counts are partial aggregates, so this still combines map-side.
    """
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def strict_sum_where(condition: Column, c: ColumnLike) -> Column:
    """Strict sum over the rows of the group that satisfy ``condition``; null when there are none.

    This is one cell of a pivot: a group with no matching row, or with a null among its
    matching rows, gives null.
    """
    c = _col(c)
    return F.when(
        F.count(F.when(condition, c)) == F.count(F.when(condition, F.lit(1))),
        F.sum(F.when(condition, c)),
    )


def category_slug(c: ColumnLike, prefix: str, separators: Iterable[str]) -> Column:
    """Lower-cases a category, replaces each separator with ``_`` and adds a prefix.

    ``category_slug('seating_type', 'cafe_restaurant_', [' - '])`` turns ``Seats - Indoor`` into
    ``cafe_restaurant_seats_indoor``.
    """
    out = F.lower(_col(c))
    for sep in separators:
        out = F.replace(out, F.lit(sep), F.lit("_"))
    return F.concat(F.lit(prefix), out)


def composite_key(*cols: ColumnLike, sep: str = "_") -> Column:
    """Pastes key parts with ``_`` (``256_2013``); a missing part prints as ``NA``."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("NA")) for c in cols])


def recode(c: ColumnLike, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Maps exact values; anything else non-null becomes ``default``; null stays null."""
    c = _col(c)
    out = None
    for source, target in mapping.items():
        out = F.when(c == source, F.lit(target)) if out is None else out.when(c == source, F.lit(target))
    if default is not None:
        out = F.when(c.isNotNull(), F.lit(default)) if out is None else out.when(c.isNotNull(), F.lit(default))
    return out


# The study's zones: the central business district keeps a short name, Docklands keeps its own,
# every other small area is pooled.
ZONE_CODES = {"Melbourne (CBD)": "CBD", "Docklands": "Docklands"}
OTHER_ZONE = "Elsewhere"


def recode_zone(c: ColumnLike) -> Column:
    """``Melbourne (CBD)`` to ``CBD``, ``Docklands`` unchanged, any other area ``Elsewhere``.

    Comparison is exact, so case or space variants fall to ``Elsewhere``.
    """
    return recode(c, ZONE_CODES, OTHER_ZONE)


def ratio(numerator: ColumnLike, denominator: ColumnLike, scale: float | None = None) -> Column:
    """``numerator / denominator`` (times ``scale``), null instead of an error on a zero denominator."""
    out = F.try_divide(_col(numerator), _col(denominator))
    return out * F.lit(scale) if scale is not None else out


def slot_label(c: ColumnLike) -> Column:
    """Hour of week 17 as ``H17``."""
    return F.concat(F.lit("H"), _col(c).cast("string"))


def cluster_label(number: ColumnLike, size: ColumnLike | None = None) -> Column:
    """``Type 3 (41)`` when a size is given, else ``Cluster 3``."""
    if size is None:
        return F.concat(F.lit("Cluster "), _col(number).cast("string"))
    return F.concat(F.lit("Type "), _col(number).cast("string"), F.lit(" ("), _col(size).cast("string"), F.lit(")"))


def error_band(fit: ColumnLike, se: ColumnLike, width: float = 2.0) -> tuple[Column, Column]:
    """(``fit + width*se``, ``fit - width*se``), not clipped."""
    fit, se = _col(fit), _col(se)
    return fit + F.lit(width) * se, fit - F.lit(width) * se
