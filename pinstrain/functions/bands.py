"""Strain bands of a z-score, map tiers and report rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pinstrain.functions.text import _col
from pinstrain.settings import BANDS, Band


def _banded(z: Column | str, value, bands: list[Band]) -> Column:
    """CASE over the bands, most strained first; NaN and null fall to the last band."""
    col = _col(z)
    known = col.isNotNull() & ~F.isnan(col)
    expr = None
    for band in bands[:-1]:
        cond = known & (col >= F.lit(band.lower))
        expr = F.when(cond, value(band)) if expr is None else expr.when(cond, value(band))
    last = value(bands[-1])
    return last if expr is None else expr.otherwise(last)


def severity_band(z: Column | str, bands: list[Band] = BANDS) -> Column:
    """'Extreme', 'Critical', 'High' or 'Moderate' from a z-score, lower bounds inclusive."""
    return _banded(z, lambda b: F.lit(b.severity), bands)


def band_order(severity: Column | str, bands: list[Band] = BANDS) -> Column:
    """1 for the most strained band, counting up."""
    col = _col(severity)
    expr = None
    for i, band in enumerate(bands, start=1):
        expr = F.when(col == band.severity, F.lit(i)) if expr is None else expr.when(col == band.severity, F.lit(i))
    return expr


def service_tier(z: Column | str, bands: list[Band] = BANDS) -> Column:
    """Map styling of a z-score as a struct of radius, opacity, color and label."""
    return _banded(
        z,
        lambda b: F.struct(
            F.lit(b.radius).alias("radius"),
            F.lit(b.opacity).alias("opacity"),
            F.lit(b.color).alias("color"),
            F.lit(b.label).alias("label"),
        ),
        bands,
    )


def round_index(c: Column | str) -> Column:
    """Two decimals as the printed report shows them: rint(100 x) / 100, halves to even."""
    return F.rint(_col(c) * 100) / 100


def tie_value(c: Column | str, decimals: int) -> Column:
    """A measure rounded for ordering, so float noise cannot reorder ties."""
    return F.round(_col(c), decimals)
