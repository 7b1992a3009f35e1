"""The zone rule shared by the daily and slot zoning chains."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output labels of the three zones, in rule order.
ZONE_LABELS = {"tourist": "tourist", "business": "business", "residential": "residential"}

# Averages are compared and grouped after rounding to this many decimals, so
# summation order cannot flip a label or split a group.
ROUND_DIGITS = 9


def round9(x: Column) -> Column:
    return F.round(x, ROUND_DIGITS)


def classify_zone(
    work: Column,
    off: Column,
    domestic: Column,
    foreign: Column,
    threshold: Column,
    labels: dict[str, str] | None = None,
) -> Column:
    """Zone label from working and off-hours activity, origin counts and a gap threshold.

    With ``gap = |work - off|`` (rounded), the first match wins:
    tourist when ``gap <= threshold`` and domestic < foreign; business when
    ``work > off`` or ``gap <= threshold``; residential otherwise.  A null
    threshold leaves ``work > off`` as the only business test.
    """
    lab = {**ZONE_LABELS, **(labels or {})}
    w, o, t = round9(work), round9(off), round9(threshold)
    gap = round9(F.abs(work - off))
    small_gap = F.coalesce(gap <= t, F.lit(False))
    return (
        F.when(small_gap & F.coalesce(domestic < foreign, F.lit(False)), F.lit(lab["tourist"]))
        .when((w > o) | small_gap, F.lit(lab["business"]))
        .otherwise(F.lit(lab["residential"]))
    )
