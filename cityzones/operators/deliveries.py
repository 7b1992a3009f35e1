"""One clean activity table from deliveries, corrections and resends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityzones.schemas import ACTIVITY_CHANNELS
from cityzones.sources.intermediate import materialize, scratch_folder


def activity_current(deliveries: DataFrame) -> DataFrame:
    """The last delivered counters per (square, slot, country), and how many ``versions`` there were.

    A delivery counts as it first arrived; the same ``delivery_id`` at a later
    time is a resend.  The last row of a key wins whole, nulls included: by
    arrival, delivery and line, then by the greatest counters.  A null country is
    a value of its own.  Row order and further resends change nothing.
    """
    key = ["square_id", "time_interval", "country_code"]
    run = scratch_folder(deliveries.sparkSession, "deliveries")
    # Stored, so that Spark knows its size before the join: while it is small, the delivered rows stay where they are.
    first = materialize(deliveries.groupBy("delivery_id").agg(F.min("arrived_at").alias("arrived_at")), f"{run}/first")
    counting = deliveries.join(first, ["delivery_id", "arrived_at"], "left_semi")
    # Rows with the same counters are one version, combined before the shuffle.
    versions = counting.groupBy(*key, *ACTIVITY_CHANNELS).agg(F.max(F.struct("arrived_at", "delivery_id", "line_no")).alias("last"))
    latest = versions.groupBy(*key).agg(F.max(F.struct("last", *ACTIVITY_CHANNELS)).alias("row"), F.count("*").alias("versions"))
    return latest.select(*key, *[f"row.{c}" for c in ACTIVITY_CHANNELS], "row.last.delivery_id", "row.last.arrived_at", "versions")
