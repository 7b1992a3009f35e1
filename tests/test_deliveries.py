"""The clean activity table from made-up deliveries."""

from __future__ import annotations

from cityzones.operators.deliveries import activity_current
from cityzones.schemas import DELIVERIES_SCHEMA

#: delivery, line, arrival, square, slot, country and five counters.
ROWS = [
    (1, 1, 100, 7, 0, 39, 1.0, None, 0.0, None, 5.0),
    (1, 1, 900, 7, 0, 39, 9.0, None, 0.0, None, 5.0),  # a resend
    (1, 2, 100, 7, 0, None, 2.0, 2.0, 2.0, 2.0, 2.0),
    (1, 2, 100, 7, 0, None, 2.0, 2.0, 2.0, 2.0, 2.0),  # the same row twice
    (2, 1, 200, 7, 0, 39, None, None, -0.0, None, None),  # a correction that empties counters
    (3, 1, 200, 7, 0, 39, 1.0, None, -0.0, None, 5.0),  # as first delivered
    (3, 5, 200, 8, 0, 39, 4.0, None, None, None, None),
    (3, 5, 200, 8, 0, 39, 4.0, 1.0, None, None, None),  # one line with two sets of counters
    (4, 1, None, 9, 0, 39, 1.0, 1.0, 1.0, 1.0, 1.0),  # never arrived
    (None, 1, 300, 9, 0, 39, 1.0, 1.0, 1.0, 1.0, 1.0),
]


def test_last_counters_of_first_arrivals(spark):
    found = activity_current(spark.createDataFrame(ROWS, DELIVERIES_SCHEMA).repartition(4))
    assert {tuple(r) for r in found.collect()} == {
        (7, 0, 39, 1.0, None, 0.0, None, 5.0, 3, 200, 2),
        (7, 0, None, 2.0, 2.0, 2.0, 2.0, 2.0, 1, 100, 1),
        (8, 0, 39, 4.0, 1.0, None, None, None, 3, 200, 2),
    }
    assert found.count() == 3


def test_no_deliveries(spark):
    assert activity_current(spark.createDataFrame([], DELIVERIES_SCHEMA)).count() == 0


def test_resends_are_found_without_moving_the_delivered_rows(spark):
    plan = activity_current(spark.createDataFrame(ROWS, DELIVERIES_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(square_id" in plan
    assert "hashpartitioning(delivery_id" not in plan
