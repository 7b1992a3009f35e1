"""Crowd events against a plain search for connected slots."""

from __future__ import annotations

from cityzones.operators.activity import crowd_events

STEP = 600_000


def expected(slots: list[tuple], touching: set[tuple[int, int]]) -> set[tuple]:
    left, events = set(slots), set()
    while left:
        group = todo = {left.pop()}
        while todo:
            near = {
                b for b in left for a in todo if abs(a[0] - b[0]) <= STEP and (a[1] == b[1] or (a[1], b[1]) in touching)
            }
            left -= near
            group, todo = group | near, near
        start, square = min(group)[:2]
        end = max(g[0] for g in group) + STEP
        events.add((start, square, end, len({g[1] for g in group}), len(group), sum(g[2] for g in group), max(g[3] for g in group)))
    return events


def found(spark, slots, touching) -> list[tuple]:
    rows = spark.createDataFrame(slots, "time_interval long, square_id long, slot_activity double, z double")
    pairs = spark.createDataFrame(sorted(touching), "cell_id long, other_id long")
    return [tuple(r) for r in crowd_events(rows, pairs).collect()]


def test_events_are_the_connected_slots(spark):
    # A made-up row of twelve squares, of which the last has no cell; times need not fall on the clock's steps.
    touching = {(a, b) for a in range(11) for b in range(11) if abs(a - b) == 1}
    slots = [((k * k * 37 % 60) * STEP // 2 + k % 3, k * 5 % 12, float(k), 3.0 + k % 7) for k in range(90)]
    slots = list({s[:2]: s for s in slots}.values())
    got = found(spark, slots, touching)
    assert len(got) == len(set(got)) > 3
    assert set(got) == expected(slots, touching)


def test_no_anomalies_no_events(spark):
    assert found(spark, [], {(1, 2)}) == []
