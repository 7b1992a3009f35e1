"""Live crowd alerts on a made-up feed, against a plain pass over its hours, with and without restarts."""

from __future__ import annotations

import random

from cityzones.schemas import DELIVERIES_SCHEMA
from cityzones.streaming.alerts import DAY, HOUR, live_crowd_alerts

START = 1792454400000  # a whole UTC hour


def _feed() -> dict[tuple[int, int], float]:
    """Twelve days of hourly activity of made-up squares: crowds, gaps, and one square that falls silent."""
    rnd = random.Random(3)
    level = {(s, START + h * HOUR): 10.0 + rnd.randrange(3) for s in range(1, 6) for h in range(12 * 24) if rnd.random() < 0.9}
    crowds = [(1, 200, 203), (1, 204, 206), (2, 60, 65), (3, 150, 151), (4, 12 * 24 - 8, 12 * 24), (5, 220, 223)]
    for square, first, last in crowds:
        for h in range(first, last):
            level[square, START + h * HOUR] = 90.0 + h % 5
    return {(s, t): a for (s, t), a in level.items() if s != 5 or t < START + 223 * HOUR}


def _plain(level: dict, closed_until: int) -> set[tuple]:
    seen = {k: a for k, a in level.items() if k[1] + HOUR <= closed_until}
    busy = set()
    for (s, t), a in seen.items():
        before = [seen[s, t - k * DAY] for k in range(1, 8) if (s, t - k * DAY) in seen]
        if len(before) >= 4 and a > 3 * sum(before) / len(before):
            busy.add((s, t))
    out = set()
    for s, t in busy:
        if (s, t - HOUR) not in busy:
            end = t
            while (s, end) in busy:
                end += HOUR
            run = [seen[s, u] for u in range(t, end, HOUR)]
            out.add((s, t, end if end + HOUR <= closed_until else None, len(run), max(run)))
    return out


def _deliver(spark, level: dict, folder: str, first: int, last: int) -> None:
    rows = [(1, i, t, s, t, 39, a, None, None, None, None) for i, ((s, t), a) in enumerate(level.items()) if first <= t < last]
    spark.createDataFrame(rows, DELIVERIES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/activity_deliveries.parquet")


def test_alerts_open_and_close_once_also_across_restarts(spark, scratch_dir):
    level = _feed()
    newest = max(t for _, t in level)
    expected = _plain(level, newest - 2 * HOUR)
    assert len(expected) > 4 and any(closed is None for _, _, closed, _, _ in expected)
    whole, parts = f"{scratch_dir}/whole", f"{scratch_dir}/parts"
    _deliver(spark, level, whole, 0, newest + 1)
    got = live_crowd_alerts(spark, whole, output_dir=f"{scratch_dir}/out-whole").collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    # The same feed in pieces that cut crowds in two, the job stopping after each.
    cuts = [0, START + 150 * HOUR, START + 202 * HOUR, START + 222 * HOUR, START + 225 * HOUR, newest + 1]
    for first, last in zip(cuts, cuts[1:]):
        _deliver(spark, level, parts, first, last)
        got = live_crowd_alerts(spark, parts, output_dir=f"{scratch_dir}/out-parts")
    assert {tuple(r) for r in got.collect()} == expected
    changes = spark.read.parquet(f"{scratch_dir}/out-parts/alert_changes")
    once = changes.filter("change != 'continued'").groupBy("square_id", "opened_at", "change").count()
    assert once.filter("count > 1").isEmpty()
