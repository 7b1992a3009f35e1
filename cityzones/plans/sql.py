"""Reference SQL for the jobs, kept beside their code as ``<query>.sql`` files.

Each file states a job's result in portable SQL over the raw input tables
(``cell_activity``, ``grid_geojson``, ``sensor_legend``, ``sensor_readings``),
written for an embedded analytical SQL engine; the tests run them against the
same inputs and compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_DIRS = [Path(__file__).parent, Path(__file__).parent.parent / "streaming"]


def all_queries() -> dict[str, str]:
    out = {}
    for d in _DIRS:
        for p in sorted(d.glob("*.sql")):
            if not p.stem.startswith("view_"):
                out[p.stem] = p.read_text()
    return out
