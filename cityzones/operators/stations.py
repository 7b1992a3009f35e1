"""Sites for new air-quality stations, where they serve the most activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityzones.operators.air_quality import cells_in_reach
from cityzones.sources.intermediate import materialize, scratch_folder

SITES = 10
REACH_KM = 1.0


def new_station_sites(cells: DataFrame, weights: DataFrame, stations: DataFrame, sites: int = SITES, reach_km: float = REACH_KM) -> DataFrame:
    """Up to ``sites`` cells for new stations, each chosen to newly cover the most weight.

    ``weights`` has cell_id and weight, ``stations`` the positions of today's stations.
    A cell is covered by a station at most ``reach_km`` from its centre.  Equal gains,
    to six decimals, go to the smaller cell_id; no site is chosen that adds nothing.

    Which cell a site would cover is found once and stored.  Each choice then sums up
    the open cells of every site on the executors and brings one row to the driver.
    """
    spark = cells.sparkSession
    run = scratch_folder(spark, "station-sites")
    weighed = materialize(cells.join(weights, "cell_id", "left").na.fill(0.0, ["weight"]), f"{run}/cells")
    total = weighed.agg(F.sum("weight")).first()[0]
    served = cells_in_reach(weighed, stations, reach_km).select("cell_id").distinct()
    centre = [((F.col("south") + F.col("north")) / 2).alias("sensor_lat"), ((F.col("west") + F.col("east")) / 2).alias("sensor_long")]
    # Cells with one centre would gain the same, so the smallest stands for all of them.
    places = weighed.groupBy(*centre).agg(F.min("cell_id").alias("site_id"))
    reach = cells_in_reach(weighed.join(served, "cell_id", "left_anti"), places, reach_km)
    reach = reach.join(places, ["sensor_lat", "sensor_long"]).join(weighed.select("cell_id", "weight"), "cell_id")
    reach = materialize(reach.select("site_id", "cell_id", "weight"), f"{run}/reach")
    covered = weighed.join(served, "cell_id", "left_semi").agg(F.coalesce(F.sum("weight"), F.lit(0.0))).first()[0]
    chosen: list[tuple[int, int, float, float | None]] = []
    while len(chosen) < sites:
        taken = reach.filter(F.col("site_id").isin([c[1] for c in chosen])).select("cell_id").distinct()
        gains = reach.join(taken, "cell_id", "left_anti").groupBy("site_id").agg(F.sum("weight").alias("gained"))
        best = gains.filter(F.round("gained", 6) > 0).orderBy(F.round("gained", 6).desc(), "site_id").first()
        if best is None:
            break
        covered += best["gained"]
        chosen.append((len(chosen) + 1, best["site_id"], best["gained"], covered / total if total else None))
    return spark.createDataFrame(chosen, "site int, cell_id bigint, gained double, covered_share double")
