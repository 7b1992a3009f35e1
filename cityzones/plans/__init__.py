"""End-to-end jobs over a folder of input tables.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the inputs as
``cell_activity.parquet``, ``grid_geojson.parquet``, ``sensor_legend.parquet``
and ``sensor_readings.parquet``, and returns a DataFrame.  Jobs that export
files also take ``output_dir``; without it they write under
``output_root(spark)``, a folder per job and input.
"""
