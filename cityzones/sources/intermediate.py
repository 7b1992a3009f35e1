"""Intermediate tables in the cluster's shared checkpoint folder.

A job that goes over a result several times, or round after round, stores it as
Parquet and reads it back: the plan stays short, and a lost executor costs a part
of one step.  All such tables of a session lie in one folder of their own, which
``remove_intermediates`` deletes once the results have been written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cityzones.sources.files import remove_own_folder

#: The folder that each running application has made for itself.
_own: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    The session's checkpoint folder (``SparkContext.setCheckpointDir`` or
    ``spark.checkpoint.dir``) when set; otherwise ``_checkpoints`` under the
    SQL warehouse folder, which clusters also place on shared storage.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return d or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cityzones/_checkpoints"


def scratch_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder name for one run of ``job`` inside the session's own folder."""
    app = spark.sparkContext.applicationId
    if app not in _own:
        _own[app] = f"{checkpoint_dir(spark).rstrip('/')}/cityzones/run-{uuid.uuid4().hex}"
    return f"{_own[app]}/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to ``folder`` (a fresh location) and read it back."""
    df.write.mode("errorifexists").parquet(folder)
    # The schema is given: an empty result leaves no data file to infer it from.
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def remove_intermediates(spark: SparkSession) -> None:
    """Delete the tables that jobs of this session have stored.

    Call it after the results have been written: a result that still has to be
    computed may read these tables.
    """
    folder = _own.pop(spark.sparkContext.applicationId, None)
    if folder:
        remove_own_folder(spark, folder)
