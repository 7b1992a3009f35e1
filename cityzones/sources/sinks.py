"""Writers for the job outputs.

Tab-separated exports follow one convention: no header, tab separator, text
holding a tab, quote or line break is quoted so rows read back intact, null is an empty
field and the empty string is written as ``""``.  ``single_file=True`` makes
one part file: the rows are gathered into one partition by a shuffle (the
upstream plan stays fully parallel) and sorted there; a global ``orderBy``
would need an extra sampling pass over the whole upstream plan.  With
``single_file=False`` the rows are range-partitioned and sorted in parallel,
one ordered file per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TSV_OPTIONS = {
    "sep": "\t",
    "header": "false",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    # Keep blanks at either end of a text value (the writer trims them by default).
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Null is written as an empty field; the empty string is written quoted ("").
TSV_WRITE_OPTIONS = {**TSV_OPTIONS, "nullValue": ""}
# On reading, an unquoted empty field is null and a quoted one the empty
# string; the null marker is set to a character that never occurs.
TSV_READ_OPTIONS = {**TSV_OPTIONS, "nullValue": "\u0000", "emptyValue": "", "multiLine": "true"}


def write_tsv(df: DataFrame, path: str, order_by: list[str] | None = None, single_file: bool = True) -> None:
    """Overwrite ``path`` with ``df`` as headerless tab-separated text."""
    if single_file:
        out = df.repartition(1)
        out = out.sortWithinPartitions(*order_by) if order_by else out
    else:
        out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").options(**TSV_WRITE_OPTIONS).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a table written by ``write_tsv`` with its schema."""
    return spark.read.schema(schema).options(**TSV_READ_OPTIONS).csv(path)


def write_geojson_per_group(df: DataFrame, path: str, group_col: str, body_col: str = "body") -> list[str]:
    """Write one ``.geojson`` file per group value, holding that group's ``body`` document.

    The output is ``path/<group_col>=<value>/<value>.geojson``; existing output
    is overwritten.  Each group is one row, so one task writes its file.
    Returns the written file paths.
    """
    from cityzones.sources.files import rename_part_files

    (
        df.select(group_col, body_col)
        .repartition(group_col)
        .write.mode("overwrite")
        .partitionBy(group_col)
        .option("lineSep", "\n")
        .text(path)
    )
    return rename_part_files(df.sparkSession, path, ".geojson")

