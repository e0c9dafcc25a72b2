"""The two KPI tables: Parquet folders partitioned by ``month``.

A table holds one folder per report month (``month=yyyy-MM-dd``), so
replacing or deleting a month rewrites only that folder and every other
month, repeats and NULLs included, stays byte for byte as it was.

Replacing a month is "compute first, then swap": the new rows are staged as
a table of their own before the KPI table is touched, then written with
dynamic partition overwrite, which commits the new folder for that month
only and leaves the old one in place if the write fails. An empty report
cannot be written that way (it would touch no folder), so it clears the month
with a static ``INSERT OVERWRITE ... PARTITION`` of no rows instead.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .tables import conform


#: Targets that begin so are tables of the catalog, partitioned by ``month``; others are folders.
CATALOG = "table:"


def _set_month(spark: SparkSession, table: str, month: date, select: str) -> None:
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`month` = DATE'{month.isoformat()}') {select}")


def data_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if f.name != "month"]


def write_kpi_table(df: DataFrame, path: str, schema: StructType) -> None:
    """Create or replace a whole KPI table from ``df`` (columns bound by name)."""
    writer = conform(df, schema).write.mode("overwrite").partitionBy("month")
    if path.startswith(CATALOG):
        writer.format("parquet").saveAsTable(path.removeprefix(CATALOG))
    else:
        writer.parquet(path)


def read_kpi_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table's rows with columns in ``schema`` order (``month`` first)."""
    if path.startswith(CATALOG):
        return conform(spark.table(path.removeprefix(CATALOG)), schema)
    # With its schema given, a table that no month is left of reads as empty.
    return conform(spark.read.schema(schema).parquet(path), schema)


def stage(spark: SparkSession, df: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Materialize ``df`` at ``path`` (replacing an earlier stage) and read it back.

    The staged copy is what gets published and loaded, so the computation
    runs once, finishes before any target is touched, and cuts the lineage.
    """
    conform(df, schema).write.mode("overwrite").parquet(path)
    return conform(spark.read.parquet(path), schema)


def delete_month(spark: SparkSession, path: str, month: date, schema: StructType) -> None:
    """Remove every row of ``month`` from the table at ``path``; other months are untouched.

    Deleting a month without rows changes nothing, deleting twice equals once.
    """
    nulls = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()})" for f in schema.fields if f.name != "month"
    )
    nothing = f"SELECT {nulls} WHERE false"
    if path.startswith(CATALOG):
        _set_month(spark, path.removeprefix(CATALOG), month, nothing)
        return
    name = "kpi_" + uuid.uuid4().hex
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != "month")
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({cols}, `month` date) USING parquet PARTITIONED BY (`month`) LOCATION '{location}'"
    )
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        _set_month(spark, name, month, nothing)
    finally:
        # The table was created above over an existing location, so dropping
        # it only forgets the name; the files stay.
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def replace_month(spark: SparkSession, path: str, rows: DataFrame, month: date, schema: StructType) -> None:
    """Make month ``month`` of the table hold exactly ``rows``; other months are kept.

    ``rows`` should already be materialized (see ``stage``). A row of another
    month raises ``ValueError`` before anything changes. An empty ``rows``
    leaves the month empty.
    """
    rows = conform(rows, schema)
    if not rows.where(~F.col("month").eqNullSafe(F.lit(month))).isEmpty():
        raise ValueError(f"rows of other months than {month.isoformat()}")
    if rows.isEmpty():
        delete_month(spark, path, month, schema)
        return
    if path.startswith(CATALOG):
        view = "report_" + uuid.uuid4().hex
        rows.createOrReplaceTempView(view)
        try:
            columns = ", ".join(f"`{c}`" for c in data_columns(schema))
            _set_month(spark, path.removeprefix(CATALOG), month, f"SELECT {columns} FROM {view}")
        finally:
            spark.catalog.dropTempView(view)
        return
    (
        rows.select(*data_columns(schema), "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )
