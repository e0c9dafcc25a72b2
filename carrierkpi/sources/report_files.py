"""Publishing reports as CSV files and loading them back into a KPI table.

A published report is headerless comma-separated text, one line per report
row, fields in column order, dates as ``yyyy-MM-dd``, fields quoted with
``"`` (doubled inside) when they contain a comma or a quote, and NULL written
as the text ``None``. It lives at ``<root>/<name>_Reporting/<name>_report_<S>.csv``
on any Hadoop file system; Spark writes that path as a folder holding one
part file, and publishing again replaces it.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from . import schemas
from .kpi_tables import CATALOG

# Spark's CSV writer trims values unless told otherwise; a prefix such as
# '595 ' must survive the round trip exactly.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_OPTIONS = {"header": "false", "quote": '"', "escape": '"', "nullValue": "None", "dateFormat": "yyyy-MM-dd", **KEEP_SPACES}


def report_csv_path(root: str, name: str, month: date) -> str:
    return f"{root.rstrip('/')}/{name}_Reporting/{name}_report_{month.isoformat()}.csv"


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write the rows as headerless CSV in ``df``'s column order, replacing ``path``.

    A report is a handful of rows per prefix, so one part file is written.
    """
    df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def publish_report(df: DataFrame, root: str, name: str, month: date) -> str:
    """Store the report at its month's path; returns the path."""
    path = report_csv_path(root, name, month)
    write_report_csv(df, path)
    return path


def read_report_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A published file with every field as text, as written (``None`` kept as text)."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .options(header="false", quote='"', escape='"', mode="FAILFAST", **KEEP_SPACES)
        .csv(path)
    )


def read_report_csv(spark: SparkSession, path: str, schema: StructType = schemas.LONG_REPORT) -> DataFrame:
    """Parse a published file by position into ``schema``; any malformed line fails the read.

    Wrong field counts, bad dates and non-integer counts all raise. The text
    ``None`` is kept as the text ``'None'``, as the warehouse load always did.
    """
    return (
        spark.read.schema(schema)
        .options(header="false", quote='"', escape='"', mode="FAILFAST", dateFormat="yyyy-MM-dd", **KEEP_SPACES)
        .csv(path)
    )


def load_report_csv(
    spark: SparkSession, path: str, target: str | Mapping[str, str], schema: StructType = schemas.LONG_REPORT
) -> None:
    """Append a published file to a KPI table, all or nothing.

    ``target`` is the path or ``table:<name>`` of a month-partitioned table, or Spark JDBC
    options (``url``, ``dbtable`` and credentials) of a warehouse table. A
    malformed line fails the load and leaves a Parquet table unchanged.
    Loading twice appends twice.
    """
    # Spark reads blank lines as nothing and empty fields as NULL; neither is a report line.
    if not spark.read.text(path).where(F.trim("value") == "").isEmpty():
        raise ValueError(f"blank line in {path}")
    parsed = read_report_csv(spark, path, schema).select(*[
        F.col(f.name) if f.name == "prefix"
        else F.coalesce(f.name, F.raise_error(F.lit(f"empty {f.name} in {path}")).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])
    if isinstance(target, str):
        # The append job parses every field; if any line fails, Spark aborts
        # the job before its commit and no file of it becomes part of the table.
        writer = parsed.write.mode("append").partitionBy("month")
        if target.startswith(CATALOG):
            writer.format("parquet").saveAsTable(target.removeprefix(CATALOG))
        else:
            writer.parquet(target)
    else:
        parsed.write.format("jdbc").options(**dict(target)).mode("append").save()
