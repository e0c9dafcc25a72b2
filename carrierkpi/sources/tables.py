"""Reading the operational tables with their declared schemas.

A source is a Parquet snapshot (a path), a table of the session catalog
(``table:<name>``, e.g. a Hive, Delta or Iceberg table the session can see)
or a JDBC table (a dict of Spark JDBC options). Columns are selected by name and cast to the declared
type, so a ``date``-typed time column reads as midnight and extra columns are
never scanned. The cast is a no-op for columns already of the right type and
keeps Parquet filter pushdown intact.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from . import schemas

SourceSpec = str | Mapping[str, str]


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns by name, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_source(spark: SparkSession, spec: SourceSpec, schema: StructType) -> DataFrame:
    """Scan one table of the operational database.

    ``spec`` is a Parquet path, or JDBC options (``url``, ``dbtable`` and, for
    a parallel read, ``partitionColumn``/``lowerBound``/``upperBound``/
    ``numPartitions``) which Spark's JDBC source turns into range scans.
    """
    if isinstance(spec, str) and spec.startswith("table:"):
        raw = spark.table(spec[len("table:"):])
    elif isinstance(spec, str):
        raw = spark.read.parquet(spec)
    else:
        options = {"preferTimestampNTZ": "true", **dict(spec)}
        raw = spark.read.format("jdbc").options(**options).load()
    return conform(raw, schema)


@dataclass(frozen=True)
class Sources:
    """The three operational tables the reports join."""

    accounts: DataFrame
    subscriptions: DataFrame
    users: DataFrame


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{schemas.TABLE_FILES.get(name, name)}.parquet"


def load_sources(spark: SparkSession, root: str) -> Sources:
    """Read the three source tables stored as Parquet under ``root``."""
    return Sources(
        accounts=read_source(spark, table_path(root, "accounts"), schemas.ACCOUNTS),
        subscriptions=read_source(spark, table_path(root, "subscriptions"), schemas.SUBSCRIPTIONS),
        users=read_source(spark, table_path(root, "users"), schemas.USERS),
    )


def read_wide_history(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), schemas.WIDE_REPORT)


def read_prefix_history(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), schemas.LONG_REPORT)


def source_snapshot(
    spark: SparkSession, specs: Mapping[str, SourceSpec], out_root: str
) -> DataFrame:
    """Store an unchanged Parquet snapshot of each source table.

    ``specs`` maps a table name (``mobile_accounts``, ``mobile_subscriptions``,
    ``app_users``) to its source. Every row is kept as read, repeats and NULLs
    included; a rerun replaces the earlier snapshot. Returns one row per table
    with the number of rows written, counted from the snapshot itself.
    """
    counts = []
    for name, spec in specs.items():
        df = read_source(spark, spec, schemas.SOURCE_SCHEMAS[name])
        target = f"{out_root.rstrip('/')}/{name}.parquet"
        df.write.mode("overwrite").parquet(target)
        counts.append(
            spark.read.parquet(target).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
