"""Reading corpus tables and splitting them into learning and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space; bytes.split() cuts UTF-8 text at the same places.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``root``, on any store Spark can read."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fold(key: Column, folds: int) -> Column:
    """A fold number from 0 to ``folds - 1`` that depends on the key alone (NULL: that of empty text)."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def labelled(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text, label`` of up to ``most`` labelled documents, drawn by a hash of their id.

    Rows without a text id, label or match are left out. ``most`` bounds what a
    model is fitted on, not what it is applied to: an expected number of rows
    is kept by comparing a hash of the id with a threshold, so the draw does
    not depend on the order of the rows and repeats exactly.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(label).cast("int").alias("label")
    )
    share = min(1.0, most / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64(F.lit("draw"), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.select("doc_id", "text").join(drawn, "doc_id").select("doc_id", "text", "label")
