"""Alerts about numbers whose cover ended and was not renewed in time, kept current while rows arrive.

Whether a number lapsed at an end of cover depends only on rows written before
the alert is due. Rows arrive in any order, so a late one can withdraw an alert
or raise an earlier one. The sink keeps, for each number, every end of cover
with the earliest time a row with that end was written; that is all it takes to
judge each end anew. Every batch adds its ends and then writes only what
changed: alerts raised and withdrawn.

A row that was written at some time changes nothing about cover that ended more
than the days of grace before it. So a batch reads back only the ends after
that, and its work follows the cover still running, not the whole history.

``foreachBatch`` writes each batch's ends and changes under its batch id,
replacing them when the batch is replayed after a failure, and judges only by
batches up to its own; the checkpoint holds the offsets. So a restart neither
loses nor repeats an alert. Alerts due after the latest time a row was written
wait.

Ends are compared within each number's days and then over the days, so a number
with very many rows is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import ntz_from_micros, ntz_micros
from .subscriptions import subscription_stream

DAY = 86_400_000_000

#: Stands for cover without an end, which is later than any other.
OPEN = (1 << 63) - 1


def _due(grace: int) -> Column:
    """When an alert about ``ended`` is due; all times are in microseconds."""
    return F.when(F.col("ended") == OPEN, OPEN).otherwise(F.col("ended") + grace)


def ends_of_cover(rows: DataFrame, accounts: DataFrame, grace_days: int) -> DataFrame:
    """``msisdn, ended, written``: each number's ends of cover and when a row first told of them.

    Rows written when their own alert was due say nothing about any end and are left out.
    """
    numbers = accounts.where(F.col("msisdn").isNotNull()).select("id", "msisdn")
    in_time = rows.where(F.col("end").isNull() | (F.col("created") < F.col("end") + F.expr(f"INTERVAL '{grace_days}' DAY")))
    times = in_time.select("mpaid", F.coalesce(ntz_micros("end"), F.lit(OPEN)).alias("ended"), ntz_micros("created").alias("written"))
    known = numbers.join(times, F.col("mpaid") == F.col("id"))
    return known.groupBy("msisdn", "ended").agg(F.min("written").alias("written"))


def alert_changes(ends: DataFrame, batch_id: int, grace: int) -> DataFrame:
    """``msisdn, ended, change``: alerts that the rows of a batch raised (1) or withdrew (-1).

    ``ends (msisdn, ended, written, batch)`` has those of the batch and of all before it.
    """
    day = F.floor(F.col("ended") / DAY).alias("day")
    each = ends.select("msisdn", day, "ended", "written", "batch").repartition("msisdn", "day")
    each = each.groupBy("msisdn", "day", "ended").agg(
        F.min("written").alias("now"), F.min(F.when(F.col("batch") < batch_id, F.col("written"))).alias("before")
    )
    later = Window.partitionBy("msisdn").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = each.groupBy("msisdn", "day").agg(F.min("now").alias("now"), F.min("before").alias("before")).select(
        "msisdn", "day", F.min("now").over(later).alias("now_on_later_days"), F.min("before").over(later).alias("before_on_later_days")
    )
    same_day = Window.partitionBy("msisdn", "day").orderBy(F.desc("ended")).rowsBetween(Window.unboundedPreceding, -1)

    def lapsed(when: str) -> Column:
        renewed = F.least(F.col(f"{when}_that_day"), F.col(f"{when}_on_later_days"))  # passes over NULL
        stands = (F.col("ended") != OPEN) & (F.col(when) < _due(grace)) & (F.coalesce(renewed, F.lit(OPEN)) >= _due(grace))
        return F.coalesce(stands, F.lit(False)).cast("int")

    judged = each.withColumns({f"{when}_that_day": F.min(when).over(same_day) for when in ("now", "before")}).join(days, ["msisdn", "day"])
    return judged.select("msisdn", "ended", (lapsed("now") - lapsed("before")).alias("change")).where("change <> 0")


def _write_changes(spark: SparkSession, accounts: DataFrame, sink: str, grace_days: int):
    """``foreachBatch`` writer: the batch's latest time, its ends of cover and the alerts that they change."""

    grace = grace_days * DAY

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.agg(F.max("created").alias("latest")).select(ntz_micros("latest").alias("latest")).write.mode("overwrite").parquet(
            f"{sink}/clock/batch={batch_id}"
        )
        # Sorted, so that later batches read only the part of each file that still matters.
        own = f"{sink}/ends/batch={batch_id}"
        ends_of_cover(batch, accounts, grace_days).sortWithinPartitions("ended").write.mode("overwrite").parquet(own)
        columns = "msisdn string, ended bigint, written bigint"
        first = spark.read.schema(columns).parquet(own).agg(F.min("written")).first()[0]
        ends = spark.read.schema(f"{columns}, batch bigint").parquet(f"{sink}/ends").where(F.col("batch") <= batch_id)
        ends = ends.where(F.col("ended") > first - grace) if first is not None else ends.limit(0)
        alert_changes(ends, batch_id, grace).write.mode("overwrite").parquet(f"{sink}/changes/batch={batch_id}")

    return write


def alerts_from_sink(spark: SparkSession, sink: str, grace_days: int = 3) -> DataFrame:
    """``msisdn, cover_ended, alert_at`` of all alerts that stand and are due by the latest row's time."""
    clock = spark.read.schema("latest bigint, batch bigint").parquet(f"{sink}/clock").agg(F.max("latest").alias("latest"))
    changes = spark.read.schema("msisdn string, ended bigint, change int, batch bigint").parquet(f"{sink}/changes")
    standing = changes.groupBy("msisdn", "ended").agg(F.sum("change").alias("standing")).where("standing > 0")
    due = F.col("ended") + grace_days * DAY
    # One row on the right, so this is a filter by a value, not a product of tables.
    return standing.join(F.broadcast(clock), due <= F.col("latest")).select(
        "msisdn", ntz_from_micros("ended").alias("cover_ended"), ntz_from_micros(due).alias("alert_at")
    )


def run_lapse_alerts(
    spark: SparkSession, landing: str, accounts: DataFrame, sink: str, checkpoint: str, grace_days: int = 3,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the alerts up to date with everything landed; return them."""
    stream = subscription_stream(spark, landing, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_write_changes(spark, accounts, sink, grace_days))
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return alerts_from_sink(spark, sink, grace_days)
