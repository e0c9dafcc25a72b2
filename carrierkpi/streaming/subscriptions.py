"""Streaming versions of the per-prefix report and of daily activity counts.

Subscription rows arrive as Parquet files in a landing folder, in any order:
late rows (written long after their start) and repeated rows included. The
accounts and users tables are static.

Every result here counts distinct keys per group (distinct numbers per prefix
and metric, distinct row ids and accounts per day and carrier). Each
micro-batch joins its rows to the static tables, turns them into the result's
(group, key) tuples and stores them under its batch id. Tuples that no earlier
batch has stored are new, so their count per group is an exact increment of
the answer, stored under the batch id as well. A row is never dropped for
arriving late and a repeat never counts twice.

``foreachBatch`` replaces a batch's folders if it is replayed after a failure,
and compares it only with batches before it; the checkpoint holds the source
offsets. So a restart after a stop neither loses nor double-counts a row, and
reading the result sums a few rows per batch.

What was seen lies in files, not in the memory of executors, and is compared in
one shuffle. Daily counts read back only months in which the batch has rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import partner_code, phone_prefix
from ..functions.period import Period
from ..functions.predicates import of_partner
from ..operators.joins import with_users
from ..plans.metrics import LONG, LONG_METRICS, Metric, base_filter
from ..profile import LONG_PROFILE, Profile
from ..session import checkpoint_root
from ..sources import schemas


def subscription_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscription rows arriving as Parquet files under ``landing``, with the declared schema."""
    reader = spark.readStream.schema(schemas.SUBSCRIPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _enriched(stream: DataFrame, accounts: DataFrame) -> DataFrame:
    """Stream-static join of arriving rows to their account."""
    return stream.withColumnRenamed("id", "sub_id").join(accounts, F.col("mpaid") == F.col("id"), "inner")


def metric_tuples(
    stream: DataFrame, accounts: DataFrame, users: DataFrame, period: Period,
    metrics: list[Metric] = LONG_METRICS, profile: Profile = LONG_PROFILE,
) -> DataFrame:
    """``(prefix, metric, key)`` tuples, not yet distinct, of the rows that pass each metric's rule.

    ``key`` is the counted column as text (NULL kept), so a group whose rows
    all lack a key is still present, with a count of 0.
    """
    known = accounts.where(of_partner(profile.partner))
    if any(m.needs_users for m in metrics):
        # Joined and stored once, not in every micro-batch.
        checkpoint_root(accounts.sparkSession)
        known = with_users(known, users).checkpoint()
    rows = _enriched(stream, known).where(base_filter(profile))
    tagged = F.array(
        *[
            F.when(m.rule(profile, period), F.struct(F.lit(m.label).alias("metric"), F.col(m.key).cast("string").alias("key")))
            for m in metrics
        ]
    )
    exploded = rows.select(
        phone_prefix("msisdn", profile.prefix_len).alias("prefix"), F.explode(F.filter(tagged, lambda x: x.isNotNull())).alias("t")
    ).select("prefix", F.col("t.metric").alias("metric"), F.col("t.key").alias("key"))
    return exploded


def _write_batch(spark: SparkSession, sink: str):
    """``foreachBatch`` writer: the batch's distinct tuples, and the number of new ones per (prefix, metric)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(f"{sink}/tuples/batch={batch_id}")
        seen = _sink(spark, f"{sink}/tuples", "prefix string, metric string, key string, batch bigint")
        first = seen.where(F.col("batch") <= batch_id).groupBy("prefix", "metric", "key").agg(F.min("batch").alias("batch"))
        counts = first.where(F.col("batch") == batch_id).groupBy("prefix", "metric").agg(F.count("key").alias("subscribers"))
        counts.write.mode("overwrite").parquet(f"{sink}/counts/batch={batch_id}")

    return write


def start_counting(
    tuples: DataFrame, sink: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Maintain tuples and per-(prefix, metric) counts under ``sink``, one folder per batch."""
    writer = tuples.writeStream.foreachBatch(_write_batch(tuples.sparkSession, sink)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _sink(spark: SparkSession, sink: str, columns: str) -> DataFrame:
    return spark.read.schema(columns).parquet(sink)


def _counts(spark: SparkSession, sink: str) -> DataFrame:
    counts = _sink(spark, f"{sink}/counts", "prefix string, metric string, subscribers bigint, batch bigint")
    return counts.groupBy("prefix", "metric").agg(F.sum("subscribers").alias("subscribers"))


def long_report_from_sink(spark: SparkSession, sink: str, period: Period) -> DataFrame:
    """The per-prefix report for ``period`` from the maintained counts."""
    return _counts(spark, sink).select(period.month().alias("month"), "prefix", "subscribers", "metric")


def prefix_counts_from_sink(spark: SparkSession, sink: str) -> DataFrame:
    """One metric's counts per prefix from the maintained counts."""
    return _counts(spark, sink).select("prefix", "subscribers")


def daily_tuples(rows: DataFrame, accounts: DataFrame, day_column: str) -> DataFrame:
    """``(month, day, partner_code, mpaid, id)`` of subscription rows with a value in ``day_column``.

    Rows join their account (inner); accounts without a partner are left out.
    """
    known = _enriched(rows.where(F.col(day_column).isNotNull()), accounts.where(F.col("partner").isNotNull()))
    day = F.to_date(F.col(day_column))
    return known.select(
        F.trunc(day, "month").alias("month"), day.alias("day"), partner_code().alias("partner_code"), "mpaid",
        F.col("sub_id").alias("id"),
    )


def new_per_day(seen: DataFrame, batch_id: int) -> DataFrame:
    """``day, partner_code, rows, accounts``: row ids and accounts that a batch is the first to have on a day.

    ``seen`` has the :func:`daily_tuples` of the batch and of those before it, with their ``batch``.
    """
    by_id = seen.repartition("day", "mpaid").groupBy("day", "partner_code", "mpaid", "id").agg(F.min("batch").alias("batch"))
    by_account = by_id.groupBy("day", "partner_code", "mpaid").agg(
        F.count_if(F.col("batch") == batch_id).alias("rows"), F.min("batch").alias("batch")
    )
    return by_account.where("rows > 0").groupBy("day", "partner_code").agg(
        F.sum("rows").alias("rows"), F.count_if(F.col("batch") == batch_id).alias("accounts")
    )


def _write_daily(spark: SparkSession, sink: str):
    """``foreachBatch`` writer: the batch's tuples, and what they add to each day and carrier."""
    columns = "month date, day date, partner_code string, mpaid bigint, id bigint"

    def write(batch: DataFrame, batch_id: int) -> None:
        own = f"{sink}/tuples/batch={batch_id}"
        # Sorted, so that later batches read only the months they need.
        batch.sortWithinPartitions("month").write.mode("overwrite").parquet(own)
        months = [r.month for r in _sink(spark, own, columns).select("month").distinct().collect()]
        seen = _sink(spark, f"{sink}/tuples", f"{columns}, batch bigint")
        seen = seen.where((F.col("batch") <= batch_id) & F.col("month").isin(months))
        new_per_day(seen.drop("month"), batch_id).write.mode("overwrite").parquet(f"{sink}/counts/batch={batch_id}")

    return write


def daily_counts_from_sink(spark: SparkSession, sink: str, rows_name: str) -> DataFrame:
    """Distinct row ids and accounts per day and carrier code: the sums of the increments."""
    counts = _sink(spark, f"{sink}/counts", "day date, partner_code string, rows bigint, accounts bigint, batch bigint")
    return counts.groupBy("day", "partner_code").agg(F.sum("rows").alias(rows_name), F.sum("accounts").alias("accounts"))


def run_long_report(
    spark: SparkSession, landing: str, accounts: DataFrame, users: DataFrame, period: Period,
    sink: str, checkpoint: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the streamed per-prefix report up to date with everything landed; return it."""
    stream = subscription_stream(spark, landing, max_files_per_trigger)
    start_counting(metric_tuples(stream, accounts, users, period), sink, checkpoint).awaitTermination()
    return long_report_from_sink(spark, sink, period)


def run_chargeable_by_prefix(
    spark: SparkSession, landing: str, accounts: DataFrame, period: Period,
    sink: str, checkpoint: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the streamed chargeable count per prefix up to date; return it."""
    stream = subscription_stream(spark, landing, max_files_per_trigger)
    tuples = metric_tuples(stream, accounts, None, period, [LONG["chargeable"]])
    start_counting(tuples, sink, checkpoint).awaitTermination()
    return prefix_counts_from_sink(spark, sink)


def run_daily(
    spark: SparkSession, landing: str, accounts: DataFrame, day_column: str, rows_name: str,
    sink: str, checkpoint: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring a daily per-carrier count up to date (new starts or cancellation requests)."""
    tuples = daily_tuples(subscription_stream(spark, landing, max_files_per_trigger), accounts, day_column)
    writer = tuples.writeStream.foreachBatch(_write_daily(spark, sink)).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()
    return daily_counts_from_sink(spark, sink, rows_name)
