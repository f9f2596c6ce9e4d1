"""Validate and monitor the traffic of a running migration.

Redelivered rows are deduplicated in Spark's state store. There is no watermark, as rows may be
arbitrarily late, so the state never expires: it holds one short key per change, on disk in RocksDB.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reshelve.columns import ACTION, IS_DELETED, ID, REJECT_REASON, SEQ
from reshelve.operators import feeds, verbs
from reshelve.operators.lookup import Lookup
from reshelve.operators.skew import SALT, salt
from reshelve.session import materialize, parallelism
from reshelve.sources import scroll
from reshelve.storage.collection import Collection
from reshelve.streaming.runner import for_each_batch, start

SCAN_SESSION_SCHEMA = (
    "scan_id long, first_at timestamp_ntz, last_at timestamp_ntz, "
    "n_responses long, n_bad long, n_hits long"
)

DEADLINES_PER_BUCKET = 6

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def clean_feed(
    feed: DataFrame,
    lookup: Lookup,
    field: str,
    folder: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each change to `folder` exactly once, enriched with its `lookup` row as `field`.

    Valid changes go to `verdict=valid`; invalid ones go to `verdict=invalid` with a `_reason`.
    """
    changes_df = lookup.attach(feed.dropDuplicates([SEQ]), field, spread_by=[SEQ])
    validated_df = changes_df.withColumn(
        REJECT_REASON, feeds.invalid_reason()
    ).withColumn("verdict", F.expr(f"nvl2({REJECT_REASON}, 'invalid', 'valid')"))
    writer = (
        validated_df.writeStream.format("parquet")
        .partitionBy("verdict")
        .option("path", folder)
    )
    return start(feed.sparkSession, writer, checkpoint, interval)


def hourly_progress(
    feed: DataFrame,
    report: Collection,
    checkpoint: str,
    late_threshold: timedelta = timedelta(minutes=10),
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a feed's volume and lag metrics into `report`, grouped by hour sent and action.

    Streaming does not support distinct counts, so changes and documents per hour and action are
    deduplicated separately and then counted. Documents are first deduplicated with a salt so that
    the rows of a hot key are not all shuffled to one task.
    """
    hour_expr = (
        "timestampadd(HOUR, hour(sent_at), CAST(to_date(sent_at) AS TIMESTAMP_NTZ))"
    )
    sent_df = feed.where("sent_at IS NOT NULL").selectExpr(
        f"{hour_expr} AS hour_start",
        f"if({ACTION} IN {verbs.ACTIONS}, {ACTION}, 'invalid') AS verb",
        f"{_micros_between('sent_at', 'received_at')} AS lag",
        SEQ,
        ID,
    )
    changes_df = sent_df.drop(ID).dropDuplicates([SEQ])
    documents_df = (
        sent_df.withColumn(SALT, salt([SEQ], parallelism(feed.sparkSession)))
        .drop(SEQ, "lag")
        .dropDuplicates()
        .dropDuplicates(["hour_start", "verb", ID])
    )
    metrics_df = (
        changes_df.unionByName(documents_df, allowMissingColumns=True)
        .groupBy("hour_start", "verb")
        .agg(
            F.count(SEQ).alias("n_changes"),
            F.count(ID).alias("n_docs"),
            F.count_if(F.col("lag") > _to_micros(late_threshold)).alias("n_late"),
            F.max("lag").alias("max_lag_us"),
        )
    )
    report.create(metrics_df.schema, ["hour_start", "verb"])
    return for_each_batch(
        metrics_df,
        lambda batch_df, _: report.upsert(batch_df),
        checkpoint,
        interval,
        "update",
    )


def sessionize_scans(
    pages: DataFrame,
    sessions: Collection,
    checkpoint: str,
    keep_alive: timedelta = timedelta(seconds=30),
    interval: str | None = None,
) -> StreamingQuery:
    """Split each cursor scan at gaps longer than `keep_alive` and upsert the resulting sessions.

    Without a watermark, Spark's session windows emit every session in every batch. Here, each
    batch rewrites only the sessions that its responses start, extend or merge.
    """
    responses_df = (
        scroll.with_hits(pages)
        .selectExpr(
            "response_id", "scan_id", "fetched_at", "array_size(hits) AS n_hits"
        )
        .dropDuplicates(["response_id"])
    )

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate the batch even if it was already written, so that Spark commits its state.
        buckets_df = materialize(
            _aggregate_by_time_bucket(batch_df, keep_alive), "scan-slots"
        )
        current = sessions.version()
        if current.progress.get(checkpoint) != batch_id:
            existing_df = sessions.read(
                current, keys=buckets_df.select("scan_id").distinct()
            )
            sessions.upsert(
                _merge_intervals(existing_df, buckets_df, keep_alive),
                {checkpoint: batch_id},
                onto=current,
            )

    sessions.create(SCAN_SESSION_SCHEMA, ["scan_id", "first_at"])
    return for_each_batch(responses_df, upsert_sessions, checkpoint, interval)


def join_changes_with_acks(
    changes: DataFrame,
    acks: DataFrame,
    folder: str,
    checkpoint: str,
    deadline: timedelta = timedelta(minutes=10),
    interval: str | None = None,
) -> StreamingQuery:
    """Append every change, and every successful ack within `deadline` of it, to `folder`.

    Either may arrive first. Read the output with `read_confirmations`. The join key is the sequence
    number and time bucket, so a change's acks share a key only if they are close in time.
    """
    sent_df = changes.select(SEQ, ID, "received_at")
    width = DEADLINES_PER_BUCKET * deadline
    # Deduplicate this side so that the join emits at most one row per ack.
    pending_df = (
        sent_df.dropDuplicates([SEQ])
        .withColumn("due_at", F.col("received_at") + deadline)
        .withColumn(
            "slots",
            F.sequence(
                _time_bucket("received_at", width), _time_bucket("due_at", width)
            ),
        )
        .selectExpr("* EXCEPT (slots)", "explode(slots) AS slot")
    )
    successful_acks_df = (
        acks.where("http_status = 200")
        .dropDuplicates([SEQ, "attempt"])
        .select(
            SEQ, _time_bucket("acked_at", width).alias("slot"), "acked_at", "attempt"
        )
    )
    confirmed_df = pending_df.join(successful_acks_df, [SEQ, "slot"]).where(
        "acked_at BETWEEN received_at AND due_at"
    )
    events_df = sent_df.unionByName(
        confirmed_df.drop("slot", "due_at"), allowMissingColumns=True
    )
    writer = events_df.writeStream.format("parquet").option("path", folder)
    return start(changes.sparkSession, writer, checkpoint, interval)


def read_confirmations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `join_changes_with_acks` as one row per change, with its earliest ack."""
    schema = f"{SEQ} long, {ID} string, acked_at timestamp_ntz, attempt int"
    events_df = spark.read.schema(schema).parquet(folder)
    earliest_ack = F.expr(
        "min(nvl2(acked_at, struct(acked_at, attempt), NULL)) AS earliest"
    )
    per_change_df = events_df.groupBy(SEQ, ID).agg(earliest_ack)
    return per_change_df.selectExpr(
        SEQ, ID, "earliest IS NOT NULL AS confirmed", "earliest.*"
    )


def _aggregate_by_time_bucket(df: DataFrame, keep_alive: timedelta) -> DataFrame:
    """Aggregate responses into `keep_alive`-wide buckets, which cannot contain a session gap.

    The row count per scan is then bounded by its duration rather than its number of responses.
    """
    buckets_df = df.groupBy(
        "scan_id", _time_bucket("fetched_at", keep_alive).alias("slot")
    ).agg(
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        F.count("*").alias("n_responses"),
        F.expr("count_if(n_hits IS NULL) AS n_bad"),
        F.expr("zeroifnull(sum(n_hits)) AS n_hits"),
    )
    return buckets_df.drop("slot")


def _merge_intervals(
    existing_df: DataFrame, buckets_df: DataFrame, keep_alive: timedelta
) -> DataFrame:
    """Return new and updated sessions, plus tombstones for existing sessions merged into them."""
    intervals_df = existing_df.selectExpr("*", "true AS is_known").unionByName(
        buckets_df.selectExpr("*", "false AS is_known")
    )
    window = Window.partitionBy("scan_id").orderBy("first_at", "is_known")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    same_session = F.col("first_at") <= previous_end + keep_alive
    sessionized_df = intervals_df.withColumn(
        "start", F.when(same_session, None).otherwise(F.col("first_at"))
    )
    sessionized_df = sessionized_df.withColumn("start", F.max("start").over(window))
    updates_df = (
        sessionized_df.groupBy("scan_id", F.col("start").alias("first_at"))
        .agg(
            F.max("last_at").alias("last_at"),
            *(F.sum(name).alias(name) for name in ("n_responses", "n_bad", "n_hits")),
            F.every("is_known").alias("is_known"),
        )
        .where("NOT is_known")
        .drop("is_known")
    )
    tombstones_df = sessionized_df.where("is_known AND first_at != start").selectExpr(
        "scan_id", "first_at", f"true AS {IS_DELETED}"
    )
    return updates_df.unionByName(tombstones_df, allowMissingColumns=True)


def _time_bucket(timestamp_col: str, width: timedelta) -> Column:
    micros = _micros_between(_EPOCH, timestamp_col)
    return F.expr(
        f"({micros} - pmod({micros}, {_to_micros(width)})) DIV {_to_micros(width)}"
    )


def _micros_between(start_expr: str, end_expr: str) -> str:
    """Build SQL for elapsed microseconds.

    Avoids `timestampdiff`, which would interpret TIMESTAMP_NTZ values in the session time zone.
    """
    return f"bigint(CAST({end_expr} - {start_expr} AS DECIMAL(24, 6)) * 1000000)"


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
