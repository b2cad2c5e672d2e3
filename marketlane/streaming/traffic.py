"""Request traffic as it arrives: hourly volumes and failed-login bursts.

Both keep their state in small tables next to their output (see
``streaming.batches``), so every micro-batch is idempotent and a restart
resumes where the last committed batch stopped.

Hourly volumes drop a row that is more than an hour behind the newest row
that arrived before it (by ``seq``), including rows of the same micro-batch.
A window is final, and written once, when no later row can still be kept in
it: rows behind the newest timestamp by more than an hour are dropped, so a
window that ended more than an hour before the newest timestamp is closed.

Failed-login bursts count failures of one email within ten minutes of each
failure. A late failure can raise the count of failures already seen, so
each micro-batch recounts the emails it touched and writes their current
rows; the latest row per ``seq`` is the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlane.functions.common import micros_between
from marketlane.functions.ordering import previous_max
from marketlane.operators.accounts import failure_bursts, login_failures
from marketlane.sources.tables import one_per_key
from marketlane.streaming.batches import last_progress, read_table, write_batch
from marketlane.session import fixed

HOUR_MICROS = 3_600_000_000


def start_hourly_volumes(requests_stream: DataFrame, output_path: str, checkpoint_path: str) -> StreamingQuery:
    """Count requests per action and hour as they arrive, closing windows once final."""
    spark = requests_stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        before = last_progress(spark, output_path, batch_id)
        last_seq = before.last_seq if before else None
        high = before.high if before else None
        rows = batch.select("seq", "ts", "action")
        if last_seq is not None:
            rows = rows.filter(F.col("seq") > last_seq)
        rows = one_per_key(rows, ["seq"])
        scanned = previous_max(rows, "seq", "ts", "_high")
        newest = F.greatest(F.col("_high"), F.lit(high).cast("timestamp_ntz")) if high is not None else F.col("_high")
        lag = F.coalesce(micros_between(F.col("ts"), newest), F.lit(0))
        kept = fixed(scanned.filter(lag <= HOUR_MICROS))
        counts = kept.groupBy(F.window("ts", "1 hour").start.alias("window_start"), "action").agg(
            F.count(F.lit(1)).alias("requests")
        )
        previous_open = read_table(spark, output_path, "open", batch_id)
        if previous_open is not None and before is not None:
            last_open = previous_open.filter(F.col("batch_id") == before.batch_id).drop("batch_id")
            counts = counts.unionByName(last_open).groupBy("window_start", "action").agg(
                F.sum("requests").cast("long").alias("requests")
            )
        new_high = scanned.agg(F.max("ts").alias("_m")).first()["_m"]
        newest_seen = max(x for x in (high, new_high) if x is not None) if (high or new_high) else None
        counts = fixed(counts)
        if newest_seen is not None:
            closes = F.lit(newest_seen).cast("timestamp_ntz")
            final = micros_between(F.col("window_start"), closes) >= 2 * HOUR_MICROS
        else:
            final = F.lit(False)
        write_batch(counts.filter(final), output_path, "final", batch_id)
        write_batch(counts.filter(~final), output_path, "open", batch_id)
        progress = rows.agg(F.max("seq").alias("_s")).select(
            F.coalesce("_s", F.lit(last_seq).cast("long")).alias("last_seq"),
            F.lit(newest_seen).cast("timestamp_ntz").alias("high"),
        )
        write_batch(progress, output_path, "progress", batch_id)

    return (
        requests_stream.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )


def read_hourly_volumes(spark, output_path: str, include_open: bool = True) -> DataFrame:
    """Closed windows, plus (at the end of the input) the windows still open."""
    final = read_table(spark, output_path, "final").select("window_start", "action", "requests")
    if not include_open:
        return final
    progress = read_table(spark, output_path, "progress")
    last = progress.agg(F.max("batch_id").alias("b")).first()["b"]
    still_open = read_table(spark, output_path, "open").filter(F.col("batch_id") == last)
    return final.unionByName(still_open.select("window_start", "action", "requests"))


def start_login_bursts(
    logins_stream: DataFrame, accounts: DataFrame, output_path: str, checkpoint_path: str
) -> StreamingQuery:
    """Flag failed logins completing five failures of one email within ten minutes."""
    spark = logins_stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        logins = one_per_key(batch.filter(F.col("action") == "login"), ["seq"])
        failures = fixed(login_failures(logins, accounts))
        write_batch(failures, output_path, "failures", batch_id)
        touched = failures.select("email_key").distinct()
        history = read_table(spark, output_path, "failures").filter(F.col("batch_id") <= batch_id)
        history = one_per_key(history.drop("batch_id"), ["seq"])
        recounted = failure_bursts(history.join(touched, "email_key", "left_semi"))
        write_batch(recounted, output_path, "bursts", batch_id)

    return (
        logins_stream.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )


def read_login_bursts(spark, output_path: str) -> DataFrame:
    """The latest count of every flagged failure."""
    bursts = read_table(spark, output_path, "bursts")
    if bursts is None:
        return spark.createDataFrame([], "seq long, email_key string, ts timestamp_ntz, failures_in_window long")
    latest = bursts.groupBy("seq").agg(F.max_by(F.struct("email_key", "ts", "failures_in_window"), "batch_id").alias("r"))
    return latest.select("seq", "r.email_key", "r.ts", "r.failures_in_window")
