"""Command-line entry points for the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from storekeep.sources.outbox import Outbox
from storekeep.sources.tables import stream_table
from storekeep.sources.webhook import make_webhook_sender
from storekeep.streaming.counts import DailyCountStream
from storekeep.streaming.delivery import AlertDeliveryStream
from storekeep.streaming.locks import BlockingSessionStream, WaitEpisodeStream
from storekeep.streaming.replies import ReplyLandingStream
from storekeep.streaming.runs import FailureOutboxStream, RunHealthStream

STREAMS = {
    "run_health": RunHealthStream,
    "failure_outbox": FailureOutboxStream,
    "daily_counts": DailyCountStream,
    "reply_landing": ReplyLandingStream,
    "blocking_sessions": BlockingSessionStream,
    "wait_episodes": WaitEpisodeStream,
}

# Spark redacts the value of any config key containing "secret" from logs and event logs.
WEBHOOK_SETTING = "spark.storekeep.webhook.secretUrl"


def follow(
    spark: SparkSession,
    data_dir: str,
    *,
    stream: str,
    out_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run a streaming job that updates its output as files arrive in the data directory's tables.

    ``stream`` is run_health, failure_outbox, daily_counts, reply_landing, blocking_sessions or wait_episodes.
    ``every`` sets the trigger interval. If omitted, the job processes all available input and stops.
    """
    if stream not in STREAMS:
        raise ValueError(f"the stream must be one of {sorted(STREAMS)}")
    job = STREAMS[stream](spark, f"{out_dir}/streams/{stream}")
    inputs = (
        stream_table(spark, f"{data_dir}/{name}.parquet", name, files_per_batch)
        for name in job.inputs
    )
    job.start(*inputs, every=every).awaitTermination()
    return job.read()


def deliver_alerts(spark: SparkSession, *, out_dir: str) -> DataFrame:
    """Send new alerts from the output directory's outbox to the chat webhook and return all delivery attempts."""
    delivery = AlertDeliveryStream(
        spark,
        f"{out_dir}/delivery",
        make_webhook_sender(spark.conf.get(WEBHOOK_SETTING)),
    )
    return delivery.catch_up(Outbox(spark, f"{out_dir}/outbox").stream())
