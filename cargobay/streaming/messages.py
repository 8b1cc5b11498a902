"""Message fan-out: every queued message to a log, a queue payload and a notification."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargobay.operators import messages
from cargobay.operators.events import latest_per_key
from cargobay.session import run_folder, use_utc
from cargobay.streaming.batches import run_stream, table_stream, write_batch_output

SUCCESS = "SUCCESS"


def _attempt(write: Callable[[], None]) -> str:
    """SUCCESS, or the whole error of a sink that could not be written."""
    try:
        write()
        return SUCCESS
    except Exception as exc:
        return f"FAILED: {str(exc) or type(exc).__name__}"


def fan_out_stream(spark: SparkSession, stream: DataFrame, folder: str, sinks: dict[str, str] | None = None,
                   available_now: bool = True) -> DataFrame:
    """Write each micro-batch of messages to three sinks and record the outcome.

    ``sinks`` maps 'log', 'queue' and 'notify' to folders (defaults under
    ``folder``). A failing sink stops neither the other sinks nor the stream:
    ``results`` holds every message with the status of each sink and the code,
    200 when all were written and 207 otherwise. Of repeated deliveries the
    latest counts. Returns the results, one row per message id.
    """
    sinks = {name: (sinks or {}).get(name, f"{folder}/{name}") for name in ("log", "queue", "notify")}
    projections = {"log": messages.log_rows, "queue": messages.queue_payloads, "notify": messages.notifications}
    latest = ["received_at", "receive_count"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        one_each = latest_per_key(batch.select("message_id", *latest, "payload"), ["message_id"], [*latest, "payload"])
        resolved = messages.normalize_messages(one_each).persist()
        status = {name: _attempt(lambda: write_batch_output(project(resolved), sinks[name], batch_id))
                  for name, project in projections.items()}
        code = 200 if all(v == SUCCESS for v in status.values()) else 207
        results = messages.log_rows(resolved.select("*", F.struct(*latest).alias("delivery")), "delivery").select(
            "id", "timestamp", "message", "sender", "status", "delivery",
            *[F.lit(text).alias(f"{name}_status") for name, text in status.items()], F.lit(code).alias("code"))
        write_batch_output(results, f"{folder}/results", batch_id)
        resolved.unpersist()

    run_stream(stream, f"{folder}/_checkpoint", handle, available_now)
    stored = spark.read.parquet(f"{folder}/results")
    return latest_per_key(stored, ["id"], ["delivery", "batch_id"]).drop("batch_id", "delivery")


def message_fan_out(spark: SparkSession, root: str, folder: str | None = None,
                    sinks: dict[str, str] | None = None) -> DataFrame:
    """The message log after fanning out every queued message."""
    use_utc(spark)
    folder = folder or run_folder(spark, "message_fan_out")
    out = fan_out_stream(spark, table_stream(spark, root, "messages"), folder, sinks)
    return out.select("id", "timestamp", "message", "sender", "status", "log_status", "queue_status",
                      "notify_status", "code")
