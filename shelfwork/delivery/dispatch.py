"""Send queued messages to external services from the executors.

Messages are sent in batches ("waves"), and each wave's results are appended to an attempt log, so
an interrupted dispatch resends at most one wave. A task that is lost after sending also resends
on retry, so delivery is at-least-once. Keep speculative execution disabled for this job.
"""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, closing, suppress
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.delivery.messages import CHANNELS
from shelfwork.delivery.transports import Message, Send, Transport, is_refusal
from shelfwork.operators.frames import create_literal_df, materialize, union_all
from shelfwork.run import Run
from shelfwork.session import run_concurrently, register_pickle_by_value
from shelfwork.sinks.tables import Table

register_pickle_by_value(__name__)

# Messages with these statuses need no further action.
TERMINAL_STATUSES = ("sent", "expired")

_ATTEMPT_SCHEMA = "message_id STRING, attempt BIGINT, error STRING, is_refusal BOOLEAN"
_STATUS_SCHEMA = "channel STRING, message_id STRING, status STRING, attempts BIGINT, last_error STRING"
# Circuit breaker: after this many consecutive failures, a task defers its remaining messages to
# the next dispatch.
_OUTAGE_FAILURE_THRESHOLD = 6


@dataclass(frozen=True)
class DispatchRules:
    """Per-channel settings for concurrent connections, messages per wave and retries.

    A message is no longer retried once the service has rejected that specific message
    ``max_refusals`` times. Outages do not count, and raising the limit resumes retries.
    """

    connections: int = 8
    wave_size: int = 100_000
    max_refusals: int = 5

    def __post_init__(self) -> None:
        if min(self.connections, self.wave_size, self.max_refusals) < 1:
            raise ValueError(
                "connections, wave_size and max_refusals must be at least 1"
            )


def attempt_log_table(run: Run, channel: str) -> Table:
    """Return a channel's attempt log: one row per send attempt, with null ``error`` on success."""
    return Table(run.output("dispatch", channel))


def dispatch(
    run: Run,
    transports: Mapping[str, Transport],
    rules: DispatchRules = DispatchRules(),
) -> DataFrame:
    """Make one delivery attempt for each new or failed message in the given channels.

    Returns every queued message with its ``attempts``, ``last_error`` and ``status``:

    - ``sent``: delivered successfully;
    - ``failed``: will be retried;
    - ``refused``: rejected at least ``max_refusals`` times;
    - ``held``: waiting for a dispatch with the matching run time;
    - ``expired``: superseded by a later run before it was sent.
    """
    if unknown_channels := sorted(transports.keys() - CHANNELS.keys()):
        raise ValueError(
            f"unknown channels {unknown_channels}; known are {sorted(CHANNELS)}"
        )
    channel_tasks = [
        partial(_dispatch_channel, run, channel, queued, transport, rules)
        for channel, transport in transports.items()
        if (queued := CHANNELS[channel](run)) is not None
    ]
    empty_df = create_literal_df(run.spark, [], _STATUS_SCHEMA)
    return union_all([empty_df, *run_concurrently(run.spark, *channel_tasks)])


def _dispatch_channel(
    run: Run,
    channel: str,
    queued: DataFrame,
    transport: Transport,
    rules: DispatchRules,
) -> DataFrame:
    attempt_log = attempt_log_table(run, channel)
    pending = materialize(
        _with_status(queued, attempt_log, rules)
        .filter(F.col("status") == "failed")
        .select(
            *queued.drop("withheld").columns, (F.col("attempts") + 1).alias("attempt")
        )
    )
    num_waves = -(-pending.count() // rules.wave_size)
    for wave_index in range(num_waves):
        wave = pending.filter(F.pmod(F.xxhash64("message_id"), num_waves) == wave_index)
        if "path" in wave.columns:
            wave = _with_file_contents(wave)
        # Vary the send order on each attempt so that poison messages cannot block the rest.
        results = (
            wave.repartition(rules.connections, "message_id")
            .sortWithinPartitions(F.xxhash64("message_id", "attempt"))
            .mapInArrow(partial(_send_batches, transport=transport), _ATTEMPT_SCHEMA)
        )
        attempt_log.append(results, run.clock.run_id)
    return _with_status(queued, attempt_log, rules).select(
        F.lit(channel).alias("channel"),
        "message_id",
        "status",
        "attempts",
        "last_error",
    )


def _with_status(
    queued: DataFrame, attempt_log: Table, rules: DispatchRules
) -> DataFrame:
    empty_df = create_literal_df(queued.sparkSession, [], _ATTEMPT_SCHEMA)
    attempt_stats = (
        (attempt_log.read() if attempt_log.exists() else empty_df)
        .groupBy("message_id")
        .agg(
            F.bool_or(F.col("error").isNull()).alias("is_sent"),
            F.count_if("is_refusal").alias("refusals"),
            F.count("*").alias("attempts"),
            F.max_by("error", "attempt").alias("last_error"),
        )
    )
    status = F.coalesce(
        F.when(F.col("is_sent"), "sent"),
        F.col("withheld") if "withheld" in queued.columns else F.lit(None),
        F.when(F.col("refusals") >= rules.max_refusals, "refused").otherwise("failed"),
    )
    joined_df = queued.join(attempt_stats, "message_id", "left").fillna({"attempts": 0})
    return joined_df.withColumn("status", status)


def _with_file_contents(messages: DataFrame) -> DataFrame:
    """Replace each message's ``path`` with that file's ``file_name`` and ``content``."""
    paths = [row.path for row in messages.select("path").collect()]
    # The file system may report a different path prefix, so join on the suffix, which is unique
    # from the version onward.
    join_key = F.substring_index("path", "/version=", -1).alias("tail")
    files = (
        messages.sparkSession.read.format("binaryFile")
        .load(paths)
        .select(join_key, "content")
    )
    return (
        messages.select(
            "*", join_key, F.substring_index("path", "/", -1).alias("file_name")
        )
        .join(files, "tail", "left")
        # Spark's binaryFile reader skips empty files.
        .withColumn("content", F.coalesce("content", F.lit(b"")))
        .drop("path", "tail")
    )


def _send_batches(
    batches: Iterator[pa.RecordBatch], transport: Transport
) -> Iterator[pa.RecordBatch]:
    with closing(_Connection(transport)) as connection:
        for batch in batches:
            errors = [
                connection.deliver(Message(**fields)) for fields in batch.to_pylist()
            ]
            error_messages = [
                error and f"{type(error).__name__}: {error}" for error in errors
            ]
            yield (
                batch.select(["message_id", "attempt"])
                .append_column("error", pa.array(error_messages, pa.string()))
                .append_column(
                    "is_refusal", pa.array(map(is_refusal, errors), pa.bool_())
                )
            )


class _Connection:
    """A per-task connection to a service that reconnects after a failure."""

    def __init__(self, transport: Transport) -> None:
        self._transport = transport
        self._session = ExitStack()
        self._send: Send | None = None
        self._failures: list[Exception] = []

    def deliver(self, message: Message) -> Exception | None:
        """Send a message, retrying once on a new connection if needed. Return the error, if any."""
        for _ in range(min(2, _OUTAGE_FAILURE_THRESHOLD - len(self._failures))):
            try:
                self._send = self._send or self._session.enter_context(
                    self._transport.connect()
                )
            except Exception as error:
                self._failures.append(ConnectionError(f"could not connect ({error!r})"))
                continue
            try:
                self._send(message)
            except Exception as error:
                if is_refusal(error):
                    self._failures.clear()
                    return error
                self._failures.append(error)
                self.close()
            else:
                self._failures.clear()
                return None
        return self._failures[-1]

    def close(self) -> None:
        """Disconnect, ignoring ``OSError`` because a task retry would resend all its messages."""
        self._send = None
        with suppress(OSError):
            self._session.close()
