"""Streaming jobs, run over stored topics replayed as streams.

Each job reads its tables with Structured Streaming's file source (a Kafka
subscription has the same record schema, see ``tallyline.sources.topics``),
keeps its progress and state in a checkpoint, and delivers to an
exactly-once sink. Run here with an ``availableNow`` trigger, a job reads
everything stored, stops, and its final table is returned. Restarting on
the same checkpoint resumes where it stopped; a new checkpoint replays the
topics from the earliest record.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.operators.register import busiest_make
from tallyline.session import new_work_dir, table_path
from tallyline.sources import read_register
from tallyline.sources.files import read_line, write_line
from tallyline.sources.tables import REGISTER_SCHEMA, read_records
from tallyline.sources.topics import replay_stream, stream_files
from tallyline.streaming import feed, names, register, words
from tallyline.streaming.offsets import first_deliveries
from tallyline.streaming.replay import PERIOD_S, replay_by_arrival
from tallyline.streaming.sinks import latest_per_key, read_batches, run_until_done, start
from tallyline.streaming.snapshots import names_after


#: Holds, in a checkpoint, when its job first started (microseconds since 1970).
STARTED_FILE = "_started"
#: Runs each micro-batch as soon as there is something to read, until stopped.
AT_ONCE = {"processingTime": "0 seconds"}


@dataclass
class StreamRun:
    """Folders of one streaming job: checkpoint and outputs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def output(self, name: str = "out") -> str:
        return f"{self.root}/{name}"


def _run(spark: SparkSession, purpose: str, root: str | None) -> StreamRun:
    return StreamRun(root or new_work_dir(spark, purpose))


def _topic(spark: SparkSession, data_dir: str, table: str, max_files: int | None = None):
    return replay_stream(spark, table_path(data_dir, table), max_files)


# Words -----------------------------------------------------------------------------

def sliding_word_total(spark: SparkSession, data_dir: str, root: str | None = None,
                       length: str = "20 seconds", slide: str = "5 seconds",
                       files_per_batch: int | None = None,
                       records_path: str | None = None) -> DataFrame:
    """Live words per 20 s window sliding by 5 s; returns each window's final total.

    Each micro-batch writes the windows it changed; the final table keeps
    the latest total per window. ``records_path`` reads landed files instead
    of the stored table.
    """
    run = _run(spark, "sliding_word_total", root)
    source = records_path or table_path(data_dir, "word_records")
    totals = words.sliding_word_totals(replay_stream(spark, source, files_per_batch),
                                       length, slide)
    run_until_done(start(totals, run.checkpoint, run.output(), output_mode="update",
                         keys=("window_start",)))
    return latest_per_key(read_batches(spark, run.output(), words.TOTALS_SCHEMA), ["window_start"])


def word_late_drops(spark: SparkSession, data_dir: str, root: str | None = None,
                    watermark: str = "1 minute", length: str = "20 seconds",
                    slide: str = "5 seconds", period_s: float = PERIOD_S) -> DataFrame:
    """Live word totals with a watermark, and the records that come too late for them.

    The words topic is replayed in arrival order, a micro-batch for each
    ``period_s`` seconds. The watermark trails the newest record time of earlier
    micro-batches by ``watermark``; a record is dropped by each of its windows that
    ended by then. Returns ``window_start, window_end, words, dropped, partition, offset,
    timestamp``: a row for each window with the total that remains, and one for each
    record and window that dropped it, with the words lost. A window's rows add up to its total
    without a watermark.
    """
    run = _run(spark, "word_late_drops", root)

    def start_totals(path: str) -> StreamingQuery:
        timed = words.words_with_watermark(replay_stream(spark, path), watermark)
        return start(timed, run.checkpoint, run.output(), trigger=AT_ONCE,
                     write=words.late_words_writer(run.output(), length, slide))

    replay_by_arrival(read_records(spark, data_dir, "word_records"), run.output("arrivals"),
                      start_totals, period_s)
    return words.kept_and_dropped(spark, run.output())


def word_total_arrival_time(spark: SparkSession, data_dir: str, root: str | None = None,
                            length: str = "20 seconds", slide: str = "5 seconds",
                            records_path: str | None = None,
                            period_s: float = PERIOD_S) -> DataFrame:
    """Word totals on windows of processing time, as a job on arrival-time batches counts.

    Every record is stamped with the time its micro-batch runs; a backlog
    read at once lands in the same windows. One window starts with the job's first
    run, which its checkpoint remembers; those that began before it hold what came
    since. The topic is replayed in arrival order, a micro-batch for each ``period_s``
    seconds, unless ``records_path`` names landed files to read as they are.
    """
    run = _run(spark, "word_total_arrival_time", root)
    started = read_line(spark, f"{run.checkpoint}/{STARTED_FILE}")
    if started is None:
        started = str(time.time_ns() // 1000)
        write_line(spark, f"{run.checkpoint}/{STARTED_FILE}", started)

    def start_totals(path: str, trigger: dict | None = AT_ONCE) -> StreamingQuery:
        stamped = words.arrival_time_records(replay_stream(spark, path))
        totals = words.sliding_word_totals(stamped, length, slide, time_col="arrival",
                                           first_start_us=int(started))
        return start(totals, run.checkpoint, run.output(), output_mode="update",
                     keys=("window_start",), trigger=trigger)

    if records_path:
        run_until_done(start_totals(records_path, None))
    else:
        replay_by_arrival(read_records(spark, data_dir, "word_records"), run.output("arrivals"),
                          start_totals, period_s)
    return latest_per_key(read_batches(spark, run.output(), words.TOTALS_SCHEMA), ["window_start"])


# Names -----------------------------------------------------------------------------

def name_state(spark: SparkSession, data_dir: str, root: str | None = None,
               records_path: str | None = None,
               files_per_batch: int | None = None) -> DataFrame:
    """Every user id's stored name after the last micro-batch: ``key, name``.

    ``records_path`` reads landed files instead of the stored table.
    """
    run = _run(spark, "name_state", root)
    source = records_path or table_path(data_dir, "name_records")
    state = names.name_state(replay_stream(spark, source, files_per_batch))
    run_until_done(start(state, run.checkpoint, run.output(), output_mode="update", keys=("key",)))
    batches = read_batches(spark, run.output(), "key STRING, name STRING, offset BIGINT")
    return latest_per_key(batches, ["key"]).select("key", "name")


def name_state_snapshot(spark: SparkSession, data_dir: str, root: str | None = None,
                        batch_id: int = 3, period_s: float = PERIOD_S) -> DataFrame:
    """Every user id's name as the names stream's state held it after one of its micro-batches.

    The topic is replayed in arrival order, a micro-batch for each ``period_s`` seconds,
    and the state is read from the checkpoint: ``key, name, offset``. It shows what the
    feed knew at that time, which later updates have replaced since.
    """
    run = _run(spark, "name_state_snapshot", root)

    def start_state(path: str) -> StreamingQuery:
        return start(names.name_state(replay_stream(spark, path)), run.checkpoint, run.output(),
                     output_mode="update", keys=("key",), trigger=AT_ONCE)

    replay_by_arrival(read_records(spark, data_dir, "name_records"), run.output("arrivals"),
                      start_state, period_s)
    return names_after(spark, run.checkpoint, batch_id)


def name_update_preview(spark: SparkSession, data_dir: str, root: str | None = None,
                        n: int = 10, period_s: float = PERIOD_S) -> DataFrame:
    """The first ``n`` name updates of each micro-batch of the names stream.

    ``batch_id, partition, offset, key, name``, as the feed job prints them. The topic is
    replayed in arrival order, a micro-batch for each ``period_s`` seconds.
    """
    run = _run(spark, "name_update_preview", root)

    def start_preview(path: str) -> StreamingQuery:
        return start(replay_stream(spark, path), run.checkpoint, run.output(), trigger=AT_ONCE,
                     write=names.preview_writer(run.output(), n))

    replay_by_arrival(read_records(spark, data_dir, "name_records"), run.output("arrivals"),
                      start_preview, period_s)
    return read_batches(spark, run.output(), names.PREVIEW_SCHEMA) \
        .select("batch_id", "partition", "offset", "key", "name")


# Feed ------------------------------------------------------------------------------

def message_feed(spark: SparkSession, data_dir: str, root: str | None = None,
                 interval_s: float = 5.0, files_per_batch: int | None = None) -> DataFrame:
    """Label every message with its sender's name from the names stream, with print-ready lines.

    Returns ``partition, offset, uid, msg, name, date, line`` for every message. The
    output folder also has the first name updates of each micro-batch. ``files_per_batch`` caps how many landed files of each topic one
    micro-batch reads.
    """
    run = _run(spark, "message_feed", root)
    records = feed.feed_records(_topic(spark, data_dir, "message_records", files_per_batch),
                                _topic(spark, data_dir, "name_records", files_per_batch))
    run_until_done(start(records, run.checkpoint, run.output(),
                         write=feed.feed_writer(run.output(), interval_s)))
    return read_batches(spark, f"{run.output()}/feed", feed.FEED_SCHEMA).drop("batch_id")


# Archive and register --------------------------------------------------------------

ARCHIVED_TOPICS = ("message_records", "name_records", "word_records")


def archive_topic_records(spark: SparkSession, data_dir: str, root: str | None = None,
                          tables: tuple[str, ...] = ARCHIVED_TOPICS) -> DataFrame:
    """Land the topics into one table of records, each record exactly once.

    Redelivered copies are dropped by the ranges of offsets seen so far; the file
    sink's commit log makes a retried micro-batch add nothing.
    """
    run = _run(spark, "archive_topic_records", root)
    paths = [table_path(data_dir, t) for t in tables]
    stream = replay_stream(spark, paths)
    run_until_done(start(first_deliveries(stream), run.checkpoint, run.output(), append=True))
    return spark.read.parquet(run.output())


def subset_report_stream(spark: SparkSession, data_dir: str, keyword: str | None = None,
                         root: str | None = None, records_path: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """The subset report kept current over a stream of register lines; returns the last figures.

    ``records_path`` reads landed register files instead of the stored table.
    """
    run = _run(spark, "subset_report_stream", root)
    if keyword is None:
        keyword = busiest_make(read_register(spark, data_dir)) or "\u0000no-match"
    lines = stream_files(spark, records_path or table_path(data_dir, "emission_lines"),
                         REGISTER_SCHEMA, files_per_batch)
    report = register.running_subset_report(lines, keyword)
    run_until_done(start(report, run.checkpoint, run.output(),
                         output_mode="complete"))
    schema = "count_all BIGINT, count_match BIGINT, avg_match DOUBLE, avg_all DOUBLE"
    batches = read_batches(spark, run.output(), schema)
    last = batches.agg(F.max_by(F.struct("count_all", "count_match", "avg_match", "avg_all"),
                                "batch_id").alias("r"))
    return last.select("r.count_all", "r.count_match", "r.avg_match", "r.avg_all")
