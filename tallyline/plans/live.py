"""Long-running streaming jobs on a processing-time cadence.

These start the streaming jobs as continuous queries, the way they run in
production: read topics (Kafka, or landed files arriving in a folder), keep
state and progress in a checkpoint, deliver every micro-batch, and keep
going until stopped. Each function returns the started query.

Command line::

    python -m tallyline.plans.live word_totals --brokers HOST:9092 \\
        --checkpoint s3a://bucket/ck/words --out s3a://bucket/out/words
    python -m tallyline.plans.live message_feed --brokers HOST:9092 \\
        --checkpoint ... --out ... [--for-seconds 25]
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyline.session import build_session
from tallyline.sources.topics import kafka_stream, replay_stream
from tallyline.streaming import feed, names, words
from tallyline.streaming.offsets import first_deliveries
from tallyline.streaming.sinks import start

WORDS_CADENCE = "1 second"
FEED_CADENCE = "5 seconds"


def start_word_totals(records: DataFrame, checkpoint: str, out: str,
                      cadence: str = WORDS_CADENCE, length: str = "20 seconds",
                      slide: str = "5 seconds", dedupe: bool = True) -> StreamingQuery:
    """Words per sliding window, each changed window written per micro-batch to ``out``.

    ``dedupe=False`` suits sources that never redeliver (Kafka), keeping
    state to one row per window.
    """
    totals = words.sliding_word_totals(records, length, slide, dedupe=dedupe)
    return start(totals, checkpoint, out, output_mode="update", keys=("window_start",),
                 trigger={"processingTime": cadence})


def start_message_feed(messages: DataFrame, name_records: DataFrame, checkpoint: str,
                       out: str, cadence: str = FEED_CADENCE, interval_s: float = 5.0,
                       dedupe: bool = True) -> StreamingQuery:
    """The message feed below ``out``: messages with their printed lines, and name updates.

    ``dedupe=False`` suits sources that never redeliver (Kafka).
    """
    return start(feed.feed_records(messages, name_records, dedupe), checkpoint, out,
                 write=feed.feed_writer(out, interval_s), trigger={"processingTime": cadence})


def start_name_state(name_records: DataFrame, checkpoint: str, out: str,
                     cadence: str = FEED_CADENCE) -> StreamingQuery:
    """Each key's current name, changed keys written per micro-batch to ``out``."""
    return start(names.name_state(name_records), checkpoint, out,
                 output_mode="update", keys=("key",), trigger={"processingTime": cadence})


def start_archive(records: DataFrame, checkpoint: str, out: str,
                  cadence: str = FEED_CADENCE, dedupe: bool = True) -> StreamingQuery:
    """Land every record once into ``out`` (exactly-once file sink).

    ``dedupe`` drops redelivered copies across micro-batches; a Kafka
    subscription never redelivers within one checkpoint and can skip it.
    """
    stream = first_deliveries(records) if dedupe else records
    return start(stream, checkpoint, out, append=True, trigger={"processingTime": cadence})


def topic_source(spark: SparkSession, topic: str, brokers: str | None = None,
                 folder: str | None = None, max_per_batch: int | None = None) -> DataFrame:
    """A topic as a stream: Kafka when ``brokers`` is given, else files landing in ``folder``."""
    if brokers:
        return kafka_stream(spark, brokers, topic, max_offsets_per_trigger=max_per_batch)
    if not folder:
        raise ValueError("give brokers or a folder of landed records")
    return replay_stream(spark, folder, max_per_batch)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Start a long-running tallyline stream.")
    parser.add_argument("job", choices=["word_totals", "message_feed", "name_state", "archive"])
    parser.add_argument("--brokers", help="Kafka bootstrap servers")
    parser.add_argument("--words", help="folder of landed word records (without Kafka)")
    parser.add_argument("--messages", help="folder of landed message records")
    parser.add_argument("--names", help="folder of landed name records")
    parser.add_argument("--records", help="folder of landed records of any topic (archive)")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder (shared storage)")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--master", default=None)
    parser.add_argument("--for-seconds", type=int, default=None,
                        help="stop after this many seconds (default: run until stopped)")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.job == "word_totals":
        query = start_word_totals(topic_source(spark, "words", args.brokers, args.words),
                                     args.checkpoint, args.out, dedupe=not args.brokers)
    elif args.job == "archive":
        source = (kafka_stream(spark, args.brokers, ["messages", "trigrams", "words"])
                  if args.brokers else topic_source(spark, "all", folder=args.records))
        query = start_archive(source, args.checkpoint, args.out, dedupe=not args.brokers)
    elif args.job == "name_state":
        query = start_name_state(topic_source(spark, "trigrams", args.brokers, args.names),
                                    args.checkpoint, args.out)
    else:
        query = start_message_feed(
            topic_source(spark, "messages", args.brokers, args.messages),
            topic_source(spark, "trigrams", args.brokers, args.names),
            args.checkpoint, args.out, dedupe=not args.brokers)
    if args.for_seconds:
        query.awaitTermination(args.for_seconds)
        query.stop()
    else:
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
