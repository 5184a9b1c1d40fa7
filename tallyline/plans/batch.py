"""Batch jobs over a data folder of stored tables.

Each job takes a session and the folder holding the tables
(``emission_lines``, ``message_records``, ``name_records``, ``word_records``,
``flag_values``, ``console_lines``, each as ``<name>.parquet``) and returns
its result as a DataFrame. Jobs that must leave a table behind write it to
a new folder under the session's ``spark.checkpoint.dir`` and return the
table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import co2, console, enrich, names, quality, register, vehicles, words
from tallyline.session import new_work_dir
from tallyline.sources import land_if_absent, land_register, read_records, read_register, read_table
from tallyline.sources.batch_table import BATCH_COL, BatchTable
from tallyline.sources.utf16_blocks import utf16_block_lines

# The default audit time and upsert cutoff: the middle of the sample day.
DEFAULT_AUDIT_TIME = "2026-03-02 14:00:00"
# A keyword no cleaned line can contain (cleaned lines have no NUL).
NO_MATCH_KEYWORD = "\u0000no-match"


def _register(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_register(spark, data_dir)


def _keyword(spark: SparkSession, data_dir: str, keyword: str | None) -> str:
    """The given keyword, or the register's busiest make."""
    if keyword is None:
        keyword = register.busiest_make(_register(spark, data_dir))
    return NO_MATCH_KEYWORD if keyword is None else keyword


# Register reports ------------------------------------------------------------------

def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ones, zeros and all values of the integer flag list."""
    return register.value_counts(read_table(spark, data_dir, "flag_values"))


def nonblank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows that are not blank, unchanged."""
    return register.nonblank_lines(_register(spark, data_dir))


def keyword_lines(spark: SparkSession, data_dir: str, keyword: str | None = None) -> DataFrame:
    """Cleaned register lines containing the keyword (default: the busiest make)."""
    return register.keyword_lines(_register(spark, data_dir), _keyword(spark, data_dir, keyword))


def field_at_index(spark: SparkSession, data_dir: str,
                   index: int = register.DEFAULT_FIELD) -> DataFrame:
    """One tab field of every cleaned register line."""
    return register.field_at_index(_register(spark, data_dir), index)


def parsed_field_values(spark: SparkSession, data_dir: str,
                        index: int = register.DEFAULT_FIELD) -> DataFrame:
    """The field-21 numbers that parse, one per non-blank line."""
    return register.parsed_field_values(_register(spark, data_dir), index)


def parse_rejects(spark: SparkSession, data_dir: str, target: str | None = None,
                  index: int = register.DEFAULT_FIELD) -> DataFrame:
    """Quarantine non-blank lines without a number; returns the quarantine table."""
    target = target or new_work_dir(spark, "parse_rejects")
    register.parse_rejects(_register(spark, data_dir), index).write.mode("errorifexists") \
        .parquet(target)
    return spark.read.parquet(target)


def field_sum(spark: SparkSession, data_dir: str, keyword: str | None = None,
              index: int = register.DEFAULT_FIELD) -> DataFrame:
    """Sums and counts of the parsed numbers, overall and for the keyword's lines."""
    return register.field_sum(_register(spark, data_dir), _keyword(spark, data_dir, keyword),
                              index)


def subset_report(spark: SparkSession, data_dir: str, keyword: str | None = None,
                  index: int = register.DEFAULT_FIELD) -> DataFrame:
    """Line counts and field-21 means for all lines and for the keyword's lines."""
    return register.subset_report(_register(spark, data_dir),
                                  _keyword(spark, data_dir, keyword), index)


def report_lines(spark: SparkSession, data_dir: str, keyword: str | None = None,
                 index: int = register.DEFAULT_FIELD) -> DataFrame:
    """The subset report as labelled lines."""
    return register.report_lines(subset_report(spark, data_dir, keyword, index))


def subset_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten non-blank register lines in file order."""
    return register.subset_preview(_register(spark, data_dir))


def keyword_reports(spark: SparkSession, data_dir: str, keywords: list[str] | None = None,
                    index: int = register.DEFAULT_FIELD) -> DataFrame:
    """The subset report per keyword (default: every upper-case make and one miss)."""
    raw = _register(spark, data_dir)
    if keywords is None:
        keywords = register.distinct_upper_makes(raw) + [NO_MATCH_KEYWORD]
    return register.keyword_reports(raw, keywords, index)


def make_report(spark: SparkSession, data_dir: str,
                index: int = register.DEFAULT_FIELD) -> DataFrame:
    """Line counts and field-21 mean per make."""
    return register.make_report(_register(spark, data_dir), index)


def report_by_file(spark: SparkSession, data_dir: str, keyword: str | None = None,
                   index: int = register.DEFAULT_FIELD) -> DataFrame:
    """The subset report per source file."""
    return register.report_by_file(_register(spark, data_dir),
                                   _keyword(spark, data_dir, keyword), index)


def land_register_file(spark: SparkSession, data_dir: str,
                       target: str | None = None) -> DataFrame:
    """Land the NUL-free register at ``target`` unless it exists; return the landed table."""
    target = target or new_work_dir(spark, "register")
    return land_register(_register(spark, data_dir), target)


def land_register_utf16(spark: SparkSession, data_dir: str,
                        target: str | None = None) -> DataFrame:
    """Land the register's UTF-16 files from their blocks of bytes, letters decoded correctly."""
    lines = utf16_block_lines(read_table(spark, data_dir, "register_blocks"))
    return land_if_absent(lines, target or new_work_dir(spark, "register_utf16"))


def _vehicles(raw: DataFrame, folder: str) -> DataFrame:
    """The vehicle table of a register as written to ``folder``, beside the lines set aside."""
    vehicles.short_lines(raw).write.parquet(f"{folder}/quarantine")
    vehicles.vehicle_table(raw).write.parquet(f"{folder}/vehicles")
    return raw.sparkSession.read.parquet(f"{folder}/vehicles")


def _plausible(table: DataFrame) -> DataFrame:
    """The vehicles without those that have implausible CO2."""
    return table.join(vehicles.implausible_values(table).select("line_id"), "line_id", "left_anti")


def vehicle_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The register as typed vehicles, each once; short lines go to a quarantine table."""
    return _vehicles(_register(spark, data_dir), target or new_work_dir(spark, "vehicles"))


def implausible_values(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the vehicles with CO2 far from that of their fuel to a table for review."""
    target = target or new_work_dir(spark, "implausible")
    table = _vehicles(_register(spark, data_dir), target)
    vehicles.implausible_values(table).write.parquet(f"{target}/review")
    return spark.read.parquet(f"{target}/review")


def fleet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CO2 per manufacturer group, and what the mass of its vehicles suggests."""
    table = _vehicles(_register(spark, data_dir), new_work_dir(spark, "vehicles"))
    return vehicles.fleet_report(table, vehicles.implausible_values(table))


def co2_register_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each make contributed to the change of average CO2 from the old to the new register.

    The new register is landed from the blocks of its UTF-16 files first, so that each line
    is put together and decoded once, not for every field that is read from it.
    """
    folder = new_work_dir(spark, "register_change")
    new = land_register_utf16(spark, data_dir, f"{folder}/new_lines").withColumnRenamed(
        "line", "value")
    return co2.register_change(_plausible(_vehicles(_register(spark, data_dir), f"{folder}/old")),
                               _plausible(_vehicles(new, f"{folder}/new")))


def co2_estimates(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """CO2 estimates for vehicles whose figure is missing, unreadable or implausible.

    They are learned from all other vehicles. The error of such estimates, measured on
    known vehicles that were kept out of the learning, is printed and written to
    ``target/error``.
    """
    target = target or new_work_dir(spark, "co2_estimates")
    table = _vehicles(_register(spark, data_dir), target)
    _plausible(table).where("co2 IS NOT NULL").write.parquet(f"{target}/known")
    known = spark.read.parquet(f"{target}/known")
    co2.held_out_error(known).write.parquet(f"{target}/error")
    error = spark.read.parquet(f"{target}/error").first()
    print(f"mean error of estimates for {error.vehicles} known vehicles: {error.mean_error} g/km")
    return co2.estimate_co2(table.join(known.select("line_id"), "line_id", "left_anti"), known)


# Words -----------------------------------------------------------------------------

def record_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words in each distinct record of the words topic."""
    return words.record_word_counts(read_records(spark, data_dir, "word_records"))


def word_window_totals(spark: SparkSession, data_dir: str, length_s: float = 20,
                       slide_s: float = 5) -> DataFrame:
    """Total words per sliding window over the stored words topic."""
    return words.word_window_totals(read_records(spark, data_dir, "word_records"),
                                    length_s, slide_s)


def window_token_lists(spark: SparkSession, data_dir: str, length_s: float = 20,
                       slide_s: float = 5) -> DataFrame:
    """Every token per sliding window, in arrival order."""
    return words.window_token_lists(read_records(spark, data_dir, "word_records"),
                                    length_s, slide_s)


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of the words topic, the ten words whose use grew most."""
    return words.trending_words(read_records(spark, data_dir, "word_records"))


# Names -----------------------------------------------------------------------------

def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, data_dir, "name_records")


def latest_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user id's last changelog record, deletions included."""
    return names.latest_records(_names(spark, data_dir))


def erase_deleted_users(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Messages and names without what users had sent until they asked for deletion.

    The rest becomes the archive at ``target``. An older archive there is replaced only
    once the new one is complete.
    """
    records = _messages(spark, data_dir).unionByName(_names(spark, data_dir))
    archive = BatchTable(spark, target or new_work_dir(spark, "archive"))
    archive.replace(names.without_deleted_users(records), 0)
    return archive.read().drop(BATCH_COL)


def compacted_names(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the compacted names topic (deleted ids removed) and return it."""
    target = target or new_work_dir(spark, "compacted_names")
    names.compacted_records(_names(spark, data_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def name_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct name record as the id and the name it stores."""
    return names.name_changelog(_names(spark, data_dir))


def names_as_of(spark: SparkSession, data_dir: str,
                as_of: str = DEFAULT_AUDIT_TIME) -> DataFrame:
    """Each user id's name as it stood at ``as_of`` (UTC)."""
    return names.names_as_of(_names(spark, data_dir), _utc(as_of))


def name_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each name record with the time span it was current."""
    return names.name_validity_intervals(_names(spark, data_dir))


def names_table_upsert(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_AUDIT_TIME,
                       target: str | None = None) -> DataFrame:
    """Build a current-names table from records before ``cutoff``, then merge the rest.

    The stored table is bucketed by key into folders; the merge rewrites only
    the buckets the new slice touches (dynamic partition overwrite), after
    checkpointing the merged rows so the write never reads its own target.
    """
    from tallyline.operators.upsert import NameTable

    target = target or new_work_dir(spark, "names_table")
    rows = names.as_name_rows(names.changelog(_names(spark, data_dir)))
    t = F.lit(_utc(cutoff)).cast("timestamp")
    table = NameTable(spark, target)
    table.create(names.merge_latest(rows.limit(0), rows.where(F.col("timestamp") < t)))
    table.upsert(rows.where(F.col("timestamp") >= t))
    return table.read()


# Enrichment ------------------------------------------------------------------------

def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, data_dir, "message_records")


def history_enrich(spark: SparkSession, data_dir: str,
                   interval_s: float = enrich.DEFAULT_INTERVAL_S) -> DataFrame:
    """Each message with the name current at the end of its batch interval."""
    return enrich.history_enrich(_messages(spark, data_dir), _names(spark, data_dir), interval_s)


def asof_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message with the name as of its own timestamp."""
    return enrich.asof_enrich(_messages(spark, data_dir), _names(spark, data_dir))


def left_join_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message with its sender's name after all updates."""
    return enrich.left_join_latest(_messages(spark, data_dir), _names(spark, data_dir))


def unknown_sender_messages(spark: SparkSession, data_dir: str, target: str | None = None,
                            interval_s: float = enrich.DEFAULT_INTERVAL_S) -> DataFrame:
    """Write messages from senders without a known name to a side table and return it."""
    target = target or new_work_dir(spark, "unknown_senders")
    enrich.unknown_sender_messages(_messages(spark, data_dir), _names(spark, data_dir),
                                   interval_s).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def feed_lines(spark: SparkSession, data_dir: str,
               interval_s: float = enrich.DEFAULT_INTERVAL_S) -> DataFrame:
    """The printed feed lines of the enriched messages, dated by message time."""
    return enrich.feed_lines(_messages(spark, data_dir), _names(spark, data_dir), interval_s)


def feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages from senders unknown at the time, with the name they published later."""
    return enrich.feed_corrections(_messages(spark, data_dir), _names(spark, data_dir))


def sender_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender and hour: message and word counts and the sender's name at the hour's end."""
    return enrich.sender_hourly_activity(_messages(spark, data_dir), _names(spark, data_dir))


# Console lines ---------------------------------------------------------------------

def split_keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every console line split at its first colon, rejects flagged."""
    return console.split_keyed_lines(read_table(spark, data_dir, "console_lines"))


def publish_console_lines(spark: SparkSession, data_dir: str,
                          target: str | None = None, portion: int = 0) -> DataFrame:
    """Publish console lines to a table of records by topic; rejects go to their own table.

    Give each new set of lines for one ``target`` a ``portion`` number of its own.
    """
    target = target or new_work_dir(spark, "published")
    return console.publish_console_lines(read_table(spark, data_dir, "console_lines"),
                                         f"{target}/records", f"{target}/rejects", portion)


# Data quality -----------------------------------------------------------------------

TOPIC_TABLES = ("message_records", "name_records", "word_records")


def topic_partition_health(spark: SparkSession, data_dir: str,
                           late_after_s: float = 0.0) -> DataFrame:
    """Per topic partition of all landed topics: copies, retries, gaps and late arrivals."""
    tables = [read_records(spark, data_dir, t) for t in TOPIC_TABLES]
    records = tables[0]
    for t in tables[1:]:
        records = records.unionByName(t)
    return quality.topic_partition_health(records, late_after_s)


def register_line_quality(spark: SparkSession, data_dir: str,
                          index: int = register.DEFAULT_FIELD) -> DataFrame:
    """Per register file: blank, NUL-bearing, short, parsed, unparsed and repeated lines."""
    return quality.register_line_quality(_register(spark, data_dir), index)


def _utc(text: str):
    from datetime import datetime, timezone

    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
