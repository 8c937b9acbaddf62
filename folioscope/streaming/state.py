"""Streaming state jobs: latest values, saved settings, open dialogs, theme state.

Latest values, saved settings and open dialogs are streaming aggregations:
the per-key maximum of an order struct lives in Spark's state store inside
the checkpoint, and ``update`` mode hands each micro-batch the keys it
changed. Those rows are logged in the sink, and a read takes the same maximum
over them, so a late older write never wins and a replayed batch changes
nothing.

The per-event theme state needs history: a late flip changes the state of
every later event of its visitor and site. The sink's own rows are that
history. A micro-batch adds its events, and those that a new flip revises.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.functions.columns import utc_date
from folioscope.operators import hour_bucket, latest_value, toggle_state
from folioscope.plans import settings as settings_jobs
from folioscope.plans import visits as visit_jobs
from folioscope.sources.runs import add_run, read_runs
from folioscope.sources.store import job_dir
from folioscope.streaming.runner import cached, file_stream, run

# ---------------------------------------------------------- latest values

STORAGE_KEY = ["visitor_id", "site_id", "storage_key"]

# Schemas of the sinks and side tables.
LATEST_VALUES_SCHEMA = ("visitor_id long, site_id long, storage_key string, written_at timestamp, "
                        "seq long, write_id long, storage_value string")
LATEST_EVENTS_SCHEMA = ("user_id long, event_type string, ts timestamp_ntz, event_id long, "
                        "value double, props string")
MARKS_SCHEMA = ("visitor_id long, page_id long, cleared boolean, item int, "
                "last struct<client_ts: timestamp, event_id: long>")
THEME_SINK_SCHEMA = ("event_id long, visitor_id long, site_id long, client_ts timestamp, "
                     "dark boolean, ver long, flip boolean, event_date date")


def _log_updates(stream: DataFrame, store: str, schema: str,
                 combine: Callable[[DataFrame], DataFrame]) -> None:
    """Log the keys that each micro-batch of an aggregation changes in the sink of ``store``."""
    def on_batch(df: DataFrame, batch_id: int) -> None:
        add_run(df, f"{store}/sink", schema, combine)

    run(stream, on_batch, f"{store}/_checkpoint", output_mode="update")


def _latest_struct(order: list[str], values: list[str]) -> F.Column:
    return F.max(F.struct(*[F.col(c) for c in dict.fromkeys([*order, *values])]))


def _latest_writes(rows: DataFrame) -> DataFrame:
    return latest_value(rows, STORAGE_KEY, settings_jobs.WRITE_ORDER, [*settings_jobs.WRITE_ORDER, "storage_value"])


def run_latest_storage_values(spark: SparkSession, source_dir: str, store: str,
                              glob: str | None = None,
                              max_files_per_trigger: int | None = None) -> None:
    stream = file_stream(spark, source_dir, "storage_writes", glob, max_files_per_trigger)
    agg = (stream.groupBy(*STORAGE_KEY)
           .agg(_latest_struct(settings_jobs.WRITE_ORDER, ["storage_value"]).alias("_m"))
           .select(*STORAGE_KEY, "_m.*"))
    _log_updates(agg, store, LATEST_VALUES_SCHEMA, _latest_writes)


def read_latest_storage_values(spark: SparkSession, store: str) -> DataFrame:
    return read_runs(spark, f"{store}/sink", LATEST_VALUES_SCHEMA, _latest_writes).select(
        *STORAGE_KEY, "storage_value", "write_id", "written_at")


def latest_storage_values_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_dir(spark, "latest_storage_values_stream")
    run_latest_storage_values(spark, data_dir, store, glob="storage_writes.parquet")
    return read_latest_storage_values(spark, store)


def run_saved_settings(spark: SparkSession, source_dir: str, store: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> None:
    stream = file_stream(spark, source_dir, "storage_writes", glob, max_files_per_trigger)
    _log_updates(settings_jobs.settings_partials(stream), store, settings_jobs.SETTINGS_SCHEMA, settings_jobs.merge_partials)


def read_saved_settings(spark: SparkSession, store: str) -> DataFrame:
    return settings_jobs.read_settings(spark, f"{store}/sink")


def merge_saved_settings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_dir(spark, "merge_saved_settings_stream")
    run_saved_settings(spark, data_dir, store, glob="storage_writes.parquet")
    return read_saved_settings(spark, store)


EVENT_KEY = ["user_id", "event_type"]
EVENT_ORDER = ["ts", "event_id", "value", "props"]


def _latest_events(rows: DataFrame) -> DataFrame:
    return latest_value(rows, EVENT_KEY, EVENT_ORDER, EVENT_ORDER)


def run_latest_events(spark: SparkSession, source_dir: str, store: str, glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> None:
    stream = file_stream(spark, source_dir, "events", glob, max_files_per_trigger)
    agg = (stream.groupBy(*EVENT_KEY).agg(_latest_struct(EVENT_ORDER, []).alias("_m"))
           .select(*EVENT_KEY, "_m.*"))
    _log_updates(agg, store, LATEST_EVENTS_SCHEMA, _latest_events)


def read_latest_events(spark: SparkSession, store: str) -> DataFrame:
    return read_runs(spark, f"{store}/sink", LATEST_EVENTS_SCHEMA, _latest_events).select(
        *EVENT_KEY, "event_id", "ts", "value", "props")


def shared_latest_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_dir(spark, "shared_latest_event_stream")
    run_latest_events(spark, data_dir, store, glob="events.parquet")
    return read_latest_events(spark, store)


# ------------------------------------------------------------ open dialogs

DIALOG_KEY = ["visitor_id", "page_id"]
MARK_KEY = [*DIALOG_KEY, "cleared", "item"]


def _last_marks(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*MARK_KEY).agg(F.max("last").alias("last"))


def run_open_service_dialogs(spark: SparkSession, source_dir: str, store: str,
                             glob: str | None = None,
                             max_files_per_trigger: int | None = None) -> None:
    """Track the last open of each dialog and the last clear per visitor and page.

    A mark row is ``(visitor, page, cleared, item, last order)``, without an
    item for clears; the open set is the items whose last open follows the
    last clear, whatever order the events arrived in.
    """
    stream = file_stream(spark, source_dir, "ui_events", glob, max_files_per_trigger)
    click = F.col("kind") == "click"
    add = click & (F.col("target") == visit_jobs.SERVICE_OPEN) & F.col("target_index").isNotNull()
    clear = (click & (F.col("target") == visit_jobs.SERVICE_CLOSE)) | (F.col("kind") == "load")
    marks = (stream.where(add | clear)
             .select(*DIALOG_KEY, clear.alias("cleared"), "client_ts", "event_id",
                     F.when(~clear, F.col("target_index")).alias("item"))
             .groupBy(*MARK_KEY)
             .agg(F.max(F.struct("client_ts", "event_id")).alias("last")))
    _log_updates(marks, store, MARKS_SCHEMA, _last_marks)


def read_open_service_dialogs(spark: SparkSession, store: str) -> DataFrame:
    marks = read_runs(spark, f"{store}/sink", MARKS_SCHEMA, _last_marks)
    clears = marks.where("cleared").select(*DIALOG_KEY, F.col("last").alias("_clear"))
    adds = marks.where("not cleared")
    return (adds.join(clears, DIALOG_KEY, "left")
            .where(F.col("_clear").isNull() | (F.col("last") > F.col("_clear")))
            .select(*DIALOG_KEY, F.col("item").cast("int").alias("dialog_index")))


def open_service_dialogs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_dir(spark, "open_service_dialogs_stream")
    run_open_service_dialogs(spark, data_dir, store, glob="ui_events.parquet")
    return read_open_service_dialogs(spark, store)


# ------------------------------------------------------------- theme state

THEME_KEY = ["visitor_id", "site_id"]
THEME_PARTS = ["flip", "event_date"]
THEME_EVENT = ["event_id", *THEME_KEY, "client_ts", *THEME_PARTS]


def _latest_states(rows: DataFrame) -> DataFrame:
    return latest_value(rows, ["event_id"], ["ver"], [*THEME_KEY, "client_ts", "dark", "ver", *THEME_PARTS])


def run_theme_toggle_state(spark: SparkSession, source_dir: str, store: str,
                           glob: str | None = None,
                           max_files_per_trigger: int | None = None) -> None:
    """Per-event dark-theme state, revised when late flips arrive.

    An event's state follows from the flips up to it. A micro-batch therefore
    reads the earlier flips of its visitors and sites and, where it brings a
    flip itself, their events after that flip, whose states it revises. The
    sink is partitioned by flip and client day, so other events are not read.
    """
    sink = f"{store}/sink"
    at = F.struct("client_ts", "event_id")

    def of_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        named = keys.withColumnsRenamed({"visitor_id": "_visitor", "site_id": "_site"})
        return rows.join(named, rows["visitor_id"].eqNullSafe(named["_visitor"])
                         & rows["site_id"].eqNullSafe(named["_site"]), how)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        batch = df.select("event_id", *THEME_KEY, "client_ts", F.coalesce(visit_jobs.theme_flip(), F.lit(False)).alias("flip"),
                          utc_date("client_ts").alias("event_date"))
        known = read_runs(s, sink, THEME_SINK_SCHEMA)
        flips = of_keys(known.where("flip"), batch.select(*THEME_KEY).distinct(), "left_semi")
        rows = batch.select(*THEME_EVENT, F.lit(True).alias("out")).union(flips.select(*THEME_EVENT, F.lit(False)))
        first = batch.where("flip").agg(F.min("event_date").alias("day"), F.count("*").alias("n"),
                                        F.count("event_date").alias("dated")).first()
        if first["n"]:
            # A flip without a time comes before all others.
            later = known.where(F.col("event_date") >= F.lit(first["day"])) if first["dated"] == first["n"] else known
            starts = batch.where("flip").groupBy(*THEME_KEY).agg(F.min(at).alias("_from"))
            revised = of_keys(later, starts, "inner").where(at > F.col("_from"))
            rows = rows.union(revised.select(*THEME_EVENT, F.lit(True)))
        rows = rows.groupBy(*THEME_EVENT).agg(F.max("out").alias("out"))
        states = toggle_state(rows, THEME_KEY, visit_jobs.ORDER, F.col("flip"), hour_bucket("client_ts"), name="dark",
                              distinct_on=["event_id", *THEME_PARTS, "out"])
        add_run(states.where("out").select("event_id", *THEME_KEY, "client_ts", "dark",
                                           F.lit(batch_id).cast("long").alias("ver"), *THEME_PARTS),
                sink, THEME_SINK_SCHEMA, _latest_states, THEME_PARTS)

    stream = file_stream(spark, source_dir, "ui_events", glob, max_files_per_trigger)
    run(stream, cached(on_batch), f"{store}/_checkpoint")


def read_theme_toggle_state(spark: SparkSession, store: str) -> DataFrame:
    return read_runs(spark, f"{store}/sink", THEME_SINK_SCHEMA, _latest_states).select(
        "event_id", "visitor_id", "site_id", "client_ts", "dark")


def theme_toggle_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_dir(spark, "theme_toggle_state_stream")
    run_theme_toggle_state(spark, data_dir, store, glob="ui_events.parquet")
    return read_theme_toggle_state(spark, store)
