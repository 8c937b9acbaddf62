"""Streaming event jobs: clean log, flags, restored themes, section bands and counts.

Redelivered events are recognised against the sink itself: each micro-batch
drops copies within the batch, then anti-joins the sink on ``event_id``,
reading only the sink partitions its rows can fall in (copies share their
client day, or their page bucket). Replaying a micro-batch therefore adds
nothing, and no unbounded de-duplication state is kept in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.functions.columns import utc_date
from folioscope.plans import events as event_jobs
from folioscope.plans import pages as page_jobs
from folioscope.plans import settings as settings_jobs
from folioscope.sources import read_table
from folioscope.sources.runs import add_run, read_runs
from folioscope.sources.store import job_dir
from folioscope.sources.tables import append_new, read_stored, table_exists
from folioscope.streaming.runner import cached, file_stream, run

BAND_KEY = ["page_id", "viewport_w", "section_pos"]

# Schemas of the sinks and side tables.
HEADER_SINK_SCHEMA = ("event_id long, scroll_y double, sticky boolean, show_top_button boolean, "
                      "event_date date")
LOAD_SINK_SCHEMA = ("event_id long, visitor_id long, site_id long, page_id long, "
                    "saved_theme string, saved_icon string, dark boolean, sun boolean, "
                    "event_date date")
SECTION_SINK_SCHEMA = ("event_id long, page_id long, viewport_w int, scroll_y double, "
                       "section_pos int, section_id string, event_date date")
NAV_SINK_SCHEMA = ("event_id long, page_id long, link_pos int, href string, section_id string, "
                   "event_date date")
LINKS_SCHEMA = "page_id long, section_id string, link_pos int, href string, n_matches long"
SEEN_SCHEMA = "event_id long, batch long, event_date date"
COUNTS_SCHEMA = ("page_id long, viewport_w int, section_pos int, section_id string, "
                 "visitor_id long, batch long, n_events long")


# ------------------------------------------------------------ clean log

def run_event_ingest(spark: SparkSession, source_dir: str, store: str, glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> None:
    """Validate and de-duplicate arriving event files into the clean log and quarantine."""
    stream = file_stream(spark, source_dir, "ui_events", glob, max_files_per_trigger)
    run(stream, cached(lambda df, _: event_jobs.ingest_events(df.sparkSession, df, store)),
        f"{store}/_checkpoint")


def ingest_ui_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_dir(spark, "ingest_ui_events_stream")
    run_event_ingest(spark, data_dir, store, glob="ui_events.parquet")
    return event_jobs.read_clean_events(spark, store)


# ------------------------------------------------------ per-event outputs

def _append_per_event(spark: SparkSession, source_dir: str, store: str, glob: str | None,
                      max_files: int | None, transform, row: str = "event_id") -> None:
    """Append ``transform(batch)`` rows not written before, by client day.

    The batch has the day as ``event_date``, which ``transform`` keeps.
    ``row`` tells several rows of one event apart (it may be null), so that a
    batch that was written in part is completed when it is run again.
    """
    def on_batch(df: DataFrame, _: int) -> None:
        batch = event_jobs.distinct_events(df).withColumn("event_date", utc_date("client_ts"))
        out = transform(batch).withColumn("_row", F.xxhash64(row))
        append_new(df.sparkSession, out, f"{store}/sink", ["event_id", "_row"], partition_by=["event_date"])

    stream = file_stream(spark, source_dir, "ui_events", glob, max_files)
    run(stream, cached(on_batch), f"{store}/_checkpoint")


def run_header_flags(spark: SparkSession, source_dir: str, store: str, glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> None:
    _append_per_event(spark, source_dir, store, glob, max_files_per_trigger,
                      lambda batch: event_jobs.header_flags(batch, extra=("event_date",)))


def read_sink(spark: SparkSession, store: str, schema: str) -> DataFrame:
    return read_stored(spark, f"{store}/sink", schema).drop("event_date")


def header_scroll_flags_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_dir(spark, "header_scroll_flags_stream")
    run_header_flags(spark, data_dir, store, glob="ui_events.parquet")
    return read_sink(spark, store, HEADER_SINK_SCHEMA)


def run_load_themes(spark: SparkSession, source_dir: str, store: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> None:
    _append_per_event(spark, source_dir, store, glob, max_files_per_trigger,
                      lambda batch: settings_jobs.load_themes(batch, extra=("event_date",)))


def theme_at_page_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_dir(spark, "theme_at_page_load_stream")
    run_load_themes(spark, data_dir, store, glob="ui_events.parquet")
    return read_sink(spark, store, LOAD_SINK_SCHEMA)


# ------------------------------------------------------------ section bands

def run_active_sections(spark: SparkSession, source_dir: str, store: str, layouts: DataFrame,
                        glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Stream-static lookup of arriving scroll events against the layout bands."""
    bands = event_jobs.section_bands(layouts).persist()

    def transform(batch: DataFrame) -> DataFrame:
        scrolls = batch.where(F.col("kind") == "scroll")
        return event_jobs.active_sections(scrolls, bands, extra=("event_date",))

    try:
        _append_per_event(spark, source_dir, store, glob, max_files_per_trigger, transform, row="section_pos")
    finally:
        bands.unpersist()


def scroll_active_section_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_dir(spark, "scroll_active_section_stream")
    run_active_sections(spark, data_dir, store, glob="ui_events.parquet",
                        layouts=read_table(spark, data_dir, "section_layouts"))
    return read_sink(spark, store, SECTION_SINK_SCHEMA)


def run_active_nav_links(spark: SparkSession, source_dir: str, store: str, layouts: DataFrame,
                         links: DataFrame, glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> None:
    """Active nav links of arriving scroll events, against static layouts and markup."""
    links_path = f"{store}/_links"
    if not table_exists(spark, links_path):
        links.write.parquet(links_path)
    static_links = read_stored(spark, links_path, LINKS_SCHEMA)
    bands = event_jobs.section_bands(layouts).persist()

    def transform(batch: DataFrame) -> DataFrame:
        matches = event_jobs.active_sections(batch.where(F.col("kind") == "scroll"), bands, extra=("event_date",))
        return event_jobs.active_nav_links(matches, static_links, extra=("event_date",))

    try:
        _append_per_event(spark, source_dir, store, glob, max_files_per_trigger, transform, row="link_pos")
    finally:
        bands.unpersist()


def scroll_active_nav_link_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_dir(spark, "scroll_active_nav_link_stream")
    links = page_jobs.section_links(page_jobs.current_elements(spark, data_dir))
    run_active_nav_links(spark, data_dir, store, glob="ui_events.parquet",
                         layouts=read_table(spark, data_dir, "section_layouts"), links=links)
    return read_sink(spark, store, NAV_SINK_SCHEMA)


# ------------------------------------------------------------- band counts

def _visitor_counts(rows: DataFrame) -> DataFrame:
    """Events per band and visitor; a batch that ran twice counts once.

    A sum keeps the number of its last batch. Only the last batch can run
    again, and then its count is not above the sum that holds it already.
    """
    once = rows.groupBy(*BAND_KEY, "visitor_id", "batch").agg(
        F.first("section_id").alias("section_id"), F.max("n_events").alias("n_events"))
    return once.groupBy(*BAND_KEY, "visitor_id").agg(
        F.first("section_id").alias("section_id"), F.max("batch").alias("batch"), F.sum("n_events").alias("n_events"))


def _first_seen(rows: DataFrame) -> DataFrame:
    return rows.groupBy("event_id", "event_date").agg(F.min("batch").alias("batch"))


def run_scroll_counts(spark: SparkSession, source_dir: str, store: str, layouts: DataFrame,
                      glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Keep per-band scroll event and visitor counts up to date.

    Each micro-batch logs how many events of every visitor it adds to a band.
    Events that an earlier batch has seen are left out, reading only the
    client days of the new ones. Rows carry their batch: one that is run again
    leaves out the same events and logs the same counts, which count once.
    """
    bands = event_jobs.section_bands(layouts).persist()
    seen_path, counts_path = f"{store}/_seen", f"{store}/sink"

    def on_batch(df: DataFrame, batch_id: int) -> None:
        s, number = df.sparkSession, F.lit(batch_id).cast("long")
        scrolls = event_jobs.distinct_events(df.where(F.col("kind") == "scroll")).withColumn(
            "event_date", F.coalesce(utc_date("client_ts"), F.lit("1970-01-01").cast("date")))
        days = F.broadcast(scrolls.select("event_date").distinct())  # a bounded set
        seen = (read_runs(s, seen_path, SEEN_SCHEMA).where(F.col("batch") < batch_id)
                .join(days, "event_date", "left_semi"))
        new = scrolls.join(seen, ["event_date", "event_id"], "left_anti")
        counts = (event_jobs.active_sections(new, bands, extra=("visitor_id",))
                  .where(F.col("section_pos").isNotNull()).groupBy(*BAND_KEY, "visitor_id")
                  .agg(F.first("section_id").alias("section_id"), F.count("*").alias("n_events")))
        add_run(counts.withColumn("batch", number), counts_path, COUNTS_SCHEMA, _visitor_counts)
        add_run(new.select("event_id", number.alias("batch"), "event_date"), seen_path, SEEN_SCHEMA, _first_seen, ["event_date"])

    try:
        stream = file_stream(spark, source_dir, "ui_events", glob, max_files_per_trigger)
        run(stream, cached(on_batch), f"{store}/_checkpoint")
    finally:
        bands.unpersist()


def read_scroll_counts(spark: SparkSession, store: str,
                       layouts: DataFrame | None = None) -> DataFrame:
    """Counts of the bands seen so far; with ``layouts``, unseen bands show zeros."""
    visitors = read_runs(spark, f"{store}/sink", COUNTS_SCHEMA, _visitor_counts)
    counts = visitors.groupBy(*BAND_KEY).agg(
        F.first("section_id").alias("section_id"), F.sum("n_events").alias("n_events"),
        F.count("visitor_id").alias("n_visitors"))
    if layouts is None:
        return counts
    bands = event_jobs.band_keys(layouts).select(*BAND_KEY, "section_id")
    return (bands.join(counts.drop("section_id"), BAND_KEY, "left")
            .select(*BAND_KEY, "section_id",
                    F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
                    F.coalesce("n_visitors", F.lit(0)).cast("long").alias("n_visitors")))


def section_scroll_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_dir(spark, "section_scroll_counts_stream")
    layouts = read_table(spark, data_dir, "section_layouts")
    run_scroll_counts(spark, data_dir, store, glob="ui_events.parquet", layouts=layouts)
    return read_scroll_counts(spark, store, layouts)
