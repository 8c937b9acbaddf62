"""What visitors do: reading time per section, activity per day, and dialogs that lead to contact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.operators import latest_value, sum_and_median, time_to_next
from folioscope.plans import events as event_jobs
from folioscope.plans import pages as page_jobs
from folioscope.sources import read_table
from folioscope.sources.runs import add_run, read_runs
from folioscope.sources.store import job_dir

CONTACT_SECTION = "contact"

ACTIVITY_KEY = ["site_id", "event_date"]
ACTIVITY_SCHEMA = ("site_id long, event_date date, n_events long, n_loads long, n_visitors long, n_sessions long, "
                   "n_dialog_opens long, n_theme_clicks long")
ACTIVITY_COLUMNS = [column.split()[0] for column in ACTIVITY_SCHEMA.split(", ")]


# ----------------------------------------------------------- reading time

def reading_time(events: DataFrame, layouts: DataFrame) -> DataFrame:
    """How long visitors stay in each section, all browser widths together.

    Every event but the last of its session starts a stay that lasts until the
    session's next event. It counts for each section that holds the event's
    scroll offset.
    """
    timed = event_jobs.distinct_events(events).select("event_id", "session_id", "client_ts", "page_id", "viewport_w", "scroll_y")
    stays = time_to_next(timed, ["session_id"], ["client_ts", "event_id"]).where(F.col("micros").isNotNull())
    held = event_jobs.active_sections(stays, layouts, extra=("micros",)).where(F.col("section_pos").isNotNull())
    seconds = lambda micros: (F.col(micros) / 1_000_000).cast("double")
    section = ["page_id", "section_pos", "section_id"]
    return sum_and_median(held, section, "micros").select(
        *section, F.col("n").alias("n_stays"), seconds("total").alias("total_seconds"), seconds("median").alias("median_seconds"))


def section_reading_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays, their total and their median length for every section that held a visitor."""
    return reading_time(read_table(spark, data_dir, "ui_events"), read_table(spark, data_dir, "section_layouts"))


# --------------------------------------------------------- daily activity

def daily_activity(events: DataFrame, dialogs: DataFrame) -> DataFrame:
    """Activity per site and day of clean events; ``dialogs`` are the paired dialogs of the current pages."""
    click = F.col("kind") == "click"
    days = events.groupBy(*ACTIVITY_KEY).agg(
        F.count("*").alias("n_events"), F.count_if(F.col("kind") == "load").alias("n_loads"),
        F.count_distinct("visitor_id").alias("n_visitors"), F.count_distinct("session_id").alias("n_sessions"),
        F.count_if(click & (F.col("target") == page_jobs.THEME_BUTTON)).alias("n_theme_clicks"))
    opens = (event_jobs.dialog_opens(events, dialogs, extra=tuple(ACTIVITY_KEY)).where(F.col("dialog_pos").isNotNull())
             .groupBy(*ACTIVITY_KEY).agg(F.count("*").alias("n")))
    return (days.join(opens, ACTIVITY_KEY, "left")
            .withColumn("n_dialog_opens", F.coalesce("n", F.lit(0))).select(*ACTIVITY_COLUMNS))


def _latest_activity(rows: DataFrame) -> DataFrame:
    # Events are never taken back: the row that counts most of them is the latest.
    return latest_value(rows, ACTIVITY_KEY, ["n_events"], ACTIVITY_COLUMNS[2:])


def publish_activity(spark: SparkSession, events: DataFrame, dialogs: DataFrame, store: str) -> None:
    """Take in a batch of raw events and bring the activity table under ``store`` up to date.

    Only days whose clean events are not all counted yet are computed again:
    those that the batch adds events to, and those that a run stopped half-way
    left behind.
    """
    event_jobs.ingest_events(spark, events, store)
    log = event_jobs.read_clean_events(spark, store)
    counted = read_activity(spark, store).groupBy("event_date").agg(F.sum("n_events").alias("counted"))
    open_days = (log.groupBy("event_date").agg(F.count("*").alias("n")).join(counted, "event_date", "left")
                 .where(~F.col("n").eqNullSafe(F.col("counted"))).select("event_date"))
    # One row per day; Spark then reads only these days of the log.
    revised = log.join(F.broadcast(open_days), "event_date", "left_semi")
    add_run(daily_activity(revised, dialogs), f"{store}/activity", ACTIVITY_SCHEMA, _latest_activity)


def read_activity(spark: SparkSession, store: str) -> DataFrame:
    return read_runs(spark, f"{store}/activity", ACTIVITY_SCHEMA, _latest_activity)


def publish_daily_site_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily activity table of all sites and return it."""
    store = job_dir(spark, "publish_daily_site_activity")
    dialogs = event_jobs.paired_dialogs(page_jobs.current_elements(spark, data_dir), event_jobs.SERVICE | event_jobs.PORTFOLIO)
    publish_activity(spark, read_table(spark, data_dir, "ui_events"), dialogs, store)
    return read_activity(spark, store)


# ------------------------------------------------------ leading to contact

def contact_rates(events: DataFrame, dialogs: DataFrame, layouts: DataFrame) -> DataFrame:
    """Per dialog, the sessions that opened it and those that later reached a contact section of the site."""
    visit, at = ("session_id", "site_id"), F.struct("client_ts", "event_id")
    sections = event_jobs.active_sections(event_jobs.scroll_events(events), layouts, extra=(*visit, "client_ts"))
    reached = (sections.where(F.lower("section_id") == CONTACT_SECTION)
               .groupBy(*visit).agg(F.max(at).alias("reached")))
    opens = event_jobs.dialog_opens(events, dialogs, extra=(*visit, "client_ts")).where(F.col("dialog_pos").isNotNull())
    led = F.when(F.col("reached") > at, F.col("session_id"))
    return (opens.join(reached, list(visit), "left").groupBy("page_id", event_jobs.dialog_kind(), "dialog_pos")
            .agg(F.first("dialog_title").alias("dialog_title"), F.count_distinct("session_id").alias("n_sessions"),
                 F.count_distinct(led).alias("n_contact"))
            .withColumn("contact_share", F.col("n_contact") / F.col("n_sessions")))


def dialogs_leading_to_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sessions that opened a service or portfolio dialog went on to the contact section."""
    dialogs = event_jobs.paired_dialogs(page_jobs.current_elements(spark, data_dir), event_jobs.SERVICE | event_jobs.PORTFOLIO)
    return contact_rates(read_table(spark, data_dir, "ui_events"), dialogs, read_table(spark, data_dir, "section_layouts"))


# ------------------------------------------------------------ reference SQL

READING_TIME_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM ui_events),
s AS (SELECT *, epoch_us(lead(client_ts) OVER (PARTITION BY session_id ORDER BY client_ts, event_id)) - epoch_us(client_ts) AS us
      FROM e),
b AS (SELECT DISTINCT page_id, viewport_w, section_pos, section_id, offset_top, height FROM section_layouts)
SELECT b.page_id, b.section_pos, b.section_id, count(*) AS n_stays,
       sum(s.us) / 1e6 AS total_seconds, median(s.us) / 1e6 AS median_seconds
FROM s JOIN b ON b.page_id = s.page_id AND b.viewport_w = s.viewport_w AND b.height > 0
 AND b.offset_top - 50 < s.scroll_y AND s.scroll_y <= b.offset_top - 50 + b.height
WHERE s.us IS NOT NULL
GROUP BY ALL
"""
