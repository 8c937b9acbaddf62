"""UI event jobs: validated event log, scroll bands, header flags, dialog opens.

Events arrive with redelivered copies (same ``event_id``), late rows and
skewed client clocks. Jobs that need one row per event drop copies by
``event_id``; nothing is dropped for being late. Scroll offsets meet the
measured section bands of their page and viewport width through an
equi-join on ``(page_id, viewport_w)`` with the band test as join
condition, so each event only meets the few bands of its own page.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.functions.columns import json_string_field, utc_date
from folioscope.operators import range_lookup, threshold_flags
from folioscope.plans import pages as page_jobs
from folioscope.sources import read_table
from folioscope.sources.copies import COPY_KEYS, drop_copies
from folioscope.sources.store import job_dir
from folioscope.sources.tables import append_new, read_stored

CLEAN_EVENTS_SCHEMA = (
    "event_id long, visitor_id long, site_id long, page_id long, session_id long, seq int, "
    "client_ts timestamp, received_ts timestamp, kind string, target string, target_index int, "
    "scroll_y double, viewport_w int, props string, event_date date")
EVENT_QUARANTINE_SCHEMA = "event_id long, kind string, reason string, event_date date"

EVENT_COLUMNS = ["event_id", "visitor_id", "site_id", "page_id", "session_id", "seq", "client_ts",
                 "received_ts", "kind", "target", "target_index", "scroll_y", "viewport_w",
                 "props"]

# Event kinds the collector accepts (exact, case-sensitive).
KINDS = ("scroll", "click", "load", "resize")

# The page shifts every section band up by this many pixels before testing
# the scroll offset against it.
SECTION_OFFSET = 50.0

# Header behaviour: sticky past 0 px, back-to-top button past 500 px.
STICKY_AFTER = 0.0
TOP_BUTTON_AFTER = 500.0

# Layout breakpoints of the page (inclusive maximum widths).
BREAKPOINTS = {"le_1070": 1070, "le_730": 730}


# ----------------------------------------------------------- validation

def failed_rule() -> F.Column:
    """The first validation rule a raw event fails, or null when it is valid."""
    kind, target, y = F.col("kind"), F.col("target"), F.col("scroll_y")
    return (F.when(kind.isNull() | ~kind.isin(*KINDS), F.lit("kind"))
            .when((kind == "click") & target.isNull(), F.lit("target"))
            .when((kind == "scroll") & y.isNull(), F.lit("scroll_y")))


def distinct_events(events: DataFrame) -> DataFrame:
    return drop_copies(events, COPY_KEYS["ui_events"])


def clean_events(events: DataFrame) -> DataFrame:
    """Valid events, one per event_id, with the UTC client date."""
    return (distinct_events(events).where(failed_rule().isNull())
            .withColumn("event_date", utc_date("client_ts")))


def quarantined_events(events: DataFrame) -> DataFrame:
    # Copies are equal: the filter comes first, so that only failing rows are shuffled.
    return (distinct_events(events.where(failed_rule().isNotNull()))
            .select("event_id", "kind", failed_rule().alias("reason"), utc_date("client_ts").alias("event_date")))


def ingest_events(spark: SparkSession, events: DataFrame, store: str) -> None:
    """Append a batch of raw events to the clean log and the quarantine under ``store``.

    Both are partitioned by ``event_date``; copies share their client
    time, so a redelivered event is found by reading only the date
    partitions of the batch. Running the same batch twice adds nothing.
    """
    batch = distinct_events(events).withColumn("_rule", failed_rule()).persist()
    try:
        valid = (batch.where(F.col("_rule").isNull())
                 .select(*EVENT_COLUMNS, utc_date("client_ts").alias("event_date")))
        append_new(spark, valid, f"{store}/events", ["event_id"], partition_by=["event_date"])
        bad = (batch.where(F.col("_rule").isNotNull())
               .select("event_id", "kind", F.col("_rule").alias("reason"), utc_date("client_ts").alias("event_date")))
        append_new(spark, bad, f"{store}/quarantine", ["event_id"], partition_by=["event_date"])
    finally:
        batch.unpersist()


def read_clean_events(spark: SparkSession, store: str) -> DataFrame:
    return read_stored(spark, f"{store}/events", CLEAN_EVENTS_SCHEMA)


def read_quarantined_events(spark: SparkSession, store: str) -> DataFrame:
    return read_stored(spark, f"{store}/quarantine", EVENT_QUARANTINE_SCHEMA).drop("event_date")


def ingest_ui_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw events, drop copies and write the clean log by client day."""
    store = job_dir(spark, "ingest_ui_events")
    ingest_events(spark, read_table(spark, data_dir, "ui_events"), store)
    return read_clean_events(spark, store)


def quarantine_ui_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the events that fail validation, with the first failed rule."""
    store = job_dir(spark, "quarantine_ui_events")
    append_new(spark, quarantined_events(read_table(spark, data_dir, "ui_events")),
               f"{store}/quarantine", ["event_id"], partition_by=["event_date"])
    return read_quarantined_events(spark, store)


# ----------------------------------------------------------------- flags

def header_flags(events: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return threshold_flags(events.select("event_id", "scroll_y", *extra), "scroll_y",
                           {"sticky": (">", STICKY_AFTER),
                            "show_top_button": (">", TOP_BUTTON_AFTER)})


def header_scroll_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sticky-header and back-to-top flags per event."""
    return header_flags(distinct_events(read_table(spark, data_dir, "ui_events")))


def breakpoint_flags(events: DataFrame) -> DataFrame:
    return threshold_flags(events.select("event_id", "viewport_w"), "viewport_w",
                           {name: ("<=", width) for name, width in BREAKPOINTS.items()})


def viewport_breakpoint_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Width breakpoint flags per event."""
    return breakpoint_flags(distinct_events(read_table(spark, data_dir, "ui_events")))


# ------------------------------------------------------------ scroll bands

def section_bands(layouts: DataFrame) -> DataFrame:
    return drop_copies(layouts, COPY_KEYS["section_layouts"])


def scroll_events(events: DataFrame) -> DataFrame:
    """Scroll events, one per event_id."""
    return distinct_events(events.where(F.col("kind") == "scroll"))


def active_sections(scrolls: DataFrame, layouts: DataFrame,
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """Every scroll event with each section band of its page and width holding its offset.

    Callers pass one row per event (``scroll_events``): copies are combined
    map-side by that aggregate before the lookup, so a redelivered event with
    very many copies never lands whole in one join task.
    """
    pts = scrolls.select("event_id", "page_id", "viewport_w", "scroll_y", *extra)
    return range_lookup(pts, section_bands(layouts), "scroll_y", "offset_top", "height",
                        offset=SECTION_OFFSET, keys=["page_id", "viewport_w"],
                        band_cols=["section_pos", "section_id"])


def scroll_active_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scroll events with the section bands that hold their offset (nulls when none)."""
    out = active_sections(scroll_events(read_table(spark, data_dir, "ui_events")),
                          read_table(spark, data_dir, "section_layouts"))
    return out.select("event_id", "page_id", "viewport_w", "scroll_y", "section_pos", "section_id")


def active_nav_links(matches: DataFrame, links: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per event, the nav links the page highlights for the sections it matched."""
    hits = (matches.where(F.col("section_id").isNotNull())
            .join(links.where(F.col("link_pos").isNotNull()), ["page_id", "section_id"]))
    best = F.min(F.struct("section_pos", "section_id", "href"))
    return (hits.groupBy("event_id", "page_id", "link_pos", *extra).agg(best.alias("_b"))
            .select("event_id", "page_id", "link_pos", "_b.href", "_b.section_id", *extra))


def scroll_active_nav_link(spark: SparkSession, data_dir: str) -> DataFrame:
    matches = active_sections(scroll_events(read_table(spark, data_dir, "ui_events")),
                              read_table(spark, data_dir, "section_layouts"))
    links = page_jobs.section_links(page_jobs.current_elements(spark, data_dir))
    return active_nav_links(matches, links)


def band_keys(layouts: DataFrame) -> DataFrame:
    return layouts.select("page_id", "viewport_w", "section_pos", "section_id",
                          "offset_top", "height").distinct()


def scroll_counts(scrolls: DataFrame, layouts: DataFrame) -> DataFrame:
    """Scroll events and distinct visitors per measured band (zeros included)."""
    matches = (active_sections(scrolls, layouts, extra=("visitor_id",))
               .where(F.col("section_pos").isNotNull()))
    key = ["page_id", "viewport_w", "section_pos"]
    # The lookup joins by page and width; dealing by visitor too spreads a popular page's
    # scrolls, and lets the join split that page.
    counts = (matches.repartition(*key, "visitor_id").groupBy(*key)
              .agg(F.count(F.lit(1)).alias("n_events"),
                   F.count_distinct("visitor_id").alias("n_visitors")))
    bands = band_keys(layouts).select(*key, "section_id")
    return (bands.join(counts, key, "left")
            .select(*key, "section_id",
                    F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
                    F.coalesce("n_visitors", F.lit(0)).cast("long").alias("n_visitors")))


def section_scroll_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scroll_counts(scroll_events(read_table(spark, data_dir, "ui_events")),
                         read_table(spark, data_dir, "section_layouts"))


# Binary logarithm of the sketch's registers: its standard error is under 1%,
# and a band with few visitors has a small sketch.
VISITOR_SKETCH_SIZE = 14


def approx_scroll_visitors(scrolls: DataFrame, layouts: DataFrame) -> DataFrame:
    """Estimated distinct visitors per band from mergeable sketches (no exact distinct)."""
    # Copies of an event carry the same visitor, so the sketch needs no copy removal.
    matches = (active_sections(scrolls, layouts, extra=("visitor_id",))
               .where(F.col("section_pos").isNotNull()))
    key = ["page_id", "viewport_w", "section_pos"]
    est = (matches.repartition(*key, "visitor_id").groupBy(*key)
           .agg(F.hll_sketch_estimate(F.hll_sketch_agg("visitor_id", F.lit(VISITOR_SKETCH_SIZE))).alias("_e")))
    bands = band_keys(layouts).select(*key, "section_id")
    return (bands.join(est, key, "left")
            .select(*key, "section_id",
                    F.coalesce("_e", F.lit(0)).cast("double").alias("est_visitors")))


def approx_visitors_per_section(spark: SparkSession, data_dir: str) -> DataFrame:
    scrolls = read_table(spark, data_dir, "ui_events").where(F.col("kind") == "scroll")
    return approx_scroll_visitors(scrolls, read_table(spark, data_dir, "section_layouts"))


# ----------------------------------------------------------- scroll depth

def scroll_depth(scrolls: DataFrame, layouts: DataFrame) -> DataFrame:
    """How far each session read each page: the deepest section band its scrolls reached.

    One row per (visitor, session, page, viewport width) with at least one
    scroll event of known width: the number of distinct scroll events, the
    highest ``section_pos`` any of them fell in (null when none fell in a
    band), the number of measured sections of the page at that width, and
    whether the deepest band reached is the page's last section of any height
    (hidden ones cannot be reached).
    """
    key = ["visitor_id", "session_id", "page_id", "viewport_w"]
    matches = active_sections(scrolls.where(F.col("viewport_w").isNotNull()), layouts,
                              extra=("visitor_id", "session_id"))
    # Dealt by session, a popular page's scrolls are spread, and the lookup may split that page.
    per_session = (matches.repartition(*key).groupBy(*key)
                   .agg(F.count_distinct("event_id").alias("n_scrolls"),
                        F.max("section_pos").alias("deepest_section_pos")))
    layout = (section_bands(layouts).groupBy("page_id", "viewport_w")
              .agg(F.count(F.lit(1)).alias("n_sections"),
                   F.max(F.when(F.col("height") > 0, F.col("section_pos"))).alias("_last_pos")))
    return (per_session.join(layout, ["page_id", "viewport_w"], "left")
            .select(*key, F.col("n_scrolls").cast("long"), "deepest_section_pos",
                    F.coalesce("n_sections", F.lit(0)).cast("long").alias("n_sections"),
                    F.coalesce(F.col("deepest_section_pos") == F.col("_last_pos"),
                               F.lit(False)).alias("reached_end")))


def session_scroll_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deepest section band reached per visitor session and page."""
    return scroll_depth(scroll_events(read_table(spark, data_dir, "ui_events")),
                        read_table(spark, data_dir, "section_layouts"))


# ------------------------------------------------------------ dialog opens

def dialog_opens(events: DataFrame, pairs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Clicks on dialog triggers with the dialog each opens (nulls when none), and their ``extra`` columns.

    ``pairs`` has the paired dialogs of each page by the trigger's class, ``target``.
    """
    keys = ["page_id", "target", "target_index"]
    p = pairs.select("page_id", "target", F.col("idx").alias("target_index"), "dialog_pos", "dialog_title")
    return (distinct_events(events.where((F.col("kind") == "click") & F.col("target").isin(*SERVICE, *PORTFOLIO)))
            .select("event_id", "visitor_id", *keys, *extra)
            .join(p, keys, "left")
            .select("event_id", "visitor_id", "page_id", "target", "target_index", "dialog_pos",
                    "dialog_title", *extra))


def paired_dialogs(elements: DataFrame, dialogs: dict[str, str]) -> DataFrame:
    """The paired dialogs of each page by the trigger's class, ``target``; ``dialogs`` maps it to the dialog's."""
    return reduce(DataFrame.unionByName, [
        page_jobs.dialog_pairs(elements, trigger, dialog).withColumn("target", F.lit(trigger))
        for trigger, dialog in dialogs.items()])


def _opens(spark: SparkSession, data_dir: str, dialogs: dict[str, str]) -> DataFrame:
    """Opens of the dialogs given by trigger and dialog class, in one pass over the events."""
    clicks = read_table(spark, data_dir, "ui_events").where(F.col("target").isin(*dialogs))
    return dialog_opens(clicks, paired_dialogs(page_jobs.current_elements(spark, data_dir), dialogs))


SERVICE = {page_jobs.SERVICE_TRIGGER: page_jobs.SERVICE_DIALOG}
PORTFOLIO = {page_jobs.PORTFOLIO_TRIGGER: page_jobs.PORTFOLIO_DIALOG}


def service_dialog_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _opens(spark, data_dir, SERVICE).drop("target")


def portfolio_dialog_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _opens(spark, data_dir, PORTFOLIO).drop("target")


def dialog_kind() -> F.Column:
    return F.when(F.col("target") == page_jobs.SERVICE_TRIGGER, "service").otherwise("portfolio").alias("kind")


def open_counts(opens: DataFrame) -> DataFrame:
    """Opens and distinct visitors per dialog."""
    return (opens.where(F.col("dialog_pos").isNotNull()).groupBy("page_id", dialog_kind(), "dialog_pos")
            .agg(F.first("dialog_title").alias("dialog_title"),
                 F.count(F.lit(1)).alias("n_opens"),
                 F.count_distinct("visitor_id").alias("n_visitors")))


def dialog_open_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opens and distinct visitors per service and portfolio dialog."""
    return open_counts(_opens(spark, data_dir, SERVICE | PORTFOLIO))


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the raw tables stating what the event jobs return.

_DISTINCT_EVENTS = "(SELECT DISTINCT ON (event_id) * FROM ui_events)"

CLEAN_EVENTS_SQL = f"""
SELECT event_id, visitor_id, site_id, page_id, session_id, seq, client_ts, received_ts, kind,
       target, target_index, scroll_y, viewport_w, props,
       CAST(timezone('UTC', client_ts) AS DATE) AS event_date
FROM {_DISTINCT_EVENTS}
WHERE kind IN ('scroll', 'click', 'load', 'resize')
  AND NOT (kind = 'click' AND target IS NULL)
  AND NOT (kind = 'scroll' AND scroll_y IS NULL)
"""

QUARANTINED_EVENTS_SQL = f"""
SELECT event_id, kind,
       CASE WHEN kind IS NULL OR kind NOT IN ('scroll', 'click', 'load', 'resize') THEN 'kind'
            WHEN kind = 'click' AND target IS NULL THEN 'target'
            ELSE 'scroll_y' END AS reason
FROM {_DISTINCT_EVENTS}
WHERE kind IS NULL OR kind NOT IN ('scroll', 'click', 'load', 'resize')
   OR (kind = 'click' AND target IS NULL) OR (kind = 'scroll' AND scroll_y IS NULL)
"""

HEADER_FLAGS_SQL = f"""
SELECT event_id, scroll_y, scroll_y > 0 AS sticky, scroll_y > 500 AS show_top_button
FROM {_DISTINCT_EVENTS}
"""

BREAKPOINT_FLAGS_SQL = f"""
SELECT event_id, viewport_w, viewport_w <= 1070 AS le_1070, viewport_w <= 730 AS le_730
FROM {_DISTINCT_EVENTS}
"""

_BANDS = """(SELECT DISTINCT page_id, viewport_w, section_pos, section_id, offset_top, height
            FROM section_layouts)"""

ACTIVE_SECTIONS_SQL = f"""
SELECT e.event_id, e.page_id, e.viewport_w, e.scroll_y, b.section_pos, b.section_id
FROM {_DISTINCT_EVENTS} e
LEFT JOIN {_BANDS} b
  ON b.page_id = e.page_id AND b.viewport_w = e.viewport_w AND b.height > 0
 AND b.offset_top - 50 < e.scroll_y AND e.scroll_y <= b.offset_top - 50 + b.height
WHERE e.kind = 'scroll'
"""

SCROLL_COUNTS_SQL = f"""
WITH m AS (
  SELECT b.page_id, b.viewport_w, b.section_pos, e.event_id, e.visitor_id
  FROM {_DISTINCT_EVENTS} e
  JOIN {_BANDS} b
    ON b.page_id = e.page_id AND b.viewport_w = e.viewport_w AND b.height > 0
   AND b.offset_top - 50 < e.scroll_y AND e.scroll_y <= b.offset_top - 50 + b.height
  WHERE e.kind = 'scroll')
SELECT b.page_id, b.viewport_w, b.section_pos, b.section_id,
       count(DISTINCT m.event_id) AS n_events, count(DISTINCT m.visitor_id) AS n_visitors
FROM {_BANDS} b
LEFT JOIN m USING (page_id, viewport_w, section_pos)
GROUP BY ALL
"""


# ------------------------------------------------------------ nav clicks

def nav_click_targets(events: DataFrame, markup_sections: DataFrame) -> DataFrame:
    """Each nav-link click with the section its link points to on the page's markup.

    The link target is the ``href`` the click reports in its props; the part
    after the first ``#`` names a section id (exact, case-sensitive), as the page's
    anchor navigation does. ``section_pos`` is the first section of the page
    with that id (null when the page has none, or the link has no fragment).
    """
    clicks = distinct_events(events.where((F.col("kind") == "click")
                                          & (F.col("target") == "nav-link")))
    href = json_string_field("props", "href")
    parsed = clicks.select(
        "event_id", "visitor_id", "page_id", href.alias("href"),
        F.when(href.contains("#"), F.regexp_replace(href, "^[^#]*#", "")).alias("fragment"))
    first_section = (markup_sections.where(F.col("section_id").isNotNull())
                     .groupBy("page_id", "section_id")
                     .agg(F.min("section_pos").alias("section_pos"))
                     .withColumnRenamed("section_id", "fragment"))
    return (parsed.join(first_section, ["page_id", "fragment"], "left")
            .select("event_id", "visitor_id", "page_id", "href", "fragment", "section_pos",
                    F.col("section_pos").isNotNull().alias("resolved")))


def toggle_rates(events: DataFrame, visitors: DataFrame) -> DataFrame:
    """Loads, theme-button clicks and clicks per load by device class (null is one of its own)."""
    load = F.col("kind") == "load"
    toggle = (F.col("kind") == "click") & (F.col("target") == page_jobs.THEME_BUTTON)
    # Summed per visitor first: the join then meets one row for each, however busy a visitor is.
    per_visitor = (distinct_events(events.where(load | toggle)).groupBy("visitor_id")
                   .agg(F.count_if(load).alias("n_loads"), F.count_if(toggle).alias("n_toggles")))
    loads, toggles = F.sum("n_loads"), F.sum("n_toggles")
    return (per_visitor.join(visitors.select("visitor_id", "device"), "visitor_id", "left")
            .groupBy("device").agg(loads.alias("n_loads"), toggles.alias("n_toggles"),
                                   F.try_divide(toggles, loads).alias("toggles_per_load")))


def theme_toggle_rate_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often visitors click the theme button per page load, by device class."""
    return toggle_rates(read_table(spark, data_dir, "ui_events"), read_table(spark, data_dir, "visitors"))


TOGGLE_RATES_SQL = f"""
SELECT device, count(*) FILTER (kind = 'load') AS n_loads,
       count(*) FILTER (kind = 'click') AS n_toggles,
       count(*) FILTER (kind = 'click') / nullif(count(*) FILTER (kind = 'load'), 0) AS toggles_per_load
FROM {_DISTINCT_EVENTS} LEFT JOIN visitors USING (visitor_id)
WHERE kind = 'load' OR (kind = 'click' AND target = 'theme-btn')
GROUP BY device
"""


def nav_link_click_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nav-link clicks resolved to the section of the current markup they scroll to."""
    elements = page_jobs.current_elements(spark, data_dir)
    return nav_click_targets(read_table(spark, data_dir, "ui_events"), page_jobs.sections(elements))

SCROLL_DEPTH_SQL = f"""
WITH e AS (SELECT * FROM {_DISTINCT_EVENTS} WHERE kind = 'scroll' AND viewport_w IS NOT NULL),
b AS (SELECT DISTINCT ON (page_id, viewport_w, section_pos) * FROM section_layouts),
m AS (
  SELECT e.visitor_id, e.session_id, e.page_id, e.viewport_w, e.event_id, b.section_pos
  FROM e LEFT JOIN b
    ON b.page_id = e.page_id AND b.viewport_w = e.viewport_w AND b.height > 0
   AND b.offset_top - 50 < e.scroll_y AND e.scroll_y <= b.offset_top - 50 + b.height),
s AS (
  SELECT visitor_id, session_id, page_id, viewport_w, count(DISTINCT event_id) AS n_scrolls,
         max(section_pos) AS deepest_section_pos
  FROM m GROUP BY ALL),
l AS (SELECT page_id, viewport_w, count(*) AS n_sections,
             max(section_pos) FILTER (height > 0) AS last_pos
      FROM b GROUP BY ALL)
SELECT s.visitor_id, s.session_id, s.page_id, s.viewport_w, s.n_scrolls, s.deepest_section_pos,
       coalesce(l.n_sections, 0) AS n_sections,
       coalesce(s.deepest_section_pos = l.last_pos, false) AS reached_end
FROM s LEFT JOIN l USING (page_id, viewport_w)
"""
