"""Generic reports over the shared tables (pages, events, conversations, customers).

They apply the library's operators to a general page corpus and a generic
user event log: element extraction, nav links, first substring lookups,
value bands and flags, toggles, active sets, latest values and saved-setting
overlays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.functions.columns import json_int_field
from folioscope.operators import (Step, active_set, explode_elements, first_containing,
                                  hour_bucket, latest_value, overlay_saved,
                                  range_lookup, select_elements, threshold_flags, toggle_state)
from folioscope.operators.lookups import pair_within
from folioscope.plans.pages import ELEMENTS_SCHEMA
from folioscope.sources import read_table
from folioscope.sources.store import job_dir
from folioscope.sources.tables import read_stored

# Value bands of regions: band k starts at 50 + 50 * k and is 50 wide; the
# lookup shifts bands down by the same 50-unit offset the page applies to
# section bands.
BAND_BASE = 50.0
BAND_STEP = 50.0
BAND_LENGTH = 50.0
BAND_OFFSET = 50.0

EVENT_COLUMNS = ["event_id", "ts", "user_id", "event_type", "value", "props"]

# Turns of one conversation are numbered in ranges of this many turn numbers,
# so a very long conversation is spread over several tasks.
TURNS_PER_BUCKET = 1024


# ------------------------------------------------------------------ pages

def corpus_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_table(spark, data_dir, "pages").dropDuplicates()
    return explode_elements(pages, "page_id", "html")


def shared_explode_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page of the shared corpus as one row per element, and return the table."""
    path = f"{job_dir(spark, 'shared_explode_elements')}/elements"
    elements = corpus_elements(spark, data_dir)
    elements.write.parquet(path)
    return read_stored(spark, path, elements.schema)


def nav_links(elements: DataFrame) -> DataFrame:
    """``a`` elements inside a ``nav`` element, with their href."""
    return (select_elements(elements, Step(tag="nav"), Step(tag="a"))
            .select("page_id", "pos", F.try_element_at("attrs", F.lit("href")).alias("href")))


def shared_nav_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links inside navigation blocks of the shared pages."""
    return nav_links(corpus_elements(spark, data_dir))


def h1_link_lookup(elements: DataFrame) -> DataFrame:
    """Per page and word of its h1 headings, the first nav link containing the word."""
    words = (elements.where(F.col("tag") == "h1")
             .select("page_id", F.explode(F.split(F.col("text"), " ", -1)).alias("needle"))
             .where(F.length("needle") > 0))
    links = nav_links(elements)
    return (first_containing(words, links, ["page_id"], "needle", "href", "pos")
            .select("page_id", "needle", F.col("pos").alias("link_pos"), "href", "n_matches"))


def shared_h1_link_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """First navigation link containing each word of a shared page's h1 headings.

    Both sides of the lookup come from one element table, written once so the
    pages are tokenized once.
    """
    path = f"{job_dir(spark, 'shared_h1_link_lookup')}/elements"
    corpus_elements(spark, data_dir).write.parquet(path)
    return h1_link_lookup(read_stored(spark, path, ELEMENTS_SCHEMA))


# -------------------------------------------------------------- conversations

def pair_turns(conversations: DataFrame) -> DataFrame:
    """Pair the i-th user turn with the i-th assistant turn of each conversation."""
    # Copies are combined map-side before the rows are routed by conversation.
    conv = conversations.where(F.col("turn").isNotNull()).dropDuplicates()
    role = F.col("role")
    pairs = pair_within(conv, ["conv_id"], ["turn", "text"], role == "user", role == "assistant",
                        ["turn", "text"], ["turn", "text"],
                        bucket=F.floor(F.col("turn") / F.lit(TURNS_PER_BUCKET)))
    return pairs.select("conv_id", "idx",
                        F.col("l.turn").alias("user_turn"), F.col("l.text").alias("user_text"),
                        F.col("r.turn").alias("assistant_turn"),
                        F.col("r.text").alias("assistant_text"))


def shared_pair_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and assistant turns paired by position per conversation."""
    return pair_turns(read_table(spark, data_dir, "conversations"))


# ----------------------------------------------------------------- events

def region_bands(region: DataFrame) -> DataFrame:
    return region.select(
        "r_regionkey", "r_name",
        (F.lit(BAND_BASE) + F.lit(BAND_STEP) * F.col("r_regionkey")).alias("start"),
        F.lit(BAND_LENGTH).alias("length"))


def value_bands(events: DataFrame, region: DataFrame) -> DataFrame:
    """Every events row with each region band holding its value (or nulls)."""
    return range_lookup(events.select("event_id", "value"), region_bands(region),
                        "value", "start", "length", offset=BAND_OFFSET,
                        band_cols=["r_regionkey", "r_name"], bin_width=BAND_LENGTH)


def shared_value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events joined to the value bands that contain them."""
    return value_bands(read_table(spark, data_dir, "events"), read_table(spark, data_dir, "region"))


def value_band_counts(events: DataFrame, region: DataFrame) -> DataFrame:
    counts = (value_bands(events, region).groupBy("r_regionkey")
              .agg(F.count(F.lit(1)).alias("n_events")))
    keys = region.select("r_regionkey").where(F.col("r_regionkey").isNotNull()).distinct()
    return (counts.join(keys, "r_regionkey", "full")
            .select("r_regionkey", F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events")))


def shared_value_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per value band, plus the events no band holds."""
    return value_band_counts(read_table(spark, data_dir, "events"),
                             read_table(spark, data_dir, "region"))


def value_flags(events: DataFrame) -> DataFrame:
    return threshold_flags(events.select("event_id", "value"), "value",
                           {"gt_0": (">", 0.0), "gt_100": (">", 100.0), "le_10": ("<=", 10.0)})


def shared_value_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent threshold flags on every event value."""
    return value_flags(read_table(spark, data_dir, "events"))


def click_toggle(events: DataFrame) -> DataFrame:
    """Each user's on/off state after every event; clicks flip it, start off."""
    flip = F.col("event_type") == "click"
    out = toggle_state(events, ["user_id"], ["ts", "event_id", "event_type", "value", "props"],
                       flip, hour_bucket("ts"), name="is_on",
                       distinct_on=[c for c in EVENT_COLUMNS if c != "user_id"])
    return out.select("event_id", "user_id", "ts", "event_type", "is_on")


def shared_click_toggle(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_toggle(read_table(spark, data_dir, "events"))


def with_k(events: DataFrame) -> DataFrame:
    return events.withColumn("k", json_int_field("props", "k"))


def active_items(events: DataFrame) -> DataFrame:
    """Items added by clicks since each user's last purchase."""
    # Repeated rows change neither the last purchase nor the set of items,
    # so no copy removal (and no shuffle for it) is needed.
    ev = with_k(events)
    return active_set(ev, ["user_id"], ["ts", "event_id"],
                      item=F.col("k") % 4,
                      add=(F.col("event_type") == "click") & F.col("k").isNotNull(),
                      clear=F.col("event_type") == "purchase").select("user_id", "item")


def shared_active_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_items(read_table(spark, data_dir, "events"))


def latest_event(events: DataFrame) -> DataFrame:
    """The last event per (user, event type) by event time, ties by id, value, props."""
    return latest_value(events, ["user_id", "event_type"], ["ts", "event_id", "value", "props"],
                        ["event_id", "ts", "value", "props"])


def shared_latest_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_event(read_table(spark, data_dir, "events"))


def customer_flags(customer: DataFrame, events: DataFrame) -> DataFrame:
    """Each customer's last event applied as saved settings, gated on its type."""
    saved = with_k(latest_value(events, ["user_id"], ["ts", "event_id", "value", "props"],
                                ["event_type", "props"]))
    saved = saved.withColumn("_odd", F.col("k") % 2 == 1)
    joined = overlay_saved(customer.select("c_custkey"),
                           saved.withColumnRenamed("user_id", "c_custkey"), "c_custkey",
                           gate="event_type",
                           flags={"is_click": ("event_type", "click", False),
                                  "odd_k": ("_odd", True, False)})
    return joined.select("c_custkey", "event_type", "k", "is_click", "odd_k")


def shared_customer_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_flags(read_table(spark, data_dir, "customer"),
                          read_table(spark, data_dir, "events"))


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the raw tables (registered as views under their names)
# stating what the event and conversation reports return; tests compare the
# Spark jobs with it.

VALUE_BANDS_SQL = """
SELECT e.event_id, e.value, r.r_regionkey, r.r_name
FROM events e
LEFT JOIN region r
  ON (50 + 50 * r.r_regionkey) - 50 < e.value
 AND e.value <= (50 + 50 * r.r_regionkey) - 50 + 50
"""

VALUE_BAND_COUNTS_SQL = f"""
WITH b AS ({VALUE_BANDS_SQL})
SELECT r_regionkey, count(*) AS n_events FROM b GROUP BY r_regionkey
UNION ALL
SELECT DISTINCT r.r_regionkey, 0 AS n_events FROM region r
WHERE r.r_regionkey IS NOT NULL
  AND r.r_regionkey NOT IN (SELECT r_regionkey FROM b WHERE r_regionkey IS NOT NULL)
"""

VALUE_FLAGS_SQL = """
SELECT event_id, value, value > 0 AS gt_0, value > 100 AS gt_100, value <= 10 AS le_10
FROM events
"""

CLICK_TOGGLE_SQL = """
WITH d AS (SELECT DISTINCT * FROM events)
SELECT event_id, user_id, ts, event_type,
       sum(CASE WHEN event_type = 'click' THEN 1 ELSE 0 END) OVER (
         PARTITION BY user_id
         ORDER BY ts NULLS FIRST, event_id NULLS FIRST, event_type NULLS FIRST,
                  value NULLS FIRST, props NULLS FIRST
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) % 2 = 1 AS is_on
FROM d
"""

_EVENTS_WITH_K = """
SELECT *,
       CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT'
                 AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) END AS k
FROM {src}
"""

ACTIVE_ITEMS_SQL = f"""
WITH e AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id) AS o
  FROM ({_EVENTS_WITH_K.format(src="(SELECT DISTINCT * FROM events)")})),
lp AS (SELECT user_id, max(o) AS lp FROM e WHERE event_type = 'purchase' GROUP BY user_id)
SELECT DISTINCT e.user_id, e.k % 4 AS item
FROM e LEFT JOIN lp ON e.user_id IS NOT DISTINCT FROM lp.user_id
WHERE e.event_type = 'click' AND e.k IS NOT NULL AND (lp.lp IS NULL OR e.o > lp.lp)
"""

LATEST_EVENT_SQL = """
SELECT user_id, event_type, event_id, ts, value, props FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, event_type
    ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST,
             value DESC NULLS LAST, props DESC NULLS LAST) AS rn
  FROM events)
WHERE rn = 1
"""

CUSTOMER_FLAGS_SQL = f"""
WITH s AS (
  SELECT * FROM ({_EVENTS_WITH_K.format(src="events")}) e
  QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST,
             value DESC NULLS LAST, props DESC NULLS LAST) = 1)
SELECT c.c_custkey, s.event_type, s.k,
       CASE WHEN s.event_type IS NULL OR s.event_type = '' THEN false
            ELSE s.event_type = 'click' END AS is_click,
       CASE WHEN s.event_type IS NULL OR s.event_type = '' THEN false
            ELSE coalesce(s.k % 2 = 1, false) END AS odd_k
FROM customer c LEFT JOIN s ON c.c_custkey = s.user_id
"""

PAIR_TURNS_SQL = """
WITH d AS (SELECT DISTINCT * FROM conversations WHERE turn IS NOT NULL),
u AS (SELECT conv_id, turn, text,
             CAST(row_number() OVER (PARTITION BY conv_id ORDER BY turn, text NULLS FIRST) - 1 AS INTEGER) AS idx
      FROM d WHERE role = 'user'),
a AS (SELECT conv_id, turn, text,
             CAST(row_number() OVER (PARTITION BY conv_id ORDER BY turn, text NULLS FIRST) - 1 AS INTEGER) AS idx
      FROM d WHERE role = 'assistant')
SELECT u.conv_id, u.idx, u.turn AS user_turn, u.text AS user_text,
       a.turn AS assistant_turn, a.text AS assistant_text
FROM u LEFT JOIN a ON u.conv_id = a.conv_id AND u.idx = a.idx
"""
