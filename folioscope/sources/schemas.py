"""Declared schemas of the raw tables.

Reading with a declared schema keeps jobs independent of what a file happens
to carry and lets the stream readers start without sampling files.
"""

from __future__ import annotations

from pyspark.sql import types as T

SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("handle", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("plan", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

SITE_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

SECTION_LAYOUTS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("viewport_w", T.IntegerType()),
    T.StructField("section_pos", T.IntegerType()),
    T.StructField("section_id", T.StringType()),
    T.StructField("offset_top", T.DoubleType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("measured_at", T.TimestampType()),
])

VISITORS = T.StructType([
    T.StructField("visitor_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("device", T.StringType()),
    T.StructField("user_agent", T.StringType()),
])

UI_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("visitor_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("client_ts", T.TimestampType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("target_index", T.IntegerType()),
    T.StructField("scroll_y", T.DoubleType()),
    T.StructField("viewport_w", T.IntegerType()),
    T.StructField("props", T.StringType()),
])

STORAGE_WRITES = T.StructType([
    T.StructField("write_id", T.LongType()),
    T.StructField("visitor_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("storage_key", T.StringType()),
    T.StructField("storage_value", T.StringType()),
])

# Shared corpus tables used by the generic operator reports.
PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

CONVERSATIONS = T.StructType([
    T.StructField("conv_id", T.LongType()),
    T.StructField("turn", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("text", T.StringType()),
])

CUSTOMER = T.StructType([
    T.StructField("c_custkey", T.LongType()),
    T.StructField("c_name", T.StringType()),
    T.StructField("c_nationkey", T.IntegerType()),
    T.StructField("c_acctbal", T.DoubleType()),
    T.StructField("c_mktsegment", T.StringType()),
])

REGION = T.StructType([
    T.StructField("r_regionkey", T.IntegerType()),
    T.StructField("r_name", T.StringType()),
])

BY_NAME = {
    "sites": SITES,
    "site_pages": SITE_PAGES,
    "section_layouts": SECTION_LAYOUTS,
    "visitors": VISITORS,
    "ui_events": UI_EVENTS,
    "storage_writes": STORAGE_WRITES,
    "pages": PAGES,
    "events": EVENTS,
    "conversations": CONVERSATIONS,
    "customer": CUSTOMER,
    "region": REGION,
}
