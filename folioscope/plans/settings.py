"""Saved-settings jobs: browser storage writes to per-visitor theme settings.

The page stores two keys when the theme button is clicked (``saved-theme``
and ``saved-icon``) and restores them on load. The write log arrives late,
repeated and in any order, so "latest" always means the greatest browser
write order ``(written_at, seq)`` (ties to the greatest ``write_id``), never
arrival order. The saved-settings table keeps, per visitor and site, the
winning write of each key as a struct; merging a batch is a per-key maximum,
so batches can be merged in any order and repeated without changing the
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.functions.columns import json_field_is_text, json_string_field, utc_date
from folioscope.operators import latest_before, latest_value, overlay_saved
from folioscope.sources import read_table
from folioscope.sources.copies import COPY_KEYS, drop_copies
from folioscope.sources.runs import add_run, read_runs
from folioscope.sources.store import job_dir
from folioscope.sources.tables import append_new, read_stored

WRITE_COLUMNS = ["write_id", "visitor_id", "site_id", "seq", "written_at", "received_at",
                 "storage_key", "storage_value"]
WRITE_ORDER = ["written_at", "seq", "write_id"]

# Schemas of the stored write log and saved-settings table.
WRITE_LOG_SCHEMA = ("write_id long, visitor_id long, site_id long, seq long, written_at timestamp, "
                    "received_at timestamp, storage_key string, storage_value string, write_date date")
_WIN = "struct<written_at: timestamp, seq: long, write_id: long, value: string>"
SETTINGS_SCHEMA = f"visitor_id long, site_id long, theme_w {_WIN}, icon_w {_WIN}"

# Storage keys the page writes on each theme toggle.
THEME_KEY = "saved-theme"
ICON_KEY = "saved-icon"

# Stored values that turn the dark theme and the sun icon on.
DARK = "dark"
SUN = "sun"

SETTINGS_KEYS = ["visitor_id", "site_id"]


# ------------------------------------------------------------- write log

def clean_writes(writes: DataFrame) -> DataFrame:
    return (drop_copies(writes, COPY_KEYS["storage_writes"])
            .withColumn("write_date", utc_date("written_at")))


def ingest_writes(spark: SparkSession, writes: DataFrame, store: str) -> None:
    """Append a batch of raw writes to the clean write log (by write date) under ``store``."""
    append_new(spark, clean_writes(writes).select(*WRITE_COLUMNS, "write_date"),
               f"{store}/writes", ["write_id"], partition_by=["write_date"])


def ingest_storage_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean storage-write log and return it."""
    store = job_dir(spark, "ingest_storage_writes")
    ingest_writes(spark, read_table(spark, data_dir, "storage_writes"), store)
    return read_stored(spark, f"{store}/writes", WRITE_LOG_SCHEMA)


# --------------------------------------------------------- latest values

def latest_values(writes: DataFrame) -> DataFrame:
    """The last write per (visitor, site, key) by browser write order."""
    return latest_value(writes, ["visitor_id", "site_id", "storage_key"], WRITE_ORDER,
                        ["storage_value", "write_id", "written_at"])


def latest_storage_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_values(read_table(spark, data_dir, "storage_writes"))


# ------------------------------------------------------- saved settings

def _winning(key: str) -> F.Column:
    return F.max(F.when(F.col("storage_key") == key, F.struct(
        *[F.col(c) for c in WRITE_ORDER], F.col("storage_value").alias("value"))))


def settings_partials(writes: DataFrame) -> DataFrame:
    """Per (visitor, site) the winning theme and icon writes of a batch, as structs."""
    return (writes.where(F.col("storage_key").isin(THEME_KEY, ICON_KEY))
            .groupBy(*SETTINGS_KEYS)
            .agg(_winning(THEME_KEY).alias("theme_w"), _winning(ICON_KEY).alias("icon_w")))


def merge_partials(df: DataFrame) -> DataFrame:
    """Combine stored and new partials: the later write of each key wins."""
    return (df.groupBy(*SETTINGS_KEYS)
            .agg(F.max("theme_w").alias("theme_w"), F.max("icon_w").alias("icon_w")))


def settings_view(partials: DataFrame) -> DataFrame:
    """The public saved-settings rows of stored partials."""
    return partials.select(
        *SETTINGS_KEYS, F.col("theme_w.value").alias("theme"), F.col("icon_w.value").alias("icon"),
        F.greatest("theme_w.written_at", "icon_w.written_at").alias("updated_at"))


def saved_settings(writes: DataFrame) -> DataFrame:
    return settings_view(settings_partials(writes))


def merge_settings(spark: SparkSession, writes: DataFrame, path: str) -> None:
    """Merge a batch of storage writes into the saved-settings table at ``path``."""
    add_run(settings_partials(writes), path, SETTINGS_SCHEMA, merge_partials)


def read_settings(spark: SparkSession, path: str) -> DataFrame:
    return settings_view(read_runs(spark, path, SETTINGS_SCHEMA, merge_partials))


def merge_saved_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all storage writes into a stored saved-settings table and return it."""
    path = f"{job_dir(spark, 'merge_saved_settings')}/settings"
    merge_settings(spark, read_table(spark, data_dir, "storage_writes"), path)
    return read_settings(spark, path)


# ----------------------------------------------------------- restoring

def restore_theme(visitors: DataFrame, settings: DataFrame) -> DataFrame:
    """Each visitor's saved settings for their home site, defaults when none are usable."""
    restored = overlay_saved(visitors.select(*SETTINGS_KEYS), settings.select(
        *SETTINGS_KEYS, "theme", "icon"), SETTINGS_KEYS, gate="theme",
        flags={"dark": ("theme", DARK, False), "sun": ("icon", SUN, False)})
    return restored.select(*SETTINGS_KEYS, "theme", "icon", "dark", "sun")


def restore_saved_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    return restore_theme(read_table(spark, data_dir, "visitors"),
                         saved_settings(read_table(spark, data_dir, "storage_writes")))


def load_themes(events: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """For every page load, the theme and icon restored from the values it reports."""
    loads = (events.where(F.col("kind") == "load")
             .transform(lambda df: drop_copies(df, COPY_KEYS["ui_events"]))
             .select("event_id", "visitor_id", "site_id", "page_id", *extra,
                     json_string_field("props", "saved_theme").alias("saved_theme"),
                     json_string_field("props", "saved_icon").alias("saved_icon")))
    g = F.col("saved_theme")
    gated = g.isNull() | (g == F.lit(""))
    return loads.withColumns({
        "dark": F.when(gated, F.lit(False)).otherwise(g == F.lit(DARK)),
        "sun": F.when(gated, F.lit(False)).otherwise(
            F.coalesce(F.col("saved_icon") == F.lit(SUN), F.lit(False))),
    })


def theme_at_page_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_themes(read_table(spark, data_dir, "ui_events"))


def restored_theme_checks(events: DataFrame, writes: DataFrame) -> DataFrame:
    """Every page load with the theme that storage held then, and whether the page restored it.

    The stored theme is the last one written up to the load, by browser time.
    ``survived`` is null when the load does not report what it read.
    """
    props = F.col("props")
    loads = drop_copies(events.where(F.col("kind") == "load"), COPY_KEYS["ui_events"]).select(
        "event_id", *SETTINGS_KEYS, "client_ts", json_string_field(props, "saved_theme").alias("reported_theme"),
        json_field_is_text(props, "saved_theme").alias("reports"))
    themes = drop_copies(writes.where(F.col("storage_key") == THEME_KEY), COPY_KEYS["storage_writes"])
    stored = F.col("last.storage_value")
    return (latest_before(loads, themes, SETTINGS_KEYS, "client_ts", WRITE_ORDER, ["storage_value"])
            .select("event_id", *SETTINGS_KEYS, "client_ts", "last.write_id", stored.alias("stored_theme"), "reported_theme",
                    F.when(F.col("reports"), F.col("reported_theme").eqNullSafe(stored)).alias("survived")))


def check_restored_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the theme that a visitor last saved survived until each page load."""
    return restored_theme_checks(read_table(spark, data_dir, "ui_events"), read_table(spark, data_dir, "storage_writes"))


def dark_share(settings: DataFrame) -> DataFrame:
    """Per site: saved-settings rows, how many restore the dark theme, and the share."""
    t = F.col("theme")
    dark = F.when(t.isNull() | (t == ""), F.lit(False)).otherwise(t == F.lit(DARK))
    return (settings.groupBy("site_id")
            .agg(F.count(F.lit(1)).alias("n_saved"), F.count_if(dark).alias("n_dark"))
            .select("site_id", F.col("n_saved").cast("long"), F.col("n_dark").cast("long"),
                    (F.col("n_dark") / F.col("n_saved")).cast("double").alias("dark_share")))


def theme_share_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return dark_share(saved_settings(read_table(spark, data_dir, "storage_writes")))


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the raw tables stating what the settings jobs return.

CLEAN_WRITES_SQL = """
SELECT write_id, visitor_id, site_id, seq, written_at, received_at, storage_key, storage_value,
       CAST(timezone('UTC', written_at) AS DATE) AS write_date
FROM (SELECT DISTINCT ON (write_id) * FROM storage_writes)
"""

LATEST_VALUES_SQL = """
SELECT visitor_id, site_id, storage_key, storage_value, write_id, written_at
FROM storage_writes
QUALIFY row_number() OVER (PARTITION BY visitor_id, site_id, storage_key
                           ORDER BY written_at DESC, seq DESC, write_id DESC) = 1
"""

SAVED_SETTINGS_SQL = f"""
WITH l AS ({LATEST_VALUES_SQL})
SELECT visitor_id, site_id,
       max(CASE WHEN storage_key = 'saved-theme' THEN storage_value END) AS theme,
       max(CASE WHEN storage_key = 'saved-icon' THEN storage_value END) AS icon,
       max(written_at) AS updated_at
FROM l WHERE storage_key IN ('saved-theme', 'saved-icon')
GROUP BY visitor_id, site_id
"""

RESTORE_THEME_SQL = f"""
WITH s AS ({SAVED_SETTINGS_SQL})
SELECT v.visitor_id, v.site_id, s.theme, s.icon,
       CASE WHEN s.theme IS NULL OR s.theme = '' THEN false ELSE s.theme = 'dark' END AS dark,
       CASE WHEN s.theme IS NULL OR s.theme = '' THEN false
            ELSE coalesce(s.icon = 'sun', false) END AS sun
FROM visitors v LEFT JOIN s ON s.visitor_id = v.visitor_id AND s.site_id = v.site_id
"""

_SAVED = """CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT'
                 AND json_type(props, '$.{k}') = 'VARCHAR'
            THEN json_extract_string(props, '$.{k}') END"""

LOAD_THEMES_SQL = f"""
WITH l AS (
  SELECT event_id, visitor_id, site_id, page_id,
         {_SAVED.format(k='saved_theme')} AS saved_theme,
         {_SAVED.format(k='saved_icon')} AS saved_icon
  FROM (SELECT DISTINCT ON (event_id) * FROM ui_events) WHERE kind = 'load')
SELECT *,
       CASE WHEN saved_theme IS NULL OR saved_theme = '' THEN false
            ELSE saved_theme = 'dark' END AS dark,
       CASE WHEN saved_theme IS NULL OR saved_theme = '' THEN false
            ELSE coalesce(saved_icon = 'sun', false) END AS sun
FROM l
"""

RESTORED_THEME_SQL = f"""
WITH l AS (
  SELECT event_id, visitor_id, site_id, client_ts, {_SAVED.format(k='saved_theme')} AS reported_theme,
         CASE WHEN json_valid(props) THEN coalesce(json_type(props, '$.saved_theme') IN ('VARCHAR', 'NULL'), false)
              ELSE false END AS reports
  FROM (SELECT DISTINCT ON (event_id) * FROM ui_events) WHERE kind = 'load'),
w AS (SELECT DISTINCT ON (write_id) * FROM storage_writes WHERE storage_key = 'saved-theme')
SELECT l.event_id, l.visitor_id, l.site_id, l.client_ts, w.write_id, w.storage_value AS stored_theme, l.reported_theme,
       CASE WHEN l.reports THEN l.reported_theme IS NOT DISTINCT FROM w.storage_value END AS survived
FROM l LEFT JOIN w ON w.visitor_id = l.visitor_id AND w.site_id = l.site_id AND w.written_at <= l.client_ts
QUALIFY row_number() OVER (PARTITION BY l.event_id ORDER BY w.written_at DESC, w.seq DESC, w.write_id DESC) = 1
"""

DARK_SHARE_SQL = f"""
WITH s AS ({SAVED_SETTINGS_SQL})
SELECT site_id, count(*) AS n_saved,
       count(*) FILTER (WHERE theme IS NOT NULL AND theme <> '' AND theme = 'dark') AS n_dark,
       CAST(count(*) FILTER (WHERE theme IS NOT NULL AND theme <> '' AND theme = 'dark') AS DOUBLE)
         / count(*) AS dark_share
FROM s GROUP BY site_id
"""
