"""Per-visitor interface state derived from the event log.

The page keeps a little state per visitor: the colour theme (flipped by the
theme button, restored on load from storage), the service and portfolio
dialogs that are open, and the responsive menu. These jobs replay that state
from the event log in client order ``(client_ts, event_id)``, so the result
does not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.functions.columns import json_string_field
from folioscope.operators import active_set, hour_bucket, last_state, toggle_state
from folioscope.sources import read_table

ORDER = ["client_ts", "event_id"]

# Click targets of the page template.
THEME_BUTTON = "theme-btn"
SERVICE_OPEN, SERVICE_CLOSE = "learn-more-btn", "modal-close-btn"
PORTFOLIO_OPEN, PORTFOLIO_CLOSE = "img-card", "portfolio-close-btn"
MENU_OPEN = "nav-menu-btn"
MENU_CLOSERS = ("nav-close-btn", "nav-link")


def _click(target: str) -> F.Column:
    return (F.col("kind") == "click") & (F.col("target") == target)


def theme_flip() -> F.Column:
    return _click(THEME_BUTTON)


def restored_dark() -> F.Column:
    """On a load, whether the saved theme it reports is exactly 'dark' (null otherwise)."""
    saved = json_string_field("props", "saved_theme")
    return F.when(F.col("kind") == "load", F.coalesce(saved == F.lit("dark"), F.lit(False)))


def theme_states(events: DataFrame, restore: bool) -> DataFrame:
    """Dark-theme state after every event per (visitor, site), start light.

    With ``restore`` each load first sets the state to its saved theme.
    """
    out = toggle_state(events, ["visitor_id", "site_id"], ORDER, theme_flip(),
                       hour_bucket("client_ts"), reset=restored_dark() if restore else None,
                       initial=False, name="dark", distinct_on=["event_id"])
    return out.select("event_id", "visitor_id", "site_id", "client_ts", "dark")


def theme_toggle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dark-theme state after every event, flipped by each theme-button click."""
    return theme_states(read_table(spark, data_dir, "ui_events"), restore=False)


def theme_state_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dark-theme state after every event when loads restore the saved theme."""
    return theme_states(read_table(spark, data_dir, "ui_events"), restore=True)


def open_dialogs(events: DataFrame, opener: str, closer: str) -> DataFrame:
    """Dialogs still open per (visitor, page): clicks open one, a close or load clears all."""
    add = _click(opener) & F.col("target_index").isNotNull()
    clear = _click(closer) | (F.col("kind") == "load")
    return active_set(events, ["visitor_id", "page_id"], ORDER, F.col("target_index"), add,
                      clear, item_name="dialog_index")


def open_service_dialogs(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_dialogs(read_table(spark, data_dir, "ui_events"), SERVICE_OPEN, SERVICE_CLOSE)


def open_portfolio_dialogs(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_dialogs(read_table(spark, data_dir, "ui_events"), PORTFOLIO_OPEN, PORTFOLIO_CLOSE)


def menu_state(events: DataFrame) -> DataFrame:
    """Whether the responsive menu is open at the end of the log, per (visitor, page)."""
    opens = _click(MENU_OPEN)
    closes = ((F.col("kind") == "click") & F.col("target").isin(*MENU_CLOSERS)) | (F.col("kind") == "load")
    return last_state(events, ["visitor_id", "page_id"], ORDER, relevant=opens | closes,
                      value=F.coalesce(opens, F.lit(False)), default=F.lit(False),
                      name="menu_open")


def nav_menu_open_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return menu_state(read_table(spark, data_dir, "ui_events"))


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the raw tables stating what the state jobs return.

_EVENTS = "(SELECT DISTINCT ON (event_id) * FROM ui_events)"

THEME_TOGGLE_SQL = f"""
SELECT event_id, visitor_id, site_id, client_ts,
       sum(CASE WHEN kind = 'click' AND target = 'theme-btn' THEN 1 ELSE 0 END) OVER (
         PARTITION BY visitor_id, site_id ORDER BY client_ts, event_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) % 2 = 1 AS dark
FROM {_EVENTS}
"""

THEME_STATE_SQL = f"""
WITH e AS (
  SELECT *,
         CASE WHEN kind = 'load' THEN coalesce(
           CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT'
                     AND json_type(props, '$.saved_theme') = 'VARCHAR'
                THEN json_extract_string(props, '$.saved_theme') = 'dark' END, false) END AS base,
         CASE WHEN kind = 'click' AND target = 'theme-btn' THEN 1 ELSE 0 END AS f,
         count(CASE WHEN kind = 'load' THEN 1 END) OVER (
           PARTITION BY visitor_id, site_id ORDER BY client_ts, event_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
  FROM {_EVENTS})
SELECT event_id, visitor_id, site_id, client_ts,
       coalesce(first_value(base) OVER s, false) <> (sum(f) OVER s % 2 = 1) AS dark
FROM e
WINDOW s AS (PARTITION BY visitor_id, site_id, seg ORDER BY client_ts, event_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_OPEN_DIALOGS_SQL = """
WITH e AS (
  SELECT *, row_number() OVER (PARTITION BY visitor_id, page_id ORDER BY client_ts, event_id) AS o
  FROM (SELECT DISTINCT ON (event_id) * FROM ui_events)),
c AS (SELECT visitor_id, page_id, max(o) AS last_clear FROM e
      WHERE (kind = 'click' AND target = '{closer}') OR kind = 'load'
      GROUP BY visitor_id, page_id)
SELECT DISTINCT e.visitor_id, e.page_id, e.target_index AS dialog_index
FROM e LEFT JOIN c USING (visitor_id, page_id)
WHERE e.kind = 'click' AND e.target = '{opener}' AND e.target_index IS NOT NULL
  AND (c.last_clear IS NULL OR e.o > c.last_clear)
"""

OPEN_SERVICE_DIALOGS_SQL = _OPEN_DIALOGS_SQL.format(opener=SERVICE_OPEN, closer=SERVICE_CLOSE)
OPEN_PORTFOLIO_DIALOGS_SQL = _OPEN_DIALOGS_SQL.format(opener=PORTFOLIO_OPEN,
                                                      closer=PORTFOLIO_CLOSE)

MENU_STATE_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM ui_events),
r AS (
  SELECT visitor_id, page_id,
         arg_max(kind = 'click' AND target = 'nav-menu-btn', struct_pack(t := client_ts, i := event_id))
           AS last_open
  FROM e
  WHERE (kind = 'click' AND target IN ('nav-menu-btn', 'nav-close-btn', 'nav-link')) OR kind = 'load'
  GROUP BY visitor_id, page_id)
SELECT k.visitor_id, k.page_id, coalesce(r.last_open, false) AS menu_open
FROM (SELECT DISTINCT visitor_id, page_id FROM e) k LEFT JOIN r USING (visitor_id, page_id)
"""
