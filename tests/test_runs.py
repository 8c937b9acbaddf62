"""Tables kept as levelled runs: few runs, little rewriting, and nothing lost by a stop."""

import tempfile

import pytest
from pyspark.sql import functions as F

from folioscope.plans import activity, events, pages, settings
from folioscope.sources import read_table, runs
from tests.oracle import assert_same, data_dir, duck, spark_rows

SCHEMA = "key long, value long"


def newest(rows):
    return rows.groupBy("key").agg(F.max("value").alias("value"))


def new_store():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_runs_stay_few_and_hold_the_latest_values(spark, monkeypatch):
    monkeypatch.setattr(runs, "FANOUT", 3)
    store, expected = new_store(), {}
    for i in range(20):
        rows = [(key, i) for key in (i, i % 4)][:1 + (i % 4 != i)]
        expected |= dict(rows)
        runs.add_run(spark.createDataFrame(rows, SCHEMA), store, SCHEMA, newest)
    live = runs.live_runs(spark, store)
    assert [level for level, _ in live] == [2, 2, 0, 0]  # 20 is 202 in base 3
    assert dict(map(tuple, runs.read_runs(spark, store, SCHEMA, newest).collect())) == expected


JOBS = {
    "current pages": ("site_pages", pages.ingest_fetches, pages.read_current),
    "elements": ("site_pages", pages.refresh_elements, pages.read_elements),
    "settings": ("storage_writes", settings.merge_settings, settings.read_settings),
}


@pytest.mark.parametrize("job", JOBS)
def test_a_stopped_write_loses_nothing(spark, monkeypatch, job):
    """The second run stops when its rows are written but not yet named; it runs again later."""
    table, write, read = JOBS[job]
    raw = read_table(spark, data_dir("odd"), table)
    half = raw.where(F.pmod(F.xxhash64(raw.columns[0]), F.lit(2)) == 0)
    store, whole = f"{new_store()}/store", f"{new_store()}/store"
    write(spark, half, store)
    before = spark_rows(read(spark, store).drop("n_fetches"))

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(runs, "publish_runs", stop)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            write(spark, raw, store)
    assert spark_rows(read(spark, store).drop("n_fetches")) == before
    write(spark, raw, store)
    write(spark, raw, whole)
    assert spark_rows(read(spark, store)) == spark_rows(read(spark, whole))


def test_daily_activity_in_any_split_of_runs(spark, monkeypatch):
    """Late and redelivered events revise their own days; a run that stops half-way is made good by the next."""
    path = data_dir("odd")
    raw = read_table(spark, path, "ui_events")
    dialogs = events.paired_dialogs(pages.current_elements(spark, path), events.SERVICE | events.PORTFOLIO).cache()
    parts = [raw.where(F.pmod("event_id", F.lit(3)) == i) for i in range(3)]
    store, whole = new_store(), new_store()
    activity.publish_activity(spark, parts[2], dialogs, store)
    with monkeypatch.context() as patch:
        patch.setattr(activity, "add_run", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            activity.publish_activity(spark, parts[0], dialogs, store)
    activity.publish_activity(spark, parts[1].union(parts[2].limit(50)), dialogs, store)
    activity.publish_activity(spark, raw, dialogs, whole)
    found = activity.read_activity(spark, store)
    assert spark_rows(found) == spark_rows(activity.read_activity(spark, whole))
    assert_same(found.drop("n_dialog_opens"), duck(path), f"""
        SELECT site_id, event_date, count(*) AS n_events, count(*) FILTER (kind = 'load') AS n_loads,
               count(DISTINCT visitor_id) AS n_visitors, count(DISTINCT session_id) AS n_sessions,
               count(*) FILTER (kind = 'click' AND target = 'theme-btn') AS n_theme_clicks
        FROM ({events.CLEAN_EVENTS_SQL}) GROUP BY ALL""")
    opens = events.dialog_open_counts(spark, path).agg(F.sum("n_opens")).first()[0]
    assert found.agg(F.sum("n_dialog_opens")).first()[0] == opens > 0


def test_contact_rates_match_a_search_of_each_session(spark):
    path = data_dir("sf0.01")
    scrolls = {r.event_id for r in events.scroll_active_section(spark, path).where("lower(section_id) = 'contact'").collect()}
    by_id = {r.event_id: r for r in read_table(spark, path, "ui_events").collect()}
    at = lambda event_id: (by_id[event_id].client_ts, event_id)
    visit = lambda event_id: (by_id[event_id].session_id, by_id[event_id].site_id)
    contacts = {}
    for event_id in scrolls:
        contacts.setdefault(visit(event_id), []).append(at(event_id))
    expected = {}
    for kind, opens in (("service", events.service_dialog_opens), ("portfolio", events.portfolio_dialog_opens)):
        for r in opens(spark, path).where("dialog_pos is not null").collect():
            sessions = expected.setdefault((r.page_id, kind, r.dialog_pos), ({}))
            session = by_id[r.event_id].session_id
            sessions[session] = sessions.get(session, False) or any(c > at(r.event_id) for c in contacts.get(visit(r.event_id), []))
    found = {(r.page_id, r.kind, r.dialog_pos): (r.n_sessions, r.n_contact, r.contact_share)
             for r in activity.dialogs_leading_to_contact(spark, path).collect()}
    assert found == {key: (len(s), sum(s.values()), sum(s.values()) / len(s)) for key, s in expected.items()}
    assert any(n for _, n, _ in found.values())
