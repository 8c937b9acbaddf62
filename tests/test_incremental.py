"""Jobs that keep stored tables: split runs, repeated runs and any order give one result."""

import datetime as dt
import pytest
from folioscope.sources.schemas import BY_NAME
import tempfile

from pyspark.sql import functions as F

from folioscope.plans import events, pages, settings
from folioscope.sources import read_table
from folioscope.sources.tables import read_stored
from tests.oracle import assert_same, data_dir, duck, spark_rows

SF = "sf0.01"


def _store():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _splits(df, n, seed):
    return df.randomSplit([1.0] * n, seed)


def test_page_fetches_in_split_runs(spark):
    path = data_dir(SF)
    raw = read_table(spark, path, "site_pages")
    store = _store()
    parts = _splits(raw, 3, 17)
    for part in [parts[2], parts[0], parts[1], parts[0]]:
        pages.ingest_fetches(spark, part, store)
    con = duck(path)
    assert_same(pages.read_current(spark, store), con, pages.CURRENT_PAGES_SQL)
    quarantine = read_stored(spark, f"{store}/quarantine", pages.FETCH_QUARANTINE_SCHEMA)
    assert_same(quarantine, con, pages.QUARANTINED_FETCHES_SQL)


def test_saved_settings_merge_any_order(spark):
    path = data_dir(SF)
    raw = read_table(spark, path, "storage_writes")
    target = f"{_store()}/settings"
    parts = _splits(raw, 4, 5)
    for part in [parts[3], parts[1], parts[1], parts[0], parts[2]]:
        settings.merge_settings(spark, part, target)
    assert_same(settings.read_settings(spark, target), duck(path), settings.SAVED_SETTINGS_SQL)


def test_event_ingest_twice_adds_nothing(spark):
    path = data_dir(SF)
    raw = read_table(spark, path, "ui_events")
    store = _store()
    a, b = _splits(raw, 2, 1)
    events.ingest_events(spark, a, store)
    events.ingest_events(spark, raw, store)
    events.ingest_events(spark, b, store)
    assert_same(events.read_clean_events(spark, store), duck(path), events.CLEAN_EVENTS_SQL)


def test_storage_write_log_twice_adds_nothing(spark):
    path = data_dir(SF)
    raw = read_table(spark, path, "storage_writes")
    store = _store()
    settings.ingest_writes(spark, raw, store)
    settings.ingest_writes(spark, raw, store)
    got = read_stored(spark, f"{store}/writes", settings.WRITE_LOG_SCHEMA)
    assert_same(got, duck(path), settings.CLEAN_WRITES_SQL)


def test_refresh_elements_replaces_changed_pages(spark):
    path = data_dir(SF)
    raw = read_table(spark, path, "site_pages")
    store = _store()
    # Older fetches first, then the rest: pages whose current fetch changes
    # must lose every row of the old fetch.
    first = raw.where(F.col("fetch_id") % 2 == 0)
    pages.refresh_elements(spark, first, store)
    before = pages.read_elements(spark, store).select("page_id", "fetch_id").distinct().count()
    pages.refresh_elements(spark, raw, store)
    pages.refresh_elements(spark, raw, store)
    stored = pages.read_elements(spark, store)
    current = pages.current_pages(raw)
    expected = pages.page_elements(current, carry=("fetch_id",)).select(
        "page_id", "fetch_id", *pages.ELEMENT_COLUMNS[1:])
    assert before > 0
    assert spark_rows(stored) == spark_rows(expected)


def test_approx_visitors_within_error(spark):
    path = data_dir(SF)
    exact = {(r.page_id, r.viewport_w, r.section_pos): r.n_visitors
             for r in events.section_scroll_counts(spark, path).collect()}
    est = {(r.page_id, r.viewport_w, r.section_pos): r.est_visitors
           for r in events.approx_visitors_per_section(spark, path).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        allowed = 1 if n < 20 else 0.05 * n
        assert abs(est[key] - n) <= allowed, (key, n, est[key])
        if n == 0:
            assert est[key] == 0


def test_empty_batches_leave_readable_tables(spark):
    path = data_dir(SF)
    store = _store()
    none = read_table(spark, path, "ui_events").limit(0)
    events.ingest_events(spark, none, store)
    assert events.read_clean_events(spark, store).count() == 0
    assert events.read_quarantined_events(spark, store).count() == 0
    pages.ingest_fetches(spark, read_table(spark, path, "site_pages").limit(0), store)
    assert pages.read_current(spark, store).count() == 0


@pytest.mark.parametrize("others", [0, 3])
def test_refresh_drops_elements_of_a_page_that_has_none_any_more(spark, others):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    row = lambda fetch, page, html: (fetch, page, 1, "u", at + dt.timedelta(hours=fetch), 200, html)
    first = [row(1, 1, "<p>old</p>")] + [row(10 + i, 10 + i, "<p>stays</p>") for i in range(others)]
    schema = BY_NAME["site_pages"]
    store = _store()
    pages.refresh_elements(spark, spark.createDataFrame(first, schema), store)
    pages.refresh_elements(spark, spark.createDataFrame([row(2, 1, "no tags here")], schema), store)
    left = pages.read_elements(spark, store).select("page_id").collect()
    assert sorted(r.page_id for r in left) == [10 + i for i in range(others)]
