"""Streams split into files, read in several runs with restarts, equal the batch jobs.

The input files are cut from the test tables in arrival order (or shuffled),
with redelivered copies of earlier rows added to a later file; each stream
runs twice from the same checkpoint, the second time after more files
arrived.
"""

import datetime as dt
import os
import random
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from folioscope.plans import events, pages, settings, shared, visits
from folioscope.sources import read_table, runs
from folioscope.sources.schemas import BY_NAME
from folioscope.streaming import events as stream_events
from folioscope.streaming import state as stream_state
from tests.oracle import assert_same, data_dir, duck, spark_rows

SF = "sf0.001"


def _write_parts(table, out_dir, n_parts, order, seed=None):
    rows = table.sort_by(order) if order else table
    size = -(-rows.num_rows // n_parts)
    parts = [rows.slice(i * size, size) for i in range(n_parts)]
    # Redeliver the first rows of the first part inside the last part.
    parts[-1] = __import__("pyarrow").concat_tables([parts[-1], parts[0].slice(0, 25)])
    if seed is not None:
        random.Random(seed).shuffle(parts)
    return parts


def _arrive(parts, out_dir, start, stop):
    for i in range(start, stop):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(parts[i], path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))


def _run_in_two_phases(name, order, runner, seed=None, n_parts=4):
    src = os.path.join(data_dir(SF), f"{name}.parquet")
    parts = _write_parts(pq.read_table(src), None, n_parts, order, seed)
    incoming = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _arrive(parts, incoming, 0, n_parts // 2)
    runner(incoming, store)
    _arrive(parts, incoming, n_parts // 2, n_parts)
    runner(incoming, store)
    return store


@pytest.fixture(scope="module")
def con():
    return duck(data_dir(SF))


def test_event_ingest_stream(spark, con):
    store = _run_in_two_phases("ui_events", [("received_ts", "ascending")],
                               lambda src, st: stream_events.run_event_ingest(
                                   spark, src, st, max_files_per_trigger=1))
    assert_same(events.read_clean_events(spark, store), con, events.CLEAN_EVENTS_SQL)
    quarantine = events.read_quarantined_events(spark, store)
    assert_same(quarantine, con, events.QUARANTINED_EVENTS_SQL)


def test_latest_storage_values_stream(spark, con):
    store = _run_in_two_phases("storage_writes", [("received_at", "ascending")],
                               lambda src, st: stream_state.run_latest_storage_values(
                                   spark, src, st, max_files_per_trigger=1))
    assert_same(stream_state.read_latest_storage_values(spark, store), con,
                settings.LATEST_VALUES_SQL)


def test_saved_settings_stream_any_order(spark, con):
    store = _run_in_two_phases("storage_writes", None,
                               lambda src, st: stream_state.run_saved_settings(
                                   spark, src, st, max_files_per_trigger=1), seed=11)
    assert_same(stream_state.read_saved_settings(spark, store), con, settings.SAVED_SETTINGS_SQL)


def test_latest_event_stream_reversed(spark, con):
    store = _run_in_two_phases("events", [("ts", "descending")],
                               lambda src, st: stream_state.run_latest_events(
                                   spark, src, st, max_files_per_trigger=1))
    assert_same(stream_state.read_latest_events(spark, store), con, shared.LATEST_EVENT_SQL)


def test_open_dialogs_stream_shuffled(spark, con):
    store = _run_in_two_phases("ui_events", None,
                               lambda src, st: stream_state.run_open_service_dialogs(
                                   spark, src, st, max_files_per_trigger=1), seed=3)
    assert_same(stream_state.read_open_service_dialogs(spark, store), con,
                visits.OPEN_SERVICE_DIALOGS_SQL)


def test_theme_state_stream_late_flips(spark, con):
    store = _run_in_two_phases("ui_events", None,
                               lambda src, st: stream_state.run_theme_toggle_state(
                                   spark, src, st, max_files_per_trigger=1), seed=5)
    assert_same(stream_state.read_theme_toggle_state(spark, store), con, visits.THEME_TOGGLE_SQL)


def test_scroll_counts_stream(spark, con):
    layouts = read_table(spark, data_dir(SF), "section_layouts")
    store = _run_in_two_phases("ui_events", None,
                               lambda src, st: stream_events.run_scroll_counts(
                                   spark, src, st, layouts, max_files_per_trigger=1), seed=9)
    assert_same(stream_events.read_scroll_counts(spark, store, layouts), con,
                events.SCROLL_COUNTS_SQL)


def test_per_event_streams(spark, con):
    layouts = read_table(spark, data_dir(SF), "section_layouts")
    order = [("received_ts", "ascending")]
    store = _run_in_two_phases("ui_events", order, lambda src, st: stream_events.run_header_flags(
        spark, src, st, max_files_per_trigger=1))
    assert_same(stream_events.read_sink(spark, store, stream_events.HEADER_SINK_SCHEMA),
                con, events.HEADER_FLAGS_SQL)
    store = _run_in_two_phases("ui_events", order, lambda src, st: stream_events.run_load_themes(
        spark, src, st, max_files_per_trigger=1))
    assert_same(stream_events.read_sink(spark, store, stream_events.LOAD_SINK_SCHEMA),
                con, settings.LOAD_THEMES_SQL)
    store = _run_in_two_phases("ui_events", order, lambda src, st: stream_events.run_active_sections(
        spark, src, st, layouts, max_files_per_trigger=1))
    assert_same(stream_events.read_sink(spark, store, stream_events.SECTION_SINK_SCHEMA),
                con, events.ACTIVE_SECTIONS_SQL)


def test_nav_link_stream_equals_batch(spark):
    path = data_dir(SF)
    layouts = read_table(spark, path, "section_layouts")
    links = pages.section_links(pages.current_elements(spark, path))
    store = _run_in_two_phases("ui_events", [("received_ts", "ascending")],
                               lambda src, st: stream_events.run_active_nav_links(
                                   spark, src, st, layouts, links, max_files_per_trigger=1))
    got = stream_events.read_sink(spark, store, stream_events.NAV_SINK_SCHEMA)
    assert spark_rows(got) == spark_rows(events.scroll_active_nav_link(spark, path))


def test_a_table_stored_as_a_folder_is_read_whole_and_old_files_count(spark):
    """The second file carries a date of weeks ago, as after a backfill."""
    rows = pq.read_table(os.path.join(data_dir(SF), "ui_events.parquet"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table, store = os.path.join(folder, "ui_events.parquet"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(table)
    half = rows.num_rows // 2
    for i, (part, age) in enumerate([(rows.slice(0, half), 0), (rows.slice(half), 40 * 86400)]):
        path = os.path.join(table, f"part-{i}.parquet")
        pq.write_table(part, path)
        os.utime(path, (time.time() - age,) * 2)
        stream_events.run_header_flags(spark, folder, store, glob="ui_events.parquet")
    found = stream_events.read_sink(spark, store, stream_events.HEADER_SINK_SCHEMA)
    assert spark_rows(found) == spark_rows(events.header_scroll_flags(spark, data_dir(SF)))


def test_open_dialogs_stream_takes_any_index(spark):
    """An open with index -1, invented for the test, is an open like others."""
    schema = BY_NAME["ui_events"]
    base = {f.name: None for f in schema.fields} | {"visitor_id": 1, "page_id": 1, "kind": "click", "target": "learn-more-btn"}
    at = lambda n: dt.datetime(2026, 3, 1, 0, n, tzinfo=dt.timezone.utc)
    rows = [base | {"event_id": i, "client_ts": at(i), "target_index": x} for i, x in enumerate((0, -1))]
    folder, store = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema).write.parquet(f"{folder}/t")
    stream_state.run_open_service_dialogs(spark, f"{folder}/t", store)
    assert {r.dialog_index for r in stream_state.read_open_service_dialogs(spark, store).collect()} == {0, -1}


@pytest.mark.parametrize("job", ["latest values", "theme", "counts"])
def test_a_batch_stopped_half_way_is_made_good(spark, con, job, monkeypatch):
    """The second batch fails after a part of its rows is written, and runs again later."""
    layouts = read_table(spark, data_dir(SF), "section_layouts")
    module, table, runner = {
        "latest values": (stream_state, "storage_writes", stream_state.run_latest_storage_values),
        "theme": (stream_state, "ui_events", stream_state.run_theme_toggle_state),
        "counts": (stream_events, "ui_events", lambda *a, **k: stream_events.run_scroll_counts(*a, layouts, **k)),
    }[job]
    append, calls = module.add_run, []

    def failing(rows, path, *rest):
        calls.append(path)
        if len(calls) == 3:
            append(rows.where("visitor_id % 2 = 0") if "visitor_id" in rows.columns else rows, path, *rest)
            raise RuntimeError("stopped for the test")
        append(rows, path, *rest)

    incoming, store = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    rows = pq.read_table(os.path.join(data_dir(SF), f"{table}.parquet"))
    _arrive(_write_parts(rows, None, 4, None, seed=2), incoming, 0, 4)
    monkeypatch.setattr(module, "add_run", failing)
    with pytest.raises(Exception, match="stopped for the test"):
        runner(spark, incoming, store, max_files_per_trigger=1)
    monkeypatch.setattr(module, "add_run", append)
    runner(spark, incoming, store, max_files_per_trigger=1)
    read, sql = {
        "latest values": (stream_state.read_latest_storage_values, settings.LATEST_VALUES_SQL),
        "theme": (stream_state.read_theme_toggle_state, visits.THEME_TOGGLE_SQL),
        "counts": (lambda *a: stream_events.read_scroll_counts(*a, layouts), events.SCROLL_COUNTS_SQL),
    }[job]
    assert_same(read(spark, store), con, sql)


def test_merged_runs_give_the_same_result(spark, con, monkeypatch):
    """Runs are merged from the second batch on, as in a long-running stream."""
    monkeypatch.setattr(runs, "FANOUT", 2)
    layouts = read_table(spark, data_dir(SF), "section_layouts")
    store = _run_in_two_phases("ui_events", None, lambda src, st: stream_state.run_theme_toggle_state(
        spark, src, st, max_files_per_trigger=1), seed=6)
    assert_same(stream_state.read_theme_toggle_state(spark, store), con, visits.THEME_TOGGLE_SQL)
    assert runs.live_runs(spark, f"{store}/sink")[0][0] == 2
    store = _run_in_two_phases("ui_events", None, lambda src, st: stream_events.run_scroll_counts(
        spark, src, st, layouts, max_files_per_trigger=1), seed=6)
    assert_same(stream_events.read_scroll_counts(spark, store, layouts), con, events.SCROLL_COUNTS_SQL)
