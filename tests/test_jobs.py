"""Each job with a reference SQL statement agrees with it on the test tables.

Runs at sf0.01 and on the odd tables (nulls, repeated rows, repeated keys).
"""

import pytest

from folioscope.plans import activity, events, pages, settings, shared, visits
from folioscope.streaming import events as stream_events
from folioscope.streaming import state as stream_state
from tests.oracle import assert_same, duck, data_dir

CASES = [
    (pages.ingest_page_fetches, pages.CURRENT_PAGES_SQL),
    (pages.quarantine_page_fetches, pages.QUARANTINED_FETCHES_SQL),
    (events.ingest_ui_events, events.CLEAN_EVENTS_SQL),
    (events.quarantine_ui_events, events.QUARANTINED_EVENTS_SQL),
    (events.header_scroll_flags, events.HEADER_FLAGS_SQL),
    (events.viewport_breakpoint_flags, events.BREAKPOINT_FLAGS_SQL),
    (events.scroll_active_section, events.ACTIVE_SECTIONS_SQL),
    (events.section_scroll_counts, events.SCROLL_COUNTS_SQL),
    (events.session_scroll_depth, events.SCROLL_DEPTH_SQL),
    (events.theme_toggle_rate_by_device, events.TOGGLE_RATES_SQL),
    (settings.ingest_storage_writes, settings.CLEAN_WRITES_SQL),
    (settings.latest_storage_values, settings.LATEST_VALUES_SQL),
    (settings.merge_saved_settings, settings.SAVED_SETTINGS_SQL),
    (settings.restore_saved_theme, settings.RESTORE_THEME_SQL),
    (settings.theme_at_page_load, settings.LOAD_THEMES_SQL),
    (settings.theme_share_by_site, settings.DARK_SHARE_SQL),
    (settings.check_restored_theme, settings.RESTORED_THEME_SQL),
    (activity.section_reading_time, activity.READING_TIME_SQL),
    (visits.theme_toggle_state, visits.THEME_TOGGLE_SQL),
    (visits.theme_state_per_event, visits.THEME_STATE_SQL),
    (visits.open_service_dialogs, visits.OPEN_SERVICE_DIALOGS_SQL),
    (visits.open_portfolio_dialogs, visits.OPEN_PORTFOLIO_DIALOGS_SQL),
    (visits.nav_menu_open_state, visits.MENU_STATE_SQL),
    (shared.shared_value_bands, shared.VALUE_BANDS_SQL),
    (shared.shared_value_band_counts, shared.VALUE_BAND_COUNTS_SQL),
    (shared.shared_value_flags, shared.VALUE_FLAGS_SQL),
    (shared.shared_click_toggle, shared.CLICK_TOGGLE_SQL),
    (shared.shared_active_items, shared.ACTIVE_ITEMS_SQL),
    (shared.shared_latest_event, shared.LATEST_EVENT_SQL),
    (shared.shared_customer_flags, shared.CUSTOMER_FLAGS_SQL),
    (shared.shared_pair_turns, shared.PAIR_TURNS_SQL),
    (stream_events.ingest_ui_events_stream, events.CLEAN_EVENTS_SQL),
    (stream_events.header_scroll_flags_stream, events.HEADER_FLAGS_SQL),
    (stream_events.theme_at_page_load_stream, settings.LOAD_THEMES_SQL),
    (stream_events.scroll_active_section_stream, events.ACTIVE_SECTIONS_SQL),
    (stream_events.section_scroll_counts_stream, events.SCROLL_COUNTS_SQL),
    (stream_state.latest_storage_values_stream, settings.LATEST_VALUES_SQL),
    (stream_state.merge_saved_settings_stream, settings.SAVED_SETTINGS_SQL),
    (stream_state.shared_latest_event_stream, shared.LATEST_EVENT_SQL),
    (stream_state.open_service_dialogs_stream, visits.OPEN_SERVICE_DIALOGS_SQL),
    (stream_state.theme_toggle_state_stream, visits.THEME_TOGGLE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    path = data_dir(request.param)
    return path, duck(path)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, tables, job, sql):
    path, con = tables
    assert_same(job(spark, path), con, sql)
