"""Plan shape of the jobs: no Cartesian products, no unpartitioned windows, and
no Python evaluation outside the HTML tokenizer; projections reach the scans."""

import re

import pytest

from folioscope.plans import events, pages, settings, shared, visits
from tests.oracle import data_dir

JOBS = [
    events.scroll_active_section, events.section_scroll_counts, events.approx_visitors_per_section,
    events.header_scroll_flags, events.nav_link_click_targets, events.dialog_open_counts,
    pages.pair_service_dialogs, pages.resolve_section_links, pages.select_nav_links,
    visits.theme_toggle_state, visits.theme_state_per_event, visits.open_service_dialogs,
    visits.nav_menu_open_state, settings.restore_saved_theme, settings.theme_share_by_site,
    shared.shared_value_bands, shared.shared_click_toggle, shared.shared_pair_turns,
    shared.shared_customer_flags, shared.shared_h1_link_lookup,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # A window without partition keys would gather all rows in one partition.
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(events.header_scroll_flags(spark, data_dir("sf0.001")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"event_id", "scroll_y"}


def test_filters_reach_the_scan(spark):
    plan = _plan(events.scroll_active_section(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(kind,scroll\)", plan), plan
