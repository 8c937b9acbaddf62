"""Generic DataFrame operators: elements, lookups, state and timelines."""

from folioscope.operators.elements import Step, explode_elements, has_class, select_elements
from folioscope.operators.lookups import (first_containing, pair_by_position, pair_within,
                                          range_lookup, threshold_flags)
from folioscope.operators.state import (active_set, hour_bucket, last_state, latest_value,
                                        overlay_saved, toggle_state)
from folioscope.operators.timeline import latest_before, sum_and_median, time_to_next

__all__ = [
    "Step", "explode_elements", "has_class", "select_elements",
    "first_containing", "pair_by_position", "pair_within", "range_lookup", "threshold_flags",
    "active_set", "hour_bucket", "last_state", "latest_value", "overlay_saved", "toggle_state",
    "latest_before", "sum_and_median", "time_to_next",
]
