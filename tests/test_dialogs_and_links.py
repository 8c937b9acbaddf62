"""Dialog opens, active links and JSON fields on small cases worked out by hand."""

from pyspark.sql import functions as F

from folioscope.functions.columns import json_string_field
from folioscope.plans import events

EVENTS = "event_id long, visitor_id long, page_id long, kind string, target string, target_index int"
PAIRS = "page_id long, target string, idx int, dialog_pos int, dialog_title string"


def test_dialog_opens_and_their_counts(spark):
    click = lambda i, visitor, index, target="learn-more-btn": (i, visitor, 1, "click", target, index)
    rows = [click(1, 7, 0), click(1, 7, 0), click(2, 8, 0), click(3, 7, None), click(4, 7, 9), click(5, 7, 1),
            click(6, 7, 0, "img-card")]
    pairs = [(1, "learn-more-btn", 0, 20, "A"), (1, "learn-more-btn", 1, None, None), (1, "img-card", 0, 30, "B")]
    opens = events.dialog_opens(spark.createDataFrame(rows, EVENTS), spark.createDataFrame(pairs, PAIRS))
    assert {(r.event_id, r.dialog_pos, r.dialog_title) for r in opens.collect()} == {
        (1, 20, "A"), (2, 20, "A"), (3, None, None), (4, None, None), (5, None, None), (6, 30, "B")}
    assert {tuple(r) for r in events.open_counts(opens).collect()} == {
        (1, "service", 20, "A", 2, 2), (1, "portfolio", 30, "B", 1, 1)}


def test_two_sections_sharing_a_link_highlight_it_once(spark):
    matches = spark.createDataFrame([(1, 5, 3, "b"), (1, 5, 2, "a"), (2, 5, 4, None), (3, 5, 6, "c")],
                                    "event_id long, page_id long, section_pos int, section_id string")
    links = spark.createDataFrame([(5, "a", 11, "#ab"), (5, "b", 11, "#ab"), (5, "c", None, None)],
                                  "page_id long, section_id string, link_pos int, href string")
    assert [tuple(r) for r in events.active_nav_links(matches, links).collect()] == [(1, 5, 11, "#ab", "a")]


def test_json_followed_by_text_is_invalid(spark):
    texts = ['{"t":"dark"}', ' {"t":"dark"} ', '{"t":"dark"}x', '{"t":"dark"}{}', '{"t":"dark"},{}', '{"t":1}', "", None,
             '{"t":"dark"}]', '{"t":"dark"}],[1', '{"t":"dark"}]]', '{"t":"dark"},']
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = {r.i: r.v for r in rows.select("i", json_string_field(F.col("text"), "t").alias("v")).collect()}
    assert [found[i] for i in range(len(texts))] == ["dark", "dark"] + [None] * 10
