"""Element table and selections on small hand-written pages.

All pages and events here are made up for the tests.
"""

import pyarrow as pa
from pyspark.sql import functions as F

from folioscope.functions.html import page_elements
from folioscope.operators import Step, elements as element_table, explode_elements, select_elements
from folioscope.plans import pages as page_jobs
from folioscope.plans import shared as shared_jobs


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, html string")


def test_explode_matches_tokenizer_and_skips_empty(spark):
    pages = _pages(spark, [(1, "<section><div><p>x</section><p>y"), (2, None), (3, "")])
    rows = explode_elements(pages).orderBy("page_id", "pos").collect()
    assert [(r.page_id, r.tag, r.pos, r.last_pos) for r in rows] == [
        (1, "section", 0, 2), (1, "div", 1, 2), (1, "p", 2, 2), (1, "p", 3, 3)]
    assert rows[2].text == "x"


def test_elements_leave_in_small_batches_however_many_pages_arrive():
    htmls = ["<p>" + "<b class='x'>word</b>" * (row % 7) * 100 for row in range(1000)] + [None, "", "no markup"]
    pages = pa.RecordBatch.from_pydict({"page_id": range(len(htmls)), "html": pa.array(htmls)})
    batches = list(element_table._tokenize_batches(["page_id"], "html")([pages]))
    largest = max(len(html or "") for html in htmls)
    for batch in batches:
        read = sum(len(htmls[page]) for page in set(batch["page_id"].to_pylist()))
        assert read < element_table.CHARS_PER_BATCH + largest
    assert [(row["page_id"], row["pos"], row["last_pos"], row["tag"], row["attrs"], row["classes"], row["text"])
            for batch in batches for row in batch.to_pylist()] == [
        (page, *record) for page, html in enumerate(htmls) for record in page_elements(html)]


def test_class_tokens_match_whole(spark):
    pages = _pages(spark, [(1, '<div class="card wide">a</div><div class="card-box">b</div>'
                              '<div class="Card">c</div>')])
    got = select_elements(explode_elements(pages), Step(class_token="card")).collect()
    assert [r.text for r in got] == ["a"]


def test_descendant_step_keeps_each_link_once(spark):
    html = ('<nav><nav><a href="#in">x</a></nav></nav><a href="#out">y</a>'
            '<div class="nav-items"><a href="#n">z</a></div><div class="nav-items-x"><a>w</a></div>')
    elements = explode_elements(_pages(spark, [(7, html)]))
    links = shared_jobs.nav_links(elements).collect()
    assert [(r.pos, r.href) for r in links] == [(2, "#in")]
    blocks = page_jobs.nav_links(elements).collect()
    assert [(r.href, r.text) for r in blocks] == [("#n", "z")]


def test_first_match_per_page(spark):
    pages = _pages(spark, [(1, '<i class="theme-btn"></i><b class="theme-btn x"></b>'),
                           (2, "<p>none</p>")])
    got = page_jobs.theme_buttons(explode_elements(pages)).collect()
    assert [(r.page_id, r.pos, r.tag) for r in got] == [(1, 0, "i")]


def test_dialog_pairs_titles_and_surplus(spark):
    # Three triggers, two dialogs; the second dialog has no h3 of its own
    # (the h3 after it lies outside its span).
    html = ('<button class="learn-more-btn">1</button><button class="learn-more-btn">2</button>'
            '<button class="learn-more-btn">3</button>'
            '<div class="service-modal"><div><h3>First</h3><h3>Second</h3></div></div>'
            '<div class="service-modal"><p>no title</p></div><h3>outside</h3>')
    elements = explode_elements(_pages(spark, [(1, html)]))
    got = page_jobs.dialog_pairs(elements, "learn-more-btn", "service-modal").orderBy("idx").collect()
    assert [(r.idx, r.trigger_pos, r.dialog_title) for r in got] == [
        (0, 0, "First"), (1, 1, None), (2, 2, None)]
    assert got[2].dialog_pos is None


def test_section_links_substring_first_wins(spark):
    html = ('<div class="nav-items"><a href="#about-us">a</a><a href="#about">b</a>'
            '<a>no href</a></div><section id="about"></section><section id="About"></section>'
            '<section id="a.out"></section><section></section><section id=""></section>')
    elements = explode_elements(_pages(spark, [(1, html)]))
    got = {r.section_id: (r.link_pos, r.href, r.n_matches)
           for r in page_jobs.section_links(elements).collect()}
    assert got == {"about": (1, "#about-us", 2), "About": (None, None, 0),
                   "a.out": (None, None, 0)}


def test_sections_and_layout_mismatch(spark):
    html = '<section id="home"></section><section></section><section id="Work"></section>'
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    elements = explode_elements(pages)
    secs = page_jobs.sections(elements).orderBy("pos").collect()
    assert [(r.section_pos, r.section_id) for r in secs] == [(0, "home"), (1, None), (2, "Work")]
    layouts = spark.createDataFrame(
        [(1, 390, 0, "home"), (1, 390, 1, None), (1, 390, 2, "work"), (1, 390, 3, None),
         (2, 390, 0, "x")],
        "page_id long, viewport_w int, section_pos int, section_id string")
    got = page_jobs.layout_mismatches(layouts, pages.select("page_id"), elements).collect()
    assert sorted((r.section_pos, r.layout_section_id, r.markup_section_id) for r in got) == [
        (2, "work", "Work"), (3, None, None)]


def test_dialog_count_mismatches(spark):
    html = ('<div class="img-card"></div><div class="img-card"></div>'
            '<div class="portfolio-model"></div><div class="learn-more-btn"></div>'
            '<div class="service-modal"></div>')
    elements = explode_elements(_pages(spark, [(1, html), (2, "<p>plain</p>")]))
    got = page_jobs.dialog_count_mismatches(elements).collect()
    assert [(r.page_id, r.kind, r.n_triggers, r.n_dialogs) for r in got] == [(1, "portfolio", 2, 1)]


def test_h1_words_split_on_space_only(spark):
    html = ('<h1>Go&amp;Home  now\tx</h1><nav><a href="/Go&Home">1</a><a href="/now">2</a>'
            '<a href="/now/x">3</a></nav>')
    elements = explode_elements(_pages(spark, [(1, html)]))
    got = {r.needle: (r.link_pos, r.n_matches) for r in shared_jobs.h1_link_lookup(elements).collect()}
    assert got == {"Go&Home": (2, 1), "now\tx": (None, 0)}


def test_select_chain_of_three(spark):
    html = '<ul class="a"><li><b>1</b></li></ul><li><b>2</b></li>'
    elements = explode_elements(_pages(spark, [(1, html)]))
    got = select_elements(elements, Step(class_token="a"), Step(tag="li"), Step(tag="b"))
    assert [r.text for r in got.collect()] == ["1"]
    assert got.where(F.col("tag") != "b").count() == 0


def test_nav_click_targets(spark):
    from folioscope.plans import events as event_jobs
    html = '<section id="home"></section><section id="Blog"></section><section id="home"></section>'
    elements = explode_elements(_pages(spark, [(1, html)]))
    # Made-up click events for the test.
    clicks = spark.createDataFrame(
        [(1, 9, 1, "click", "nav-link", '{"href": "#home"}'),
         (1, 9, 1, "click", "nav-link", '{"href": "#home"}'),
         (2, 9, 1, "click", "nav-link", '{"href": "index.html#Blog"}'),
         (3, 9, 1, "click", "nav-link", '{"href": "#blog"}'),
         (4, 9, 1, "click", "nav-link", '{"href": "/about"}'),
         (5, 9, 1, "click", "nav-link", "{bad json"),
         (6, 9, 1, "click", "theme-btn", None)],
        "event_id long, visitor_id long, page_id long, kind string, target string, props string")
    got = {r.event_id: (r.fragment, r.section_pos, r.resolved) for r in
           event_jobs.nav_click_targets(clicks, page_jobs.sections(elements)).collect()}
    assert got == {1: ("home", 0, True), 2: ("Blog", 1, True), 3: ("blog", None, False),
                   4: (None, None, False), 5: (None, None, False)}
