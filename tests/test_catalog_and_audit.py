"""Catalogue, page changes, word index and page audit, on small pages made up for the test."""

import datetime as dt
import math
import tempfile
import unicodedata

import pytest

from folioscope.functions.html import page_elements
from folioscope.plans import audit, pages
from folioscope.sources import read_table
from folioscope.sources.schemas import BY_NAME

PAGE = """<header class=navigation><div class="nav-items"><a href="#top">t</a><a href="#TOP">t</a><a href="#gone">g</a>
<a href="#">h</a><a href="x.html#off">o</a><a href="#work">w</a></div><b class="nav-menu-btn nav-close-btn"></b></header>
<section id=work><div class=learn-more-btn></div><div class=learn-more-btn></div>
<div class="service-modal portfolio-model"><h3>Web \n\f design</h3><div><p>First</p></div><p>Second</p></div>
<div class=service-modal></div></section><h3>outside</h3>
<section class="wide skills"><ul><li>Dance <b>and</b> song <i> 080% </i></li><li>90%</li><li>x 101%</li><li>x 5 %</li><li>y5%</li>
<li>outer 7%<ul><li>inner 8%</li><li>inner 8%</li></ul></li></ul></section>
<section id=""><li>not a skill 50%</li></section><section id=hidden></section>"""


def site(spark, *rows):
    """A folder with these fetches of pages: page, html, status."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, page, 10 * page, "u", at + dt.timedelta(hours=i), status, html) for i, (page, html, status) in enumerate(rows)]
    spark.createDataFrame(rows, BY_NAME["site_pages"]).write.parquet(f"{folder}/site_pages.parquet")
    return folder


def plain_catalog(html):
    """The catalogue of one page, searching the list of its elements for each entry."""
    rows = page_elements(html)
    tidy = lambda text: " ".join(w for w in text.translate({9: " ", 10: " ", 12: " ", 13: " "}).split(" ") if w)
    out = []
    for pos, last, tag, _, classes, _ in rows:
        below = rows[pos + 1:last + 1]
        for kind, token in (("service", "service-modal"), ("portfolio", "portfolio-model")):
            if token in classes:
                first = lambda name: next((tidy(r[5]) for r in below if r[2] == name), None)
                out.append((kind, pos, first("h3"), first("p"), None))
        in_skills = any(r[2] == "section" and "skills" in r[4] and r[0] < pos <= r[1] for r in rows)
        words = tidy(" ".join(r[5] for r in rows[pos:last + 1])).split(" ")
        rating = words[-1][:-1]
        if (tag == "li" and in_skills and all(r[2] != "li" for r in below) and words[-1].endswith("%")
                and rating.isascii() and rating.isdigit() and int(rating) <= 100):
            out.append(("skill", pos, " ".join(words[:-1]), None, int(rating)))
    return out


def test_all_kinds_of_faults(spark):
    found = audit.audit_page_controls(spark, site(spark, (1, PAGE, 200), (2, "no tags", 200), (3, "gone", 404)))
    faults = sorted((r.page_id, r.fault, r.subject or "") for r in found.collect())
    assert all(r.site_id == 10 * r.page_id and (r.pos is None) == (r.fault == "missing_control") for r in found.collect())
    assert faults == sorted([
        (1, "missing_control", "scrollToTop-btn"), (1, "missing_control", "theme-btn"), (1, "no_link", ""), (1, "no_link", ""),
        (1, "no_link", "hidden"), (1, "no_target", "#gone"),
        *[(2, "missing_control", name) for name in (audit.HEADER, *audit.CONTROL_CLASSES)]])


def test_a_trigger_without_dialog_is_a_fault(spark):
    html = "<i class=img-card></i><i class=img-card></i><i class=portfolio-model></i><i class=learn-more-btn></i>"
    found = audit.audit_page_controls(spark, site(spark, (1, html, 200))).where("fault = 'no_dialog'")
    assert sorted((r.subject, r.pos) for r in found.collect()) == [("img-card", 1), ("learn-more-btn", 3)]


def test_layouts_to_measure(spark):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    folder = site(spark, (1, "<section id=a></section><section></section>", 200), (2, "no sections", 200), (3, "x", 500))
    layouts = [(1, 390, 0, "a"), (1, 390, 1, None), (1, 390, 1, None), (1, 768, 0, "a"), (1, 768, 1, ""), (2, 768, 0, "a")]
    spark.createDataFrame([(*r, 0.0, 1.0, at) for r in layouts], BY_NAME["section_layouts"]).write.parquet(f"{folder}/section_layouts.parquet")
    blank = {f.name: None for f in BY_NAME["ui_events"].fields}
    scrolls = [(1, 390, 1), (1, 768, 1), (1, 768, 1), (1, 768, 2), (1, 1024, 1), (2, 390, 1), (2, 768, 1), (3, 390, 1), (1, None, 1)]
    rows = [blank | {"event_id": i, "kind": "scroll", "client_ts": at, "scroll_y": 1.0, "page_id": p, "viewport_w": w, "visitor_id": v}
            for i, (p, w, v) in enumerate(scrolls)]
    spark.createDataFrame([tuple(r.values()) for r in [*rows, rows[4]]], BY_NAME["ui_events"]).write.parquet(f"{folder}/ui_events.parquet")
    assert sorted(map(tuple, audit.plan_layout_measurements(spark, folder).collect())) == [
        (1, 768, "mismatch", 3, 2), (1, 1024, "missing", 1, 1), (2, 768, "mismatch", 1, 1)]
