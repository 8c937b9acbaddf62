"""The per-page tokenizer: nesting rules, raw text, entities and attributes.

All markup here, broken markup included, is made up for the tests.
"""

import time

import pytest

from folioscope.functions.html import page_elements


def spans(html):
    return [(tag, pos, last) for pos, last, tag, *_ in page_elements(html)]


def test_end_tag_closes_everything_opened_inside():
    assert spans("<section><div><p>x</section><p>y") == [
        ("section", 0, 2), ("div", 1, 2), ("p", 2, 2), ("p", 3, 3)]


def test_script_and_comment_are_not_markup():
    rows = page_elements('<script>t="<p>"</script><!-- <a> -->')
    assert [r[2] for r in rows] == ["script"]
    assert rows[0][5] == 't="<p>"'


def test_script_holding_end_tag_text():
    rows = page_elements('<div><script>var t="</p>";</script><p>a</div>')
    assert [r[2] for r in rows] == ["div", "script", "p"]
    assert rows[0][1] == 2


def test_entities_and_empty_input():
    assert page_elements("<p>a &amp; b")[0][5] == "a & b"
    assert page_elements(None) == []
    assert page_elements("") == []


def test_new_p_closes_open_p_and_li_closes_li_of_same_list():
    assert spans("<p>a<p>b") == [("p", 0, 0), ("p", 1, 1)]
    assert spans("<ul><li>a <b>x<li>b</ul>") == [
        ("ul", 0, 3), ("li", 1, 2), ("b", 2, 2), ("li", 3, 3)]
    # A nested list keeps the outer li open.
    assert spans("<ul><li>a<ul><li>b</ul><li>c</ul>") == [
        ("ul", 0, 4), ("li", 1, 3), ("ul", 2, 3), ("li", 3, 3), ("li", 4, 4)]


def test_stray_end_tags_and_void_elements():
    assert spans("</div><div><br><img src=x>t</span></div>") == [
        ("div", 0, 2), ("br", 1, 1), ("img", 2, 2)]


def test_attributes_classes_and_case():
    rows = page_elements('<DIV CLASS="  img-card   wide " id=A class="x" title="a&amp;b" hidden>t</DIV>')
    pos, last, tag, attrs, classes, text = rows[0]
    assert tag == "div"
    assert dict(attrs) == {"class": "  img-card   wide ", "id": "A", "title": "a&b", "hidden": ""}
    assert classes == ["img-card", "wide"]
    assert text == "t"


def test_own_text_excludes_descendants():
    rows = page_elements("<div>a<span>b</span>c</div>")
    assert rows[0][5] == "ac"
    assert rows[1][5] == "b"


def test_unclosed_elements_end_at_end_of_input():
    assert spans("<html><body><div><b>x") == [
        ("html", 0, 3), ("body", 1, 3), ("div", 2, 3), ("b", 3, 3)]


@pytest.mark.parametrize("odd", ["<![foo[x]]>", "<![ y>", "<![if IE]>", "<![CDATA[x]]>", "<!x>", "<!>"])
def test_odd_declarations_are_skipped(odd):
    assert [r[2] for r in page_elements(f"<div>{odd}<b>x</b></div>")] == ["div", "b"]


@pytest.mark.parametrize("end", range(0, 60, 3))
def test_cut_off_markup_never_fails(end):
    page_elements("<div><![foo[x]]><![ y><!-- c --><a href='x<![z'>t</a><br/>"[:end])


def test_a_slash_closes_void_elements_only():
    rows = page_elements("<div/>text<br/></div>")
    assert [(r[2], r[1], r[5]) for r in rows] == [("div", 1, "text"), ("br", 1, "")]


@pytest.mark.parametrize("page", [
    lambda n: "<div>" * n + "</x>" * n, lambda n: "<a " * n, lambda n: "<p>x<!-- " * n + ">", lambda n: "<ul><li>" * n + "</p>" * n,
    lambda n: "<![if a>" * n], ids=["stray end tags", "unclosed tags", "unclosed comments", "nested lists", "unclosed sections"])
def test_time_grows_with_the_page_however_broken(page):
    def seconds(n):
        start = time.process_time()
        page_elements(page(n))
        return time.process_time() - start

    assert min(seconds(40_000) for _ in range(3)) < 3 * min(seconds(20_000) for _ in range(3)) + 0.1


def test_text_after_the_last_tag():
    assert page_elements("<p>a<b x='>'>b</b> &amp; <i c")[0][5] == "a & <i c"
