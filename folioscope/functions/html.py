"""Per-page HTML tokenizing: the one step of the library that runs in Python.

``page_elements(html)`` turns one page into a list of element records in
document order. It uses the standard library tokenizer (script and style
bodies are raw text, comments are skipped, entities are decoded) and builds
the nesting with a small stack:

* an end tag closes the nearest open element of its name and everything
  opened inside it; an end tag with no open match is ignored;
* void elements are leaves; a slash at the end of another tag means nothing;
* unknown declarations such as ``<![x]>`` are skipped like comments;
* a new ``p`` closes an open ``p``; a new ``li`` closes an open ``li`` of the
  same list (the search stops at the nearest ``ul`` or ``ol``);
* end of input closes everything; no implied elements are inserted.

Each record is ``(pos, last_pos, tag, attrs, classes, text)`` where ``pos``
is the 0-based preorder position, ``last_pos`` the position of the last
descendant, ``attrs`` a list of ``(name, value)`` pairs (first wins on
repeated names), ``classes`` the white-space separated tokens of the class
attribute and ``text`` the element's own text pieces joined in order.
"""

from __future__ import annotations

from collections import defaultdict
from html import unescape
from html.parser import HTMLParser

# Elements that never have content (leaves whatever follows them).
VOID_TAGS = frozenset({"br", "img", "input", "link", "meta", "hr"})

# Elements that bound the search for an open li closed by a new li.
LIST_TAGS = ("ul", "ol")


class _ElementBuilder(HTMLParser):
    """Builds the nesting in time proportional to the page, however broken its markup."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags: list[str] = []
        self.attrs: list[list[tuple[str, str]]] = []
        self.classes: list[list[str]] = []
        self.texts: list[list[str]] = []
        self.last: list[int] = []
        self.stack: list[int] = []
        # Depths in the stack of the open elements of each tag.
        self.open: defaultdict[str, list[int]] = defaultdict(list)
        # Openings of comments and sections that nothing closes any more.
        self.never_closed: set[str] = set()

    def read(self, html: str) -> None:
        # After the last > no tag or comment can end: the rest is text.
        end = html.rfind(">") + 1
        self.feed(html[:end])
        self.close()
        if not self.cdata_elem:
            self.handle_data(unescape(html[end:]))
        self._close_through(0)

    def _close_through(self, depth: int) -> None:
        # Close stack[depth:] and give each closed element its final span.
        end = len(self.tags) - 1
        for pos in self.stack[depth:]:
            self.last[pos] = end
            self.open[self.tags[pos]].pop()
        del self.stack[depth:]

    def _innermost(self, tag: str) -> int:
        depths = self.open[tag]
        return depths[-1] if depths else -1

    def _open(self, tag: str, raw_attrs) -> None:
        if tag == "p" and self.open["p"]:
            self._close_through(self._innermost("p"))
        elif tag == "li" and self._innermost("li") > max(map(self._innermost, LIST_TAGS)):
            self._close_through(self._innermost("li"))
        seen: dict[str, str] = {}
        for name, value in raw_attrs:
            if name not in seen:
                seen[name] = "" if value is None else value
        pos = len(self.tags)
        self.tags.append(tag)
        self.attrs.append(list(seen.items()))
        self.classes.append(seen.get("class", "").split())
        self.texts.append([])
        self.last.append(pos)
        if tag not in VOID_TAGS:
            self.open[tag].append(len(self.stack))
            self.stack.append(pos)

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs)

    def _unless_in_vain(self, opening: str, parse, i: int, report: int) -> int:
        if opening in self.never_closed:
            return -1
        end = parse(i, report)
        if end < 0:
            self.never_closed.add(opening)
        return end

    def parse_comment(self, i, report=1):
        return self._unless_in_vain("<!--", super().parse_comment, i, report)

    def parse_marked_section(self, i, report=1):
        opening = self.rawdata[i:i + 5].lower()  # tells the kinds of sections apart
        try:
            return self._unless_in_vain(opening, super().parse_marked_section, i, report)
        except AssertionError:
            # The tokenizer knows few section names and refuses the others.
            return self.parse_bogus_comment(i, 0)

    def handle_endtag(self, tag):
        if self.open[tag]:
            self._close_through(self._innermost(tag))

    def handle_data(self, data):
        if self.stack:
            self.texts[self.stack[-1]].append(data)


def page_elements(html: str | None) -> list[tuple]:
    """Element records of one page, in document order (empty for no html)."""
    if not html:
        return []
    builder = _ElementBuilder()
    builder.read(html)
    return [
        (pos, builder.last[pos], builder.tags[pos], builder.attrs[pos],
         builder.classes[pos], "".join(builder.texts[pos]))
        for pos in range(len(builder.tags))
    ]
