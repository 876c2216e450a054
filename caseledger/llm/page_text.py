"""Main text of web pages, by markup and by differences between neighbouring pages.

Pages are sorted by host and URL path, and each is compared with its neighbour
in that order: their lines are aligned by a longest common subsequence, and
what both have is the site's frame, not the page's text. Where a page marks its
article, the article's lines are kept even if a neighbour quotes them, and the
frame around it goes; scripts, menus, adverts and the like always go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never text of the article.
_DROPPED = {"script", "style", "nav", "footer", "aside", "form", "noscript", "template", "iframe", "svg", "button", "select",
            "textarea", "dialog", "head", "object", "video", "audio", "canvas", "menu"}
_MAIN = {"article", "main"}
#: Elements that begin and end a line of text.
_BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
           "figure", "footer", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "nav", "ol", "p", "pre",
           "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
#: Elements whose end tag may be left out: what begins after them, and the elements that hold them.
_ENDED_BY = {
    "p": (_BLOCKS | {"aside", "dialog", "form", "menu"}, {"button", "object", "template"}),
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th", "tr", "tbody", "tfoot"}, {"table"}), "th": ({"td", "th", "tr", "tbody", "tfoot"}, {"table"}),
    "tr": ({"tr", "tbody", "tfoot"}, {"table"}), "thead": ({"tbody", "tfoot"}, {"table"}), "tbody": ({"tbody", "tfoot"}, {"table"}),
    "tfoot": ({"tbody"}, {"table"}), "caption": ({"colgroup", "thead", "tbody", "tfoot", "tr"}, {"table"}),
}
#: All that a page's head may hold; anything else begins its body.
_IN_HEAD = {"base", "basefont", "bgsound", "head", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Class, id or role names of what surrounds an article; a name counts alone or before a hyphen or underscore.
_FRAME = re.compile(r"(?:^|\s)(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promo|banner|cookies?|notices?|alert|consent|comments?|replies|"
                    r"respond|disqus|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|site-header|share|social|related|"
                    r"newsletter|subscribe|subscription|popup|modal|complementary|contentinfo|search)(?=$|[\s_-])"
                    r"|[_-](?:comments|share)(?=$|\s)", re.IGNORECASE)
#: Those of them that never hold the article.
_REPLIES = re.compile(r"(?:^|[\s_-])(?:comments?|replies|respond|disqus)(?=$|[\s_-])", re.IGNORECASE)


class _Lines(HTMLParser):
    """Collects a page's lines, each with whether it stands in a marked article.

    Elements are numbered by their start tags; those in ``spared`` aren't dropped for a name or for being a form.
    """

    def __init__(self, spared: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.spared, self.number = spared, 0
        self.wrapper = 0  # the dropped element, if it may be a wrapper of the article
        self.hidden: dict[int, tuple[bool, int]] = {}  # such elements: whether an article is in them, and how much text
        self.lines: list[tuple[bool, str]] = []
        self.text: list[str] = []
        self.main = 0
        self.around: list[str] = []  # open elements outside the dropped one
        self.dropped: list[str] = []  # the dropped element and those open in it

    def _end_line(self):
        if self.text:
            line = " ".join("".join(self.text).split())
            self.text.clear()
            if line:
                self.lines.append((self.main > 0, line))

    def _hide(self, marked: bool, size: int):
        if self.wrapper:
            before = self.hidden.get(self.wrapper, (False, 0))
            self.hidden[self.wrapper] = before[0] or marked, before[1] + size

    def handle_starttag(self, tag, attrs):
        self.number += 1
        if self.dropped:
            if not self._ends_dropped(tag):
                if tag not in _VOID:
                    self.dropped.append(tag)
                    self._hide(tag in _MAIN, 0)
                return
            self.dropped.clear()
        if tag in _BLOCKS:
            self._end_line()
        elif tag == "br":
            self.text.append(" ")
        if tag in _VOID:
            return
        names = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
        by_name = tag not in ("html", "body") and _FRAME.search(names)
        always = tag in _DROPPED - {"form"} or tag == "header" and not self.main
        if always or (tag == "form" or by_name) and self.number not in self.spared:
            self.dropped.append(tag)
            self.wrapper = 0 if always or self.main or _REPLIES.search(names) else self.number
            self._hide(tag in _MAIN, 0)
            return
        if tag in _MAIN:
            self.main += 1
        if tag != "p":  # the next block ends it
            self.around.append(tag)

    def _ends_dropped(self, tag):
        """Whether the dropped element, without an end tag of its own, ends where ``tag`` begins."""
        first, *inside = self.dropped
        if first == "head":
            return not inside and tag not in _IN_HEAD
        followers, holders = _ENDED_BY.get(first, ((), ()))
        return tag in followers and not holders.intersection(inside)

    def _closes_around(self, tag):
        """Whether the end tag belongs to a block around the dropped element, which then ends with it."""
        holders = _ENDED_BY.get(tag, ((), ()))[1]
        return tag in _BLOCKS - {"p", "body", "html"} | _DROPPED and tag in self.around and self.dropped[0] not in holders

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.dropped:
            if tag in self.dropped:
                while self.dropped.pop() != tag:
                    pass
                return
            if not self._closes_around(tag):
                return
            self.dropped.clear()
        if tag in self.around:
            if tag in _BLOCKS:
                while self.around.pop() != tag:
                    pass
            else:
                self.around.remove(tag)
        if tag in _BLOCKS:
            self._end_line()
        if tag in _MAIN:
            self.main = max(0, self.main - 1)

    def handle_data(self, data):
        if self.dropped == ["head"] and data.strip():
            self.dropped.clear()
        if not self.dropped:
            self.text.append(data)
        elif self.wrapper and self.dropped[-1] not in _DROPPED - {"form"}:
            self._hide(False, len(data.strip()))


def lines_of(html: str | None) -> list[tuple[bool, str]]:
    """A page's lines in order, each with whether it stands in a marked article.

    A name such as ``menu-closed``, or a form, can also wrap the whole page. So
    where no marked article is left, the dropped elements that hold one are
    kept after all, and where no line is left, the one with the most text.
    """
    spared: frozenset[int] = frozenset()
    while True:
        parser = _Lines(spared)
        parser.feed(html or "")
        parser.close()
        parser._end_line()
        wrappers = [] if any(marked for marked, _ in parser.lines) else [n for n, (marked, _) in parser.hidden.items() if marked]
        if not wrappers and not parser.lines:
            wrappers = [n for n, (_, size) in parser.hidden.items() if size and size == max(s for _, s in parser.hidden.values())][:1]
        if not wrappers:
            return parser.lines
        spared |= frozenset(wrappers)


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence with ``b``.

    A row of the usual table is one integer, whose zero bits mark where the
    length grows, so time and memory are a bit per pair of lines.
    """
    where: dict[str, int] = {}
    for j, line in enumerate(b):
        where[line] = where.get(line, 0) | 1 << j
    row, full, rows = (1 << len(b)) - 1, (1 << len(b)) - 1, []
    for line in a:
        both = row & where.get(line, 0)
        row = (row + both | row - both) & full
        rows.append(row)
    found, i, j = set(), len(a), len(b)
    while i and j:
        if rows[i - 1] >> j - 1 & 1:
            j -= 1
            continue
        i -= 1
        if not i or rows[i - 1] >> j - 1 & 1:
            found.add(i)
            j -= 1
    return found


def main_text(lines: list[tuple[bool, str]], neighbour: list[tuple[bool, str]] | None) -> str:
    """The page's own lines: those of its article, or without one all that the neighbour doesn't share."""
    if any(marked for marked, _ in lines):
        return "\n".join(line for marked, line in lines if marked)
    own = [line for _, line in lines]
    shared = shared_lines(own, [line for _, line in neighbour]) if neighbour else set()
    return "\n".join(line for i, line in enumerate(own) if i not in shared)


def extract(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Each row's id, url and ``text``; lines are joined by a line feed.

    Pages are dealt out by ranges of host and path, so a large host is shared
    by many tasks. A page's neighbour is the last one before it in its range that
    has other lines, or without one the next after it; one from another host is
    no neighbour. So equal pages in a row get equal texts. A null or empty page has an empty text, pages
    without a url count as one host. Repeated rows come back each; other
    columns are not read.
    """
    url = F.regexp_replace(F.coalesce(F.lower(url_column), F.lit("")), r"^[a-z]+://|[?#].*$", "")
    rows = pages.select(id_column, url_column, html_column, F.substring_index(url, "/", 1).alias("_host"), url.alias("_path"))
    types = {f.name: f.dataType.simpleString() for f in pages.schema}

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, texts = [], []  # ids and urls not yet given out, and the texts of the first of them
        host, own, equal, before = None, [], 0, None  # the last page, how many such pages have no text yet, and their neighbour

        def given():
            table = pa.Table.from_batches(rows)
            done = table.slice(0, len(texts)).combine_chunks()
            rows[:] = table.slice(len(texts)).to_batches()
            columns = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in done.columns]
            out = pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], [id_column, url_column, "text"])
            texts.clear()
            return out

        for batch in batches:
            rows.append(pa.RecordBatch.from_arrays(batch.columns[:2], ["id", "url"]))
            for next_host, html in zip(batch.column(3).to_pylist(), batch.column(2).to_pylist()):
                lines = lines_of(html)
                if (next_host, lines) != (host, own):
                    if equal:
                        texts += [main_text(own, before or (lines if next_host == host else None))] * equal
                    # An empty page tells nothing, so the one before it stays.
                    before = own or (before if before != lines else None) if next_host == host else None
                    host, own, equal = next_host, lines, 0
                equal += 1
            if before and equal:
                texts += [main_text(own, before)] * equal
                equal = 0
            if texts:
                yield given()
        if equal:
            texts += [main_text(own, before)] * equal
            yield given()

    return (rows.repartitionByRange("_host", "_path", id_column).sortWithinPartitions("_host", "_path", id_column)
            .mapInArrow(extracted, f"`{id_column}` {types[id_column]}, `{url_column}` {types[url_column]}, text string"))
