"""All visible text of a web page, laid out as a reader sees it.

A tree builder follows the tags, with the end tags that HTML lets authors leave
out, and drops what a browser does not show. Blocks start new lines, list items
carry their bullet or number, and table cells are padded to aligned columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser
from itertools import zip_longest

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head title script style template noscript iframe object audio video canvas datalist".split())
#: What is not drawn inside a drawing and a formula.
UNDRAWN = {"svg": frozenset("desc metadata defs symbol clippath mask pattern marker filter".split()), "math": frozenset("annotation annotation-xml mphantom".split())}
#: What may stand in a head; any other tag ends it.
IN_HEAD = frozenset("html head base basefont bgsound link meta title noscript noframes style script template".split())
#: Blocks that stand apart by an empty line, and those that only start a new line.
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
BLOCKS = APART | frozenset("html body address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup hr legend li main menu nav "
                           "search section summary caption".split())
CELLS = frozenset(("td", "th"))
#: What a start tag ends if it is still open, and the elements beyond which it does not look.
ENDS = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)), "th": (("td", "th"), ("table",)), "tr": (("tr", "td", "th", "caption"), ("table",)),
    "tbody": (("tr", "tbody", "thead", "caption"), ("table",)), "thead": (("tr", "tbody", "caption"), ("table",)),
    "tfoot": (("tr", "tbody", "thead"), ("table",)), "body": (("head",), ()),
    "option": (("option",), ("select", "datalist")), "optgroup": (("option", "optgroup"), ("select", "datalist")),
}
#: Cells are padded to the widest cell of their column. In a table that this would make this many times as large as its
#: text, they are padded to no more than so many characters, so that a page's text grows in proportion to its source.
LARGEST_PADDING, WIDEST_PAD = 32, 60
#: Levels up to which lists are indented, for the same reason.
DEEPEST = 20
#: Most columns and rows that one cell spans, as in browsers, and the columns up to which cells of earlier rows are kept clear.
MOST_COLUMNS, MOST_ROWS = 1000, 65534
_SPACE = re.compile(r"[ \t\n\r\f]+")
_GONE = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.IGNORECASE)
_VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)\b", re.IGNORECASE)
_WHOLE = re.compile("-?[0-9]{1,9}")
_BACKWARDS = re.compile("\0([0-9]+):([0-9]+)\0")


class Box:
    """Lines of one page, cell or caption while they are filled."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False
        self.lead = ""

    def write(self, text: str) -> None:
        if self.line and self.line[-1].endswith(" "):
            text = text.removeprefix(" ")
        if not self.line:
            text = text.removeprefix(" ")
        if text:
            self.line.append(text)

    def end_line(self, apart: bool = False, forced: bool = False) -> None:
        text = "".join(self.line).rstrip(" ")
        if text or forced:
            if self.gap and self.lines:
                self.lines.append("")
            self.lines.append(self.lead + text)
            self.lead, self.gap = " " * (len(self.lead) - len(self.lead.lstrip(" "))), False
        self.line = []
        self.gap |= apart

    def done(self) -> list[str]:
        self.end_line()
        return self.lines


class Element:
    """An open element: whether it takes all that is in it away, whether texts in it are visible, whether it shows its summary only."""

    __slots__ = ("tag", "gone", "visible", "folded")

    def __init__(self, tag: str, gone: bool, visible: bool, folded: bool) -> None:
        self.tag, self.gone, self.visible, self.folded = tag, gone, visible, folded


class List:
    """A list while it is filled: the number of its next item, if it has numbers, and which reversed list it is, if it is one."""

    def __init__(self, number: int | None, backwards: int | None = None) -> None:
        self.number, self.backwards = number, backwards


class Page(HTMLParser):
    """Builds the open elements as tags arrive and writes what is visible into boxes."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where the open elements of each name stand
        self.hidden = 0
        self.boxes = [Box()]
        self.tables: list[list[list[tuple[list[str], int, int]]]] = []
        self.spans: list[tuple[int, int]] = []  # columns and rows of the open cells
        self.items: list[List] = []
        self.backwards: list[int] = []  # items of each reversed list so far

    # A tag, comment or declaration that never ends takes the rest of the page, or else what is up to the next bracket, with it.
    def _to_its_end(self, start: int, end: int) -> int:
        if end >= 0:
            return end
        close = self.rawdata.find(">", start + 1)
        return len(self.rawdata) if close < 0 else close + 1

    def parse_starttag(self, i: int) -> int:
        return self._to_its_end(i, super().parse_starttag(i))

    def parse_endtag(self, i: int) -> int:
        return self._to_its_end(i, super().parse_endtag(i))

    def parse_pi(self, i: int) -> int:
        return self._to_its_end(i, super().parse_pi(i))

    def parse_comment(self, i: int, report: bool = True) -> int:
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 else end

    def parse_html_declaration(self, i: int) -> int:
        section = self.rawdata.startswith("<![", i)
        return self._to_its_end(i, self.parse_bogus_comment(i) if section else super().parse_html_declaration(i))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        given = dict(attrs)
        if tag not in IN_HEAD:
            self._end_head()
        ended, within = ENDS.get(tag, ((), ()))
        if tag in BLOCKS:
            ended, within = (*ended, "p"), (*within, "td", "th", "table", "button")
        while (found := self._open(ended, within)) is not None:
            self._close(found)
        if tag in VOID:
            if self._shown() and tag in ("br", "hr"):
                self.boxes[-1].end_line(forced=tag == "br" and bool(self.boxes[-1].line))
            return
        style = given.get("style") or ""
        gone = tag in UNSEEN or "hidden" in given or bool(_GONE.search(style)) or tag == "dialog" and "open" not in given
        gone |= any(self.places[whole] and tag in parts for whole, parts in UNDRAWN.items())
        gone |= bool(self.places["svg"]) and given.get("display") == "none"
        gone |= bool(self.open) and self.open[-1].folded and tag != "summary"
        visible = self.open[-1].visible if self.open else True
        if said := _VISIBILITY.search(style):
            visible = said[1].lower() == "visible"
        elif self.places["svg"] and given.get("visibility"):
            visible = given["visibility"] == "visible"
        self.places[tag].append(len(self.open))
        self.open.append(Element(tag, gone, visible, tag == "details" and "open" not in given))
        self.hidden += gone
        if not self.hidden:
            self._begin(tag, given)

    def _shown(self) -> bool:
        """Whether a text at this place is seen."""
        return not self.hidden and (not self.open or self.open[-1].visible and not self.open[-1].folded)

    def _end_head(self) -> None:
        """Close the head if it is the innermost open element: authors may leave out its end tag."""
        if self.open and self.open[-1].tag == "head":
            self._close(len(self.open) - 1)

    def _begin(self, tag: str, given: dict[str, str | None]) -> None:
        box = self.boxes[-1]
        if tag in BLOCKS:
            box.end_line(apart=tag in APART and not (tag in ("ul", "ol") and self.items))
        elif self._is_label(tag) or tag == "tspan" and not given.keys().isdisjoint(("x", "y", "dy")):
            box.end_line()
        elif tag == "mtd" or len(self.open) > 1 and self.open[-2].tag == "mfrac":
            box.write(" ")  # cells and the parts of a fraction stand apart
        if tag == "ol":
            start = whole(given.get("start"))
            backwards = "reversed" in given
            if backwards and start is None:
                self.backwards.append(0)
            self.items.append(List(1 if start is None else start, (len(self.backwards) - 1 if start is None else -1) if backwards else None))
        elif tag in ("ul", "menu"):
            self.items.append(List(None))
        elif tag == "li":
            box.lead = "  " * max(0, min(len(self.items), DEEPEST) - 1) + self._mark(whole(given.get("value")))
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in CELLS and self.tables:
            self.boxes.append(Box())
            self.spans.append((min(max(whole(given.get("colspan")) or 1, 1), MOST_COLUMNS), min(max(whole(given.get("rowspan")) or 1, 1), MOST_ROWS)))

    def _mark(self, value: int | None) -> str:
        """The bullet or number of the next list item; ``value`` is the number it asks for."""
        current = self.items[-1] if self.items else List(None)
        if current.number is None:
            return "- "
        if value is not None:
            current.number, current.backwards = value, None if current.backwards is None else -1
        elif current.backwards is not None and current.backwards >= 0:  # counts down to 1, so the number is known at the end
            self.backwards[current.backwards] += 1
            return f"\0{current.backwards}:{self.backwards[current.backwards]}\0. "
        number = current.number
        current.number += 1 if current.backwards is None else -1
        return f"{number}. "

    def _is_label(self, tag: str) -> bool:
        """Whether an element that is no block has a line of its own: a choice, or a text placed in a drawing."""
        return tag in ("option", "optgroup") or tag == "text" and bool(self.places["svg"])

    def _open(self, tags: Sequence[str], within: Sequence[str]) -> int | None:
        """The place of the innermost open element of ``tags``, unless one of ``within`` comes first."""
        found, limit = (max((self.places[t][-1] for t in names if self.places[t]), default=-1) for names in (tags, within))
        return found if found >= 0 and found >= limit else None

    def handle_endtag(self, tag: str) -> None:
        if (found := self._open((tag,), () if tag in ("table", "body", "html") else ("table",))) is not None:
            self._close(found)

    def _close(self, place: int) -> None:
        while len(self.open) > place:
            element = self.open.pop()
            self.places[element.tag].pop()
            if not self.hidden:
                self._end(element.tag)
            self.hidden -= element.gone

    def _end(self, tag: str) -> None:
        if tag in CELLS and self.tables:
            cell = (self.boxes.pop().done(), *self.spans.pop())
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.tables[-1][-1].append(cell)
            return
        box = self.boxes[-1]
        if tag in BLOCKS:
            box.end_line(apart=tag in APART and not (tag in ("ul", "ol") and len(self.items) > 1))
        elif self._is_label(tag):
            box.end_line()
        if tag == "li":
            box.lead = ""
        elif tag in ("ul", "ol", "menu") and self.items:
            self.items.pop()
        elif tag == "table" and self.tables:
            for line in aligned(self.tables.pop()):
                box.line = [line]
                box.end_line()
            box.gap = True

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self._end_head()
        if not self._shown():
            return
        data = data.replace("\0", "")
        if self.places["pre"] or self.places["textarea"]:
            first, *more = data.split("\n")
            self.boxes[-1].line.append(first)
            for line in more:
                self.boxes[-1].end_line(forced=True)
                self.boxes[-1].line.append(line)
        else:
            self.boxes[-1].write(_SPACE.sub(" ", data))

    def text(self) -> str:
        self.close()
        self._close(0)
        return _BACKWARDS.sub(lambda m: str(self.backwards[int(m[1])] - int(m[2]) + 1), "\n".join(self.boxes[0].done()))


def whole(text: str | None) -> int | None:
    """The whole number that an attribute gives, if it does."""
    text = (text or "").strip()
    return int(text) if _WHOLE.fullmatch(text) else None


def columns(rows: list[list[tuple[list[str], int, int]]]) -> Iterator[list[tuple[int, int]]]:
    """Per row, the first column of each cell and how many it spans, clear of cells that reach down from earlier rows."""
    taken: dict[int, int] = {}  # column: the row up to which it is taken
    for r, row in enumerate(rows):
        at, places = 0, []
        for _, wide, high in row:
            while taken.get(at, 0) > r:
                at += 1
            places.append((at, wide))
            if high > 1:
                taken.update((c, r + high) for c in range(at, min(at + wide, MOST_COLUMNS)))
            at += wide
        yield places


def aligned(rows: list[list[tuple[list[str], int, int]]]) -> list[str]:
    """The lines of a table of cells (lines, columns, rows); columns are two spaces apart.

    A cell over several columns makes none of them wider.
    """
    places = list(columns(rows))
    widths = dict.fromkeys(sorted({at for row in places for at, _ in row}), 0)
    for row, where in zip(rows, places):
        for (lines, *_), (at, wide) in zip(row, where):
            if wide == 1:
                widths[at] = max([widths[at], *map(len, lines)])
    size = sum(16 + len(line) for row in rows for lines, *_ in row for line in lines or [""])
    if sum(widths.values()) * sum(max((len(lines) for lines, *_ in row), default=0) for row in rows) > LARGEST_PADDING * size:
        widths = {at: min(width, WIDEST_PAD) for at, width in widths.items()}
    starts, end = {}, 0
    for at, width in widths.items():
        starts[at] = end
        end += width + 2
    out = []
    for row, where in zip(rows, places):
        for parts in zip_longest(*(lines for lines, *_ in row), fillvalue=""):
            line, length = [], 0
            for part, (at, _) in zip(parts, where):
                if part:
                    gap = max(starts[at] - length, 2 if length else 0)
                    line += [" " * gap, part]
                    length += gap + len(part)
            out.append("".join(line).rstrip(" "))
    return out


def visible_text(html: str | None) -> str:
    """The visible text of a page; empty for null."""
    page = Page()
    page.feed(html or "")
    return page.text()


def page_texts(pages: DataFrame, ids: Sequence[str] = ("page_id",), html: str = "html") -> DataFrame:
    """One row per row of ``pages``: the id columns and ``text``. Null and broken HTML give what text there is, or an empty one.

    An empty table gives an empty result.
    """

    @F.pandas_udf("string")
    def render(sources: pd.Series) -> pd.Series:
        return pd.Series([visible_text(s) for s in sources], dtype="object")

    return pages.select(*ids, render(F.col(html)).alias("text"))
