"""The text that a reader sees on a web page, laid out as on the page."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from itertools import accumulate, zip_longest

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.inputs import read_corpus_table

VOID = frozenset("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
# Elements that may stand in a head; any other ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# Elements whose content browsers do not show.
UNSEEN = frozenset("audio canvas datalist head iframe noembed noframes noscript object script style template "
                   "title video".split())
# Blocks that stand apart by an empty line, and those that only start a new line.
SPACED = frozenset("blockquote dl fieldset figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split())
BLOCKS = SPACED | frozenset("address article aside body caption center dd details dialog div dt figcaption footer "
                            "form header html legend li main nav option search section summary tbody tfoot thead "
                            "tr".split())
# A start tag ends the open elements named here, up to the nearest element of the second set.
_LIST, _TABLE = frozenset(["ul", "ol", "menu"]), frozenset(["table"])
IMPLIED_ENDS = {
    "li": (frozenset(["li"]), _LIST), "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])), "option": (frozenset(["option"]), frozenset(["select"])),
    "tr": (frozenset(["tr", "td", "th", "caption"]), _TABLE),
    "td": (frozenset(["td", "th", "caption"]), _TABLE | {"tr"}), "th": (frozenset(["td", "th", "caption"]), _TABLE | {"tr"}),
    **{name: (frozenset(["tbody", "thead", "tfoot", "tr", "td", "th", "caption"]), _TABLE)
       for name in ("tbody", "thead", "tfoot")},
}
_ENDS_P = (BLOCKS | {"table"}) - {"html", "body", "option", "tr", "tbody", "thead", "tfoot", "caption"}
_P_SCOPE = frozenset(["td", "th", "table", "caption", "button", "object"])

# Deeper elements become siblings instead, as in browsers.
MAX_DEPTH = 512

_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.IGNORECASE)
_BLANKS = re.compile(r"[ \t\n\r\f]+")


# Blocks of a style sheet that hold for some media only, and its plain rules.
_AT_BLOCK = re.compile(r"@[^{;]*\{(?:[^{}]*\{[^{}]*\})*[^{}]*\}")
_RULE = re.compile(r"([^{}]+)\{([^{}]*)\}")
_SIMPLE_SELECTOR = re.compile(r"[\w-]*[.#]?[\w-]+")


def hidden_selectors(sheet: str) -> set[str]:
    """The selectors ``tag``, ``.class``, ``tag.class`` and ``#id`` that a style sheet hides."""
    rules = _RULE.findall(_AT_BLOCK.sub("", re.sub(r"/\*.*?\*/", "", sheet, flags=re.DOTALL)))
    return {selector.strip() for names, style in rules if _NO_DISPLAY.search(style)
            for selector in names.split(",") if _SIMPLE_SELECTOR.fullmatch(selector.strip())}


class _Flow:
    """Lines of text under construction; blocks start new lines, and spaced ones leave an empty line."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.blank = False

    def text(self, text: str) -> None:
        self.line.append(text)

    def new_line(self, blank: bool = False) -> None:
        line = _BLANKS.sub(" ", "".join(self.line)).strip(" ")
        self.line = []
        if line:
            self.add([line])
        self.blank = self.blank or blank

    def add(self, lines: list[str]) -> None:
        if self.blank and self.lines:
            self.lines.append("")
        self.blank = False
        self.lines += lines

    def done(self) -> list[str]:
        self.new_line()
        return self.lines


class _Preformatted(_Flow):
    """Text whose white space and lines stay as they are."""

    def new_line(self, blank: bool = False) -> None:
        if self.line and not self.line[-1].endswith("\n"):
            self.line.append("\n")

    def add(self, lines: list[str]) -> None:
        self.new_line()
        self.line += ["\n".join(lines), "\n"]

    def done(self) -> list[str]:
        text = "".join(self.line).replace("\r\n", "\n")
        lines = [line.rstrip() for line in text.removeprefix("\n").split("\n")]
        while lines and not lines[-1]:
            lines.pop()
        return lines


class _Element:
    __slots__ = ("tag", "shown", "visible", "flow", "rows", "count", "span", "height")

    def __init__(self, tag: str, shown: bool, visible: bool):
        self.tag, self.shown, self.visible = tag, shown, visible
        self.flow: _Flow | None = None
        self.rows: list[list[tuple[int, int, list[str]]]] = []
        self.count, self.span, self.height = 0, 1, 1


class _Page(HTMLParser):
    """Builds the tree as a stack of open elements; each one's text joins its parent's as it ends."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = _Element("", True, True)
        self.root.flow = _Flow()
        self.open = [self.root]
        self.flows = [self.root.flow]
        self.tables: list[_Element] = []
        self.lists: list[_Element] = []
        self.hidden: set[str] = set()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _ENDS_P:
            self._end_open(frozenset(["p"]), _P_SCOPE)
        if tag in IMPLIED_ENDS:
            self._end_open(*IMPLIED_ENDS[tag])
        if tag == "body" or self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._end_open(frozenset(["head"]), frozenset())
        self._end_down_to(MAX_DEPTH)
        parent = self.open[-1]
        given = dict(attrs)
        style = given.get("style") or ""
        shown = (parent.shown and tag not in UNSEEN and "hidden" not in given and not _NO_DISPLAY.search(style)
                 and not (tag == "dialog" and "open" not in given) and not self._hidden_by_sheet(tag, given))
        visibility = _VISIBILITY.search(style)
        element = _Element(tag, shown, visibility[1].lower() == "visible" if visibility else parent.visible)
        if shown:
            self._begin(element, given)
        if tag not in VOID:
            self.open.append(element)

    def _hidden_by_sheet(self, tag: str, given: dict[str, str | None]) -> bool:
        if not self.hidden:
            return False
        classes = [f".{name}" for name in (given.get("class") or "").split()]
        names = {tag, f"#{given.get('id')}", *classes, *(tag + name for name in classes)}
        return not names.isdisjoint(self.hidden)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def _begin(self, element: _Element, given: dict[str, str | None]) -> None:
        tag, flow = element.tag, self.flows[-1]
        if tag == "br":
            flow.new_line()
        elif tag in ("td", "th"):
            if self.tables:
                element.span, element.height = (
                    min(max(int(span), 1), 1000) if span.isascii() and span.isdigit() else 1
                    for span in (given.get("colspan") or "1", given.get("rowspan") or "1"))
                element.flow = _Flow()
            else:
                flow.text(" ")
        elif tag in BLOCKS:
            # A list within a list item follows its text directly.
            flow.new_line(tag in SPACED and not (tag in _LIST and self.lists))
            if tag in ("li", "blockquote", "dd"):
                element.flow = _Flow()
            if tag == "li" and self.lists:
                self.lists[-1].count += 1
                element.count = self.lists[-1].count
            elif tag == "tr" and self.tables:
                self.tables[-1].rows.append([])
            elif tag == "table":
                self.tables.append(element)
            elif tag in _LIST:
                start = given.get("start") or "1"
                element.count = int(start[:9]) - 1 if start.isascii() and start.isdigit() else 0
                self.lists.append(element)
            elif tag == "pre":
                element.flow = _Preformatted()
        if element.flow:
            self.flows.append(element.flow)

    def handle_endtag(self, tag: str) -> None:
        stop = _TABLE if tag not in ("table", "body", "html") else frozenset()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self._end_down_to(i)
                return
            if self.open[i].tag in stop:
                return

    def _end_open(self, tags: frozenset[str], scope: frozenset[str]) -> None:
        """End the outermost open element of ``tags`` within ``scope``, with all inside it."""
        found = None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in scope:
                break
            if self.open[i].tag in tags:
                found = i
        if found:
            self._end_down_to(found)

    def _end_down_to(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            if element.shown:
                self._finish(element)

    def _finish(self, element: _Element) -> None:
        tag, lines = element.tag, []
        if element.flow:
            lines = element.flow.done()
            self.flows.pop()
        flow = self.flows[-1]
        if tag in ("td", "th"):
            if element.flow:
                rows = self.tables[-1].rows
                if not rows:
                    rows.append([])
                rows[-1].append((element.span, element.height, lines))
        elif tag in BLOCKS:
            flow.new_line()
            if tag == "table":
                self.tables.pop()
                lines = _table_lines(element.rows)
            elif tag in _LIST:
                self.lists.pop()
            elif tag == "li" and lines:
                mark = f"{element.count}. " if self.lists and self.lists[-1].tag == "ol" else "- "
                lines = [(" " * len(mark) if i else mark) + line if line else "" for i, line in enumerate(lines)]
            elif tag in ("blockquote", "dd"):
                lines = [f"  {line}" if line else "" for line in lines]
            if lines:
                flow.add(lines)
            flow.new_line(tag in SPACED and not (tag in _LIST and self.lists))

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self._end_open(frozenset(["head"]), frozenset())
        if self.open[-1].tag == "style":
            self.hidden |= hidden_selectors(data)
        elif self.open[-1].shown and self.open[-1].visible:
            self.flows[-1].text(data)

    def text(self) -> str:
        self._end_down_to(1)
        return "\n".join(self.root.flow.done())


def _table_lines(rows: list[list[tuple[int, int, list[str]]]]) -> list[str]:
    """Lay cells out in columns two spaces apart; a cell over several columns needs no room of its own.

    A cell over several rows keeps its columns free in the rows below it.
    """
    widths: dict[int, int] = {}
    held: dict[int, int] = {}
    placed: list[list[tuple[int, list[str]]]] = []
    for row in rows:
        column, cells, below = 0, [], {c: n - 1 for c, n in held.items() if n > 1}
        for span, height, lines in row:
            while column in held:
                column += 1
            if span == 1:
                widths[column] = max(widths.get(column, 0), *map(len, lines), 0)
            if height > 1:
                below |= dict.fromkeys(range(column, column + span), height - 1)
            cells.append((column, lines))
            column += span
        held = below
        placed.append(cells)
    last = max((column for cells in placed for column, _ in cells), default=0)
    starts = list(accumulate((widths.get(column, 0) + 2 for column in range(last)), initial=0))
    found = []
    for cells in placed:
        for parts in zip_longest(*(lines for _, lines in cells), fillvalue=""):
            line = ""
            for (column, _), part in zip(cells, parts):
                line = (line + "  " if line else "").ljust(starts[column]) + part
            found.append(line.rstrip())
    return [line for line in found if line]


def visible_text(html: str | None) -> str | None:
    """Render a page as plain text: blocks on lines of their own, lists marked, table cells in columns.

    Null gives null, an empty page an empty text. Broken and unclosed markup is read
    as browsers do in the common cases; no input is refused.
    """
    if html is None:
        return None
    page = _Page()
    page.feed(html)
    page.close()
    return page.text()


def page_text(html: Column) -> Column:
    """``visible_text`` of a column."""
    @F.pandas_udf("string")
    def render(pages: pd.Series) -> pd.Series:
        return pages.map(visible_text).astype(object)

    return render(html)


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every crawled page."""
    return read_corpus_table(spark, data_dir, "pages").select("page_id", "url", page_text(F.col("html")).alias("text"))
