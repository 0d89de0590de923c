"""The text that a reader of a web page sees, laid out like the page."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from tempora.llm.batches import by_bytes, ready_workers, strings

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
IN_HEAD = set("base link meta noscript script style template title".split())
UNSEEN = set("audio canvas datalist head iframe noscript object script style svg template title video".split())
SPACED = set("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
BLOCKS = SPACED | set(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form header hr legend li main menu nav "
    "option section summary".split()
)
#: What an opening tag ends, unless an element of the second set was opened since.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
}
IN_TABLE = {"caption", "td", "th", "tr", "thead", "tbody", "tfoot"}
_SPACES = re.compile(r"[ \t\n\r\f]+")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.IGNORECASE)
_INTEGER = re.compile(r"[ \t\n\r\f]*([+-]?[0-9]{1,9})(?![0-9])")
_WIDEST = 60


def extract_text(pages: DataFrame) -> DataFrame:
    """Render every page as text: (page_id, text).

    All text that a browser shows is there, with menus and footers, and nothing
    that it hides: heads, scripts, styles, and elements hidden by attribute or their
    own style, though parts of an invisible element can be visible. Paragraphs, headings, lists and tables have an empty line around
    them, other blocks start a line, list items have a marker and are indented, and
    the cells of a table are aligned in columns. Missing end tags are implied as in HTML.

    A null page gives an empty text. Ids may be null or repeat.
    """
    ready_workers(pages.sparkSession)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in by_bytes(batches, "html", 1 << 21):
            texts = [page_text(html) for html in strings(block["html"]).to_pylist()]
            yield pa.record_batch([block["page_id"], pa.array(texts, pa.string())], ["page_id", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "html").mapInArrow(render, f"page_id {kind}, text string")


def page_text(html: str) -> str:
    """The visible text of one page."""
    page = _Page()
    page.feed(html)
    page.close()
    while page.open:
        page.end()
    return "\n".join(lay_out(page.flow))


class _Page(HTMLParser):
    """Keeps the open elements of the tree and writes down what they show.

    `flow` holds text and marks for `lay_out`. The cells of a table have flows of
    their own. Tags are counted by scope (the page or a cell), so that an end tag
    without a start is known at once, however deep the page is.
    """

    def __init__(self):
        super().__init__()
        self.open: list[tuple[str, bool, bool]] = []
        self.hidden = 0
        self.visible = True
        self.flow: list = []
        self.scopes: list[dict[str, int]] = [{}]
        self.outer: list[list] = []
        self.tables: list[_Table] = []
        self.lists: list[int | None] = []

    def parse_marked_section(self, i, report=1):
        end = self.rawdata.find(">", i)  # in HTML a comment up to the next ">"
        return end + 1 if end >= 0 else -1

    def handle_starttag(self, tag, attrs):
        if self.has("head") and tag not in IN_HEAD:
            self.end_to({"head"})
        if tag in BLOCKS and self.has("p"):
            self.end_to({"p"})
        if tag in IN_TABLE:
            if not self.has("table"):
                self.end_to({"td", "th"})
            if not self.has("table"):
                return  # HTML ignores these tags outside a table
        if tag in ENDS:
            self.end_to(*ENDS[tag])
        if tag in ("td", "th") and self.open[-1][0] != "tr":
            self.handle_starttag("tr", [])
        attrs = dict(attrs)
        if tag in VOID:
            if not self.hidden and tag in ("br", "hr"):
                self.flow.append("br" if tag == "br" else 1)
            return
        unseen = tag in UNSEEN or "hidden" in attrs or bool(_NOT_SHOWN.search(attrs.get("style") or ""))
        self.hidden += unseen
        self.open.append((tag, unseen, self.visible))
        visibility = _VISIBILITY.findall(attrs.get("style") or "")
        if visibility:
            self.visible = visibility[-1].lower() == "visible"
        self.scopes[-1][tag] = self.scopes[-1].get(tag, 0) + 1
        self.start(tag, attrs)

    def start(self, tag, attrs):
        if tag in BLOCKS and not self.hidden:
            self.flow.append(2 if tag in SPACED and not (tag in ("ul", "ol") and self.lists) else 1)
        if tag in ("ul", "ol", "menu"):
            self.lists.append(_first_number(attrs.get("start")) if tag == "ol" else None)
        elif tag == "li":
            number = self.lists[-1] if self.lists else None
            if number is not None and not self.hidden:
                number = _first_number(attrs.get("value"), number)
                self.lists[-1] = number + 1
            self.flow.append(("in", "- " if number is None else f"{number}. "))
        elif tag in ("pre", "textarea"):
            self.flow.append("pre")
            if tag == "textarea":
                self.set_cdata_mode(tag)
        elif tag == "table":
            self.tables.append(_Table())
        elif tag == "tr":
            self.tables[-1].rows.append([])
        elif tag in ("td", "th"):
            self.tables[-1].place(_span(attrs.get("colspan")), _span(attrs.get("rowspan")))
            self.outer.append(self.flow)
            self.flow = []
            self.scopes.append({})

    def end(self):
        """Close the innermost open element."""
        tag, unseen, self.visible = self.open.pop()
        shown = not self.hidden
        self.hidden -= unseen
        if tag in ("td", "th"):
            self.scopes.pop()
            self.tables[-1].rows[-1][-1] = lay_out(self.flow)
            self.flow = self.outer.pop()
        self.scopes[-1][tag] -= 1
        if tag in ("ul", "ol", "menu"):
            self.lists.pop()
        elif tag == "li":
            self.flow.append(("out", ""))
        elif tag in ("pre", "textarea"):
            self.flow.append("/pre")
        elif tag == "table":
            lines = self.tables.pop().lines()
            if shown:
                self.flow.append(("lines", lines))
        if tag in BLOCKS and shown:
            self.flow.append(2 if tag in SPACED and not (tag in ("ul", "ol") and self.lists) else 1)

    def has(self, tag: str) -> bool:
        return self.scopes[-1].get(tag, 0) > 0

    def end_to(self, tags: set[str], unless: set[str] = frozenset()):
        """Close elements up to the innermost of `tags`, if one is open and none of `unless` is inside it."""
        cell = tags & {"td", "th"} and len(self.scopes) > 1
        if not cell and not any(map(self.has, tags)):
            return
        for tag, *_ in reversed(self.open):
            if tag in tags:
                break
            if tag in unless:
                return
        while True:
            tag = self.open[-1][0]
            self.end()
            if tag in tags:
                return

    def handle_endtag(self, tag):
        if tag in ("table", "tr", "thead", "tbody", "tfoot") and len(self.scopes) > 1 and not self.has(tag):
            self.end_to({"td", "th"})
        if tag in ("td", "th"):
            self.end_to({tag}, {"table"})
        elif tag not in ("html", "body"):  # what follows them still belongs to the page
            self.end_to({tag})

    def handle_data(self, data):
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.end_to({"head"})
        if self.open and self.open[-1][0] == "textarea":
            data = unescape(data.removeprefix("\n") if self.flow[-1] == "pre" else data)
        if not self.hidden and self.visible:
            self.flow.append(("text", data))


def _first_number(given: str | None, default: int = 1) -> int:
    """The number that a list or an item of it starts from."""
    found = _INTEGER.match(given or "")
    return int(found[1]) if found else default


def _span(value: str | None) -> int:
    """Columns or rows that a cell takes, up to 1000 as in HTML."""
    return min(int(value), 1000) if value and value.isascii() and value.isdigit() and len(value) < 10 and int(value) else 1


class _Table:
    """Rows of cells; a cell is a list of lines, and one that spans columns or rows leaves the others empty."""

    def __init__(self):
        self.rows: list[list[list[str]]] = []
        self.taken: dict[int, int] = {}

    def place(self, columns: int, rows: int):
        """Make room in the last row for a new cell, which ends up last."""
        row = self.rows[-1]
        while self.taken.get(len(row), 0) >= len(self.rows):
            row.append([])
        for column in range(len(row), len(row) + columns):
            self.taken[column] = max(self.taken.get(column, 0), len(self.rows) + rows - 1)
        row.append([])

    def lines(self) -> list[str]:
        """The rows as text; a column is as wide as its widest line of up to 60 characters."""
        widths: dict[int, int] = {}
        for row in self.rows:
            for column, cell in enumerate(row):
                widths[column] = max([widths.get(column, 0), *(len(line) for line in cell if len(line) <= _WIDEST)])
        out = []
        for row in self.rows:
            for at in range(max(map(len, row), default=0)):
                line = "  ".join((cell[at] if at < len(cell) else "").ljust(widths[column]) for column, cell in enumerate(row))
                out.append(line.rstrip())
        return out


def lay_out(flow: list) -> list[str]:
    """Lines of text from a flow.

    A number asks for that many line ends before what follows, "br" for one at once,
    "pre" and "/pre" enclose text whose spaces count, ("in", marker) and ("out", "") a
    list item, and ("lines", ...) is a table.
    """
    lines: list[str] = []
    indents: list[str] = []
    pieces: list[str] = []
    marker, gap, kept = "", 0, 0

    def put(line: str):
        nonlocal marker, gap
        if gap > 1 and lines:
            lines.append("")
        lead = "".join(indents)
        if marker:
            lead = lead[: len(lead) - len(marker)] + marker
        lines.append((lead + line).rstrip(" "))
        marker, gap = "", 0

    def flush():
        line = "".join(pieces).strip(" ")
        pieces.clear()
        if line:
            put(line)

    for item in flow:
        if isinstance(item, int):
            flush()
            gap = max(gap, item)
        elif item == "br":
            if pieces:
                flush()
            elif lines:
                gap = 2
        elif item == "pre":
            kept += 1
        elif item == "/pre":
            kept -= 1
            if "".join(pieces).strip():
                put("".join(pieces))
            pieces.clear()
        elif item[0] == "text" and kept:
            first, *more = item[1].split("\n")
            if not (first or pieces) and more and gap:
                first, *more = more  # the line end right after the tag doesn't count
            pieces.append(first)
            for line in more:
                put("".join(pieces))
                pieces[:] = [line]
        elif item[0] == "text":
            text = _SPACES.sub(" ", item[1])
            pieces.append(text[1:] if text[:1] == " " and (not pieces or pieces[-1][-1:] == " ") else text)
        elif item[0] == "in":
            flush()
            marker = item[1]
            indents.append(" " * len(marker))
        elif item[0] == "out":
            flush()
            indents.pop()
            marker = ""
        else:
            flush()
            for line in item[1]:
                put(line)
    flush()
    return lines
