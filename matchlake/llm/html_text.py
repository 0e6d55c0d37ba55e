"""Visible text of web pages, laid out like the page.

A small tree builder reads the tags, adds the end tags that authors may leave out and drops end
tags without a start. What a browser would not show is skipped. The rest is written block by block:
paragraphs with blank lines between them, list items with marks and indents, preformatted text as
it is, and table cells in aligned columns.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import compress, zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(r"<!--|<(/?)([a-zA-Z][^\s/>]*)|<[!?/]")
_TAG_END = re.compile(r"""(?:[^>"']|"[^"]*"|'[^']*')*+>""")
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_SPACE = re.compile(r"[ \t\n\r\f]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_STYLE_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
_STYLE_MARK = re.compile(r"""[{};]|"(?:[^"\\\n]|\\.)*+"?|'(?:[^'\\\n]|\\.)*+'?""", re.S)
_ANY_SCREEN = re.compile(r"\s*(?:(?:only\s+)?(?:all|screen)|not\s+(?:print|speech))\s*", re.I)
_SIMPLE_SELECTOR = re.compile(r"[.#]?[\w-]+")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style textarea title".split())
HIDDEN = set("head script style template noscript title datalist object video audio canvas iframe svg".split())
# Tags that leave an open head open.
IN_HEAD = set("base basefont bgsound head html link meta noframes noscript script style template title".split())
# Blocks, with the blank lines that browsers leave around them.
BLOCKS = dict.fromkeys("address article aside body center dd details dialog div dt fieldset figcaption footer "
                       "form header hr html legend li main nav optgroup option section summary table tr caption".split(), 0) | \
    dict.fromkeys("blockquote dl figure h1 h2 h3 h4 h5 h6 menu ol p pre ul".split(), 1)
# Start tags that end an open element: what they end, and the elements that shield it.
_ROW_ENDS, _TABLE = {"td", "th", "tr", "caption", "colgroup"}, {"table"}
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": (_ROW_ENDS, _TABLE),
    "tbody": (_ROW_ENDS | {"thead", "tbody"}, _TABLE), "tfoot": (_ROW_ENDS | {"thead", "tbody"}, _TABLE),
    "option": ({"option"}, {"select"}), "body": ({"head"}, set())}
_CLOSES_PARAGRAPH = (set(BLOCKS) - {"html", "body", "li", "dd", "dt", "tr", "caption", "legend", "summary",
                                        "optgroup", "option"}, {"table", "td", "th", "li"})
# Columns are aligned up to this width; longer cells push their neighbours aside.
WIDEST_COLUMN = 40
# Spans are followed, and cells of several lines set side by side, up to this many columns.
MOST_COLUMNS = 100


def on_any_screen(media: str) -> bool:
    """Whether a list of media queries holds on every screen, whatever its size."""
    return not media.strip() or any(_ANY_SCREEN.fullmatch(query) for query in media.split(","))


def _applies(at_rule: str) -> bool:
    """Whether the rules in the block of an at-rule hold on every screen."""
    name, condition = re.match(r"@([\w-]*)(.*)", at_rule, re.S).groups()
    return name.lower() == "layer" or name.lower() == "media" and on_any_screen(condition)


def hiding_selectors(style: str) -> set[str]:
    """The simple selectors of a style sheet whose elements no screen shows.

    Rules for print or for some screens only, and rules nested in other rules, hide nothing.
    """
    found: set[str] = set()
    if not _HIDDEN_STYLE.search(style):
        return found
    style = _STYLE_COMMENT.sub(" ", style)
    # For each open block: whether rules in it count, and the selectors of its own declarations.
    blocks: list[tuple[bool, set[str]]] = [(True, set())]
    at = 0
    for mark in _STYLE_MARK.finditer(style):
        if mark[0] not in ("{", "}", ";"):
            continue
        before, at = style[at:mark.start()].strip(), mark.end()
        counts, selectors = blocks[-1]
        if mark[0] != "{":
            if selectors and _HIDDEN_STYLE.search(before):
                found |= selectors
            if mark[0] == "}" and len(blocks) > 1:
                blocks.pop()
        elif before.startswith("@"):
            blocks.append((counts and _applies(before), set()))
        else:
            names = {s.strip() for s in before.split(",")} if counts else set()
            blocks.append((False, {s for s in names if _SIMPLE_SELECTOR.fullmatch(s)}))
    return found


class Block:
    """Lines of text under construction: a page, or a cell of a table."""

    def __init__(self):
        self.lines: list[str] = []
        self._line: list[str] = []
        self._blank, self._space = 0, False
        self.mark = ""

    def text(self, text: str, indent: int) -> None:
        words = _SPACE.sub(" ", text)
        if not self._line:
            words = words.lstrip(" ")
        elif self._space:
            words = " " + words.lstrip(" ")
        if words:
            self._start(indent)
            self._space = words.endswith(" ")
            self._line.append(words[:-1] if self._space else words)
        else:
            self._space = self._space or bool(text and self._line)

    def _start(self, indent: int) -> None:
        if not self._line:
            self.lines += [""] * (self._blank if self.lines else 0)
            self._blank = 0
            pad = "  " * indent
            self._line.append(pad[:max(0, len(pad) - len(self.mark))] + self.mark if self.mark else pad)
            self.mark = ""

    def end_line(self, blank: int = 0) -> None:
        if self._line:
            self.lines.append("".join(self._line).replace("\xa0", " ").rstrip())
            self._line, self._space = [], False
        self._blank = max(self._blank, blank)

    def add_lines(self, lines: list[str], indent: int) -> None:
        for line in lines:
            self._start(indent)
            self._line.append(line)
            self.end_line()


def _side_by_side(row: list[list[str]]) -> bool:
    """Whether a row's cells stand next to each other: always when each has one line at most.

    Cells of several lines do so only while the lines are short. Long ones are the columns of a
    page laid out as a table, and are read one after the other.
    """
    if all(len(cell) <= 1 for cell in row):
        return True
    return len(row) <= MOST_COLUMNS and all(len(line) <= WIDEST_COLUMN for cell in row for line in cell)


def aligned(rows: list[list[list[str]]]) -> list[str]:
    """The lines of a table whose cells are lists of lines, with columns as wide as their longest
    line of ordinary length."""
    widths: list[int] = []
    level = [_side_by_side(row) for row in rows]
    for row in compress(rows, level):
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], *(len(line) for line in cell if len(line) <= WIDEST_COLUMN), 0)
    lines = []
    for row, beside in zip(rows, level):
        if beside:
            for parts in zip_longest(*row, fillvalue=""):
                lines.append("  ".join(part.ljust(width) for part, width in zip(parts, widths)).rstrip())
        else:
            lines += [line for cell in row for line in cell]
    return lines


class _Element:
    __slots__ = ("name", "hidden", "indent", "count", "rows", "cell", "covered")

    def __init__(self, name: str, hidden: bool, indent: int):
        self.name, self.hidden, self.indent = name, hidden, indent
        self.count, self.rows, self.cell = 0, None, None

    def start_table(self) -> _Element:
        """Collect rows; ``covered`` has the last row that a cell reaches down to, by column."""
        self.rows, self.covered = [], {}
        return self


def _span(value: str, most: int) -> int:
    """How many columns or rows a cell takes; anything but a positive number counts as one."""
    return max(1, min(int(value), most)) if value.isascii() and value.isdigit() and len(value) < 6 else 1


class Page:
    """Tree builder and renderer: keeps the open elements and writes text as it comes."""

    def __init__(self):
        self.open = [_Element("", False, 0)]
        self.blocks = [Block()]
        self.hiding: set[str] = set()
        self._depth: dict[str, int] = {}

    def _hidden(self, name: str, attributes: dict[str, str]) -> bool:
        if name in HIDDEN or "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
            return True
        if name == "dialog" and "open" not in attributes:
            return True
        labels = {"." + c for c in attributes.get("class", "").split()} | {"#" + attributes.get("id", ""), name}
        return bool(self.hiding) and not self.hiding.isdisjoint(labels)

    def _end_up_to(self, names: set[str], shields: set[str]) -> None:
        if any(self._depth.get(n) for n in names):
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].name in names:
                    last = i
                    while last > 1 and self.open[last - 1].name in names:
                        last -= 1
                    while len(self.open) > last:
                        self._pop()
                    return
                if self.open[i].name in shields:
                    return

    def start(self, name: str, source: str) -> None:
        if self.open[-1].name == "head" and name not in IN_HEAD:
            self._pop()
        if name in IMPLIED_ENDS:
            self._end_up_to(*IMPLIED_ENDS[name])
        elif name in _CLOSES_PARAGRAPH[0]:
            self._end_up_to({"p"}, _CLOSES_PARAGRAPH[1])
        attributes = {k.lower(): html.unescape(v.strip("\"'")) for k, v in _ATTRIBUTE.findall(source)} if source else {}
        above, block = self.open[-1], self.blocks[-1]
        hidden = above.hidden or self._hidden(name, attributes)
        if name in VOID:
            if not hidden and name in ("br", "hr"):
                if name == "br" and not block._line:
                    block._blank = min(block._blank + 1, 1)
                block.end_line()
            return
        element = _Element(name, hidden, above.indent)
        self.open.append(element)
        self._depth[name] = self._depth.get(name, 0) + 1
        if hidden:
            return
        if name in BLOCKS:
            nested = name in ("ul", "ol", "menu") and self._depth.get("li", 0)
            block.end_line(0 if nested else BLOCKS[name])
        if name in ("ul", "ol", "menu", "blockquote", "dd"):
            element.indent += 1
        elif name == "li":
            lists = next((e for e in reversed(self.open) if e.name in ("ul", "ol", "menu")), above)
            lists.count += 1
            block.mark = f"{lists.count}. " if lists.name == "ol" else "- "
            element.indent = max(1, above.indent)
        elif name == "table":
            element.start_table()
        elif name == "tr":
            self._table().rows.append([])
        elif name in ("td", "th"):
            table = self._table()
            if not table.rows:
                table.rows.append([])
            element.cell = _span(attributes.get("colspan", ""), MOST_COLUMNS), _span(attributes.get("rowspan", ""), 65534)
            element.indent = 0
            self.blocks.append(Block())

    def _table(self) -> _Element:
        """The innermost open table; outside of tables, one that nothing shows."""
        found = next((e for e in reversed(self.open) if e.rows is not None), None)
        return found or _Element("table", False, 0).start_table()

    def _end_cell(self, element: _Element) -> None:
        block, table = self.blocks.pop(), self._table()
        block.end_line()
        if not table.rows:
            self.blocks[-1].add_lines(block.lines, element.indent)
            return
        row, number = table.rows[-1], len(table.rows) - 1
        while table.covered.get(len(row), -1) >= number:
            row.append([])
        columns, reach = element.cell
        if reach > 1:
            for column in range(len(row), min(len(row) + columns, MOST_COLUMNS)):
                table.covered[column] = number + reach - 1
        row += [block.lines, *([] for _ in range(columns - 1))]

    def _pop(self) -> None:
        element = self.open.pop()
        self._depth[element.name] -= 1
        if element.hidden:
            return
        if element.cell is not None:
            self._end_cell(element)
        elif element.rows is not None:
            self.blocks[-1].end_line()
            self.blocks[-1].add_lines(aligned(element.rows), element.indent)
        if element.name in BLOCKS:
            nested = element.name in ("ul", "ol", "menu") and self._depth.get("li", 0)
            self.blocks[-1].end_line(0 if nested else BLOCKS[element.name])
            if element.name == "li":
                self.blocks[-1].mark = ""

    def end(self, name: str) -> None:
        if self._depth.get(name):
            # A cell is left only by its own end tag or one of the table's.
            shields = set() if name in ("table", "tr", "td", "th", "tbody", "thead", "tfoot", "html", "body") else {"td", "th"}
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].name == name:
                    while len(self.open) > i:
                        self._pop()
                    return
                if self.open[i].name in shields:
                    return

    def text(self, text: str) -> None:
        if self.open[-1].name == "head" and _SPACE.sub("", html.unescape(text)):
            self._pop()
        element = self.open[-1]
        if element.hidden or not text:
            return
        text = html.unescape(text)
        if self._depth.get("pre"):
            first, *rest = text.expandtabs().split("\n")
            self.blocks[-1].text(first, element.indent) if first and not rest else None
            if rest:
                self.blocks[-1].add_lines([first] * bool(first) + rest[:-1], element.indent)
                if rest[-1]:
                    self.blocks[-1]._start(element.indent)
                    self.blocks[-1]._line.append(rest[-1])
        else:
            self.blocks[-1].text(text, element.indent)

    def finish(self) -> str:
        while len(self.open) > 1:
            self._pop()
        self.blocks[0].end_line()
        return "\n".join(self.blocks[0].lines)


def _markup(source: str) -> Iterator[tuple[str, str, str, str]]:
    """The text before each tag, a slash for end tags, the tag's name, and its attributes.

    Comments and declarations have no name. The last item has the text after all tags. An end tag
    is made up for elements whose content is no markup.
    """
    at, quotes = 0, True
    while found := _MARKUP.search(source, at):
        text, inside = source[at:found.start()], found.end()
        if found[0] == "<!--":
            end = source.find("-->", inside)
            at = end + 3 if end >= 0 else len(source)
            yield text, "", "", ""
            continue
        end = _TAG_END.match(source, inside) if quotes else None
        quotes = end is not None  # after a quotation mark without its partner, none is trusted
        at = end.end() if end else source.find(">", inside) + 1
        if not at:
            at = found.start()
            break
        name = (found[2] or "").lower()
        yield text, found[1] or "", name, source[inside:at - 1]
        if name in RAW and not found[1]:
            close = re.compile(f"</{name}[^>]*>", re.I).search(source, at)
            yield source[at:close.start() if close else len(source)], "/", name, ""
            at = close.end() if close else len(source)
    yield source[at:], "", "", ""


def visible_text(source: str) -> str:
    """The text that a page shows, in its layout."""
    page, media = Page(), ""
    for text, slash, name, attributes in _markup(source):
        if name == "style" and slash:
            page.hiding |= hiding_selectors(text) if on_any_screen(media) else set()
        elif name == "style":
            media = next((v.strip("\"'") for k, v in _ATTRIBUTE.findall(attributes) if k.lower() == "media"), "")
        page.text(text)
        if slash:
            page.end(name)
        elif name:
            page.start(name, attributes)
    return page.finish()


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [visible_text(page.as_py() or "") for page in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """The id column and the visible ``text`` of every page.

    Null and empty pages have empty text, and text without tags is returned with its white space
    collapsed. Every row gives one row, repeated rows and null ids too; other columns are ignored.
    """
    source = pages.select(F.col(id_column).alias("id"), F.col(html_column).alias("html"))
    found = source.mapInArrow(_extract, f"id {source.schema['id'].dataType.simpleString()}, text string")
    return found.withColumnRenamed("id", id_column)
