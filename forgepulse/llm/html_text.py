"""Visible text of web pages, laid out as a browser would place it.

A tree builder reads the tags, adds the end tags that pages leave out and skips what isn't shown.
Each element is rendered when it closes, from what its children left: blocks stand on lines of their
own, paragraphs and headings apart, list items get marks and indents, and the cells of a table line
up in columns. Where a cell holds several blocks, a list or a table, as on pages laid out with tables,
the row's cells follow each other, each with its own layout. All visible text is kept, navigation and
footers included.

A null page gives null, an empty one an empty text. Broken markup never fails; what is open at the
end closes there.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from itertools import zip_longest
from textwrap import wrap

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.columns import attach

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HIDDEN = {"head", "title", "script", "style", "template", "noscript", "datalist", "iframe", "object"}
#: What may stand in a head. All else closes it, as pages may leave out its end tag and that of <body>.
IN_HEAD = {"html", "head", "title", "base", "basefont", "bgsound", "link", "meta", "style", "script", "noscript",
           "noframes", "template"}
#: Drawings show the text of these elements only, and nothing within the others.
DRAWN_TEXT = {"text", "foreignobject"}
NOT_DRAWN = {"defs", "symbol", "desc", "metadata", "clippath", "mask", "marker", "pattern"}
APART = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "table", "ul", "ol", "dl", "figure"}
BLOCKS = APART | {"html", "body", "div", "article", "section", "nav", "header", "footer", "main", "aside", "form",
                  "fieldset", "address", "li", "dt", "dd", "hr", "caption", "figcaption", "details", "summary",
                  "option", "menu", "center"}
#: A start tag closes these open elements, unless one of the others stands between.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "tfoot": ({"thead", "tbody", "caption"}, {"table"}),
    "body": ({"head"}, set()),
}
PARAGRAPH = ({"p"}, {"td", "th", "table", "button", "caption"})
NOT_SHOWN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
BLANKS = re.compile(r"[ \t\n\r\f]+")
#: Marks of a new line and of an empty line between blocks, until a text's marks are settled.
LINE, GAP = "\x01", "\x02"
MARKS = re.compile(f"(?<! )(?: *[{LINE}{GAP}])+")
BETWEEN_BLOCKS = re.compile(f"[^ \n{LINE}{GAP}][ \n]*[{LINE}{GAP}][ \n{LINE}{GAP}]*[^ \n{LINE}{GAP}]")
GROUPS = {"table", "thead", "tbody", "tfoot"}
#: Elements whose lines keep their places, also within the cells of a table.
LAID_OUT = {"table", "li", "pre"}
#: List items nested deeper than this are indented no further, and cells of tables nested deeper are a line each.
INDENTED = 20
#: Wider cells wrap if others follow in their row. Only a longer word makes a column wider.
CELL_WIDTH = 40


class Element:
    __slots__ = ("tag", "shown", "drawing", "parts", "rows", "number", "tall")

    def __init__(self, tag: str, shown: bool, drawing: bool = False):
        self.tag, self.shown, self.drawing, self.parts, self.rows, self.number = tag, shown, drawing, [], [], 0
        self.tall = False


class Renderer(HTMLParser):
    """Renders a page's elements from the inside out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", True)]
        self.names: dict[str, int] = {}

    def parse_html_declaration(self, i: int) -> int:
        """Marked sections other than CDATA are comments up to the next bracket, as browsers read them."""
        if self.rawdata.startswith("<![", i) and not self.rawdata.startswith("<![CDATA[", i):
            return self._or_end(self.parse_bogus_comment(i, 0))
        return super().parse_html_declaration(i)

    def parse_starttag(self, i: int) -> int:
        return self._or_end(super().parse_starttag(i))

    def _or_end(self, end: int) -> int:
        """A page is fed whole, so a tag or comment that isn't finished runs to its end and isn't shown."""
        return len(self.rawdata) if end < 0 else end

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close()
        closes = IMPLIED.get(tag) or (PARAGRAPH if tag in BLOCKS else None)
        if closes:
            self._close_implied(*closes)
            if tag in BLOCKS and closes is not PARAGRAPH:
                self._close_implied(*PARAGRAPH)
        top = self.open[-1]
        if tag in VOID:
            if top.shown and tag == "br":
                top.parts.append("\n")
            elif top.shown and tag == "hr":
                self._add_block(top, "", LINE)
            return
        shown = top.shown and tag not in HIDDEN and not (top.drawing and tag in NOT_DRAWN)
        if shown and attrs:
            given = dict(attrs)
            shown = not ("hidden" in given or tag == "dialog" and "open" not in given
                         or given.get("style") and NOT_SHOWN.search(given["style"])
                         or top.drawing and given.get("display") == "none")
        element = Element(tag, shown, tag == "svg" or top.drawing and tag not in DRAWN_TEXT)
        if tag == "ol":
            element.number = 1
        self.open.append(element)
        self.names[tag] = self.names.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if self.names.get(tag):
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self._close()
        top = self.open[-1]
        if top.shown and not top.drawing:
            data = data.replace(LINE, "").replace(GAP, "")
            if not self.names.get("pre") and not self.names.get("textarea"):
                data = BLANKS.sub(" ", data)
                if data[:1] == " " and (not top.parts or top.parts[-1][-1:] in f" \n{LINE}{GAP}"):
                    data = data[1:] if top.parts or top.tag in BLOCKS else data
            if data:
                top.parts.append(data)

    def _close_implied(self, tags: set[str], between: set[str]) -> None:
        if not any(map(self.names.get, tags)):
            return
        for k in range(len(self.open) - 1, 0, -1):
            tag = self.open[k].tag
            if tag in tags:
                while len(self.open) > k:
                    self._close()
                return
            if tag in between:
                return

    @staticmethod
    def _add_block(parent: Element, text: str, space: str) -> None:
        parent.parts += [space, text, space] if text else [space]

    def _close(self) -> str:
        """Render the innermost element into its parent."""
        e = self.open.pop()
        self.names[e.tag] -= 1
        parent = self.open[-1]
        if not e.shown:
            return e.tag
        text = "".join(e.parts)
        if e.tag in ("td", "th") and parent.tag in GROUPS | {"tr"}:
            tall = self.names.get("table", 0) <= INDENTED and (e.tall or BETWEEN_BLOCKS.search(text))
            parent.rows.append(tidy(text) if tall else " ".join(tidy(text).split()))
            return e.tag
        if e.tag == "tr" and parent.tag in GROUPS:
            parent.rows.append(e.rows)
            parent.parts += [text] * bool(tidy(text))
        elif e.tag in ("tbody", "thead", "tfoot") and parent.tag == "table":
            parent.rows += e.rows
            parent.parts += [text] * bool(tidy(text))
        elif e.tag == "table":
            text = "\n".join(filter(None, (tidy(text), _table(e.rows))))
            self._add_block(parent, text, GAP)
        elif e.tag == "li":
            mark = f"{parent.number}. " if parent.number else "- "
            parent.number += bool(parent.number)
            text = tidy(text)
            if self.names["li"] < INDENTED:
                text = text.replace("\n", "\n" + " " * len(mark))
            self._add_block(parent, mark + text, LINE)
        elif e.tag == "pre":
            self._add_block(parent, text.strip("\n"), GAP)
        elif parent.drawing and not e.drawing:
            self._add_block(parent, text, LINE)
        elif e.tag in BLOCKS:
            nested = e.tag in ("ul", "ol") and self.names.get("li")
            self._add_block(parent, text, GAP if e.tag in APART and not nested else LINE)
        else:
            parent.parts += [text] * bool(text)
            if e.rows:  # rows outside a table
                self._add_block(parent, _table(e.rows), LINE)
        parent.tall |= e.tall or e.tag in LAID_OUT and "\n" in text
        return e.tag

    def text(self) -> str:
        self.close()
        while len(self.open) > 1:
            self._close()
        return tidy("".join(self.open[0].parts))


def _table(rows: list) -> str:
    """Rows of cells with the columns lined up. Cells of a row with several lines in one follow each other."""
    rows = [row if isinstance(row, list) else [row] for row in rows]
    widths: list[int] = []
    laid_out = []
    for row in rows:
        if any("\n" in cell for cell in row):
            laid_out += [[line] for cell in row if cell for line in cell.split("\n")]
            continue
        widths += [0] * (len(row) - len(widths))
        cells = [[cell] if len(cell) <= CELL_WIDTH else
                 wrap(cell, CELL_WIDTH, break_long_words=False, break_on_hyphens=False) for cell in row[:-1]]
        for k, cell in enumerate(cells):
            widths[k] = max(widths[k], *map(len, cell))
        laid_out += zip_longest(*cells, row[-1:], fillvalue="")
    return "\n".join("  ".join([*map(str.ljust, line[:-1], widths), line[-1]]).rstrip() for line in laid_out)


def tidy(text: str) -> str:
    """The text with its marks settled: the wider of neighbouring spaces counts."""
    return MARKS.sub(lambda m: "\n\n" if GAP in m.group() else "\n", text.strip(f" \n{LINE}{GAP}"))


def visible_text(page: str | None) -> str | None:
    if page is None:
        return None
    renderer = Renderer()
    renderer.feed(page)
    return renderer.text()


def extract_text(df: DataFrame, html: str = "html", into: str = "visible_text") -> DataFrame:
    """``df`` without its ``html`` column and with each page's visible text."""

    @F.pandas_udf("text string")
    def render(pages: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"text": pd.Series([visible_text(p) for p in pages], dtype=object)})

    out = attach(df, render(F.col(f"`{html}`")), ["text"]) if into == "text" else df.withColumn(
        into, render(F.col(f"`{html}`"))["text"])
    return out.drop(html)
