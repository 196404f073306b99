"""Element rows from HTML and XML bodies.

Pages are turned into one row per element by an Arrow-batched ``mapInArrow``
stage over the standard library's ``html.parser``; everything after that
(which table a row belongs to, which cell follows a label, which block is
shown) is plain relational work on those rows. The stage is map-side: pages
are never grouped or shuffled to be parsed.

Element columns:
    fetch_id, url   carried from the input row
    pos             pre-order index of the element in its document, from 0
    nth             index among the document's elements with the same tag
    tag             lower-case tag name (XML tag case is ignored)
    parent          pos of the parent element, -1 at the top
    sib             index among the parent's element children, from 0
    anc, anc_tags   positions and tags of the ancestors, outermost first
    anc_sigs        ancestors as ``tag#id.class1.class2`` signatures
    attrs           attributes (lower-case names)
    classes         the class attribute split on whitespace
    display         inline ``display`` of the nearest ancestor-or-self that
                    sets one (e.g. 'block', 'none'), else null
    hidden          some ancestor-or-self has inline ``display: none``
    text            all text inside the element, entities decoded
    own_text        the element's direct text only (children excluded)
    first_tag, first_text   tag and text of the first child element
    lead_text       direct text before the first child element
    row_index       for a tr, its 0-based index among the rows of its nearest
                    table; for other elements, that of their nearest tr
    row_table       document-order index of that row's table (its ``nth``)

Comments, ``script`` and ``style`` content are ignored.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ELEMENT_SCHEMA = (
    "fetch_id bigint, url string, pos int, tag string, nth int, parent int, sib int, "
    "anc array<int>, anc_tags array<string>, anc_sigs array<string>, "
    "attrs map<string,string>, classes array<string>, display string, hidden boolean, "
    "text string, own_text string, first_tag string, first_text string, lead_text string, "
    "row_index int, row_table int"
)

_VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                   "meta", "param", "source", "track", "wbr"))
_SKIP = frozenset(("script", "style"))
_DISPLAY = re.compile(r"display\s*:\s*([a-zA-Z-]+)")


class _Element:
    __slots__ = ("pos", "tag", "parent", "sib", "anc", "attrs", "classes", "display",
                 "hidden", "start", "end", "own", "n_children", "first", "lead_done", "lead")

    def __init__(self, pos, tag, parent, sib, anc, attrs, display, hidden, start):
        self.pos, self.tag, self.parent, self.sib, self.anc = pos, tag, parent, sib, anc
        self.attrs = attrs
        self.classes = (attrs.get("class") or "").split()
        self.display, self.hidden, self.start = display, hidden, start
        self.end = start
        self.own: list[str] = []
        self.n_children = 0
        self.first = None
        self.lead: list[str] = []
        self.lead_done = False


class _Collector(HTMLParser):
    """Builds element records with a stack; tolerant of unclosed tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements: list[_Element] = []
        self.stack: list[_Element] = []
        self.chunks: list[str] = []
        self.skip_depth = 0

    # -- structure -------------------------------------------------------
    def _close_to(self, index: int) -> None:
        while len(self.stack) > index:
            el = self.stack.pop()
            el.end = len(self.chunks)

    def _innermost(self, tags) -> int:
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag in tags:
                return i
        return -1

    def _implicit_close(self, tag: str) -> None:
        if tag in ("td", "th"):
            i = self._innermost(("td", "th", "tr", "table"))
            if i >= 0 and self.stack[i].tag in ("td", "th"):
                self._close_to(i)
        elif tag == "tr":
            i = self._innermost(("tr", "table"))
            if i >= 0 and self.stack[i].tag == "tr":
                self._close_to(i)
        elif tag in ("thead", "tbody", "tfoot"):
            i = self._innermost(("thead", "tbody", "tfoot", "table"))
            if i >= 0 and self.stack[i].tag != "table":
                self._close_to(i)
        elif tag in ("p", "div", "table", "ul", "ol"):
            i = self._innermost(("p",))
            if i >= 0 and i == len(self.stack) - 1:
                self._close_to(i)
        elif tag == "li":
            i = self._innermost(("li", "ul", "ol"))
            if i >= 0 and self.stack[i].tag == "li":
                self._close_to(i)

    def _open(self, tag: str, attrs, void: bool) -> None:
        if self.skip_depth:
            if tag in _SKIP and not void:
                self.skip_depth += 1
            return
        if tag in _SKIP:
            if not void:
                self.skip_depth = 1
            return
        self._implicit_close(tag)
        amap = {}
        for k, v in attrs:
            if k not in amap:
                amap[k] = "" if v is None else v
        parent = self.stack[-1] if self.stack else None
        style = amap.get("style")
        own_display = None
        if style:
            m = _DISPLAY.search(style)
            if m:
                own_display = m.group(1).lower()
        display = own_display if own_display is not None else (parent.display if parent else None)
        hidden = (own_display == "none") or (parent.hidden if parent else False)
        if parent is not None:
            sib = parent.n_children
            parent.n_children += 1
            parent.lead_done = True
        else:
            sib = sum(1 for e in self.elements if e.parent == -1)
        el = _Element(len(self.elements), tag, parent.pos if parent else -1, sib,
                      [e.pos for e in self.stack], amap, display, hidden, len(self.chunks))
        if parent is not None and parent.first is None:
            parent.first = el
        self.elements.append(el)
        if not void:
            self.stack.append(el)

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, tag in _VOID)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, True)

    def handle_endtag(self, tag):
        if self.skip_depth:
            if tag in _SKIP:
                self.skip_depth -= 1
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                self._close_to(i)
                return

    def handle_data(self, data):
        if self.skip_depth or not data:
            return
        self.chunks.append(data)
        if self.stack:
            top = self.stack[-1]
            top.own.append(data)
            if not top.lead_done:
                top.lead.append(data)

    def finish(self):
        self.close()
        self._close_to(0)


def _signature(el: _Element) -> str:
    sig = el.tag
    if "id" in el.attrs:
        sig += "#" + el.attrs["id"]
    for c in el.classes:
        sig += "." + c
    return sig


def parse_elements(body: str) -> list[dict]:
    """Element records of one document (see the module docstring)."""
    p = _Collector()
    try:
        p.feed(body)
        p.finish()
    except Exception:  # malformed markup: keep what was parsed so far
        p._close_to(0)
    els = p.elements
    out = []
    seen: dict[str, int] = {}
    table_nth: dict[int, int] = {}
    rows_in: dict[int, int] = {}
    row_of: dict[int, tuple[int, int]] = {}
    for el in els:
        nth = seen.get(el.tag, 0)
        seen[el.tag] = nth + 1
        # Row position carried by every element, so that a table's rows and
        # cells need no relational numbering later.
        row = None
        if el.tag == "table":
            table_nth[el.pos] = nth
        if el.tag == "tr":
            t = next((a for a in reversed(el.anc) if els[a].tag == "table"), None)
            if t is not None:
                row = (rows_in.get(t, 0), table_nth[t])
                rows_in[t] = row[0] + 1
                row_of[el.pos] = row
        else:
            tr = next((a for a in reversed(el.anc) if els[a].tag == "tr"), None)
            if tr is not None:
                row = row_of.get(tr)
        text = "".join(p.chunks[el.start:el.end])
        first = el.first
        out.append({
            "pos": el.pos, "tag": el.tag, "nth": nth, "parent": el.parent, "sib": el.sib,
            "anc": el.anc, "anc_tags": [els[i].tag for i in el.anc],
            "anc_sigs": [_signature(els[i]) for i in el.anc],
            "attrs": list(el.attrs.items()), "classes": el.classes,
            "display": el.display, "hidden": el.hidden,
            "text": text, "own_text": "".join(el.own),
            "first_tag": first.tag if first is not None else None,
            "first_text": "".join(p.chunks[first.start:first.end]) if first is not None else None,
            "lead_text": "".join(el.lead),
            "row_index": row[0] if row else None, "row_table": row[1] if row else None,
        })
    return out


#: Element rows of an output batch; a page's rows stay together.
BATCH_ROWS = 4096

_ARROW_SCHEMA = pa.schema([
    ("fetch_id", pa.int64()), ("url", pa.string()), ("pos", pa.int32()), ("tag", pa.string()),
    ("nth", pa.int32()), ("parent", pa.int32()), ("sib", pa.int32()), ("anc", pa.list_(pa.int32())),
    ("anc_tags", pa.list_(pa.string())), ("anc_sigs", pa.list_(pa.string())),
    ("attrs", pa.map_(pa.string(), pa.string())), ("classes", pa.list_(pa.string())),
    ("display", pa.string()), ("hidden", pa.bool_()), ("text", pa.string()),
    ("own_text", pa.string()), ("first_tag", pa.string()), ("first_text", pa.string()),
    ("lead_text", pa.string()), ("row_index", pa.int32()), ("row_table", pa.int32()),
])


def _scan_batches(batches):
    names = _ARROW_SCHEMA.names
    cols = {n: [] for n in names}
    for batch in batches:
        fids = batch.column("fetch_id").to_pylist()
        urls = batch.column("url").to_pylist()
        bodies = batch.column("body").to_pylist()
        for fid, url, body in zip(fids, urls, bodies):
            if body is None:
                continue
            for rec in parse_elements(body):
                cols["fetch_id"].append(fid)
                cols["url"].append(url)
                for n in names[2:]:
                    cols[n].append(rec[n])
            if len(cols["pos"]) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pydict(cols, schema=_ARROW_SCHEMA)
                cols = {n: [] for n in names}
    yield pa.RecordBatch.from_pydict(cols, schema=_ARROW_SCHEMA)


def html_elements(docs: DataFrame) -> DataFrame:
    """Element rows of every (fetch_id, url, body) document."""
    return docs.select("fetch_id", "url", "body").mapInArrow(_scan_batches, ELEMENT_SCHEMA)


# -- relational helpers over element rows ---------------------------------

def has_class(name: str, col: str = "classes") -> Column:
    return F.array_contains(F.col(col), name)


def nearest_ancestor(tag: str) -> Column:
    """pos of the nearest ancestor with this tag, null when none."""
    k = F.array_position(F.reverse(F.col("anc_tags")), F.lit(tag))
    return F.when(k > 0, F.element_at(F.col("anc"), -k.cast("int")))


def shown() -> Column:
    """Inline display resolves to block and nothing above hides it."""
    return (F.col("display") == "block") & ~F.col("hidden")


def attr(name: str) -> Column:
    return F.col("attrs").getItem(name)


def clean_cell(c: Column) -> Column:
    """Cell text: CR removed, LF to space, whitespace stripped at both ends."""
    return strip(F.translate(F.regexp_replace(c, "\r", ""), "\n", " "))


def strip(c: Column) -> Column:
    """Strip Unicode whitespace from both ends (like Python's str.strip)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
