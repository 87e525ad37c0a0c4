"""Reduce raw HTML pages to the few structures the extraction rules read.

Parsing HTML is the one step that needs Python: each page is parsed once by
:func:`parse_html` inside ``mapInArrow`` (Arrow batches),
and reduced to plain columns: cleaned title and visible text, link targets,
the tables that rules read as rows of cell texts, the formation spans, the market odds of
two-rider tickets, the weather line and the refund items. The extraction rules then run as native Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_WS = re.compile(r"\s+")
# Captions of the exacta and quinella odds tables, with the bet type of each.
PAIR_ODDS_CAPTIONS = {"2車単": "2T", "2車複": "2F"}
# Words that together mark the table of a card's riders.
RIDER_TABLE_WORDS = ("競走得点", "S", "B")
# Class names of the tables of past races and of a race's result.
TIMES_TABLE, RESULT_TABLE = "past_racecard_table", "result_table"
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


def clean_text(s: str) -> str:
    """Collapse every run of Unicode whitespace (full-width space included) to one space and trim."""
    return _WS.sub(" ", s).strip()


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def text(self) -> str:
        """Text of the node and its descendants, script and style excluded."""
        out = []
        stack = [iter(self.children)]
        while stack:
            for c in stack[-1]:
                if isinstance(c, str):
                    out.append(c)
                elif c.tag not in _RAW:
                    stack.append(iter(c.children))
                    break
            else:
                stack.pop()
        return "".join(out)

    def iter(self, tag=None):
        """Descendant elements in document order, optionally of one tag."""
        out = []
        stack = [iter(self.children)]
        while stack:
            for c in stack[-1]:
                if isinstance(c, _Node):
                    if tag is None or c.tag == tag:
                        out.append(c)
                    stack.append(iter(c.children))
                    break
            else:
                stack.pop()
        return out


# One token at a time: a script or style element with its raw body, comment,
# declaration, processing instruction, end tag, start tag (quoted attribute
# values may hold '>'), text, or a stray '<'.
_TOKEN = re.compile(
    r"<(script|style)\b((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>(.*?)(?:</\1\s*>|\Z)"
    r"|<!--.*?(?:-->|\Z)|<![^>]*>?|<\?[^>]*>?"
    r"|</([a-zA-Z][^\s/>]*)[^>]*>?"
    r"|<([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|[^<]+|<",
    re.S | re.I,
)
_ATTR = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_RAW = ("script", "style")


def _attrs(text: str) -> dict:
    out = {}
    for m in _ATTR.finditer(text):
        name = m.group(1).lower()
        if name not in out:
            v = m.group(2) if m.group(2) is not None else m.group(3) if m.group(3) is not None else m.group(4)
            out[name] = unescape(v) if v else ""
    return out


def parse_html(html: str) -> _Node:
    """Build an element tree from HTML in one regular-expression pass.

    Tag and attribute names are lower-cased, character references decoded,
    script and style bodies kept as raw text, void elements never opened, and
    an end tag closes the nearest open element of its name (unmatched end tags
    are ignored). Tokenising with one compiled pattern costs a fraction of an
    event-driven parser per page, which matters because parsing is the only
    per-byte Python work of page ingest.
    """
    root = _Node("#root", {}, None)
    cur = root
    for m in _TOKEN.finditer(html):
        raw_tag, raw_attrs, raw_body, end_tag, tag, attrs = m.groups()
        if tag is not None:
            tag = tag.lower()
            node = _Node(tag, _attrs(attrs) if attrs.strip() else {}, cur)
            cur.children.append(node)
            if tag not in _VOID and not attrs.rstrip().endswith("/"):
                cur = node
        elif end_tag is not None:
            end_tag = end_tag.lower()
            node = cur
            while node is not None and node.tag != end_tag:
                node = node.parent
            if node is not None and node.parent is not None:
                cur = node.parent
        elif raw_tag is not None:
            node = _Node(raw_tag.lower(), _attrs(raw_attrs) if raw_attrs.strip() else {}, cur)
            cur.children.append(node)
            if raw_body:
                node.children.append(raw_body)
        else:
            tok = m.group(0)
            if tok[0] != "<" or tok == "<":
                cur.children.append(unescape(tok) if "&" in tok else tok)
    return root


def _index(root: _Node) -> tuple[dict[str, list[_Node]], str]:
    """One walk of the page: elements by tag in document order, and the page text.

    The text is every text node outside script and style, concatenated
    without separators, then cleaned.
    """
    by_tag: dict[str, list[_Node]] = {}
    text = []
    stack = [(iter(root.children), False)]
    while stack:
        children, raw = stack[-1]
        for c in children:
            if isinstance(c, str):
                if not raw:
                    text.append(c)
            else:
                by_tag.setdefault(c.tag, []).append(c)
                stack.append((iter(c.children), raw or c.tag in _RAW))
                break
        else:
            stack.pop()
    return by_tag, clean_text("".join(text))


def _table(t: _Node, with_cells: bool) -> dict:
    """A table as rows: every ``tr`` inside it in document order.

    ``cells`` holds the row's ``td`` texts; ``hcells`` holds ``td`` and ``th``
    texts in document order, and is null when the row has no ``th``. ``times``
    holds the fourth span of each list item that has as many. The table's text
    and cells are null without ``with_cells``.
    """
    texts = lambda cells: [clean_text(c.text()) for c in cells] if with_cells else None
    rows = []
    for tr in t.iter("tr"):
        cells, lis = [], []
        for node in tr.iter():
            if node.tag == "td" or node.tag == "th":
                cells.append(node)
            elif node.tag == "li":
                lis.append(node)
        tds = [c for c in cells if c.tag == "td"]
        num = next((clean_text(td.text()) for td in tds if "num" in td.classes()), None)
        spans = [[*li.iter("span")] for li in lis]
        times = [clean_text(s[3].text()) for s in spans if len(s) >= 4]
        hcells = texts(cells) if len(cells) != len(tds) else None
        rows.append({"cells": texts(tds), "hcells": hcells, "num": num, "times": times})
    return {"cls": " ".join(t.classes()), "text": clean_text(t.text()) if with_cells else None, "rows": rows}


def _tables(tables: list[_Node]) -> list[dict]:
    """The page's first table and those of riders, past races and results, in document order.

    Of a table of past races only the times are read, unless it is one of the
    others too. Odds tables hold most cells of a card; :func:`_pair_odds`
    reads what is needed of them.
    """
    out = []
    for i, t in enumerate(tables):
        cls, text = " ".join(t.classes()), t.text()
        with_cells = i == 0 or RESULT_TABLE in cls or all(word in text for word in RIDER_TABLE_WORDS)
        if with_cells or TIMES_TABLE in cls:
            out.append(_table(t, with_cells))
    return out


def _pair_odds(tables: list[_Node]) -> list[dict]:
    """Market odds of two-rider tickets as on the page: a header cell and the text of the next data cell in its row."""
    out = []
    for t in tables:
        caption = next(iter(t.iter("caption")), None)
        bet_type = PAIR_ODDS_CAPTIONS.get(clean_text(caption.text())) if caption is not None else None
        if bet_type is None or "odds_table" not in " ".join(t.classes()):
            continue
        for tr in t.iter("tr"):
            cells = [c for c in tr.iter() if c.tag in ("th", "td")]
            odds = None
            found = []
            for c in reversed(cells):
                if c.tag == "td":
                    odds = _WS.sub("", c.text())
                else:
                    found.append({"bet_type": bet_type, "combo": _WS.sub("", c.text()), "odds": odds})
            out += reversed(found)
    return out


def _formation(dts: list[_Node]):
    for dt in dts:
        if "並び予想" in dt.text():
            sib = dt.parent.children[dt.parent.children.index(dt) + 1:]
            dd = next((c for c in sib if isinstance(c, _Node) and c.tag == "dd"), None)
            if dd is None:
                return []
            return [
                {"space": "space" in sp.classes(), "text": clean_text(sp.text())}
                for sp in dd.iter("span")
                if "icon_p" in sp.classes()
            ]
    return None


def _refunds(tables: list[_Node]) -> list[dict]:
    out = []
    refund_table = next((t for t in tables if "refund_table" in t.classes()), None)
    if refund_table is not None:
        for dl in refund_table.iter("dl"):
            if "cf" in dl.classes():
                dt = next(iter(dl.iter("dt")), None)
                dd = next(iter(dl.iter("dd")), None)
                if dt is not None and dd is not None:
                    out.append({"dt": _WS.sub("", dt.text()), "dd": clean_text(dd.text())})
    return out


def reduce_page(html: str | None, names: list[str]) -> dict:
    """Parse one page into the reduced columns ``names`` (see :data:`REDUCED_FIELDS`)."""
    try:
        root = parse_html(html or "")
        ok = True
    except Exception:
        root = _Node("#root", {}, None)
        ok = False
    by_tag, page_text = _index(root)
    tables = by_tag.get("table", [])
    title = next(iter(by_tag.get("title", [])), None)
    weather = next((p for p in by_tag.get("p", []) if "weather" in p.classes()), None)
    columns = {
        "parsed": lambda: ok,
        "title": lambda: clean_text(title.text()) if title is not None else None,
        "text": lambda: page_text,
        "hrefs": lambda: [a.attrs.get("href", "") for a in by_tag.get("a", []) if "href" in a.attrs],
        "formation": lambda: _formation(by_tag.get("dt", [])),
        "tables": lambda: _tables(tables),
        "pair_odds": lambda: _pair_odds(tables),
        "weather_text": lambda: clean_text(weather.text()) if weather is not None else None,
        "refunds": lambda: _refunds(tables),
    }
    return {n: columns[n]() for n in names}


_ROW = T.StructType([
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("hcells", T.ArrayType(T.StringType())),
    T.StructField("num", T.StringType()),
    T.StructField("times", T.ArrayType(T.StringType())),
])
_TABLE = T.StructType([
    T.StructField("cls", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("rows", T.ArrayType(_ROW)),
])
REDUCED_FIELDS = [
    T.StructField("parsed", T.BooleanType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("hrefs", T.ArrayType(T.StringType())),
    T.StructField(
        "formation",
        T.ArrayType(T.StructType([T.StructField("space", T.BooleanType()), T.StructField("text", T.StringType())])),
    ),
    T.StructField("tables", T.ArrayType(_TABLE)),
    T.StructField(
        "pair_odds", T.ArrayType(T.StructType([T.StructField(c, T.StringType()) for c in ("bet_type", "combo", "odds")]))
    ),
    T.StructField("weather_text", T.StringType()),
    T.StructField(
        "refunds", T.ArrayType(T.StructType([T.StructField("dt", T.StringType()), T.StructField("dd", T.StringType())]))
    ),
]


# Bytes of HTML that are parsed before their reduced pages are passed on.
PART_BYTES = 1 << 20


def reduce_batch(batch, keep: list[str], schema):
    """The reduced pages of an Arrow batch, in parts that end once ``PART_BYTES`` of HTML are parsed.

    A task so holds the reduced structures of a few pages, however many a batch has.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    names = [n for n in schema.names if n not in keep]
    start = size = 0
    for end, n in enumerate(pc.binary_length(batch.column("html")).to_pylist(), 1):
        size += n or 0
        if size >= PART_BYTES or end == batch.num_rows:
            part = batch.slice(start, end - start)
            reduced = [reduce_page(h, names) for h in part.column("html").to_pylist()]
            arrays = [part.column(k) for k in keep]
            arrays += [pa.array([r[n] for r in reduced], type=schema.field(n).type) for n in names]
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)
            start, size = end, 0


def reduce_pages(pages: DataFrame, keep: list[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Add the reduced structure to each page; ``keep`` lists the columns carried through.

    ``pages`` must have an ``html`` column. The raw HTML is dropped after
    parsing, so later stages move only the small reduced columns; ``columns``
    names those wanted (default: all). The stage
    runs in ``mapInArrow``: the nested reduced structures are built as Arrow
    arrays directly, without a detour through pandas objects.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    from banklap.session import ship_package

    ship_package(pages.sparkSession)
    in_cols = list(dict.fromkeys([*keep, "html"]))
    fields = [f for f in pages.select(*in_cols).schema.fields if f.name in keep]
    schema = T.StructType(fields + [f for f in REDUCED_FIELDS if columns is None or f.name in columns])
    arrow_schema = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            yield from reduce_batch(batch, keep, arrow_schema)

    return pages.select(*in_cols).mapInArrow(run, schema)
