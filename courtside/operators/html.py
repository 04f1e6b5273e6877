"""Scan of stored HTML pages: the one Python step of page extraction.

``scan_elements`` runs the standard library's ``html.parser`` inside Spark
tasks (``mapInArrow``, Arrow batches in and out) and gives one row per page:

    page_id, elements, headers, heads, rows

``headers`` holds the text of every ``th`` and ``heads`` that of every ``td``
inside a ``thead``, in document order. ``rows`` holds every ``tr`` with its
classes, whether it lies in a ``tbody``, and its cells. A cell has its text
and those of its first link, first span and first ``visible-xs`` span (NULL
without one). ``elements`` lists the elements of the wanted tags for readers
that look for other things than tables, such as links:

    idx, tag, cls, attrs, parent, anc, within, text

``idx`` numbers start tags in document order, ``parent`` is the idx of the
enclosing element, ``anc`` lists every enclosing element (outermost first) as
(idx, tag, cls), ``within`` maps each enclosing tag name to the idx of the
nearest enclosing element with that tag, and ``text`` is the element's full
text content with entities decoded.

All selection rules (which rows, which cells, which links) are column
expressions over this table in the modules that use it; the scan itself knows
nothing about the sites. It repairs the usual unclosed tags the way browsers
do: a new cell closes the open cell, a new row the open row, a new option the
open option, and so on.

Pages are independent, so the scan is a narrow, per-partition step; its cost
grows with the bytes of HTML and is spread over all tasks. Cells stay nested
in their page, so no shuffle is needed to put rows together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser
from itertools import accumulate

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the task, so executors need no installed copy
# of the package to run the scan.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANCESTOR = T.StructType(
    [
        T.StructField("idx", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("cls", T.ArrayType(T.StringType())),
    ]
)

ELEMENT = T.StructType(
    [
        T.StructField("idx", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("cls", T.ArrayType(T.StringType())),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
        T.StructField("parent", T.IntegerType()),
        T.StructField("anc", T.ArrayType(ANCESTOR)),
        T.StructField("within", T.MapType(T.StringType(), T.IntegerType())),
        T.StructField("text", T.StringType()),
    ]
)

CELL = T.StructType(
    [
        T.StructField("th", T.BooleanType()),
        T.StructField("child", T.BooleanType()),   # directly inside its row
        T.StructField("text", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("span", T.StringType()),
        T.StructField("visible", T.StringType()),
    ]
)

ROW = T.StructType(
    [
        T.StructField("cls", T.ArrayType(T.StringType())),
        T.StructField("body", T.BooleanType()),
        T.StructField("cells", T.ArrayType(CELL)),
    ]
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("elements", T.ArrayType(ELEMENT)),
        T.StructField("headers", T.ArrayType(T.StringType())),
        T.StructField("heads", T.ArrayType(T.StringType())),
        T.StructField("rows", T.ArrayType(ROW)),
    ]
)

# Elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# A start tag of the key closes an open element of one of the listed tags,
# provided no element of the "scope" tags lies between them.
_IMPLIED_END = {
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th"}, {"table", "thead", "tbody", "tfoot"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "option": ({"option"}, {"select", "datalist", "optgroup"}),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "p": ({"p"}, {"div", "td", "th", "li", "body"}),
}


# Tags with quoted attributes only, and a doctype. Pages made of these and text are cut with one pattern.
_PLAIN_TAG = re.compile(
    r"""(</?[A-Za-z][A-Za-z0-9]*+(?:[ \t\r\n]++[A-Za-z][-A-Za-z0-9_:]*+(?:="[^"<>]*+"|='[^'<>]*+')?+)*+[ \t\r\n]*+/?>|<![Dd][Oo][Cc][Tt][Yy][Pp][Ee][^<>]*+>)""")
# The same, but neighbouring cells that hold only text are one piece.
_PLAIN_CELLS_OR_TAG = re.compile(r"(<td>[^<]*+</td>(?:[ \t\r\n]*+<td>[^<]*+</td>)*+|" + _PLAIN_TAG.pattern[1:])
_BETWEEN_CELLS = re.compile(r"</td>([ \t\r\n]*+)<td>")
# Elements whose content isn't markup.
_RAW = re.compile(r"<(?:script|style|textarea|xmp|iframe|noembed|noframes|noscript|plaintext)|<title[^<>]*>[^<]*<(?!/title>)", re.I)


class _OneTag(HTMLParser):
    """Keeps the one tag it is fed as (kind, name, attributes, classes)."""

    found: tuple = ("other", "", {}, [])

    def _keep(self, kind, tag, attrs):
        attr_map = dict(reversed(attrs))   # the first of repeated attributes counts
        self.found = kind, tag, {k: attr_map[k] for k, _ in attrs}, (attr_map.get("class") or "").split()

    def handle_starttag(self, tag, attrs):
        self._keep("start", tag, attrs)

    def handle_startendtag(self, tag, attrs):
        self._keep("both", tag, attrs)

    def handle_endtag(self, tag):
        self._keep("end", tag, [])


_ATTRIBUTE = re.compile(r"""[ \t\r\n]([A-Za-z][-A-Za-z0-9_:]*)(?:="([^"]*)"|='([^']*)')?""")


@lru_cache(maxsize=10_000)
def _read_tag(raw: str) -> tuple:
    """A plain tag's parts; pages repeat few different tags many times."""
    if raw.startswith("<a ") and "&" not in raw and not raw.endswith("/>"):   # links differ in their address
        attrs = {}
        for name, double, single in _ATTRIBUTE.findall(raw):
            attrs.setdefault(name.lower(), double or single or None)
        return "start", "a", attrs, (attrs.get("class") or "").split()
    parser = _OneTag()
    parser.feed(raw)
    return parser.found


class _Collector(HTMLParser):
    """Tracks open elements and records those whose tag is wanted."""

    plain = _PLAIN_TAG

    def __init__(self, wanted: frozenset[str] | None, ancestors: bool = True):
        super().__init__(convert_charrefs=True)
        self.wanted = wanted
        self.ancestors = ancestors
        self.pieces: list[str] = []
        # [idx, tag, cls, attrs, parent, anc, first_piece, within, within of its children]
        self.stack: list[list] = []
        self.next_idx = 0
        self.out: list[tuple] = []

    # -- tree bookkeeping -----------------------------------------------------
    def _close_top(self) -> None:
        idx, tag, cls, attrs, parent, anc, start, within, _ = self.stack.pop()
        if self.wanted is None or tag in self.wanted:
            self.out.append((idx, tag, cls, attrs, parent, anc, within,
                             "".join(self.pieces[start:])))

    def _close_through(self, pos: int) -> None:
        while len(self.stack) > pos:
            self._close_top()

    def _implied_end(self, tag: str) -> None:
        rule = _IMPLIED_END.get(tag)
        if rule is None:
            return
        closes, scope = rule
        for pos in range(len(self.stack) - 1, -1, -1):
            open_tag = self.stack[pos][1]
            if open_tag in closes:
                self._close_through(pos)
                return
            if open_tag in scope:
                return

    def handle_starttag(self, tag, attrs):
        attr_map = {}
        for k, v in attrs:
            if k not in attr_map:
                attr_map[k] = v
        self._start(tag, attr_map, (attr_map.get("class") or "").split())

    def _start(self, tag: str, attr_map: dict, cls: list[str]) -> None:
        if tag in _IMPLIED_END:
            self._implied_end(tag)
        idx = self.next_idx
        self.next_idx += 1
        parent, within = -1, {}
        if self.stack:
            top = self.stack[-1]
            parent = top[0]
            if top[8] is None:
                top[8] = {**top[7], top[1]: parent}
            within = top[8]
        listed = self.ancestors and (self.wanted is None or tag in self.wanted)
        anc = [(e[0], e[1], e[2]) for e in self.stack] if listed else []
        entry = [idx, tag, cls, attr_map, parent, anc, len(self.pieces), within, None]
        if tag in VOID_TAGS:
            self.stack.append(entry)
            self._close_top()
        else:
            self.stack.append(entry)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        self._end_empty(tag)

    def _end_empty(self, tag: str) -> None:
        if tag not in VOID_TAGS and self.stack and self.stack[-1][1] == tag:
            self._close_top()

    def handle_endtag(self, tag):
        for pos in range(len(self.stack) - 1, -1, -1):
            if self.stack[pos][1] == tag:
                self._close_through(pos)
                return

    def handle_data(self, data):
        self.pieces.append(data)

    def read(self, html: str) -> None:
        """Take in a whole page, as ``feed`` does; plain pages are cut into tags and texts at once."""
        parts = self.plain.split(html)
        if "<" in "".join(parts[::2]) or _RAW.search(html):
            self.feed(html)
            return
        if parts[0]:
            self.pieces.append(unescape(parts[0]))
        if "&" in html:
            parts[2::2] = map(unescape, parts[2::2])
        self._read_parts(parts[1::2], parts[2::2])

    def _read_parts(self, tags: list[str], texts: list[str]) -> None:
        """Take in plain tags, each with the text behind it."""
        for raw, text in zip(tags, texts):
            kind, tag, attr_map, cls = _read_tag(raw)
            if kind == "end":
                self.handle_endtag(tag)
            elif kind != "other":
                self._start(tag, attr_map, cls)
                if kind == "both":
                    self._end_empty(tag)
            if text:
                self.pieces.append(text)

    def finish(self) -> list[tuple]:
        self.close()
        self._close_through(0)
        return self.out


class _Tables(_Collector):
    """Keeps the header texts of a page, and its rows with their cells."""

    plain = _PLAIN_CELLS_OR_TAG

    def __init__(self):
        super().__init__(None, False)
        self.headers: list[list] = []
        self.heads: list[list] = []
        self.rows: list[tuple] = []
        # [row, tag, first piece, cell, in a thead, in a tbody, places for the text]; the row and
        # cell are those that the element's content lies in.
        self.stack: list[list] = [[None, "", 0, None, False, False, ()]]

    def _start(self, tag: str, attr_map: dict, cls: list[str]) -> None:
        if tag in _IMPLIED_END:
            self._implied_end(tag)
        row, outer, _, cell, head, body, _ = self.stack[-1]
        places = ()
        if tag == "td" or tag == "th":
            # th, child, text, link, span, visible, row
            found = [tag == "th", outer == "tr", "", None, None, None, row]
            places = ((found, 2),)
            if row is not None:
                row[2].append(found)
            if tag == "th":
                self.headers.append(found)
            else:
                cell = found
                if head:
                    self.heads.append(found)
        elif tag == "tr":
            row = (cls, body, [])
            self.rows.append(row)
        elif tag == "a" or tag == "span":
            if cell is not None and row is not None and cell[6] is row:
                wanted = (3,) if tag == "a" else (4, 5) if "visible-xs" in cls else (4,)
                places = [(cell, i) for i in wanted if cell[i] is None]
                for _, i in places:
                    cell[i] = ""
        elif tag == "thead":
            head = True
        elif tag == "tbody":
            body = True
        elif tag in VOID_TAGS:
            return
        self.stack.append([row, tag, len(self.pieces), cell, head, body, places])

    def _read_parts(self, tags: list[str], texts: list[str]) -> None:
        pieces, stack = self.pieces, self.stack
        for raw, text in zip(tags, texts):
            if raw[-5:] == "</td>" and raw != "</td>":
                parts = _BETWEEN_CELLS.split(raw[4:-5])   # cell, white space, cell, ...
                if "&" in raw:
                    parts = list(map(unescape, parts))
                top = stack[-1]
                if top[1] == "tr" and not top[4]:
                    top[0][2].extend([(False, True, value, None, None, None, None) for value in parts[::2]])
                    pieces.extend(parts)
                else:
                    for value, space in zip(parts[::2], [*parts[1::2], ""]):
                        self._start("td", {}, [])
                        pieces.append(value)
                        self._close_top()
                        pieces.append(space)
            else:
                kind, tag, attr_map, cls = _read_tag(raw)
                if kind == "end":
                    if stack[-1][1] == tag:
                        self._close_top()
                    else:
                        self.handle_endtag(tag)
                elif kind != "other":
                    self._start(tag, attr_map, cls)
                    if kind == "both":
                        self._end_empty(tag)
            if text:
                pieces.append(text)

    def _close_top(self) -> None:
        _, _, first, _, _, _, places = self.stack.pop()
        if places:
            text = "".join(self.pieces[first:])
            for found, i in places:
                found[i] = text

    def finish(self) -> "_Tables":
        self.close()
        self._close_through(1)
        return self


def page_elements(html: str | None, wanted: frozenset[str] | None,
                  ancestors: bool = True) -> list[tuple]:
    """Elements of one page as (idx, tag, cls, attrs, parent, anc, within, text) tuples."""
    if html is None:
        return []
    parser = _Collector(wanted, ancestors)
    parser.read(html)
    return parser.finish()


def _string_lists(lists: list[list[str]]) -> pa.ListArray:
    offsets = [0]
    flat: list[str] = []
    for items in lists:
        flat.extend(items)
        offsets.append(len(flat))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.string()))


def _lists(lists: list[list], values: pa.Array) -> pa.ListArray:
    """The values as lists that are as long as the given ones."""
    return pa.ListArray.from_arrays(pa.array([0, *accumulate(map(len, lists))], pa.int32()), values)


def _elements_array(rows: list[tuple]) -> pa.StructArray:
    cols = list(zip(*rows)) if rows else [[] for _ in range(8)]
    # Ancestors as one flat struct array plus list offsets: much cheaper than
    # converting a Python dict per ancestor.
    anc_offsets = [0]
    anc_idx: list[int] = []
    anc_tag: list[str] = []
    anc_cls: list[list[str]] = []
    for anc in cols[5]:
        for a_idx, a_tag, a_cls in anc:
            anc_idx.append(a_idx)
            anc_tag.append(a_tag)
            anc_cls.append(a_cls)
        anc_offsets.append(len(anc_idx))
    anc_struct = pa.StructArray.from_arrays(
        [pa.array(anc_idx, pa.int32()), pa.array(anc_tag, pa.string()), _string_lists(anc_cls)],
        names=["idx", "tag", "cls"],
    )
    map_offsets = [0]
    keys: list[str] = []
    values: list[str | None] = []
    for m in cols[3]:
        keys.extend(m)
        values.extend(m.values())
        map_offsets.append(len(keys))
    within_offsets = [0]
    within_keys: list[str] = []
    within_values: list[int] = []
    for m in cols[6]:
        within_keys.extend(m)
        within_values.extend(m.values())
        within_offsets.append(len(within_keys))
    return pa.StructArray.from_arrays([
        pa.array(cols[0], pa.int32()),
        pa.array(cols[1], pa.string()),
        _string_lists(cols[2]),
        pa.MapArray.from_arrays(pa.array(map_offsets, pa.int32()),
                                pa.array(keys, pa.string()), pa.array(values, pa.string())),
        pa.array(cols[4], pa.int32()),
        pa.ListArray.from_arrays(pa.array(anc_offsets, pa.int32()), anc_struct),
        pa.MapArray.from_arrays(pa.array(within_offsets, pa.int32()),
                                pa.array(within_keys, pa.string()),
                                pa.array(within_values, pa.int32())),
        pa.array(cols[7], pa.string()),
    ], names=ELEMENT.names)


def _rows_array(rows: list[tuple]) -> pa.StructArray:
    cells = [cell for _, _, found in rows for cell in found]
    parts = list(zip(*cells)) if cells else [[]] * len(CELL)
    types = [pa.bool_(), pa.bool_(), *[pa.string()] * 4]
    cell_array = pa.StructArray.from_arrays([pa.array(v, t) for v, t in zip(parts, types)], names=CELL.names)
    return pa.StructArray.from_arrays([
        _string_lists([cls for cls, _, _ in rows]),
        pa.array([body for _, body, _ in rows], pa.bool_()),
        _lists([found for _, _, found in rows], cell_array),
    ], names=ROW.names)


def _to_batch(pages: list[tuple]) -> pa.RecordBatch:
    """Pages given as (page_id, elements, headers, heads, rows)."""
    ids, elements, headers, heads, rows = zip(*pages)
    return pa.RecordBatch.from_arrays([
        pa.array(ids, pa.int64()),
        _lists(elements, _elements_array([e for found in elements for e in found])),
        _string_lists(headers),
        _string_lists(heads),
        _lists(rows, _rows_array([r for found in rows for r in found])),
    ], names=PAGE_SCHEMA.names)


def _scan(batches: Iterable[pa.RecordBatch], wanted: frozenset[str] | None,
          elements: bool = True, flush_chars: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    pages: list[tuple] = []
    chars = 0
    for batch in batches:
        for page_id, html in zip(batch.column("page_id"), batch.column("html")):
            html = html.as_py()
            tables = _Tables()
            tables.read(html or "")
            tables.finish()
            pages.append((page_id.as_py(), page_elements(html, wanted) if elements else [],
                          [th[2] for th in tables.headers], [td[2] for td in tables.heads],
                          tables.rows if wanted is None or "tr" in wanted else []))
            chars += len(html or "")
            if chars >= flush_chars:
                yield _to_batch(pages)
                pages, chars = [], 0
    if pages:
        yield _to_batch(pages)


def scan_elements(pages: DataFrame, tags: Iterable[str] | None = None,
                  partitions: int | None = None, elements: bool = True) -> DataFrame:
    """One row per page with its tables and its elements of the given tags (all tags when None).

    ``pages`` needs ``page_id`` and ``html``; only those two columns are read.
    The pages are first spread by page_id over ``partitions`` tasks (default:
    twice the session's shuffle partitions, for balance), so parsing runs on
    every core whatever the layout of the input files; a page is never split.
    Rows are given only if ``tr`` is among the tags. Without ``elements`` their
    list stays empty, which keeps row extraction light.
    """
    wanted = frozenset(t.lower() for t in tags) if tags is not None else None

    def run(batches):
        yield from _scan(batches, wanted, elements)

    spark = pages.sparkSession
    slices = partitions or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bodies = pages.select(F.col("page_id").cast("long"), F.col("html"))
    return bodies.repartition(slices, "page_id").mapInArrow(run, PAGE_SCHEMA)


# -- column helpers over the element table -------------------------------------------


def inside(tag: str, class_name: str | None = None):
    """True when some enclosing element has the tag (and the class, when given)."""
    if class_name is None:
        return F.exists("anc", lambda a: a["tag"] == tag)
    return F.exists("anc", lambda a: (a["tag"] == tag) & F.array_contains(a["cls"], class_name))


def attr(name: str):
    return F.col("attrs").getItem(name)
