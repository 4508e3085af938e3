"""The main text of web pages, by wrappers inferred from the pages of each host.

A page is a stream of tags and texts.  Repeated stretches fold into groups
that occur once or more.  Two folded streams are aligned item by item, and
what only one of them has becomes optional.  Aligning a host's pages one after
another gives a regular expression without alternatives, the host's wrapper,
whose text slots tell where text varies.

A slot is part of the article or not, by the elements around it and by what
it held on the host's pages.  Every page is aligned with its host's wrapper,
and its texts are judged by the slots that they fall in.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from judicata.llm.worker import held
from judicata.session import stored
from judicata.sources.tables import read_table

PAGES_PER_HOST = 8    # pages that a wrapper is inferred from: those with the smallest hashes
LONGEST_GROUP = 64    # tokens of a repeated stretch; longer ones stay as they are
LEAST_PAGES = 3       # a text is taken as the host's own only if so many different pages have it
CACHED_STREAMS = 1 << 15

TEXT = "#"
# Elements whose content is no markup or never shown.
UNSHOWN = "script|style|noscript|template|textarea|title|iframe|svg|math|object|canvas|xmp"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNSHOWN})\b(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>",
    re.S | re.I)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|\b(hidden)\b""", re.I)
_WORD = re.compile(r"[a-z]+", re.I)
# Elements within a line of text; all others begin and end blocks.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements, and words of class, id and role, that hold something else than the article.
OTHER_ELEMENTS = {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "header"}
OTHER_WORDS = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment",
               "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "hidden",
               "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "overlay", "pagination",
               "popup", "promo", "related", "replies", "respond", "search", "share", "sharing", "sidebar", "social",
               "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
MAIN_ELEMENTS = {"article", "main"}


class Item:
    """A tag, a text slot or a group of items; ``texts`` are hashes of what a slot held."""

    __slots__ = ("symbol", "body", "texts", "at", "main")

    def __init__(self, symbol: str, body: "list[Item] | None" = None, texts=(), at=(), main: bool = False):
        self.symbol, self.body, self.texts, self.at, self.main = symbol, body, set(texts), list(at), main


def _group(parts: list[list[Item]]) -> Item:
    """The repeated stretches as one group, slot by slot."""
    body = parts[0]
    for part in parts[1:]:
        for a, b in zip(body, part):
            _join(a, b)
    return Item("(" + " ".join(i.symbol for i in body) + ")", body)


def _join(a: Item, b: Item) -> None:
    a.texts |= b.texts
    a.at += b.at
    for x, y in zip(a.body or [], b.body or []):
        _join(x, y)


def fold(items: list[Item], known: frozenset[str] = frozenset()) -> list[Item]:
    """Turn stretches that follow themselves into groups, shortest first; ``known`` groups may occur just once."""
    size = 1
    while size <= min(LONGEST_GROUP, len(items)):
        names, out, i, found = [x.symbol for x in items], [], 0, False
        while i < len(items):
            unit, n = names[i:i + size], 1
            while names[i + n * size:i + (n + 1) * size] == unit and len(unit) == size:
                n += 1
            if (size > 1 and n > 1) or (len(unit) == size and "(" + " ".join(unit) + ")" in known):
                parts = [items[i + k * size:i + (k + 1) * size] for k in range(n)]
                before = out[-1] if out else None
                group = _group(parts)
                if before and before.symbol == group.symbol:
                    _join(before, group)
                else:
                    out.append(group)
                i, found = i + n * size, True
            else:
                out.append(items[i])
                i += 1
        items, size = out, 2 if found and size > 2 else size + 1
    return items


def groups(items: list[Item]) -> frozenset[str]:
    """The symbols of all groups, inner ones included."""
    found: set[str] = set()
    for i in items:
        if i.body:
            found |= {i.symbol} | groups(i.body)
    return frozenset(found)


def matches(a: list[Item], b: list[Item]) -> Iterator[tuple[int | None, int | None]]:
    """The longest common sequence of two streams, with the items that only one of them has in between."""
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        row, under, symbol = best[i], best[i + 1], a[i].symbol
        for j in range(len(b) - 1, -1, -1):
            row[j] = under[j + 1] + 1 if symbol == b[j].symbol else max(under[j], row[j + 1])
    i = j = 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i].symbol == b[j].symbol:
            yield i, j
            i, j = i + 1, j + 1
        elif j == len(b) or (i < len(a) and best[i + 1][j] >= best[i][j + 1]):
            yield i, None
            i += 1
        else:
            yield None, j
            j += 1


def generalise(wrapper: list[Item], page: list[Item]) -> list[Item]:
    """A wrapper for both: shared items once, all others in their order, each of them optional."""
    page = fold(page, groups(wrapper))
    wrapper = fold(wrapper, groups(page))
    out = []
    for i, j in matches(wrapper, page):
        if i is not None and j is not None:
            _join(wrapper[i], page[j])
        out.append(page[j] if i is None else wrapper[i])
    return out


def _slots(items: list[Item]) -> Iterator[Item]:
    """Tags and text slots in page order."""
    for i in items:
        if i.body:
            yield from _slots(i.body)
        else:
            yield i


def judge(items: list[Item], pages: int) -> None:
    """Mark the text slots that belong to the article."""
    around: list[tuple[str, bool, bool]] = []  # open elements: name, within the article, within something else
    slots, within = [], False
    for item in _slots(items):
        name, _, words = item.symbol.partition(" ")
        if item.symbol == TEXT:
            main, other = around[-1][1:] if around else (False, False)
            slots.append((item, main, other, any(x[0] == "a" for x in around)))
            within |= main and not other
        elif name.startswith("/"):
            at = next((k for k in range(len(around) - 1, -1, -1) if around[k][0] == name[1:]), None)
            if at is not None:
                del around[at:]
        elif name not in EMPTY:
            if name not in INLINE:  # a link or bold text that was never closed ends with its block
                while around and around[-1][0] in INLINE | {"p"}:
                    around.pop()
            main, other = around[-1][1:] if around else (False, False)
            aside = (name in OTHER_ELEMENTS and not (name == "header" and main)) or not OTHER_WORDS.isdisjoint(words.split())
            around.append((name, main or name in MAIN_ELEMENTS or "main" in words.split(), other or (aside and name != "body")))
    for item, main, other, link in slots:
        own = len(item.texts) == 1 and pages >= LEAST_PAGES  # the same on all pages
        item.main = not other and (main if within else not (own or link))


def read(html: str) -> tuple[tuple[str, ...], list[tuple[str, bool]]]:
    """(symbols of tags and texts, [(text or tag name, whether it is a text)]) of a page; blank texts have no symbol."""
    symbols, events, at = [], [], 0

    def text(raw: str) -> None:
        if raw:
            raw = unescape(raw)
            events.append((raw, True))
            if not raw.isspace():
                symbols.append(TEXT)

    for m in _TOKEN.finditer(html):
        text(html[at:m.start()])
        at = m.end()
        name = m[3] or m[6]
        if name:
            name, attributes = name.lower(), m[4] or m[7]
            symbol = (m[2] or m[5] or "") + name
            if attributes and symbol == name:
                words = " ".join(x for a in _NAMED.findall(attributes) for x in (*a[1:4], a[4]) if x)
                words = [w.lower() for w in _WORD.findall(words)]
                symbol = " ".join([name, *sorted({w for w in words if w in OTHER_WORDS or w == "main"})])
            symbols.append(symbol)
            events.append((name, False))
    text(html[at:])
    return tuple(symbols), events


def stream(symbols: tuple[str, ...], texts: list[str] | None = None) -> list[Item]:
    """A page's items; each text slot knows its number among the page's texts."""
    out, n = [], 0
    for s in symbols:
        if s == TEXT:
            out.append(Item(s, None, [zlib.crc32(" ".join(texts[n].split()).encode())] if texts else (), [n]))
            n += 1
        else:
            out.append(Item(s))
    return out


def _dump(items: list[Item]) -> list:
    return [[i.symbol, i.main] if i.body is None else [i.symbol, _dump(i.body)] for i in items]


def _load(items: list) -> list[Item]:
    return [Item(s, _load(x)) if isinstance(x, list) else Item(s, main=x) for s, x in items]


def infer(pages: list[str]) -> str:
    """The wrapper of a host's pages, as text."""
    wrapper: list[Item] = []
    for html in pages:
        symbols, events = read(html)
        page = fold(stream(symbols, [t for t, is_text in events if is_text and not t.isspace()]))
        wrapper = generalise(wrapper, page) if wrapper else page
    judge(wrapper, len(pages))
    return json.dumps(_dump(wrapper), separators=(",", ":"))


class Extractor:
    """Main texts by wrapper; pages with the same stream of tags are aligned once."""

    def __init__(self):
        self.wrappers: dict[str, list] = {}
        self.known: dict[tuple, list[bool]] = {}

    def _article(self, wrapper: str, symbols: tuple[str, ...]) -> list[bool]:
        """Which texts of the stream belong to the article."""
        slots = _load(json.loads(wrapper))
        page = stream(symbols)
        judge(page, 1)  # for texts that no slot of the wrapper meets
        main = {i.at[0]: i.main for i in page if i.symbol == TEXT}
        page = fold(page, groups(slots))
        slots = fold(slots, groups(page))

        def place(a: list[Item], b: list[Item]) -> None:
            for i, j in matches(a, b):
                if i is None or j is None:
                    continue
                if a[i].body:
                    place(a[i].body, b[j].body)
                elif a[i].symbol == TEXT:
                    main.update(dict.fromkeys(b[j].at, a[i].main))

        place(slots, page)
        return [main[k] for k in range(len(main))]

    def __call__(self, html: str, wrapper: str) -> str:
        symbols, events = read(html)
        key = wrapper, symbols
        if key not in self.known:
            if len(self.known) >= CACHED_STREAMS:
                self.known.clear()
            self.known[key] = self._article(wrapper, symbols)
        main = iter(self.known[key])
        blocks, block, take = [], [], False
        for value, is_text in events:
            if is_text:
                take = next(main) if not value.isspace() else True
                if take:
                    block.append(value)
            elif value == "br":
                block.append(" ")
            elif value not in INLINE:
                blocks.append(block)
                block = []
        lines = (" ".join("".join(b).split()) for b in [*blocks, block])
        return "\n".join(x for x in lines if x)


def host(url) -> F.Column:
    """The host of an address, in lower case; an empty string if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))


def infer_wrappers(pages: DataFrame, per_host: int = PAGES_PER_HOST) -> DataFrame:
    """(host, wrapper) from the ``per_host`` different pages (host, html) with the smallest hashes of each host."""
    def few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, dict[int, str]] = {}
        for batch in batches:
            for name, code, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                own = kept.setdefault(name, {})
                if code not in own and (len(own) < per_host or code < max(own)):
                    own[code] = html.as_py()
                    if len(own) > per_host:
                        del own[max(own)]
        rows = [(name, code, html) for name, own in kept.items() for code, html in own.items()]
        for i in range(0, len(rows), 1000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[i:i + 1000]), (
                pa.string(), pa.int64(), pa.string()))], ["host", "code", "html"])

    def one(table: pa.Table) -> pa.Table:
        rows = table.sort_by("code").to_pydict()
        return pa.table({"host": rows["host"][:1], "wrapper": [infer(rows["html"])]})

    some = pages.select("host", F.xxhash64("html").alias("code"), "html").mapInArrow(few, "host string, code long, html string")
    order = Window.partitionBy("host").orderBy("code")
    rank = F.dense_rank().over(order)
    picked = some.withColumn("rank", rank).where(F.col("rank") <= per_host).drop("rank").dropDuplicates(["host", "code"])
    return picked.groupBy("host").applyInArrow(one, "host string, wrapper string")


def main_texts(pages: DataFrame, url_col: str = "url", html_col: str = "html", into: str = "main_text") -> DataFrame:
    """``pages`` with a new column ``into``: the article's blocks, one per line, an empty string if there is none.

    Character references are decoded, and white space within a block becomes
    one blank.  Null and empty pages have no text, and pages without a host share a
    wrapper.  Pages are read whole, repeated rows are treated alike, and an
    empty table stays empty.
    """
    from pyspark.sql.functions import arrow_udf

    key = uuid.uuid4().hex

    def run(html: pa.Array, wrapper: pa.Array) -> pa.Array:
        extract = held(key, Extractor)
        return pa.array([extract(h or "", w) if w else "" for h, w in zip(html.to_pylist(), wrapper.to_pylist())], pa.string())

    named = pages.select(host(pages[url_col]).alias("host"), pages[html_col].alias("html")).where("html is not null")
    wrappers = stored(infer_wrappers(named), "wrappers").select(F.col("host").alias("__host"), F.col("wrapper").alias("__wrapper"))
    joined = pages.join(wrappers, host(pages[url_col]) == wrappers["__host"], "left")
    return joined.select(*[pages["`" + c.replace("`", "``") + "`"] for c in pages.columns],
                         arrow_udf(run, "string")(pages[html_col], wrappers["__wrapper"]).alias(into))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    found = main_texts(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
