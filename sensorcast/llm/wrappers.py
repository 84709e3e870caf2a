"""Main text of web pages by wrappers: patterns inferred from the pages of one host.

A page is read as a stream of text blocks, each named by the elements around it.
Streams of pages from one host are aligned one after the other into a union-free
pattern of text slots, repeated groups and optional groups:

* every block becomes a text slot;
* neighbouring equal runs of blocks become a repeated group;
* what only some pages have becomes optional.

Slots inside navigation, advertising and the like, and repeated groups of bare links
outside articles, are not main text. Texts that all pages share stay: articles repeat
subheadings.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.tables import stored
from sensorcast.llm.url_filter import url_parts
from sensorcast.session import ship_package

LONGEST_GROUP = 6  # blocks in a repeated group
HELD_HOSTS = 2000  # wrappers a task holds before it passes them on
BROADCAST_BYTES = 32 << 20

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|math|iframe|object|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|</?[a-z][^>]*\Z",  # cut off
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that end an open paragraph-like element without its end tag.
_UNCLOSED = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
_ASIDE = frozenset("nav footer aside form menu dialog button fieldset".split())
_ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement sponsor sponsored promo promotion banner sidebar side menu navbar nav navigation"
    " breadcrumb breadcrumbs cookie cookies consent notice notices alert popup modal overlay newsletter subscribe subscription"
    " signup share sharing social related recommended comment comments disqus replies respond footer contentinfo complementary"
    " search login pagination pager toolbar widget tags".split()
)
_HEAD_WORDS = frozenset("header masthead topbar".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as has-sidebar tell what is elsewhere on the page.
_ELSEWHERE = re.compile(r"(?<![A-Za-z])(?:has|with|without|no)(?:[-_]|(?=[A-Z]))[\w-]*", re.A)
# Their ids name what the text is about.
_TEXTUAL = frozenset("p h1 h2 h3 h4 h5 h6".split())


def _label(name: str, attributes: str) -> str:
    """Element name, with ``!`` if its name or attributes mark it as beside the main text and ``^`` if as a page head."""
    words = set()
    for m in _ATTRIBUTE.finditer(attributes) if attributes else ():
        if name not in _TEXTUAL or m[0][:2].lower() != "id":
            words.update(w.lower() for w in _WORD.findall(_ELSEWHERE.sub(" ", m[1] or m[2] or m[3] or "")))
    if name in _ASIDE or (name not in ("body", "html", "article", "main") and words & _ASIDE_WORDS):
        return f"{name}!"
    return f"{name}^" if name == "header" or (name not in ("body", "html", "article", "main") and words & _HEAD_WORDS) else name


def read_blocks(page: str | None) -> list[tuple[str, str]]:
    """Text blocks in page order: (elements around it, text).

    Character references are decoded; white space inside a block, line breaks
    included, becomes one space. A block that is one link ends in ``/a``.
    """
    blocks: list[tuple[str, str]] = []
    open_: list[str] = []  # names
    labels: list[str] = []
    run: list[str] = []
    linked = bare = 0
    in_link = False

    def flush() -> None:
        nonlocal linked, bare
        if run and (text := " ".join(html.unescape("".join(run)).split())):
            blocks.append(("/".join(labels) + ("/a" if linked and not bare else ""), text))
        run.clear()
        linked = bare = 0

    at, page = 0, page or ""
    for tag in _TAG.finditer(page):
        text = page[at : tag.start()]
        at = tag.end()
        if text:
            run.append(text)
            if in_link:
                linked += 1
            elif not text.isspace():
                bare += 1
        if not tag[3]:
            continue
        name = tag[3].lower()
        if name in _INLINE:
            if name == "a":
                in_link = not tag[2]
            elif name == "br":
                run.append(" ")
            continue
        flush()
        in_link = False
        if tag[2]:
            if name in open_:
                cut = len(open_) - 1 - open_[::-1].index(name)
                del open_[cut:], labels[cut:]
        elif name not in _VOID:
            # a new block ends an open paragraph; items end the item before them
            if open_ and (open_[-1] == "p" or open_[-1] in _UNCLOSED.get(name, "").split()):
                open_.pop(), labels.pop()
            open_.append(name)
            labels.append(_label(name, tag[4]))
    if page[at:]:
        run.append(page[at:])
        bare += 1
    flush()
    return blocks


# A pattern is a list of [name or list of names, repeated, optional].


def page_pattern(blocks: list[tuple[str, str]]) -> list[list]:
    """A page as a pattern of its own; neighbouring equal runs of blocks are folded into repeated groups."""
    items = [[name, False, False] for name, _ in blocks]
    for size in range(1, LONGEST_GROUP + 1):
        out: list[list] = []
        i = 0
        while i < len(items):
            group = [x[0] for x in items[i : i + size]]
            j = i + size
            while [x[0] for x in items[j : j + size]] == group:
                j += size
            if j > i + size:
                out.append([group[0] if size == 1 else group, True, False])
                i = j
            else:
                out.append(items[i])
                i += 1
        items = out
    return items


def align(pattern: list[list], other: list[list]) -> list[list]:
    """The pattern of both: common items in order, all others optional."""
    if [x[0] for x in pattern] == [x[0] for x in other]:  # the common case
        return [_join(a, b) for a, b in zip(pattern, other)]
    n, m = len(pattern), len(other)
    best = [[0] * (m + 1) for _ in range(n + 1)]
    for i in range(n - 1, -1, -1):
        for j in range(m - 1, -1, -1):
            best[i][j] = 1 + best[i + 1][j + 1] if pattern[i][0] == other[j][0] else max(best[i + 1][j], best[i][j + 1])
    out, i, j = [], 0, 0
    while i < n or j < m:
        if i < n and j < m and pattern[i][0] == other[j][0]:
            out.append(_join(pattern[i], other[j]))
            i, j = i + 1, j + 1
        elif j == m or (i < n and best[i + 1][j] >= best[i][j + 1]):
            out.append([*pattern[i][:2], True])
            i += 1
        else:
            out.append([*other[j][:2], True])
            j += 1
    return out


def _join(a: list, b: list) -> list:
    return [a[0], a[1] or b[1], a[2] or b[2]]


class Wrapper:
    """The pattern of a host's pages."""

    def __init__(self, pattern: list[list]):
        self.pattern = pattern

    def add(self, other: Wrapper) -> None:
        self.pattern = align(self.pattern, other.pattern)

    def dump(self) -> str:
        return json.dumps(self.pattern, separators=(",", ":"))

    @classmethod
    def load(cls, text: str) -> Wrapper:
        return cls(json.loads(text))

    def rules(self) -> tuple[bool, set[str]]:
        """Whether main text lies in an article element; names of menu items."""
        names = [n for item in self.pattern for n in ([item[0]] if isinstance(item[0], str) else item[0])]
        menus = {n for item in self.pattern if item[1] for n in ([item[0]] if isinstance(item[0], str) else item[0]) if n.endswith("/a") and not _in_article(n)}
        return any(_in_article(n) and is_main(n) for n in names), menus


def _in_article(name: str) -> bool:
    return "/article/" in f"/{name}/" or "/main/" in f"/{name}/"


def is_main(name: str) -> bool:
    """Whether no element around the block marks it as something else. A head inside an article is the article's own."""
    return "!" not in name and not ("^" in name and "article" not in name.split("^")[0].split("/"))


def main_text(page: str | None, rules: tuple[bool, set[str]]) -> str:
    """The page's blocks that the wrapper takes for main text, joined by line feeds."""
    in_article, menus = rules
    blocks = read_blocks(page)
    in_article = in_article and any(_in_article(name) for name, _ in blocks)
    return "\n".join(
        text for name, text in blocks if is_main(name) and (_in_article(name) or not in_article) and name not in menus
    )


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Wrappers of the hosts that a task meets."""
    held: dict[str, Wrapper] = {}
    for batch in batches:
        for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            new = Wrapper(page_pattern(read_blocks(page)))
            if host in held:
                held[host].add(new)
            else:
                held[host] = new
            if len(held) >= HELD_HOSTS:
                yield _wrapper_rows(held)
                held = {}
    if held:
        yield _wrapper_rows(held)


def _wrapper_rows(held: dict[str, Wrapper]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array([w.dump() for w in held.values()], pa.string())], ["host", "wrapper"])


def infer_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One ``wrapper`` for each ``host``, from all its pages.

    Every task aligns the pages it reads; then a host's partial wrappers, one small row
    per task, are aligned with each other. Pages without a host share one wrapper.
    """
    ship_package(pages.sparkSession)
    host, _ = url_parts(F.col(url_col))

    @F.arrow_udf(returnType="string")
    def merge(groups: pa.Array) -> pa.Array:
        out = []
        for parts in groups.to_pylist():
            wrapper = Wrapper.load(parts[0])
            for part in parts[1:]:
                wrapper.add(Wrapper.load(part))
            out.append(wrapper.dump())
        return pa.array(out, pa.string())

    partial = pages.select(host.alias("host"), F.col(html_col).alias("html")).mapInArrow(_infer, "host string, wrapper string")
    return partial.groupBy("host").agg(F.sort_array(F.collect_list("wrapper")).alias("parts")).select("host", merge(F.col("parts")).alias("wrapper"))


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", into: str = "main_text") -> DataFrame:
    """Add the main text of each page as ``into``: blocks in page order, joined by line feeds.

    Null and empty pages have an empty text; long ones are read whole. Other columns stay,
    except one already named ``into``. Wrappers are broadcast while all of them take up to ``BROADCAST_BYTES``, and joined by host beyond.
    """
    wrappers = stored(infer_wrappers(pages, url_col, html_col))
    size = wrappers.agg(F.sum(F.octet_length("wrapper"))).first()[0] or 0

    @F.arrow_udf(returnType="string")
    def extract(html_: pa.Array, wrapper: pa.Array) -> pa.Array:
        known = {w: Wrapper.load(w).rules() for w in wrapper.unique().to_pylist()}
        return pa.array([main_text(h, known[w]) for h, w in zip(html_.to_pylist(), wrapper.to_pylist())], pa.string())

    host, _ = url_parts(F.col(url_col))
    rows = pages.select(F.struct(*(c for c in pages.columns if c != into)).alias("page"), host.alias("host"), F.col(html_col).alias("html"))
    rows = rows.join(F.broadcast(wrappers) if size <= BROADCAST_BYTES else wrappers, "host")
    return rows.select("page", extract(F.col("html"), F.col("wrapper")).alias(into)).select("page.*", into)
