"""Main text of web pages, by wrappers inferred from the pages of a host.

Pages of one host are filled from few templates.  A template is written as a
union-free regular expression over elements: text slots, optional groups ``?``
and repeated groups ``+``.  It is inferred by aligning page after page: equal
elements match, neighbouring equal elements become a repeated group, elements
that only one side has become optional, equal texts stay as they are, and texts
that differ become slots (after Crescenzi, Mecca and Merialdo, 2001).  Notices and
slogans that stay the same from page to page are thus part of the template, not
of the main text.  Inside a marked main region every text is a slot: versions of
one article share most of it.  Every page is read through the slots of its host.
Its main region is the marked element, by element name, role or class name,
whose slots hold most of its text.

A text can only stay constant if nearly all pages with its place hold it, so
texts are counted first and all others enter the alignment as slots.  This
leaves few different structures per host.  Each is aligned once, through partial
wrappers, so a host may hold any share of all pages.

Defined results: a text counts as constant from three pages on, as two pages may
be versions of one text; a page that would lose nearly all of its text as constant
keeps it; pages are read whole, however long; an input column named ``text`` is
replaced; an empty table gives an empty result; null
or empty html gives an empty text; a page without an url
belongs to the host ''; a page without a marked element that
holds most of its text is read through all slots that are not menus, adverts
and the like; equal rows get equal results.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mawsim.session import checkpoint_root

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|object)\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z][^>]*+(?:>|\Z)", re.I | re.S)
ATTRIBUTE = re.compile(r"([a-z:-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
VALUE = re.compile(r"=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>]+)")
HIDDEN = re.compile(r"(?<![^\s=/])hidden(?![^\s=/])", re.I)
WORD = re.compile(r"[a-z]+")

# Elements that stand inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr picture source".split())
BREAKS = frozenset(["br"])
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements, roles and class names outside the main text.
ASIDE = frozenset("nav header footer aside form button select dialog menu head title".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu toolbar".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice notices popup modal overlay newsletter subscribe signup login nav navbar navigation menu breadcrumb breadcrumbs "
    "header masthead footer sidebar widget related recommended share sharing social comment comments disqus replies respond "
    "pagination pager toolbar tags".split())
ASIDE_COMPOUNDS = frozenset("site-header site-footer page-footer site-navigation post-navigation main-navigation main-nav main-menu "
                            "related-posts related-articles recommended-posts comment-list comments-area share-buttons".split())
# Words that say where such an element stands or what holds it: ``comment-section`` is one as ``comments`` is.
PLACES = frozenset("section box slot left right reader readers container wrapper wrap block area list top bottom inner outer panel "
                   "link links unit bar item items group column".split())
# These also name parts of an article when a place stands beside them, as in ``section-header``.
ALONE = frozenset("header footer banner tags".split())
# Class names that mark a main region; main and article elements are stronger marks.
MAIN_NAMES = frozenset("article content post entry story main".split())
NEARLY_ALL = 0.8
# A page on which constant texts would leave less than this share of its text keeps them.
LEAST_LEFT = 0.25
# A constant text stands on this share of the pages that have its place, and on this many pages.
CONSTANT_SHARE, CONSTANT_PAGES = 0.9, 3
# Parts into which the pages of each host are dealt.
PARTS = 32
# Wrappers up to this many characters in all are sent to every task; beyond it, pages move to their host's wrapper.
FEW_CHARACTERS = 20_000_000


def _names_aside(names: str) -> bool:
    """Whether a whole class name or id says so: ``cookie-notice`` does, ``has-sidebar`` tells of the layout around it."""
    def aside(name: str) -> bool:
        words = set(WORD.findall(name))
        named = words - PLACES
        return name in ASIDE_COMPOUNDS or bool(named) and named <= ASIDE_NAMES and (named == words or not named & ALONE)

    return any(map(aside, names.split()))


def _hidden(rest: str) -> bool:
    """Whether ``hidden`` is an attribute of its own, not part of a name or value."""
    return "hidden" in rest.lower() and bool(HIDDEN.search(VALUE.sub("=", rest)))


def _key(tag: str, rest: str) -> str:
    """Name of an element in a wrapper: its tag, and what its role, class and id say about its region."""
    attributes = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(rest)} if "=" in rest else {}
    names, role = f"{attributes.get('class', '')} {attributes.get('id', '')}".lower(), attributes.get("role", "").lower()
    if tag in ("html", "body"):
        return tag  # all text of the page stands in these
    if tag in ASIDE or role in ASIDE_ROLES or _hidden(rest) or tag not in ("main", "article") and _names_aside(names):
        return f"{tag}-"
    if tag == "article" or attributes.get("itemprop", "").lower() == "articlebody":
        return f"{tag}*3"
    if tag == "main" or role == "main":
        return f"{tag}*2"
    return f"{tag}*1" if not MAIN_NAMES.isdisjoint(WORD.findall(names)) else tag


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """Text blocks of a page in order, each with the path of elements around it."""
    path: list[tuple[str, str]] = []
    text: list[str] = []
    at = 0

    def flush() -> Iterator[tuple[tuple[str, ...], str]]:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            yield tuple(k for _, k in path), joined

    for token in TOKEN.finditer(page):
        text.append(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag in BREAKS:
            text.append(" ")
        if not tag or tag in INLINE or tag in BREAKS:
            continue
        yield from flush()
        tags = [t for t, _ in path]
        if token["end"]:
            if tag in tags:
                del path[len(tags) - 1 - tags[::-1].index(tag):]
        elif tag not in VOID:
            if tags and (tags[-1] == "p" or tags[-1] == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option")):
                path.pop()  # these end where the next block begins
            path.append((tag, _key(tag, token["rest"])))
    text.append(page[at:])
    yield from flush()


def place(path: tuple[str, ...], text: str = "") -> int:
    """Number that stands for a path, or for a text at that path."""
    return int.from_bytes(hashlib.blake2b("\0".join((*path, "", text)).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


# A wrapper is a list of nodes [name, mark, children]; the mark is "", "?", "+" or "*" (both).  "#" is a text slot, and
# "=" with a number is a constant text.

def _is_text(name: str) -> bool:
    return name[0] in "#="


def _constant(node: list) -> bool:
    """Whether a node holds no slot."""
    return node[0] != "#" and all(map(_constant, node[2]))


def _alike(a: list, b: list) -> int:
    """2 for equal nodes, 1 for those that differ only within or in their text, else 0."""
    if a[0] == b[0]:
        return 2 if a[2] == b[2] else 1
    return int(_is_text(a[0]) and _is_text(b[0]))


def _both(a: list, b: list, mark: str) -> list:
    return [a[0] if a[0] == b[0] else "#", mark, align(a[2], b[2])]


def _join(a: str, b: str) -> str:
    return "*" if {"?", "+"} <= {a, b} or "*" in (a, b) else a or b


def align(left: list, right: list) -> list:
    """The wrapper that covers whatever either side covers."""
    if left == right:
        return _repeat(left)
    alike = [[_alike(a, b) for b in right] for a in left]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in range(len(left) - 1, -1, -1):
        for j in range(len(right) - 1, -1, -1):
            best[i][j] = max(best[i + 1][j], best[i][j + 1], alike[i][j] and best[i + 1][j + 1] + alike[i][j])
    out, i, j = [], 0, 0
    while i < len(left) or j < len(right):
        if i < len(left) and j < len(right) and alike[i][j] and best[i][j] == best[i + 1][j + 1] + alike[i][j]:
            out.append(_both(left[i], right[j], _join(left[i][1], right[j][1])))
            i, j = i + 1, j + 1
        elif j == len(right) or i < len(left) and best[i + 1][j] >= best[i][j + 1]:
            out.append([left[i][0], _join(left[i][1], "?"), left[i][2]])
            i += 1
        else:
            out.append([right[j][0], _join(right[j][1], "?"), right[j][2]])
            j += 1
    return _repeat(out)


def _repeat(nodes: list) -> list:
    """Neighbouring equal elements as one repeated group; constant texts stay apart from others."""
    out: list = []
    for node in nodes:
        if out and out[-1][0] == node[0] and (out[-1][2] == node[2] or not _constant(out[-1]) and not _constant(node)):
            out[-1] = _both(out[-1], node, _join(_join(out[-1][1], node[1]), "+"))
        else:
            out.append(node)
    return out


def outline(page: str) -> list[tuple[tuple[str, ...], int]]:
    """Path and number of every text of a page; texts that can't be constant have the number 0.

    These are texts of menus and the like, and those inside a marked main region.
    """
    return [(path, 0 if _outside(path) or any("*" in name for name in path) else place(path, text)) for path, text in blocks(page)]


def structure(page: str) -> list:
    """The wrapper of a single page."""
    return wrapper_of(outline(page), frozenset())


def wrapper_of(texts: list[tuple[tuple[str, ...], int]], constants: frozenset[int]) -> list:
    """The wrapper of one outline, in which only ``constants`` are no slots."""
    root: list = []
    before: tuple[tuple[str, ...], str] = (), ""
    for path, text in texts:
        token = f"={text}" if text in constants else "#"
        level = root
        for depth, name in enumerate(path, 1):
            again = depth == len(path) and path == before[0]
            if not level or level[-1][0] != name or again and token != before[1]:
                level.append([name, "", []])
            elif again:
                level[-1][1] = "+"
            level = level[-1][2]
        before = path, token
        if not level or level[-1][0] != token:
            level.append([token, "", []])
    return root


def expression(nodes: list) -> str:
    """The wrapper as a regular expression over elements."""
    def one(name: str, mark: str, inner: list) -> str:
        text = name if _is_text(name) else f"<{re.sub(r'-$|[*].$', '', name)}>{expression(inner)}</>"
        return f"({text}){mark}" if mark else text

    return "".join(one(*n) for n in nodes)


def slots(nodes: list, path: tuple[str, ...] = ()) -> Iterator[tuple[str, ...]]:
    """Paths of all text slots outside menus, adverts and the like."""
    for name, _, inner in nodes:
        if _is_text(name):
            if name == "#":
                yield path
        elif not _aside(name, path):
            yield from slots(inner, (*path, name))


def constants_of(nodes: list) -> Iterator[int]:
    """The texts that the wrapper holds itself."""
    for name, _, inner in nodes:
        if name[0] == "=":
            yield int(name[1:])
        yield from constants_of(inner)


def _outside(path: tuple[str, ...]) -> bool:
    """Whether a path leads through a menu, an advert or the like."""
    return any(_aside(name, path[:i]) for i, name in enumerate(path))


def _aside(name: str, path: tuple[str, ...]) -> bool:
    # The header of an article holds its title.
    return name.endswith("-") and not (name == "header-" and any(p.endswith("*3") for p in path))


def main_region(found: list[tuple[tuple[str, ...], str]]) -> tuple[str, ...]:
    """Path of the element that holds the main text among ``found``; empty if no marked element holds most of it.

    Elements nest, so the largest marked one is narrowed to a stronger mark inside it that holds nearly as much.
    """
    held: dict[tuple[str, ...], int] = {}
    for path, text in found:
        for depth, name in enumerate(path, 1):
            if "*" in name:
                held[path[:depth]] = held.get(path[:depth], 0) + len(text)
    largest = max(held, key=held.get, default=())
    if not largest or 2 * held[largest] <= sum(len(text) for _, text in found):
        return ()
    inner = [p for p in held if p[:len(largest)] == largest and held[p] >= NEARLY_ALL * held[largest]]
    return max(inner, key=lambda p: (p[-1][-1], -len(p)))


def main_text(page: str | None, chosen: set[tuple[str, ...]], constants: frozenset[int] = frozenset()) -> str:
    """Text of the page in the main region of the chosen slots, without ``constants``, one block a line."""
    found = list(blocks(page or ""))
    kept = [(path, text) for path, text in found
            if path in chosen and not (constants and place(path, text) in constants)]
    inside = [(path, text) for path, text in found if not _outside(path)]
    if sum(len(text) for _, text in kept) < LEAST_LEFT * sum(len(text) for _, text in inside):
        kept = inside
    region = main_region(kept)
    return "\n".join(text for path, text in kept if path[:len(region)] == region)


def host(url) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def constant_texts(pages: DataFrame, url_col: str = "url", html_col: str = "html", parts: int = PARTS) -> DataFrame:
    """``(host, constants)``: the texts outside menus that stand on nearly all pages of a host with their place."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for at, page in zip(*(c.to_pylist() for c in batch.columns)):
                found = {(path, text) for path, text in outline(page or "") if text}
                paths = {path: place(path) for path, _ in found}
                rows += [(at, k, None) for k in paths.values()]
                rows += [(at, paths[path], text) for path, text in found]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(kind)], schema=kind)

    kind = pa.schema([("host", pa.string()), ("path", pa.int64()), ("text", pa.int64())])
    counted = (pages.select(host(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
               .mapInArrow(read, "host string, path bigint, text bigint").groupBy("host", "path", "text").count()
               .filter(F.col("count") >= CONSTANT_PAGES))
    # The count of pages with a path goes to every part of its texts.
    part = F.when(F.col("text").isNull(), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(
        F.array(F.pmod("text", F.lit(parts)).cast("int")))
    return (counted.withColumn("part", F.explode(part)).groupBy("host", "path", "part")
            .agg(F.max(F.when(F.col("text").isNull(), F.col("count"))).alias("pages"),
                 F.collect_list(F.when(F.col("text").isNotNull(), F.struct("text", "count"))).alias("texts"))
            .select("host", F.explode(F.filter("texts", lambda t: t["count"] >= CONSTANT_SHARE * F.col("pages"))).alias("t"))
            .groupBy("host").agg(F.collect_list("t.text").alias("constants")))


def infer_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html", parts: int = PARTS) -> DataFrame:
    """``(host, wrapper)`` for every host, the wrapper as JSON (see ``expression``)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [json.dumps(outline(p or "")) for p in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["host", "outline"])

    def wrap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(h, json.dumps(wrapper_of([(tuple(p), t) for p, t in json.loads(o)], frozenset(c or ()))))
                     for h, o, c in zip(*(c.to_pylist() for c in batch.columns))}
            yield pa.RecordBatch.from_pylist([{"host": h, "wrapper": w} for h, w in sorted(found)], schema=kind)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        wrapper: list | None = None
        for text in sorted(group["wrapper"], key=lambda w: (-len(w), w)):
            wrapper = json.loads(text) if wrapper is None else align(wrapper, json.loads(text))
        return pd.DataFrame({"host": [group["host"].iloc[0]], "wrapper": [json.dumps(wrapper)]})

    kind = pa.schema([("host", pa.string()), ("wrapper", pa.string())])
    # Outlines meet the constant texts of their host in many parts, so that no task gets all pages of a large host.
    constants = constant_texts(pages, url_col, html_col, parts).withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    single = (pages.select(host(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
              .mapInArrow(read, "host string, outline string").withColumn("part", F.pmod(F.xxhash64("outline"), F.lit(parts)))
              .join(constants, ["host", "part"], "left").select("host", "outline", "constants")
              .mapInArrow(wrap, "host string, wrapper string").distinct())
    partial = (single.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(parts))).groupBy("host", "part")
               .applyInPandas(merge, "host string, wrapper string"))
    return partial.groupBy("host").applyInPandas(merge, "host string, wrapper string")


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Adds ``text``, the main text of each page."""
    kept = [f for f in pages.schema.fields if f.name.lower() != "text" and (keep is None or f.name in keep)]
    names = [f.name for f in kept]
    checkpoint_root(pages.sparkSession)
    wrappers = infer_wrappers(pages, url_col, html_col).select(F.col("host").alias("__host"), F.col("wrapper").alias("__wrapper")).checkpoint()
    size = wrappers.agg(F.sum(F.length("__host") + F.length("__wrapper"))).first()[0] or 0
    named = pages.select(*names, F.col(html_col).alias("__html"), host(F.col(url_col)).alias("__host"))
    if size <= FEW_CHARACTERS:
        joined = named.join(F.broadcast(wrappers), "__host", "left")
    else:
        # In many parts, so that no task gets all pages of a large host.
        wrappers = wrappers.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        part = F.pmod(F.xxhash64("__html"), F.lit(PARTS)).cast("int")
        joined = named.withColumn("__part", part).join(wrappers, ["__host", "__part"], "left")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[set, frozenset]] = {}
        for batch in batches:
            texts = []
            for page, at, wrapper in zip(*(batch.column(c).to_pylist() for c in ("__html", "__host", "__wrapper"))):
                if at not in known:
                    nodes = json.loads(wrapper)
                    known[at] = set(slots(nodes)), frozenset(constants_of(nodes))
                texts.append(main_text(page, *known[at]))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(texts, pa.string())], [*names, "text"])

    return joined.mapInArrow(read, T.StructType([*kept, T.StructField("text", T.StringType())]))
