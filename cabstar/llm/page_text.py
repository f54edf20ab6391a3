"""Main text of web pages, with wrappers inferred from pages of the same host.

A page is a stream of tags and texts. A wrapper is a regular expression without alternatives that
matches the streams of a host's pages. It starts as the stream of one page, in which elements of
the same kind that follow each other in a container are folded into a repeated group. Every
further page is aligned with it, group by group: a group that some pages lack becomes optional, one
that a page repeats becomes repeated, and texts that differ become a slot. Wrappers of parts of a
host are aligned in the same way, so all pages of a host count, however many it has. What is left
as constant text belongs to the host's template. Near copies of one article have none in common,
and an article's own headings and paragraphs are never part of it.

The main text of a page is what it has in slots. Names of tags and classes are hints: slots
of menus, adverts, forms and the like are left out, and so is what lies around an article,
as long as the article has most of the text.
"""

from __future__ import annotations

import json
import pickle
import re
from collections.abc import Iterable, Iterator, Set
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.operators.joins import broadcast_if_small
from cabstar.session import checkpoint_reliably

# Pages that a constant text needs, and those that one within an article, or in a heading or paragraph, needs.
LEAST_PAGES, LEAST_PAGES_OF_TEXT = 2, 3
# Containers that lie deeper count as the one at this depth.
DEEPEST = 40
# Pages with this share of their word pairs in common are near copies; it is estimated from so many pairs.
NEAR_COPY = 0.8
SKETCH_PAIRS = 128
# Groups that a task holds in wrappers before it hands them on.
HELD_GROUPS = 200_000
BROADCAST_TEMPLATES = 20_000

# Comments; elements whose content is no text of the page; tags; declarations.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?>\"[^\"]*\"|'[^']*'|[^>])*+)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
_NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_CONTAINERS = frozenset("html head body article main nav header footer aside form section div ul ol table figure dialog button".split())
_LEFT_OUT = frozenset("head nav footer aside dialog button".split())
_FLOW = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li".split())
# Of these, an article that they contain is a teaser; around others, the article counts.
_ASIDES = frozenset("head nav footer aside dialog".split())
# Class names, ids and roles that mark what is not the article, alone or with words that only say where or in what.
_LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice popup promo related respond search "
    "share sidebar social sponsored subscribe".split()
)
_NEUTRAL_NAMES = frozenset(
    "area articles bar block body bottom box button buttons container content footer form global group header icons inner "
    "item items left links list main outer page panel post posts primary right row secondary section site top widget "
    "wrap wrapper".split()
)
_MAIN_NAMES = frozenset(("main", "article", "post-content", "entry-content", "article-body", "article-content"))


@dataclass
class Block:
    """Text between two block tags: the path of its containers, its own tag, and whether it is in the article, a form or left out."""

    text: str
    path: tuple[str, ...] = ()
    tag: str = ""
    main: bool = False
    form: bool = False
    left_out: bool = False


def _names_other(name: str) -> bool:
    """Whether a class name, id or role says that its element is not part of the article."""
    parts = {p for p in re.split(r"[-_\d]+", name) if p}
    return not _LEFT_OUT_NAMES.isdisjoint(parts) and parts <= _LEFT_OUT_NAMES | _NEUTRAL_NAMES


@dataclass
class Container:
    """An open element that holds others."""

    name: str = ""
    path: tuple[str, ...] = ()
    main: bool = False
    form: bool = False
    left_out: bool = False
    aside: bool = False

    def opened(self, name: str, names: list[str]) -> Container:
        """A container within this one. ``names`` are its classes, id and role."""
        starts_main = name in ("article", "main") or not _MAIN_NAMES.isdisjoint(names)
        form, left_out = self.form, self.left_out
        if starts_main and not self.main and not self.aside:
            form = left_out = False
        if name not in ("html", "body"):
            # The name of an article tells how it looks, not that it is none.
            left_out = left_out or name in _LEFT_OUT or (not starts_main and any(map(_names_other, names)))
            # A header within the article has its title; any other is the page's.
            left_out = left_out or (not self.main and (name == "header" or "header" in names))
        # Numbers in names, such as post-17, tell pages apart and not places.
        tag = re.sub(r"\d+", "0", ".".join([name, *names]))
        path = (*self.path, tag) if len(self.path) < DEEPEST else self.path
        return Container(name, path, self.main or starts_main, form or name == "form", left_out, self.aside or name in _ASIDES)


def page_blocks(html: str) -> Iterator[Block]:
    """Texts of a page in order, without markup, scripts and comments; white space becomes one space."""
    stack, at, parts, tag = [Container()], 0, [], ""
    markup = html.rfind(">") + 1  # what follows is no whole tag

    def block() -> Iterator[Block]:
        if text := " ".join("".join(parts).split()):
            here = stack[-1]
            yield Block(text, here.path, tag, here.main, here.form, here.left_out)
        parts.clear()

    for found in _MARKUP.finditer(html, 0, markup):
        parts.append(unescape(html[at : found.start()]))
        at, name = found.end(), found["name"]
        if name is None or (name := name.lower()) in _INLINE:
            continue
        yield from block()
        tag = "" if found["end"] or name in _CONTAINERS else name
        if name not in _CONTAINERS:
            continue
        if found["end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            if depth:
                del stack[depth:]
            continue
        names = [x for groups in _NAMING.findall(found["attributes"]) for x in "".join(groups).lower().split()]
        stack.append(stack[-1].opened(name, names))
    parts.append(unescape(html[at:]))
    yield from block()


def content_sketch(blocks: list[Block]) -> frozenset[int]:
    """The smallest hashes of the word pairs of a page's article, or of all that is not left out."""
    kept = [b for b in blocks if not b.left_out]
    words = " ".join(b.text for b in [b for b in kept if b.main] or kept).split()
    pairs = {crc32(f"{a} {b}".encode("utf-8", "replace")) for a, b in zip(["", *words], [*words, ""], strict=True)}
    return frozenset(sorted(pairs)[:SKETCH_PAIRS])


@lru_cache(4096)
def differ(a: frozenset[int], b: frozenset[int]) -> bool:
    """Whether two sketches are of different content, not of near copies."""
    smallest = sorted(a | b)[:SKETCH_PAIRS]
    return sum(x in a and x in b for x in smallest) < NEAR_COPY * len(smallest)


@dataclass
class Group:
    """Part of a wrapper: the texts in one place of the pages, or all texts of a container (``whole``)."""

    place: str
    text: str | None  # None is a slot
    content: frozenset[int] | None  # of a page that has the group, or None once pages with different content do
    least_pages: int = LEAST_PAGES
    whole: bool = False
    pages: int = 1
    repeated: bool = False

    def align(self, other: Group) -> None:
        """Take in what other pages have here."""
        self.pages += other.pages
        self.repeated = self.repeated or other.repeated
        if self.text != other.text:
            self.text = None
        ours, theirs = self.content, other.content
        if ours is not None and (theirs is None or (ours is not theirs and differ(ours, theirs))):
            self.content = None

    def constant(self) -> bool:
        """Whether the text belongs to the template: pages with different content share it, and none has another."""
        return self.text is not None and self.content is None and self.pages >= self.least_pages

    def expression(self, pages: int) -> str:
        """The group as part of a regular expression over the tokens of ``pages`` pages."""
        text = f"<{self.place}>" + (re.escape(self.text) if self.constant() else "#TEXT")
        text = f"({text})+" if self.repeated else text
        return f"({text})?" if self.pages < pages else text


Wrapper = dict[str, Group]


def _places(block: Block) -> Iterator[str]:
    """Places of a block: its own, and those of its containers from the inside out."""
    yield "/".join((*block.path, block.tag)) + "#"
    for depth in range(len(block.path), 0, -1):
        yield "/".join(block.path[:depth])


def page_wrapper(html: str) -> Wrapper:
    """The wrapper that matches this page alone."""
    blocks, wrapper = list(page_blocks(html)), {}
    content = content_sketch(blocks)
    for block in blocks:
        own = True
        for place in _places(block):
            group = wrapper.get(place)
            if not own:  # all texts of a container, as a checksum that grows
                text = f"{crc32(block.text.encode('utf-8', 'replace'), int(group.text, 16) if group else 0):x}"
            else:
                text = block.text if group is None or group.text == block.text else None
            if group is None:
                least = LEAST_PAGES_OF_TEXT if block.main or (own and block.tag in _FLOW) else LEAST_PAGES
                wrapper[place] = Group(place, text, content, least, not own)
            else:
                group.text, group.repeated = text, own or group.repeated
            own = False
    return wrapper


def align(wrapper: Wrapper, other: Wrapper) -> None:
    """Extend ``wrapper`` to match what ``other`` matches, be that one page or many."""
    for place, group in other.items():
        if place in wrapper:
            wrapper[place].align(group)
        else:
            wrapper[place] = group


def infer_wrapper(pages: Iterable[str]) -> Wrapper:
    """Align all ``pages`` one after the other."""
    wrapper: Wrapper = {}
    for html in pages:
        align(wrapper, page_wrapper(html))
    return wrapper


def regular_expression(wrapper: Wrapper) -> str:
    """The wrapper as text: constants, slots, optional and repeated groups."""
    pages = max((group.pages for group in wrapper.values()), default=0)
    return "".join(group.expression(pages) for group in wrapper.values() if not group.whole)


def _in_template(block: Block, template: Set[str]) -> bool:
    own, *containers = _places(block)
    if block.main and block.tag in _FLOW and block.path[-1].partition(".")[0] in ("article", "main"):
        return False  # the article's own headings and paragraphs
    return own in template or not template.isdisjoint(containers)


def main_text(html: str, template: Set[str] = frozenset()) -> str:
    """The text that a page adds to its host's ``template``, a set of places; blocks are joined by one space.

    Texts around an article are left out, unless they are longer than the article. Forms are left
    out, unless the page has no other text.
    """
    blocks = [b for b in page_blocks(html) if not b.left_out and not (template and _in_template(b, template))]
    blocks = [b for b in blocks if not b.form] or blocks
    article = [b.text for b in blocks if b.main]
    if article and 2 * sum(map(len, article)) >= sum(len(b.text) for b in blocks):
        return " ".join(article)
    return " ".join(b.text for b in blocks)


def _partial_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of the wrappers of all hosts in this part of the pages."""
    wrappers: dict[str, Wrapper] = {}
    held = 0

    def groups() -> pa.RecordBatch:
        rows = [(host, g.place, pickle.dumps(g)) for host, wrapper in wrappers.items() for g in wrapper.values()]
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.string(), pa.binary()))]
        return pa.RecordBatch.from_arrays(columns, ["host", "place", "group"])

    for batch in batches:
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            wrapper = wrappers.setdefault(host, {})
            held -= len(wrapper)
            align(wrapper, page_wrapper(html.as_py()))
            held += len(wrapper)
            if held > HELD_GROUPS:
                yield groups()
                wrappers, held = {}, 0
    yield groups()


def _constants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places with constant texts, from partial wrappers sorted by host and place."""
    key, group = None, None
    for batch in batches:
        found = []
        for host, place, part in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if key == (host, place):
                group.align(pickle.loads(part))
                continue
            if key and group.constant():
                found.append(key)
            key, group = (host, place), pickle.loads(part)
        yield _places_of_hosts(found)
    yield _places_of_hosts([key] if key and group.constant() else [])


def _places_of_hosts(found: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([k[i] for k in found], pa.string()) for i in (0, 1)], ["host", "place"])


def host_templates(pages: DataFrame) -> DataFrame:
    """Infer the wrapper of each host from all ``pages`` (host, html): host and template, its places with constant texts as JSON.

    A task hands on a row for each host and place, however many pages it has read.
    """
    parts = pages.where(F.col("html") != "").select("host", "html")
    parts = parts.mapInArrow(_partial_wrappers, "host string, place string, group binary")
    parts = parts.repartition("host", "place").sortWithinPartitions("host", "place")
    constants = parts.mapInArrow(_constants, "host string, place string")
    return constants.groupBy("host").agg(F.to_json(F.collect_list("place")).alias("template"))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    templates: dict[str | None, frozenset[str]] = {None: frozenset()}
    for batch in batches:
        texts = []
        for html, template in zip(batch.column(2), batch.column(3), strict=True):
            known = template.as_py()
            if known not in templates:
                if len(templates) > 1000:
                    templates = {None: frozenset()}
                templates[known] = frozenset(json.loads(known))
            texts.append(main_text(html.as_py() or "", templates[known]))
        text = pa.array(texts, pa.string())
        columns = [batch.column(0), batch.column(1), text, pa.array([len(x) for x in texts], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of each page of ``pages`` (page_id, url, html): page_id, url, text and n_chars (code points).

    Pages without a host in their url share a wrapper. A null or empty page, or one without
    an article, has the text ''.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))
    templates = checkpoint_reliably(host_templates(rows))
    rows = rows.join(broadcast_if_small(templates, BROADCAST_TEMPLATES), "host", "left")
    return rows.select("page_id", "url", "html", "template").mapInArrow(
        _texts, "page_id long, url string, text string, n_chars long"
    )
