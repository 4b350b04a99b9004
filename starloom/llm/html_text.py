"""Main text of web pages by wrappers inferred for each host.

Pages of one host come from a few templates.  All of its pages are aligned, in
groups of a few: a page is read as nested streams of block tags and texts, texts
that differ at the same place become text slots, and tags that don't match
become optional or repeated groups.  The result is a union-free regular
expression over tags, the group's wrapper.  It tells on how many pages a text
stands at the same place; these numbers are added up over the host's groups, and
a text that many different pages share belongs to the template.

Every page is then read for its text.  Its article or main elements hold the main text;
on a page without them it is what is left of the blocks once texts of the
template and blocks of links are gone.  Parts that are named as menus, adverts,
comments and the like are left out, but a name never removes everything: if
nothing or only less remains, the outermost part of such a name is entered.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.text_arrays import text_slices
from starloom.session import Scratch

PAGES_A_GROUP = 24
"""Pages that are aligned to one wrapper, on average; every page of a host is in one of its groups."""

TEMPLATE_PAGES = 3
TEMPLATE_SHARE = 3 / 8
"""A text belongs to the template if so many different pages, and this share of the host's, have it at one place."""

LONGEST_KEY = 40
"""A longer text is compared by its digest, so that long articles needn't be moved."""

NAMED_PARTS = 4
"""Nested parts with a name of boilerplate that are entered at most, from the outside."""

LONGEST_GROUP = 4
"""Neighbouring tags that can repeat together."""

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|svg|iframe|textarea|title|button|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[/!?a-zA-Z][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

#: Block elements that hold others.
CONTAINERS = frozenset(
    "article aside blockquote body details dialog div dl fieldset figure footer form head header html main menu nav ol section table ul".split()
)
#: Block elements that hold text.
BLOCKS = frozenset("address caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li option p pre summary tbody td tfoot th thead tr".split())
#: Elements that never hold main text.
BOILERPLATE_TAGS = frozenset("aside dialog footer form head header menu nav".split())
#: Words in class, id or role that mark everything but main text.
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[-_\s])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|header|menu|modal|nav\w*|newsletter|notices?"
    r"|pagination|popup|promo\w*|related|repl(?:y|ies)|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[-_\s\d])",
    re.IGNORECASE,
)
ARTICLE_TAGS = ("article", "main")


@dataclass
class Node:
    """A tag with what it holds, or a text (``children`` is None) with its block's tag as label.

    In a wrapper ``seen`` tells on which of its pages, as bits, each text stood
    at this place.  ``sign`` is "" (once), "?" (optional), "+" or "*" (repeated),
    a group of several tags has the label "", and a text of None is a slot.
    """

    label: str
    children: list[Node] | None = None
    text: str | None = None
    linked: int = 0
    size: int = 0
    sign: str = ""
    seen: dict[str, int] = field(default_factory=dict)


def _label(tag: str, attributes: str) -> str:
    names = " ".join(x for found in _NAMES.findall(attributes) for x in found if x)
    return f"{tag}.{' '.join(re.sub(r'[0-9]+', '', names).split())}" if names.strip() else tag


def is_named_boilerplate(label: str) -> bool:
    names = label.partition(".")[2]
    return bool(names and BOILERPLATE_NAMES.search(names))


@dataclass
class _Reader:
    """Builds the nested stream of one page."""

    root: Node = field(default_factory=lambda: Node("page", []))

    def read(self, page: str) -> Node:
        stack, block, text, links, inside = [self.root], "text", [], 0, False

        def flush():
            nonlocal links
            words = " ".join(html.unescape("".join(text)).split())
            if words:
                stack[-1].children.append(Node(block, None, words, min(links, len(words)), len(words)))
            text.clear()
            links = 0

        for found in _TOKEN.finditer(page):
            if (words := found["text"]) is not None:
                text.append(words)
                links += len(words) * inside
                continue
            if not (tag := (found["tag"] or "").lower()):
                continue
            if tag == "a":
                inside = not found["close"]
            elif tag == "br":
                text.append(" ")
            elif tag in BLOCKS:
                flush()
                block = "text" if found["close"] else tag
            elif tag in CONTAINERS:
                flush()
                block = "text"
                if not found["close"]:
                    node = Node(_label(tag, found["attributes"]), [])
                    stack[-1].children.append(node)
                    stack.append(node)
                elif any(x.label.partition(".")[0] == tag for x in stack[1:]):
                    while stack.pop().label.partition(".")[0] != tag:
                        pass
        flush()
        return self.root


def read_page(page: str) -> Node:
    return _Reader().read(page)


def _repeated(*signs: str) -> str:
    return "*" if any(s in ("?", "*") for s in signs) else "+"


def _merge(a: Node, b: Node) -> Node:
    """The wrapper of two nodes with the same label."""
    both = {a.sign, b.sign} - {""}
    sign = "" if not both else both.pop() if len(both) == 1 else "*"
    out = Node(a.label, None, None, a.linked + b.linked, a.size + b.size, sign)
    if a.children is None:
        out.text = a.text if a.text == b.text else None
        out.seen = {x: a.seen.get(x, 0) | b.seen.get(x, 0) for x in a.seen | b.seen}
    else:
        out.children = _align(a.children, b.children)
    return out


def _fold(nodes: list[Node]) -> list[Node]:
    """Turn runs of the same tags, or of the same few tags in turn, into repeated groups."""
    for width in range(1, LONGEST_GROUP + 1):
        out: list[Node] = []
        for node in nodes:
            out.append(node)
            while len(out) >= 2 * width and [(x.label, x.children is None) for x in out[-width:]] == [(x.label, x.children is None) for x in out[-2 * width : -width]]:
                last, before = out[-width:], out[-2 * width : -width]
                merged = [_merge(x, y) for x, y in zip(before, last, strict=True)]
                del out[-2 * width :]
                if width == 1:
                    merged[0].sign = _repeated(before[0].sign, last[0].sign)
                    out += merged
                else:
                    out.append(Node("", merged, None, 0, 0, "+"))
        nodes = out
    return nodes


def to_wrapper(node: Node, page: int = 1) -> Node:
    """A page, or a part of one, as a wrapper of its own; ``page`` is the bit that stands for it."""
    if node.children is None:
        node.seen = {node.text: page}
        return node
    return Node(node.label, _fold([to_wrapper(x, page) for x in node.children]), None, 0, 0, node.sign)


def _align(a: list[Node], b: list[Node]) -> list[Node]:
    """Align two streams: equal tags merge, the others become optional."""
    keys = [[(x.label, x.children is None, tuple(y.label for y in x.children or ()) if not x.label else ()) for x in side] for side in (a, b)]
    out: list[Node] = []
    for kind, i, j, k, m in SequenceMatcher(None, *keys, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [_merge(x, y) for x, y in zip(a[i:j], b[k:m], strict=True)]
            continue
        for x in (*a[i:j], *b[k:m]):
            x.sign = "*" if x.sign in ("+", "*") else "?"
            out.append(x)
    return _fold(out)


def infer_wrapper(pages: list[Node]) -> Node:
    """The union-free expression that all given pages follow."""
    wrapper = to_wrapper(pages[0])
    for i, page in enumerate(pages[1:], 1):
        wrapper = _merge(wrapper, to_wrapper(page, 1 << i))
    return wrapper


def expression(node: Node) -> str:
    """A wrapper as text: tags, ``#`` for a text slot, quotes around texts of the template."""
    if node.children is None:
        inner = f"{node.label} {'#' if node.text is None else json.dumps(node.text, ensure_ascii=False)}"
        return f"({inner}){node.sign}" if node.sign else inner
    inner = " ".join(x for x in (f"<{node.label}>" * bool(node.label), *map(expression, node.children)) if x)
    return f"({inner}){node.sign}" if node.sign else inner


def _tag(label: str) -> str:
    return label.partition(".")[0]


def text_key(text: str) -> str:
    """What a text is compared by: itself, or the digest of a long one."""
    return text if len(text) <= LONGEST_KEY else hashlib.blake2b(text.encode(), digest_size=16).hexdigest()


def outline(page: str) -> str:
    """Depth, label and text's key of everything on a page that can be template, as JSON.

    Articles and boilerplate are named but not looked into: the texts of the
    former are never template, those of the latter never main text.
    """
    found, rest = [], [(0, read_page(page))]
    while rest:
        depth, node = rest.pop()
        found.append((depth, node.label) if node.children is not None else (depth, node.label, text_key(node.text)))
        if node.children and _tag(node.label) not in (*ARTICLE_TAGS, *BOILERPLATE_TAGS):
            rest += [(depth + 1, x) for x in reversed(node.children)]
    return json.dumps(found)


def read_outline(text: str) -> Node:
    """The nested stream that an outline tells of."""
    open_nodes: list[Node] = []
    for depth, label, *words in json.loads(text):
        node = Node(label, None, words[0]) if words else Node(label, [])
        del open_nodes[depth:]
        if open_nodes:
            open_nodes[-1].children.append(node)
        open_nodes.append(node)
    return open_nodes[0]


def shared_texts(outlines: list[str]) -> dict[tuple[str, str], int]:
    """Path and key of the texts of different pages, with the number of pages that have them at one place of the wrapper."""
    found: dict[tuple[str, str], int] = {}

    def walk(node: Node, path: str) -> None:
        here = f"{path}/{_tag(node.label)}" if node.label else path
        for text, seen in node.seen.items():
            found[here, text] = max(found.get((here, text), 0), seen.bit_count())
        for x in node.children or ():
            walk(x, here)

    walk(infer_wrapper([read_outline(x) for x in outlines]), "")
    return found


def template_texts(pages: list[str]) -> set[tuple[str, str]]:
    """Path and key of what the wrapper of a few pages of a host shows to be template.

    Equal pages count once, so a page that a host holds several times keeps its
    text.
    """
    pages = sorted(set(pages))
    least = max(TEMPLATE_PAGES, TEMPLATE_SHARE * len(pages))
    return {x for x, n in shared_texts([outline(p) for p in pages]).items() if n >= least} if len(pages) >= least else set()


def _blocks(node: Node, names: int, within: str | None = None) -> list[tuple[str, Node]]:
    """Path and text of the blocks outside boilerplate; if ``within`` is a tag, only those in such elements.

    ``names`` parts that a name marks as boilerplate are entered, the outermost ones first.
    """
    found: list[tuple[str, Node]] = []

    def walk(node: Node, path: str, names: int, inside: bool, article: bool) -> None:
        tag = _tag(node.label)
        here = f"{path}/{tag}"
        if node.children is None:
            if inside:
                found.append((here, node))
            return
        if tag in BOILERPLATE_TAGS and not (article and tag == "header"):
            return
        if is_named_boilerplate(node.label):
            if not names:
                return
            names -= 1
        for x in node.children:
            walk(x, here, names, inside or tag == within, article or tag in ARTICLE_TAGS)

    walk(node, "", names, within is None, False)
    return found


def main_text(page: str | None, template: frozenset[tuple[str, str]] | set[tuple[str, str]] = frozenset()) -> str:
    """The page's main text, its blocks joined by line breaks."""
    tree = read_page(page or "")

    def article(names: int) -> list[str]:
        return next(filter(None, ([n.text for _, n in _blocks(tree, names, tag)] for tag in ARTICLE_TAGS)), [])

    def other(names: int) -> list[str]:
        return [n.text for path, n in _blocks(tree, names) if 2 * n.linked <= n.size and (path, text_key(n.text)) not in template]

    for names in range(NAMED_PARTS):
        if found := article(names):
            return "\n".join(found)
        rest, deeper = other(names), article(names + 1)
        if found := deeper if sum(map(len, deeper)) > sum(map(len, rest)) else rest:
            return "\n".join(found)
    return ""


def host_templates(pages: DataFrame, scratch: Scratch, pages_a_group: int = PAGES_A_GROUP) -> DataFrame:
    """host and its template's texts (``template``, as JSON), for hosts that have any.

    ``pages`` has host and html.  Every page counts, equal ones once.  Only
    outlines are moved, and a host with a third of all pages is dealt to as many
    more groups.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(2)):
                found = pa.array([outline(x) for x in batch.column(2)[a:b].to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*(c[a:b] for c in batch.columns[:2]), found], names=["host", "page", "outline"])

    read_pages = pages.where("html is not null").select("host", F.md5("html").alias("page"), "html").mapInArrow(read, "host string, page string, outline string")
    different = scratch.materialize(read_pages.dropDuplicates(["host", "page"]), "outlines")
    sizes = different.groupBy("host").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= TEMPLATE_PAGES)
    group = F.pmod(F.xxhash64("page"), F.ceil(F.col("pages") / pages_a_group))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        # Aligning takes more calls for each level of nested tags than reading a page does.
        sys.setrecursionlimit(max(10_000, sys.getrecursionlimit()))
        found = shared_texts(sorted(rows["outline"]))
        return pd.DataFrame({"host": rows["host"].iloc[0], "pages": rows["pages"].iloc[0], "path": [p for p, _ in found], "text": [t for _, t in found], "seen": list(found.values())})

    dealt = different.join(sizes, "host").select("host", "pages", group.alias("group"), "outline").repartition("host", "group")
    counted = dealt.groupBy("host", "group").applyInPandas(count, "host string, pages bigint, path string, text string, seen bigint")
    least = F.greatest(F.lit(float(TEMPLATE_PAGES)), TEMPLATE_SHARE * F.col("pages"))
    shared = counted.groupBy("host", "pages", "path", "text").agg(F.sum("seen").alias("seen")).where(F.col("seen") >= least)
    return shared.groupBy("host").agg(F.to_json(F.sort_array(F.collect_list(F.array("path", "text")))).alias("template"))


@lru_cache(maxsize=64)
def _template(text: str | None) -> frozenset[tuple[str, str]]:
    return frozenset(map(tuple, json.loads(text))) if text else frozenset()


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text (the main text, empty if there is none) of every page.

    ``pages`` has page_id, url and html; other columns are ignored.  A null url
    counts as a host of its own, a null html as an empty page.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col("page_id").cast("bigint"), "url", "html", host.alias("host"))
    scratch = Scratch(pages.sparkSession, "page-texts")
    templates = scratch.materialize(host_templates(rows, scratch), "templates")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(2)):
                texts = [main_text(page, _template(t)) for page, t in zip(*(batch.column(i)[a:b].to_pylist() for i in (2, 3)), strict=True)]
                yield pa.RecordBatch.from_arrays([*(c[a:b] for c in batch.columns[:2]), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    # Hosts without a template aren't in the table, so it is usually small enough for Spark to broadcast.
    ruled = rows.join(templates, "host", "left").select("page_id", "url", "html", "template")
    return ruled.mapInArrow(read, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
