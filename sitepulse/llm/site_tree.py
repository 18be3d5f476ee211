"""Main text of web pages by a site style tree.

All pages of a host are merged into one tree, whose nodes are the paths of element names and classes. For every node the
tree knows on how many pages it occurs, and how varied its presentation (the elements below it) and its content are there.
Their entropy is the node's importance: template parts repeat from page to page and come near 0, articles near 1. Branches
of low importance are removed from each page, together with elements whose name, role or class declares them to be
menus, headers, footers, sidebars, notices, adverts, forms or comments. A class declares this only as a whole name:
``site-footer`` does, ``social-science`` does not.

An ``article`` or ``main`` element is never removed for its importance. Inside it only elements with a class, such as a
box that invites to share the page, can be template parts. They are counted once per page title, so that copies of one
article do not turn its own parts into a template.

Only node statistics are shuffled, counted before they leave a task.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.common import read_table, stored

MIN_PAGES = 8  # pages of a host on which a node must occur before its importance counts
MIN_IMPORTANCE = 0.3

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)(?:>|\Z)",
    re.S,
)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
SPACES = re.compile(r"\s+")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
TITLE = re.compile(r"<title[^>]*>([^<]*)", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript iframe template xmp".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
REMOVED = RAW | set("head nav aside footer form button select dialog menu object svg canvas audio video".split())
ROLES = set("navigation banner contentinfo complementary search dialog alert menu menubar toolbar form".split())
CLASSES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice notification popup promo related reply "
    "replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Words that may stand beside those above in a class name without changing what it declares.
CLASS_PARTS = set(
    "area articles bar block body bottom box container content entry global group heading inner item items left links list "
    "main outer page panel post posts primary right row secondary section site slot stories title top unit wrap wrapper".split()
)
# Elements that an opening element of the same group closes.
CLOSES = {
    "li": ("li", {"ul", "ol", "menu"}),
    "dt": ("dt dd", {"dl"}),
    "dd": ("dt dd", {"dl"}),
    "tr": ("tr td th", {"table"}),
    "td": ("td th", {"tr", "table"}),
    "th": ("td th", {"tr", "table"}),
    "option": ("option", {"select"}),
}


class Node:
    """An open element: its path in the site tree, and whether it lies in the main text or in a removed part."""

    __slots__ = ("name", "path", "main", "removed", "children", "content", "counted", "read", "wrapper")

    def __init__(self, name: str, path: int, main: bool, removed: bool, counted: bool, wrapper: int | None = None) -> None:
        self.name, self.path, self.main, self.removed = name, path, main, removed
        self.counted = counted  # whether the site tree judges the element
        self.read = counted  # whether it judges this element or one around it
        self.wrapper = wrapper  # place of its tag in the page, if it is removed for its class alone
        self.children: list[str] = []
        self.content: list[str] = []


def declares_removable(class_name: str) -> bool:
    """Whether a class name consists of a listed word and, at most, words that add nothing to it."""
    words = {word.lower() for word in WORD.findall(class_name)}
    return not words.isdisjoint(CLASSES) and words <= CLASSES | CLASS_PARTS


def removable_by_name(name: str, attributes: str, in_main: bool) -> bool:
    """Whether the element's name, role or visibility declares it to be no part of the main text."""
    if name in REMOVED or (name == "header" and not in_main):
        return True
    if not attributes or name in ("html", "body", "article", "main"):
        return False
    for key, *values in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values).lower()
        if key == "hidden" or (key == "role" and value in ROLES) or (key == "aria-hidden" and value == "true"):
            return True
    return False


def removable_by_class(name: str, attributes: str, in_main: bool) -> bool:
    """Whether a class or id declares the element removable; an outermost ``article`` or ``main`` never is."""
    if not attributes or name in ("html", "body") or (name in ("article", "main") and not in_main):
        return False
    return any(
        declares_removable(class_name)
        for key, *values in ATTRIBUTE.findall(attributes)
        if key.lower() in ("class", "id")
        for class_name in "".join(values).split()
    )


def class_of(attributes: str) -> str:
    found = re.search(r"\bclass\s*=\s*[\"']?([^\"'>]*)", attributes) if attributes else None
    return " ".join(sorted(re.sub(r"\d+", "", found[1]).split())) if found else ""


def read_page(
    page: str, unimportant: frozenset = frozenset(), nodes: dict | None = None, wrappers: frozenset = frozenset()
) -> str:
    """The main text of a page; ``nodes`` collects (presentation, content, inside the main text) of its elements.

    White space inside a block becomes one space, and blocks are joined by one space. A page without any text left is
    read again without the class names of elements around its ``article``, ``main`` or ``h1``, whose places are
    ``wrappers``.
    """
    root = Node("", 0, False, False, False)
    stack, blocks, block = [root], [], []
    around_main: set[int] = set()
    at = 0

    def close_block() -> None:
        text = SPACES.sub(" ", "".join(block)).strip()
        if text:
            blocks.append(text)
        block.clear()

    def add_text(raw: str) -> None:
        if raw:
            node = stack[-1]
            text = html.unescape(raw) if "&" in raw else raw
            if nodes is not None and node.read:
                node.content.append(SPACES.sub(" ", text))
            if not node.removed:
                block.append(text)

    def pop() -> None:
        node = stack.pop()
        if node.name not in INLINE and not node.removed:
            close_block()
        if nodes is not None and node.read:
            # Parents take the hash, so that the work does not grow with the depth of a page.
            content = xxhash.xxh64_hexdigest("".join(node.content)) if node.content else ""
            if node.counted:
                nodes.setdefault((node.path, node.main), []).append((" ".join(node.children), content))
            stack[-1].content.append(content)

    while match := TAG.search(page, at):
        add_text(page[at : match.start()])
        at = match.end()
        closing, name, attributes = match.groups()
        if not name:
            continue
        name = name.lower()
        if closing:
            if name == "br" or (name == "p" and all(n.name != "p" for n in stack)):
                if not stack[-1].removed:
                    close_block()
            elif any(n.name == name for n in stack):
                while stack[-1].name != name:
                    pop()
                pop()
            continue
        if name not in INLINE:
            names, within = CLOSES.get(name, ("", set()))
            open_names = names.split()
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name in within:
                    break
                if stack[depth].name == "p" or stack[depth].name in open_names:
                    while len(stack) > depth:
                        pop()
                elif stack[depth].name not in INLINE and not open_names:
                    break
            if not stack[-1].removed:
                close_block()
        parent = stack[-1]
        if nodes is not None and parent.read:
            parent.children.append(name)
        if name in VOID or attributes.endswith("/") and name not in INLINE | {"p", "div", "article", "section"}:
            continue
        main = parent.main or name in ("article", "main")
        if main and not parent.main:
            for node in stack:
                node.counted = node.read = False
        if parent.removed and name in ("article", "main", "h1"):
            around_main.update(node.wrapper for node in stack if node.wrapper is not None)
        class_name = class_of(attributes)
        path = xxhash.xxh64_intdigest(f"{name}.{class_name}", parent.path) >> 1
        counted = name not in ("html", "body", "article", "main") and (not main or class_name != "")
        removed = parent.removed or removable_by_name(name, attributes, main) or (counted and path in unimportant)
        by_class = match.start() not in wrappers and removable_by_class(name, attributes, parent.main)
        stack.append(Node(name, path, main, removed or by_class, counted, match.start() if by_class else None))
        stack[-1].read |= parent.read
        if name in RAW:
            end = re.compile(f"</{re.escape(name)}\\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            pop()
    add_text(page[at:])
    while len(stack) > 1:
        pop()
    close_block()
    if not blocks and around_main and nodes is None:
        return read_page(page, unimportant, wrappers=wrappers | around_main)
    return " ".join(blocks)


def _text_without(page: str, unimportant: frozenset) -> str:
    """The main text; a page that is template throughout is a copy of other pages and keeps its text."""
    return read_page(page, unimportant) or (read_page(page) if unimportant else "")


def host_of(url):
    """Host of an address without its port, in lower case; empty for a null or malformed one."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def tree_nodes(pages: DataFrame) -> DataFrame:
    """(host, path, title, presentation, content, pages): how often a node had which presentation and content.

    ``title`` is the hash of the page's title for nodes inside the main text, and null for those beside it.
    """

    def read(batches):
        for batch in batches:
            seen: Counter = Counter()
            for host, page in zip(batch["host"], batch["html"]):
                nodes: dict = {}
                title = None
                if isinstance(page, str):
                    read_page(page, nodes=nodes)
                    title = TITLE.search(page)
                title = xxhash.xxh64_intdigest(title[1].strip() if title else "") >> 1
                for (path, main), found in nodes.items():
                    shapes = xxhash.xxh64_intdigest("|".join(shape for shape, _ in found)) >> 1
                    texts = xxhash.xxh64_intdigest("|".join(text for _, text in found)) >> 1
                    seen[host, path, title if main else None, shapes, texts] += 1
            columns = list(zip(*((*key, count) for key, count in seen.items()))) or [()] * 6
            names = ["host", "path", "title", "presentation", "content", "pages"]
            yield pd.DataFrame(
                {n: pd.Series(c, dtype="object" if n == "host" else "Int64") for n, c in zip(names, columns)}
            )

    schema = "host string, path bigint, title bigint, presentation bigint, content bigint, pages bigint"
    return pages.select(host_of(F.col("url")).alias("host"), "html").mapInPandas(read, schema)


def unimportant_nodes(nodes: DataFrame) -> DataFrame:
    """(host, paths): nodes whose presentation and content hardly vary between the pages of a host.

    Importance is the larger of both entropies, as a share of the entropy of all-different pages.
    """
    importance = node_importance(nodes)
    low = importance.filter((F.col("pages") >= MIN_PAGES) & (F.greatest("presentation", "content") < MIN_IMPORTANCE))
    return low.groupBy("host").agg(F.collect_list("path").alias("paths"))


def node_importance(nodes: DataFrame) -> DataFrame:
    """(host, path, pages, presentation, content): entropies of every node, from 0 (always equal) to 1 (never).

    Inside the main text, pages of one title that agree in a node count as one page.
    """
    per_title = nodes.groupBy("host", "path", "title", "presentation", "content").agg(F.sum("pages").alias("pages"))
    counted = per_title.withColumn("pages", F.when(F.col("title").isNull(), F.col("pages")).otherwise(1))

    def entropy(feature: str) -> DataFrame:
        counts = counted.groupBy("host", "path", feature).agg(F.sum("pages").alias("n"))
        total = F.sum("n")
        bits = F.log2(total) - F.sum(F.col("n") * F.log2("n")) / total
        return counts.groupBy("host", "path").agg(total.alias("pages"), F.try_divide(bits, F.log2(total)).alias(feature))

    return entropy("presentation").join(entropy("content").drop("pages"), ["host", "path"])


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) per row of ``pages`` (page_id, url, html).

    A null or empty page has an empty text. Pages without a usable url form a host of their own. Repeated rows are
    returned as often as they come; an empty table gives an empty result.
    """
    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    removable = stored(unimportant_nodes(stored(tree_nodes(pages), "site-nodes")), "site-template")

    def read(batches):
        for batch in batches:
            texts = [
                _text_without(page, frozenset(() if paths is None else paths)) if isinstance(page, str) else ""
                for page, paths in zip(batch["html"], batch["paths"])
            ]
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=[len(text) for text in texts])

    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars bigint"
    return rows.join(removable, "host", "left").select("page_id", "url", "html", "paths").mapInPandas(read, schema)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return main_text(read_table(spark, root, "pages"))
