"""Main text of web pages, with boilerplate found by site style trees.

All pages of a host are merged into one tree of element paths (tag and class
names). A node's importance has two parts, as in Yi, Liu and Li (2003): how
much the arrangement of its children varies over the host's pages, and how much
their text does. Both are the chance that a few other pages don't show the
same, which, unlike an entropy relative to all pages, does not fall as a host
grows. Menus, notices and adverts look alike on every page, articles do not, so
branches without any important node are removed. A marked article or main
element is kept whole. Elements that name themselves as something else than the
article (nav, footer, forms, scripts, comments and so on) go in any case: their
text may differ from page to page, and a host may have too few pages to compare.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.staging import own_key, stage

#: Branches below this importance are removed.
MIN_IMPORTANCE = 0.3
#: Different pages that must show a branch before it can be removed.
MIN_PAGES = 10
#: Other pages that a page is compared with.
OTHER_PAGES = 10
#: Share of the children's importance in a node's, for each kind of child less.
DAMPING = 0.9
MAX_DEPTH = 12
_HEADING = re.compile(r"h[1-6](?:\.|$)")

_MARKUP = re.compile(r"<(?=[a-zA-Z!?]|/[a-zA-Z])")
_OTHER = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|<[!?][^>]*>", re.DOTALL)
# A quote opens a value only after an equals sign. What is matched is never given back, so a page is read once.
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+\"[^\"]*\"|=\s*+'[^']*'|[^>])*+)>")
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_ATTRIBUTE = re.compile(r"([a-zA-Z-]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_SPACE = re.compile(r"\s+")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is no text of the page; a formula's source stands beside the formula itself.
RAW_TEXT = {"script", "style", "noscript", "template", "textarea", "iframe", "title", "svg", "object", "xmp", "annotation", "annotation-xml"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
    "br", "img", "wbr",
    # Parts of a formula.
    "math", "semantics", "mrow", "mi", "mn", "mo", "ms", "mtext", "mspace", "mfrac", "msqrt", "mroot", "msub", "msup", "msubsup",
    "munder", "mover", "munderover", "mtable", "mtr", "mtd", "mstyle", "mpadded", "mphantom", "menclose", "merror",
}
#: Elements that are never part of an article; a header inside an article is, with its heading.
OUTSIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "header"}
ARTICLE = {"article", "main"}
#: Names in class, id or role that mark such elements, alone or with words that only say where or what kind of box.
OUTSIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "form",
    "gdpr", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination",
    "popup", "promo", "recommended", "related", "replies", "search", "share", "sharing", "sidebar", "signup", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
PLACE_NAMES = {
    "area", "bar", "block", "bottom", "box", "col", "column", "container", "content", "global", "inner", "left", "links", "list", "main",
    "outer", "page", "panel", "post", "posts", "primary", "region", "right", "secondary", "section", "site", "slot", "top", "unit", "wrap", "wrapper",
}
#: Elements that are text themselves; a name there says what the text is about.
NAMED_TEXT = INLINE | {"h1", "h2", "h3", "h4", "h5", "h6"}


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(text)}


def _kind(tag: str, text: str, in_article: bool) -> tuple[str, bool]:
    """The element's name in the style tree, and whether it lies outside the article."""
    outside = tag in OUTSIDE and not (tag == "header" and in_article)
    if not text or text.isspace():
        return tag, outside
    named = _attributes(text)
    label = " ".join(named.get(k, "") for k in ("class", "id", "role"))
    names = [{w.lower() for w in _NAME_PARTS.findall(name)} for name in label.split()]
    marked = any(words & OUTSIDE_NAMES and words <= OUTSIDE_NAMES | PLACE_NAMES for words in names)
    hidden = "hidden" in named or named.get("aria-hidden") == "true" or "display:none" in named.get("style", "").replace(" ", "")
    outside |= hidden or (marked and tag not in {"html", "body", *ARTICLE, *NAMED_TEXT})
    outside |= tag == "article" and any("comment" in words for words in names)
    classes = re.sub(r"\d+", "", named.get("class", "")).split()
    return ".".join([tag, *sorted(set(classes))[:3]]), outside


def read_blocks(source: str | None) -> list[tuple[str, str, bool]]:
    """Text blocks of a page in order: element path, text, and whether an article or main element holds it.

    Character references are decoded and white space inside a block becomes
    one space. Elements outside the article are left out already.
    """
    source = source or ""
    blocks: list[tuple[str, str, bool]] = []
    stack: list[tuple[str, str, bool, bool]] = []  # tag, path, outside, in article
    open_tags: Counter[str] = Counter()
    buffer: list[str] = []
    outermost = ("", "", False, False)
    holder = outermost

    def flush() -> None:
        if buffer:
            text = _SPACE.sub(" ", html.unescape("".join(buffer))).strip()
            if text:
                blocks.append((holder[1], text, holder[3]))
            buffer.clear()

    def close(depth: int) -> None:
        open_tags.subtract(s[0] for s in stack[depth:])
        del stack[depth:]

    position, end, tags, last = 0, len(source), _TAG, source.rfind(">")
    begin = 0  # where the text before the next tag starts
    while position < end:
        start = _MARKUP.search(source, position) if position <= last else None
        found = start and (_OTHER if source[start.end()] in "!?" else tags).match(source, start.start())
        if start and not found and start.start() < last:
            if tags is _TAG and source[start.end()] not in "!?":  # a value's closing quote is missing on this page
                tags = _PLAIN_TAG
                continue
            position = start.end()
            continue
        top = stack[-1] if stack else outermost
        text = source[begin : found.start() if found else end]
        if text and not top[2]:
            if not buffer:
                holder = top
            buffer.append(text)
        if not found:
            break
        position = begin = found.end()
        if found.re is _OTHER:
            continue
        closing, tag = found[1], found[2].lower()
        if tag in RAW_TEXT:
            if not closing and not found[3].endswith("/"):
                stop = re.compile(f"</{re.escape(tag)}\\s*>", re.IGNORECASE).search(source, position)
                position = begin = stop.end() if stop else end
            continue
        if tag not in INLINE:
            flush()
        elif tag == "br":
            buffer.append(" ") if buffer else None
        if closing:
            if open_tags[tag]:
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] == tag:
                        close(i)
                        break
                    if tag in INLINE and stack[i][0] not in INLINE:
                        break
            continue
        if tag in VOID or found[3].endswith("/"):
            continue
        if tag not in INLINE:  # an unclosed paragraph or list item ends here
            closes = {"p"} | ({tag} if tag in {"li", "dt", "dd", "tr", "td", "th", "option"} else set())
            while stack and (stack[-1][0] in closes or (stack[-1][0] in INLINE and any(s[0] in closes for s in stack[-4:]))):
                close(len(stack) - 1)
        top = stack[-1] if stack else outermost
        name, outside = _kind(tag, found[3], top[3])
        path = top[1] if tag in INLINE or top[1].count("/") >= MAX_DEPTH else f"{top[1]}/{name}"
        stack.append((tag, path, top[2] or outside, top[3] or (tag in ARTICLE and not outside)))
        open_tags[tag] += 1
    flush()
    return blocks


def main_text(source: str | None, removed: set[str]) -> str:
    """Article text of a page: one line per block.

    An element marked as article is the main text, whole, if it holds most of
    the text outside ``removed``; a page may only tease other articles in one.
    Otherwise the branches in ``removed`` are left out.
    """
    blocks = read_blocks(source)
    marked = [b for b in blocks if b[2]]
    blocks = [b for b in blocks if not any(b[0] == r or b[0].startswith(r + "/") for r in removed)]
    if 2 * sum(len(b[1]) for b in marked) >= sum(len(b[1]) for b in blocks):
        blocks = marked or blocks
    return "\n".join(text for _, text, _ in blocks)


def _hash(text: str) -> int:
    digest = hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def host_of(url: str = "url") -> Column:
    """Host name of a URL in lower case; empty when there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.coalesce(host, F.lit(""))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each page, node and feature: a child arrangement ('s') or a text ('t')."""
    for batch in batches:
        rows: list[tuple] = []
        for host, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            blocks = read_blocks(source)
            page = _hash("\n".join(b[1] for b in blocks))
            children: dict[str, list[str]] = defaultdict(list)
            for path, text, _ in blocks:
                rows.append((host, path, "t", _hash(text), page))
                children[path]  # also without children, each page with the path counts once
                parent, _, name = path.rpartition("/")
                children[parent].append(name)
                while parent:  # an ancestor is listed once for each run of its blocks
                    above, _, name = parent.rpartition("/")
                    if children[above][-1:] != [name]:
                        children[above].append(name)
                    parent = above
            rows += [(host, path, "s", _hash(" ".join(names)), page) for path, names in children.items() if path]
        columns = list(zip(*rows)) or [()] * 5
        kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["host", "path", "kind", "feature", "page"])


def low_branches(pages: DataFrame, min_pages: int = MIN_PAGES, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """``(host, removed array<string>)``: element paths of low importance for each host that has some.

    Equal pages count once, so copies of an article don't make it look like boilerplate.
    """
    rows = pages.select(host_of().alias("host"), "html").mapInArrow(
        _features, "host string, path string, kind string, feature long, page long"
    )
    spread = rows.distinct().groupBy("host", "path", "kind", "feature").agg(F.count(F.lit(1)).alias("n"))
    # How many texts or arrangements of a node are on one page, on two and so on.
    nodes = spread.groupBy("host", "path", "kind", "n").agg(F.count(F.lit(1)).alias("features"))

    def prune(key: tuple, tree: pd.DataFrame) -> pd.DataFrame:
        tree = tree.assign(shown=tree.n * tree.features)
        n_pages = tree[tree.kind == "s"].groupby("path").shown.sum()
        others = tree.path.map(n_pages)
        tree["alone"] = tree.shown * ((others - tree.n) / (others - 1).clip(lower=1)) ** OTHER_PAGES
        sums = tree.groupby(["kind", "path"])[["alone", "shown"]].sum()
        varied = (sums.alone / sums.shown).to_dict()
        below: dict[str, list[str]] = defaultdict(list)
        for path in n_pages.index:
            below[path.rpartition("/")[0]].append(path)
        importance: dict[str, float] = {}
        low: set[str] = set()
        for path in sorted(n_pages.index, key=lambda p: -p.count("/")):
            if n_pages[path] < min_pages:
                importance[path] = 1.0
                continue
            own = [varied["t", path]] if ("t", path) in varied else []
            parts = [importance[c] for c in below[path]] + own
            content = sum(parts) / len(parts)
            if below[path]:
                weight = DAMPING ** len(parts)
                content = (1 - weight) * varied["s", path] + weight * content
            importance[path] = content
            if max([content, *own]) < min_importance and low.issuperset(below[path]):
                low.add(path)

        def heads_text(path: str) -> bool:
            """Subheadings recur across articles; beside text that differs they belong to it."""
            parent, _, name = path.rpartition("/")
            return bool(_HEADING.match(name)) and any(c not in low and ("t", c) in varied for c in below[parent])

        return pd.DataFrame({"host": [key[0]], "removed": [sorted(p for p in low if not heads_text(p))]})

    # A group is one host's tree: for each element of its templates a row for each different n, at most about
    # the square root of twice the element's texts.
    trees = nodes.groupBy("host").applyInPandas(prune, "host string, removed array<string>")
    return trees.where(F.size("removed") > 0)


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages(page_id, url, html)``; NULL html has an empty text."""
    removed = stage(low_branches(pages), "site_trees").select(own_key("host").alias("host"), "removed")
    rows = pages.select("page_id", "url", "html", host_of().alias("host")).join(removed, "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h, set(r or ())) for h, r in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return rows.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", "removed").mapInArrow(
        extract, "page_id long, url string, text string"
    )
