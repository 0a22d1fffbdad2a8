"""Main text of web pages by tree scoring.

Each paragraph has points for its length and its commas, less the share of its text
that is links, and passes them on to its ancestors, half as many with each step up.
The element with most points is the article's container. It is kept with the text
beside it that isn't mostly links, however short. Elements that are known not to be text of
the article, such as menus, adverts, forms or comments, neither score nor stay. The time
grows in proportion to the page, however deep its elements are nested.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?][^>]*+>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "template", "svg", "math", "noframes", "xmp"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "nobr", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "blockquote", "center"}
# Start tags that end an open element of the listed kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}, "tbody": {"thead", "tbody", "tr", "td", "th"}, "body": {"head"}}
LIMITS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}, "tbody": {"table"}}

CLUTTER_TAGS = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "fieldset", "object", "canvas", "audio", "video"}
CLUTTER_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "menu", "menubar", "toolbar", "form"}
# Parts of class names and ids that mark an element as no text of the article.
CLUTTER_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "adsense", "sponsor", "sponsored", "promo", "promotion", "banner",
                 "cookie", "cookies", "consent", "gdpr", "notice", "notification", "alert", "popup", "modal", "overlay", "newsletter", "subscribe",
                 "signup", "login", "paywall", "comment", "comments", "disqus", "respond", "reply", "replies", "discussion", "sidebar", "widget",
                 "related", "recommended", "recommendations", "share", "sharing", "social", "menu", "nav", "navbar", "navigation", "breadcrumb",
                 "breadcrumbs", "pagination", "pager", "footer", "header", "masthead", "toolbar", "copyright", "search", "skip", "trending"}
KEPT_TAGS = {"html", "body", "main", "article"}
MARKED, MARKED_WEIGHT = {"main", "article"}, 3  # elements that say they hold the article


def _is_clutter(tag: str, attributes: str) -> bool:
    if tag in CLUTTER_TAGS:
        return True
    if not attributes or attributes.isspace():
        return False
    known = {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(attributes)}
    if "hidden" in known or known.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", known.get("style", "")):
        return True
    if known.get("role", "").lower() in CLUTTER_ROLES:
        return True
    if tag in KEPT_TAGS:
        return False
    for name in (known.get("class", "") + " " + known.get("id", "")).split():
        parts = [p.lower() for p in NAME_PART.findall(name)]
        if any(p in CLUTTER_NAMES and (i == 0 or parts[i - 1] not in ("with", "has", "no", "without")) for i, p in enumerate(parts)):
            return True
    return False


def main_text(html: str | None) -> str:
    """Text of the article on a page: blocks in page order, joined by one space, with
    white space runs as one space. Empty for NULL and for pages without text. A tag that
    the page's end cuts off isn't text."""
    html = (html or "") + ">"  # ends such a tag
    # Elements in page order, so an element's descendants directly follow it.
    tags, parents, clutter, links = ["html"], [-1], [False], [False]
    pieces: list[tuple[int, str]] = []  # (element, text)
    blocks = [0]  # the innermost element around each one's text that isn't inline
    stack, at = [0], 0
    places: dict[str, list[int]] = {}  # where in the stack the open elements of each tag are
    open_blocks = [0]  # the same for all that aren't inline

    def close(kinds: set[str], limit: int = 0) -> None:
        """End the innermost open element of these kinds and all in it, if it is above ``limit``."""
        found = innermost(kinds)
        if found > limit:
            for i in stack[found:]:
                places[tags[i]].pop()
                if tags[i] not in INLINE:
                    open_blocks.pop()
            del stack[found:]

    def innermost(kinds: set[str]) -> int:
        return max((places[k][-1] for k in kinds if places.get(k)), default=0)

    while at < len(html):
        m = TAG.search(html, at)
        text = html[at: m.start()] if m else html[at:-1]
        if text:
            pieces.append((stack[-1], unescape(text)))
        if not m:
            break
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            pieces.append((stack[-1], " "))
        if m[1] or m[4]:
            # An inline end tag doesn't end a block around it.
            close({tag}, open_blocks[-1] if tag in INLINE else 0)
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in VOID or tag == "html":
            continue
        if tag not in INLINE:
            close({"p"}, innermost({"td", "th", "table", "button", "object"}))
        for _ in ENDS.get(tag, ()):
            close(ENDS[tag], innermost(LIMITS.get(tag, set())))
        up = stack[-1]
        tags.append(tag)
        parents.append(up)
        clutter.append(clutter[up] or _is_clutter(tag, m[3] or m[6] or ""))
        links.append(links[up] or tag == "a")
        blocks.append(blocks[up] if tag in INLINE else len(tags) - 1)
        places.setdefault(tag, []).append(len(stack))
        if tag not in INLINE:
            open_blocks.append(len(stack))
        stack.append(len(tags) - 1)

    n = len(tags)
    last = list(range(n))  # last descendant of each element
    for i in range(n - 1, 0, -1):
        last[parents[i]] = max(last[parents[i]], last[i])
    chars, linked, commas = [0] * n, [0] * n, [0] * n  # of the text directly in a block
    for i, text in pieces:
        if not clutter[i] and not text.isspace():
            block = blocks[i]
            size = len(text.strip())
            chars[block] += size
            linked[block] += size * links[i]
            commas[block] += text.count(",")
    points = [0.0] * n
    for i in range(n - 1, -1, -1):  # descendants first
        own = (1 + commas[i] + min(3.0, chars[i] / 100)) * (1 - linked[i] / chars[i]) if chars[i] else 0.0
        above = points[i] / 2
        if tags[i] in CONTAINERS:
            points[i] += own
            own /= 2
        if i:
            points[parents[i]] += above + own
    points = [p * MARKED_WEIGHT if tag in MARKED else p for p, tag in zip(points, tags)]
    best = max((i for i in range(n) if tags[i] in CONTAINERS), key=lambda i: (points[i], i))
    up = best
    while up > 0 and tags[up] not in MARKED:
        up = parents[up]
    best = up or best
    kept = [(best, last[best])]
    if tags[best] not in KEPT_TAGS:
        up = parents[best]
        beside = chars[up] > 2 * linked[up]  # text directly in the parent, also in inline elements there
        if beside:
            kept.append((up, up))
        i = up + 1
        while i <= last[up]:
            weight = sum(chars[i: last[i] + 1]) - 2 * sum(linked[i: last[i] + 1])
            if i != best and not clutter[i] and (points[i] >= 0.2 * points[best] or weight > 0 or weight == 0 and beside and tags[i] in INLINE):
                kept.append((i, last[i]))
            i = last[i] + 1
    # Sums over all elements before each one, so that those of an element's descendants are a difference.
    text_before, linked_before, links_before = (list(accumulate(x, initial=0)) for x in (chars, linked, (t == "a" for t in tags)))
    menus, end = [], -1
    for i in range(n):
        if i > end and tags[i] in ("ul", "ol"):
            size, size_linked, count = (x[last[i] + 1] - x[i] for x in (text_before, linked_before, links_before))
            if count > 2 and size_linked > 0.8 * size:
                end = last[i]
                menus.append((i, end))
    inside = [False] * n
    for a, b in kept:
        inside[a: b + 1] = [True] * (b + 1 - a)
    for a, b in menus:
        inside[a: b + 1] = [False] * (b + 1 - a)
    return " ".join("".join(text for i, text in pieces if inside[i] and not clutter[i]).split())


def extract_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """All rows and columns of ``pages`` with the main text of each page added (or replaced)."""

    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for page in pages:
            yield page.map(main_text, na_action=None).astype(object)

    return pages.withColumn(out_col, extract(F.col(html_col)))
