"""The main text of web pages by composite text density.

A page becomes a tree of its elements. An element's density is its characters
per tag, lowered where much of the text is in links. The densities of an
element's children are summed; of the elements at least as dense as the thinnest
one between the densest element and the body, the one with the largest sum holds
the article. Menus, headers, footers, sidebars, notices, adverts, forms, scripts
and reader comments are told by their tags, roles and class names and left out.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>", re.S)
#: Text up to a tag or comment that the page never ends.
UNENDED = re.compile(r"[^<]*+(?:<(?![a-zA-Z/!?])[^<]*+)*+")
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
WHITE = re.compile(r"\s+")
HEADING = re.compile("h[1-6]")

# Elements without an end tag, elements whose content is not markup, and inline elements.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template xmp".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q ruby rb rp rt "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
# Start tags that end an open paragraph, and open elements that a like start tag ends.
CLOSES_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                     "main menu nav ol p pre section table ul".split())
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table select div section article body main".split())

NOISE_TAGS = frozenset("head nav footer aside form button select dialog menu svg canvas audio video object".split()) | RAW
NOISE_ROLES = frozenset("navigation banner contentinfo complementary search form alert alertdialog dialog menu menubar".split())
NOISE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr notice "
    "notices notification alert popup modal overlay menu nav navbar navigation breadcrumb breadcrumbs sidebar aside footer header "
    "masthead comment comments reply replies respond disqus share sharing social related recommended newsletter "
    "subscribe subscription signup login toolbar pagination pager widget hidden".split())
CONTENT_WORDS = frozenset("work article content post story entry main body text has with no without".split())
ARTICLE = frozenset(("article", "main"))


def _is_noise(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in NOISE_TAGS:
        return True
    if tag == "header":
        return not in_article
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value in NOISE_ROLES) \
                or (name == "style" and re.search(r"display\s*:\s*none", value)):
            return True
        # A name alone says nothing about a heading or about words within a sentence.
        if name in ("class", "id") and tag not in INLINE and not HEADING.fullmatch(tag):
            for label in value.split():
                words = re.split(r"[^a-z]+", label)
                if words[-1] in NOISE_WORDS and words[0] not in ("has", "with", "no", "without"):
                    return True
                if NOISE_WORDS.intersection(words) and not CONTENT_WORDS.intersection(words):
                    return True
    return False


class Page:
    """The element tree of a page; elements are numbered in page order."""

    def __init__(self, source: str):
        self.tag, self.parent, self.last = ["html"], [-1], [0]
        self.text: list[tuple[int, int, str]] = []  # element, block, text
        self.block = 0
        self._read(source)

    def _open(self, tag: str, parent: int) -> int:
        self.tag.append(tag)
        self.parent.append(parent)
        self.last.append(0)
        return len(self.tag) - 1

    def _read(self, source: str) -> None:
        stack, silent, at = [0], 0, 0  # silent: depth of the outermost noise element
        # No tag ends behind the last bracket, so none is looked for there.
        closed = source.rfind(">") + 1
        while at < len(source):
            token = TOKEN.search(source, at, closed) if at < closed else None
            until = token.start() if token else UNENDED.match(source, max(at, closed)).end()
            if until > at and not silent:
                self.text.append((stack[-1], self.block, html.unescape(source[at:until])))
            if not token:
                break
            at = token.end()
            if token[0].startswith("<!--") and not token[0].endswith("-->"):
                break
            tag = (token[2] or "").lower()
            if not tag:
                continue
            if tag not in INLINE and tag != "br":
                self.block += 1
            if token[1]:
                for depth in range(len(stack) - 1, 0, -1):
                    if self.tag[stack[depth]] == tag:
                        silent = self._close(stack, depth, silent)
                        break
                    if tag in INLINE and self.tag[stack[depth]] not in INLINE:
                        break
                continue
            if tag == "br":
                if not silent:
                    self.text.append((stack[-1], self.block, " "))
                continue
            silent = self._imply(stack, tag, silent)
            noise = not silent and _is_noise(tag, token[3], any(self.tag[x] in ARTICLE for x in stack))
            if tag in VOID:
                continue
            if tag in RAW and not token[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(source, at, closed)
                at = end.end() if end else len(source)
                continue
            stack.append(self._open(tag, stack[-1]))
            if noise:
                silent = len(stack) - 1
        self._close(stack, 0, silent)

    def _close(self, stack: list[int], depth: int, silent: int) -> int:
        for node in stack[depth:]:
            self.last[node] = len(self.tag)
        del stack[depth:]
        return silent if silent < depth else 0

    def _imply(self, stack: list[int], tag: str, silent: int) -> int:
        """End the open elements that may not contain ``tag``."""
        ends = {"p"} if tag in CLOSES_P else CLOSED_BY.get(tag, ())
        if not ends:
            return silent
        for depth in range(len(stack) - 1, 0, -1):
            open_ = self.tag[stack[depth]]
            if open_ in ends:
                return self._close(stack, depth, silent)
            if open_ in SCOPES:
                break
        return silent

    def article(self) -> int:
        """The element that holds the main text."""
        n = len(self.tag)
        chars, tags, link_chars, link_tags = [0] * n, [1] * n, [0] * n, [0] * n
        linked = [False] * n
        for i in range(n):
            linked[i] = self.tag[i] == "a" or (i > 0 and linked[self.parent[i]])
            link_tags[i] = int(linked[i])
        for node, _, text in self.text:
            size = len(text.strip())
            chars[node] += size
            link_chars[node] += size * linked[node]
        for i in range(n - 1, 0, -1):
            for values in (chars, tags, link_chars, link_tags):
                values[self.parent[i]] += values[i]
        of_page = link_chars[0] / max(chars[0], 1)
        density, total = [0.0] * n, [0.0] * n
        for i in range(n - 1, -1, -1):
            c, t, lc, lt = chars[i], tags[i], link_chars[i], link_tags[i]
            if c:
                base = math.log(c / max(c - lc, 1) * lc + of_page * c + math.e)
                density[i] = c / t * max(0.0, math.log(c / max(lc, 1) * t / max(lt, 1))) / max(math.log(base), 1.0)
            # The text directly in an element counts like a child of its own.
            total[i] += density[i] if total[i] == 0 else 0.0
            if i:
                total[self.parent[i]] += density[i]
        densest = max(range(n), key=density.__getitem__)
        path, node = [], densest
        while node >= 0:
            path.append(density[node])
            node = self.parent[node]
        threshold = min(path)
        best = max((i for i in range(n) if density[i] >= threshold), key=lambda i: (total[i], -i), default=0)
        # A marked article around the chosen element, or the only one inside it, gives the exact bounds;
        # the one inside only if what stands beside it is mostly links.
        around, node = best, best
        while node > 0:
            if self.tag[node] in ARTICLE:
                around = node
            node = self.parent[node]
        if around == best and self.tag[best] not in ARTICLE:
            inside = [i for i in range(best, self.last[best]) if self.tag[i] in ARTICLE]
            if inside and inside[-1] < self.last[inside[0]]:
                beside, links = chars[best] - chars[inside[0]], link_chars[best] - link_chars[inside[0]]
                if links * 2 >= beside:
                    return inside[0]
        return around

    def main_text(self) -> str:
        if not self.text:
            return ""
        node = self.article()
        blocks: dict[int, list[str]] = {}
        for i, block, text in self.text:
            if node <= i < self.last[node]:
                blocks.setdefault(block, []).append(text)
        lines = (WHITE.sub(" ", "".join(parts)).strip() for parts in blocks.values())
        return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Append ``text`` to every row: the blocks of the main text, one a line.

    NULL, empty and textless pages have an empty text. All other columns and
    repeated rows are kept; a column named text is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_column, "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(source.as_py() or "").main_text() for source in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())], names=[*kept, "text"])

    rows = pages.select(html_column, *kept)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[1:])
    return rows.mapInArrow(extract, f"{fields}{', ' if fields else ''}text string")
