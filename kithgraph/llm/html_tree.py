"""Lenient HTML parsing with subtree hashing, boilerplate removal and main text extraction."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Container
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Groups of HTML element names.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = frozenset(["blockquote", "p", "pre"])
PROSE_TAGS = HEADING_TAGS | PARAGRAPH_TAGS
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup legend li main menu nav ol section summary table tbody td tfoot th thead tr ul".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form head menu nav object select svg template video".split()
)
# Elements with optional end tags: start tag -> (tags it implicitly closes, intervening containers that prevent this).
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, ("table",))),
}
TABLE_PART_TAGS = frozenset("caption tbody td tfoot th thead tr".split())
# ARIA roles that mark boilerplate around an article.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split()
)
# A class or id is used for classification only if all of its words are in these sets: noise within an article, page
# layout around it, and generic words that only describe a container's position or shape.
NOISE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising comment comments consent cookie cookies gdpr newsletter notice "
    "popup promo replies reply share sharing signup sponsor sponsored subscribe".split()
)
LAYOUT_KEYWORDS = frozenset(
    "banner breadcrumb breadcrumbs footer header masthead menu modal nav navbar navigation pagination related "
    "sidebar toolbar topbar widget".split()
)
CONTAINER_KEYWORDS = frozenset(
    "area articles bar block bottom box buttons container form item left links list main page panel posts primary "
    "reader right section site slot social thread top unit user wrap wrapper".split()
)

_TAG_RE = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in RAW_TEXT_TAGS
}
_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_KNOWN_KEYWORDS = NOISE_KEYWORDS | LAYOUT_KEYWORDS | CONTAINER_KEYWORDS
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects numbers with thousands of digits.
_DECIMAL_CHAR_REF_RE = re.compile("&#0*([0-9]{1,8})[0-9]*")
_BREAK_MARKER = "\0"
_BOILERPLATE_KINDS = ("furniture", "header", "intruder", "layout")


@dataclass(slots=True)
class Element:
    """An HTML element and its subtree statistics. It spans the page's text fragments in ``[start, stop)``."""

    name: str
    start: int
    role: str = ""
    stop: int = 0
    digest: int = 0
    chars: int = 0
    link_chars: int = 0
    has_prose: bool = False
    has_title: bool = False
    has_main: bool = False
    content: list[str] = field(default_factory=list)

    def holds(self, other: Element) -> bool:
        return self.start <= other.start and other.stop <= self.stop


class Page:
    """A parsed HTML page, with browser-style recovery from malformed markup and no limit on nesting depth."""

    def __init__(self, html: str | None) -> None:
        self._pieces: list[str] = []
        self._elements: list[Element] = []
        self._open = [Element("", 0)]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._parse((html or "").replace(_BREAK_MARKER, ""))
        self._close_to(1)
        self._root = self._open[0]
        self._root.stop = len(self._pieces)

    def subtree_digests(self) -> set[int]:
        """Return the hashes of all block elements with text. Hashes cover tag names and text, but not attributes."""
        return {
            element.digest for element in self._elements if element.name in BLOCK_TAGS
        }

    def main_text(
        self,
        fixed: Container[int] = (),
        rotating: Container[int] = (),
        rare: Container[int] = (),
    ) -> str:
        """Extract the article text, one block per line, without the site template and other boilerplate.

        Subtrees whose digest is in ``fixed`` are always removed. Those in ``rotating`` or ``rare`` are kept inside an
        explicitly marked article, since articles can also share passages. Without a marked article, they are removed
        if they are containers outside the page's unique content; within that content, only non-prose subtrees in
        ``rotating`` are removed. A ``<br>`` ends a line, as it does in a browser.
        """
        keep_mask = bytearray([True]) * len(self._pieces)
        _remove_subtrees(keep_mask, [el for el in self._elements if el.digest in fixed])
        boilerplate = [
            el
            for el in self._elements
            if el.role in _BOILERPLATE_KINDS and not self._is_wrapper(el)
        ]
        boilerplate = self._sparing_the_only_prose(boilerplate, keep_mask)
        heading_mask = bytearray(keep_mask)
        content_mask = bytearray(keep_mask)
        _remove_subtrees(content_mask, boilerplate)
        article = self._article(content_mask)
        descendants = [
            el for el in self._elements if article.holds(el) and el is not article
        ]
        if article.role == "article":
            # Inside an article, treat headers and elements that only have a layout-like class or id as content.
            _remove_subtrees(
                keep_mask,
                [el for el in boilerplate if el.role not in ("header", "layout")],
            )
        else:
            keep_mask = content_mask
            if article.role == "main":
                _remove_subtrees(
                    heading_mask, [el for el in boilerplate if el.role != "header"]
                )
                for heading in (el for el in descendants if el.name in HEADING_TAGS):
                    keep_mask[heading.start : heading.stop] = heading_mask[
                        heading.start : heading.stop
                    ]
            recurring = [
                el for el in descendants if el.digest in rotating or el.digest in rare
            ]
            _remove_subtrees(
                keep_mask,
                [
                    el
                    for el in descendants
                    if el.digest in rotating and not el.has_prose
                ],
            )
            _remove_subtrees(keep_mask, [el for el in descendants if _is_menu(el)])
            _remove_subtrees(
                keep_mask,
                self._beside_own_text(recurring, article, descendants, keep_mask),
            )

        pieces = zip(
            self._pieces[article.start : article.stop],
            keep_mask[article.start : article.stop],
        )
        blocks = "".join(
            piece for piece, keep in pieces if keep or piece == _BREAK_MARKER
        ).split(_BREAK_MARKER)
        return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))

    def _beside_own_text(
        self,
        recurring: list[Element],
        article: Element,
        descendants: list[Element],
        keep_mask: bytearray,
    ) -> list[Element]:
        """Return the recurring containers outside the smallest container that encloses all the page's unique text."""
        unique_mask = bytearray(keep_mask)
        _remove_subtrees(unique_mask, recurring)
        paragraphs = (el for el in descendants if el.name in PARAGRAPH_TAGS)
        if not recurring or not any(unique_mask[el.start] for el in paragraphs):
            return []
        indices = [
            i
            for i in range(article.start, article.stop)
            if unique_mask[i] and self._pieces[i].strip(_BREAK_MARKER).strip()
        ]
        # An element with most of the page's text counts as main content, even if it is duplicated on other pages.
        indices += [
            i
            for el in recurring
            if 2 * el.chars > self._root.chars
            for i in (el.start, el.stop - 1)
        ]
        span = Element(
            "",
            min(indices, default=article.start),
            stop=max(indices, default=article.stop) + 1,
        )
        body = next(
            (el for el in descendants if el.name not in PROSE_TAGS and el.holds(span)),
            article,
        )
        return [
            el
            for el in recurring
            if el.name not in PROSE_TAGS and not el.has_title and not body.holds(el)
        ]

    def _sparing_the_only_prose(
        self, boilerplate: list[Element], keep_mask: bytearray
    ) -> list[Element]:
        """Exclude forms and keyword matches with most of the text from ``boilerplate`` if no other prose remains."""
        heuristic_matches = (
            el
            for el in boilerplate
            if el.role in ("intruder", "layout") or el.name == "form"
        )
        dominant_ids = {
            id(el)
            for el in heuristic_matches
            if el.has_prose and 2 * el.chars > self._root.chars
        }
        if not dominant_ids:
            return boilerplate
        content_mask = bytearray(keep_mask)
        _remove_subtrees(content_mask, boilerplate)
        if any(
            content_mask[el.start]
            for el in self._elements
            if el.name in PARAGRAPH_TAGS or el.role == "article"
        ):
            return boilerplate
        return [el for el in boilerplate if id(el) not in dominant_ids]

    def _is_wrapper(self, element: Element) -> bool:
        """Return whether an element wraps the main content regardless of its role, e.g. a page-wide form."""
        has_most_text = 2 * element.chars > self._root.chars
        return element.has_main or (
            element.has_title and has_most_text and element.name != "header"
        )

    def _article(self, keep_mask: bytearray) -> Element:
        """Return the first available of: the article with a title, the only article, the main element, the root."""
        candidates = [
            el
            for el in self._elements
            if el.role in ("article", "main") and keep_mask[el.start]
        ]
        articles = sorted(
            (el for el in candidates if el.role == "article"), key=lambda el: -el.chars
        )
        main_elements = sorted(
            (el for el in candidates if el.role == "main"), key=lambda el: -el.chars
        )
        titled_articles = [el for el in articles if el.has_title]
        sole_article = [
            largest for largest in articles[:1] if all(map(largest.holds, articles))
        ]
        return [*titled_articles, *sole_article, *main_elements, self._root][0]

    def _parse(self, html: str) -> None:
        position = 0
        while tag := _TAG_RE.search(html, position):
            if tag.start() > position:
                self._add_text(html[position : tag.start()])
            position = tag.end()
            is_end_tag, name, attributes = tag.groups()
            if not name:
                continue
            name = name.lower()
            if name in VOID_TAGS:
                if name in ("br", "hr"):
                    self._pieces.append(_BREAK_MARKER)
            elif is_end_tag:
                self._end(name)
            elif name in RAW_TEXT_TAGS:
                if not attributes.endswith("/"):
                    position = _RAW_TEXT_END_PATTERNS[name].search(html, position).end()
            elif name in BLOCK_TAGS or not attributes.endswith("/"):
                self._begin(name, attributes)
        self._add_text(html[position:])

    def _add_text(self, raw_text: str) -> None:
        text = (
            unescape(_DECIMAL_CHAR_REF_RE.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        parent = self._open[-1]
        self._pieces.append(text)
        if trimmed := text.strip():
            parent.content.append(trimmed)
            parent.chars += len(trimmed)

    def _begin(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS:
            self._close_to(self._depths["head"][-1] or self._depths["p"][-1])
            if name in IMPLIED_END_TAGS:
                sibling, container = (
                    max(self._depths[tag][-1] for tag in tags)
                    for tags in IMPLIED_END_TAGS[name]
                )
                self._close_to(sibling if sibling > container else 0)
        elif name == "a":
            self._end("a")
        self._depths[name].append(len(self._open))
        is_code = bool(self._depths["pre"][-1] or self._depths["code"][-1])
        self._open.append(
            Element(
                name, len(self._pieces), _classify_element(name, attributes, is_code)
            )
        )
        if name in BLOCK_TAGS:
            self._pieces.append(_BREAK_MARKER)

    def _end(self, name: str) -> None:
        ends_block_early = (
            name not in BLOCK_TAGS
            and name not in BOILERPLATE_TAGS
            and self._open[-1].name in BLOCK_TAGS
        )
        if name not in ("body", "html") and not ends_block_early:
            self._close_to(self._depths[name][-1])

    def _close_to(self, depth: int) -> None:
        """Close the open element at ``depth`` and its descendants. A depth of 0 is a no-op."""
        while 0 < depth < len(self._open):
            element = self._open.pop()
            name, parent = element.name, self._open[-1]
            self._depths[name].pop()
            if name in BLOCK_TAGS:
                self._pieces.append(_BREAK_MARKER)
            if not element.chars:
                continue
            element.stop = len(self._pieces)
            element.digest = hash_text(_BREAK_MARKER.join([name, *element.content]))
            element.link_chars = element.chars if name == "a" else element.link_chars
            element.has_prose |= (
                name in PROSE_TAGS and 2 * element.link_chars < element.chars
            )
            element.has_title |= name == "h1"
            element.has_main |= (
                element.role == "main"
                or element.role == "article"
                and element.has_title
            )
            parent.content.append(str(element.digest))
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.has_prose |= element.has_prose
            parent.has_title |= element.has_title
            parent.has_main |= element.has_main
            if name in BLOCK_TAGS or element.role:
                self._elements.append(element)


def hash_text(text: str) -> int:
    """Return a non-negative hash that fits in a signed 64-bit column."""
    return xxh3_64_intdigest(text.encode()) >> 1


def _classify_element(name: str, attributes: str, is_code: bool) -> str:
    """Return an element's role, or an empty string if it has none.

    The role is either declared by the markup (``furniture`` for boilerplate, ``header``, ``article``, ``main``) or
    inferred from keywords in its class or id.
    """
    if name in BOILERPLATE_TAGS:
        return "furniture"
    tag_role = name if name in ("article", "header", "main") else ""
    if not attributes or name in ("body", "html"):
        return tag_role
    attr_values = {
        key.lower(): "".join(value_groups)
        for key, *value_groups in _ATTRIBUTE_RE.findall(attributes)
    }
    if "hidden" in attr_values or _HIDDEN_STYLE_RE.search(attr_values.get("style", "")):
        return "furniture"
    if name == "main" or attr_values.get("role") == "main":
        return "main"
    if attr_values.get("role") in BOILERPLATE_ROLES:
        return "furniture"
    # Ignore classes and ids in code and tables, where they describe content, and heading ids, which are usually slugs.
    if is_code or name in TABLE_PART_TAGS:
        return tag_role
    identifiers = f"{attr_values.get('class', '')} {'' if name in HEADING_TAGS else attr_values.get('id', '')}".split()
    token_sets = (
        {word.lower() for word in _WORD_RE.findall(identifier)}
        for identifier in identifiers
    )
    keywords = set().union(
        *(tokens for tokens in token_sets if tokens <= _KNOWN_KEYWORDS)
    )
    if name == "article" or attr_values.get("role") == "article":
        return "furniture" if keywords & {"comment", "reply"} else "article"
    return (
        "intruder"
        if keywords & NOISE_KEYWORDS
        else tag_role or ("layout" if keywords & LAYOUT_KEYWORDS else "")
    )


def _is_menu(element: Element) -> bool:
    return (
        not (element.has_prose or element.has_title)
        and 4 * element.link_chars > 3 * element.chars
    )


def _remove_subtrees(keep_mask: bytearray, elements: list[Element]) -> None:
    """Clear each element's span in ``keep_mask`` in place.

    ``elements`` must be in post-order, so that reverse iteration visits each subtree's root before its descendants.
    """
    removed_start = len(keep_mask)
    for element in reversed(elements):
        if element.start < removed_start:
            keep_mask[element.start : element.stop] = bytes(
                element.stop - element.start
            )
            removed_start = element.start
