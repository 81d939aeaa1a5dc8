"""Parse a web page into leaf text blocks, with features derived from each block's ancestors and text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

LABEL_ATTRIBUTE = "data-main"
# Approximate cap on the number of distinct ancestor features per block, regardless of nesting depth.
_MAX_ANCESTOR_DEPTH = 64

# HTML tag categories: inline, void (no end tag), ignored (no text extracted) and optional (may be omitted).
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "button datalist iframe noscript script select style svg template textarea title".split()
)
_OPTIONAL_TAGS = {"html", "body"}
# Maps an open element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in tag names and in class, id and role attributes that commonly indicate an element's role.
_ROLE_KEYWORDS = {
    "comments": "comment comments discussion disqus feedback replies reply respond responses",
    "advert": "ad ads adsbygoogle adslot advert advertisement advertising adverts promo promoted sponsor sponsored",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice notification overlay popup",
    "form": "form login newsletter search signin signup subscribe subscription",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination skip toolbar topnav",
    "side": "aside complementary popular rail recommended related share sharing side sidebar social tags "
    "trending widget",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "banner header masthead topbar",
    "content": "article content entry main post story",
}
_ROLE_BY_KEYWORD = {
    word: role for role, words in _ROLE_KEYWORDS.items() for word in words.split()
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" and "comments-open" describe an element's context or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|no|with|without|tag|category)[-_]\S*|[a-z]+-(?:open|closed|free)(?!\S))"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# HTMLParser raises on numeric character references with thousands of digits, which are not valid code points.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class TextBlock(NamedTuple):
    """A leaf block. ``follows_sibling`` means the previous block has the same parent; ``is_main`` is the label."""

    text: str
    features: list[str]
    follows_sibling: bool
    is_main: bool


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: _Element | None = None
    role: str | None = None
    is_main: bool = False
    n_chars: int = 0
    has_headline: bool = False
    ancestry: frozenset[str] = frozenset()
    nearest_role: str | None = None
    in_clutter: bool = False
    in_densest: bool = False


class _OpenTag(NamedTuple):
    tag: str
    element: _Element
    unseen: bool
    in_link: bool


def _infer_role(tag: str, attributes: dict[str, str | None]) -> str | None:
    if not attributes or tag in _OPTIONAL_TAGS:
        return _ROLE_BY_KEYWORD.get(tag)
    names = " ".join(
        [tag, *(attributes.get(name) or "" for name in ("class", "id", "role"))]
    )
    roles = {
        _ROLE_BY_KEYWORD.get(word.lower())
        for word in _NAME_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
    }
    return next((role for role in _ROLE_KEYWORDS if role in roles), None)


class _BlockParser(HTMLParser):
    """Collects block-level elements and the text runs between their tags, tolerating unclosed and unmatched tags."""

    def __init__(self):
        super().__init__()
        self.elements = [_Element("")]
        self.runs: list[tuple[_Element, str, int]] = []
        self._open = [_OpenTag("", self.elements[0], False, False)]
        self._n_open = Counter()
        self._pieces, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _VOID_TAGS:
            return (
                self.handle_data(" ")
                if tag == "br"
                else self._end_run() if tag == "hr" else None
            )
        attributes = dict(attrs)
        role = (
            _infer_role(tag, attributes)
            if tag not in _INLINE_TAGS or "class" in attributes
            else None
        )
        if tag not in _INLINE_TAGS:
            while (open_tag := self._open[-1].element.tag) in (
                "p",
                "head",
            ) or tag in _IMPLICITLY_CLOSED_BY.get(open_tag, ()):
                if (
                    tag in _IGNORED_TAGS
                    or self._open[-1].unseen
                    and self._open[-1].tag != open_tag
                ):
                    break
                self.handle_endtag(open_tag)
        elif tag == "a" and self._open[-1].in_link:
            self.handle_endtag("a")

        _, element, in_hidden, in_link = self._open[-1]
        is_hidden = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        )
        if (
            not in_hidden
            and tag not in _IGNORED_TAGS
            and (tag not in _INLINE_TAGS or role == "advert")
        ):
            self._end_run()
            is_main = (
                attributes[LABEL_ATTRIBUTE] != "0"
                if LABEL_ATTRIBUTE in attributes
                else element.is_main
            )
            element = _Element(
                tag, element, role, is_main, has_headline=tag in ("h1", "main")
            )
            self.elements.append(element)
        self._open.append(
            _OpenTag(
                tag,
                element,
                in_hidden or is_hidden,
                in_link or tag == "a" and "href" in attributes,
            )
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._n_open[tag]:
            return self.handle_data(" ") if tag == "p" else None
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].element is not self._open[-2].element:
                self._end_run()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) * self._open[-1].in_link

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. The base parser may raise on it."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        # Don't emit a truncated tag or comment at the end of the page as text.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            super().close()
        self._end_run()

    def _end_run(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.runs.append(
                    (self._open[-1].element, text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0


def extract_leaf_blocks(html: str | None) -> list[TextBlock]:
    """Return the visible text blocks in page order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(
        _OVERLONG_CHARREF_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", (html or "").removeprefix("\N{BOM}")
        )
    )
    parser.close()
    _inherit_roles(parser)
    _mark_densest_container(parser)
    has_content = any(
        "role=content" in element.ancestry and not element.in_clutter
        for element, _, _ in parser.runs
    )

    blocks = []
    previous_parent = None
    position = "before"
    for element, text, link_chars in parser.runs:
        position = (
            "inside"
            if element.in_densest
            else "before" if position == "before" else "after"
        )
        region = (
            "clutter"
            if element.in_clutter
            else element.nearest_role or ("outside" if has_content else "unmarked")
        )
        base_features = (
            f"tag={element.tag}",
            f"densest={position}",
            f"densest={position}&tag={element.tag}",
            f"links={-(-3 * link_chars // len(text))}",
            f"words={min((text.count(' ') + 1).bit_length(), 7)}",
            f"sentence={text[-1] in '.!?'}",
            f"copyright={'©' in text[:20]}",
        )
        # Cross base features with the region: a long sentence is a different signal in an article than in a comment.
        features = [
            *element.ancestry,
            f"nearest={element.nearest_role}",
            *(f"{region}&{feature}" for feature in base_features),
        ]
        blocks.append(
            TextBlock(
                text,
                features,
                previous_parent in (element, element.parent),
                element.is_main,
            )
        )
        previous_parent = element.parent
    return blocks


def _inherit_roles(parser: _BlockParser) -> None:
    for element, text, _ in parser.runs:
        element.n_chars += len(text)
    for element in parser.elements[:0:-1]:
        element.parent.n_chars += element.n_chars
        element.parent.has_headline |= element.has_headline
    for element in parser.elements[1:]:
        parent = element.parent
        role = element.role
        features = set()
        # An element with the headline and most of the text is a wrapper, even if it is a form or has a sidebar class.
        is_wrapper = (
            element.has_headline
            and 3 * element.n_chars > 2 * parser.elements[0].n_chars
        )
        if is_wrapper and role not in (None, "content"):
            role = role if element.tag == "header" else None
        elif (
            element.tag not in _OPTIONAL_TAGS
            and len(parent.ancestry) < _MAX_ANCESTOR_DEPTH
        ):
            features = {f"in={element.tag}", f"role={role}"} - {"role=None"}
        element.ancestry = (
            parent.ancestry
            if features <= parent.ancestry
            else parent.ancestry | features
        )
        element.nearest_role = role or parent.nearest_role
        is_article_header = (
            role == "header"
            and element.has_headline
            and parent.nearest_role == "content"
        )
        element.in_clutter = (
            parent.in_clutter or role not in (None, "content") and not is_article_header
        )


def _mark_densest_container(parser: _BlockParser) -> None:
    """Mark the container with the most non-link text, and its descendants. Text one level deeper has half weight."""
    weights = Counter()
    containers = {element.parent for element in parser.elements}
    for element, text, link_chars in parser.runs:
        weight = (len(text) - link_chars) * (1e-6 if element.in_clutter else 1)
        container = (
            element
            if element in containers or element.tag == "td"
            else element.parent or element
        )
        weights[container] += weight
        weights[container.parent or container] += weight / 2
    densest = max(weights, key=weights.get, default=None)
    for element in parser.elements:
        element.in_densest = (
            element is densest
            or element.parent is not None
            and element.parent.in_densest
        )
