"""Split HTML pages into leaf text blocks (text between block-level tags) and extract their features."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Training label ("main" or "other") for an element and its descendants. Never used as a feature.
LABEL_ATTRIBUTE = "data-content"

# HTML tag categories.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "canvas iframe noscript object script select style svg template textarea title".split()
)
_BLOCK_LEVEL_TAGS = set(
    """address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
_CONTAINER_TAGS = set("article body div html main section td".split())
# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_LEVEL_TAGS - {"button"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Keywords for inferring an element's role from its tag, class, id or role attribute. The first match is used.
_ROLE_WORDS = {
    "comments": "comment comments commentlist discussion disqus replies reply respond responses",
    "advert": "ad ads adv advert adverts advertisement advertising banner promo promotion sponsor sponsored",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination toolbar topbar",
    "aside": """aside complementary popular rail recommended related share sharing side sidebar social tags teaser
        widget""",
    "form": "button form login newsletter search signup subscribe",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "byline header logo masthead meta top",
    "content": "article content entry main post prose story",
}
_ROLES = {role: set(keywords.split()) for role, keywords in _ROLE_WORDS.items()}
# Weights of a block's score for its container, that container's parent, and its grandparent.
_ANCESTOR_WEIGHTS = (1.0, 0.7, 0.4)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``tags`` and ``roles`` include those of its ancestors; ``role`` is the innermost role."""

    tag: str = "html"
    parent: Element | None = None
    depth: int = 0
    tags: frozenset[str] = frozenset()
    roles: frozenset[str] = frozenset()
    role: str = "none"
    is_main: bool = False
    first_block: int = 0
    end_block: float = float("inf")

    def holds(self, block_index: int) -> bool:
        return self.first_block <= block_index < self.end_block


class Block(NamedTuple):
    """A text block. ``holder`` is its block-level element; ``element`` is the outermost parent of its text nodes."""

    text: str
    link_share: float
    holder: Element
    element: Element


class _Segmenter(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.current = Element()
        self.holders = [self.current]
        self.parts: list[tuple[str, Element]] = []

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self.holders[-1].tag, ()):
                self.handle_endtag(self.holders[-1].tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self.current = self._child(tag, dict(attributes))
            if tag in _BLOCK_LEVEL_TAGS:
                self.holders.append(self.current)

    def handle_endtag(self, tag: str) -> None:
        # As in a browser, unmatched end tags are ignored and inline end tags cannot close the enclosing block.
        can_close = (
            tag in _BLOCK_LEVEL_TAGS
            or tag in _NON_TEXT_TAGS
            or tag == self.current.tag
            or tag not in self.holders[-1].tags
        )
        closed_tag = None
        while can_close and closed_tag != tag and tag in self.current.tags:
            if self.current is self.holders[-1]:
                self.end_block()
                self.holders.pop()
            self.current.end_block = len(self.blocks)
            closed_tag, self.current = self.current.tag, self.current.parent

    def handle_data(self, text: str) -> None:
        if self.current.tags.isdisjoint(_NON_TEXT_TAGS):
            self.parts.append((text, self.current))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may reject it."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if self.parts and (
            text := " ".join("".join(part for part, _ in self.parts).split())
        ):
            part_sizes = [
                (len(part.strip()), element)
                for part, element in self.parts
                if part.strip()
            ]
            link_density = sum(
                size for size, element in part_sizes if "a" in element.tags
            ) / sum(size for size, _ in part_sizes)
            outermost = min(
                (element for _, element in part_sizes),
                key=lambda element: element.depth,
            )
            self.blocks.append(Block(text, link_density, self.holders[-1], outermost))
        self.parts = []

    def _child(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent, tokens = self.current, {tag}
        if attributes and tag not in ("html", "body"):
            attribute_text = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            tokens.update(
                token.lower() for token in _NAME_TOKEN_PATTERN.findall(attribute_text)
            )
        role = next(
            (
                role
                for role, keywords in _ROLES.items()
                if not keywords.isdisjoint(tokens)
            ),
            None,
        )
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        ):
            role = "hidden"
        label = attributes.get(LABEL_ATTRIBUTE)
        return Element(
            tag,
            parent,
            parent.depth + 1,
            parent.tags if tag in parent.tags else parent.tags | {tag},
            parent.roles | {role} if role else parent.roles,
            role or parent.role,
            label == "main" if label else parent.is_main,
            len(self.blocks),
        )


def parse_text_blocks(html: str | None) -> list[Block]:
    """Return non-empty text blocks in page order, with character references decoded and whitespace collapsed."""
    segmenter = _Segmenter()
    segmenter.feed(html or "")
    segmenter.close()
    segmenter.end_block()
    return segmenter.blocks


def block_features(blocks: list[Block]) -> list[list[str]]:
    """Return each block's feature names, derived from its tags, text and position in the page."""
    prose_blocks = [block for block in blocks if not _is_boilerplate(block.element)]
    has_content_role = any("content" in block.element.roles for block in prose_blocks)
    has_article = any("article" in block.element.tags for block in prose_blocks)
    headline = next((block.holder for block in blocks if _is_headline(block)), None)
    headline_container = headline and (
        headline.parent.parent if headline.parent.tag == "header" else headline.parent
    )
    densest = _find_densest_container(blocks, has_content_role, has_article)
    features = []
    for index, (text, link_density, block_element, element) in enumerate(blocks):
        position = (
            "inside"
            if densest.holds(index)
            else "just_before" if index == densest.first_block - 1 else "outside"
        )
        context = "mixed" if "content" in element.roles else "furniture"
        context = {frozenset(): "plain", frozenset({"content"}): "content"}.get(
            element.roles, context
        )
        word_count_bin = min((text.count(" ") + 1).bit_length(), 7)
        link_density_bin = 0 if not link_density else 1 + int(link_density * 2.9)
        features.append(
            [
                f"tag={block_element.tag}",
                f"role={element.role}",
                f"words={word_count_bin}",
                f"links={link_density_bin}",
                f"sentence={text[-1] in '.!?'}",
                f"copyright={'©' in text}",
                f"after_headline={headline and index >= headline.first_block}",
                f"{context} with_headline={headline_container and headline_container.holds(index)}",
                f"{context} in_article={'article' in element.tags if has_article else None}",
                f"{context} marked={has_content_role}",
                f"{context} {position}",
                f"{context} {block_element.tag} {position}",
                f"{context} words={word_count_bin} {position} marked={has_content_role}",
                f"{context} links={link_density_bin}",
                f"{element.role} {position}",
                *(f"below={tag}" for tag in sorted(element.tags & _BLOCK_LEVEL_TAGS)),
                *(f"within={role}" for role in sorted(element.roles)),
            ]
        )
    return features


def _is_boilerplate(element: Element) -> bool:
    return element.role not in ("none", "content") or "comments" in element.roles


def _is_headline(block: Block) -> bool:
    """Check for an ``h1`` in an article's own header or outside boilerplate, which excludes the site title."""
    in_article_header = (
        block.element.role == "header" and "article" in block.element.tags
    )
    return block.holder.tag == "h1" and (
        in_article_header or not _is_boilerplate(block.element)
    )


def _find_densest_container(
    blocks: list[Block], has_content_role: bool, has_article: bool
) -> Element:
    """Return the element with the most prose in its nearest descendants, heavily down-weighting non-content markup."""
    scores: Counter[Element] = Counter()
    for text, link_density, block_element, element in blocks:
        outside_content = (has_content_role and "content" not in element.roles) or (
            has_article and "article" not in element.tags
        )
        text_score = (
            len(text)
            * (1 - link_density)
            * (0.001 if outside_content or _is_boilerplate(element) else 1)
        )
        container = (
            block_element
            if block_element.tag in _CONTAINER_TAGS
            else block_element.parent
        )
        for weight in _ANCESTOR_WEIGHTS:
            if container:
                scores[container] += weight * text_score
                container = container.parent
    return max(scores, key=scores.get, default=Element())
