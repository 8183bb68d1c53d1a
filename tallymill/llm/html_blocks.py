"""Linear-time parsing of HTML into text blocks, tolerating unclosed and unmatched tags."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML tags grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div footer form header main menu nav section".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote caption dd dl dt fieldset figcaption figure hr li ol p pre summary table td th tr ul".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Keywords within a class, id or role that indicate boilerplate, and full names that indicate the main text.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus footer gdpr
    header masthead menu modal nav navbar navigation newsletter notice pagination popup promo recommended related
    replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
ARTICLE_NAME = re.compile(
    r"article|(?:article|entry|post|story)[-_]*(?:body|content|text)"
)
ARTICLE_HEADER_NAME = re.compile(
    r"(?:article|entry|post|story)[-_]*header", re.IGNORECASE
)
# Modifiers such as "has-sidebar" or "comments-open" describe an element's state rather than its role.
MODIFIER_NAME = re.compile(
    r"^(?:has|with|no|tag|category)-|-(?:open|closed|enabled|disabled)$"
)

# Content scopes declared by the markup, from least to most specific.
PAGE, MAIN, ARTICLE = range(3)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(?P<raw>script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)\b[^>]*>?|\Z)
    | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class ElementContext(NamedTuple):
    """The context that text inherits from its enclosing elements.

    ``container`` identifies the innermost container element. ``furniture`` is the tag or keyword that marks the
    outermost boilerplate element, and ``piece`` identifies the innermost one. ``article`` identifies the outermost
    article, and ``region`` the outermost article or main element.
    """

    tag: str = ""
    container: int = 0
    heading: str = ""
    furniture: str = ""
    piece: int = 0
    scope: int = PAGE
    article: int = 0
    region: int = 0
    in_link: bool = False
    unseen: bool = False

    @property
    def in_article(self) -> bool:
        """Whether the text is inside an article or main element."""
        return self.scope > PAGE


class Block(NamedTuple):
    """A paragraph, heading, table cell or list item, with the fraction of its characters that are inside links."""

    text: str
    link_density: float
    setting: ElementContext


def parse_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    for match in _MARKUP.finditer(html):
        parser.add_text(html[position : match.start()])
        position = match.end()
        if match["closes"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"], position)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.elements = [ElementContext()]
        self.open_tags: Counter[str] = Counter()
        self.runs: list[tuple[str, ElementContext]] = []
        self.after_break = False

    def add_text(self, text: str) -> None:
        if text and not self.elements[-1].unseen:
            self.runs.append((unescape(text), self.elements[-1]))
            self.after_break = self.after_break and text.isspace()

    def open(self, tag: str, raw_attrs: str, position: int) -> None:
        if tag == "br" and not self.after_break:
            self.add_text(" ")
            self.after_break = True
        elif tag == "br":
            self.end_block()
        elif tag in BLOCK_TAGS and not self.elements[-1].unseen:
            self.close("p")
        if tag in IMPLICITLY_CLOSED_TAGS and self.elements[-1].tag == tag:
            self.close(tag)
        if tag not in VOID_TAGS and (tag == "a" or not raw_attrs.endswith("/")):
            self.elements.append(
                _build_child_context(self.elements[-1], tag, raw_attrs, position)
            )
            self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self.elements[-1].unseen:
            self.end_block()
        target_depth = self.open_tags[tag] - 1
        while self.open_tags[tag] > max(target_depth, 0):
            self.open_tags[self.elements.pop().tag] -= 1

    def end_block(self) -> None:
        runs, self.runs = self.runs, []
        if text := " ".join("".join(run for run, _ in runs).split()):
            link_chars = sum(
                len(" ".join(run.split())) for run, context in runs if context.in_link
            )
            self.blocks.append(
                Block(
                    text,
                    link_chars / len(text),
                    next(context for run, context in runs if run.strip()),
                )
            )


def _build_child_context(
    parent: ElementContext, tag: str, raw_attrs: str, position: int
) -> ElementContext:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }
    names = (
        []
        if tag in ("html", "body")
        else " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
    )
    tokens = (
        token
        for name in names
        if not MODIFIER_NAME.search(name)
        for token in _NAME_PART.findall(name)
    )
    marker = (
        tag
        if tag in BOILERPLATE_TAGS
        else min(BOILERPLATE_KEYWORDS.intersection(map(str.lower, tokens)), default="")
    )
    marker = "title box" if any(map(ARTICLE_HEADER_NAME.fullmatch, names)) else marker
    is_main = tag == "main" or attrs.get("role") == "main"
    is_article = tag == "article" or any(
        ARTICLE_NAME.fullmatch(name.lower()) for name in names
    )
    # Some sites wrap the whole page in a form, and many put the article title in its own header element.
    is_title = tag == "h1" and (
        parent.furniture == "title box"
        or (parent.in_article and parent.furniture == "header")
    )
    inherited_marker = (
        ""
        if is_title or (is_article and parent.furniture == "form")
        else parent.furniture
    )
    is_hidden = "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    # Drop inline boilerplate without ending the block. In code, "comment" is only a syntax highlighting class.
    is_inline_boilerplate = (
        bool(marker) and tag not in BLOCK_TAGS and parent.tag not in ("code", "pre")
    )
    return ElementContext(
        tag,
        container=position if tag in CONTAINER_TAGS else parent.container,
        heading=(
            tag if tag in HEADING_TAGS else "" if tag in BLOCK_TAGS else parent.heading
        ),
        furniture=(
            "" if is_main else inherited_marker or (marker if tag in BLOCK_TAGS else "")
        ),
        piece=position if marker and tag in BLOCK_TAGS else parent.piece,
        scope=max(parent.scope, ARTICLE if is_article else MAIN if is_main else PAGE),
        article=parent.article or (position if is_article else 0),
        region=parent.region or (position if is_article or is_main else 0),
        in_link=parent.in_link or (tag == "a" and "href" in attrs),
        unseen=parent.unseen
        or tag in NON_TEXT_TAGS
        or is_hidden
        or is_inline_boilerplate,
    )
