"""Split an HTML page into text blocks, each annotated with structural context from the markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from typing import NamedTuple

from loanloom.llm.html_tokens import START, TEXT, parse_attributes, tokens


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# HTML tags grouped by how they affect text extraction.
HEADINGS = _word_set("h1 h2 h3 h4 h5 h6")
PROSE_TAGS = HEADINGS | _word_set(
    "blockquote caption dd dl dt figcaption figure li ol p pre summary ul"
)
_TABLE_TAGS = _word_set("table tbody td tfoot th thead tr")
_BOILERPLATE_TAGS = _word_set("aside dialog footer form header menu nav")
_BLOCK_TAGS = (
    PROSE_TAGS
    | _TABLE_TAGS
    | _BOILERPLATE_TAGS
    | _word_set(
        "address article body center details div fieldset hgroup hr html legend main section"
    )
)
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_SKIPPED_TAGS = _word_set(
    "audio button canvas iframe noscript object script select style svg template textarea title video"
)
# Maps elements with an optional end tag to the start tags that implicitly close them.
_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": _word_set("li"),
    "dt": _word_set("dd dt"),
    "dd": _word_set("dd dt"),
    "td": _word_set("td th tr"),
    "th": _word_set("td th tr"),
    "tr": _word_set("tr"),
}

# Keywords in a class, id or role attribute that indicate boilerplate or article content.
_BOILERPLATE_WORDS = _word_set("""
    ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    disqus foot footer gdpr login masthead menu menubar modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply respond search share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget
    """)
_ARTICLE_WORDS = _word_set("article content entry main post story")
_HEADER_WORDS = _word_set("head header")
# Classes such as "has-comments" or "content-sidebar" describe an element's contents rather than its own role.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<![^\s_-])(?:(?:category|has|no|tag|with|without)[-_]|(?:content|layout|page)[-_]sidebar)\S*"
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ArticleSignal(IntEnum):
    """How strongly the markup indicates that an element contains the article."""

    NONE = 0
    BY_NAME = 1
    MAIN = 2
    BY_HEADLINE = 3
    ARTICLE = 4


@dataclass(eq=False)
class Container:
    """A container other than a paragraph, list or table, spanning blocks ``start`` to ``end`` (exclusive)."""

    start: int = 0
    end: int | None = None


@dataclass(eq=False)
class Element:
    """An open element. Every field except ``tag`` is inherited from the parent unless overridden.

    ``block_tag`` is the tag of the nearest block-level element. ``home`` is the nearest container, which the
    parts of an article usually share. ``article`` is the nearest element marked as an article, and
    ``furniture`` is the nearest one marked as boilerplate, such as a menu, footer, ad or comment.
    """

    tag: str = ""
    block_tag: str = ""
    home: Container = field(default_factory=Container)
    mark: ArticleSignal = ArticleSignal.NONE
    article: Container | None = None
    furniture: Container | None = None
    is_header: bool = False
    is_unread: bool = False
    is_link: bool = False


class Block(NamedTuple):
    text: str
    link_density: float
    tag: str
    home: Container
    mark: ArticleSignal
    article: Container | None
    furniture: Container | None


def split_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    for token_type, value, raw_attributes in tokens(html):
        if token_type == TEXT:
            parser.add_text(value)
        elif token_type == START:
            parser.open(value, raw_attributes)
        else:
            parser.close(value)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Parser that tolerates unclosed and unmatched tags and takes constant time per tag at any nesting depth."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [Element()]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._after_break = False

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self.end_block()
            while tag in _CLOSED_BY.get(self._open[-1].block_tag, ()):
                self.close(self._open[-1].block_tag)
        if tag == "h1" and self._open[-1].tag == "td":
            # Treat a table cell containing an <h1> as a layout column with its own container.
            self._open[-1].home = Container(start=len(self.blocks))
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS:
            self._open.append(self._element(tag, parse_attributes(raw_attributes)))
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            element = self._open.pop()
            closed_tag = element.tag
            self._open_tags[closed_tag] -= 1
            if element.home is not self._open[-1].home:
                element.home.end = len(self.blocks)

    def add_text(self, text: str) -> None:
        if not self._open[-1].is_unread:
            self._pieces.append(text)
            self._after_break &= text.isspace()
            if self._open[-1].is_link:
                self._linked += len(" ".join(text.split()))

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            elem = self._open[-1]
            # In an article's header, headings are content and other text, such as the byline, is boilerplate.
            boilerplate = (
                Container()
                if elem.is_header and elem.block_tag not in HEADINGS
                else elem.furniture
            )
            link_density = self._linked / len(text)
            self.blocks.append(
                Block(
                    text,
                    link_density,
                    elem.block_tag,
                    elem.home,
                    elem.mark,
                    elem.article,
                    boilerplate,
                )
            )
        self._pieces, self._linked, self._after_break = [], 0, False

    def _element(self, tag: str, attributes: dict[str, str]) -> Element:
        element = Element(**{**vars(self._open[-1]), "tag": tag})
        keywords = self._name_words(tag, attributes) if attributes else frozenset()
        has_boilerplate_keyword = not keywords.isdisjoint(_BOILERPLATE_WORDS)
        element.is_unread |= tag in _SKIPPED_TAGS or (
            bool(attributes) and _is_hidden(attributes)
        )
        if tag not in _BLOCK_TAGS:
            element.is_link |= tag == "a" and "href" in attributes
            element.is_unread |= has_boilerplate_keyword and not element.is_link
            return element

        element.block_tag = tag
        if tag not in PROSE_TAGS and tag not in _TABLE_TAGS:
            element.home = Container(start=len(self.blocks))
        signal = _detect_article_signal(tag, attributes, keywords)
        if signal >= ArticleSignal.MAIN and (
            signal is ArticleSignal.MAIN or self._open_tags["form"]
        ):
            # Ancestors of the main content, including forms, are layout wrappers rather than boilerplate.
            element.furniture = None
        element.is_header &= signal < ArticleSignal.MAIN
        if tag == "header" or (
            tag not in HEADINGS and not keywords.isdisjoint(_HEADER_WORDS)
        ):
            element.is_header = True
            is_boilerplate = element.mark is ArticleSignal.NONE and keywords.isdisjoint(
                _ARTICLE_WORDS - {"main"}
            )
        else:
            is_boilerplate = tag in _BOILERPLATE_TAGS
        if is_boilerplate or (
            has_boilerplate_keyword and signal is not ArticleSignal.MAIN
        ):
            element.furniture = Container()
        if signal is ArticleSignal.ARTICLE:
            element.article = element.home
        element.mark = max(element.mark, signal)
        return element

    def _name_words(self, tag: str, attributes: dict[str, str]) -> frozenset[str]:
        """Extract lowercase keywords from an element's class, role and id.

        Ignores ``<html>``, ``<body>``, elements inside ``<pre>`` or ``<code>``, and the ids of headings.
        """
        if tag in ("html", "body") or self._open_tags["pre"] or self._open_tags["code"]:
            return frozenset()
        keys = ("class", "role") if tag in HEADINGS else ("class", "role", "id")
        attribute_text = _DESCRIPTIVE_CLASS.sub(
            "", " ".join(attributes.get(key, "") for key in keys)
        )
        return frozenset(word.lower() for word in _NAME_WORD.findall(attribute_text))


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = (
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _detect_article_signal(
    tag: str, attributes: dict[str, str], keywords: frozenset[str]
) -> ArticleSignal:
    if tag == "article" or attributes.get("role") == "article":
        return ArticleSignal.ARTICLE
    if tag == "main" or attributes.get("role") == "main":
        return ArticleSignal.MAIN
    has_article_hint = (
        not keywords.isdisjoint(_ARTICLE_WORDS)
        or attributes.get("itemprop") == "articleBody"
    )
    return ArticleSignal.BY_NAME if has_article_hint else ArticleSignal.NONE
