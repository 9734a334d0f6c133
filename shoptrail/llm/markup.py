"""Tokenize HTML into tags and text runs, annotated with the context needed for main text extraction."""

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Set
from typing import NamedTuple

# Matches comments, declarations, non-content elements and tags. For a tag, captures its slash, name and attributes.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
        |[!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Matches character references with too many digits for a code point, which may exceed Python's int parsing limit.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML elements grouped by role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | {"p", "blockquote", "pre"}
_LIST_TAGS = frozenset(
    "ul ol li dl dt dd table thead tbody tfoot tr td th caption figure figcaption".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav aside header footer form menu dialog button select label svg template video audio".split()
)
_LAYOUT_TAGS = frozenset(
    "html head body main article section div center address details summary hgroup fieldset hr".split()
)
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _LIST_TAGS
    | _LAYOUT_TAGS
    | {"nav", "aside", "header", "footer", "form", "menu", "dialog"}
)
_IMPLICITLY_CLOSED_TAGS = frozenset("li dt dd td th tr".split())

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header login masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond
    search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Names with these prefixes are modifiers (e.g. has-sidebar) and do not identify the element's role.
_MODIFIER_PREFIXES = ("has-", "has_", "with-", "no-", "is-", "tag-", "category-")
_ARTICLE_WORDS = frozenset("article entry post story".split())


class Token(NamedTuple):
    """A tag, or a run of text between tags."""

    kind: str
    # The decoded text, or a tag's plain-text equivalent: a newline, a space or an empty string.
    text: str
    # Word count; 0 for tags and whitespace-only text.
    words: int
    # Whether the token is inside boilerplate, such as a menu, advert or form.
    furniture: bool
    # Start offset of the nearest enclosing <article> or <main>, or -1 if there is none.
    landmark: int


class _Element(NamedTuple):
    name: str
    block: str
    link: bool
    furniture: bool
    landmark: int
    offset: int


def _has_boilerplate_attributes(
    tag_name: str, attributes: str, in_article: bool
) -> bool:
    # Ignore heading ids, which are generated from the heading text (e.g. related-work).
    checked_attributes = (
        ("class", "role") if tag_name in _HEADING_TAGS else ("class", "role", "id")
    )
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value):
            return True
        for label in value.split() if name in checked_attributes else ():
            words = {
                word.lower()
                for word in _NAME_PART_PATTERN.findall(label.partition("-with-")[0])
            }
            if in_article or words & _ARTICLE_WORDS:
                words.discard("header")
            if words & _BOILERPLATE_WORDS and not label.startswith(_MODIFIER_PREFIXES):
                return True
    return False


class _OpenElements:
    """The stack of open elements. Unclosed elements are closed implicitly, as in a browser."""

    def __init__(self, wrapper_offsets: Set[int]):
        self._wrappers = wrapper_offsets
        self._stack = [_Element("", "", False, False, -1, -1)]
        self._depths: Counter[str] = Counter()

    @property
    def top(self) -> _Element:
        return self._stack[-1]

    def mistaken_wrappers(self) -> set[int]:
        """Return the open elements' offsets if they make an article's title boilerplate, as a page-wide form does."""
        in_boilerplate_article = (
            self.top.furniture and self.top.landmark < 0 and self._depths["article"]
        )
        in_secondary_content = any(
            self._depths[name] for name in ("aside", "nav", "footer")
        )
        return (
            {element.offset for element in self._stack}
            if in_boilerplate_article and not in_secondary_content
            else set()
        )

    def close(self, name: str) -> _Element:
        """Close and return the innermost element with this name. An unmatched end tag closes nothing."""
        if not self._depths[name]:
            return self.top
        while True:
            element = self._stack.pop()
            self._depths[element.name] -= 1
            if element.name == name:
                return element

    def open(
        self, name: str, attributes: str, offset: int
    ) -> tuple[_Element, _Element]:
        """Open an element and return ``(parent, element)``."""
        if name in _BLOCK_TAGS and self.top.block == "p":
            self.close("p")
        if name in _IMPLICITLY_CLOSED_TAGS and self.top.block == name:
            self.close(name)
        parent = self.top
        is_boilerplate = offset not in self._wrappers and self._is_furniture(
            name, attributes
        )
        landmark = (
            offset
            if name in ("article", "main") and not is_boilerplate
            else parent.landmark
        )
        in_link = parent.link or name == "a" and "href" in attributes.lower()
        element = _Element(
            name,
            name if name in _BLOCK_TAGS else parent.block,
            in_link,
            is_boilerplate,
            landmark,
            offset,
        )
        if name not in _VOID_TAGS and not (
            attributes.endswith("/") and name not in _BLOCK_TAGS and name != "a"
        ):
            self._stack.append(element)
            self._depths[name] += 1
        return parent, element

    def _is_furniture(self, name: str, attributes: str) -> bool:
        if name in ("html", "body", "main"):
            return False
        in_article = self.top.landmark >= 0
        # A nested <article> is treated as a user comment, while a <header> inside an article contains its title.
        if self.top.furniture or name == "article" and self._depths["article"]:
            return True
        if name in _BOILERPLATE_TAGS and not (name == "header" and in_article):
            return True
        return bool(attributes) and _has_boilerplate_attributes(
            name, attributes, in_article
        )


def _tag_kind(name: str) -> str:
    if name in _BLOCK_TAGS:
        return (
            "prose tag"
            if name in _PROSE_TAGS
            else "list tag" if name in _LIST_TAGS else "layout tag"
        )
    return "link tag" if name == "a" else "inline tag"


def _make_text_token(raw_text: str, parent: _Element) -> Token:
    text = (
        html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
        if "&" in raw_text
        else raw_text
    )
    if parent.furniture or parent.link:
        kind = "furniture word" if parent.furniture else "link word"
    else:
        kind = (
            "title word"
            if parent.block == "h1"
            else "prose word" if parent.block in _PROSE_TAGS else "loose word"
        )
    return Token(
        kind,
        text.replace("\n", " "),
        len(text.split()),
        parent.furniture,
        parent.landmark,
    )


def tokenize(page: str, wrapper_offsets: Set[int] = frozenset()) -> list[Token]:
    """Return a page's tokens in document order. Tags nested inside a boilerplate element are omitted.

    Elements that start at ``wrapper_offsets`` are never treated as boilerplate, regardless of tag or attributes.
    """
    tokens = []
    elements = _OpenElements(wrapper_offsets)
    cursor = 0
    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > cursor:
            tokens.append(_make_text_token(page[cursor : match.start()], elements.top))
        cursor = match.end()
        _, slash, name, attributes = match.groups()
        if not name:
            continue
        name = name.lower()
        if slash:
            element = elements.close(name)
            parent = elements.top
        else:
            parent, element = elements.open(name, attributes, match.start())
            if (
                name == "h1"
                and not wrapper_offsets
                and (misclassified_offsets := elements.mistaken_wrappers())
            ):
                return tokenize(page, misclassified_offsets)
        if not (parent.furniture and element.furniture):
            kind = "furniture tag" if element.furniture else _tag_kind(name)
            separator = "\n" if name in _BLOCK_TAGS else " " if name == "br" else ""
            tokens.append(Token(kind, separator, 0, False, parent.landmark))
    if cursor < len(page):
        tokens.append(_make_text_token(page[cursor:], elements.top))
    return tokens


def iter_text_blocks(tokens: Iterable[Token]) -> Iterator[str]:
    """Yield the text between block-level tags, even if empty, with boilerplate removed and whitespace collapsed."""
    lines = "".join(token.text for token in tokens if not token.furniture).split("\n")
    return (" ".join(line.split()) for line in lines)
