"""Tokenize HTML into a flat sequence of tags and text in a single lenient, linear-time pass."""

import html
import re
from collections import Counter
from functools import lru_cache
from itertools import takewhile
from typing import NamedTuple

# Elements that do not end a block of text.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not markup and not shown as part of the page.
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Elements, and keywords in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle adslot advert advertisement advertising alert aside banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog foot footer header login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies reply respond share side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
# Words after which a class name only describes an element's state or topic, as in "has-sidebar".
QUALIFIERS = frozenset("category has no tag with without".split())

# Feature names for tokens that are not ordinary tags.
WORD, LINK_WORD, FURNITURE_TAG = "#word", "#link", "#furniture"

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_TAGS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for name in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_CHAR_REF = re.compile(r"&#0*+(\d{1,8}+)\d*+|&#0++")


class Token(NamedTuple):
    """A tag, or the text between two tags."""

    feature: str
    text: str
    words: int
    block: int
    landmark: str
    in_furniture: bool


class _Element(NamedTuple):
    name: str
    landmark: str = ""
    in_furniture: bool = False
    in_link: bool = False
    in_article_header: bool = False


def tokenize(page: str) -> list[Token]:
    """Tokenize a page, skipping comments, scripts and styles. Malformed markup is tolerated.

    `landmark` is "article" or "main" within such an element. Tokens with the same `block` belong
    to one paragraph, heading, cell or line.
    """
    tokenizer, position = _HtmlTokenizer(), 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            tokenizer.text(page[position : markup.start()])
        position = markup.end()
        closing_slash, name, attributes = markup.groups()
        if name is None:
            continue
        name = name.lower()
        if closing_slash:
            tokenizer.end_tag(name)
        elif name not in RAW_TEXT_TAGS:
            tokenizer.start_tag(name, attributes)
        elif not attributes.endswith("/"):
            end_tag = _RAW_TEXT_END_TAGS[name].search(page, position)
            position = end_tag.end() if end_tag else len(page)
    if position < len(page):
        tokenizer.text(page[position:])
    return tokenizer.tokens


def block_texts(tokens: list[Token]) -> dict[int, str]:
    """Return the text of each non-empty block, with whitespace collapsed to single spaces."""
    parts_by_block: dict[int, list[str]] = {}
    for token in tokens:
        if token.text:
            parts_by_block.setdefault(token.block, []).append(token.text)
    texts = {
        block: " ".join("".join(parts).split())
        for block, parts in parts_by_block.items()
    }
    return {block: text for block, text in texts.items() if text}


class _HtmlTokenizer:
    def __init__(self):
        self.tokens: list[Token] = []
        self._path = [_Element("")]
        self._open = Counter()
        self._block = 0

    def text(self, raw: str) -> None:
        if "&" in raw:
            raw = html.unescape(
                _NUMERIC_CHAR_REF.sub(lambda match: f"&#{match[1] or 0}", raw)
            )
        _, landmark, in_boilerplate, in_link, _ = self._path[-1]
        feature = LINK_WORD if in_link else WORD
        word_count = len(raw.split())
        self.tokens.append(
            Token(feature, raw, word_count, self._block, landmark, in_boilerplate)
        )

    def start_tag(self, name: str, attributes: str) -> None:
        if name not in INLINE_TAGS:
            self._block += 1
            if name not in VOID_TAGS and self._open["p"]:
                self._close("p")
        if name == self._path[-1].name and name in ("a", "dd", "dt", "li", "td", "th"):
            self._close(name)
        element = _make_child_element(self._path[-1], name, attributes)
        self._add_tag(name, element)
        if name not in VOID_TAGS and not _is_self_closing(attributes):
            self._path.append(element)
            self._open[name] += 1

    def end_tag(self, name: str) -> None:
        innermost = self._path[-1]
        if self._open[name]:
            self._close(name)
        self._add_tag(name, innermost)
        if name not in INLINE_TAGS:
            self._block += 1

    def _close(self, name: str) -> None:
        while (closed_name := self._path.pop().name) != name:
            self._open[closed_name] -= 1
        self._open[name] -= 1

    def _add_tag(self, name: str, element: _Element) -> None:
        """Append a tag token. Tags enclosing boilerplate count as outside it, so only they are scored."""
        in_boilerplate = self._path[-1].in_furniture
        feature = FURNITURE_TAG if element.in_furniture and not in_boilerplate else name
        self.tokens.append(
            Token(feature, "", 0, self._block, element.landmark, in_boilerplate)
        )


def _is_self_closing(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))


def _make_child_element(parent: _Element, name: str, attributes: str) -> _Element:
    is_main, is_boilerplate = (
        _parse_content_hints(attributes) if attributes else (False, False)
    )
    if name == "main" or is_main:
        return _Element(name, parent.landmark or "main")
    if name == "h1" and parent.in_article_header:
        return _Element(name, parent.landmark)
    is_boilerplate = (
        name in BOILERPLATE_TAGS or is_boilerplate and name not in ("html", "body")
    )
    is_article_header = (
        name == "header" and parent.landmark == "article" and not parent.in_furniture
    )
    return _Element(
        name,
        name if name == "article" else parent.landmark,
        parent.in_furniture or is_boilerplate,
        parent.in_link or name == "a",
        parent.in_article_header or is_article_header,
    )


@lru_cache(maxsize=4096)
def _parse_content_hints(attributes: str) -> tuple[bool, bool]:
    """Parse attributes into two flags: main content, and boilerplate or hidden content."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    is_boilerplate = any(map(_is_boilerplate_name, names))
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return values.get("role") == "main", is_boilerplate or is_hidden


def _is_boilerplate_name(name: str) -> bool:
    words = (word.lower() for word in _NAME_WORD.findall(name))
    return not BOILERPLATE_WORDS.isdisjoint(
        takewhile(lambda word: word not in QUALIFIERS, words)
    )
