"""Split possibly malformed HTML into text blocks, each annotated with the context of its enclosing elements."""

from __future__ import annotations

import html
import itertools
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML elements that delimit a text block.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary table td th tr ul".split()
)
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open sibling elements that it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# A class that starts with one of these describes a layout or a topic, not the element: "has-sidebar", "tag-cookies".
_QUALIFIERS = frozenset("category has no tag with without".split())

# Matches a comment, an element with non-text content, a tag, or a declaration. Each may be truncated at end of input.
_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    r"|(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    rf"|(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class ElementContext(NamedTuple):
    """The elements that enclose a text fragment.

    `tag` is the nearest block element. `furniture` and `article` are the ids of the enclosing boilerplate element
    and article, or 0 if there is none.
    """

    tag: str = "body"
    furniture: int = 0
    article: int = 0
    in_main: bool = False
    in_link: bool = False


@dataclass(frozen=True, slots=True)
class TextBlock:
    """Unescaped, whitespace-normalized text with its element context and the fraction of characters inside links."""

    text: str
    place: ElementContext
    link_density: float


def split_blocks(page: str) -> list[TextBlock]:
    """Return a page's text blocks in document order. Accepts any string and runs in linear time."""
    parser, pos = _BlockParser(), 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > pos:
            parser.text(page[pos : markup.start()])
        pos = markup.end()
        _, closing, tag, attributes = markup.groups()
        if closing:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
    parser.text(page[pos:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Tracks the stack of open elements, recovering from common markup errors the way browsers do."""

    def __init__(self) -> None:
        self.blocks: list[TextBlock] = []
        self._stack: list[tuple[str, ElementContext]] = [("", ElementContext())]
        self._open: Counter[str] = Counter()
        self._pieces: list[tuple[str, ElementContext]] = []
        self._numbers = itertools.count(1)
        self._after_break = False

    def text(self, raw_text: str) -> None:
        self._pieces.append((_unescape(raw_text), self._stack[-1][1]))
        self._after_break = self._after_break and raw_text.isspace()

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._close("p")
            if (enclosing_tag := self._stack[-1][1].tag) in _IMPLICITLY_CLOSED_TAGS.get(
                tag, ()
            ):
                self._close(enclosing_tag)
        elif tag == "a":
            self._close("a")
        elif tag == "br":
            if self._after_break:
                self.end_block()
            self.text(" ")
            self._after_break = True
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._stack.append(
                (
                    tag,
                    _derive_child_context(
                        self._stack[-1], tag, attributes, next(self._numbers)
                    ),
                )
            )
            self._open[tag] += 1

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        # Drop inline boilerplate, such as a button, when the block also contains other text.
        if any(
            not context.furniture and fragment.strip()
            for fragment, context in fragments
        ):
            fragments = [
                (fragment, context)
                for fragment, context in fragments
                if not context.furniture
            ]
        if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
            link_chars = sum(
                len(" ".join(fragment.split()))
                for fragment, context in fragments
                if context.in_link
            )
            self.blocks.append(
                TextBlock(
                    text,
                    next(
                        context for fragment, context in fragments if fragment.strip()
                    ),
                    link_chars / len(text),
                )
            )

    def _close(self, tag: str) -> None:
        target_count = self._open[tag] - 1
        while self._open[tag] > target_count >= 0:
            self._open[self._stack.pop()[0]] -= 1


def _derive_child_context(
    parent: tuple[str, ElementContext], tag: str, attributes: str, element_id: int
) -> ElementContext:
    parent_tag, parent_context = parent
    role, is_boilerplate, has_href = (
        _parse_attributes(attributes) if attributes else ("", False, False)
    )
    is_main = "main" in (tag, role)
    is_article = "article" in (tag, role)
    if (
        is_main
        or tag in ("html", "body")
        or (tag == "h1" and parent_tag == "header" and parent_context.article)
    ):
        boilerplate_id = 0
    elif (
        is_boilerplate
        or tag in _BOILERPLATE_TAGS
        or (tag == "article" and parent_context.article)
    ):
        # By HTML convention, a nested article is a comment on the outer article.
        boilerplate_id = element_id
    else:
        boilerplate_id = parent_context.furniture
    return ElementContext(
        tag if tag in _BLOCK_TAGS else parent_context.tag,
        boilerplate_id,
        parent_context.article or (element_id if is_article else 0),
        parent_context.in_main or is_main,
        parent_context.in_link or (tag == "a" and has_href),
    )


@lru_cache(maxsize=256)
def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return an element's role, whether it is marked as boilerplate or hidden, and whether it has an `href`."""
    attrs = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    role = (
        "article"
        if attrs.get("itemprop") == "articleBody"
        else attrs.get("role", "").lower()
    )
    names = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    tokenized_names = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names
    )
    has_boilerplate_name = any(
        not _BOILERPLATE_WORDS.isdisjoint(words) and words[0] not in _QUALIFIERS
        for words in tokenized_names
    )
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    return (
        role,
        has_boilerplate_name or bool(is_hidden) or role in _BOILERPLATE_ROLES,
        "href" in attrs,
    )


def _unescape(raw_text: str) -> str:
    try:
        return html.unescape(raw_text)
    except ValueError:
        # Python rejects integers with thousands of digits. Such a reference is not a valid code point anyway.
        return html.unescape(re.sub(r"&#\d{100,};?", "�", raw_text))
