"""A lenient HTML parser that produces block elements, text blocks and their tokens.

A token is a hash of an opening tag, closing tag or text block together with its path from the root,
so the same word or tag at different paths produces different tokens. Text tokens are odd and tag
tokens are even.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from html import unescape

from xxhash import xxh64_intdigest

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"""|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER = re.compile(r"[-_]\d{3,}")
_NEXT_TAG = re.compile(r"\s*(<\w+|)")
# Eight digits already exceed the Unicode range, and Python rejects integers of thousands of digits.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Whitespace sentinel for a <br>, so that a second consecutive <br> can end the block.
_BREAK = "\v"

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption address".split()
)
BOILERPLATE_TAGS = frozenset("nav header footer aside menu dialog".split())
_CONTAINER_TAGS = frozenset(
    "div section article main form fieldset center details summary hgroup "
    "table caption thead tbody tfoot tr td th".split()
)
_BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_ROOT_TAGS = ("html", "head", "body")
# Raw text elements contain no markup. Ignored elements contain markup but no page text.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe".split()
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![\w-])[^>]*>?", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "tr": {"tr"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
}

# Words in a class, id or role that indicate boilerplate. The weaker words are conclusive only alone
# or with layout words; otherwise they may refer to a topic, as in "social-security".
_STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments contentinfo "
    "footer masthead nav navbar newsletter pagination popup promo replies sidebar sponsored "
    "subscribe toolbar widget".split()
)
BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | set(
    "advertising banner complementary consent cookie cookies menu modal navigation notice related "
    "share sharing social sponsor".split()
)
LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box button buttons container content entry icons "
    "inline item items left link links list main media page post posts right section site slot "
    "stories text title top unit wrap wrapper".split()
)
# Classes such as "tag-social" and "has-sidebar" describe an element's topic or surroundings.
_QUALIFIER = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")


class BoilerplateLevel(IntEnum):
    """Confidence that an element is boilerplate, based on its tag and attributes."""

    NO = 0
    PERHAPS = 1
    SURELY = 2


@dataclass(slots=True, eq=False)
class Element:
    """A block element spanning token indices ``first`` through ``last``, inclusive."""

    tag: str
    parent: "Element | None"
    path: int
    furniture: BoilerplateLevel
    first: int
    last: int = 0


@dataclass(slots=True, eq=False)
class Block:
    """A text block with its non-link character count (``unlinked``) and token index (``place``)."""

    text: str
    unlinked: int
    element: Element
    place: int


def is_text_token(token: int) -> bool:
    """Return whether a token represents text rather than a tag."""
    return bool(token & 1)


def _hash_token(label: str, path: int) -> int:
    return xxh64_intdigest(label.encode(errors="replace"), path) >> 3 << 2


def _classify_boilerplate(name: str) -> BoilerplateLevel:
    words = {part.lower() for part in _NAME_PART.findall(name)}
    if BOILERPLATE_WORDS.isdisjoint(words):
        return BoilerplateLevel.NO
    is_boilerplate = (
        words & _STRONG_BOILERPLATE_WORDS or words - LAYOUT_WORDS <= BOILERPLATE_WORDS
    )
    return BoilerplateLevel.SURELY if is_boilerplate else BoilerplateLevel.PERHAPS


def _parse_attributes(attributes: str) -> tuple[str, BoilerplateLevel, bool]:
    """Return an element's name (without serial numbers), boilerplate level and hidden flag."""
    values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    classes, element_id, role = (values.get(key, "") for key in ("class", "id", "role"))
    names = f"{_QUALIFIER.sub('', classes)} {element_id} {role}".split()
    is_hidden = "hidden" in values or bool(_INVISIBLE.search(values.get("style", "")))
    name = next(
        iter(_SERIAL_NUMBER.sub("", classes).split()), re.sub(r"\d+", "", element_id)
    )
    return (
        name,
        max(map(_classify_boilerplate, names), default=BoilerplateLevel.NO),
        is_hidden,
    )


def _iter_tags(html: str) -> Iterator[tuple[str, str, re.Match | None]]:
    """Yield each text segment with the name and regex match of the tag that follows it.

    The name is empty for comments, for skipped raw text elements, and at the end of the page.
    """
    position = 0
    while match := _MARKUP.search(html, position):
        text = html[position : match.start()]
        position = match.end()
        tag = (match[2] or "").lower()
        if (
            tag in _RAW_TEXT_END_PATTERNS
            and not match[1]
            and not match[3].endswith("/")
        ):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
            position = end_match.end() if end_match else len(html)
        yield text, "" if tag in _RAW_TEXT_END_PATTERNS else tag, match
    yield html[position:], "", None


class Page:
    """A parsed page with ``tokens``, ``elements`` and ``blocks`` in document order.

    Accepts any input, including malformed HTML.
    """

    def __init__(self, html: str):
        self.tokens: list[int] = []
        self.elements: list[Element] = []
        self.blocks: list[Block] = []
        self._stack: list[Element] = []
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._unlinked, self._in_link = 0, False
        # The tag of the element being skipped, and open tag counts for it and its descendants.
        self._unread = ""
        self._unread_tags: Counter[str] = Counter()

        self._open("body", "", BoilerplateLevel.NO)
        for text, tag, match in _iter_tags(html):
            if text and not self._unread:
                self._add_text(text)
            if not tag or (self._unread and self._stays_unread(tag, match)):
                continue
            if match[1]:
                self._end_tag(tag)
            else:
                self._start_tag(tag, match)
        while self._stack:
            self._close()

    def _add_text(self, raw_text: str) -> None:
        if "&#" in raw_text:
            raw_text = _LONG_REFERENCE.sub(r"&#\1", raw_text)
        self._pieces.append(unescape(raw_text))
        self._unlinked += (
            0 if self._in_link else len(self._pieces[-1].strip(" \t\r\n|·•»›/"))
        )

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(text, self._unlinked, self._stack[-1], len(self.tokens))
            )
            self.tokens.append(_hash_token(text, self._stack[-1].path) | 1)
        self._pieces, self._unlinked = [], 0

    def _open(self, tag: str, name: str, boilerplate_level: BoilerplateLevel) -> None:
        self._end_block()
        parent = self._stack[-1] if self._stack else None
        path = _hash_token(f"<{tag} {name}", parent.path if parent else 0)
        self.elements.append(
            Element(tag, parent, path, boilerplate_level, len(self.tokens))
        )
        self._stack.append(self.elements[-1])
        self._open_tags[tag] += 1
        self.tokens.append(path)

    def _close(self) -> str:
        self._end_block()
        element = self._stack.pop()
        self._open_tags[element.tag] -= 1
        element.last, self._in_link = len(self.tokens), False
        self.tokens.append(element.path | 2)
        return element.tag

    def _follows_break(self) -> bool:
        return "".join(self._pieces[-2:]).rstrip(" \t\r\n").endswith(_BREAK)

    def _stays_unread(self, tag: str, match: re.Match) -> bool:
        """Update the skip state and return whether the tag belongs to the skipped element.

        An unclosed skipped element ends with its enclosing block.
        """
        skipped_tags = self._unread_tags
        if match[1]:
            is_outside = not skipped_tags[tag] and self._open_tags[tag] > 0
            skipped_tags[tag] = max(skipped_tags[tag] - 1, 0)
        else:
            is_outside = (
                self._unread not in _IGNORED_TAGS
                and tag in _IMPLICITLY_CLOSED_BY.get(self._stack[-1].tag, ())
            )
            skipped_tags[tag] += not match[3].endswith("/")
        if is_outside or not skipped_tags[self._unread]:
            self._unread = ""
        return not is_outside

    def _start_tag(self, tag: str, match: re.Match) -> None:
        if tag == "hr" or (tag == "br" and self._follows_break()):
            self._end_block()
        elif tag == "br":
            self._pieces.append(_BREAK)
        elif tag == "a":
            self._in_link = "href" in match[3].lower()
        elif tag not in _VOID_TAGS and tag not in _ROOT_TAGS:
            self._start_element(tag, match)

    def _start_element(self, tag: str, match: re.Match) -> None:
        name, boilerplate_level, is_hidden = (
            _parse_attributes(match[3])
            if match[3]
            else ("", BoilerplateLevel.NO, False)
        )
        in_prose = self._stack[-1].tag in PROSE_TAGS
        # Controls and hidden inline elements do not split the surrounding text block.
        if tag in _IGNORED_TAGS or (is_hidden and tag not in _BLOCK_TAGS):
            if not match[3].endswith("/"):
                self._unread, self._unread_tags = tag, Counter([tag])
        elif tag in _BLOCK_TAGS or (boilerplate_level and not in_prose):
            # Distinguish unnamed layout containers by their leading block tag.
            if not name and tag in ("div", "td"):
                next_tag = _NEXT_TAG.match(match.string, match.end())[1].lower()
                name = next_tag if next_tag[1:] in _BLOCK_TAGS else ""
            while tag in _IMPLICITLY_CLOSED_BY.get(self._stack[-1].tag, ()):
                self._close()
            is_boilerplate = is_hidden or tag in BOILERPLATE_TAGS or tag == "form"
            self._open(
                tag,
                name,
                BoilerplateLevel.SURELY if is_boilerplate else boilerplate_level,
            )

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag != "body" and self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag == "p":
            self._end_block()
