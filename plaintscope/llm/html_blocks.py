"""Parse possibly malformed HTML into blocks of visible text linked to their DOM elements."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML tag categories.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script style title textarea iframe noscript noembed noframes".split()
_INVISIBLE_TAGS = set(
    "template svg select button object canvas audio video datalist".split()
)
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q
    rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
# Maps each tag to the start tags that implicitly close it, unless a nested container is still open.
_IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
    "tr": ("tr",),
}

_MARKUP = re.compile(
    r"""<(?: (/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+) (?:>|\Z)
           | !--(?:-?> | .*?(?:--!?>|\Z))
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_MODIFIER_CLASS = re.compile(
    r"(?<![a-z])(?:(?:has|with|without|no|tag|category)[-_]\S*|comments[-_](?:open|closed))"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(eq=False)
class Element:
    """An HTML element. ``names`` holds the tokens from its class, id, role and itemprop."""

    tag: str
    parent: "Element | None" = field(default=None, repr=False)
    classes: str = ""
    names: frozenset[str] = frozenset()
    hidden: bool = False


@dataclass(eq=False)
class Block:
    """The text between two block-level tags, with its link density."""

    text: str
    link_share: float
    element: Element


class Page(NamedTuple):
    """A parsed page: its title, blocks in document order, and elements (parents first)."""

    title: str
    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str, block_names: set[str]) -> Page:
    """Parse an HTML page. Inline elements with a name in ``block_names`` get their own block."""
    parser = _PageParser(block_names)
    title = ""
    pos = 0
    while match := _MARKUP.search(html, pos):
        parser.text(html[pos : match.start()])
        pos = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            continue
        if closing:
            parser.end(tag.lower())
        elif tag.lower() not in _RAW_END:
            parser.start(tag.lower(), attributes)
        elif not attributes.endswith("/"):
            end_match = _RAW_END[tag.lower()].search(html, pos)
            if tag.lower() == "title" and not title:
                title = " ".join(
                    _decode_entities(html[pos : end_match.start()]).split()
                )
            pos = end_match.end()
    parser.text(html[pos:])
    parser.flush()
    return Page(title, parser.blocks, parser.elements)


class _PageParser:
    """Tracks open block-level elements. Inline elements matter only as links or when hidden."""

    def __init__(self, block_names: set[str]):
        self._set_apart = block_names
        self.blocks: list[Block] = []
        self.elements = [Element("")]
        self._current = self.elements[0]
        self._open = Counter()
        self._pending: list[str] = []
        # Parent element of the open link. An unclosed link ends when this element closes.
        self._link_home: Element | None = None
        self._link_chars, self._in_code = 0, False

    def text(self, raw: str) -> None:
        if raw and not self._current.hidden:
            self._pending.append(text := _decode_entities(raw))
            if self._link_home:
                self._link_chars += len(text.strip())

    def flush(self) -> None:
        if text := " ".join("".join(self._pending).replace("\ufeff", "").split()):
            self.blocks.append(
                Block(text, min(self._link_chars / len(text), 1), self._current)
            )
        self._pending, self._link_chars, self._in_code = [], 0, False

    def start(self, tag: str, raw_attributes: str) -> None:
        attribute_pairs = _ATTRIBUTE.findall(raw_attributes)
        attributes = {
            name.lower(): value.strip("\"'") for name, value in attribute_pairs
        }
        hidden = tag in _INVISIBLE_TAGS or _is_hidden(attributes)
        names = _extract_name_tokens(attributes)
        if tag == "a":
            self._link_home = self._current if "href" in attributes else None
        self._in_code |= tag == "code"
        if tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS:
            self.flush()
            while tag not in _VOID_TAGS and (
                self._current.tag == "p"
                or tag in _IMPLICITLY_CLOSED_BY.get(self._current.tag, ())
            ):
                self._close()
        elif names & self._set_apart and not (self._in_code or self._open["pre"]):
            self.flush()
        elif not (hidden or self._open[tag]):
            return
        if tag not in _VOID_TAGS and not (hidden and raw_attributes.endswith("/")):
            parent = self._current
            classes = attributes.get("class", "")
            self._current = Element(
                tag, parent, classes, names, hidden or parent.hidden
            )
            self.elements.append(self._current)
            self._open[tag] += 1

    def end(self, tag: str) -> None:
        closes_visible_block = self._open[tag] and not self._current.hidden
        if closes_visible_block or (
            tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS
        ):
            self.flush()
        if tag == "a":
            self._link_home = None
        self._in_code &= tag != "code"
        while self._open[tag] and self._close() != tag:
            pass

    def _close(self) -> str:
        closed, self._current = self._current, self._current.parent
        self._open[closed.tag] -= 1
        if closed is self._link_home:
            self._link_home = None
        return closed.tag


def _extract_name_tokens(attributes: dict[str, str]) -> frozenset[str]:
    if not attributes:
        return frozenset()
    raw_names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    return frozenset(
        map(str.lower, _NAME_WORD.findall(_MODIFIER_CLASS.sub("", raw_names)))
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    )


def _decode_entities(raw: str) -> str:
    """Decode HTML character references.

    Very long numeric references are replaced first, as they can exceed Python's int parsing limit.
    """
    return unescape(re.sub(r"&#\d{100,};?", "�", raw)) if "&" in raw else raw
