"""Parse an HTML page into blocks of visible text in linear time, tolerating malformed markup."""

import re
import zlib
from collections import Counter
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""
      <!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|iframe|noembed|noframes)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)
    """,
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address blockquote br caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 hr legend li ol p pre"
    " summary ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset figure footer form header hgroup html"
    " main menu nav section table tbody td tfoot th thead tr".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_IGNORED_TAGS = frozenset(
    "audio button canvas noscript object select svg template video".split()
)

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert\w*|banner|breadcrumbs?|comments?"
    r"|complementary|consent|contentinfo|cookies?|disclaimer|footer|masthead|menu|modal|nav|navbar"
    r"|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|reply|share|sharing"
    r"|sidebar|signup|social|sponsor\w*|subscribe|toolbar|topbar|widget)(?![a-z])"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """A block of text, such as a paragraph or heading, with metadata derived from its markup.

    ``region`` identifies the element that groups the block with its siblings. ``is_declared`` is
    true if the page explicitly marks that element as ``article`` or ``main``. ``context`` is a
    hash of the enclosing tags, which is identical across pages that share a template.
    """

    text: str
    region: int
    context: int
    is_declared: bool
    is_furniture: bool
    is_links: bool


class _Element(NamedTuple):
    name: str = ""
    region: int = 0
    context: int = 0
    declared_as: str = ""
    furniture_depth: int = 0
    is_unread: bool = False
    in_paragraph: bool = False


def read_blocks(html: str) -> list[Block]:
    """Return blocks in page order, with character references decoded and whitespace collapsed."""
    parser = _PageParser()
    parts = _MARKUP.split(html.removeprefix("\ufeff"))
    parser.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        *(parts[group::5] for group in range(2, 6))
    ):
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return _without_wrappers(parser.blocks, parser.furniture_depths)


def _without_wrappers(blocks: list[Block], depths: list[int]) -> list[Block]:
    """If every block is marked as boilerplate, ignore the wrappers around a declared article."""
    if not all(depths):
        return blocks
    min_depth = min(
        (depth for block, depth in zip(blocks, depths) if block.is_declared), default=0
    )
    return [
        block._replace(is_furniture=depth > min_depth)
        for block, depth in zip(blocks, depths)
    ]


class _PageParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.furniture_depths: list[int] = []
        self._open = [_Element()]
        self._open_names = Counter()
        self._regions = 0
        self._texts, self._link_chars, self._owner = [], 0, self._open[0]

    def add_text(self, text: str) -> None:
        if not self._open[-1].is_unread:
            self._owner = self._open[-1]
            self._texts.append(_decode_references(text) if "&" in text else text)
            self._link_chars += (
                len(self._texts[-1].strip()) if self._open_names["a"] else 0
            )

    def end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            _, region, context, declared_as, depth, *_ = self._owner
            flags = bool(declared_as), depth > 0, 2 * self._link_chars > len(text)
            self.blocks.append(Block(text, region, context, *flags))
            self.furniture_depths.append(depth)
        self._texts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            if tag != "br" and self._open[-1].in_paragraph:
                self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].name == tag:
            self.close(tag)
        if tag not in _VOID_TAGS and not (
            tag in _IGNORED_TAGS and attributes.endswith("/")
        ):
            self._open.append(
                self._child(tag, _parse_attributes(attributes) if attributes else {})
            )
            self._open_names[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while closed_tag != tag and self._open_names[tag]:
            closed_tag = self._open.pop().name
            self._open_names[closed_tag] -= 1

    def _child(self, tag: str, attributes: dict[str, str]) -> _Element:
        _, region, context, declared_as, depth, is_ignored, in_paragraph = self._open[
            -1
        ]
        names = " ".join(
            attributes[key] for key in ("class", "id", "role") if key in attributes
        )
        has_boilerplate_name = tag not in ("html", "body", "main") and bool(
            _BOILERPLATE_NAME.search(names)
        )
        style = attributes.get("style", "")
        is_hidden = "hidden" in attributes or bool(_HIDDEN_STYLE.search(style))
        is_ignored = (
            is_ignored
            or is_hidden
            or tag in _IGNORED_TAGS
            or has_boilerplate_name
            and tag not in _BLOCK_TAGS
        )
        is_article_header = tag == "header" and bool(declared_as)
        depth += (
            has_boilerplate_name or tag in _BOILERPLATE_TAGS and not is_article_header
        )

        role = attributes.get("role", tag)
        declares_content = role in ("article", "main") and declared_as != "article"
        if declares_content or tag in _CONTAINER_TAGS and not declared_as:
            self._regions += 1
            region = self._regions
            declared_as = role if declares_content else ""
            depth = 0 if role == "main" else depth
        if tag in _BLOCK_TAGS:
            context = zlib.crc32(tag.encode(), context)
        in_paragraph = tag == "p" or in_paragraph and tag not in _BLOCK_TAGS
        return _Element(
            tag, region, context, declared_as, depth, is_ignored, in_paragraph
        )


def _parse_attributes(text: str) -> dict[str, str]:
    return {name: "".join(value) for name, *value in _ATTRIBUTE.findall(text.lower())}


def _decode_references(text: str) -> str:
    """Decode character references, first shortening numeric ones to an equivalent form.

    Python refuses to parse integers with thousands of digits.
    """
    return unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
