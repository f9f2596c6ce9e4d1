"""Parse a page into a tree of visible elements, inferring the tags that HTML lets authors omit."""

from __future__ import annotations

import html
import re
from collections.abc import Container
from dataclasses import dataclass, field

# Element categories, based on the parsing and rendering sections of the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS).union(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main nav p pre search section summary
    table xmp""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
HIDDEN_TAGS = (RAW_TEXT_TAGS - PREFORMATTED_TAGS).union(
    "audio canvas datalist defs desc metadata rp template video".split()
)
# All valid <head> content is void or hidden, so these wrapper tags can be ignored.
STRUCTURAL_TAGS = frozenset("body colgroup head html".split())
# Scope boundaries: a tag inside one of these cannot close an element outside it.
SCOPE_TAGS = CELL_TAGS | {"caption", "object", "table", "template"}
TABLE_SCOPE_TAGS = frozenset({"table", "template"})

_ITEM_SCOPE_TAGS = SCOPE_TAGS | BLOCK_TAGS - {"address", "div", "p"}
# Maps a start tag to the open elements it closes and the scope boundaries that stop the search.
IMPLIED_END_TAGS = {
    "a": ({"a"}, SCOPE_TAGS | BLOCK_TAGS),
    "li": ({"li"}, _ITEM_SCOPE_TAGS),
    "option": ({"option"}, SCOPE_TAGS | {"select"}),
    "optgroup": ({"optgroup"}, SCOPE_TAGS | {"select"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _ITEM_SCOPE_TAGS)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, SCOPE_TAGS | {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, SCOPE_TAGS | BLOCK_TAGS)),
}

# As in browsers, elements nested deeper than this become siblings. Their text is preserved.
MAX_DEPTH = 160

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")


@dataclass
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    is_visible: bool = True
    keeps_spaces: bool = False


def parse_visible_tree(page: str) -> Element:
    """Parse arbitrary text as HTML, omitting hidden elements and hidden text."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(page, position):
        builder.add_text(_decode_entities(page[position : markup.start()]))
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag in STRUCTURAL_TAGS:
            continue
        if markup["closing"]:
            builder.close(tag)
            continue
        is_open = builder.open(tag, markup["attributes"])
        if is_open and tag in PREFORMATTED_TAGS and page.startswith("\n", position):
            position += 1
        if is_open and tag in RAW_TEXT_TAGS:
            end = (
                re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                .search(page, position)
                .start()
            )
            content, position = page[position:end], end
            builder.add_text(
                _decode_entities(content) if tag == "textarea" else content
            )
    builder.add_text(_decode_entities(page[position:]))
    return builder.path[0]


class _TreeBuilder:
    """Tree builder that tracks the stack of open elements, from the root to the innermost."""

    def __init__(self):
        self.path = [Element("body")]

    def add_text(self, text: str) -> None:
        parent = self.path[-1]
        if text and parent.is_visible and not _is_collapsed(parent):
            parent.children.append(text)

    def open(self, tag: str, raw_attributes: str = "") -> bool:
        """Add an element and return whether it remains open for content."""
        self._imply_tags_before(tag)
        is_self_closing = (
            tag in VOID_TAGS or raw_attributes.endswith("/") and self._is_foreign(tag)
        )
        parent = self.path[-1]
        element = _element(tag, raw_attributes, parent)
        is_rendered = _is_displayed(element) and (
            tag == "summary" or not _is_collapsed(parent)
        )
        if len(self.path) > MAX_DEPTH and not is_self_closing:
            sibling, parent = self.path.pop(), self.path[-1]
            is_rendered = is_rendered and any(
                child is sibling for child in parent.children[-1:]
            )
        if is_rendered:
            parent.children.append(element)
        if not is_self_closing:
            self.path.append(element)
        return not is_self_closing

    def close(self, tag: str) -> None:
        is_table_tag = tag == "table" or tag in TABLE_PART_TAGS
        scope_tags = (
            ()
            if tag == "template"
            else TABLE_SCOPE_TAGS if is_table_tag else SCOPE_TAGS
        )
        depth = self._find(HEADING_TAGS if tag in HEADING_TAGS else {tag}, scope_tags)
        if depth:
            del self.path[depth:]
        elif tag in ("br", "p") and self.open(tag):
            self.path.pop()

    def _imply_tags_before(self, tag: str) -> None:
        if tag in BLOCK_TAGS and (depth := self._find({"p"}, SCOPE_TAGS)):
            del self.path[depth:]
        if tag in IMPLIED_END_TAGS and (depth := self._find(*IMPLIED_END_TAGS[tag])):
            del self.path[depth:]
        if tag in TABLE_PART_TAGS:
            parent_tags = (
                ROW_GROUP_TAGS | {"tr"}
                if tag in CELL_TAGS
                else ROW_GROUP_TAGS if tag == "tr" else ()
            )
            if depth := self._find({"table", *parent_tags}, TABLE_SCOPE_TAGS):
                del self.path[depth + 1 :]
                if tag in CELL_TAGS and self.path[-1].tag != "tr":
                    self.open("tr")

    def _find(self, tags: Container[str], scope_tags: Container[str]) -> int:
        """Return the depth of the innermost open element in `tags`, or 0 if none is in scope."""
        for depth in range(len(self.path) - 1, 0, -1):
            if self.path[depth].tag in tags:
                return depth
            if self.path[depth].tag in scope_tags:
                break
        return 0

    def _is_foreign(self, tag: str) -> bool:
        """Check for SVG or MathML content, the only place where a trailing slash closes a tag."""
        return tag in ("math", "svg") or self._find(("math", "svg"), ()) > 0


def _element(tag: str, raw_attributes: str, parent: Element) -> Element:
    matches = reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
    attributes = {name.lower(): "".join(value) for name, *value in matches}
    declarations = (
        attributes.get("style", "").lower().replace("!important", "").split(";")
    )
    pairs = (declaration.partition(":") for declaration in declarations if declaration)
    style = {name.strip(): value.strip() for name, _, value in pairs}
    visibility = style.get("visibility")
    white_space = style.get("white-space")
    is_visible = parent.is_visible and visibility not in ("hidden", "collapse")
    preserves_whitespace = parent.keeps_spaces or tag in PREFORMATTED_TAGS
    return Element(
        tag,
        attributes,
        style,
        is_visible=is_visible or visibility == "visible",
        keeps_spaces=(
            white_space.startswith("pre") if white_space else preserves_whitespace
        ),
    )


def _is_displayed(element: Element) -> bool:
    if element.tag in HIDDEN_TAGS:
        return False
    if "display" in element.style:
        return element.style["display"] != "none"
    is_closed_dialog = element.tag == "dialog" and "open" not in element.attributes
    return "hidden" not in element.attributes and not is_closed_dialog


def _is_collapsed(element: Element) -> bool:
    return element.tag == "details" and "open" not in element.attributes


def _decode_entities(text: str) -> str:
    """Decode character references, shortening overlong ones to avoid Python's int digit limit."""
    return (
        html.unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )
