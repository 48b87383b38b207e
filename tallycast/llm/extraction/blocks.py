"""Parse an HTML page into leaf blocks: runs of visible text between block-level tags."""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

from tallycast.llm.extraction.cues import Cue, get_element_cue

# Block-level elements, void elements, and elements whose content is never body text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Start tag -> (open tags it implicitly closes, tags that limit the scope of that rule).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_NAMING_ATTRIBUTES = ("class", "role", "itemprop")
# An ARIA label with more words than this is a title rather than the name of a page part.
_MAX_LABEL_LENGTH = 2
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Element:
    """An HTML element. ``parent`` is an index into the page's element list."""

    tag: str
    parent: int
    cue: Cue | None = None
    unseen: bool = False


@dataclass
class Block:
    """Whitespace-collapsed text and the outermost element that directly contains part of it.

    An inline element with a boilerplate cue is also emitted as a separate inset block, after its
    enclosing block. Its ``inset`` is its index range in the enclosing block's ``pieces``.
    """

    text: str
    element: int
    link_share: float
    pieces: Sequence[str] = ()
    inset: range | None = None


def joined_text(blocks: list[Block], kept: Sequence[bool]) -> str:
    """Join the kept blocks, one per line, removing any of their insets that are not kept."""
    lines, pieces = [], []
    for block, is_kept in zip(blocks, kept):
        if not block.inset:
            pieces = list(block.pieces) or [block.text]
            lines += [pieces] * bool(is_kept)
        elif not is_kept:
            pieces[block.inset.start : block.inset.stop] = " " * len(block.inset)
    collapsed = (
        line[0] if len(line) == 1 else _collapse_whitespace(line) for line in lines
    )
    return "\n".join(filter(None, collapsed))


def _collapse_whitespace(pieces: Sequence[str]) -> str:
    return " ".join("".join(pieces).split())


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements (parents first) and blocks in order. Malformed HTML never raises."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        HTMLParser.__init__(self)
        self.elements, self.blocks = [Element("", 0)], []
        # Open elements are also indexed by tag to avoid scanning a deep stack.
        self._open = [0]
        self._open_by_tag = defaultdict(list)
        self._pieces = []
        self._holder = None
        self._linked = 0
        # Each element's enclosing inset (inline boilerplate), and each inset's range of pieces.
        self._inset_around, self._insets = [0], {}
        self._follows_custom_element = False

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
        if tag in _BLOCK_TAGS:
            self._end_block()
            if not self._top().unseen or self._top().tag == "p":
                self._pop_through("p")
        # Custom elements are treated as inline, with a block break only between adjacent ones.
        if "-" in tag and self._follows_custom_element and not self._open_by_tag["p"]:
            self._end_block()
        if tag == "a":
            self._pop_through("a")
        if tag in _IMPLIED_END_TAGS:
            close_idx, scope_idx = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_idx > scope_idx:
                self._pop_through(self.elements[close_idx].tag)
        if tag not in _VOID_TAGS:
            self._push(tag, dict(attrs))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        self._pop_through(tag)

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._follows_custom_element |= "-" in tag
        self._pop_through(tag)

    def handle_data(self, data):
        if self._top().unseen:
            return
        self._pieces.append(data)
        if inset := self._inset_around[self._open[-1]]:
            start = (
                self._insets[inset].start
                if inset in self._insets
                else len(self._pieces) - 1
            )
            self._insets[inset] = range(start, len(self._pieces))
        if n_visible := len(data.strip()):
            self._follows_custom_element = False
            self._holder = min(self._open[-1], self._holder or self._open[-1])
            self._linked += n_visible if self._open_by_tag["a"] else 0

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as browsers do. The base class would raise."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""  # The page was truncated inside a tag or comment.
        HTMLParser.close(self)
        self._open = [0]
        self._end_block()

    def _top(self) -> Element:
        return self.elements[self._open[-1]]

    def _innermost(self, tags: set[str]) -> int:
        return max(
            (idx for tag in tags for idx in self._open_by_tag[tag][-1:]), default=0
        )

    def _push(self, tag: str, attributes: dict[str, str | None]) -> None:
        cue, hidden = _classify_element(tag, attributes)
        invisible = self._top().unseen or tag in _NON_TEXT_TAGS or hidden
        parent = self._open[-1]
        inset = len(self.elements) if cue and cue.part != "content" else 0
        self._inset_around.append(
            0 if tag in _BLOCK_TAGS else self._inset_around[parent] or inset
        )
        self.elements.append(Element(tag, parent, cue, invisible))
        self._open.append(len(self.elements) - 1)
        self._open_by_tag[tag].append(self._open[-1])

    def _pop_through(self, tag: str) -> None:
        """Close the innermost open ``tag``. A misnested inline end tag leaves inner blocks open."""
        if not self._open_by_tag[tag]:
            return
        depth = bisect_left(self._open, self._open_by_tag[tag][-1])
        close_nested = (
            tag in _BLOCK_TAGS or "-" in tag or self.elements[self._open[depth]].unseen
        )
        to_close = slice(depth, None if close_nested else depth + 1)
        for idx in self._open[to_close]:
            self._open_by_tag[self.elements[idx].tag].pop()
        del self._open[to_close]

    def _end_block(self) -> None:
        if text := _collapse_whitespace(self._pieces):
            pieces = self._pieces if self._insets else ()
            self.blocks.append(
                Block(text, self._holder, min(self._linked / len(text), 1), pieces)
            )
            for element_idx, span in self._insets.items():
                inset_text = _collapse_whitespace(pieces[span.start : span.stop])
                if inset_text not in ("", text):
                    self.blocks.append(Block(inset_text, element_idx, 0, inset=span))
        self._pieces, self._holder, self._linked, self._insets = [], None, 0, {}


def _classify_element(
    tag: str, attributes: dict[str, str | None]
) -> tuple[Cue | None, bool]:
    """Return an element's cue and whether it is hidden, based on its tag and attributes."""
    if not attributes:
        return get_element_cue(tag, "", ""), False
    names = " ".join(filter(None, map(attributes.get, _NAMING_ATTRIBUTES)))
    if (label := attributes.get("aria-label")) and len(
        label.split()
    ) <= _MAX_LABEL_LENGTH:
        names += f" {label}"
    hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    )
    return get_element_cue(tag, names, attributes.get("id") or ""), bool(hidden)
