"""Block features for the extractor, derived from ancestors, text, position and neighbours."""

import re
import zlib
from bisect import bisect
from collections.abc import Iterator
from typing import NamedTuple

from tallycast.llm.extraction.blocks import Block, Element
from tallycast.llm.extraction.layout import BoilerplateAmbiguity, Layout, is_boilerplate

N_FEATURES = 1 << 18

# Common boilerplate phrases.
_BOILERPLATE_PATTERN = re.compile(
    r"©|all rights reserved|cookies|privacy policy|subscribe|sign (?:in|up)|log in|read more"
    r"|advertisement|sponsored|share (?:on|this)|\breply\b|\bcomments?\b|\b(?:says|wrote):"
)
_SHORT_BLOCK_LENGTH = 300


class BlockAttributes(NamedTuple):
    """The attributes that fully determine a block's features. Many blocks share the same values."""

    side: str
    zone: str
    ancestors: frozenset[str]
    cues: frozenset[str]
    doubt: BoilerplateAmbiguity | None
    tag: str
    length: int
    links: int
    is_sentence: bool
    is_stock: bool
    previous: str
    following: str


def get_block_attributes(
    elements: list[Element], blocks: list[Block]
) -> Iterator[BlockAttributes]:
    """Yield each block's attributes. Neighbours are described by side, zone and end punctuation."""
    layout = Layout.of(elements, blocks)
    zones = [_classify_zone(layout, block) for block in blocks]
    is_sentence = [block.text[-1] in ".!?" for block in blocks]
    contexts = [
        "edge",
        *map("{} {} {}".format, layout.sides, zones, is_sentence),
        "edge",
    ]
    for block_idx, block in enumerate(blocks):
        element_idx, text = block.element, block.text
        yield BlockAttributes(
            side=layout.sides[block_idx],
            zone=zones[block_idx],
            ancestors=layout.tags[element_idx],
            cues=layout.cues[element_idx],
            doubt=layout.doubts[element_idx],
            tag=elements[element_idx].tag,
            length=bisect((12, 40, 120, _SHORT_BLOCK_LENGTH), len(text)),
            links=bisect((0.01, 0.4, 0.8), block.link_share),
            is_sentence=is_sentence[block_idx],
            is_stock=len(text) < _SHORT_BLOCK_LENGTH
            and _BOILERPLATE_PATTERN.search(text.lower()) is not None,
            previous=contexts[block_idx],
            following=contexts[block_idx + 2],
        )


def _classify_zone(layout: Layout, block: Block) -> str:
    cues = layout.cues[block.element]
    if block.inset:
        return "inset"
    if is_boilerplate(cues):
        return "furniture"
    return (
        "doubtful" if layout.doubts[block.element] else "content" if cues else "plain"
    )


def feature_numbers(traits: BlockAttributes) -> list[int]:
    """Hash a block's feature names to sorted, distinct ids below ``N_FEATURES``."""
    return sorted(
        {zlib.crc32(name.encode()) % N_FEATURES for name in feature_names(traits)}
    )


def feature_names(traits: BlockAttributes) -> list[str]:
    """Return the names of a block's features.

    Text features are crossed with the block's zone, because a short line or a link is a different
    signal inside an article than outside it.
    """
    side = traits.side
    zone = traits.zone
    cues = traits.cues
    if zone == "inset":
        return [zone, *(f"inset {cue}" for cue in cues)]
    base_features = [
        "any",
        f"tag={traits.tag}",
        f"length={traits.length}",
        f"links={traits.links}",
        f"sentence={traits.is_sentence}",
        f"stock={traits.is_stock}",
    ]
    names = [
        zone,
        side,
        *(f"{side} {zone} {name}" for name in base_features),
        *(f"under {tag}" for tag in traits.ancestors),
        *(f"{zone} under {tag}" for tag in traits.ancestors),
        *(f"cue {cue}" for cue in cues),
        *(f"{side} {cue} {traits.tag}" for cue in cues),
    ]
    if zone != "furniture":
        names += [f"after {traits.previous}", f"before {traits.following}"]
    if zone == "doubtful":
        ambiguity_fields = traits.doubt._asdict().items()
        names += [
            f"{traits.doubt.reason} {field}={value}"
            for field, value in ambiguity_fields
        ]
    return names
