"""Infer a page's layout from its markup. The results are heuristics weighted by the trained CRF."""

from bisect import bisect
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tallycast.llm.extraction.blocks import Block, Element
from tallycast.llm.extraction.cues import (
    AMBIGUOUS_WORDS,
    TAG_CUES,
    ROOT_TAGS,
    get_heading_cue,
)

# Ancestor tags that are informative on their own.
_SEMANTIC_TAGS = frozenset([*TAG_CUES, "blockquote", "figure", "ol", "table", "ul"])
_CONTAINER_TAGS = ("article", "main", "div", "section", "td", "body")
_SUBHEADING_TAGS = ("h2", "h3", "h4", "h5", "h6")


class BoilerplateAmbiguity(NamedTuple):
    """Why an element with a boilerplate cue may be part of the article, and what it contains.

    ``reason`` is ``contested`` if another of its names indicates content, ``anchor`` if its id has
    an ambiguous word, or ``all there is`` if the marked content has no prose outside boilerplate.
    ``depth`` is the bucketed mean depth of its prose, relative to the element.
    """

    reason: str
    part: str
    source: str
    qualified: bool
    tag: str
    in_content: bool
    is_in_own_heading: bool
    depth: int
    links: int
    outweighs_open_prose: bool


@dataclass(frozen=True)
class Layout:
    """Layout annotations for a page's elements and blocks.

    Per element, ``tags`` and ``cues`` hold the semantic tags and unambiguous cues of the element
    and its ancestors, and ``doubts`` holds the nearest ambiguity among them.

    Per block, ``sides`` gives the position relative to the most likely article: ``before`` it, in
    a ``lead`` starting at a headline outside the core, in its ``core``, in a ``sequel`` (a
    continuation with the same container structure), or ``after`` it.
    """

    tags: list[frozenset[str]]
    cues: list[frozenset[str]]
    doubts: list[BoilerplateAmbiguity | None]
    sides: list[str]

    @classmethod
    def of(cls, elements: list[Element], blocks: list[Block]) -> "Layout":
        tree = _PageTree(elements, blocks)
        cues = [element.cue and element.cue.part for element in elements]
        tags = [
            element.tag if element.tag in _SEMANTIC_TAGS else None
            for element in elements
        ]
        for idx in tree.counted_replies():
            cues[idx] = "comments"
        for idx in tree.wrappers(cues):
            if cues[idx] != "content":
                cues[idx] = tags[idx] = None
        for idx in tree.lesser_articles(cues):
            cues[idx] = "aside"
        ambiguity_by_idx = dict(tree.doubts(cues))
        ambiguities = [None]
        for idx, element in enumerate(elements[1:], 1):
            ambiguities.append(ambiguity_by_idx.get(idx) or ambiguities[element.parent])
        for idx, ambiguity in ambiguity_by_idx.items():
            cues[idx] = "content" if ambiguity.reason == "contested" else None
        inherited = tree.inherited(cues)
        return cls(
            tree.inherited(tags),
            inherited,
            ambiguities,
            tree.sides(inherited, ambiguities),
        )


def is_boilerplate(cues: frozenset[str]) -> bool:
    """Return whether any cue indicates something other than content."""
    return bool(cues - {"content"})


def _prose(block: Block) -> float:
    return 0 if block.inset else len(block.text) * (1 - block.link_share)


class _PageTree:
    """A page's element tree, with aggregates over each subtree."""

    def __init__(self, elements: list[Element], blocks: list[Block]):
        self._elements, self._blocks = elements, blocks
        self._n_blocks = self._totals(1 for _ in blocks)
        self._headlines = self._totals(
            elements[block.element].tag == "h1" for block in blocks
        )

    def inherited(self, labels: list[str | None]) -> list[frozenset[str]]:
        """Return, for each element, the set of labels on it and its ancestors."""
        result = [frozenset()]
        for element, label in zip(self._elements[1:], labels[1:]):
            result.append(
                result[element.parent] | {label} if label else result[element.parent]
            )
        return result

    def wrappers(self, cues: list[str | None]) -> list[int]:
        """Return the indices of article wrappers, which are not boilerplate regardless of name.

        A wrapper contains either a headline and most of the page, or marked content that has a
        headline and more prose than the page has outside boilerplate.
        """
        sizes = self._totals(len(block.text) for block in self._blocks)
        counts = self._n_blocks
        with_h1 = [
            idx for idx, n_headlines in enumerate(self._headlines) if n_headlines
        ]
        large = [
            idx
            for idx in with_h1
            if sizes[idx] > sizes[0] / 2 and counts[idx] > counts[0] / 2
        ]
        prose = self._totals(map(_prose, self._blocks))
        candidates = [
            idx
            for idx in with_h1
            if "content" in (cues[idx], TAG_CUES.get(self._elements[idx].tag))
        ]
        best = max(reversed(candidates), key=prose.__getitem__, default=0)
        return large + (
            self._lineage(best) if prose[best] > self._open_prose(cues)[0] else []
        )

    def lesser_articles(self, cues: list[str | None]) -> list[int]:
        """Return the indices of secondary ``article`` elements (unmarked comments and teasers).

        These sit beside or inside the main article, which has the headline. A parent containing
        only secondary articles and one subheading is also included.
        """
        articles = [
            idx
            for idx, element in enumerate(self._elements)
            if element.tag == "article"
        ]
        if len(articles) < 2:
            return []
        prose = self._open_prose(cues)
        main = max(
            reversed(articles), key=lambda idx: prose[idx] * bool(self._headlines[idx])
        )
        if not (prose[main] and self._headlines[main]):
            return []
        secondary = {idx for idx in articles if cues[idx] == "content"} - set(
            self._lineage(main)
        )
        in_secondary = self.inherited(
            ["lesser" * (idx in secondary) for idx in range(len(cues))]
        )
        tags = [
            None if in_secondary[block.element] else self._elements[block.element].tag
            for block in self._blocks
        ]
        n_other = self._totals(tag is not None for tag in tags)
        if n_other[main] == self._headlines[main]:
            return []  # The nested articles make up the main article's entire body.
        n_subheadings = self._totals(tag in _SUBHEADING_TAGS for tag in tags)
        parents = {self._elements[idx].parent for idx in secondary}
        return [
            *secondary,
            *(idx for idx in parents if n_other[idx] == n_subheadings[idx] == 1),
        ]

    def counted_replies(self) -> list[int]:
        """Return the indices of headings like "12 Comments" and their following siblings.

        A wrapper that contains only the heading is treated as the heading.
        """
        elements, starts = self._elements, {}
        for block in self._blocks:
            if elements[block.element].tag in _SUBHEADING_TAGS and get_heading_cue(
                block.text
            ):
                idx = block.element
                while (
                    elements[idx].parent and self._n_blocks[elements[idx].parent] == 1
                ):
                    idx = elements[idx].parent
                starts.setdefault(elements[idx].parent, idx)
        return [
            idx
            for idx, element in enumerate(elements)
            if idx >= starts.get(element.parent, idx + 1)
        ]

    def doubts(
        self, cues: list[str | None]
    ) -> Iterator[tuple[int, BoilerplateAmbiguity]]:
        """Yield (index, ambiguity) for elements whose boilerplate cue may be a false positive."""
        elements, blocks = self._elements, self._blocks
        weak_cues = {
            idx: cue
            for idx, element in enumerate(elements)
            if (cue := element.cue) and cue.part == cues[idx] != "content"
            if cue.contested or cue.word in AMBIGUOUS_WORDS
        }
        if not weak_cues:
            return
        inherited = self.inherited(cues)
        body_sizes = [
            _prose(block) * (elements[block.element].tag[0] != "h") for block in blocks
        ]
        prose = self._totals(body_sizes)
        sizes = self._totals(len(block.text) for block in blocks)
        non_link_sizes = self._totals(map(_prose, blocks))
        content_mask = [inherited[block.element] == {"content"} for block in blocks]
        content_prose = sum(
            size for size, is_content in zip(body_sizes, content_mask) if is_content
        )
        prose_by_word = Counter()
        for idx, cue in weak_cues.items():
            prose_by_word[cue.word] += prose[idx] * (
                inherited[elements[idx].parent] == {"content"}
            )
        top_word = max(prose_by_word, key=prose_by_word.get)
        depths = self._prose_depths(body_sizes, prose)
        headings = self._opening_headings()

        for idx, cue in weak_cues.items():
            in_content = "content" in inherited[elements[idx].parent]
            reasons = {
                "contested": cue.contested
                and cue.part != "comments"
                and prose[idx] > content_prose,
                "all there is": in_content
                and not content_prose
                and cue.word == top_word,
                "anchor": cue.source == "id" and cue.word in AMBIGUOUS_WORDS,
            }
            if sizes[idx] and any(reasons.values()):
                tag = (
                    "heading"
                    if elements[idx].tag in _SUBHEADING_TAGS
                    else elements[idx].tag
                )
                yield idx, BoilerplateAmbiguity(
                    max(reasons, key=reasons.get),
                    cue.part,
                    cue.source,
                    cue.qualified,
                    tag,
                    in_content,
                    is_in_own_heading=cue.word in headings[idx].lower(),
                    depth=bisect((1.5, 2.5), depths[idx]),
                    links=bisect((0.1, 0.4), 1 - non_link_sizes[idx] / sizes[idx]),
                    outweighs_open_prose=prose[idx] > content_prose,
                )

    def sides(
        self, cues: list[frozenset[str]], ambiguities: list[BoilerplateAmbiguity | None]
    ) -> list[str]:
        """Return each block's position relative to the article core."""
        elements, blocks = self._elements, self._blocks
        in_boilerplate = [is_boilerplate(cues[block.element]) for block in blocks]
        is_anchored = [
            getattr(ambiguities[block.element], "reason", "") == "anchor"
            for block in blocks
        ]
        in_core = self._core(cues, map(max, in_boilerplate, is_anchored))
        core_indices = [
            idx for idx, block in enumerate(blocks) if in_core[block.element]
        ]
        if not core_indices:
            return ["after"] * len(blocks)
        start, end = core_indices[0], core_indices[-1] + 1
        sides = (
            ["before"] * start
            + ["core"] * (end - start)
            + ["after"] * (len(blocks) - end)
        )

        headlines = [
            idx for idx in range(end) if elements[blocks[idx].element].tag == "h1"
        ]
        if headlines and headlines[-1] < start and not in_boilerplate[headlines[-1]]:
            sides[headlines[-1] : start] = ["lead"] * (start - headlines[-1])
        paths = self._container_paths()
        core_paths = {
            paths[blocks[idx].element]
            for idx in core_indices
            if not in_boilerplate[idx]
        }
        for idx in range(end, len(blocks)):
            if not in_boilerplate[idx]:
                if paths[blocks[idx].element] not in core_paths:
                    break
                sides[idx] = "sequel"
        return sides

    def _core(
        self, cues: list[frozenset[str]], is_ignored: Iterable[bool]
    ) -> list[bool]:
        """Return an element mask for the subtree whose root's children contain the most prose.

        The subtree is expanded to an enclosing ``article``, or to the wrapper that includes its
        headline. Prose marked as content takes precedence over all other prose.
        """
        elements = self._elements
        blocks = self._blocks
        headlines = self._headlines
        prose = [
            0 if ignored else _prose(block)
            for block, ignored in zip(blocks, is_ignored)
        ]
        content_prose = [
            size * bool(cues[block.element]) for block, size in zip(blocks, prose)
        ]
        scores = [0.0] * len(elements)
        for block, size in zip(blocks, content_prose if any(content_prose) else prose):
            owner = elements[block.element]
            scores[
                block.element if owner.tag in _CONTAINER_TAGS else owner.parent
            ] += size
        best = max(
            range(len(elements)),
            key=lambda idx: scores[idx] * (3 if headlines[idx] else 1),
        )

        ancestors = self._lineage(best)
        with_h1 = [
            idx
            for idx in ancestors[:3]
            if headlines[idx] and elements[idx].tag not in ROOT_TAGS
        ]
        root = next(
            (idx for idx in ancestors if elements[idx].tag == "article"),
            (*with_h1, best)[0],
        )
        in_core = [root == 0]
        for idx, element in enumerate(elements[1:], 1):
            in_core.append(idx == root or in_core[element.parent])
        return in_core

    def _container_paths(self) -> list[int]:
        """Return, for each element, an id for its path of container tags from the root."""
        path_ids, paths = {}, [0]
        for element in self._elements[1:]:
            parent_path = paths[element.parent]
            is_container = element.tag in _CONTAINER_TAGS
            key = parent_path, element.tag
            paths.append(
                path_ids.setdefault(key, len(path_ids) + 1)
                if is_container
                else parent_path
            )
        return paths

    def _prose_depths(self, sizes: list[float], totals: list[float]) -> list[float]:
        """Return the length-weighted mean depth of each element's prose, relative to it."""
        depths = [0]
        for element in self._elements[1:]:
            depths.append(depths[element.parent] + 1)
        weighted_sums = self._totals(
            size * depths[block.element] for block, size in zip(self._blocks, sizes)
        )
        return [
            weighted / (total or 1) - depth
            for weighted, total, depth in zip(weighted_sums, totals, depths)
        ]

    def _opening_headings(self) -> list[str]:
        """Return the text of each element's first block if it is a subheading, otherwise ""."""
        headings: list[str | None] = [None] * len(self._elements)
        for block in self._blocks:
            idx = block.element
            heading = block.text * (self._elements[idx].tag in _SUBHEADING_TAGS)
            while headings[idx] is None:
                headings[idx], idx = heading, self._elements[idx].parent
        return [heading or "" for heading in headings]

    def _open_prose(self, cues: list[str | None]) -> list[float]:
        """Return the length of non-boilerplate prose in each element's subtree."""
        in_boilerplate = [
            is_boilerplate(element_cues) for element_cues in self.inherited(cues)
        ]
        return self._totals(
            0 if in_boilerplate[block.element] else _prose(block)
            for block in self._blocks
        )

    def _lineage(self, idx: int) -> list[int]:
        """Return the indices of an element and its ancestors, innermost first."""
        ancestors = [idx]
        while ancestors[-1]:
            ancestors.append(self._elements[ancestors[-1]].parent)
        return ancestors

    def _totals(self, values: Iterable[float]) -> list[float]:
        """Sum per-block values over each element's subtree."""
        totals = [0.0] * len(self._elements)
        for block, value in zip(self._blocks, values):
            totals[block.element] += value
        for idx in range(len(totals) - 1, 0, -1):
            totals[self._elements[idx].parent] += totals[idx]
        return totals
