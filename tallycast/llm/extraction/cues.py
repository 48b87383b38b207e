"""Detect and rank cues: tags and names that indicate which page part an element represents."""

import re
from typing import NamedTuple

# The tags, and the keywords in class names, ids and roles, that indicate each page part.
TAG_CUES = {
    "article": "content",
    "main": "content",
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "aside",
    "dialog": "notice",
    "form": "form",
}
_NAME_CUES = {
    "comments": "comentario comentarios comment commentaire commentaires commentlist comments "
    "discussion disqus kommentar kommentare replies reply respond responses",
    "advert": "ad adbox ads adsbygoogle adslot adunit adv advert advertisement advertising adverts "
    "anzeige promo publicidad publicite sponsor sponsored werbung",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice paywall popup",
    "form": "form login newsletter search signup subscribe subscription",
    "aside": "aside complementary popular rail recommended related share sharing side sidebar "
    "social tags teaser trending widget widgets",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination "
    "skip toolbar",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "credits": "author byline dateline meta",
    "header": "banner head header logo masthead topbar",
    "content": "article artikel body contenido content contenu entry inhalt main post story text",
}
# Keywords that could equally describe an article's topic.
AMBIGUOUS_WORDS = frozenset(
    "advertising alert author bottom consent cookies copyright discussion foot form head legal "
    "menu navigation popular rail recommended related responses search share sharing side social "
    "tags widget widgets".split()
)

_WORD_TO_PAGE_PART = {
    word: part for part, words in _NAME_CUES.items() for word in words.split()
}
_PRECEDENCE = list(_NAME_CUES)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Suffixes that are often appended without a separator, as in "pagefooter".
_SUFFIX_PATTERN = re.compile(
    r"(?=(?:comments|content|footer|menu|nav|sidebar|widget)\b)"
)
# Modifiers like "has-sidebar" or "margin-bottom" describe an element without identifying its role.
_MODIFIER_PATTERN = re.compile(
    r"\b(?:align|border|category|has|margin|no|padding|tag|text|with|without)[-_]\S*"
)
ROOT_TAGS = ("", "html", "body")


class Cue(NamedTuple):
    """A page ``part``, the ``word`` that indicates it, and its source (tag, class, id or heading).

    A cue is ``qualified`` if the name also has an unrecognised word, as in "side-effects", and
    ``contested`` if another of the element's names indicates content.
    """

    part: str
    word: str
    source: str
    qualified: bool = False
    contested: bool = False


def get_element_cue(tag: str, classes: str, element_id: str) -> Cue | None:
    """Return the strongest cue, preferring boilerplate over content, then unambiguous words."""
    tag_cue = Cue(TAG_CUES[tag], f"<{tag}>", "tag") if tag in TAG_CUES else None
    is_named = (classes or element_id or "-" in tag) and tag not in ROOT_TAGS
    if not is_named or tag_cue and tag_cue.part != "content":
        return tag_cue
    names = [(name, "class") for name in classes.split() + [tag] * ("-" in tag)]
    cues = [
        cue
        for name in [*names, (element_id, "id")]
        if name[0] and (cue := _get_name_cue(*name))
    ]
    if not cues:
        return tag_cue
    return min(cues, key=_cue_priority)._replace(
        contested=any(cue.part == "content" for cue in cues)
    )


def get_heading_cue(text: str) -> Cue | None:
    """Return a comments cue if the heading is a comment count, such as "12 Comments"."""
    match = re.fullmatch(
        r"\d+ (\w+)(?: (?:on|to) [\"“].*)?|(\w+) \(?\d+\)?", text.lower()
    )
    word = match and (match[1] or match[2])
    return (
        Cue("comments", word, "heading")
        if _WORD_TO_PAGE_PART.get(word) == "comments"
        else None
    )


def _get_name_cue(name: str, source: str) -> Cue | None:
    words = set(
        map(
            str.lower,
            _NAME_WORD_PATTERN.findall(
                _SUFFIX_PATTERN.sub(" ", _MODIFIER_PATTERN.sub("", name))
            ),
        )
    )
    keywords = sorted(words & _WORD_TO_PAGE_PART.keys())
    cues = [
        Cue(_WORD_TO_PAGE_PART[word], word, source, len(keywords) < len(words))
        for word in keywords
    ]
    return min(cues, key=_cue_priority, default=None)


def _cue_priority(cue: Cue) -> tuple:
    return (
        cue.part == "content",
        cue.word in AMBIGUOUS_WORDS,
        _PRECEDENCE.index(cue.part),
    )
