"""Synthetic labelled pages for training an extractor until hand-labelled data is available.

Pages are generated at random from common article layouts: semantic tags, named containers, and
containers without meaningful names. Words are random, and boilerplate is as verbose as the article,
so the model learns structure rather than language. Some names are misleading, as on real pages:
sections have boilerplate-like ids, and page builders wrap everything in widgets.
"""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from tallycast.core.frames import create_local_df
from tallycast.llm.extraction.cues import AMBIGUOUS_WORDS

# Page part -> its semantic tag, followed by common class names.
_PAGE_PARTS = {
    "header": ("header", "header", "site-header", "masthead", "topbar"),
    "menu": ("nav", "menu", "navbar", "main-nav", "breadcrumbs"),
    "notice": (None, "cookie-banner", "notice", "consent", "modal"),
    "advert": (None, "ad", "advert", "sponsored", "promo-box"),
    "aside": ("aside", "sidebar", "related-posts", "widget", "share"),
    "form": ("form", "newsletter", "signup", "search"),
    "comments": (None, "comments", "comment-list", "discussion", "replies"),
    "credits": (None, "byline", "post-meta", "author"),
    "footer": ("footer", "footer", "site-footer", "copyright"),
    "main": ("main", "main", "content", "main-content"),
    "article": ("article", "post", "article", "story", "entry"),
    "body": (None, "entry-content", "article-body", "post-text"),
}
# Classes that describe an article body's state or mark it as built from widgets.
_STATE_CLASSES = ("paywall", "subscription-only", "ad-free", "share-enabled", "popular")
_WIDGET_CLASSES = ("builder-widget", "widget widget-text", "side-by-side")
_PASSAGE_TAGS = (
    "h2",
    "h3",
    "h4",
    "ul",
    "ol",
    "table",
    "blockquote",
    "figure",
    "pre",
    "div",
)
_BOILERPLATE_LINES = (
    "We use cookies.",
    "Subscribe",
    "Advertisement",
    "Read more",
    "Share this",
    "Reply",
    "© All rights reserved.",
    "Privacy policy",
    "Sign in",
    "3 comments",
)


def starter_pages(spark: SparkSession, n_pages: int = 1000, seed: int = 0) -> DataFrame:
    """Generate synthetic rows of ``html`` and ``main_text`` for ``fit_extractor``."""
    rng = random.Random(seed)
    pages = [_PageGenerator(rng).page() for _ in range(n_pages)]
    return create_local_df(spark, pages, "html string, main_text string")


class _PageGenerator:
    def __init__(self, chance: random.Random):
        self._chance = chance
        self._style = chance.choice(
            ["semantic", "semantic", "named", "named", "bare", "bare"]
        )
        self._main_lines: list[str] = []

    def page(self) -> dict[str, str]:
        top = self._some(self._notice, self._header, self._menu, self._advert)
        middle = self._some(self._menu, self._aside, share=0.2) + self._article()
        middle += self._some(
            self._advert, self._aside, self._comments, self._form, share=0.35
        )
        if self._often(0.5):
            middle = self._part("main", middle)
        bottom = self._some(
            self._aside, self._comments, self._advert, self._notice, share=0.25
        )
        body = top + middle + bottom + self._some(self._footer, share=0.85)
        if self._often(0.3):
            body = f'<div class="{self._chance.choice(["page", "has-sidebar"])}">{body}</div>'
        return {
            "html": f"<body>{body}</body>",
            "main_text": "\n".join(self._main_lines),
        }

    def _often(self, share: float) -> bool:
        return self._chance.random() < share

    def _some(self, *builders, share: float = 0.6) -> str:
        return "".join(build() for build in builders if self._often(share))

    def _many(self, build, max_count: int) -> str:
        return "".join(build() for _ in range(self._chance.randint(1, max_count)))

    def _words(self, max_words: int) -> str:
        lengths = self._chance.choices(
            range(2, 10), k=self._chance.randint(1, max_words)
        )
        return " ".join(
            "".join(self._chance.choices(string.ascii_lowercase, k=n)) for n in lengths
        )

    def _prose(self) -> str:
        return self._words(self._chance.choice([3, 12, 40, 80])) + "." * self._often(
            0.85
        )

    def _part(self, part: str, inner_html: str) -> str:
        tag, *names = _PAGE_PARTS[part]
        if self._style == "semantic" and tag:
            return f"<{tag}>{inner_html}</{tag}>"
        name = "" if self._style == "bare" else self._chance.choice(names)
        if name and self._often(0.3):
            container = self._chance.choice(["div", "div", "section"])
            return f'<{container} id="{name}">{inner_html}</{container}>'
        return f'<div class="{name}">{inner_html}</div>'

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(max_words)}</a>'

    def _links(self, max_words: int = 3) -> str:
        if self._often(0.3):
            return self._many(lambda: self._link(max_words) + " | ", 5)
        return f"<ul>{self._many(lambda: f'<li>{self._link(max_words)}</li>', 5)}</ul>"

    def _blurb(self) -> str:
        text = self._words(12) if self._style == "bare" else self._prose()
        text = f"{self._chance.choice(_BOILERPLATE_LINES) * self._often(0.4)} {text}"
        text += f" {self._link()}" * self._often(0.3)
        return f"<p>{text}</p>" if self._often(0.5) else text

    def _heading(self) -> str:
        tag = self._chance.choice(["h2", "h3", "h4"])
        return f"<{tag}>{self._words(4)}</{tag}>"

    def _header(self) -> str:
        site_name = f"<h1>{self._words(3)}</h1>" if self._often(0.25) else self._link()
        return self._part("header", site_name + self._some(self._blurb, self._menu))

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _notice(self) -> str:
        return self._part("notice", self._blurb())

    def _advert(self) -> str:
        return self._part("advert", self._blurb())

    def _form(self) -> str:
        return self._part(
            "form", f"{self._blurb()}<label>{self._words(2)}</label><input>"
        )

    def _footer(self) -> str:
        return self._part("footer", self._some(self._links) + self._blurb())

    def _item(self, inner_html: str) -> str:
        tag = "article" if self._style == "semantic" and self._often(0.5) else "div"
        return f"<{tag}>{inner_html}</{tag}>"

    def _aside(self) -> str:
        teasers = self._many(
            lambda: self._item(f"<h3>{self._link(8)}</h3>{self._blurb()}"), 3
        )
        inner_html = self._chance.choice([teasers, self._links(8), self._blurb()])
        return self._part("aside", self._some(self._heading) + inner_html)

    def _comments(self) -> str:
        has_count = self._often(0.4)

        def build_comment() -> str:
            text = (
                self._words(25)
                if self._style == "bare" and not has_count
                else self._prose()
            )
            body = (
                self._part("body", f"<p>{text}</p>")
                if self._often(0.3)
                else f"<p>{text}</p>"
            )
            return self._item(f"<b>{self._words(2)}</b>" * self._often(0.7) + body)

        heading = (
            self._some(self._heading) if self._often(0.7) else "<h2>Discussion</h2>"
        )
        if has_count:
            return self._part(
                "comments", "<h3>9 replies</h3>" + self._many(build_comment, 9)
            )
        return self._part(
            "comments", heading + build_comment() + self._many(build_comment, 3)
        )

    def _kept(self, tag: str, text: str) -> str:
        self._main_lines.append(text)
        first, *rest = text.split(" ", 2)
        if len(rest) == 2 and self._often(0.05):
            name = self._chance.choice(
                _PAGE_PARTS[self._chance.choice(["advert", "form"])][1:]
            )
            text = (
                f'{first} <span class="{name}">{self._words(8)}</span> {" ".join(rest)}'
            )
        elif len(rest) == 2 and self._often(0.05):
            name = self._chance.choice(
                ["author", "related-link", "alert", "code-comment", "legal"]
            )
            text = f'{first} <span class="{name}">{rest[0]}</span> {rest[1]}'
        elif self._often(0.12):
            start = self._chance.randrange(len(text))
            text = f'{text[:start]}<a href="/">{text[start : start + 40]}</a>{text[start + 40 :]}'
        return f"<{tag}>{text}</{tag}>"

    def _passage(self) -> str:
        tag = "p" if self._often(0.6) else self._chance.choice(_PASSAGE_TAGS)
        if tag in ("ul", "ol"):
            return f"<{tag}>{self._many(lambda: self._kept('li', self._words(12)), 4)}</{tag}>"
        if tag == "table":
            return f"<table><tr>{self._many(lambda: self._kept('td', self._words(3)), 4)}</table>"
        if tag == "blockquote" and self._often(0.5):
            return f"<blockquote>{self._kept('p', self._prose())}</blockquote>"
        if tag == "figure":
            return f"<figure><img>{self._kept('figcaption', self._words(12))}</figure>"
        if tag in ("h2", "h3", "h4"):
            return self._kept(tag, self._words(6))
        boilerplate_prefix = (
            f"{self._chance.choice(_BOILERPLATE_LINES)} " * self._often(0.04)
        )
        return self._kept(tag, boilerplate_prefix + self._prose())

    def _section(self) -> str:
        if self._style == "bare":
            lead = self._kept("p", f"{self._words(60)} {self._words(60)}.")
            return lead + self._many(self._passage, 4)
        if self._often(0.2):
            return self._anchored_section() + self._some(
                self._anchored_furniture, share=0.3
            )
        passages = self._many(self._passage, 4)
        passages = f"<section>{passages}</section>" if self._often(0.15) else passages
        boilerplate = self._some(
            self._advert, self._aside, self._form, self._notice, share=0.06
        )
        return passages + boilerplate

    def _anchored_section(self) -> str:
        """Generate a content section whose topic id contains an ambiguous boilerplate keyword."""
        title = [self._chance.choice(sorted(AMBIGUOUS_WORDS))] + [
            self._words(1)
        ] * self._often(0.6)
        anchor = "-".join(title)
        tag = self._chance.choice(["section", "section", "div", "h2"])
        title = title if self._often(0.7) else [self._words(4)]
        heading = (
            self._kept("h2", " ".join(title))
            if tag != "section" or self._often(0.7)
            else ""
        )
        passages = self._many(self._passage, 3)
        if tag == "h2":
            return heading.replace("<h2>", f'<h2 id="{anchor}">') + passages
        return f'<{tag} id="{anchor}">{heading}{passages}</{tag}>'

    def _anchored_furniture(self) -> str:
        """Generate boilerplate links or comments with an ambiguous keyword as the id and title."""

        def build_comment() -> str:
            return f"<div><b>{self._words(2)}</b><p>{self._prose()}</p></div>"

        if self._often(0.5):
            title = self._chance.choice(
                ["related", "share", "social", "tags", "popular", "menu"]
            )
            inner_html = self._links(8)
        else:
            title = self._chance.choice(["discussion", "responses"])
            inner_html = self._many(build_comment, 4)
        tag = self._chance.choice(["section", "div"])
        heading = f"<h2>{title}</h2>"
        return f'<{tag} id="{title}">{heading * self._often(0.7)}{inner_html}</{tag}>'

    def _article(self) -> str:
        has_cues = self._style != "bare"
        headline = self._words(10) + "." * self._often(0.2)
        header = self._kept("h1", headline) if self._often(0.9) else ""
        header += self._part("credits", self._blurb()) * (has_cues and self._often(0.3))
        header = (
            self._part("header", header) if has_cues and self._often(0.25) else header
        )
        if not has_cues and self._often(0.4):
            parts = [
                header,
                *(self._section() for _ in range(self._chance.randint(2, 3))),
            ]
            parts[:2] = ["".join(parts[:2])] if self._often(0.4) else parts[:2]
            return "".join(f"<div>{part}</div>" for part in parts)
        if has_cues and self._often(0.1):
            name, parts = self._chance.choice(_WIDGET_CLASSES), [
                header,
                self._passage(),
                self._passage(),
            ]
            return self._part(
                "article", "".join(f'<div class="{name}">{p}</div>' for p in parts)
            )
        body = self._many(self._section, 3)
        if has_cues and self._often(0.1):
            body = f'<div class="entry-content {self._chance.choice(_STATE_CLASSES)}">{body}</div>'
        elif self._often(0.4):
            body = self._part("body", body)
        footer = self._some(
            self._aside, self._footer, self._comments, share=0.15 * has_cues
        )
        footer += self._some(self._anchored_furniture, share=0.15 * has_cues)
        return self._part("article", header + body + footer)
