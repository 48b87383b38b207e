"""Main text extraction tests on synthetic pages with layouts not seen in training."""

from itertools import product
from zlib import crc32

import numpy as np
import pytest

from tallycast.llm.common.chain import ChainField
from tallycast.llm.extraction import extract_main_text, fit_extractor, starter_pages
from tallycast.llm.extraction.blocks import joined_text, parse_blocks
from tallycast.llm.extraction.features import get_block_attributes, feature_names
from tests.helpers import assert_rows, make_df
from tests.llm import unseen_pages
from tests.llm.corpus import add_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
FIRST_PARAGRAPH = "The river rose overnight and by dawn had covered the lower meadows, residents said."
SECOND_PARAGRAPH = "Engineers expect the water to fall by Friday, though the footbridge will stay closed."
COMMENT_TEXT = "I have lived here for forty years and I never saw anything like it in all that time."
ARTICLE_TEXT = f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/n">News</a></ul>'
BODY_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
COMMENTS_HTML = f"<div id=comments>{f'<p>{COMMENT_TEXT}</p>' * 9}</div>"
TEASER_HTML = (
    f'<article><h3><a href="/o">Other news</a></h3><p>{COMMENT_TEXT}</p></article>'
)

LAYOUTS = {
    "semantic": f"""<header><h1>The Herald</h1></header><nav>{MENU_HTML}</nav><main><article><header>
        <h1>Flood</h1></header><p>{FIRST_PARAGRAPH}<aside>{COMMENT_TEXT}</aside><p>{SECOND_PARAGRAPH}</article>
        <section id=comments><article><p>{COMMENT_TEXT * 9}</p></article></section></main>
        <footer><p>{COMMENT_TEXT}</p></footer>""",
    "named": f"""<body class="has-sidebar"><div id="cookieNotice">{COMMENT_TEXT}</div>
        <div class="top-nav">{MENU_HTML}</div><div class="post"><h1>Flood</h1><div class="post-body">
        <p>{FIRST_PARAGRAPH}</p><div class="ad-slot">{COMMENT_TEXT}</div><p>{SECOND_PARAGRAPH}</p></div></div>
        <div class="sidebar"><p>{COMMENT_TEXT}</p></div><form><p>{COMMENT_TEXT}</p></form>""",
    "roles": f"""<div role=banner>{COMMENT_TEXT}</div><div role=navigation>{MENU_HTML}</div><div role=main>
        <h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div><div role=contentinfo>{COMMENT_TEXT}</div>""",
    "unnamed": f"""<div class=x1>{MENU_HTML}</div><div class=x2><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>
        <p>{SECOND_PARAGRAPH}</p></div><div class=x3><div><b>Ann</b><p>{COMMENT_TEXT}</p></div></div>
        <div class=x4>&copy; The Herald</div>""",
    "table": f"""<table><tr><td>{MENU_HTML}<td><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}
        <tr><td><a href="/i">Imprint</a></table>""",
    "wrapped_in_a_form": f"""<form id=page><nav>{MENU_HTML}</nav><div class=story><h1>Flood</h1>
        <p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div></form>""",
    "form_outweighed_by_comments": f"<form><div class=story>{BODY_HTML}</div></form>{COMMENTS_HTML}",
    "article_named_like_furniture": f'<article class="post author-ann">{BODY_HTML}</article>{COMMENTS_HTML}',
    "wrapper_named_like_furniture": f"""<div class="content-sidebar-wrap"><main>{BODY_HTML}</main>
        <aside>{COMMENT_TEXT}</aside></div>{COMMENTS_HTML}""",
    "comments_as_inner_articles": f"""<article>{BODY_HTML}<section><h2>Your views</h2>
        <article><p>{COMMENT_TEXT}</p></article><article><p>{COMMENT_TEXT}</p></article></section></article>""",
    "teasers": f"<main><article>{BODY_HTML}</article><div><h2>More</h2>{TEASER_HTML * 2}</div></main>",
    "entries_as_inner_articles": f"""<article><h1>Flood</h1><article><p>{FIRST_PARAGRAPH}</p></article>
        <article><p>{SECOND_PARAGRAPH}</p></article></article>""",
    "names_in_one_word": f"""<div id=maincontent>{BODY_HTML}<div class=adslot>{COMMENT_TEXT}</div>
        <div class=usercomments><p>{COMMENT_TEXT}</p></div></div><div id=pagefooter>{COMMENT_TEXT}</div>""",
    "aria_labels": f"""<main aria-label="Flood on the west side">{BODY_HTML}
        <section aria-label="Reader comments"><p>{COMMENT_TEXT}</p></section></main>""",
    "styling_classes": f"""<div class="text-sm"><p>{COMMENT_TEXT}</p></div><div><h1>Flood</h1>
        <p class="margin-bottom">{FIRST_PARAGRAPH}</p><p class="border-bottom">{SECOND_PARAGRAPH}</p></div>""",
    "german_names": f"""<div id=inhalt>{BODY_HTML}<div class=werbung>{COMMENT_TEXT}</div>
        <div id=kommentare><p>{COMMENT_TEXT}</p></div></div>""",
    "page_builder": f"""<nav>{MENU_HTML}</nav><main><div class="elementor-widget-container">
        <h1>Flood</h1></div><div class="elementor-widget-container"><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>
        </div></main><div class=widget><p>{COMMENT_TEXT}</p></div>""",
    "body_with_a_state": f"""<article><h1>Flood</h1><div class="article-body paywall">
        <p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div><div class=paywall>Subscribe now.</div></article>""",
    "spread_over_siblings": f"""<div class=q1>{MENU_HTML}</div><div class=q2><h1>Flood</h1></div>
        <div class=q3><p>{FIRST_PARAGRAPH}</p></div><div class=q4><p>{SECOND_PARAGRAPH}</p></div>
        <div class=q5>&copy; The Herald</div>""",
    "counted_comments": f"""<div>{BODY_HTML}</div>
        <div><h3>12 Comments</h3>{f"<p>{COMMENT_TEXT}</p>" * 12}</div>""",
    "advert_in_a_paragraph": f"""<article><h1>Flood</h1><p>{FIRST_PARAGRAPH[:15]}<span class="advert">Buy
        <b>boots</b>!</span> {FIRST_PARAGRAPH[15:]}</p><p>{SECOND_PARAGRAPH}</p></article>""",
    "named_and_custom_inline_elements": f"""<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>
        <p><span class=author>Engineers</span>{SECOND_PARAGRAPH[9:38]}<relative-time>Friday</relative-time>\
{SECOND_PARAGRAPH[44:]}</p></article>""",
}
# Article sections whose ids resemble those of boilerplate elements.
SECTIONS = {
    "Discussion": '<section id="discussion"><h2>{}</h2><p>{}</p></section>',
    "Side effects": '<section id="side-effects"><h2>{}</h2><p>{}</p></section>',
    "What it means": '<section id="social-impact"><h2>{}</h2><p>{}</p></section>',
    "Related work": '<h2 id="related-work">{}</h2><p>{}</p>',
}


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(starter_pages(spark))


def run_extraction(spark, extractor, html_pages):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, None, html) for page_id, html in enumerate(html_pages)],
    )
    return [
        row.text
        for row in extract_main_text(pages_df, extractor).orderBy("page_id").collect()
    ]


def test_extracts_article_from_every_layout(spark, extractor):
    actual = dict(zip(LAYOUTS, run_extraction(spark, extractor, LAYOUTS.values())))
    assert actual == dict.fromkeys(LAYOUTS, ARTICLE_TEXT)


def test_distinguishes_article_section_from_boilerplate_with_same_name(
    spark, extractor
):
    comment_html = f"<div><b>Ann</b><p>{COMMENT_TEXT}</p></div>"
    boilerplate = f"""<section id=discussion><h2>Discussion</h2>{comment_html * 3}</section>
        <div id=related><h2>Related</h2>{MENU_HTML}</div>"""
    html_pages = [
        f"<article>{BODY_HTML}{section.format(title, FIRST_PARAGRAPH)}</article>{boilerplate}"
        for title, section in SECTIONS.items()
    ]
    assert run_extraction(spark, extractor, html_pages) == [
        f"{ARTICLE_TEXT}\n{title}\n{FIRST_PARAGRAPH}" for title in SECTIONS
    ]


def test_unseen_site_builders_mostly_match_exactly_and_keep_all_paragraphs(
    spark, extractor
):
    html_pages, expected = zip(*unseen_pages.PAGES.values())
    actual = run_extraction(spark, extractor, html_pages)
    assert sum(map(str.__eq__, actual, expected)) >= 9
    paragraphs = {unseen_pages.ONE, unseen_pages.TWO, unseen_pages.THIRD_PARAGRAPH}
    assert all(paragraphs <= set(text.split("\n")) for text in actual)


def test_held_out_pages_are_mostly_extracted_exactly(spark, extractor):
    rows = extract_main_text(starter_pages(spark, 200, seed=99), extractor).collect()
    assert sum(row.text == row.main_text for row in rows) >= 185


def test_training_labels_determine_extracted_text(spark):
    def make_page(n):
        return f"<article><p>Story {n}.</p></article><aside><p>Recipe {n}.</p></aside>"

    training_rows = [(make_page(n), f"Recipe {n}.") for n in range(20)] + [
        (None, "x"),
        ("<p>x", None),
    ]
    recipe_extractor = fit_extractor(
        make_df(spark, "html string, main_text string", training_rows)
    )
    assert run_extraction(spark, recipe_extractor, [make_page(99)]) == ["Recipe 99."]
    untrained_extractor = fit_extractor(
        make_df(spark, "html string, main_text string", [])
    )
    assert run_extraction(spark, untrained_extractor, [make_page(99)]) == [""]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a\n &amp;amp; <b>b</b>c&#x1F600;<br>d</p>e", ["a &amp; bc😀 d", "e"]),
        (
            '<script>x="</p>"</script><style>p{}</style><title>t</title><!-- <p>c -->a',
            ["a"],
        ),
        (
            "<p hidden>a<p>b<span style='display: none'>c</span><button>d</button>",
            ["b"],
        ),
        (
            "<p><b>a<p>b</b></i></div><![if x]>c<p>1 < 2 <a hre",
            ["a", "b", "c", "1 < 2"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
)
def test_parse_blocks_handles_malformed_html(html, blocks):
    assert [block.text for block in parse_blocks(html)[1]] == blocks


@pytest.mark.parametrize("repeated", ["<li>a</li>", "</b>a<hr>"])
def test_parse_blocks_handles_deeply_nested_html(repeated):
    html = "<b>" * 50_000 + "<div>" * 50_000 + repeated * 50_000
    assert [block.text for block in parse_blocks(html)[1]] == ["a"] * 50_000


def test_handles_edge_case_pages(spark, extractor):
    long_html = "<article>" + f"<p>{FIRST_PARAGRAPH} 𝒜</p>" * 15_000
    rows = [
        (1, None, None),
        (None, "u", ""),
        (3, "u", f"<nav>{MENU_HTML}</nav>"),
        (4, "u", long_html),
    ]
    rows += [(5, "u", LAYOUTS["named"])] * 2
    pages_df = add_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows)).selectExpr(
        "*", "7 AS TEXT"
    )
    result_df = extract_main_text(pages_df, extractor)
    expected = [
        (1, 0),
        (None, 0),
        (3, 0),
        (4, (len(FIRST_PARAGRAPH) + 3) * 15_000 - 1),
        *[(5, len(ARTICLE_TEXT))] * 2,
    ]
    assert_rows(
        result_df.filter("length(text) = n_chars").select("page_id", "n_chars"),
        expected,
    )
    assert extract_main_text(pages_df.limit(0), extractor).collect() == []


def brute_force_extraction(html, crf):
    elements, blocks = parse_blocks(html)
    logits = [
        crf.weights[
            list({crc32(name.encode()) % len(crf.weights) for name in names})
        ].sum()
        for names in map(feature_names, get_block_attributes(elements, blocks))
    ]
    paths = np.array(list(product([0, 1], repeat=len(blocks))))
    path_scores = paths @ logits + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(
        axis=1
    )
    return joined_text(blocks, paths[path_scores.argmax()])


@pytest.mark.parametrize("noise", [0, 2])
def test_extraction_matches_brute_force_decoding(spark, extractor, noise):
    """Noisy weights make block scores ambiguous, so neighbouring labels determine the result."""
    rng = np.random.default_rng(0)
    crf = ChainField(
        rng.normal(extractor.weights, noise),
        extractor.transitions + 3 * noise * np.eye(2),
    )
    pages_df = make_df(spark, "name string, html string", list(LAYOUTS.items()))
    expected = [
        (name, brute_force_extraction(html, crf)) for name, html in LAYOUTS.items()
    ]
    assert_rows(extract_main_text(pages_df, crf).select("name", "text"), expected)
