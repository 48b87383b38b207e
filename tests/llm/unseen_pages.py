"""Synthetic test pages that mimic common site builders. They are held out from all tuning."""

TITLE = "Night trains return to the northern line"
ONE = "After a pause of nine years, sleepers will run again from March, the operator said today."
TWO = "Tickets go on sale next week, and the first carriages are already being tested at night."
THIRD_PARAGRAPH = (
    "Local councils welcomed the plan but asked for one more stop in the hills."
)
SUBHEADING = "What changes"
COMMENT_TEXT = "This is wonderful news and I have already told all of my friends and family about it."
MENU_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/a>World</a><li><a href=/b>Sport</a></ul>"
)

ARTICLE_TEXT = "\n".join([TITLE, ONE, TWO, THIRD_PARAGRAPH])
ARTICLE_TEXT_WITH_SUBHEADING = "\n".join([TITLE, ONE, SUBHEADING, TWO, THIRD_PARAGRAPH])
PARAGRAPHS_HTML = f"<p>{ONE}</p><p>{TWO}</p><p>{THIRD_PARAGRAPH}</p>"

PAGES = {
    "blog_theme": (
        f"""<div id=page class=site><header id=masthead>{MENU_HTML}</header><div id=content>
        <main id=primary><article class="post type-post hentry"><header class=entry-header>
        <h1 class=entry-title>{TITLE}</h1><div class=entry-meta>Posted on 3 May</div></header>
        <div class=entry-content>{PARAGRAPHS_HTML}</div><footer class=entry-footer>Filed under rail</footer>
        </article><div class=comments-area><ol><li><p>{COMMENT_TEXT}</p></ol></div></main></div></div>""",
        ARTICLE_TEXT,
    ),
    "wiki": (
        f"""<div id=mw-navigation>{MENU_HTML}</div><div id=content class=mw-body><h1>{TITLE}</h1>
        <div id=bodyContent><div class=mw-parser-output><p>{ONE}</p><h2><span id=Legal_changes
        class=mw-headline>{SUBHEADING}</span></h2><p>{TWO}</p><p>{THIRD_PARAGRAPH}</p></div></div></div>""",
        ARTICLE_TEXT_WITH_SUBHEADING,
    ),
    "manual": (
        f"""<div class=wy-side-scroll>{MENU_HTML}</div><div role=main class=document><section id=top>
        <h1>{TITLE}</h1><p>{ONE}</p><section id=search-options><h2>{SUBHEADING}</h2><p>{TWO}</p>
        <p>{THIRD_PARAGRAPH}</p></section></section></div><footer>Built with care.</footer>""",
        ARTICLE_TEXT_WITH_SUBHEADING,
    ),
    "hashed_classes": (
        f"""<div id=root><div class=css-1a>{MENU_HTML}</div><div class=css-2b><div class=css-3c>
        <h1>{TITLE}</h1></div><div class=css-4d><p>{ONE}</p></div><div class=css-4d><p>{TWO}</p>
        </div><div class=css-4d><p>{THIRD_PARAGRAPH}</p></div></div><div class=css-9z>{MENU_HTML}</div></div>""",
        ARTICLE_TEXT,
    ),
    "utility_classes": (
        f"""<nav class="flex p-4">{MENU_HTML}</nav><main class="mx-auto"><h1 class="text-3xl">{TITLE}
        </h1><div class="prose mt-6">{PARAGRAPHS_HTML}</div><div class="mt-12 border-t"><h3>More stories</h3>
        {MENU_HTML}</div></main>""",
        ARTICLE_TEXT,
    ),
    "line_breaks_only": (
        f"""<table><tr><td width=120>{MENU_HTML}<td><h1>{TITLE}</h1><font>{ONE}<p>{TWO}<p>{THIRD_PARAGRAPH}</font>
        </table><center>Last updated 2003</center>""",
        ARTICLE_TEXT,
    ),
    "hosted_blog": (
        f"""<div class="main section" id=main><div class="widget Blog"><div class="post hentry">
        <h3 class="post-title entry-title">{TITLE}</h3><div class="post-body entry-content">{PARAGRAPHS_HTML}
        </div></div><div class=comments><p>{COMMENT_TEXT}</p></div></div></div>
        <div class="widget Profile"><p>{COMMENT_TEXT}</p></div>""",
        ARTICLE_TEXT,
    ),
    "adverts_between_parts": (
        f"""<article><h1>{TITLE}</h1><div class=story-part><p>{ONE}</p></div><div id=div-gpt-ad-1>
        Advertisement</div><div class=story-part><p>{TWO}</p><p>{THIRD_PARAGRAPH}</p></div>
        <div class=newsletter-box><p>{COMMENT_TEXT}</p></div></article>""",
        ARTICLE_TEXT,
    ),
    "web_components": (
        f"""<site-header>{MENU_HTML}</site-header><news-story><h1>{TITLE}</h1>{PARAGRAPHS_HTML}</news-story>
        <user-comments><p>{COMMENT_TEXT}</p></user-comments><site-footer>Imprint</site-footer>""",
        ARTICLE_TEXT,
    ),
    "replies_without_a_count": (
        f"""<div><h1>{TITLE}</h1>{PARAGRAPHS_HTML}<h3>Leave a reply</h3><div><b>Ann</b><p>{COMMENT_TEXT}</p></div>
        <div><b>Bo</b><p>{COMMENT_TEXT}</p></div></div>""",
        ARTICLE_TEXT,
    ),
    "headline_in_a_hero": (
        f"""<nav>{MENU_HTML}</nav><section class=hero><h1>{TITLE}</h1></section><div class=container>
        <div class=row><div class=col-8>{PARAGRAPHS_HTML}</div><div class=col-4><h4>About</h4>{MENU_HTML}</div>
        </div></div>""",
        ARTICLE_TEXT,
    ),
    "subscriber_body": (
        f"""<main><h1>{TITLE}</h1><p class=standfirst>{ONE}</p><div class="story-body paywall">
        <p>{TWO}</p><p>{THIRD_PARAGRAPH}</p></div><aside>{COMMENT_TEXT}</aside></main>""",
        ARTICLE_TEXT,
    ),
}
