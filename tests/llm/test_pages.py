"""Tests for main text extraction from HTML pages built around a known article. All text is synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomtide.llm import queries
from roomtide.llm.pages.line_blocks import (
    extract_main_text,
    main_text,
    surges_and_dives,
)
from tests.llm.corpora import (
    sort_rows,
    random_text,
    collect_sorted_tuples,
    add_clashing_columns,
)

TITLE = random_text(0, 6)
PARAGRAPHS = [
    random_text(1, 60),
    "Short one.",
    random_text(2, 35),
    random_text(3, 80),
    "The end.",
]
MENU = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{random_text(n, 2)}</a>" for n in range(10, 18))
    + "</ul>"
)
LINK_ROW = " | ".join(f"<a href='/{n}'>{random_text(n, 2)}</a>" for n in range(10, 14))
NOTICE, ADVERT, BLURB, SMALL_PRINT = (random_text(seed, 22) for seed in range(20, 24))
COMMENTS = [
    (random_text(seed, 2), random_text(seed + 50, 70)) for seed in range(30, 36)
]


def render_each(template, texts=PARAGRAPHS):
    return "".join(
        template.format(*([text] if isinstance(text, str) else text)) for text in texts
    )


BODY, START, REST = (
    render_each("<p>{}</p>", part)
    for part in (PARAGRAPHS, PARAGRAPHS[:2], PARAGRAPHS[2:])
)
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{MENU}</header><div role=dialog>{NOTICE}</div>
        <main><article><header><h1>{TITLE}</h1></header>{START}<aside>{ADVERT}</aside>{REST}
        <form><label>Mail</label><p>{BLURB}</form>{render_each("<article><b>{}</b><p>{}</article>", COMMENTS)}
        </article></main><footer><p>{SMALL_PRINT}</footer>""",
    "named boxes": f"""<div id=topMenu>{MENU}</div><div class="page has-sidebar"><div class=post><h1>{TITLE}</h1>
        {START}<div class="ad-slot"><p>{ADVERT}</div>{REST}</div><div class=sidebar><p>{BLURB}</div></div>
        <div id=comments>{render_each("<p>{}: {}", COMMENTS)}</div><div class=site_footer>{SMALL_PRINT}</div>""",
    "meaningless names": f"""<div class=k1>{MENU}</div><div class=k2>{NOTICE}</div><div class=k3><h2>{TITLE}</h2>
        {START}<div class=k4>{ADVERT}</div>{REST}</div><div class=k5><h3>More</h3><p>{BLURB}</p>{MENU}</div>
        <div class=k6>{render_each("<div class=k7><b>{}</b><p>{}</p></div>", COMMENTS)}</div><div>{SMALL_PRINT}</div>""",
    "only divs": f"""<div>{MENU}</div><div>{NOTICE}</div><div><h1>{TITLE}</h1>{render_each("<div>{}</div>")}</div>
        <div>{render_each("<div><div>{}</div><div>{}</div></div>", COMMENTS)}</div><div>{SMALL_PRINT}</div>""",
    "headline apart": f"""{MENU}<div class=a><div class=b><h1>{TITLE}</h1></div>
        <div class=c>{render_each("<div class=d>{}</div>")}</div></div><div class=e><p>{SMALL_PRINT}</p></div>""",
    "sections": f"""{MENU}<div><h1>{TITLE}</h1><section>{START}</section><section>{REST}</section></div>
        <div><p>{SMALL_PRINT}</p></div>""",
    "wrapped paragraphs": f"""<div class=top><h1>Site</h1>{MENU}</div>
        <div><h2 id=cookie-menu>{TITLE}</h2>{render_each("<div><p>{}</p></div>")}</div><div><p>{SMALL_PRINT}</div>""",
    "halves": f"""{MENU}<div><h1>{TITLE}</h1><div>{START}</div><div>{REST}</div>
        <div class=z><p>{BLURB}<p>{ADVERT}</div></div>""",
    "table": f"""<TABLE><TR><TD>{MENU}<TD><H1>{TITLE}</H1>{"<BR> <BR>".join(PARAGRAPHS)}<TD>{BLURB}
        <TR><TD>{SMALL_PRINT}</TABLE>""",
    "form around all": f"<form><nav>{MENU}</nav><div><h1>{TITLE}</h1>{BODY}</div><footer>{SMALL_PRINT}</form>",
    "header of its own": f"""{MENU}<div class=post><div class=entry-header><h1>{TITLE}</h1></div>
        <div class=entry-content>{BODY}</div></div><div>{SMALL_PRINT}</div>""",
    "header in main": f"<header><h1>Site</h1>{MENU}</header><main><header><h1>{TITLE}</h1></header>{BODY}</main>",
    "one long comment": f"""{MENU}<div class=k1><h1>{TITLE}</h1>{BODY}</div>
        <div class=k2><h3>1 Comment</h3><p>{random_text(40, 3000)}</div>""",
    "comments in the same box": f"""<div><h1>{TITLE}</h1>{BODY}<h2>Kommentare (6)</h2>
        {render_each("<div><h4>{}</h4><p>{}</div>", COMMENTS)}</div>""",
    "dwarfed": f"""<div class=k1><p>{random_text(41, 9000)}</div>
        <div class="page sidebar-left"><article class=comments-open><h1>{TITLE}</h1>{BODY}</article></div>""",
    "embedded": f"""<article><h1>{TITLE}</h1>{START}<video>{NOTICE}</video><div aria-label=Advertisement>{ADVERT}</div>
        <div class=ad data-path=/a/>{ADVERT}</div>{REST}<fieldset><legend>Poll</legend>{BLURB}</fieldset>
        {render_each("<div itemprop=comment>{}<p>{}</div>", COMMENTS)}</article>""",
    "no boxes": f"<p>[ {LINK_ROW} ]<h1>{TITLE}</h1>{BODY}<hr><p>{LINK_ROW}<p>&copy; 2020 {SMALL_PRINT}",
    "further reading": f"<article><h1>{TITLE}</h1>{BODY}<h2>Read next</h2>{MENU}<h2>Topics</h2><p>{LINK_ROW}</article>",
    "headed furniture": f"""<article><h1>{TITLE}</h1>{BODY}<h3>Join the talk</h3>
        {render_each("<div class=comment>{}<p>{}</div>", COMMENTS)}<h3>Stay in touch</h3><form>{BLURB}</form></article>""",
    "labelled advert": f"""<article><h1>{TITLE}</h1>{START}<p>Advertisement</p><iframe src=x></iframe>
        <div aria-hidden=true><p>{BLURB}</div>{REST}</article>""",
    "cut off": f"<nav>{MENU}</nav><article><h1>{TITLE}</h1>{render_each('<p><b>{}<br>')}<a href='/ne",
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize(
    "between_tags", ["", "\n\n\n\n  "], ids=["minified", "spread out"]
)
def test_extracts_article_from_every_layout(layout, between_tags):
    head = f"<!DOCTYPE html><head><title>{TITLE} | Site</title><script>let a = '</p>{NOTICE}'</script></head>"
    source = f"{head}<body class=nav-open>{LAYOUTS[layout]}".replace(
        "><", f">{between_tags}<"
    )
    assert main_text(source).split("\n\n") == [TITLE, *PARAGRAPHS]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p> a\n\t b&nbsp;c<br>d </p><p></p><p>un<i>brok</i>en",
            "a b c d\n\nunbroken",
        ),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#xE9;&eacute; &nope; 1 < 2",
            "<b> &amp; ééé &nope; 1 < 2",
        ),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;", "� A"),
        (
            "<p title='a > b'>shown<!-- <p>not --><span hidden>not</span><style>p{}</style>",
            "shown",
        ),
        (
            "<p>See<ul><li>one<li><a href=x>two</a> more</ul><p><a href=y>all",
            "See\n\none\n\ntwo more\n\nall",
        ),
        ("<pre>x <span class=comment># why</span></pre>", "x # why"),
        (f"<nav>{MENU}</nav><footer>{SMALL_PRINT}</footer>", ""),
        (
            "<div><p>Rates<table><tr><td class=n>a<td class=n>1</table></div>",
            "Rates\n\na\n\n1",
        ),
        (
            "<p>Take<ul><li>some flour<li><a href=x>salt</a></ul>",
            "Take\n\nsome flour\n\nsalt",
        ),
        (
            "<h1>C</h1><h2>Comments</h2><p>Use //<h2>Loops</h2>",
            "C\n\nComments\n\nUse //\n\nLoops",
        ),
        (
            "<title>Site: a long story</title><div id=a><header><h1>Site</h1></header><p>Once</div>",
            "Once",
        ),
        ("<hgroup><h1>Top</h1>below</hgroup>text", "Top\n\nbelow\n\ntext"),
        (
            "<h1>T</h1><h2>One</h2><div class=ad>buy</div><p>a<h2>Two</h2>",
            "T\n\nOne\n\na\n\nTwo",
        ),
        (
            "<h1>T</h1><h2>One</h2><nav>up</nav><h3>Part</h3><p>a",
            "T\n\nOne\n\nPart\n\na",
        ),
        (
            "<p><a href=a>Ann</a>, <a href=b>Bo</a> and <a href=c>Cy</a>.",
            "Ann, Bo and Cy.",
        ),
        (
            "<article><p>A licence<p>Copyright 2020 Ann</article>",
            "A licence\n\nCopyright 2020 Ann",
        ),
        ("<p>© 1 marks it<p>Copyright is old", "© 1 marks it\n\nCopyright is old"),
        (
            "<h1>Trades</h1><h2>Advertisement</h2><p>sells",
            "Trades\n\nAdvertisement\n\nsells",
        ),
        ("no markup at all", "no markup at all"),
        ("<div class=a><p>first</p></div><div class=b><p>other</p></div>", "first"),
    ],
)
def test_handles_block_elements_html_entities_and_ties(source, text):
    assert main_text(source) == text


@given(st.lists(st.sampled_from([0, 0, 0, 1, 30, 90]), max_size=40), st.integers(1, 4))
def test_text_regions_split_on_blank_windows_and_meet_density_threshold(
    lengths, window
):
    def max_window_sum(indices):
        return max(
            (sum(lengths[start : start + window]) for start in indices), default=0
        )

    text_mask = "".join("x" if length else " " for length in lengths)
    runs = [
        range(*match.span())
        for match in re.finditer(rf"x( {{0,{window - 1}}}x)*", text_mask)
    ]
    threshold = min(80, max_window_sum(range(len(lengths))))
    assert surges_and_dives(lengths, window, 80) == [
        run for run in runs if max_window_sum(run) >= threshold
    ]


FRAGMENTS = "<p> </p> <div> </div> <article> </article> <h1> <nav> <li> <td> <tr> </b> <b> <br>".split()
FRAGMENTS += [
    *" <>='x",
    "&#",
    "<!--",
    "<a href=x>",
    "<div class=k>",
    "<section>",
    "<script>",
]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


@pytest.mark.parametrize(
    "noise", ["<div>", "</div>", "<b>", "<", "<a b='", "<!", "<p a=b ", "<script "]
)
def test_parses_pathological_html_in_linear_time(noise):
    assert main_text("<p>kept</p>" + noise * 100_000).startswith("kept")


def test_returns_one_output_row_per_input_row(spark):
    paragraphs = [random_text(seed, 100) for seed in range(3000)]
    rows = [
        (1, "u", None),
        (1, "u", ""),
        *[(None, None, "<p>😀é")] * 2,
        (2, "v", render_each("<p>{}", paragraphs)),
    ]
    pages_df = add_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    ).selectExpr("*", "1 text")
    texts = ["", "", "😀é", "😀é", "\n\n".join(paragraphs)]
    assert collect_sorted_tuples(extract_main_text(pages_df), "*") == sort_rows(
        (*row[:2], t, len(t)) for row, t in zip(rows, texts)
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_query_returns_article_element_text(spark, small_tables):
    def extract_article_text(source):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = queries.read_table(spark, small_tables, "pages").collect()
    expected = sort_rows(
        (page.page_id, page.url, extract_article_text(page.html)) for page in pages
    )
    assert (
        collect_sorted_tuples(
            queries.html_main_text(spark, small_tables), "page_id", "url", "text"
        )
        == expected
    )
