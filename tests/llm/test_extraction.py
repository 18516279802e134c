"""Tests for main-text extraction, using synthetic pages with layouts not in the training set."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cliptally.llm import extraction
from cliptally.llm.html_blocks import BlockFeatures, extract_blocks
from cliptally.llm.labelled_pages import labelled_pages
from cliptally.schemas import LONG, TEXT, build_schema
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import make_dataframe

PAGE_SCHEMA = build_schema(page_id=LONG, html=TEXT)
STORY = [
    generate_text("headline", 7),
    generate_text("lead", 60),
    "Short.",
    generate_text("end", 45),
]
ARTICLE = "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p>".format(*STORY)
MENU = "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a></li>' for n in range(5))
BOILERPLATE = f"<p>{generate_text('chatter', 70)}</p>"

LAYOUTS = {
    "semantic": f"""<header>{BOILERPLATE}</header><nav><ul>{MENU}</ul></nav><aside>{BOILERPLATE}</aside>
        <article>{ARTICLE}<footer>Filed under things</footer></article>
        <footer>{BOILERPLATE}</footer>""",
    "comments as articles": f"""<main><article>{ARTICLE}</article><div id="commentList">
        <article>{BOILERPLATE * 4}</article></div></main>""",
    "roles": f"""<div role="banner">{BOILERPLATE}</div><div role="main">{ARTICLE}</div>
        <div role="dialog">{BOILERPLATE}<button>Accept</button></div>""",
    "one large form": f"""<form id="page"><ul>{MENU}</ul><div class="entry-content">{ARTICLE}</div>
        <div class="x">{BOILERPLATE}</div></form>""",
    "misleading names": f"""<body class="sidebar-left"><div class="has-comments">
        <article class="tag-social">{ARTICLE}</article></div>{BOILERPLATE}</body>""",
    "meaningless names": f"""<div class="c1"><ul>{MENU}</ul></div><div class="c2">
        <div class="c3">{ARTICLE}</div><div class="c4">{BOILERPLATE * 2}</div></div>
        <div>(c) Us</div>""",
    "unnamed comments and teasers": f"""<article>{ARTICLE}<div><article>{BOILERPLATE}</article></div>
        </article><article><h1><a href="/next">Read this too</a></h1>{BOILERPLATE}</article>""",
    "nothing but blocks": f"<ul>{MENU}</ul>{ARTICLE}<ul>{MENU}</ul><div>All rights reserved</div>",
}


@pytest.fixture(scope="module")
def tree():
    return extraction.fit_block_tree(labelled_pages())


def main_text(tree, html):
    return " ".join(
        b.text
        for b in extract_blocks(html)
        if extraction.predict_label(tree, b.features)
    )


def features_used(tree):
    if isinstance(tree, bool):
        return set()
    return (
        {BlockFeatures._fields[tree.feature]}
        | features_used(tree.low)
        | features_used(tree.high)
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_from_unseen_layout(tree, layout):
    assert main_text(tree, LAYOUTS[layout]) == " ".join(STORY)


@pytest.mark.parametrize("story", ["", "Brief."])
def test_single_article_is_main_content_regardless_of_length(tree, story):
    assert (
        main_text(tree, f"<div>{BOILERPLATE * 3}</div><article>{story}</article>")
        == story
    )


def test_drops_teasers_in_article_tags(tree):
    teaser = "<article><p>Read this too</p></article>"
    for teaser_section in (f"<aside>{teaser}</aside>", f"<div>{teaser * 2}</div>"):
        assert main_text(tree, f"<div>{ARTICLE}</div>{teaser_section}") == " ".join(
            STORY
        )


@pytest.mark.parametrize(
    ("inserted", "kept"),
    [
        ('<p>One <span class="advert">buy now</span> sentence.</p>', ["One sentence."]),
        ('<ins class="adsbygoogle">buy now</ins>', []),
        (f'<section aria-label="Advertisement">{BOILERPLATE}</section>', []),
        (
            f'<ol class="commentlist"><li>{BOILERPLATE}</ol><div id="topad">{BOILERPLATE}</div>',
            [],
        ),
        (
            f"<cookie-banner>{BOILERPLATE}</cookie-banner><label>Your name <input></label>",
            [],
        ),
        ('<h2 id="related-work">Related work</h2>', ["Related work"]),
        (
            '<section id="effects-on-social-life"><p>Very many.</p></section>',
            ["Very many."],
        ),
        ('<p class="css-1ad3f">Styled text.</p>', ["Styled text."]),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', ["x = 1 # one"]),
    ],
)
def test_drops_only_boilerplate_within_article(tree, inserted, kept):
    html = f"<article>{ARTICLE}{inserted}<p>{STORY[1]}</p></article>"
    assert main_text(tree, html) == " ".join([*STORY, *kept, STORY[1]])


@pytest.mark.parametrize(
    "wrapper",
    [
        '<div class="post comments-open">{}</div>',
        "<form><article>{}</article></form>",
        '<div class="sidebar-layout"><main>{}</main></div>',
    ],
)
def test_keeps_article_without_h1_inside_boilerplate_like_wrapper(tree, wrapper):
    assert main_text(tree, wrapper.format(ARTICLE.replace("h1", "h2"))) == " ".join(
        STORY
    )


def test_tree_uses_word_count_and_link_density_of_block_and_neighbours(tree):
    assert features_used(tree) >= {
        "words",
        "link_density",
        "previous_words",
        "previous_link_density",
        "next_words",
        "next_link_density",
    }


def test_tree_learns_from_training_labels():
    pages = [
        (f"<p>{generate_text(n, n)}</p>", [generate_text(n, n)] if n < 10 else None)
        for n in range(1, 20)
    ]
    short_block_tree = extraction.fit_block_tree([*pages, (None, None)])
    assert main_text(short_block_tree, ARTICLE) == f"{STORY[0]} Short."
    assert extraction.fit_block_tree([]) is True


def test_block_features_include_adjacent_blocks():
    blocks = extract_blocks(
        "<li><a>one</a><li>two <a>of</a> six<p>three more words here"
    )
    assert [tuple(block.features[:6]) for block in blocks] == [
        (1, 1.0, 0, 0.0, 3, 0.25),
        (3, 0.25, 1, 1.0, 4, 0.0),
        (4, 0.0, 3, 0.25, 0, 0.0),
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x1F600; &amp;amp; R&D",
            ["a&b <i> é\U0001f600 &amp; R&D"],
        ),
        (
            "<p> un<b>bro</b>ken\n\tline<br>next&nbsp;one </p>",
            ["unbroken line next one"],
        ),
        (
            '<script>a="</p>"</script><style>p{}</style><title>t</title><!-- <p>c -->x',
            ["x"],
        ),
        ("<p><b>open<p>still</b> here<div>box", ["open", "still here", "box"]),
        (
            'a<span hidden><span>b</span>c</span>d<p style="DISPLAY: none">e<p>f',
            ["ad", "f"],
        ),
        ("<noscript><p>turn it on</noscript><select><option>x</select>seen", ["seen"]),
        ("<![if old]>a<![weird[b]]> 1 < 2 <a href='cut", ["a 1 < 2"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
)
def test_html_parsing_matches_browser_behaviour(html, blocks):
    assert [block.text for block in extract_blocks(html)] == blocks


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a> </a> <div> </div> <li> <h1> <article> </article> <svg> </svg> <br/> </br>"
            " <nav> <p/hidden> </body> <script> </script> <!-- --> <![ <? < > </> & &#x; w".split()
        )
    )
)
def test_parses_malformed_html_without_errors(fragments):
    assert all(block.text for block in extract_blocks("".join(fragments)))


def test_extracts_text_from_edge_case_deeply_nested_and_long_pages(spark, tree):
    long_page = (
        "<article>"
        + f"<p>{generate_text(1, 100)}</p>" * 5000
        + "<p>The end \U0001f600</article>"
    )
    page = (1, LAYOUTS["semantic"])
    rows = [
        page,
        page,
        (2, None),
        (3, ""),
        (4, f"<nav>{MENU}</nav>"),
        (None, "plain text"),
    ]
    rows += [(5, "<div>" * 20_000 + "deep"), (6, long_page)]
    pages = with_conflicting_columns(
        make_dataframe(spark, rows, PAGE_SCHEMA), "text", "n_chars"
    )
    result = extraction.extract_main_text(pages, tree).collect()
    article_text = " ".join(STORY)
    long_page_text = " ".join([generate_text(1, 100)] * 5000 + ["The end \U0001f600"])
    assert [row.text for row in result] == [
        article_text,
        article_text,
        "",
        "",
        "",
        "plain text",
        "deep",
        long_page_text,
    ]
    assert all(row.n_chars == len(row.text) and row.key == "theirs" for row in result)
    assert (
        extraction.extract_main_text(
            make_dataframe(spark, [], PAGE_SCHEMA), tree
        ).collect()
        == []
    )
