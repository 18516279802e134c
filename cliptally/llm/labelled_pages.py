"""A small default training set of pages with labelled main content, for users without labels.

The data is synthetic: every article template is combined with every layout. The classifier uses
only lengths, links and markup, so the text is filler: `[40]` expands to forty arbitrary words, and
`[*40]` to forty words of a main-content block.
"""

import re
from collections.abc import Iterator
from itertools import product, starmap

from cliptally.llm.html_blocks import extract_blocks

ARTICLES = {
    "report": """<h1>[*9]</h1><p>[*55]</p><p>[*30] <a>[*3]</a> [*12]</p><h2>[*4]</h2><p>[*120]</p>
        <blockquote>[*14]</blockquote><p>[*2]</p><p>[*41]</p><p>[*6]</p>""",
    "note": "<h1>[*3]</h1><p>[*26]</p><p>[*22]</p>",
    "guide": """<h1>[*6]</h1><p>[*38]</p><ul><li>[*3]<li>[*1]<li>[*11] <a>[*2]</a></ul>
        <pre>[*8]</pre><table><tr><th>[*1]<th>[*2]<tr><td>[*1]<td>[*4]</table><p>[*64]</p>
        <figure><figcaption>[*7]</figcaption></figure><p>[*2] <a>[*5]</a></p><p>[*25]</p>""",
    "interrupted": """<h1><a>[*8]</a></h1><p>[*70]</p><div class="advert"><p>[35]</p></div>
        <p>[*48]</p><p><a>[*6]</a></p><p>[*33]</p><aside><p>[60]</p></aside><p>[*1]</p><p>[*90]</p>
        <form><p>[18]</p></form><ul><li><a>[7]</a><li><a>[9]</a><li><a>[2]</a></ul>
        <div id="comments"><h2>[2]</h2><p>[45]</p><p>[4]</p></div>""",
    "untitled": "<div>[*45]</div><div>[*8]</div><div>[*80]</div><div><a>[1]</a> <a>[1]</a></div>",
    "sources": """<h1>[*12]</h1><p>[*4]</p><p><a>[*2]</a></p><p>[*3]</p><h2><a>[*3]</a></h2>
        <p>[*1] <a>[*9]</a></p><p>[*18]</p><div><a>[12]</a></div><p>[*57]</p><div>[*2]</div>""",
    "verse": "<h1>[*1]</h1>" + "<p>[*5]</p><p>[*7]</p><p>[*1]</p><p>[*4]</p>" * 3,
}

LAYOUTS = {
    "semantic": """<header><h1>[2]</h1><p>[8]</p></header><nav><ul><li><a>[1]</a><li>[2]</ul></nav>
        <div class="ad">[14]</div><article>{}</article><aside><h2>[2]</h2><p>[75]</p></aside>
        <footer><p>[30]</p></footer>""",
    "unnamed surroundings": """<div><p>[42]</p></div><div><a>[1]</a> <a>[2]</a></div>
        <main><div>[5]</div><article>{}</article><section><h2>[2]</h2><p>[85]</p><p>[12]</p>
        <p>[140]</p><p>[3]</p></section></main><p>[9]</p>""",
    "site name as headline": """<h1>[3]</h1><div><a>[1]</a> <a>[1]</a></div><article>{}</article>
        <section class="comments"><article><p>[52]</p></article></section>""",
    "headline above": "<main><h1>[*7]</h1><article><p>[*24]</p>{}</article></main><div>[4]</div>",
    "named by class": """<div id="masthead">[3]</div><div class="cookie-notice"><p>[36]</p></div>
        <div class="wrap with-sidebar"><div class="post">{}</div><div class="sideBar widget">
        <h3>[2]</h3><p>[20]</p></div></div><div class="site-footer">[16]</div>""",
    "main only": "<div>[6]</div><main>{}</main><ul><li><a>[2]</a><li>[12]</ul>",
    "bare boxes": """<div>[2]</div><div><a>[1]</a> | <a>[1]</a> | <a>[2]</a></div><div>{}</div>
        <div><h3>[2]</h3><ul><li><a>[8]</a><li><a>[6]</a> [1]</ul></div>
        <div>[7] <a>[2]</a></div>""",
    "table": """<table><tr><td><p><a>[1]</a><p><a>[2]</a><p>[5]</td><td>{}</td></tr></table>
        <p>[10]</p>""",
    "plain": "<ul><li><a>[1]</a><li><a>[3]</a></ul>{}<div><a>[1]</a> - <a>[2]</a></div>",
    "flat": """<div>[2]</div><div><a>[1]</a> <a>[2]</a></div><div>[6]</div>{}<div><a>[3]</a></div>
        <div>[9]</div>""",
    "flat paragraphs": """<p>[3]</p><p><a>[1]</a> <a>[1]</a> <a>[2]</a></p>{}
        <p><a>[2]</a> <a>[1]</a></p><p>[6]</p>""",
    "fragment": "{}",
}

# Pages where `<article>` or `<main>` identifies content that would otherwise look like boilerplate.
PAGES = [
    """<article><h1>[*2]</h1><div><a>[1]</a> <a>[1]</a></div><div>[*6]</div><p>[*40]</p>
        <div><a>[3]</a></div><div>[*9]</div></article>""",
    """<main><p>[*3]</p><p><a>[*4]</a></p><p>[*9]</p><p><a>[*3]</a></p><p>[*6]</p></main>""",
    """<article><div>[*2]</div><ul><li><a>[2]</a><li>[*3]<li><a>[4]</a><li>[*12]</ul>
        <p><a>[*3]</a></p><p>[*1]</p></article>""",
]

_PLACEHOLDER = re.compile(r"\[(\*?)(\d+)\]")


def labelled_pages() -> Iterator[tuple[str, list[str]]]:
    """Yield (html, main-content block texts) for each page."""
    for template in [
        *starmap(str.format, product(LAYOUTS.values(), ARTICLES.values())),
        *PAGES,
    ]:
        html = _PLACEHOLDER.sub(_make_filler_text, template)
        yield html, [
            block.text for block in extract_blocks(html) if "story" in block.text
        ]


def _make_filler_text(placeholder: re.Match) -> str:
    return " ".join(["story" if placeholder[1] else "other"] * int(placeholder[2]))
