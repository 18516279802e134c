"""Parse HTML into a flat list of text blocks with features for boilerplate detection."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate, chain
from typing import NamedTuple

# Elements that delimit a text block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav"
    " ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is always excluded from the extracted text.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea"
    " title video".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())
# Section containers, headings and prose elements.
SECTION_TAGS = frozenset("article body div main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS.union("blockquote figcaption p pre".split())

# Keywords that identify adverts, which can also appear inline.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
# Keywords that identify any kind of boilerplate.
BOILERPLATE_WORDS = ADVERT_WORDS.union(
    "alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies copyright dialog disclaimer discussion disqus foot footer form gdpr login menu"
    " modal nav navbar navigation newsletter notice notification overlay pagination popup"
    " recommended related replies reply respond responses share sharing sidebar signup social"
    " subscribe toolbar trending widget".split()
)
# Affixes that form compounds with those keywords, such as `topnav` and `commentlist`.
POSITION_PREFIXES = "bottom left main page right site sub top user".split()
CONTAINER_SUFFIXES = "area banner bar block box container form list notice section slot unit wrap".split()

# Maps each role to the tags and class, id or role tokens that indicate it. The first match wins.
ROLE_WORDS = {
    "chrome": BOILERPLATE_WORDS.union(
        (prefix + word for prefix in POSITION_PREFIXES for word in BOILERPLATE_WORDS),
        (word + suffix for word in BOILERPLATE_WORDS for suffix in CONTAINER_SUFFIXES),
    ),
    "header": frozenset("header masthead topbar".split()),
    "article": frozenset("article entry post story".split()),
    "main": frozenset("content main".split()),
}

_MIN_ARTICLE_WORDS = 40
_MAX_NAME_WORDS = 3
# Lowercase letters after a digit, as in `css-1ad3f`, belong to a hash and are not a token.
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|(?:[A-Z]|(?<![a-z\d]))[a-z]+")
# Names such as `has-sidebar` or `comments-open` describe an element's contents, not its role.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<![a-z])(?:(?:has|with|no|and|tag|category)[-_]\S+|[a-z]+[-_](?:open|closed|enabled)\b)"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TAG_OPENING = re.compile(r"<[A-Za-z/!?]")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class BlockFeatures(NamedTuple):
    """Classifier features for one text block.

    `in_chrome` is true inside an element marked as boilerplate, such as a menu, advert or footer.
    `in_body` is true inside the element marked as the article or main content. If there is none,
    `body_is_named` is false and the body falls back to the section where the prose is concentrated.
    """

    words: int
    link_density: float
    previous_words: int
    previous_link_density: float
    next_words: int
    next_link_density: float
    in_chrome: bool
    in_body: bool
    body_is_named: bool
    is_prose: bool
    is_headline: bool


class Block(NamedTuple):
    text: str
    features: BlockFeatures


def extract_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in order, with entities decoded and whitespace collapsed."""
    page = _PageParser(html)
    num_blocks = len(page.texts)
    word_counts = [0, *(text.count(" ") + 1 for text in page.texts), 0]
    density = [0.0, *page.link_densities, 0.0]
    non_link_counts = [
        n * (1 - link_density)
        for n, link_density in zip(word_counts[1:], page.link_densities)
    ]
    is_headline = [tag == "h1" for tag in page.tags]

    boilerplate = _find_boilerplate(page.elements, non_link_counts, is_headline)
    in_boilerplate = _coverage_mask(
        boilerplate
        + _find_secondary_articles(page.elements, non_link_counts, is_headline),
        num_blocks,
    )
    in_header = _coverage_mask(
        (elem for elem in page.elements if elem.role == "header"), num_blocks
    )
    content_counts = [
        0 if excluded else n for n, excluded in zip(non_link_counts, in_boilerplate)
    ]
    in_named_body = _named_body_mask(page.elements, content_counts, is_headline)
    is_content_headline = [
        h1 and not (a or b) for h1, a, b in zip(is_headline, in_boilerplate, in_header)
    ]
    in_body = in_named_body or _coverage_mask(
        [_find_densest_section(page.elements, content_counts, is_content_headline)],
        num_blocks,
    )

    def build_features(i: int) -> BlockFeatures:
        is_article_heading = (
            page.tags[i] in ("h1", "h2") and in_body[i] and in_named_body
        )
        return BlockFeatures(
            *(
                word_counts[i + 1],
                density[i + 1],
                word_counts[i],
                density[i],
                word_counts[i + 2],
                density[i + 2],
            ),
            in_chrome=in_boilerplate[i] or (in_header[i] and not is_article_heading),
            in_body=in_body[i],
            body_is_named=bool(in_named_body),
            is_prose=page.tags[i] in PROSE_TAGS,
            is_headline=is_headline[i],
        )

    return [Block(text, build_features(i)) for i, text in enumerate(page.texts)]


@dataclass
class _Element:
    """An HTML element with its block range `[first, end)` and flags for its descendant tags."""

    tag: str
    role: str | None
    first: int
    end: int = 0
    has_main: bool = False
    has_article: bool = False

    def sum_of(self, prefix_sums: list[float]) -> float:
        return prefix_sums[self.end] - prefix_sums[self.first]


class _PageParser(HTMLParser):
    """Collect text blocks and block elements (innermost first), tolerating unclosed tags."""

    def __init__(self, html: str):
        super().__init__()
        self.texts: list[str] = []
        self.tags: list[str] = []
        self.link_densities: list[float] = []
        self.elements: list[_Element] = []
        self._open = [_Element("", None, 0)]
        self._depths: Counter[str] = Counter()
        self._unseen = 0
        self._pieces: list[str] = []
        self._linked = 0

        truncated_tag = _TAG_OPENING.search(html, html.rfind(">") + 1)
        trimmed_html = html[: truncated_tag.start()] if truncated_tag else html
        self.feed(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", trimmed_html))
        self.close()
        self._end("")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        in_paragraph = self._open[-1].tag == "p" or (
            self._depths["p"] and not self._unseen
        )
        if tag in BLOCK_TAGS and in_paragraph:
            self._end("p")
        if tag in IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._end(tag)
        is_block = tag in BLOCK_TAGS and not self._unseen
        if is_block:
            self._finish_block()
        if tag in VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        role = _infer_role(tag, dict(attrs), is_block)
        if is_block or role or tag == "a" or self._depths[tag]:
            self._open.append(_Element(tag, role, len(self.texts)))
            self._depths[tag] += 1
            self._unseen += role == "unseen"

    def handle_endtag(self, tag: str) -> None:
        if self._depths[tag]:
            self._end(tag)
        elif tag in BLOCK_TAGS or tag == "br":
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            if self._depths["a"]:
                self._linked += len("".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class would raise."""
        return self.parse_bogus_comment(i, report)

    def _end(self, tag: str) -> None:
        """Close the innermost open `tag` element and any unclosed descendants."""
        while True:
            element = self._open[-1]
            if not element.tag or (element.tag in BLOCK_TAGS and not self._unseen):
                self._finish_block()
                element.end = len(self.texts)
                self.elements.append(element)
            self._open.pop()
            if self._open:
                self._open[-1].has_main |= element.has_main or element.tag == "main"
                self._open[-1].has_article |= (
                    element.has_article or element.tag == "article"
                )
            self._depths[element.tag] -= 1
            self._unseen -= element.role == "unseen"
            if element.tag == tag:
                return

    def _finish_block(self) -> None:
        if words := "".join(self._pieces).split():
            self.texts.append(" ".join(words))
            self.tags.append(self._open[-1].tag)
            self.link_densities.append(self._linked / sum(map(len, words)))
        self._pieces, self._linked = [], 0


def _infer_role(
    tag: str, attributes: dict[str, str | None], is_block: bool
) -> str | None:
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style") or ""
    )
    if tag in ("html", "body"):
        return None
    if tag in NON_CONTENT_TAGS or is_hidden:
        return "unseen"
    tokens = [tag, *_iter_name_tokens(tag, attributes)]
    if not is_block:
        is_custom_boilerplate = (
            "-" in tag and tag.rpartition("-")[2] in BOILERPLATE_WORDS
        )
        return (
            "unseen"
            if is_custom_boilerplate or not ADVERT_WORDS.isdisjoint(tokens)
            else None
        )
    return next(
        (
            role
            for role, keywords in ROLE_WORDS.items()
            if not keywords.isdisjoint(tokens)
        ),
        None,
    )


def _iter_name_tokens(tag: str, attributes: dict[str, str | None]) -> Iterator[str]:
    """Yield lowercase tokens from identifying attributes, skipping title-like ids and labels."""
    for attribute, value in attributes.items():
        if value and attribute in ("class", "role", "itemprop", "id", "aria-label"):
            tokens = _NAME_WORDS.findall(_DESCRIPTIVE_NAME.sub("", value))
            max_tokens = 1 if tag in HEADING_TAGS else _MAX_NAME_WORDS
            if attribute not in ("id", "aria-label") or len(tokens) <= max_tokens:
                yield from map(str.lower, tokens)


def _prefix_sums(values: Iterable[float]) -> list[float]:
    return list(accumulate(values, initial=0))


def _coverage_mask(elements: Iterable[_Element], num_blocks: int) -> list[bool]:
    """Return a mask of length `num_blocks` marking the blocks inside any of the elements."""
    depth_deltas = [0] * (num_blocks + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _find_boilerplate(
    elements: list[_Element], word_counts: list[float], is_headline: list[bool]
) -> list[_Element]:
    """Return the boilerplate elements, excluding forms and containers that wrap the article."""
    word_sums = _prefix_sums(word_counts)
    headline_sums = _prefix_sums(is_headline)

    def wraps_article(element: _Element) -> bool:
        if element.has_main or (element.tag == "form" and element.has_article):
            return True
        if not element.sum_of(headline_sums):
            return False
        has_most_words = element.sum_of(word_sums) > word_sums[-1] / 2
        return element.tag in ("article", "main") or (
            element.tag in ("div", "form") and has_most_words
        )

    return [
        elem for elem in elements if elem.role == "chrome" and not wraps_article(elem)
    ]


def _find_secondary_articles(
    elements: list[_Element], word_counts: list[float], is_headline: list[bool]
) -> list[_Element]:
    """Return articles with no headline (comments, teasers) if those with one have enough text."""
    headline_sums = _prefix_sums(
        h1 and n > 0 for h1, n in zip(is_headline, word_counts)
    )
    articles = [elem for elem in elements if elem.tag == "article"]
    secondary_articles = [elem for elem in articles if not elem.sum_of(headline_sums)]
    article_mask = _coverage_mask(articles, len(word_counts))
    secondary_mask = _coverage_mask(secondary_articles, len(word_counts))
    main_word_count = sum(
        n
        for n, in_article, in_secondary in zip(
            word_counts, article_mask, secondary_mask
        )
        if in_article and not in_secondary
    )
    return secondary_articles if main_word_count >= _MIN_ARTICLE_WORDS else []


def _named_body_mask(
    elements: list[_Element], word_counts: list[float], is_headline: list[bool]
) -> list[bool]:
    """Return the block mask for the most specific reliable body markup, or `[]` if there is none.

    Teasers are also marked up as articles, so the matching elements must contain a headline or over
    a fifth of the text, unless the match is a single `<article>` or `<main>` outside boilerplate.
    """
    sections = [elem for elem in elements if elem.tag in SECTION_TAGS]
    for candidates in (
        [elem for elem in sections if elem.tag == "article"],
        [elem for elem in sections if elem.role == "article"],
        [elem for elem in sections if "main" in (elem.tag, elem.role)],
    ):
        mask = _coverage_mask(candidates, len(word_counts))
        content_blocks = [
            (n, h1)
            for n, h1, covered in zip(word_counts, is_headline, mask)
            if covered and n
        ]
        is_single = [elem.tag for elem in candidates] in (["article"], ["main"])
        if is_single and (content_blocks or not any(mask)):
            return mask
        if (
            any(h1 for _, h1 in content_blocks)
            or sum(n for n, _ in content_blocks) > sum(word_counts) / 5
        ):
            return mask
    return []


def _find_densest_section(
    elements: list[_Element], word_counts: list[float], is_headline: list[bool]
) -> _Element:
    """Return the innermost section with a headline and enough text, else with most of the text."""
    word_sums = _prefix_sums(word_counts)
    headline_sums = _prefix_sums(is_headline)
    sections = [
        elem
        for elem in elements
        if elem.tag in SECTION_TAGS and elem.end > elem.first + 1
    ]
    min_words = min(word_sums[-1] / 4, _MIN_ARTICLE_WORDS)
    fallback_min_words = word_sums[-1] * 0.6
    headline_sections = [elem for elem in sections if elem.sum_of(headline_sums)]
    candidates = chain(
        (elem for elem in headline_sections if elem.sum_of(word_sums) > min_words),
        (elem for elem in sections if elem.sum_of(word_sums) > fallback_min_words),
    )
    return next(candidates, elements[-1])
