"""Parse an HTML page into text lines with markup-derived features.

Elements and roles that HTML defines as menus, sidebars, footers and similar boilerplate are dropped. Class names and
ids are only heuristics: they never remove an inline element, a heading, or an ancestor of the main content.
"""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from html import unescape
from typing import NamedTuple

# HTML tags by category.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section"
    " summary table tbody td tfoot th thead tr ul".split()
)
_EMPTY_TAGS = frozenset(
    "area base br col embed head hr html img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "article blockquote caption dd dt figcaption li p pre td th".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Tags and ARIA roles that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav search select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
# Keywords in class names and ids: page layout, other boilerplate, generic position or structure
# modifiers, and words that identify the main content or its container.
_LAYOUT_WORDS = frozenset(
    "footer header masthead menu nav navbar navigation sidebar widget".split()
)
_BOILERPLATE_WORDS = _LAYOUT_WORDS | frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies modal"
    " newsletter notice pagination popup promo related replies reply share social sponsor sponsored subscribe".split()
)
_GENERIC_WORDS = frozenset(
    "area articles bar block body bottom box buttons column container content form icons inner item left links list"
    " main page panel posts primary reader right section signup site slot stories text thread top unit user wrap"
    " wrapper".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTAINER_WORDS = _ARTICLE_WORDS | {"content", "layout"}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(r"class|id|role|style|itemprop", re.IGNORECASE)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits; eight significant digits already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Content zones, ordered by how strongly the markup ties text to the article.
_ANYWHERE, _MAIN, _ARTICLE = range(3)


class _BoilerplateLevel(IntEnum):
    """How strongly an element's class names and id indicate boilerplate."""

    NONE = 0
    # E.g. `related-work`. The text is kept unless a neighbouring page also contains it.
    SLIGHT = 1
    # E.g. `sidebar-right` or a form: either boilerplate or a wrapper around the whole page.
    FRAME = 2
    # E.g. `sidebar` or `widget`. Can only be a content wrapper if its text has a heading.
    PART = 3
    # E.g. `comments` or `cookie-notice`.
    STRONG = 4


class Line(NamedTuple):
    text: str
    # Whether the line is marked up as article prose.
    is_marked: bool
    is_heading: bool


class Page(NamedTuple):
    # The title and `h1` headings, which are identical across duplicates of an article.
    headings: str
    lines: list[Line]


class _Element(NamedTuple):
    """An open element, including state inherited from its ancestors."""

    tag: str = ""
    block: str = ""
    zone: int = _ANYWHERE
    region: int = 0
    is_furniture: bool = False
    is_doubted: bool = False
    in_header: bool = False
    in_link: bool = False
    in_post: bool = False


class _Region(NamedTuple):
    """A suspected boilerplate element, dropped unless it contains the main content. Region 0 is the page root."""

    parent: int
    doubt: _BoilerplateLevel


def parse_page(html: str | None) -> Page:
    """Parse HTML into candidate article lines, in document order.

    A line is the text between two block boundaries or line breaks, with character references decoded and
    whitespace collapsed to single spaces. Missing end tags are inferred and unmatched ones are ignored.
    """
    html = html or ""
    parser = _PageParser()
    position = 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            parser.close(tag)
        elif tag not in _END_TAG_PATTERNS:
            parser.open(tag, attributes)
        elif not attributes.endswith("/"):
            start = position
            position = _END_TAG_PATTERNS[tag].search(html, position).start()
            if tag == "title":
                parser.title += " ".join(_decode_entities(html[start:position]).split())
    parser.add_text(html[position:])
    return parser.finish()


class _PageParser:
    def __init__(self):
        self.title = ""
        self._stack, self._open = [_Element()], Counter()
        self._regions = [_Region(0, _BoilerplateLevel.NONE)]
        self._lines: list[tuple[_Element, str]] = []
        self._parts: list[str] = []
        self._link_chars = 0
        self._article_has_prose = False
        self._declared_region: int | None = None

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if not element.is_furniture:
            self._parts.append(_decode_entities(text))
            if element.in_link:
                self._link_chars += sum(map(str.isalnum, self._parts[-1]))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            block = self._stack[-1].block
            if block == "p" or block in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(block)
        elif tag == "br":
            self._end_line()
        if tag == "article" and not self._open[tag]:
            self._article_has_prose = False
        if tag not in _EMPTY_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            element = self._child(tag, attributes)
            self._stack.append(element)
            self._open[tag] += 1
            begins_main_text = tag == "main" or tag == "h1" and element.zone == _ARTICLE
            if (
                begins_main_text
                and self._declared_region is None
                and not element.is_furniture
            ):
                self._declared_region = element.region

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        while self._open[tag]:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._end_line()
            closed = self._stack.pop()
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                break

    def finish(self) -> Page:
        """Build the page, dropping text outside `main`, and outside the articles if they contain every `h1`."""
        self._end_line()
        content_regions = self._wrappers()
        lines = [
            (element, text)
            for element, text in self._lines
            if element.region in content_regions
        ]
        headlines = [
            (element.zone, text) for element, text in lines if element.block == "h1"
        ]
        body_zone = max(
            (element.zone for element, _ in lines if element.block != "h1"),
            default=_ANYWHERE,
        )
        if body_zone == _ARTICLE and {zone for zone, _ in headlines} == {_ARTICLE}:
            min_zone = _ARTICLE
        else:
            min_zone = (
                _MAIN
                if body_zone == _MAIN or body_zone and "main" in self._open
                else _ANYWHERE
            )
        content_lines = [
            Line(
                text,
                _is_article_prose(element),
                element.block in _HEADING_TAGS or text in self.title,
            )
            for element, text in lines
            if element.zone >= min_zone or element.block == "h1"
        ]
        return Page(
            "\n".join([self.title, *(text for _, text in headlines)]), content_lines
        )

    def _wrappers(self) -> set[int]:
        """Return the regions enclosing the main content, located by both markup and text length.

        A `STRONG` boilerplate region is selected only if it has a heading and body text, and nothing else has text.
        """
        wrappers = self._around(self._declared_region or 0)
        is_excluded = [False] * len(self._regions)
        for index, region in enumerate(self._regions):
            is_excluded[index] = index not in wrappers and (
                region.doubt is _BoilerplateLevel.STRONG or is_excluded[region.parent]
            )
        char_counts = Counter()
        prose_regions = set()
        heading_regions = set()
        for element, text in self._lines:
            if element.block in _HEADING_TAGS:
                heading_regions.add(element.region)
            else:
                char_counts[element.region] += len(text)
            if _is_article_prose(element):
                prose_regions.add(element.region)
        eligible = [region for region in char_counts if not is_excluded[region]]
        article_regions = [region for region in eligible if region in prose_regions]
        if article_regions and self._declared_region is None:
            wrappers |= self._around(max(article_regions, key=char_counts.get))
        has_main_content = bool(article_regions) or self._declared_region is not None
        candidates = [
            region
            for region in eligible
            if region in wrappers
            or region in heading_regions
            or not has_main_content
            and self._regions[region].doubt < _BoilerplateLevel.PART
        ]
        if not candidates and self._declared_region is None:
            candidates = [region for region in char_counts if region in heading_regions]
        elif not candidates:
            candidates = [
                region
                for region in eligible
                if self._regions[region].doubt < _BoilerplateLevel.PART
            ]
        return wrappers | self._around(max(candidates, key=char_counts.get, default=0))

    def _around(self, region: int) -> set[int]:
        regions = {region}
        while region:
            regions.add(region := self._regions[region].parent)
        return regions

    def _end_line(self) -> None:
        if not self._parts:
            return
        element = self._stack[-1]
        text = " ".join("".join(self._parts).split())
        is_link_only = self._link_chars > 0 and self._link_chars == sum(
            map(str.isalnum, text)
        )
        self._parts, self._link_chars = [], 0
        is_prose = element.block in _PROSE_TAGS and (
            element.zone != _ANYWHERE or element.in_post
        )
        if text and (
            is_prose
            or not element.in_header
            and (element.block in _HEADING_TAGS or not is_link_only)
        ):
            self._lines.append((element, text))
            self._article_has_prose |= (
                element.zone == _ARTICLE and element.block not in _HEADING_TAGS
            )

    def _child(self, tag: str, attributes: str) -> _Element:
        parent = self._stack[-1]
        role = tag
        level = _BoilerplateLevel.FRAME if tag == "form" else _BoilerplateLevel.NONE
        is_boilerplate = (
            parent.is_furniture
            or tag in _BOILERPLATE_TAGS
            or tag == "label"
            and self._open["form"] > 0
        )
        name_tokens = []
        if (
            attributes
            and not is_boilerplate
            and _RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
        ):
            values = {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
            }
            role = (
                "article"
                if values.get("itemprop") == "articleBody"
                else values.get("role", tag).lower()
            )
            if tag not in ("body", "main"):
                is_hidden = "hidden" in values or bool(
                    _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
                )
                is_boilerplate = is_hidden or role in _BOILERPLATE_ROLES
                if tag in _BLOCK_TAGS and tag not in _HEADING_TAGS:
                    name_tokens = list(
                        map(
                            _split_name,
                            f"{values.get('class', '')} {values.get('id', '')}".split(),
                        )
                    )
                    level = max(level, _classify_boilerplate(name_tokens))
        # HTML defines a nested article as a comment on the outer article.
        if tag == "article" and self._open[tag] and self._article_has_prose:
            level = _BoilerplateLevel.STRONG
        if level >= _BoilerplateLevel.FRAME:
            self._regions.append(_Region(parent.region, level))
        zone = (
            _ARTICLE
            if "article" in (tag, role)
            else _MAIN if "main" in (tag, role) else _ANYWHERE
        )
        return _Element(
            tag,
            tag if tag in _BLOCK_TAGS else parent.block,
            max(zone, parent.zone),
            (
                len(self._regions) - 1
                if level >= _BoilerplateLevel.FRAME
                else parent.region
            ),
            is_boilerplate,
            zone != _ARTICLE
            and (parent.is_doubted or level is _BoilerplateLevel.SLIGHT),
            parent.in_header or tag == "header",
            parent.in_link or tag == "a",
            parent.in_post or any(words & _ARTICLE_WORDS for words in name_tokens),
        )


def _is_article_prose(element: _Element) -> bool:
    return (
        element.zone == _ARTICLE
        and element.block in _PROSE_TAGS
        and not element.is_doubted
    )


def _decode_entities(text: str) -> str:
    return unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text


def _split_name(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}


def _classify_boilerplate(name_tokens: list[set[str]]) -> _BoilerplateLevel:
    """Return the highest boilerplate level among an element's classes and id. A name like `post` caps it at `FRAME`."""
    level = _BoilerplateLevel.NONE
    for words in name_tokens:
        if not (boilerplate_words := words & _BOILERPLATE_WORDS):
            continue
        if not words - boilerplate_words <= _GENERIC_WORDS:
            level = max(level, _BoilerplateLevel.SLIGHT)
        elif boilerplate_words <= _LAYOUT_WORDS:
            level = max(
                level,
                (
                    _BoilerplateLevel.PART
                    if words == boilerplate_words
                    else _BoilerplateLevel.FRAME
                ),
            )
        else:
            level = _BoilerplateLevel.STRONG
    return (
        min(level, _BoilerplateLevel.FRAME)
        if any(words and words <= _CONTAINER_WORDS for words in name_tokens)
        else level
    )
