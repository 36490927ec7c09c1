"""Tests for main text extraction. All pages, hosts and comments are synthetic; some HTML is deliberately malformed."""

from __future__ import annotations

from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.builders import create_df, collect_sorted_rows
from tests.llm.corpora import sort_rows, generate_text
from tidebook.llm.alignment import compute_lcs_mask
from tidebook.llm.html_lines import parse_page
from tidebook.llm.main_text import extract_main_text

SEQUENCES = st.lists(st.integers(0, 5), max_size=25)


def assert_extracted(spark, cases):
    """Check the extracted text for each (page ID, URL, HTML, expected text) tuple in `cases`."""
    pages = create_df(
        spark, "page_id long, url string, html string", cases
    ).repartition(3)
    result = extract_main_text(
        pages.withColumns(dict.fromkeys(["text", "key", "host", "lines"], lit(1)))
    )
    assert collect_sorted_rows(result) == sort_rows(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )


def reference_alignment(left, right):
    """Return the indices in `left` of a longest common subsequence, using the full dynamic programming table."""
    lcs = [[()] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, j in np.ndindex(len(left), len(right)):
        lcs[i + 1][j + 1] = max(
            lcs[i][j] + (i,) * (left[i] == right[j]),
            lcs[i][j + 1],
            lcs[i + 1][j],
            key=len,
        )
    return lcs[-1][-1]


def make_non_semantic_page(section, *paragraphs, title=None):
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    article = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    return (
        f"<title>{title or paragraphs[:1]}</title><div>Welcome to the {section} pages</div>"
        f"<div>{article}</div><div>All rights reserved</div>"
    )


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (None, []),
        (
            "1 < 2 &amp;lt; 3 &#x41;&eacute;&nbsp;\n b &unknown;",
            ["1 < 2 &lt; 3 Aé b &unknown;"],
        ),
        (
            "<P>un<B>broken</B> <a href='x>y'>word</a><BR>next<p>last</div>",
            ["unbroken word", "next", "last"],
        ),
        (
            '<script>var t="</p>"</script><style>p{}</style><!-- <p>no --><p>yes<!-- cut',
            ["yes"],
        ),
        (
            "<header><h1>Site</h1></header><nav>a</nav><aside>b</aside><form>c</form>text<footer>d",
            ["text"],
        ),
        (
            "<div class='top-ad'><p>buy</div><p id=cookieNotice>ok<p class='lead has-ads'>text<p hidden>no",
            ["text"],
        ),
        (
            "<ul><li><a href=/>Home</a><li><a href=/b>More</a></ul><ul><li>one<li>two</ul>",
            ["one", "two"],
        ),
        (
            "<p>teaser<article><header><h1>Top</h1>by me</header><p>body<div class=comments><p>Nice!",
            ["Top", "body"],
        ),
        (
            "<p>story</p><article>a far longer teaser</article>",
            ["story", "a far longer teaser"],
        ),
        (
            "<main><div><h1>Top</h1><p>a long first part</div><div><p>rest</div>",
            ["Top", "a long first part", "rest"],
        ),
        (
            "<article><p>closed at <span class=share-price>41 dollars</span> today",
            ["closed at 41 dollars today"],
        ),
        (
            "<article><h2 id=social>Policy</h2><section id=related-work><p>Earlier",
            ["Policy", "Earlier"],
        ),
        (
            "<div class='layout sidebar-right'><h2>Top</h2><p>post</p><div class=sidebar>a longer box",
            ["Top", "post"],
        ),
        (
            "<div class=sidebar><h2>Top</h2><p>post</p></div><div class=cookie-notice>We use cookies",
            ["Top", "post"],
        ),
        (
            "<div class=cookie-notice>We use cookies</div><div id=sidebar>Box</div><article></article>",
            [],
        ),
        (
            "<div>Hi</div><div class=widget><h2>Top</h2><p>the post</p></div>",
            ["Hi", "Top", "the post"],
        ),
        (
            "<article>More</article><div class=sidebar-left><h2>Top</h2><p>the post",
            ["More", "Top", "the post"],
        ),
        (
            "<header><h1>Site</h1></header><div class=post><header><h2>Top</h2></header><p>body",
            ["Top", "body"],
        ),
        (
            "<main><form><p>the post</p><p><a href=/>Full report</a></form>",
            ["the post", "Full report"],
        ),
        ("<article class='post comments-open'><h2>Top</h2><p>post", ["Top", "post"]),
        (
            "<form><label>Find</label><h2>Top</h2><p>post</p><div id=comments><p>A much longer comment",
            ["Top", "post"],
        ),
        (
            "<main><div class=sidebar-right><h2>Top</h2><p>the post</p></div><form>Find",
            ["Top", "the post"],
        ),
        (
            "<article><header><h2>Headline</h2><p>Standfirst</p></header><p>body",
            ["Headline", "Standfirst", "body"],
        ),
        (
            "<article><h2>Top</h2><p>body</p><section><article><p>A much longer comment</article>",
            ["Top", "body"],
        ),
        ("<article><h1>Top</h1><article><p>body</article></article>", ["Top", "body"]),
        (
            "<p>See <a href=/>the long report of the committee</a>.",
            ["See the long report of the committee."],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/b>More</a></div><div>outside</div><main><p>body",
            ["body"],
        ),
        (
            "<div><h1>Site</h1>motto</div><div><p>the longer story</div>",
            ["Site", "motto", "the longer story"],
        ),
        (
            "<form><div class=sidebar-left><div id=header>Site</div><main>text<form>Find</form>",
            ["text"],
        ),
        (
            "<article class=comments-open><div class=post-header><h1>Top</h1></div>text",
            ["Top", "text"],
        ),
        ("<p>text<a href='cut", ["text"]),
        ("&#" + "9" * 5_000 + ";&#0000000065;", ["�A"]),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parses_html_into_lines(html, lines):
    assert [line.text for line in parse_page(html).lines] == lines


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_is_longest_common_subsequence(left, right):
    subsequence = np.array(left)[compute_lcs_mask(left, right)]
    right_iter = iter(right)
    assert len(subsequence) == len(reference_alignment(left, right)) and all(
        item in right_iter for item in subsequence
    )


def test_removes_section_specific_boilerplate(spark, many_partitions):
    cases = [
        (
            n,
            f"https://Big.example/{section}/{n:02}",
            make_non_semantic_page(section, f"{section} {n}"),
            f"{section} {n}",
        )
        for section in ("arts", "news", "sport")
        for n in range(20)
    ]
    cases += [
        (
            n,
            f"http://small{host}.example/{n}",
            make_non_semantic_page("home", f"story {n}"),
            f"story {n}",
        )
        for host in range(30)
        for n in range(2)
    ]
    assert_extracted(spark, cases)


def test_preserves_article_for_duplicates_single_page_hosts_and_edge_cases(spark):
    story = "A story that is far longer than all the template around it"
    long_story = "word " * 50_000 + "end"
    full_text = f"Welcome to the home pages\n{story}\nAll rights reserved"
    assert_extracted(
        spark,
        [
            (1, "http://a.example/1", make_non_semantic_page("home", "first"), "first"),
            (
                2,
                "http://a.example/2",
                make_non_semantic_page("home", story, "today"),
                f"{story}\ntoday",
            ),
            (
                2,
                "http://a.example/2",
                make_non_semantic_page("home", story, "today"),
                f"{story}\ntoday",
            ),
            (
                3,
                "https://a.example/2#top",
                make_non_semantic_page("home", story),
                story,
            ),
            (
                4,
                "http://a.example/2?print",
                make_non_semantic_page("home", story, "printed"),
                f"{story}\nprinted",
            ),
            (
                5,
                "http://a.example/3",
                make_non_semantic_page("home", long_story),
                long_story,
            ),
            (6, "http://a.example/4", make_non_semantic_page("home"), ""),
            (7, "http://a.example/5", None, ""),
            (
                8,
                "http://lone.example/",
                make_non_semantic_page("home", story),
                full_text,
            ),
            (None, None, make_non_semantic_page("home", story), full_text),
            (9, "not a url", "", ""),
        ],
    )


def test_keeps_line_shared_only_with_nearest_page(spark):
    articles = [["a"], ["b", "Quoted"], ["c", "Quoted"], ["d"]]
    cases = [
        (
            n,
            f"//a.example/{n}",
            make_non_semantic_page("home", *lines),
            "\n".join(lines),
        )
        for n, lines in enumerate(articles)
    ]
    assert_extracted(spark, cases)


def test_keeps_article_paragraph_shared_with_neighbour(spark):
    def make_page(title):
        return f"<article><h1>{title}</h1><p>Quoted in both</p><div>Tell a friend</div></article>"

    assert_extracted(
        spark,
        [
            (n, f"//a.example/{n}", make_page(n), f"{n}\nQuoted in both")
            for n in range(2)
        ],
    )


def test_removes_notice_repeated_in_every_article(spark):
    def make_page(n):
        return f"<article><h1>Top {n}</h1><p>Story {n}</p><p>Subscribe to our newsletter today</p><p>End {n}</article>"

    assert_extracted(
        spark,
        [
            (n, f"//a.example/{n}", make_page(n), f"Top {n}\nStory {n}\nEnd {n}")
            for n in range(6)
        ],
    )


def test_keeps_identical_body_on_pages_with_different_titles(spark):
    story = "One story that two neighbouring pages tell in the very same words"
    articles = [
        ("First title", story),
        ("Second title", story),
        ("Third title", "Other news"),
    ]
    cases = [
        (
            n,
            f"//a.example/{n}",
            make_non_semantic_page("home", *lines),
            "\n".join(lines),
        )
        for n, lines in enumerate(articles)
    ]
    assert_extracted(spark, cases)


def test_boilerplate_removal_matches_reference_across_templates(spark, many_partitions):
    rng, lines_by_page = Random(8), {}
    for host, section, tag in [
        ("a", "blog", "div"),
        ("a", "shop", "td"),
        ("b", "blog", "p"),
        ("c", "wiki", "li"),
    ]:
        template = [generate_text(rng, rng.randint(1, 12)) for _ in range(6)]
        for number in rng.sample(range(10_000), 90):
            story = [
                generate_text(rng, rng.randint(1, 30)) for _ in range(rng.randint(2, 6))
            ]
            lines = [
                *template[:2],
                story[0],
                template[2],
                *story[1:],
                *template[3:],
                template[0],
            ]
            lines_by_page[f"https://{host}.example/{section}/{number}", tag] = lines

    def compute_expected_text(url, lines):
        nearest = max(
            (key for key in lines_by_page if key[0] != url),
            key=lambda key: len(commonprefix([key[0], url])),
        )
        shared_indices = reference_alignment(lines, lines_by_page[nearest])
        return "\n".join(
            line for index, line in enumerate(lines) if index not in shared_indices
        )

    cases = [
        (
            n,
            url,
            "".join(f"<{tag}>{line}</{tag}>" for line in lines),
            compute_expected_text(url, lines),
        )
        for n, ((url, tag), lines) in enumerate(lines_by_page.items())
    ]
    assert_extracted(spark, cases)


def test_removes_boilerplate_from_every_fetch_of_frequently_crawled_url(spark):
    cases = [
        (
            n,
            "//a.example/live",
            make_non_semantic_page("home", f"update {n}"),
            f"update {n}",
        )
        for n in range(700)
    ]
    assert_extracted(
        spark,
        [
            *cases,
            (-1, "//a.example/about", make_non_semantic_page("home", "about"), "about"),
        ],
    )


def test_aligns_very_long_pages():
    rng = Random(2)
    original = list(range(40_000))
    moved = set(rng.sample(original[:20_000], 50))
    reordered = [line for line in original if line not in moved] + sorted(moved)
    assert set(np.flatnonzero(~compute_lcs_mask(original, reordered))) == moved
