"""Tests for wrapper induction and main-text extraction. All pages and sites defined here are synthetic."""

from __future__ import annotations

import itertools
import random
import re
from functools import reduce
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkgauge.execution import create_local_dataframe
from linkgauge.llm import queries
from linkgauge.llm.extraction import extract_main_text, infer_wrappers
from linkgauge.llm.markup import TextBlock, tokenize_html
from linkgauge.llm.wrappers import (
    MATCH_BONUS,
    MAX_NODES,
    align,
    generalize,
    build_page_pattern,
    resemblance,
    prune_wrapper,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import prose, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"
COOKIE_NOTICE = (
    "We use cookies to improve this site, and by reading on you agree to all of them."
)

# Maps each layout name to (page template, user comment template).
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1></header>{body}"
        "<aside>{advert}</aside>{more}<footer>{blurb}</footer></article>"
        "<section id=comments>{comments}</section></main>"
        "<form><label>Mail</label><button>Send</button></form><footer>{notice}</footer>",
        "<article class=comment><p>{remark}</p></article>",
    ),
    "named": (
        "<div class='page has-sidebar'><div id=topMenu>{menu}</div><div class=cookie-bar>{notice}</div>"
        "<div class=post><h1>{title}</h1>"
        "<div class=text>{body}</div><div class=ad-slot>{advert}</div><div class=text>{more}</div></div>"
        "<div class=sidebar><p>{blurb}</div><div class=comments>{comments}</div></div>",
        "<div class=entry><b>{name}</b><p>{remark}</p></div>",
    ),
    "opaque": (
        "<div class=q1>{menu}</div><div class=q2><p>{notice}</p></div>"
        "<div class=q3><div class=q4><h1>{title}</h1>{body}{more}"
        "<p>{notice}</p><div class=q9>{menu}</div></div><div class=q5><p>{blurb}</p></div>"
        "<div class=q6><h3>Views</h3>{comments}</div></div>"
        "<div class=q8>{advert}</div>",
        "<div class=q7><span>{name}</span><p>{remark}</p></div>",
    ),
    "bare": (
        "<div>{menu}</div><div>{advert}</div><div><h1>{title}</h1>{body}{more}</div>"
        "<div><p>{blurb}</p></div><div>{comments}</div><div>{notice}</div>",
        "<div><p>{name}</p><p>{remark}</p></div>",
    ),
    "untitled": (
        "<div class=top><h1>Site</h1>{menu}</div><div class=a><h2>{title}</h2>{body}{more}</div>"
        "<div class=b><p>{blurb}</p></div><ol class=c>{comments}</ol>",
        "<li><b>{name}</b><p>{remark}</p></li>",
    ),
    "table": (
        "<form><table><tr><td colspan=3>{notice}<tr><td>{menu}<td><h1>{title}</h1>{body}{more}"
        "<td>{advert}<tr><td>{comments}</table></form>",
        "<div><i>{name}</i><br>{remark}</div>",
    ),
}


def page(layout: str, seed: int) -> tuple[str, str]:
    """Return a generated page's HTML and article text. Every fifth article is shorter than its boilerplate."""
    rng = random.Random(seed)

    def random_words(count: int) -> str:
        return " ".join(prose(rng.randrange(10**9), count))

    title = random_words(5)
    blocks = [
        random_words(4 if seed % 5 == 0 else 60) for _ in range(rng.randint(3, 9))
    ]
    block_templates = ["<p>{}</p>"] * 5 + [
        "<p><em>{}</em>",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote><p>{}</p></blockquote>",
    ]
    html_blocks = [
        (
            rng.choice(block_templates)
            if 0 < position < len(blocks) - 1
            else block_templates[0]
        ).format(block)
        for position, block in enumerate(blocks)
    ]
    page_template, comment_template = LAYOUTS[layout]
    html = page_template.format(
        title=title,
        body="".join(html_blocks[:2]),
        more="".join(html_blocks[2:]),
        menu="<ul>"
        + "".join(
            f"<li><a href=/{i}>{random_words(2)}</a>" for i in range(rng.randint(3, 7))
        )
        + "</ul>",
        comments="".join(
            comment_template.format(name=random_words(1), remark=random_words(40))
            for _ in range(rng.randint(0, 9))
        ),
        advert=random_words(20),
        blurb=random_words(30),
        notice=COOKIE_NOTICE,
    )
    return (
        f"<html><head><title>{title}</title></head><body>{html}</body></html>",
        " ".join([title, *blocks]),
    )


def induce_page_wrapper(pages: list[str]):
    return reduce(
        generalize, (build_page_pattern(tokenize_html(html))[0] for html in pages)
    )


def test_mismatches_become_optional_and_repeated_groups():
    pages = [
        "<h1>a</h1><ul><li>b</ul>",
        "<h1>c</h1><div>d</div><ul><li>e<li>f</ul><dl><dt>g<dd>h<dt>i<dd>j</dl>",
    ]
    expected = "<page><h1>#text</>(<div>#text</>)?<ul>(<li>#text</>)+</>(<dl>((<dt>#text</>)?(<dd>#text</>)?)+</>)?</>"
    assert induce_page_wrapper(pages).expression() == expected


HTML_FRAGMENTS = st.sampled_from(
    ["<div>", "<div class=a>", "</div>", "<p>", "</p>", "<li>", "<br>", "x"]
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(HTML_FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=5)
)
def test_wrapper_matches_every_training_page(pages):
    expression = induce_page_wrapper(pages).expression()
    for html in pages:
        tokens = (
            "#text" if isinstance(token, TextBlock) else f"<{token or '/'}>"
            for token in tokenize_html(html)
        )
        assert re.fullmatch(expression, f"<page>{''.join(tokens)}</>")


SIBLING_ELEMENTS = st.lists(
    st.sampled_from(["<div><p>x", "<div><p>x<li>y", "<div><li>y", "<div>x", "<p>x"]),
    max_size=5,
)


@settings(deadline=None)
@given(SIBLING_ELEMENTS, SIBLING_ELEMENTS)
def test_alignment_is_optimal(first, second):
    def score_alignment(pairs) -> float:
        return sum(
            MATCH_BONUS + resemblance(a, b)
            for a, b in pairs
            if a and b and a.label == b.label
        )

    left, right = (
        [induce_page_wrapper([html]).children[0] for html in side]
        for side in (first, second)
    )
    candidates = (
        itertools.product(*(itertools.combinations(side, n) for side in (left, right)))
        for n in range(6)
    )
    pairs = align(left, right)
    assert [[pair[side] for pair in pairs if pair[side]] for side in (0, 1)] == [
        left,
        right,
    ]
    assert score_alignment(pairs) == pytest.approx(
        max(
            score_alignment(zip(*candidate, strict=True))
            for candidate in itertools.chain(*candidates)
        )
    )


def test_pruning_oversized_wrapper_keeps_shared_nodes():
    pages = [
        f"<p>text</p><div class={name}>{'<div>x' * 30}</div>"
        for name in sorted(set(prose(1, 90)))
    ]
    assert sum(1 for _ in induce_page_wrapper(pages).walk()) > MAX_NODES
    assert (
        prune_wrapper(induce_page_wrapper(pages)).expression() == "<page><p>#text</></>"
    )


def test_removes_cookie_notice_when_template_exceeds_max_nodes(spark):
    names = sorted(set(prose(1, 9_000)))[: MAX_NODES // 2 + 1]
    menu = "".join(f"<div class={name}><a href=/>{name}</a></div>" for name in names)
    articles = [" ".join(prose(seed, 80)) for seed in range(5)]
    pages = [
        f"<div>{menu}</div><article><p>{text}</p><div>{COOKIE_NOTICE}</div></article>"
        for text in articles
    ]
    assert sum(1 for _ in prune_wrapper(induce_page_wrapper(pages)).walk()) > MAX_NODES
    pages_df = create_local_dataframe(
        spark,
        [(seed, "https://site.example/", html) for seed, html in enumerate(pages)],
        SCHEMA,
    )
    assert_same_rows(
        extract_main_text(pages_df).select("page_id", "text"), enumerate(articles)
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(spark, layout):
    pages = [page(layout, seed) for seed in range(30)]
    pages_df = create_local_dataframe(
        spark,
        [
            (seed, f"https://site.example/{seed}", html)
            for seed, (html, _) in enumerate(pages)
        ],
        SCHEMA,
    )
    assert_same_rows(
        extract_main_text(pages_df).select("page_id", "text"),
        enumerate(text for _, text in pages),
    )


# (article markup, expected text) pairs where a class name, ID or static text could be mistaken for boilerplate.
BOILERPLATE_FALSE_POSITIVES = [
    ("<div class='entry-content comments-open'><p>{0}</p><p>{1}</p></div>", "{0} {1}"),
    (
        "<div class='content no-sidebar'><p>{0}</p><p>{1}</p></div><div class=gdpr-consent>{2}</div>",
        "{0} {1}",
    ),
    (
        "<p>{0}</p><section id=related-work><h2>Related work</h2><p>{2}</p></section>",
        "{0} Related work {2}",
    ),
    (
        "<p>{0}</p><pre><code>x = 1 <span class='token comment'># {2}</span></code></pre>",
        "{0} x = 1 # {2}",
    ),
    (
        "<h2>Ingredients</h2><p>{0}</p><p>Subscribe today</p><p>{1}</p><h3>Share</h3>",
        "Ingredients {0} {1}",
    ),
    (
        "<p>{0}</p><table><tr><th>Name<th>Kept<tr><td>{2}<td>yes</table><p>{1}</p>",
        "{0} Name Kept {2} yes {1}",
    ),
]


def test_keeps_full_article_despite_boilerplate_like_markup_and_deep_nesting(spark):
    rows, expected = [], []
    for (case, (markup, text)), depth, seed in itertools.product(
        enumerate(BOILERPLATE_FALSE_POSITIVES), (0, 3_000), range(8)
    ):
        title, *parts = (
            " ".join(prose(4 * seed + n, size))
            for n, size in enumerate((4, 60, 60, 10))
        )
        body = f"<nav>MENU</nav><article><h1>{title}</h1>{markup.format(*parts)}</article><footer>FOOT</footer>"
        rows.append(
            (len(rows), f"https://site{case}-{depth}.example/", "<div>" * depth + body)
        )
        expected.append(f"{title} {text.format(*parts)}")
    assert_same_rows(
        extract_main_text(create_local_dataframe(spark, rows, SCHEMA)).select(
            "page_id", "text"
        ),
        enumerate(expected),
    )


def test_aligns_one_thousand_distinct_siblings():
    blocks = [
        f"<div><p class={name}>x</p></div>"
        for name in sorted(set(prose(1, 9_000)))[:1_001]
    ]
    wrapper = induce_page_wrapper(["".join(blocks[:-1]), "".join(blocks[1:])])
    assert [node.n_pages for node in wrapper.children] == [1, *[2] * 999, 1]


def test_report_matches_article_element_text(spark, data_dir, database):
    expected = []
    for page_id, url, html in database.sql(
        "SELECT page_id, url, html FROM pages"
    ).fetchall():
        text = " ".join(
            unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article.*</article>", html)[0])
            ).split()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, data_dir), expected)


def test_wrappers_do_not_depend_on_partitioning(spark):
    rows = [
        (seed, f"HTTP://me@{layout}.Example:80/{seed}", page(layout, seed)[0])
        for layout in LAYOUTS
        for seed in range(12)
    ]
    pages_df = create_local_dataframe(spark, rows, SCHEMA)
    wrappers = infer_wrappers(pages_df.coalesce(1)).collect()
    assert {row.host for row in wrappers} == {f"{layout}.example" for layout in LAYOUTS}
    assert_same_rows(infer_wrappers(pages_df.repartition(5)), wrappers)


def test_handles_edge_case_pages(spark, either_join):
    cases = [
        (None, ""),
        ("", ""),
        ("<nav><a href=/>Home</a></nav><div class=ad>Buy</div><article></article>", ""),
        (
            "1 < 2 &amp;&nbsp;\n un<b>bro</b>ken &#x1F600; &lt;p&gt;",
            "1 < 2 & unbroken 😀 <p>",
        ),
        (
            '<p title="a>b">x<script>"</p><p>no"</script><!-- <p>no --><br>y<span hidden>no</span><p class="cut',
            "x y",
        ),
        (
            "<p>a</p><ol><li>b<p>c</p><li>d<p>e</p></ol><p>f &#" + "9" * 5_000,
            "a b c d e f \N{REPLACEMENT CHARACTER}",
        ),
        ("<div>" * 5_000 + "deep", "deep"),
        (
            "<article>" + "<p>long</p><h2>one</h2>" * 20_000,
            " ".join(["long one"] * 20_000),
        ),
    ]
    duplicate_rows = [(7, "http://copies.example/", "<h1>Same</h1><p>article</p>")] * 5
    pages_df = with_conflicting_columns(
        create_local_dataframe(
            spark, [(None, None, html) for html, _ in cases] + duplicate_rows, SCHEMA
        )
    )
    expected = [(None, None, text, len(text)) for _, text in cases] + [
        (*row[:2], "Same article", 12) for row in duplicate_rows
    ]
    assert_same_rows(extract_main_text(pages_df), expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []
