"""Tests for exact article extraction from synthetic pages, with and without semantic markup."""

import html
import math
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberwind.llm import html_lines, queries
from emberwind.llm.main_text import (
    cluster_threshold,
    extract_main_text,
    extract_page_text,
    gaussian_smooth,
)
from tests.llm.corpora import conflicting_columns_preserved, generate_text

BLOCKS = [
    "A headline",
    generate_text(1, 90),
    "Yes.",
    generate_text(2, 60),
    generate_text(3, 120),
    "The end.",
]
BODY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
BODY_WITH_H2 = BODY.replace("h1>", "h2>")
LINKS = "<ul>" + "".join(f"<li><a href='/{n}'>Link {n}</a>" for n in range(8)) + "</ul>"
ASIDE = generate_text(4, 400)
LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{LINKS}</nav><article>{BODY}</article>"
    f"<aside><p>{ASIDE}</aside><footer>{ASIDE}</footer>",
    "classes": f"<div id=cookieNotice>{ASIDE}</div><div class='post has-sidebar'>{BODY}"
    f"<div class='ad-slot'>Buy now</div></div><div class=comments><p>{ASIDE}</div>",
    "unmarked": f"<div>{LINKS}</div><div>Buy one, get one free</div><div>{BODY}</div>"
    f"<div>{LINKS}<div>All rights reserved by the makers of this page</div>{LINKS}</div>",
    "flat": f"<div>Welcome</div>{LINKS}{BODY}{LINKS}<div>All rights reserved</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>{LINKS}<td>Imprint</table>",
    "wrapped in a form": f"<form><nav>{LINKS}</nav><div>{BODY}</div></form>",
    "furniture inside": f"<article><header>{BODY[:19]}</header>{BODY[19:]}<form><p>Name</form>"
    f"<p hidden>x</p><span class=ad>y</span>{LINKS}"
    f"<article class=comment>{ASIDE}</article></article>",
    "misleading wrapper": f"<div class=content-sidebar-wrap>{BODY_WITH_H2}</div>{LINKS}<div>Imprint</div>",
    "misnamed article": f"<nav>{LINKS}</nav><article class='post comments-open'>{BODY_WITH_H2}</article>",
    "untitled form": f"<form><nav>{LINKS}</nav>{BODY_WITH_H2}<div class=ad>Buy now</div></form>",
    "misnamed body": f"<article>{BODY[:19]}<div class='entry share-enabled'>{BODY[19:]}</article>",
    "misleading section": "<article>"
    + BODY.replace("<p>Yes.", "<section id=related-work><p>Yes.").replace(
        f"<p>{BLOCKS[4]}",
        f"</section><div class=ad-leaderboard>Buy now</div><p>{BLOCKS[4]}",
    ),
    "hidden without end": f"<article>{BODY[:19]}<p hidden>x<br>y{BODY[19:].replace('</p>', '')}",
    "unmarked comments": f"<article>{BODY}</article><div id=talk><p>{generate_text(5, 90)}</div>"
    f"<ol class=commentlist><li>{generate_text(6, 90)}</ol>",
    "endless comments": f"<div>{BODY}</div><div class=comments>{f'<p>{generate_text(7, 80)}' * 500}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = "<head><title>Title</title><style>p{}</style><script>t='</p><p>no'</script></head>"
    assert (
        extract_page_text(f"<html>{head}<body>{LAYOUTS[layout]}<!-- no -->").split("\n")
        == BLOCKS
    )


@pytest.mark.parametrize(
    "tag, sizes",
    [
        *product(("div", "article"), ((17, 3), (3, 17), (2, 30, 1))),
        ("article", (12, 8)),
    ],
    ids=str,
)
@pytest.mark.parametrize(
    "advert",
    [
        f"<div class=ad>{ASIDE}</div>",
        "<div>Buy now</div>",
        "<div><a href=x>Buy now</a></div>",
    ],
    ids=["marked", "unmarked", "link"],
)
def test_extracts_full_article_split_unevenly_by_ads(tag, sizes, advert):
    sections = [
        [generate_text(f"{n} {k}", 60) for k in range(size)]
        for n, size in enumerate(sizes)
    ]
    article_html = advert.join(
        f"<{tag}><p>{'</p><p>'.join(section)}</p></{tag}>" for section in sections
    )
    page = f"<div>{LINKS}</div>{article_html}<div>{LINKS}</div><div><p>{generate_text('imprint', 20)}</div>"
    assert extract_page_text(page).split("\n") == [
        block for section in sections for block in section
    ]


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p> a\n\t<b>b</b>c &amp;lt; &#233;&nbsp;&copy <br>d", "a bc &lt; é ©\nd"),
        (
            "<article><p><b>one<p>two</i></div><p><a href=x>link</a></article>",
            "one\ntwo\nlink",
        ),
        ("no markup at all", "no markup at all"),
        (
            "<nav>Home</nav><div class=ad>Buy</div><article></article><footer>Bye</footer>",
            "",
        ),
        ("<![weird[ x ]]><p>a &#" + "9" * 5000 + ";", "a �"),
        ("<div>" * 20_000 + "deep", "deep"),
        (
            "<p>She read <a class='wiki social'>sociology</a> in Oslo",
            "She read sociology in Oslo",
        ),
    ],
    ids=range(7),
)
def test_handles_small_and_malformed_pages(page, text):
    assert extract_page_text(page) == text


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <li> <td> <tr> <nav> </nav> <article> </article> "
            "<main> <h1> <script> </script> <svg> <br/> <!-- --> <![ <? & &#x < > a word".split()
        )
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    text = extract_page_text(" ".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_smoothing_preserves_constant_input_and_threshold_separates_clusters():
    assert np.allclose(gaussian_smooth(np.full(3, 7.0), 1.5), 7)
    assert cluster_threshold(np.array([1, 2, 3, 90, 110.0])) == 50


@pytest.mark.parametrize("layout", ["unmarked", "flat", "table", "misleading wrapper"])
def test_text_to_tag_ratio_selection_matches_reference(monkeypatch, layout):
    monkeypatch.setattr(html_lines, "FURNITURE_WORDS", frozenset())
    paragraphs = [generate_text(n, 70 + 9 * n) for n in range(6)]
    page = (
        LAYOUTS[layout]
        .replace(BODY_WITH_H2, BODY)
        .replace(BODY, f"<p>{'</p><p>'.join(paragraphs)}</p>")
    )
    matches = re.findall(r"((?:<[^>]*>)+)([^<]+)", page)
    ratios = [len(text) / tags.count("<") for tags, text in matches]

    def smooth_ratio(index):
        weights = [
            math.exp(-(((index - other_index) / 1.5) ** 2) / 2)
            for other_index in range(len(ratios))
        ]
        return np.average(ratios, weights=weights)

    scores = [min(ratio, smooth_ratio(index)) for index, ratio in enumerate(ratios)]
    splits = [
        ([s for s in scores if s < threshold], [s for s in scores if s >= threshold])
        for threshold in scores
    ]
    _, high = min(
        (sum(np.square(low)) + np.var(high) * len(high), high) for low, high in splits
    )
    expected = [text for (_, text), score in zip(matches, scores) if score in high]
    assert extract_page_text(page).split("\n") == expected == paragraphs


def test_returns_one_row_per_edge_case_page(table):
    long_text = generate_text("long", 300_000)
    rows = [(1, None), (2, ""), (None, f"<p>{long_text}"), (3, BODY), (3, BODY)]
    actual = extract_main_text(table("page_id bigint, html string", rows)).collect()
    assert Counter(row.text for row in actual) == {
        "": 2,
        long_text: 1,
        "\n".join(BLOCKS): 2,
    }
    assert conflicting_columns_preserved(actual)
    assert extract_main_text(table("page_id bigint, html string", [])).count() == 0


def test_query_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*?)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = queries.read_table(spark, sample_dir, "pages").collect()
    actual = {
        row.page_id: row.text for row in queries.page_texts(spark, sample_dir).collect()
    }
    assert actual == {page.page_id: extract_article(page.html) for page in pages}
