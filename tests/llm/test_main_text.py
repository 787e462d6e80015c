"""Tests for main text extraction. The pages here, including ads and comments, are synthetic."""

import math
import re
from html import unescape
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from flowtally.llm import page_layouts, queries
from flowtally.llm.block_features import block_features
from flowtally.llm.crf import ChainCrf, forward_backward
from flowtally.llm.html_blocks import extract_leaf_blocks
from flowtally.llm.main_text import extract_main_text, main_text, train_extractor
from flowtally.llm.words import Ragged
from tests.llm.support import prose, with_conflicting_columns
from tests.llm.written_pages import PAGES
from tests.support import assert_rows_equal

BOILERPLATE_TEMPLATES = [
    '<nav><a href="/">{}</a></nav>',
    '<div><a href="/">{}</a></div>',
    '<div class="adSlot">{}.</div>',
    "<aside><p>{}.</p></aside>",
    '<section id="comments"><article><p>{}.</p></article></section>',
    "<footer>&copy; {}</footer>",
]


def generate_labelled_page(rng):
    def generate_boilerplate():
        return "".join(
            template.format(prose(rng, 9))
            for template in rng.sample(BOILERPLATE_TEMPLATES, 2)
        )

    lines = [prose(rng, rng.randint(1, 40)) for _ in range(rng.randint(1, 6))]
    body = "".join(
        f"<p>{line}</p>{generate_boilerplate() * (rng.random() < 0.3)}"
        for line in lines
    )
    tag = rng.choice(["article", "main", "div"])
    return (
        f"<body>{generate_boilerplate()}<{tag}>{body}</{tag}>{generate_boilerplate()}",
        "\n".join(lines),
    )


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "html STRING, main_text STRING")
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(18)
    edge_cases = [
        (None, "x"),
        ("<p>x", None),
        ("", ""),
        (f"<p>{'long ' * 99_999}line", ""),
    ]
    return train_extractor(
        make_pages_df(
            spark, [generate_labelled_page(rng) for _ in range(150)] + edge_cases
        )
    )


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "<p> a\n\t<b>b</b>c<br>d&nbsp;&amp;&#233;&#x4e2d;&lt;p&gt; </p>",
            ["a bc d &é中<p>"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        ("<div>a<p>b<p><b>c</div>d</span></p>e", ["a", "b", "c", "d", "e"]),
        ("<ul><li hidden>a<li>b<ul><li>c</ul></ul>", ["b", "c"]),
        ('<p style="display: none">a<p>b <button>c</button>', ["b"]),
        ("<table><tr><td hidden>a<td>b<tr><th>c</table>", ["b", "c"]),
        ("1 < 2 <![odd]> <a href=", ["1 < 2"]),
        ("<svg/><P title='a > b'>&#" + "9" * 5000 + ";<script>open", ["\ufffd"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(9),
)
def test_extracts_blocks_from_malformed_html(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(19)
    transitions = rng.normal(size=(2, 2))
    chains = [rng.normal(size=n) for n in (1, 7, 0, 4)]
    marginals = []
    transition_counts = np.zeros((2, 2))
    for scores in chains:
        weights = {
            path: math.exp(
                scores @ path + sum(transitions[step] for step in pairwise(path))
            )
            for path in product((0, 1), repeat=len(scores))
        }
        total = sum(weights.values())
        marginals += list(
            sum(np.array(path) * weight for path, weight in weights.items()) / total
        )
        for path, weight in weights.items():
            for step in pairwise(path):
                transition_counts[step] += weight / total
        crf = ChainCrf(
            {str(score): score for score in scores.tolist()}, transitions.tolist()
        )
        assert tuple(crf.decode([[feature] for feature in crf.weights])) == max(
            weights, key=weights.get
        )
    actual = forward_backward(
        Ragged(np.concatenate(chains), np.array([1, 7, 0, 4])), transitions
    )
    assert actual == (pytest.approx(marginals), pytest.approx(transition_counts))


def test_accuracy_on_held_out_pages(model):
    rng = Random(20)
    held_out_pages = [generate_labelled_page(rng) for _ in range(200)]
    assert (
        np.mean([main_text(html, model) == text for html, text in held_out_pages])
        >= 0.98
    )


def test_edge_case_rows(spark, model):
    lines = [f"line {i} of a very long article" for i in range(20_000)]
    long_page = ("<article><p>" + "<p>".join(lines), "\n".join(lines))
    rows = [
        (None, ""),
        (None, ""),
        ("", ""),
        ("<nav><a href=/>Home</a></nav>", ""),
        long_page,
    ]
    result_df = extract_main_text(
        make_pages_df(spark, rows).selectExpr("*", "1 AS text"), model
    )
    assert_rows_equal(
        result_df.select("text", "score"), [(text, "extra") for _, text in rows]
    )


def test_empty_tables(spark, model):
    assert_rows_equal(extract_main_text(make_pages_df(spark, []), model), [])
    assert main_text("<p>words", train_extractor(make_pages_df(spark, []))) == ""


@pytest.fixture(scope="module")
def standard(spark):
    return queries.train_default_extractor(spark)


CONTENT_LINES = ["A title", *(f"{prose(Random(seed), 30)}." for seed in range(3))]
TITLE, *PARAGRAPHS = f"<h1>{CONTENT_LINES[0]}</h1>", *(
    f"<p>{line}</p>" for line in CONTENT_LINES[1:]
)
COOKIE_NOTICE = (
    "We use cookies to improve your visit. By going on you agree to their use."
)


def wrap_in_boilerplate(content):
    return f'<body><nav><a href="/">Home</a></nav>{content}<footer>&copy; Us</footer></body>'


@pytest.mark.parametrize("title", [TITLE, ""], ids=["titled", "untitled"])
@pytest.mark.parametrize(
    "page",
    [
        wrap_in_boilerplate(
            '<div class="layout has-sidebar"><article>{}</article></div>'
        ),
        wrap_in_boilerplate('<div class="no-sidebar"><article>{}</article></div>'),
        wrap_in_boilerplate('<div class="content-sidebar-wrap"><div>{}</div></div>'),
        wrap_in_boilerplate('<article class="post category-social">{}</article>'),
        wrap_in_boilerplate('<article class="post category-legal">{}</article>'),
        wrap_in_boilerplate('<article class="post comments-open">{}</article>'),
        f"<form>{wrap_in_boilerplate('<article>{}</article>')}</form>",
    ],
    ids=range(7),
)
def test_extracts_article_despite_boilerplate_like_container_names(
    standard, page, title
):
    actual = main_text(page.format(title + "".join(PARAGRAPHS)), standard)
    assert actual.split("\n") == CONTENT_LINES[not title :]


@pytest.mark.parametrize(
    "before, within, after",
    [
        ("", '<div class="mainos">Cheap flights to the sun, book today.</div>', ""),
        (
            "",
            "",
            f'<div id="yorumlar"><p>{"Great piece. " * 30}</p><p>I disagree.</p></div>',
        ),
        (f"<div>{COOKIE_NOTICE}</div>", "", ""),
        ("", "", f"<div><p>{COOKIE_NOTICE}</p></div>"),
    ],
    ids=["advert", "comments", "notice before", "notice after"],
)
@pytest.mark.parametrize("tag", ["article", "div"])
def test_removes_boilerplate_with_unknown_or_missing_class_and_id(
    standard, tag, before, within, after
):
    article = f"<{tag}>{TITLE}{PARAGRAPHS[0]}{within}{''.join(PARAGRAPHS[1:])}</{tag}>"
    assert (
        main_text(wrap_in_boilerplate(before + article + after), standard).split("\n")
        == CONTENT_LINES
    )


def test_per_class_recall_on_handwritten_pages(standard):
    correct_by_label = {True: [], False: []}
    for page in PAGES:
        predictions = standard.decode(
            block_features(extract_leaf_blocks(page.replace("¶", "")))
        )
        for block, prediction in zip(
            extract_leaf_blocks(page), predictions, strict=True
        ):
            correct_by_label[is_main := block.text.startswith("¶")].append(
                prediction == is_main
            )
    assert min(np.mean(correct_by_label[True]), np.mean(correct_by_label[False])) >= 0.9


def test_accuracy_on_unseen_layouts(standard):
    held_out_pages = map(page_layouts.labelled_page, range(10_000, 10_300))
    assert (
        np.mean([main_text(html, standard) == text for html, text in held_out_pages])
        >= 0.85
    )


def test_extracts_sample_articles_exactly(spark, sample_dir):
    def extract_article_text(html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        lines = (
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = queries.read_table(spark, sample_dir, "pages").collect()
    expected = [
        (row.page_id, row.url, text := extract_article_text(row.html), len(text))
        for row in pages
    ]
    assert_rows_equal(queries.page_texts(spark, sample_dir), expected)
