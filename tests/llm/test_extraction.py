"""Tests for main text extraction on pages held out from training. All pages defined here are synthetic."""

import html
import re
from random import Random

import numpy as np
import pytest

from sparklane.llm import queries
from sparklane.llm.extraction import main_text
from sparklane.llm.extraction.blocks import parse_html
from sparklane.llm.extraction.features import build_block_features
from sparklane.llm.extraction.layouts import generate_labelled_page
from sparklane.llm.extraction.lstm import BiLstm
from sparklane.llm.frames import bounded_sample
from tests.llm.corpus import generate_text, read_sample_table, with_conflicting_columns
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.tables import make_dataframe

PAGE_SCHEMA = "page_id bigint, html string"
ARTICLE = [
    "A title",
    generate_text(60, 1) + ".",
    "Short.",
    generate_text(90, 2) + ".",
    generate_text(25, 3) + ".",
]
BODY = "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p><p>{}</p>".format(*ARTICLE)
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a></li>' for word in generate_text(5, 4).split()
)
OTHER_TEXT = generate_text(35, 5) + "."

LAYOUTS = [
    f"<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{BODY}</article>"
    f'<section id="comments"><article><p>{OTHER_TEXT}</p></article></section></main><aside><p>{OTHER_TEXT}</p></aside>'
    f"<footer><p>{OTHER_TEXT}</p></footer>",
    f'<div class="cookieBanner">{OTHER_TEXT}</div><div class="wrap has-sidebar"><div class="post-body">{BODY}'
    f'<div class="share">Share it</div></div><div class="sidebar"><p>{OTHER_TEXT}</p></div></div>'
    f"<form><p>{OTHER_TEXT}</p></form>",
    f'<div class="x1"><ul>{LINKS}</ul></div><div class="k9"><div class="q">{BODY}</div>'
    f'<div class="z"><h3>More</h3><ul>{LINKS}</ul></div></div><div class="w">&copy; Somebody</div>',
    f'<table><tr><td><ul>{LINKS}</ul><td><h1>{ARTICLE[0]}</h1>{"<br><br>".join(ARTICLE[1:])}</table><p>&copy; Us',
    f"<article><header><h1>{ARTICLE[0]}</h1></header><p>{ARTICLE[1]}<div class='ad'>{OTHER_TEXT}</div><h2>{ARTICLE[2]}</h2>"
    f"<blockquote>{ARTICLE[3]}</blockquote><ul><li>{ARTICLE[4]}</ul><footer>Filed somewhere</footer></article>",
    BODY,
]


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return main_text.train(read_sample_table(spark, sample_dir, "pages"))


def test_parses_html_into_blocks():
    page = parse_html(
        '<title>t</title><style>p{}</style><script>var t="</p>";</script><!-- <p>c --><p> a<b>b</b>\n &amp;&nbsp;&#x41;'
        "<br>c<p>d</span></div><ul><li>e<li><a href=x>f</a> g</ul><div hidden><p>h</div>i<span hidden>j</span><button>k"
        "</button> 1 < 2"
    )
    actual = [
        (block.text, block.element.tag, block.link_chars) for block in page.blocks
    ]
    assert actual[:3] == [("ab & A", "p", 0), ("c", "p", 0), ("d", "p", 0)]
    assert actual[3:] == [("e", "li", 0), ("f g", "li", 1), ("i 1 < 2", "html", 0)]


@pytest.mark.parametrize(
    "before",
    [
        "<div><span hidden>x</div>",
        "<form><button>x</form>",
        "<nav><svg><path>x</nav>",
        "<div><button><div>x</div>x</section>x</div>",
        "<div><span hidden><span>x</span>x</span></div>",
        "<div><template></div>x</template></div>",
    ],
)
def test_skipped_element_closes_with_enclosing_block(before):
    assert [block.text for block in parse_html(f"{before}<p>article").blocks] == [
        "article"
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm(
        *(rng.normal(size=param.shape) for param in BiLstm.untrained(3, 2, rng))
    )
    inputs = rng.normal(size=(7, 3))
    lengths = np.array([2, 0, 4, 1])
    labels = np.array([0, 1, 1, np.nan, 0, 1, 0])

    def compute_loss():
        return -np.nansum(
            np.log(abs(1 - labels - model.probabilities(inputs, lengths)))
        ) / len(labels)

    for weights, gradient in zip(model, model.gradients(inputs, lengths, labels)):
        baseline_loss = compute_loss()
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        weights += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_context_is_bidirectional_and_does_not_leak_across_sequences():
    rng = np.random.default_rng(0)
    model = BiLstm.untrained(3, 4, rng)
    inputs = rng.normal(size=(7, 3))
    lengths = np.array([2, 3, 2])
    baseline = model.probabilities(inputs, lengths)
    inputs[3] += 1
    assert np.flatnonzero(
        model.probabilities(inputs, lengths) != baseline
    ).tolist() == [2, 3, 4]


def test_extracts_article_from_handwritten_layouts(spark, labeller):
    extracted_df = main_text.extract_main_text(
        make_dataframe(spark, enumerate(LAYOUTS), PAGE_SCHEMA), labeller
    )
    assert_rows(
        extracted_df.drop("html"),
        [(n, "\n".join(ARTICLE)) for n in range(len(LAYOUTS))],
    )


def test_accuracy_on_held_out_layouts(labeller):
    rng = Random(1234)
    paragraphs = [generate_text(5 + n % 90, n) + "." for n in range(300)]
    pages, labels = zip(*(generate_labelled_page(paragraphs, rng) for _ in range(300)))
    probabilities = labeller.probabilities(
        build_block_features(pages), np.array(list(map(len, labels)))
    )
    assert np.mean((probabilities >= 0.5) == np.concatenate(labels)) >= 0.98


def test_handles_edge_case_pages(spark, labeller):
    paragraphs = [generate_text(20, n) + "." for n in range(3000)]
    expected_by_html = {
        None: "",
        "": "",
        "<script>never closed": "",
        f"<nav><ul>{LINKS}</ul></nav>": "",
        "<div>" * 5000 + f"<article>{BODY}": "\n".join(ARTICLE),
        f"<article><p>{'<p>'.join(paragraphs)}</article>": "\n".join(paragraphs),
        f"<![what[ ]]><?php ?><article><p>{generate_text(100_000, 0)}": generate_text(
            100_000, 0
        ),
    }
    pages_df = with_conflicting_columns(
        make_dataframe(
            spark, [(None, page) for page in expected_by_html] * 2, PAGE_SCHEMA
        )
    )
    actual = collect_sorted_rows(
        main_text.extract_main_text(pages_df.selectExpr("*", "1 AS text"), labeller),
        "html",
        "text",
    )
    assert len(actual) == 2 * len(expected_by_html) and all(
        text == expected_by_html[page] for page, text in actual
    )


def test_duplicate_pages_do_not_skew_sample(spark):
    pages_df = spark.range(300).selectExpr("string(id) AS html")
    (first_page,) = bounded_sample(pages_df, "html", 1).first()
    duplicated_df = pages_df.union(
        make_dataframe(spark, [(first_page,)] * 150, "html string")
    )
    assert collect_sorted_rows(
        bounded_sample(duplicated_df, "html", 50)
    ) == collect_sorted_rows(bounded_sample(pages_df, "html", 50))


def test_handles_empty_input(spark):
    pages_df = make_dataframe(spark, [], PAGE_SCHEMA)
    assert (
        main_text.extract_main_text(
            pages_df,
            main_text.train(pages_df, main_text.TrainingConfig(drawn_pages=5, steps=2)),
        ).collect()
        == []
    )


def test_main_texts_query_matches_reference(spark, sample_dir):
    def extract_article(page):
        article_html = "".join(
            re.findall("(?s)<article>(.*)</article>", page or "")
        ).replace("<b>", "")
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        return "\n".join(filter(None, blocks))

    pages = collect_sorted_rows(read_sample_table(spark, sample_dir, "pages"))
    assert_rows(
        queries.main_texts(spark, sample_dir),
        [
            (page_id, url, text := extract_article(page), len(text))
            for page_id, url, page in pages
        ],
    )
