import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import plans
from tallyhouse.llm.extraction import (
    UNTRAINED_MODEL,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
    train_extractor,
)
from tallyhouse.llm.tree_model import Forest, TreeModel
from tests.llm.support import (
    assert_keeps_clashing_columns,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import bag, create_df

BLOCKS = [
    "A title",
    generate_text(1, 50),
    "Short.",
    generate_text(2, 70),
    generate_text(3, 30),
]
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>{BODY}"
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(8))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>someone</b><p>{generate_text(n, 80)}</p></div>" for n in range(10, 20)
)
NOTE = generate_text(30, 12)
HTML_FRAGMENTS = [*"<>/&#;![ x\"'=-", "<p>", "</p>", "<nav>", "<![", "<svg>", "<a "]

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section>{COMMENTS_HTML}</section></main><aside><p>{NOTE}</aside><footer>{NOTE}</footer>",
    "class names": f'<div id="header"><h1>Site</h1>{LINKS_HTML}</div><div class="cookieBar"><p>{NOTE}'
    f'</div><div class="post tag-ads">{ARTICLE_HTML}</div><div id="comments">{COMMENTS_HTML}</div>',
    "no cues": f"<div>{LINKS_HTML}</div><div>{NOTE}</div><div>{ARTICLE_HTML}</div><div><p>{NOTE}</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>{NOTE}</table>",
    "title apart": f"<div>{LINKS_HTML}</div><div><h1>{BLOCKS[0]}</h1><div>{BODY}</div></div>",
    "clutter inside": f"<article><header><h1>{BLOCKS[0]}</h1></header><div class='ad-slot'>{NOTE}"
    f"</div>{BODY}<form><label>Name</label></form><p hidden>{NOTE}</p><span class=share>Post</span>"
    f"<section class=comments>{COMMENTS_HTML}</section></article>",
    "wrapped": f"<form><div class='page sidebar-left'>{LINKS_HTML}<div>{ARTICLE_HTML}</div></div></form>",
    "teasers": f"<article>{ARTICLE_HTML}</article><article><h2>Next</h2><p>{NOTE}</article>",
    "nested replies": f"<article>{ARTICLE_HTML}<section><article><p>{NOTE}</article></section></article>",
}


@pytest.fixture(scope="module")
def model(larger_sample_dir):
    html_pages = [
        page for (page,) in read_stored_rows(larger_sample_dir, "pages", "html")
    ]
    return fit_extractor(html_pages, [None] * len(html_pages))


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 1, 1, 0, 5, 5])
    features = rng.normal(size=(7, 2))
    tree_model = TreeModel(rng.normal(size=(2, 3)), rng.normal(size=(3, 3)))
    children = [1, 2, 3, 4, 6]
    node_beliefs = np.zeros((7, 3))
    pairwise_beliefs = np.zeros((3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        edge_states = states[parents[children]], states[children]
        unary = (features @ tree_model.weights)[range(7), states]
        weight = np.exp(unary.sum() + tree_model.pairs[edge_states].sum())
        node_beliefs[range(7), states] += weight
        np.add.at(pairwise_beliefs, edge_states, weight)
    marginals = tree_model.marginals(
        Forest(parents, np.array([0, 1, 2, 2, 1, 0, 1])), features
    )
    assert marginals[0] == pytest.approx(node_beliefs / node_beliefs[0].sum())
    assert marginals[1] == pytest.approx(pairwise_beliefs / node_beliefs[0].sum())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(model, layout):
    assert predict_main_texts([LAYOUTS[layout]], model)[0].split("\n\n") == BLOCKS


def test_normalizes_text_within_blocks(model):
    page = (
        "<article><p> a&amp;lt;b&nbsp;&#x1F642;\n <b>bo</b>ld<br>next<script>'</p>'</script>"
        "<!-- <p>no --><p><a href=x>link</a> <i>too</i><ul><li>one<li>two</ul>rest &copy"
    )
    expected = ["a&lt;b 🙂 bold next", "link too", "one", "two", "rest ©"]
    assert predict_main_texts([page], model)[0].split("\n\n") == expected


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(predict_main_texts(["".join(fragments)], UNTRAINED_MODEL)[0], str)


def test_training_on_labelled_pages_changes_predictions(spark):
    def generate_listing_page(seed):
        entries = [generate_text(seed + n, 6) for n in range(5)]
        links = "".join(f"<li><a href=x>{entry}</a>" for entry in entries)
        return f"<div>{generate_text(seed, 3)}</div><ul>{links}</ul>", "\n\n".join(
            entries
        )

    labelled_df = create_df(
        spark,
        "html string, right string",
        map(generate_listing_page, range(0, 200, 10)),
    )
    trained_model, (page, expected) = train_extractor(
        labelled_df, main_text="right"
    ), generate_listing_page(999)
    assert (
        predict_main_texts([page], trained_model)
        == [expected]
        != predict_main_texts([page], UNTRAINED_MODEL)
    )


def test_training_samples_only_labelled_pages(spark, monkeypatch):
    user_labelled = [
        (f"<p>{generate_text(n, 5)}", generate_text(n, 5)) for n in range(3)
    ]
    tags = ["ARTICLE", "main", "div role='main'", "div itemprop=articleBody"]
    markup_labelled = [(f"<{tag}><p>{NOTE}", None) for tag in tags]
    unlabelled = [
        (f"<!-- <article> --><p>{generate_text(n, 5)}", None) for n in range(300)
    ]
    pages_df = create_df(
        spark, "html string, right string", user_labelled + markup_labelled + unlabelled
    )
    monkeypatch.setattr("tallyhouse.llm.extraction.fit_extractor", zip)
    sample = set(train_extractor(pages_df, main_text="right", max_pages=6))
    assert len(sample) == 6 and set(user_labelled) < sample < {
        *user_labelled,
        *markup_labelled,
    }


def test_handles_edge_case_rows(spark):
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, f"<nav>{LINKS_HTML}</nav><footer>{NOTE}</footer>", ""),
        (3, f"<div>{NOTE}</div><article></article>", ""),
        (4, NOTE, NOTE),
        (4, NOTE, NOTE),
        (5, "<article>" + "<div>" * 5000 + NOTE, NOTE),
        (6, "<article>" + f"<p>{NOTE}" * 8000, "\n\n".join([NOTE] * 8000)),
        (7, f"<article>&#{'9' * 5000};</article>", "\N{REPLACEMENT CHARACTER}"),
    ]
    rows = [(page_id, page, "old") for page_id, page, _ in cases]
    pages_df = with_clashing_columns(
        create_df(spark, "page_id int, html string, text string", rows)
    )
    results = extract_main_text(
        pages_df, train_extractor(pages_df, max_bytes=20_000)
    ).collect()
    assert bag((row.page_id, row.text) for row in results) == bag(
        case[::2] for case in cases
    )
    assert_keeps_clashing_columns(results)


def test_empty_table(spark):
    pages_df = create_df(spark, "html string", [])
    assert extract_main_text(pages_df, train_extractor(pages_df)).collect() == []


def test_plan_extracts_article_text(spark, larger_sample_dir):
    expected = []
    for page_id, url, page in read_stored_rows(
        larger_sample_dir, "pages", "page_id", "url", "html"
    ):
        fragments = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split(
            "<p>"
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", " ", fragment)).split())
            for fragment in fragments
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert bag(plans.main_texts(spark, larger_sample_dir)) == bag(expected)
