import html
import re

import pyarrow.parquet as pq
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from ledgerrisk.errors import UnusableDataError
from ledgerrisk.llm import queries
from ledgerrisk.llm.html_blocks import FEATURES, NEIGHBOR_FEATURES, parse_page_blocks
from ledgerrisk.llm.html_examples import generate_example_pages
from ledgerrisk.llm.main_text import (
    extract_blocks,
    extract_main_text,
    fit_block_tree,
    build_labelled_examples,
)
from tests.llm.corpus import make_df, random_text, same_rows, with_conflicting_columns

LABELLED_SCHEMA = "html string, main_text string"

# All pages in this module are synthetic.
ONE = random_text(1, 70)
TWO = random_text(2, 45)
REMARK = random_text(3, 40)
STORY = f"<h1>A title</h1><p>{ONE}</p><p>Yes.</p><h2>More</h2><p>{TWO}</p>"
TEXT = f"A title\n{ONE}\nYes.\nMore\n{TWO}"
BODY = STORY.partition("</h1>")[2]
NAV_LINKS = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a><li><a href=/b>Contact</a></ul>"
COMMENT_WITH_AUTHOR = f"<a href=/u>Ann</a><p>{REMARK}</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{NAV_LINKS}</nav></header><main><article>{STORY}<footer>Filed under x</footer>
        </article><section id=comments><article><p>{random_text(4, 300)}</p></article></section></main>
        <aside><p>{REMARK}</p></aside><form><p>Sign up</p><button>Go</button></form><footer>&copy; Site</footer>""",
    "header in the article": f"<nav>{NAV_LINKS}</nav><article><header><h1>A title</h1></header><div>{BODY}</div></article>",
    "named": f"""<div class=cookieBanner>{REMARK}</div><div class="page has-sidebar"><div id=menu>{NAV_LINKS}</div>
        <div class="post tag-ads"><h1>A title</h1><div class=ad-slot>{REMARK}</div><div class=entry-content>{BODY}</div>
        </div><div class=sidebar><p>{REMARK}</p></div><div class=comment><p>{REMARK}</p></div></div>""",
    "anonymous": f"""<div class=a1>{NAV_LINKS}</div><div class=b2><div class=c3>{STORY}</div><div class=d4><h3>Replies</h3>
        <div><a href=/u>Ann</a><p>{REMARK}</p></div><div><a href=/v>Bo</a><p>{REMARK}</p></div></div></div>
        <div class=e5>All of this is ours.</div>""",
    "table": f"<table><tr><td>{NAV_LINKS}<td>{STORY}<tr><td colspan=2>Made by us. <a href=/>Imprint</a></table>",
    "wrapped in a form": f"<form><div id=nav>{NAV_LINKS}</div><div>{STORY}</div><div id=footer>Bye</div></form>",
    "links inside": f"<article>{STORY}{NAV_LINKS}<aside>{REMARK}</aside><p hidden>{REMARK}</p></article><p>{REMARK}</p>",
    "site name on top": f"""<title>A title | Site</title><div><h1>Site</h1><p>{REMARK}</p></div>
        <div>{STORY.replace('h1', 'h2')}</div><div><a href=/u>Ann</a><p>{random_text(5, 300)}</p></div>""",
    "main column": f"<main><div class=c1>{STORY}</div><div class=c2>{COMMENT_WITH_AUTHOR}{COMMENT_WITH_AUTHOR}</div></main>",
    "captioned comments": f"<div>{STORY}<div><h3>2 Comments</h3><p>{REMARK}</p><p>{REMARK}</p></div></div>",
    "paragraphs as boxes": f"<div>{NAV_LINKS}</div><div>{STORY.replace('p>', 'div>')}</div><div>Made by us.</div>",
}
OPENING = STORY.split("<h2>")[0]
SECTION = f"<h2>More</h2><p>{TWO}</p>"
MISLEADING_LAYOUTS = {
    **{
        name: f"<nav>{NAV_LINKS}</nav><article>{OPENING}<section id={name}>{SECTION}</section></article>"
        for name in (
            "side-effects",
            "related-work",
            "legal-history",
            "menu",
            "copyright",
        )
    },
    "named heading": f"<article>{STORY.replace('<h2>', '<h2 id=binary-search>')}</article>",
    "open for comments": f"<article class='post format-standard comments-open'>{STORY.replace('h1', 'h2')}</article>",
    "recipe": f"{NAV_LINKS}<div id=cookie-recipe>{STORY}</div>",
    "called a sidebar": f"{NAV_LINKS}<div class=sidebar>{STORY}</div>",
    "two boxes": f"{NAV_LINKS}<div class=first>{OPENING}</div><div class=second>{SECTION}</div>",
    "two boxes without headings": f"<div class=a><p>{ONE}</p></div><div class=b><p>{TWO}</p></div>",
    "only comments are articles": f"{NAV_LINKS}<div>{STORY}</div><div id=comments><article>{COMMENT_WITH_AUTHOR}</article></div>",
    "headline before the article": f"<main><h1>A title</h1><article>{BODY}</article></main>",
    "short": "<body><p>Only a short text.</p></body>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(build_labelled_examples(spark))


def get_block_texts(page: str) -> list[str]:
    return [block[0] for block in parse_page_blocks(page)]


def test_blocks_match_browser_visible_text():
    page = """<head><title>No</title><style>p{}</style><script>var t="</p><p>no";</script><body><!-- <p>no -->
        <p>One <b>bo</b>ld\n\t&amp;&nbsp;&#x1F642; &amp;lt; 1 < 2<span style="display: none">no</span>.<br>Two
        <p title="a>b">Three<svg><text>no</text></svg></i><div>Four</div>Five<![if x]><![ odd]>"""
    assert get_block_texts(page) == [
        "One bold & 🙂 &lt; 1 < 2.",
        "Two",
        "Three",
        "Four",
        "Five",
    ]


def test_block_features_include_neighbor_word_count_and_link_density():
    _, middle, _ = parse_page_blocks(
        "<p><a href=/>ab cd</a></p><p>a <a href=/>b</a> cd</p><p>e</p>"
    )
    assert dict(zip(FEATURES[:6], middle[1:])) == {
        "words": 3,
        "link_density": 0.25,
        "previous_words": 2,
        "previous_link_density": 1,
        "next_words": 1,
        "next_link_density": 0,
    }


def test_parses_deeply_nested_and_unclosed_markup():
    assert get_block_texts("<div><b>" * 30_000 + "deep" + "</span>" * 30_000) == [
        "deep"
    ]


def test_extracts_article_from_unseen_layouts(spark, tree):
    result_df = extract_main_text(
        make_df(spark, list(LAYOUTS.items()), "layout string, html string"), tree
    )
    assert dict(result_df.select("layout", "text").collect()) == dict.fromkeys(
        LAYOUTS, TEXT
    )


def test_extracts_full_article_from_misleading_layouts(spark, tree):
    result_df = extract_main_text(
        make_df(spark, list(MISLEADING_LAYOUTS.items()), "layout string, html string"),
        tree,
    )
    overrides = {
        "two boxes without headings": f"{ONE}\n{TWO}",
        "short": "Only a short text.",
    }
    assert (
        dict(result_df.select("layout", "text").collect())
        == dict.fromkeys(MISLEADING_LAYOUTS, TEXT) | overrides
    )


def held_out_error(spark, tree) -> float:
    rows = extract_main_text(
        make_df(spark, generate_example_pages(200, seed=7), LABELLED_SCHEMA), tree
    ).collect()
    error_count = sum(
        len(set(row.text.splitlines()) ^ set(row.main_text.splitlines()))
        for row in rows
    )
    return error_count / sum(len(parse_page_blocks(row.html)) for row in rows)


def test_neighbor_features_improve_held_out_accuracy(spark, tree):
    base_features = [name for name in FEATURES if name not in NEIGHBOR_FEATURES]
    error, baseline_error = (
        held_out_error(spark, t)
        for t in (
            tree,
            fit_block_tree(build_labelled_examples(spark), features=base_features),
        )
    )
    assert error < 0.02 and baseline_error > 1.5 * error
    assert all(f"block.{name}" in tree.condition for name in NEIGHBOR_FEATURES)


def test_sql_condition_matches_model_predictions(spark, tree):
    blocks_df = make_df(
        spark, generate_example_pages(100, seed=8), LABELLED_SCHEMA
    ).select(F.explode(extract_blocks("html")).alias("block"))
    predictions_df = tree.model.transform(
        blocks_df.withColumn(
            "features", array_to_vector(F.array(*map(F.expr, tree.inputs)))
        )
    )
    assert set(predictions_df.selectExpr("prediction", tree.condition).collect()) == {
        (0, False),
        (1, True),
    }


def test_handles_edge_case_pages_and_conflicting_columns(spark, tree):
    lines = [random_text(n, 30) for n in range(5000)]
    long_page = "<article>" + "".join(f"<p>{line}" for line in lines)
    rows = [
        (None, None),
        (1, ""),
        (2, "<script>never closed"),
        (3, NAV_LINKS),
        (4, long_page),
        (4, long_page),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, "page_id long, html string"), "text", "n_chars", "block"
    )
    texts = [""] * 4 + ["\n".join(lines)] * 2
    expected = [
        (page_id, text, len(text), "mine") for (page_id, _), text in zip(rows, texts)
    ]
    assert same_rows(extract_main_text(pages_df, tree).drop("html").collect(), expected)
    assert extract_main_text(pages_df.limit(0), tree).collect() == []


def test_tree_fits_custom_labels_and_rejects_unusable_data(spark):
    labelled_df = make_df(
        spark,
        [(f"<p>{random_text(n, 30)}<p>note {n}", f"note {n}") for n in range(20)],
        LABELLED_SCHEMA,
    )
    assert (
        extract_main_text(labelled_df, fit_block_tree(labelled_df))
        .filter("text != main_text")
        .count()
        == 0
    )
    with pytest.raises(UnusableDataError):
        fit_block_tree(make_df(spark, [(None, None)], LABELLED_SCHEMA))


def test_extracts_exact_article_text_from_sample_pages(spark, sample):
    expected = []
    for page in pq.read_table(f"{sample}/pages.parquet").to_pylist():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert same_rows(queries.page_texts(spark, sample).collect(), expected)
