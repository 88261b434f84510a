"""Tests for main text extraction by wrapper induction, using synthetic sites and articles."""

import html
import random
import re
from itertools import combinations, cycle

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fiscalake.llm.outlines import Outline, match_trees, merge_outlines
from fiscalake.llm.page_blocks import parse_page
from fiscalake.llm.queries import main_texts, read_table
from fiscalake.llm.wrappers import extract_main_text, induce_wrappers
from tests.helpers import create_df
from tests.llm.texts import prose, with_clashing_columns


def create_pages_df(spark, *pages: tuple[str | None, str | None], also: tuple = ()):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    return with_clashing_columns(
        create_df(spark, "page_id long, url string, html string", *rows, *also)
    )


def extract_texts(pages_df, wrappers_df=None) -> list[str]:
    result_df = extract_main_text(pages_df, wrappers_df or induce_wrappers(pages_df))
    return [row.text for row in sorted(result_df.collect())]


def article(seed) -> list[str]:
    return [
        prose(5, f"title {seed}"),
        *(prose(30, f"{seed} {i}") for i in range(random.Random(seed).randint(2, 6))),
    ]


def make_non_semantic_page(blocks: list[str], seed: int) -> str:
    """Build a page with no semantic containers or class names, and more boilerplate than article text."""
    title, *paragraphs = blocks
    return f"""
        <div><a href="/">Home</a> <a href="/{seed}">{prose(2, seed)}</a></div>
        {'<div class="x0">We have moved our offices.</div>' * (seed % 2)}
        <div class="x1"><h1>{title}</h1><div class="y">Printed on recycled electrons</div>
            <div id="z{seed}"><p>{'<p>'.join(paragraphs)}<p>Sign up for our letter.</p>
            <div class="w">{prose(8, seed % 2)}</div></div></div>
        <div><p>{prose(12, f"remark {seed}")}</p></div>
        <div class="v"><p>{prose(400, "small print")}</p></div>
    """


def make_semantic_page(blocks: list[str], seed: int) -> str:
    title, *paragraphs = blocks
    return f"""<!DOCTYPE html><title>Tab</title><body class="has-sidebar"><form>
        <header><h1>The Site</h1></header><nav>{prose(5, seed)}</nav><div class="cookieBanner">Accept?</div>
        <main><article><header><h1><a href="/">{title}</a></h1></header><p>{paragraphs[0]}</p>
            <div class="ad-slot">{prose(9, -seed)}</div><p hidden>secret</p><button>Like</button>
            {''.join(f'<P>{text}</P>' for text in paragraphs[1:])}<footer>Filed under {seed}</footer></article>
        <section id="comments"><article><p>{prose(500, f"comment {seed}")}</p></article></section></main>
        <aside><article><h2>{prose(4, f"teaser {seed}")}</h2></article></aside></form>
    """


def extract_article_with_regex(markup: str) -> str:
    blocks = re.split(
        r"</?(?:h1|p|br)>",
        re.search(r"(?s)<article>(.*)</article>", markup)[1].replace("<b>", ""),
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_query_extracts_full_article_from_every_page(spark, large_dir):
    pages = read_table(spark, large_dir, "pages").collect()
    rows = main_texts(spark, large_dir).collect()
    expected = {
        page.page_id: (page.url, extract_article_with_regex(page.html))
        for page in pages
    }
    assert {row.page_id: (row.url, row.text) for row in rows} == expected
    assert len(rows) == len(expected) and all(
        row.n_chars == len(row.text) for row in rows
    )


def test_extracts_articles_when_containers_are_plain_divs(spark, large_dir):
    pages_df = read_table(spark, large_dir, "pages")
    plain_divs_df = pages_df.withColumn(
        "html",
        F.regexp_replace("html", r"<(/?)(nav|article|footer|div)[^>]*>", "<$1div>"),
    )
    expected = [
        extract_article_with_regex(row.html) for row in sorted(pages_df.collect())
    ]
    assert sum(map(str.__eq__, extract_texts(plain_divs_df), expected)) >= 0.99 * len(
        expected
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 25, -1])
def test_template_is_inferred_only_from_pages_on_same_host(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("fiscalake.llm.corpus.BROADCAST_BYTES", broadcast_bytes)
    site_pages = [
        (f"https://{'sS'[i % 2]}ite.example/{i}", make_non_semantic_page(article(i), i))
        for i in range(12)
    ]
    *texts, other_host_text = extract_texts(
        create_pages_df(
            spark, *site_pages, ("https://other.example/", site_pages[0][1])
        )
    )
    assert texts == ["\n".join(article(i)) for i in range(12)]
    assert prose(400, "small print") in other_host_text


def test_stored_wrappers_apply_to_unseen_pages(spark, warehouse):
    training_df = create_pages_df(
        spark,
        *(
            ("http://site.example", make_non_semantic_page(article(i), i))
            for i in range(12)
        ),
    )
    warehouse.table("wrappers").replace(induce_wrappers(training_df))
    short_article = ["Brief", "Shorter than the remark below it."]
    page_with_quote = make_non_semantic_page(short_article, 20).replace(
        "<p>Sign", "<blockquote>A new kind of block</blockquote><p>Sign"
    )
    actual = extract_texts(
        create_pages_df(spark, ("http://site.example/new", page_with_quote)),
        warehouse.read("wrappers"),
    )
    assert actual == ["\n".join([*short_article, "A new kind of block"])]


def test_removes_boilerplate_even_when_it_varies_or_host_has_one_page(spark):
    urls = [
        "http://a.example/1",
        "http://a.example/2",
        "http://a.example/3",
        "http://b.example",
        "no host",
        None,
    ]
    pages_df = create_pages_df(
        spark, *((url, make_semantic_page(article(i), i)) for i, url in enumerate(urls))
    )
    assert extract_texts(pages_df) == ["\n".join(article(i)) for i in range(len(urls))]


def test_duplicate_articles_and_shared_lines_are_not_treated_as_template(spark):
    sites = {
        "copies": [article(1)] * 6,
        "tiny-copies": [["Hi", "Hi"]] * 6,
        "near-copies": [[*article(2), prose(3, i)] for i in range(8)],
        "mostly-copies": [article(3)] * 80 + [article(i) for i in range(10, 17)],
        "same-headline": [
            ["Weekly notes", "A line they share.", *article(i)[1:]] for i in range(3)
        ],
    }
    articles = [
        (f"http://{host}.example/", blocks)
        for host, host_articles in sites.items()
        for blocks in host_articles
    ]
    pages_df = create_pages_df(
        spark,
        *(
            (url, make_semantic_page(blocks, i))
            for i, (url, blocks) in enumerate(articles)
        ),
    )
    assert extract_texts(pages_df) == ["\n".join(blocks) for _, blocks in articles]


def test_extract_main_text_handles_edge_cases(spark):
    long_article = [prose(20, i) for i in range(20_000)]
    long_page = "<article>" + "".join(
        f"<{tag}>{text}</{tag}>"
        for tag, text in zip(cycle(["h2", "p", "div"]), long_article)
    )
    cases = {
        None: "",
        "": "",
        "just  text, and 1 < 2": "just text, and 1 < 2",
        "<nav>Menu</nav><article><h1></h1></article><div>Imprint</div>": "",
        "<p> a&amp;lt;b&nbsp;&#xE9;\n<i>it</i>alic <svg><text>x</text></svg>end<br>next": "a&lt;b é italic end\nnext",
        '<script>"</p>"</script><!-- <p>no --><p title="a>b">yes<style>p{}': "yes",
        "<article><ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table>tail</div>": "one\ntwo\na\nb\nc\ntail",
        "<div>" * 5_000 + "deep": "deep",
        "<p>kept<![x[ &#" + "1" * 5_000 + ";]]>" + "<a " * 50_000: "kept",
        long_page: "\n".join(long_article),
    }
    extra_rows = [
        (99, "http://a", "<p>a"),
        (99, "http://b", "<p>b"),
        (99, "http://c", "<p>b"),
        (None, "", "<p>c"),
    ]
    pages_df = create_pages_df(
        spark,
        *((f"http://{i}.example", markup) for i, markup in enumerate(cases)),
        also=extra_rows,
    )
    rows = sorted(extract_main_text(pages_df, induce_wrappers(pages_df)).collect())
    assert [row.text for row in rows] == [*cases.values(), "b"] and rows[
        -1
    ].url == "http://c"
    assert extract_texts(create_pages_df(spark)) == []


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> </table> <b> <br> <h1> </h2> word".split()
        )
    )
)
def test_parser_preserves_text_with_malformed_nesting(tokens):
    page = parse_page(" ".join(tokens))
    assert " ".join(block.text for block in page.blocks).split() == [
        token for token in tokens if token == "word"
    ]
    assert all(block.node < len(Outline(page.outline).lines) for block in page.blocks)


def random_outline(rng: random.Random) -> Outline:
    depths = [0]
    for _ in range(7):
        depths.append(rng.randint(1, depths[-1] + 1))
    return Outline(
        "\n".join(
            " " * depth + (rng.choice("ab") if depth else "body") for depth in depths
        )
    )


def reference_tree_match_size(
    left: Outline, left_node: int, right: Outline, right_node: int
) -> int:
    if left.labels[left_node] != right.labels[right_node]:
        return 0
    return 1 + max(
        sum(
            reference_tree_match_size(left, left_child, right, right_child)
            for left_child, right_child in zip(left_children, right_children)
        )
        for size in range(len(left.children[left_node]) + 1)
        for left_children in combinations(left.children[left_node], size)
        for right_children in combinations(right.children[right_node], size)
    )


def test_tree_matching_is_optimal_and_merged_tree_contains_both_inputs():
    rng = random.Random(0)
    for left, right in ((random_outline(rng), random_outline(rng)) for _ in range(300)):
        matched = match_trees(left, right)
        assert len(matched) == reference_tree_match_size(left, 0, right, 0)
        assert [left.lines[node] for node in sorted(matched)] == [
            right.lines[node] for node in sorted(matched.values())
        ]
        merged = Outline(
            merge_outlines(["\n".join(left.lines), "\n".join(right.lines)])
        )
        assert len(merged.lines) == len(left.lines) + len(right.lines) - len(matched)
        assert [len(match_trees(tree, merged)) for tree in (left, right)] == [
            len(left.lines),
            len(right.lines),
        ]
