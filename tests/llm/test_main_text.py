"""Tests for main text extraction from synthetic web pages."""

import re
from html import unescape
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import queries
from strata.llm.html_blocks import parse_page
from strata.llm.main_text import extract_main_text
from strata.llm.suffix_array import count_pages_per_substring, hash_words
from tests.helpers import to_multiset
from tests.llm.texts import generate_prose, read_parquet_rows, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def collect_page_texts(df):
    return {row.page_id: row.text for row in df.collect()}


def article(article_id):
    return [
        generate_prose(n_words, f"{n_words} of {article_id}")
        for n_words in (6, 40, 2, 30)
    ]


def make_unmarked_page(page_id, blocks, host, adverts=3):
    """Build a page with no semantic markup to distinguish the article from the boilerplate.

    The boilerplate consists of a site notice, a rotating advert and a footer.
    """
    seeds = ("notice", page_id % adverts, "end")
    notice, advert, footer = (generate_prose(25, f"{host} {seed}") for seed in seeds)
    paragraphs = [f"<p>{text}</p>" for text in (notice, *blocks, footer)]
    paragraphs.insert(3, f'<div class="x">{advert}</div>')
    return page_id, f"https://{host}/{page_id}", "".join(paragraphs)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2)), min_size=1, max_size=5), st.integers(1, 7))
def test_suffix_array_counts_pages_per_substring(pages, length):
    def get_substrings(page):
        return [tuple(page[start : start + length]) for start in range(len(page))]

    expected = [
        sum(substring in get_substrings(other) for other in pages)
        * (len(substring) == length)
        for page in pages
        for substring in get_substrings(page)
    ]
    tokens = np.array([token for page in pages for token in page], np.uint64)
    page_ids = np.repeat(np.arange(len(pages)), [len(page) for page in pages])
    assert count_pages_per_substring(tokens, page_ids, length).tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 40), st.text("ab\0é", min_size=1, max_size=2)))
)
def test_word_hashes_match_iff_words_are_equal(word_specs):
    words = ["a" * length + suffix for length, suffix in word_specs]
    hashes = hash_words("".join(f"{word} " for word in words).encode()).tolist()
    assert hashes == [hash_words(f"{word} ".encode())[0] for word in words]
    assert len(set(hashes)) == len(set(words))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<P>a <b>b</b>c\n d<br>e<p>f", ["a bc d", "e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x41;&nbsp;&copy; 1 < 2",
            ["<p> &amp; éA © 1 < 2"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><a title="a>b">k</a>',
            ["k"],
        ),
        ('a<span class="ad">b</span><i hidden>c</i><button>d</button>e', ["ae"]),
        ("</div></p>a<div", ["a"]),
        ("<div>" * 20_000 + "deep" + "</i>" * 20_000, ["deep"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(7),
)
def test_parse_page_extracts_visible_text_blocks(html, blocks):
    assert parse_page(html).texts == blocks


@pytest.mark.parametrize("group_pages", [128, 25])
def test_detects_boilerplate_from_repetition_alone(frame, as_if_huge, group_pages):
    articles = {page_id: article(page_id) for page_id in range(90)}
    articles[1] = articles[2]
    articles[4][1] = articles[5][1]
    pages = [
        make_unmarked_page(n, blocks, f"{n // 60}.example.org")
        for n, blocks in articles.items()
    ]
    result_df = extract_main_text(frame(PAGES_SCHEMA, *pages), group_pages=group_pages)
    expected = [(page_id, "\n".join(blocks), 3) for page_id, blocks in articles.items()]
    assert to_multiset(
        result_df.select("page_id", "text", "n_repeated")
    ) == to_multiset(expected)


@pytest.mark.parametrize("group_pages", [1000, 128, 7])
def test_removes_rotating_adverts_regardless_of_group_size(frame, group_pages):
    pages = [
        make_unmarked_page(n, article(n), "example.org", adverts=200)
        for n in range(400)
    ]
    result_df = extract_main_text(frame(PAGES_SCHEMA, *pages), group_pages=group_pages)
    assert collect_page_texts(result_df) == {
        n: "\n".join(article(n)) for n in range(400)
    }


def test_duplicate_pages_across_groups_count_once(frame, as_if_huge):
    article_ids = [*range(10), *[0] * 40]
    pages = [
        (i, *make_unmarked_page(n, article(n), "example.org")[1:])
        for i, n in enumerate(article_ids)
    ]
    result_df = extract_main_text(frame(PAGES_SCHEMA, *pages), group_pages=1)
    assert collect_page_texts(result_df) == {
        i: "\n".join(article(n)) for i, n in enumerate(article_ids)
    }


def test_split_host_shuffle_write_is_smaller_than_input_html(spark, frame, target):
    def list_shuffle_files():
        disk_manager = (
            spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
        )
        return {
            file
            for root in disk_manager.localDirsString()
            for file in Path(root).rglob("shuffle*.data")
        }

    articles = {n: [*article(n), generate_prose(1500, n)] for n in range(200)}
    pages = [
        make_unmarked_page(n, blocks, "example.org", adverts=100)
        for n, blocks in articles.items()
    ]
    frame(PAGES_SCHEMA, *pages).write.parquet(target)
    existing_files = list_shuffle_files()
    result_df = extract_main_text(spark.read.parquet(target), group_pages=25)
    assert collect_page_texts(result_df) == {
        n: "\n".join(blocks) for n, blocks in articles.items()
    }
    shuffle_bytes = sum(
        file.stat().st_size for file in list_shuffle_files() - existing_files
    )
    assert 0 < shuffle_bytes < sum(len(html.encode()) for _, _, html in pages)


def test_preserves_rows_of_split_host_with_no_text(frame):
    pages = [
        (n, f"https://{n % 2}.example.org", "<p>a" if n % 2 else None)
        for n in range(12)
    ]
    result_df = extract_main_text(frame(PAGES_SCHEMA, *pages), group_pages=2)
    assert collect_page_texts(result_df) == {n: "a" * (n % 2) for n in range(12)}


def test_classifies_non_repeated_blocks_by_markup(frame):
    title, first, item, last = article(0)
    body = f"<h1>{title}</h1><p>{first}</p><ul><li>{item}</ul><p>{last}</p>"
    div_body = "".join(f"<div>{text}</div>" for text in (first, item, last))
    aside = generate_prose(90, "aside")
    layouts = [
        f"<header>{aside}</header><article>{body}<form>{aside}</form></article><p>{aside}</p>",
        f'<article>{body}<div id="userComments"><p>{aside}</p></div></article>',
        f"<main><article>{body}</article><article><p>{aside}</p></article></main>",
        f'<form><div class="has-sidebar"><div>{body}</div><aside>Ad.</aside></div></form>',
        f'<div><a href="/">Home</a></div><div>{body}</div><div><div><p>{aside}</p></div></div>',
        f"<article>{body}<h3>2 Comments</h3><div><p>{aside}</p></div></article>",
        f'<article>{body}<ul><li><a href="/1">One</a><li><a href="/2">Two</a></ul></article>',
        f"<div>{body}</div><div><article><p>A teaser.</p></article></div>",
        f"<table><tr><td>{aside}<td>{body}</table>",
        f"<div>{aside}</div><div><h1><a>{title}</a></h1><div>{div_body}</div></div>",
    ]
    pages = [(n, f"http://{n}.example.org", html) for n, html in enumerate(layouts)]
    expected = dict.fromkeys(range(len(pages)), "\n".join(article(0)))
    assert (
        collect_page_texts(extract_main_text(frame(PAGES_SCHEMA, *pages))) == expected
    )


def test_preserves_article_repeated_on_every_page_of_host(frame):
    text = generate_prose(80, 1)
    html = "<p>{}</p><footer>{}</footer>"
    pages = [
        (n, "https://example.org/a", html.format(text, generate_prose(20, -n)))
        for n in range(8)
    ]
    assert set(
        collect_page_texts(extract_main_text(frame(PAGES_SCHEMA, *pages))).values()
    ) == {text}


@pytest.mark.parametrize("originals", [2, 8])
def test_removes_only_boilerplate_from_near_duplicate_pages(frame, originals):
    def make_page(page_id, title, first, item, last):
        notice = generate_prose(25, "notice")
        advert = generate_prose(25, f"advert {page_id % 3}")
        body = f"<h1>{title}</h1><p>{first}</p><ul><li>{item}</ul><p>{last}</p>"
        html = f'<div class="x">{notice}</div>{body}<div class="y">{advert}</div>'
        return page_id, f"https://example.org/{page_id}", html

    articles = {n: article(min(n, originals)) for n in range(40)}
    for page_id, blocks in articles.items():
        blocks[-1] += f" {page_id}"
    pages_df = frame(
        PAGES_SCHEMA,
        *(make_page(page_id, *blocks) for page_id, blocks in articles.items()),
    )
    expected = {page_id: "\n".join(blocks) for page_id, blocks in articles.items()}
    assert collect_page_texts(extract_main_text(pages_df, group_pages=16)) == expected


def test_removes_unmarked_boilerplate_from_unique_pages_among_near_duplicates(frame):
    articles = {n: article(min(n, 4)) for n in range(40)}
    for page_id, blocks in articles.items():
        blocks[-1] += f" {page_id}"
    pages = [
        make_unmarked_page(n, blocks, "example.org") for n, blocks in articles.items()
    ]
    texts = collect_page_texts(extract_main_text(frame(PAGES_SCHEMA, *pages)))
    assert all(texts[n] == "\n".join(articles[n]) for n in range(4))
    assert all("\n".join(blocks) in texts[n] for n, blocks in articles.items())


def test_returns_one_row_per_input_row_for_edge_cases(frame):
    long_text = generate_prose(100_000, 1)
    pages = [
        (1, None, None),
        (2, "", ""),
        (None, None, "😀"),
        (None, None, "😀"),
        (3, "::", long_text),
    ]
    pages_df = with_clashing_columns(
        frame(PAGES_SCHEMA, *pages), "text", "host", "group", "blocks"
    )
    expected = [
        (page_id, url, html or "", len(html or "")) for page_id, url, html in pages
    ]
    assert to_multiset(
        extract_main_text(pages_df).drop("n_blocks", "n_repeated")
    ) == to_multiset(expected)
    assert extract_main_text(frame(PAGES_SCHEMA)).count() == 0


def test_html_extraction_query_returns_sample_articles(spark, sample_feeds):
    def extract_article_tag_text(html):
        inner_html = (
            html.partition("<article>")[2].partition("</article>")[0].replace("<b>", "")
        )
        blocks = (
            " ".join(unescape(part).split()) for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = read_parquet_rows(sample_feeds, "pages")
    expected = {row["page_id"]: extract_article_tag_text(row["html"]) for row in pages}
    assert collect_page_texts(queries.html_extraction(spark, sample_feeds)) == expected
