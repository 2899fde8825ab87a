"""Tests for main text extraction using page diffing and markup heuristics. All pages are synthetic."""

import html
import random
import re
import time

import pytest
from pyspark.sql.functions import when

from tests.llm.support import generate_words
from tests.support.comparing import assert_rows
from tests.support.tables import read_input_rows
from wellstrata.llm import main_text
from wellstrata.llm.alignment import longest_common_subsequence
from wellstrata.llm.main_text import extract_main_text
from wellstrata.llm.page_lines import extract_page_lines
from wellstrata.llm.queries import page_main_text
from wellstrata.sources.literals import literal_table

SCHEMA = "page_id long, url string, html string"
MARKUP_CASES = {
    "<p>a <b>b</b>c &amp;lt; &#233;&nbsp;\n d<br>e": ["a bc &lt; é d", "e"],
    "1 < 2 <P title='>'>x</P><!-- <p>no --><SCRIPT>'</p>'</SCRIPT>y<style>cut off": [
        "1 < 2",
        "x",
        "y",
    ],
    "<header><h1>Site</h1></header><article><header><h1>Title</h1>by</header><p>Text</article>end": [
        "Title",
        "Text",
    ],
    "<nav>m</nav><aside>s</aside><form>f</form><div id=cookie-notice>n</div><p>Text<footer>f": [
        "Text"
    ],
    "<article><p>Text</article><section class='comments'><article><p>Nice!</article></section>": [
        "Text"
    ],
    "<form><div class='has-sidebar'><main><p>Text <span class=ad>buy</span>on<p hidden>no<p>more": [
        "Text on",
        "more",
    ],
    "<ul><li class=share>no<li>item<li><a href=/>Home</a></ul><p><a href=/>linked</a> prose": [
        "item",
        "linked prose",
    ],
    "<body class=sidebar hidden><h2 id=related-work class=section-header>Title</h2>": [
        "Title"
    ],
    "<div class='head read shadow'>Text</div><svg/><p>&#"
    + "9" * 5000
    + ";": ["Text", "�"],
}


def make_templated_page(site: str, *paragraphs: str) -> str:
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    return "".join(
        f"<div>{line}</div>"
        for line in (f"Welcome to {site}", "Home", *paragraphs, "Imprint", "Home")
    )


def make_paragraph(seed: int) -> str:
    return " ".join(generate_words(seed, 30))


@pytest.mark.parametrize("page", MARKUP_CASES, ids=range(len(MARKUP_CASES)))
def test_detects_boilerplate_from_markup(page):
    assert [
        line.text for line in extract_page_lines(page) if not line.is_furniture
    ] == MARKUP_CASES[page]


@pytest.mark.parametrize(
    "unit", ["<div><b>x", "<a b='", "<", "<!--", "<script>", "<b></i>", "<p x=", "&#1"]
)
def test_parses_pathological_html_in_linear_time(unit):
    start_time = time.process_time()
    extract_page_lines(unit * 100_000)
    assert time.process_time() - start_time < 10


def test_alignment_is_a_longest_common_subsequence():
    rng = random.Random(0)
    for _ in range(500):
        left, right = (rng.choices(range(5), k=rng.randrange(20)) for _ in range(2))
        lengths = [0] * (len(right) + 1)
        for value in left:
            prev_lengths, lengths = lengths, [0]
            for j, candidate in enumerate(right):
                lengths.append(
                    max(
                        lengths[-1],
                        prev_lengths[j + 1],
                        prev_lengths[j] + (value == candidate),
                    )
                )
        indices, right_iter = longest_common_subsequence(left, right), iter(right)
        assert (
            len(indices) == lengths[-1]
            and indices == sorted(set(indices))
            and all(left[i] in right_iter for i in indices)
        )


def test_diffing_removes_template_shared_with_nearest_page(spark, many_partitions):
    rows = [
        (
            n,
            f"https://{host}.example/{section}/{n}",
            make_templated_page(
                f"{host} {section}", make_paragraph(n), make_paragraph(n + 100)
            ),
        )
        for n, (host, section) in enumerate(
            20 * [("a", "news"), ("a", "shop"), ("b", "news")]
        )
    ]
    expected = [
        (n, url, f"{make_paragraph(n)}\n{make_paragraph(n + 100)}")
        for n, url, _ in rows
    ]
    for trust_markup in (True, False):
        assert_rows(
            extract_main_text(literal_table(spark, rows, SCHEMA), trust_markup),
            expected,
        )


def test_preserves_text_of_duplicates_shared_quotes_and_single_page_hosts(spark):
    story = make_templated_page("a", make_paragraph(1))
    quote = make_paragraph(9)
    full_text = "\n".join(line.text for line in extract_page_lines(story))
    pages_with_quote = [
        f"<article><p>{make_paragraph(n)}<p>{quote}</p><div>Tell a friend</div></article>"
        for n in (3, 4)
    ]
    cases = [
        (1, "http://a.example/1", story, make_paragraph(1)),
        (2, "https://A.example/1?print", story, make_paragraph(1)),
        (
            None,
            "http://a.example/2",
            make_templated_page("a", make_paragraph(2)),
            make_paragraph(2),
        ),
        *2
        * [
            (
                3,
                "http://b.example/3",
                pages_with_quote[0],
                f"{make_paragraph(3)}\n{quote}",
            )
        ],
        (3, "http://b.example/4", pages_with_quote[1], f"{make_paragraph(4)}\n{quote}"),
        (5, "http://alone.example/", story, full_text),
        (6, None, story, full_text),
        (7, "http://c.example/", None, ""),
    ]
    extracted = extract_main_text(
        literal_table(spark, [case[:3] for case in cases], SCHEMA)
    )
    assert_rows(extracted, [(page_id, url, text) for page_id, url, _, text in cases])


def test_detects_template_despite_many_duplicates_and_empty_pages(
    spark, many_partitions
):
    story = make_templated_page("a", make_paragraph(1))
    cases = [
        (n, f"http://a.example/1?visit={n}", story, make_paragraph(1))
        for n in range(3000)
    ]
    cases += [
        (-1, "http://a.example/2", None, ""),
        (
            -2,
            "http://a.example/2/story",
            make_templated_page("a", make_paragraph(2)),
            make_paragraph(2),
        ),
        (-3, "http://a.example/2/story/app", "<script>start()</script>", ""),
    ]
    extracted = extract_main_text(
        literal_table(spark, [case[:3] for case in cases], SCHEMA)
    )
    assert_rows(extracted, [(page_id, url, text) for page_id, url, _, text in cases])


def test_removes_template_from_near_duplicates_and_short_articles(
    spark, many_partitions
):
    story = [make_paragraph(n) for n in range(12)]
    menu = [f"Menu entry {word}" for word in generate_words(99, 200)]
    pages = [("a", f"1/{n}", [], [*story, f"Visit {n}"]) for n in range(150)]
    pages += [("a", "2", [], [make_paragraph(20)])]
    pages += [
        ("b", f"1/{n}", [], [*story, " ".join(generate_words(n + 50, 4))])
        for n in range(5)
    ]
    pages += [("b", "0", [], [make_paragraph(21)])]
    pages += [("short", f"1/{n}", menu, [make_paragraph(n)]) for n in range(4)]
    pages += [
        ("short", f"2/{n}", menu, [make_paragraph(22), f"Visit {n}"]) for n in range(5)
    ]
    pages += [
        (
            "copies",
            str(n),
            None,
            [*story, f"{make_paragraph(23)} {'x' * n}y", f"Visit {n}"],
        )
        for n in range(5)
    ]
    rows, expected = [], []
    for n, (host, path, boilerplate, lines) in enumerate(pages):
        url, page = f"http://{host}.example/{path}", make_templated_page(
            host, *boilerplate or [], *lines
        )
        expected_lines = (
            [line.text for line in extract_page_lines(page)]
            if boilerplate is None
            else lines
        )
        rows.append((n, url, page))
        expected.append((n, url, "\n".join(expected_lines)))
    assert_rows(extract_main_text(literal_table(spark, rows, SCHEMA)), expected)


def test_diffing_removes_template_from_pages_with_semantic_markup(spark, monkeypatch):
    def make_page(n: int) -> str:
        menu = "".join(
            f"<li><a href=/>{word}{n}</a>" for word in generate_words(n, 2 + n % 3)
        )
        article = f"<article><h1>Story {n}</h1><p>{make_paragraph(n)}</article>"
        return f"<nav><ul>{menu}</ul></nav><div class=ad>Offer {n}</div>{article}<footer>Motto {n}</footer>"

    # Bypass the post-alignment check so the output shows what alignment alone removes.
    monkeypatch.setattr(
        main_text,
        "_remaining_text",
        lambda line, is_shared: when(~is_shared, line.text),
    )
    rows = [(n, f"http://a.example/{n}", make_page(n)) for n in range(130)]
    expected = [(n, url, f"Story {n}\n{make_paragraph(n)}") for n, url, _ in rows]
    assert_rows(extract_main_text(literal_table(spark, rows, SCHEMA)), expected)


def test_diffing_removes_template_slots_with_dynamic_text(spark, many_partitions):
    cases = []
    for n in range(3):
        title = f"Story {n}"
        lead = f"Lead {n}"
        story = make_paragraph(n)
        continuation = " ".join(generate_words(n + 10, 80))
        body = f"<div>{lead}</div><div><p>{story}</div><div>End {n}</div>"
        lines = [title, lead, story, f"End {n}"]
        content_by_host = {
            "heading": (f"<div class=post-{n}><h1>{title}</h1>{body}</div>", lines),
            "title": (
                f"<title>{title} | Site</title><div><div>{title}</div>{body}</div>",
                lines,
            ),
        }
        for host, (content, expected_lines) in content_by_host.items():
            menu = "".join(
                f"<li><a href=/>{word}{n}</a>" for word in generate_words(n, 2 + n)
            )
            page = f"<ul>{menu}</ul><div id=top-{n}>Offer {n}</div>{content}<div class=end>Motto {n}</div>"
            cases.append((n, f"http://{host}.example/{n}", page, expected_lines))
        cases.append(
            (n, f"http://untitled.example/{n}", f"<div>{title}</div>{body}", lines)
        )
        story_div = f"<div><h1>{title}</h1>{body}</div>"
        cases.append(
            (
                n,
                f"http://split.example/{n}",
                f"{story_div}<div>{continuation}</div>",
                [*lines, continuation],
            )
        )
        postscript = f"<div class={'abc'[n]}>Postscript {n}</div>"
        cases.append(
            (
                n,
                f"http://unaligned.example/{n}",
                story_div + postscript,
                [*lines, f"Postscript {n}"],
            )
        )
    pages = literal_table(spark, [case[:3] for case in cases], SCHEMA)
    for trust_markup in (True, False):
        assert_rows(
            extract_main_text(pages, trust_markup),
            [
                (n, url, "\n".join(expected_lines))
                for n, url, _, expected_lines in cases
            ],
        )


def test_query_extracts_article_text(spark, on_all_corpora):
    def extract_article_text(page: str) -> str:
        body = (
            page.partition("<article>")[2].partition("</article>")[0]
            if "<article>" in page
            else page
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split(r"</?(?:h1|p|b|br)>", body)
        )
        return "\n".join(filter(None, blocks))

    def check(data_dir):
        texts = [
            (row["page_id"], row["url"], extract_article_text(row["html"] or ""))
            for row in read_input_rows(data_dir, "pages")
        ]
        assert_rows(
            page_main_text(spark, data_dir), [(*row, len(row[2])) for row in texts]
        )

    on_all_corpora(check)
