"""Operators that work on one text at a time."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from reelhouse.llm.page_text import extract_main_text, main_text
from reelhouse.llm.quality import learn, ngrams, score_quality, train_quality
from reelhouse.llm.secret_scan import RULES, Scanner, find_secrets
from reelhouse.llm.tokens import PieceCounter, count_tokens
from tests.llm.rows import documents, odd_texts, prose

BASE = (("assign", re.compile(RULES[0].pattern, re.ASCII), 2, 8),
        ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16), ("hex", re.compile(r"[0-9a-f]+"), 0, 32))


def plain_scan(text: str) -> list[tuple[str, int, int]]:
    found = [(m.start(), k, m.end()) for k, (_, rule, group, least) in enumerate(BASE)
             for m in rule.finditer(text) if len(m[group]) >= least]
    return [(BASE[k][0], start, end) for start, k, end in sorted(found)]


def test_scanner_equals_one_regex_per_rule():
    # made-up keys and values, no real credentials
    parts = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", " ", "  ", ":", "=", '"', "'",
             "abcdefgh", "a1", "AKIA", "AKIAABCDEFGH1234", "ABCD", "0123456789abcdef", "é", "漢",
             "ſecret", "\n", "x", "-", "/"]
    scanner, pick = Scanner(), random.Random(4)
    for _ in range(5000):
        text = "".join(pick.choices(parts, k=pick.randrange(15)))
        assert scanner.scan(text) == plain_scan(text), text


def test_secrets_of_odd_rows(spark):
    docs = documents(spark, [*odd_texts(), "漢 token = made-up-value-1"])  # made up for the test
    rows = find_secrets(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert [tuple(s) for s in row.spans] == plain_scan(row.text or "")
    assert find_secrets(docs.limit(0)).count() == 0


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("just words &amp; more", "just words & more"), ("<p>a<p>b", "a\nb"),
    ("<nav><a href=x>Menu</a></nav><article><h1>T</h1><p>One,\n two &eacute;<br>three<li>x</article>"
     "<footer>f</footer>", "T\nOne, two é three\nx"),
    ("<div class='site-menu'>m</div><div id=c><h2>T</h2><p>One, two.</p><p>Three.</p>"
     "<div class=comments><p>Long, long, long, long talk</p></div></div><form>f</form>",
     "T\nOne, two.\nThree."),
    ("<div><h1>T</h1><div><p>aaa, bbb, ccc.</p></div><div><a href=q>More</a></div></div>",
     "T\naaa, bbb, ccc."),
    ("<article><p>Text</p><script>if (a < b) '</p>'</script><style>p{}</style><!-- no --></article",
     "Text"),
])
def test_main_text(html, text):
    assert main_text(html) == text


# made-up pages for the test: one article in many kinds of wrappers
PARTS = "<h1>T</h1>" + "".join(f"<p>Part {i}, with some words, and more of them so that it has a length.</p>" for i in range(6))
MENU, FOOTER = "<nav><ul><li><a href=a>Home</a><li><a href=b>News</a></ul></nav>", "<footer>f</footer>"


@pytest.mark.parametrize("page", [
    f"<body>{MENU}<form action=x><input><div>{PARTS}</div></form>{FOOTER}",
    f"<form>{MENU}<div><article>{PARTS}</article></div>{FOOTER}</form>",
    *[f"<body>{MENU}<div class='{name}'><div>{PARTS}</div></div>{FOOTER}"
      for name in ("has-sidebar", "no-sidebar", "content-sidebar-wrap", "widget", "sidebar")],
    *[f"<body>{MENU}<article class='post {name}'>{PARTS}</article>{FOOTER}" for name in ("comments-open", "category-social")],
    f"<body>{MENU.replace('</nav>', '')}<div>{PARTS}</div>{FOOTER}</body>",
    f"<body><div>{PARTS}</div><div id=comments>{PARTS * 4}</div>",
    f"<div>{PARTS}<div class=comment-list>{PARTS * 4}</div></div>",
    f"<div>{PARTS}</div><div class=left-sidebar><p>Aside, from it</p></div><div class='cookie-notice'>We use them.</div>"
    "<form><p>Subscribe, please</p><input></form>",
])
def test_article_in_its_wrappers(page):
    assert main_text(page) == main_text(f"<article>{PARTS}</article>") and main_text(page).count("\n") == 6


def test_article_in_several_parts():
    parts = "<div><h2>A</h2><p>One, two, three.</p></div><div><h2>B</h2>" + PARTS[10:] + "</div><div><h2>C</h2><p>Four, five.</p></div>"
    for page in (f"{MENU}<div>{parts}</div>{FOOTER}", f"<body>{MENU}{parts}{FOOTER}"):
        text = main_text(page)
        assert text.startswith("A\nOne, two, three.\nB\nPart 0") and text.endswith("\nC\nFour, five.")


@pytest.mark.parametrize("page", ["<div>" * 50_000 + "deep", "<p><table><td>" * 5000 + "<div>" * 40_000 + "deep",
                                  "<b>" * 50_000 + "<p>deep"])
def test_deep_pages_take_little_time(page):
    start = time.process_time()
    assert main_text(page) == "deep"
    assert time.process_time() - start < 3


def test_main_text_is_whole_and_rows_stay(spark):
    words = [prose(i, 30) for i in range(400)]
    page = "<body><aside>x</aside><article>" + "".join(f"<p>{w}</p>" for w in words) + "</article>"
    pages = spark.createDataFrame([(1, page), (2, None), (1, "<div>" * 5000 + "deep")],
                                  "page_id long, html string").withColumn("text", F.lit("old"))
    rows = [r.text for r in extract_main_text(pages).collect()]
    assert rows == ["\n".join(words), "", "deep"]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_classifier_on_held_out_texts(spark):
    good = [prose(i, 60) for i in range(120)]
    bad = [prose(1000 + i, 60).replace(" ", "*** ") for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = docs.where("doc_id % 2 = 0").selectExpr("doc_id", "int(doc_id < 120) AS quality")
    rows = score_quality(docs, train_quality(docs, labels)).where("doc_id % 2 = 1").collect()
    assert all((r.score > 0.5) == (r.doc_id < 120) for r in rows)


def test_classifier_with_odd_rows(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([(0, 1), (0, 0), (None, 1), (4, None), (7, 0), (7, 0), (99, 1)],
                                   "doc_id long, quality int")
    scores = [r.score for r in score_quality(docs, train_quality(docs, labels)).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    empty = train_quality(docs, labels.limit(0))
    assert not empty.any() and score_quality(docs.limit(0), empty).count() == 0


def test_training_ignores_row_order():
    grams, labels = [ngrams(prose(i, 20)) for i in range(6)], [0, 1, 0, 1, 1, 0]
    assert np.array_equal(learn(grams, labels), learn(grams, labels))


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_token_counts_equal_the_tokenizer(spark, vocabulary):
    with open(vocabulary, "rb") as file:
        counter = PieceCounter(file.read(), ranked=True)
    processor = counter.processor
    pieces = [(processor.id_to_piece(i), counter._log_probability(i, True))
              for i in range(processor.get_piece_size())]
    real = Tokenizer(models.Unigram(pieces, 0, True))
    pick, parts = random.Random(3), [*"ab the   \n\t漢字é😀xyzȀ▁.,", "ing", " the", "river"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(30))) for _ in range(3000)] + [prose(5, 900)]
    for text in texts:
        assert counter.count(text) == len(real.encode(processor.normalize(text)).ids), text
    docs = documents(spark)
    for row in count_tokens(docs, vocabulary, ranked=True).collect():
        assert row.n_tokens == (len(real.encode(processor.normalize(row.text)).ids) if row.text else 0)
    assert count_tokens(docs.limit(0), vocabulary).count() == 0
