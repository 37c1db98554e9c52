"""Held-out accuracy on labelled pages, exact texts of small pages, and decoding against all labellings."""

import itertools
import re
import time

import pytest

from quarry.llm import main_text
from quarry.llm.main_text import Field, blocks


@pytest.fixture(scope="module")
def model():
    return main_text.train(main_text.labelled_pages(400, seed=1))


def test_held_out_pages(model):
    pages = main_text.labelled_pages(150, seed=2)
    right = [a == b for page, labels in pages for a, b in zip(model.decode(blocks(page)), labels, strict=True)]
    assert sum(right) / len(right) > 0.98


def test_viterbi_finds_the_best_labelling(model):
    page = blocks(main_text.labelled_pages(1, seed=3)[0][0])[:9]
    field = Field(model.weights, model.pairs * 3)
    scores = field.scores(page)
    value = lambda y: sum(s for s, l in zip(scores, y) if l) + sum(field.pairs[a, b] for a, b in zip(y, y[1:]))
    assert value(field.decode(page)) == pytest.approx(max(map(value, itertools.product([0, 1], repeat=len(page)))))


def test_blocks():
    page = "<p>a&amp;b <b>c</b><br>d<p>e<!-- x --><script>if(a<b)</script>\n f<ul><li>1<li>2</ul>&nbsp;<style>p</style><td>z</P>"
    assert [b.text for b in blocks(page)] == ["a&b c d", "e f", "1", "2", "z"]
    assert blocks("") == [] and [b.text for b in blocks("a < b <")] == ["a < b <"]


def test_tags_with_quotes_and_without_end():
    texts = lambda page: [b.text for b in blocks(page)]
    assert texts("<p title='a>b' id=\"x'>\">c</p>d <q e") == ["c", "d <q e"]
    assert texts("<p>a<div 'x>b</div>") == ["a<div 'x>b"]
    assert texts("a<!x>b<!-- > -->c<?y") == ["abc"]
    assert texts("<script>a</script") == [] and texts("<script>a</script >b") == ["b"]


@pytest.mark.parametrize("piece", ["<a ", "<a", "<p x=\"", "<p '\"", "</script", "<div>a", "</x>", "<script>", "<!-", "<ul><li>a</x>"])
def test_broken_markup_takes_no_longer(piece):
    start = time.process_time()
    for head in ("", "<script>", "<div>" * 50_000):
        blocks(head + piece * (300_000 // len(piece)) + ">")
    assert time.process_time() - start < 10


def test_pages(spark, small_dir, model):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    found = main_text.extract(pages, model).collect()
    assert len(found) == pages.count()
    for r in found:
        article = re.search("<article>(.*)</article>", r.row.html, re.S)
        assert r.text == "\n".join(b.text for b in blocks(article[1] if article else ""))


def test_odd_pages(spark, model):
    rows = [(1, None, "x"), (2, "", "x"), (3, "<nav><a>b</a></nav>", "x"), (4, "<article>" + "<p>word " * 20000, "x")]
    df = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = {r.row.page_id: r.text for r in main_text.extract(df, model).collect()}
    assert [found[i] for i in (1, 2, 3)] == ["", "", ""] and found[4].count("\n") == 19999
    assert main_text.extract(df.limit(0), model).count() == 0
