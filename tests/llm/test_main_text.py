"""Main text of layouts that the stored pages don't have, and of broken markup."""

import os
import time

import pytest
from pyspark.sql import functions as F

from rentscope.llm.html_blocks import blocks_of
from rentscope.llm.main_text import extract_main_text, known_label

# Made-up pages; {} is the article's text.
LAYOUTS = {
    "menu word on body": "<body class='single nav-open'><nav><a href=/>Home</a></nav><article>{}</article><footer>Imprint</footer>",
    "sidebar word on wrapper": (
        "<body><div class='has-sidebar page'><nav><a href=/>Home</a></nav><article>{}</article>"
        "<div class='sidebar'><a href=/x>Another story</a></div></div><footer>Imprint</footer>"
    ),
    "no names": "<body><nav><a href=/>Home</a></nav><div>{}</div><footer>Imprint</footer>",
    "replies inside": "<body><nav><a href=/>Home</a></nav><article>{}<div class='replies'><p>Nice text!</p></div></article>",
}


def test_article_is_found_in_other_layouts(spark, data_root):
    stored = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet")).select("page_id", "url", "html")
    articles = []
    for row in stored.where(F.length("html") > 0).orderBy("page_id").limit(40).collect():
        articles.append([block.text for block in blocks_of(row["html"]) if known_label(block) == 1 and len(block.text) > 80])
    articles = [texts for texts in articles if len(texts) > 1]
    made, expected = [], {}
    for layout in LAYOUTS.values():
        for texts in articles:
            number = -1 - len(made)
            inner = "".join(f"<p>{text.replace('&', '&amp;').replace('<', '&lt;')}</p>" for text in texts)
            made.append((number, "u", layout.format(inner)))
            expected[number] = "\n".join(texts)
    pages = stored.unionByName(spark.createDataFrame(made, stored.schema))
    found = extract_main_text(pages).where("page_id < 0").collect()
    right = sum(row["text"] == expected[row["page_id"]] for row in found)
    assert len(found) == len(made) and right >= 0.95 * len(made)


@pytest.mark.parametrize("piece", ["<a b ", "<script a ", "<! a ", "<p c='", "<div>x", "<div></p>x"])
def test_broken_markup_is_read_once(piece):
    start = time.monotonic()
    blocks_of(piece * 50_000)
    assert time.monotonic() - start < 20


def test_quotes_and_unclosed_elements():
    page = "<div class=\"a > b\">one<p title=don't>two<p>it's<ul><li>3 < 4<li>four</ul></div>five"
    assert [block.text for block in blocks_of(page)] == ["one", "two", "it's", "3 < 4", "four", "five"]
    assert [block.path[-1][0] for block in blocks_of(page)[:-1]] == ["div", "p", "p", "li", "li"]
