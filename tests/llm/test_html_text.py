import time

import pytest

from eddy.llm.html_text import main_text, page_texts, with_main_text

LINE = "The river rose in spring, and the ferry could not cross, so the town waited for the road. "
# A made-up page with everything that is not part of an article.
PAGE = f"""<!doctype html><html><head><title>Ferry</title><style>p {{color: red}}</style></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href=/>Home</a><li><a href=/news>News</a></ul></nav>
<div class="cookie-notice"><p>{LINE}</p></div>
<article><h2 id="related-work">Earlier &amp; later</h2><p class="sharing">{LINE}<b>Then</b> it fell.</p>
<script>var text = "<p>no</p>";</script><h2 id="sharing">Ferries</h2><ul><li>one<li>two</ul><p>{LINE * 3}</p>
<div class="share-buttons">Share this</div><form><input name=q><p>Search here</p></form></article>
<div id="comments"><p>{LINE * 9}</p></div><aside>{LINE * 5}</aside><footer>Imprint</footer></body></html>"""


def test_article_without_its_surroundings():
    line = LINE.strip()
    assert main_text(PAGE).split("\n\n") == ["Earlier & later", f"{line} Then it fell.", "Ferries", "one", "two", " ".join([line] * 3)]


def test_best_container_without_an_article_element():
    page = f"<body><div class=menu>{LINE}</div><div><p>{LINE * 4}</p><p>{LINE}</p></div><div><a href=x>{LINE}</a></div></body>"
    assert main_text(page) == f"{(LINE * 4).strip()}\n\n{LINE.strip()}"


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("<html></html>", ""), ("plain &lt;text&gt;\n here", "plain <text> here"), ("<p>open", "open"), ("</p></div>a", "a"),
])
def test_pages_without_an_article(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("tags", [("<div>", "</div>"), ("<span><b>", ""), ("<section>", ""), ("<li><i>", "</p>"), ("<dd>", "</ul>"), ("<ul><li>", "")])
def test_deep_pages_take_time_in_proportion(tags):
    start = time.process_time()
    assert main_text(tags[0] * 20_000 + LINE + tags[1] * 20_000) == LINE.strip()
    assert time.process_time() - start < 2


def test_stored_and_odd_pages(spark, sf_tiny):
    rows = page_texts(spark, sf_tiny).collect()
    assert rows and all(r.n_chars == len(r.text) and "<p" not in r.text for r in rows)
    pages = spark.createDataFrame([(PAGE, "old"), (PAGE, "old"), (None, None)], "html string, text string")
    assert sorted(r.text for r in with_main_text(pages).collect()) == ["", main_text(PAGE), main_text(PAGE)]
    assert with_main_text(pages.limit(0)).count() == 0
