"""Main text of pages: regions against all ranges, and pages made up here."""

import html
import random
import re

from pyspark.sql import functions as F

from dimforge.llm.main_text import best_region, extract, learn_weights, main_text, page_texts, read_page, token_weights

# Weights as pages with menus of links and articles of paragraphs give them.
WEIGHTS = token_weights({("", True): 9000, ("p", True): 400, ("h1", True): 20, ("", False): 900, ("li", False): 300,
                         ("a", False): 300, ("div", False): 50, ("article", False): 20})

PAGE = """<!DOCTYPE html><html><head><title>Site | Tea</title><style>p{margin:0}</style></head>
<body class="no-sidebar"><header><a href="/">Site</a></header><nav><ul><li><a href="/a">Home</a></ul></nav>
<div class="cookie-notice">We use cookies <button>OK</button></div><aside>Latest news of today and more</aside>
<article class="post"><header><h1>Tea&nbsp;&amp; c<b>ake</b></h1></header>
<p>Pour &lt;hot&gt;
   water.<br>Wait.<script>var t = "</p>";</script><div class='ad'>Buy cups now</div>
<p title="a > b">Drink<!-- <p>not this</p> --> it.</p><form><label>Mail</label><input></form><ul><li>Then <i>sleep</i>.</li></ul>
<section id="comments"><article class="comment"><p>I like this tea very much, thank you for it.</p></article></section>
</article><div>Unmarked words after the article</div><footer>&copy; Site"""


def test_page_with_everything_around_the_article():
    assert main_text(PAGE, WEIGHTS) == "Tea & cake Pour <hot> water. Wait. Drink it. Then sleep."


def test_page_without_article_element():
    page = ("<body><ul><li><a>Home</a></li><li><a>Shop</a></li></ul><div><p>One two three four five six.</p><p>Seven.</p>"
            "</div><div><a>More</a></div>")
    assert main_text(page, WEIGHTS) == "One two three four five six. Seven."


def test_odd_pages():
    for page, text in [(None, ""), ("", ""), ("<p>", ""), ("just text", "just text"), ("a < b", "a < b"),
                       ("<article></article>", ""), ("<nav>menu<article><p>Never closed.", "Never closed."),
                       ("<p class=ad>buy<p>text", "text"), ("x<!-- open", "x"), ('y<a href="open', "y"),
                       ("<p>&amp &#x41; &bogus;</p>", "& A &bogus;"), ("<form><h1>All</h1>in a form</form>", "All in a form")]:
        assert main_text(page, WEIGHTS) == text, page


def test_region_has_the_greatest_sum_of_all_ranges():
    draw = random.Random(4)
    for _ in range(200):
        page = read_page("".join(draw.choice(["<p>", "</p>", "<li>", "</li>", "<a>", "<div>", "word ", "more words "])
                                 for _ in range(25)))
        places = [(sum(WEIGHTS.get(t.removeprefix("/"), 0) for t in [tag] if tag), WEIGHTS[""] * len(text.split()))
                  for tag, text in zip(page.tags, page.texts)]
        # A range may begin after its first tag.
        total = lambda i, j: sum(a + b for a, b in places[i:j]) - places[i][0]
        best = max(total(i, j) for i in range(len(places)) for j in range(i + 1, len(places) + 1))
        first, last = best_region(page, WEIGHTS)
        assert abs((total(first, last) if last else 0) - best) < 1e-9


def test_long_broken_pages_take_linear_time():
    for part in ('<a "', "<a ='", "<p x", "</", '<div class="ad">', "<nav>", "<!--", "<script>", "<p>a"):
        main_text(part * 100_000, WEIGHTS)


def test_unseen_pages_of_the_table(spark, tables_root):
    """Weights from half of the pages find the whole article in the other half."""
    pages = spark.read.parquet(f"{tables_root}/sf0.01/pages.parquet")
    weights = learn_weights(pages.where("page_id % 2 = 0"))
    other = pages.where("page_id % 2 = 1")
    found = {r["page_id"]: r for r in extract(other, weights).collect()}
    assert len(found) == other.count()
    for row in other.collect():
        inner = re.search("<article>(.*)</article>", row["html"], re.S).group(1)
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", inner)).split())
        assert (found[row["page_id"]]["text"], found[row["page_id"]]["n_chars"]) == (text, len(text))
        page = read_page(row["html"])
        first, last = best_region(page, weights)
        assert abs(first - page.articles[0][0]) <= 1 and abs(last - page.articles[0][1]) <= 1


def test_frames_with_odd_rows(spark, tables_root):
    rows = [(1, "u", None), (1, "u", None), (None, None, "<p>word"), (2 ** 60 + 1, "v", "")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(1))
    got = [tuple(r) for r in extract(frame, learn_weights(frame)).collect()]
    assert sorted(got, key=str) == sorted([(1, "u", "", 0), (1, "u", "", 0), (None, None, "word", 4),
                                           (2 ** 60 + 1, "v", "", 0)], key=str)
    assert extract(frame.limit(0), learn_weights(frame.limit(0))).count() == 0
    assert page_texts(spark, f"{tables_root}/sf0.001").columns == ["page_id", "url", "text", "n_chars"]
