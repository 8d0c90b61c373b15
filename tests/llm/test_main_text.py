from __future__ import annotations

import pytest

from tillroll.llm.main_text import extract_main_text, main_text

#: Pages made up for the test, with their article.
PAGES = [
    (None, ""), ("", ""), ("plain", "plain"), ("<p>a<b>b</b>  c<br>d", "ab c d"),
    ("<body><nav><a href=/>Home</a></nav><div class=ad>Buy, buy, buy now!</div><article><h1>T</h1><p>x &lt; y &amp; z<p>\n two </article><footer>f</footer>", "T\nx < y & z\ntwo"),
    ("<div id=page><div class='left sidebar'>many, many, words, here</div><div><p>Long text, with commas, goes on.</p><p>More.</p></div><div id=comments><p>No, no, no, no.</p></div></div>", "Long text, with commas, goes on.\nMore."),
    ("<article><p>cut off</p></arti", "cut off"), ("<article><ul><li>1<li>2</ul><table><tr><td>a<td>b</table><script>x<y</script></article>", "1\n2\na\nb"),
]


INTRODUCTION = "A long introduction that tells the reader at some length what the page is about and why"
PARAGRAPHS = "".join(f"<p>Paragraph {i}, with commas, goes on, and on.</p>" for i in range(9))
ARTICLE = PARAGRAPHS.replace("</p><p>", "\n")[3:-4]


@pytest.mark.parametrize("html, text", PAGES)
def test_article(html, text):
    assert main_text(html) == text


def test_siblings_of_the_best_element_stay_in_page_order():
    links = "<p><a href=/>" + "More pages to read. " * 9 + "</a></p>"
    page = f"<div><h1>Title</h1><p>{INTRODUCTION}</p>loose <b>text</b><div>{PARAGRAPHS}</div>{links}<p>The end.</p></div>"
    assert main_text(page) == f"Title\n{INTRODUCTION}\nloose text\n{ARTICLE}\nThe end."


@pytest.mark.parametrize("wrapper", ["div class='site has-sidebar'", "div id=page class=no-sidebar", "form", "div class=sidebar"])
@pytest.mark.parametrize("holder", ["article", "main", "div"])
def test_wrappers_of_the_page_stay(wrapper, holder):
    end, beside = wrapper.split()[0], "<nav>Home</nav><div class='site-footer'>Imprint.</div><form>Search.</form>"
    assert main_text(f"<body><{wrapper}>{beside}<{holder}>{PARAGRAPHS}</{holder}></{end}></body>") == ARTICLE
    assert main_text(f"<{holder}><{wrapper}>{beside}{PARAGRAPHS}</{end}></{holder}>") == ARTICLE


FOREIGN = "comment-body commentlist reader-comments ad-slot ad-container adsbygoogle gdpr-cookie-notice social-icons related-content promo-card sidebar-inner".split()


@pytest.mark.parametrize("name", [*FOREIGN, "readerComments", "wide ad_slot_2"])
def test_adverts_notices_and_comments_are_dropped(name):
    other = f"<div class='{name}'><p>Something else, of no interest here, is told.</p></div>"
    assert main_text(f"<article>{PARAGRAPHS}{other}</article>") == ARTICLE
    assert main_text(f"<body><div>{PARAGRAPHS}</div>{other}</body>") == ARTICLE
    assert main_text(f"<body><div id=text>{PARAGRAPHS}{other}</div></body>") == ARTICLE


def test_comments_longer_than_the_article_are_dropped():
    assert main_text(f"<div><p>{INTRODUCTION}.</p></div><ol class=commentlist>{PARAGRAPHS}</ol>") == f"{INTRODUCTION}."


@pytest.mark.parametrize("name", ["has-comments", "no-ads", "ad-free", "commentary", "addition", "comments-open", "headlines"])
def test_names_that_only_sound_alike_stay(name):
    assert main_text(f"<article>{PARAGRAPHS}<div class={name}><p>More of it.</p></div></article>") == f"{ARTICLE}\nMore of it."


def test_unclosed_tags_take_time_in_proportion():
    words = [f"w{i}" for i in range(100_000)]
    assert main_text("".join(f"<b>{word} " for word in words)) == " ".join(words)
    assert main_text("".join(f"<b>{word} </i>" for word in words)) == " ".join(words)
    assert main_text("<p>" + "".join(f"<a>{word} " for word in words) + "<p>end") != ""


def test_comments_beside_an_article_are_dropped():
    assert main_text(f"<article><p>Short.</p></article><div id=comments><article>{PARAGRAPHS}</article></div>") == "Short."


def test_table(spark):
    pages = spark.createDataFrame([(i, "u", html, "x") for i, (html, _) in enumerate(PAGES)], "page_id long, url string, html string, text string")
    assert [(r.text, r.n_chars) for r in extract_main_text(pages).orderBy("page_id").collect()] == [(text, len(text)) for _, text in PAGES]
    assert extract_main_text(pages.where("false")).count() == 0
