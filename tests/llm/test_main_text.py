"""Main texts of made-up pages."""

import random
import time

import pytest

from timeclock.llm.main_text import extract_main_text, learn_weights, main_text, pieces


def page(rng, marked=True):
    some = lambda n: " ".join(f"w{rng.randrange(999)}" for _ in range(n))
    title, texts, menu = some(4), [some(rng.randrange(3, 90)) for _ in range(rng.randrange(1, 9))], "".join(f"<li><a href='/x'>{some(1)}</a></li>" for _ in range(6))
    tag = "article" if marked else "div"
    body = "".join(f"<p>{t[: len(t) // 2]}<b>{t[len(t) // 2 :]}</b></p>\n" for t in texts)
    end = rng.choice(["</body></html>", ""])
    return (
        f"<!DOCTYPE html><html><head><title>{title}</title><script>var t='</p>';</script></head><body><nav><ul>{menu}</ul></nav><!-- <p>no</p> -->"
        f"<div class=\"ad\">{some(9)}</div><{tag}><h1>{title}</h1>{body}<div class='comments'>{some(5)}</div></{tag}><footer>&copy; {some(12)}</footer>{end}",
        "\n".join([title, *texts]),
    )


def test_articles_are_taken_whole_and_alone(spark):
    rng = random.Random(1)
    made = [page(rng, marked=i % 4 > 0) for i in range(200)]
    rows = [(i, p) for i, (p, _) in enumerate(made)] + [(900, None), (901, ""), (902, "<nav><a>x</a></nav>"), (0, made[0][0])]
    pages = spark.createDataFrame([(*r, "u") for r in rows], "page_id long, html string, main_text string")
    found = {r.page_id: r.text for r in extract_main_text(pages, "found").selectExpr("page_id", "found.text").collect()}
    assert found == {i: text for i, (_, text) in enumerate(made)} | {900: "", 901: "", 902: ""}
    assert extract_main_text(pages.limit(0)).count() == 0


def test_references_white_space_and_broken_markup():
    assert main_text("<p>a &amp; b&nbsp;\n c<br>d <i>e</i>f<p>&lt;g&gt; 1 < 2", {}) == "a & b c d ef\n<g> 1 < 2"
    assert main_text("<p>one two three four<script>x", {}) == "one two three four"
    assert main_text("text <a href='b>c'>link</a> more<", {}) == "text link more<"
    assert len(pieces("<a '" * 20_000)) >= 0 and main_text("<p>word " * 50_000, {"<p>": -0.1}).count("\n") == 49_999


def test_long_asides_and_lists_leave_an_article_whole(spark):
    rng = random.Random(2)
    pages = spark.createDataFrame([(page(rng)[0],) for _ in range(50)], "html string")
    some = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    advert = f"<div class='ad'>{some('buy', 300)}</div><form><ul>{'<li>field</li>' * 50}</ul></form>"
    items = "<ul><li>one</li><li>two</li><li>three</li></ul>"
    parts = [some("first", 20), some("middle", 90), some("last", 6)]
    html = f"<body><nav><ul><li>home</li></ul></nav><div><p>{parts[0]}</p>{advert}{items}<p>{parts[1]}</p>{advert}{items}<p>{parts[2]}</p>{advert}{items}</div></body>"
    listed = ["one", "two", "three"]
    whole = "\n".join([parts[0], *listed, parts[1], *listed, parts[2], *listed])
    assert main_text(html, learn_weights(pages)) == main_text(html, {}) == whole


def test_names_and_forms_around_an_article_hide_nothing():
    text = "<h1>title of it</h1><p>some words of an article</p>"
    menu = "<div class='menu'>home</div><div id='comments'><article>well said</article></div>"
    for around in (
        "<html class='menu'><body class='has-sidebar sidebar'><article>{}</article>",
        "<article class='post share'>{}</article>",
        "<main id='content-with-menu' role='banner'>{}</main>",
        "<div class='share'><article>{}</article></div>",
        "<form><div class='menu'><article>{}</article></div></form>",
    ):
        assert main_text(around.format(text) + menu, {}) == "title of it\nsome words of an article"
    for around in ("<div id='content-with-menu'>{}</div>", "<form><div>{}</div></form>"):
        assert main_text(around.format(text) + "<nav>home</nav>", {}) == "title of it\nsome words of an article"
    assert main_text(f"<div>{text}</div><form>your name</form>", {}) == "title of it\nsome words of an article"


def test_stray_quotes_lose_no_text():
    page = "<p>one two three <a title='it's'>do not lose</a> these words and it's fine</p>"
    assert main_text(page, {}) == "one two three do not lose these words and it's fine"
    assert main_text("<p class=\"a\"b\">words of it</p> <a =\">\">and more</a>", {}) == "words of it\n\">and more"
    assert main_text("<p title = '>' x=y'z>it's all here", {}) == "it's all here"
    assert main_text("<p>never closed <a href=\"x>link</a> but still text</p>", {}) == "never closed link but still text"


@pytest.mark.parametrize(
    "page", ["a <b " * 20_000, "<div>" * 20_000 + "</p>" * 20_000, "<b " * 20_000 + "x='>'", "a <b x='" * 20_001 + ">", "<a <" * 20_000 + "x>"]
)
def test_long_odd_pages_take_no_longer(page):
    started = time.perf_counter()
    main_text(page, {})
    assert time.perf_counter() - started < 1
