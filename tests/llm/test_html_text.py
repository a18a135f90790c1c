"""Main text of pages made up for the test, in several templates."""

import random
import time

from wafscope.llm.html_text import align, extract_main_text, find_main, main_text, parse, to_wrapper


def invented_page(draw, template):
    prose = lambda n: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))
    blocks = [prose(draw.randrange(8, 40)) for _ in range(draw.randrange(2, 7))]
    body = "".join(f"<p>{b}</p>" for b in blocks)
    aside = f"<div class='sidebar'><p>{prose(9)}</p></div>" if draw.random() < 0.5 else ""
    pages = [
        f"<html><body><nav><a href=/>{prose(2)}</a></nav><article>{body}</article><footer>{prose(3)}</footer></body></html>",
        f"<body><header><h1>Site</h1></header>{aside}<div id=main-content>{body}<div class=share-box>{prose(4)}</div></div>"
        f"<div id='comments'><p>{prose(30)}</p></div><form>{prose(5)}<input></form></body>",
        f"<table><tr><td><ul><li><a>Start</a><li><a>About</a></ul><td>{body}<div>Read our other pages too</div></table>{aside}",
    ]
    return pages[template], "\n".join(blocks)


def test_keeps_articles_and_nothing_else(spark):
    draw = random.Random(7)
    made = [(i, i % 3, *invented_page(draw, i % 3)) for i in range(60)]
    rows = [(i, f"https://h{host}.example.com/{i}", page, "x") for i, host, page, _ in made]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = {r["id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert found == {i: text for i, _, _, text in made}


def test_references_spaces_and_odd_pages(spark):
    odd = [
        (1, "http://a.example.com", "<article><p>A &amp; B&nbsp;&lt;\n c<br>d <b>e</b>f<p>g<script>x<p>y</script></article>"),
        (2, None, None), (3, "no url", ""), (4, "http://b.example.com", "plain  text"), (4, "http://b.example.com", "plain  text"),
        (None, "http://b.example.com", "<p>open <i>tag"), (6, "http://c.example.com", "<!-- <p>no</p> --><script>only"),
    ]
    found = extract_main_text(spark.createDataFrame(odd, "page_id long, url string, html string")).collect()
    assert sorted((r["id"] or 0, r["text"]) for r in found) == [
        (0, "open tag"), (1, "A & B < c d ef\ng"), (2, ""), (3, ""), (4, "plain text"), (4, "plain text"), (6, ""),
    ]
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_alignment_finds_optional_and_repeated_groups():
    pages = ["<main><h1>a</h1><p>b</p></main>", "<main><h1>c</h1><ul><li>d</ul><p>e</p><p>f</p></main>"]
    wrapper = align(*(to_wrapper(parse(page)) for page in pages))
    assert find_main(wrapper) == ("page", "main")
    assert [(x["kind"], x["often"]) for x in wrapper["inner"][0]["inner"]] == [("h1", ""), ("ul", "?"), ("p", "+")]
    assert main_text("<div>other layout</div>", {"main": "page/main", "template": []}) == "other layout"


def test_articles_stay_whole(spark):
    draw = random.Random(8)
    prose = lambda: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(12))
    rows, expected = [], {}
    for i in range(12):
        title, first, second, steps = (prose() for _ in range(4))
        rows.append((i, f"http://fixed.example.com/{i}", f"<article><h1>{title}</h1><p>{first}</p><p>{second}</p><h2>Steps</h2><h3>First</h3><ol>{steps}</ol>"
                        "<h2>About us</h2><p>Write to us.</p></article>"))
        expected[i] = "\n".join([title, first, second, "Steps", "First", steps, "About us", "Write to us."])
    # Many copies of one page, alone in having a last paragraph, among other pages.
    for i in range(20, 40):
        title, first = ("Copied", "The same text.") if i < 30 else (prose(), prose())
        last = "<h2>More</h2><p>Only here.</p>" if i < 30 else ""
        rows.append((i, f"http://copies.example.com/{i}", f"<div class=ad>{prose()}</div><article><h1>{title}</h1><p>{first}</p>{last}</article><div>{prose()}</div>"))
        expected[i] = f"{title}\n{first}" + ("\nMore\nOnly here." if last else "")
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["id"]: r["text"] for r in found.collect()} == expected


def test_names_that_only_mention_boilerplate_keep_the_text():
    kept = [
        "<body class='no-sidebar'><article>text</article>", "<article class='post comments-open'>text</article>",
        "<div style='overflow:hidden'>text</div>", "<div aria-hidden='false' data-id='ad'>text</div>",
        "<html><head><title>t</title><body class=search><main id=search>text</main>", "<form><div class=widget><article>text</article></div></form>",
    ]
    dropped = ["<div hidden>no</div>", "<div class='left share-box'>no</div>", "<div id=siteFooter>no</div>", "<aside><article>no</article></aside>"]
    assert [main_text(page, None) for page in kept] == ["text"] * len(kept)
    assert [main_text(f"<body>{part}<article>text</article>", None) for part in dropped] == ["text"] * len(dropped)
    assert [main_text(f"<article>text{part}</article>", None) for part in dropped] == ["text"] * len(dropped)


def test_shared_notices_go_whatever_their_length_and_the_number_of_pages(spark):
    draw = random.Random(9)
    prose = lambda: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(60))
    rows, expected = [], {}
    for pages in (2, 4, 40):
        for length in (900, 1100):
            notice = "n" * length
            for i in range(pages):
                key, text = len(rows), prose()
                rows.append((key, f"http://h{pages}-{length}.example.com/{i}", f"<div><p>{text}</p><section>{notice}</section></div>"))
                expected[key] = text
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["id"]: r["text"] for r in found.collect()} == expected


def test_broken_markup_is_read_in_linear_time():
    started = time.monotonic()
    assert main_text("<div>" * 100_000 + "deep" + "</div>" * 100_000 + "<p>after", None) == "deep\nafter"
    assert main_text("<nav>" * 100_000 + "menu" + "</nav>" * 100_000 + "<p>after", None) == "after"
    assert main_text("<a " * 300_000, None) == " ".join(["<a"] * 300_000)
    assert main_text("<! " * 300_000 + "</script " * 100_000, None).startswith("<! <!")
    assert main_text("<script>" + "</script " * 300_000, None) == ""
    assert main_text("<p>1 < 2 and <b title='>'>3</b> <i title=\"open>4</i>", None) == "1 < 2 and 3 4"
    assert main_text("<script>if (a<b) x</script>text<!-- open", None) == "text"
    assert time.monotonic() - started < 20
