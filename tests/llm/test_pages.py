"""Main text of pages; their layouts are made up for the tests."""

import random

from tempest.llm import html_extract
from tempest.llm.dom import Page


def test_article_without_its_surroundings(spark):
    story = "<h1>Rain &amp; wind</h1><p>It <b>rain</b>ed all day long in the northern towns.<br>Then it\n stopped.<p>Last words."
    page = (f'<html><head><title>x</title><style>p{{}}</style></head><body><nav><ul><li><a href="/">Home</a></ul></nav>'
            f'<div class="cookie-notice">We use cookies</div><article>{story}</article>'
            f'<div id="comments"><p>First!</p></div><footer>&copy; us</footer><script>a("</p>")</script></body></html>')
    pages = spark.createDataFrame([(1, page, "kept"), (2, None, None), (3, "", ""), (4, "plain <3 text", "")],
                                  "page_id long, html string, url string")
    got = {r.page_id: r for r in html_extract.extract_main_text(pages).collect()}
    expected = "Rain & wind It rained all day long in the northern towns. Then it stopped. Last words."
    assert (got[1].text, got[1].n_chars, got[1].url) == (expected, len(expected), "kept")
    assert [got[k].text for k in (2, 3, 4)] == ["", "", "plain <3 text"]


def test_an_advert_in_a_long_article():
    story = [f"<p>Paragraph {k} tells how the river rose and fell again.</p>" for k in range(60)]
    advert = '<div class="advert">Buy two boats and get one free</div>'
    page = f"<html><body><article>{''.join(story[:30])}{advert}{''.join(story[30:])}</article></body></html>"
    found, = html_extract.main_texts([page], html_extract.article_model())
    assert found == " ".join(p[3:-4] for p in story)


def test_held_out_layouts():
    rng = random.Random(99)
    pages = [html_extract.training_page(rng) for _ in range(100)]
    right = total = 0
    for source, found in zip(pages, html_extract.main_texts(pages, html_extract.article_model())):
        page = Page(source)
        wanted = sum(len(t) for i, t in page.texts if 'data-part="0"' not in page.marks[i])
        right += min(wanted, len(found))
        total += max(wanted, len(found))
    assert right / total > 0.9


def test_a_dropped_element_keeps_nothing_inside():
    assert html_extract.kept_elements([-1, 0, 1, 0], [1, -5, 2, 1]) == [True, False, False, True]
