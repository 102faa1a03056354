import time

import pytest

from tickwatch.llm.main_text import extract_text, page_text


def test_markup_decides_where_it_names_an_article():
    page = """<!DOCTYPE html><head><title>no</title></head><body class="home"><nav>menu</nav>
      <div class='ad'>buy</div><article class="post comments-open"><header>by me</header><h1>Title &amp;
      more</h1><p>First <b>bo</b>ld<br>line<p class="share">tweet<p>Second <!-- <p>no --> &lt;b&gt;
      <script>var a = "</p>";</script><form>name</form><div id="comments"><p>me too</div><p title="a>b">End</article>
      <aside>side</aside><footer>&copy;</footer>"""
    assert page_text(page)[0] == "Title & more First bold line Second <b> End"
    assert page_text("") == ("", "") and page_text("<p>a") == ("", "a")


@pytest.mark.parametrize("wrapper", ["has-sidebar", "no-sidebar", "header-fixed", "with-comments", "sidebar"])
def test_an_article_survives_its_wrapper(wrapper):
    page = f"""<body><div class="site-header">top</div><div class="{wrapper}"><article>Text <section id="related-work">and
      more</section><div class="ad-box">buy</div></article></div><div class="comments"><article>me too</article></div>"""
    assert page_text(page)[0] == "Text and more"


def test_marked_articles_do_not_replace_the_page():
    teaser = '<p>The text of a page without an article.</p><div class="related-posts"><article>More</article></div>'
    assert page_text(teaser) == ("", "The text of a page without an article.")


@pytest.mark.parametrize("part", ["<div ", "<a '>", "<a x='>' \"", "<b>", "<b></i>", "<", "<!-", "<script ", "<p><b>", "</p",
                                  "<textarea></textarea ", "&amp", "<i><div></b>"])
def test_broken_pages_take_time_by_their_length(part):
    begin = time.perf_counter()
    page_text("<p>start</p>" + part * (1_000_000 // len(part)))
    assert time.perf_counter() - begin < 20


def test_repeats_of_a_site_are_removed_where_no_article_is_named(spark):
    notice = "we use small biscuits to make this site work well for you"
    rows = [(i, "http://h.example/%d" % i, f"<div>{notice}</div><div>Page {'abcdef'[i]} has text {i * 7} of its own</div>")
            for i in range(6)]
    rows += [(10, "http://other.example/", f"<div>{notice}</div>"), (11, None, None), (12, "http://h.example/x", ""),
             (13, "http://h.example/y", f"<article>{notice}</article>")]
    rows.append(rows[0])
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted((r.page_id, r.text) for r in extract_text(pages).collect())
    assert found[0] == found[1] == (0, "a has text 0 of its own")
    assert found[7:] == [(10, notice), (11, ""), (12, ""), (13, notice)]
    assert extract_text(pages.limit(0)).count() == 0
