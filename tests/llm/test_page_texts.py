"""What page extraction keeps and removes, and the importance of nodes against a brute-force version."""

import math
from collections import Counter, defaultdict

import pytest

from sitepulse.llm import site_tree

PAGES = "page_id long, url string, html string"


def texts_of(spark, pages, url="https://site.example/x"):
    rows = spark.createDataFrame([(i, url, page) for i, page in enumerate(pages)], PAGES)
    return [r.text for r in site_tree.main_text(rows).orderBy("page_id").collect()]


@pytest.mark.parametrize("name", ["post social-science", "related-to-ports", "share-holder-news", "has-sidebar", "noSidebar"])
def test_class_names_that_hold_a_listed_word_keep_the_article(name):
    assert site_tree.read_page(f"<div class='{name}'><p>Own words</p></div>") == "Own words"


@pytest.mark.parametrize("name", ["ad", "top site-footer", "comment-list", "relatedPosts", "cookie_notice", "Sidebar"])
def test_class_names_that_declare_a_part_remove_it(name):
    assert site_tree.read_page(f"<p>Own words</p><div class='{name}'><p>Others</p></div>") == "Own words"


def test_a_listed_class_around_the_whole_article_does_not_empty_the_page():
    page = "<nav>Menu</nav><div class=widget><div id=content class=banner><h1>Title</h1><p>Words</p><div class=ad>Buy</div>"
    assert site_tree.read_page(page) == "Title Words"
    assert site_tree.read_page("<div class=ad>Buy</div><article></article>") == ""
    assert site_tree.read_page("<main><p>Text</p><article class=comment>Nice</article></main>") == "Text"


def test_repeated_boxes_inside_articles_go_but_copied_articles_stay(spark):
    page = "<title>{0}</title><article><h2>News</h2><p class=lead>Lead {0}</p><div class=x>Tell your friends</div></article>"
    assert texts_of(spark, [page.format(i) for i in range(12)]) == [f"News Lead {i}" for i in range(12)]
    copies = [page.format("one") + f"<p>{i}</p>" for i in range(40)]
    assert texts_of(spark, copies) == [f"News Lead one Tell your friends {i}" for i in range(40)]


def test_importance_equals_brute_force(spark):
    page = "<title>{t}</title><div class=top>Hello {a}</div><div><i>{t}</i></div><article><div class=b>{b}</div>{t}</article>"
    made = [(f"http://h{i % 2}.example/", page.format(t=i % 17, a=i % 3, b=i % 5)) for i in range(60)]
    rows = spark.createDataFrame([(i, url, text) for i, (url, text) in enumerate(made)], PAGES)
    got = {
        (r.host, r.path): (r.pages, round(r.presentation or 0, 9), round(r.content or 0, 9))
        for r in site_tree.node_importance(site_tree.tree_nodes(rows)).collect()
    }
    seen = defaultdict(list)
    for i, (url, text) in enumerate(made):
        nodes = {}
        site_tree.read_page(text, nodes=nodes)
        for (path, inside), found in nodes.items():
            seen[url[7:-1], path].append((i % 17 if inside else i, str([f[0] for f in found]), str([f[1] for f in found])))
    expected = {}
    for key, values in seen.items():
        values = set(values)
        shares = []
        for column in (1, 2):
            counts = Counter(v[column] for v in values).values()
            bits = -sum(n / len(values) * math.log2(n / len(values)) for n in counts)
            shares.append(round(bits / math.log2(len(values)), 9) + 0.0)
        expected[key] = (len(values), *shares)
    assert len(got) == len(expected) > 5
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, abs=1e-8)
