"""Rules and link-based verdicts for pages made up for these tests."""

import numpy as np
import pytest

from promolab.llm import url_filter
from promolab.llm.url_filter import Rule

PAGES = [
    (1, "http://A.Good.org/x?y://z", "allow", "good.org/"),
    (2, "https://good.org/bad/page#top", "block", "good.org/bad"),
    (3, "https://notgood.org/bad", "allow", None),
    (4, "http://good.org", "block", None),
    (5, None, "allow", None),
    (6, "no address", "allow", None),
    (7, "http://spam.net/1", "block", "spam.net/"),
    (8, "http://farm.net/1", "block", None),
    (9, "http://blog.net/1", "allow", None),
    (9, "http://blog.net/1", "allow", None),
]
RULES = [Rule("good.org", "/", "allow"), Rule("good.org", "/bad", "block"), Rule("spam.net", "/", "block")]


@pytest.fixture(scope="module")
def pages(spark):
    # good.org itself has only a blocked page. farm.net links to spam, a trusted host links to blog.net.
    html = {8: '<A class="x" HREF=http://spam.net/1>', 1: "<a href='//blog.net/1'>b</a><a href='/own'>", 2: None}
    return spark.createDataFrame([(i, u, html.get(i, ""), "clash") for i, u, *_ in PAGES],
                                 "page_id long, url string, html string, host string")


def test_rules_and_links_decide(pages):
    found = url_filter.judge_urls(pages, url_filter.page_links(pages), RULES).collect()
    assert sorted((r.page_id, r.verdict, r.rule) for r in found) == [(i, v, r) for i, _, v, r in PAGES]
    by_id = {r.page_id: r for r in found}
    assert (by_id[1].host, by_id[1].path) == ("a.good.org", "/x")
    assert (by_id[4].host, by_id[4].path, by_id[5].host, by_id[6].path) == ("good.org", "", "", "")
    assert by_id[8].distrust == 1 and by_id[9].distrust == 0 and by_id[3].distrust is None


def test_scores_equal_matrix_powers(spark):
    rng = np.random.default_rng(4)
    n = 12
    counts = rng.integers(0, 3, (n, n)) * (1 - np.eye(n, dtype=int))
    links = spark.createDataFrame([(f"http://h{i}/a", f"http://h{j}/b") for i in range(n) for j in range(n)
                                   for _ in range(counts[i, j])], "source string, target string")
    seeds = spark.createDataFrame([("trust", "h0", 0.5), ("trust", "h1", 0.5), ("distrust", "h2", 1.0)],
                                  "kind string, host string, score double")
    found = {(r.kind, r.host): r.score for r in
             url_filter.spread(seeds, url_filter.host_edges(links), damping=0.5, remainder=0.01).collect()}
    for kind, matrix, start in (("trust", counts, {0: 0.5, 1: 0.5}), ("distrust", counts.T, {2: 1.0})):
        share = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        moving = np.array([start.get(i, 0.0) for i in range(n)]) * 0.5
        total = moving.copy()
        for _ in range(7):
            moving = 0.5 * moving @ share
            total += moving
        assert [found.get((kind, f"h{i}"), 0.0) for i in range(n)] == pytest.approx(total.tolist())


def test_no_pages_and_no_rules(pages):
    links = url_filter.page_links(pages)
    assert url_filter.judge_urls(pages.limit(0), links.limit(0), RULES).collect() == []
    assert {r.verdict for r in url_filter.judge_urls(pages, links, []).collect()} == {"allow"}
