"""Tests for URL rules and path templates. All hosts are fictitious."""

import random
import re
from collections import defaultdict
from statistics import mean

import pytest

from tests.building import read_table
from tests.comparing import assert_rows_equal
from tests.llm.texts import generate_text
from triplemill.llm.queries import URL_RULES, url_verdicts
from triplemill.llm.url_filter import Rule, classify_urls, label_pages, learn_templates
from triplemill.sizing import create_small_df

PAGES = "page_id long, url string"
LABELLED = "url string, is_bad boolean"


@pytest.fixture(scope="module")
def tree(spark):
    rows = [(None, True), ("no scheme", True), ("http://a.example/tag/x", None)]
    for i in range(30):
        rows += [
            (f"http://a.example/tag/{chr(97 + i % 26) * 3}", True),
            (f"http://a.example/news/{i}", i == 0),
            (f"http://a.example/{'abc'[i % 3]}/{i}/view", i % 4 == 0),
            (f"http://b.example/{'de' if i % 2 else 'fr'}/{i:032x}/print", True),
            (f"http://b.example/{'de' if i % 2 else 'fr'}/{i:032x}/read", False),
            (f"http://spam.example/{i}", True),
            (f"http://clean.example/{i}", False),
        ]
    return learn_templates(
        create_small_df(spark, [*rows, ("http://once.example/x", True)], LABELLED)
    )


def test_templates_generalise_merge_and_classify_by_smoothed_purity(
    corpus, tree, either_join
):
    cases = {
        "http://a.example/tag/unseen": ("/tag/*", "block"),
        "http://A.example/news/777?tag=1": ("/news/*", "allow"),
        "http://a.example/d/5/view": ("/*/*/*", "allow"),
        "http://b.example/it/123e4567-e89b-12d3-a456-426614174000/print/": (
            "/*/*/print",
            "block",
        ),
        "http://b.example/de/1/read": ("/*/*/read", "allow"),
        "http://b.example/tag/unseen": ("/*/*", "allow"),
        "http://spam.example/new/template": ("/*/*", "block"),
        "http://once.example/x": ("/*", "allow"),
        "http://unseen.example/tag/x": ("/*/*", "allow"),
        "http://a.example" + "/deep" * 20_000: ("/*" * 20_000, "allow"),
    }
    classified_df = classify_urls(corpus(list(enumerate(cases)), PAGES), tree)
    expected = [(i, *outcome) for i, outcome in enumerate(cases.values())]
    assert_rows_equal(classified_df.select("page_id", "template", "verdict"), expected)
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_longest_matching_rule_takes_precedence(corpus, tree):
    rules = [
        Rule("allow", "example"),
        Rule("block", "a.example", "/en/"),
        Rule("allow", "www.a.example", "/en/"),
        Rule("allow", "test"),
        Rule("block", "test"),
    ]
    cases = [
        ("https://spam.example/1", "spam.example", "/1", "example/", "allow"),
        ("x://M.A.example/en/B#c?d", "m.a.example", "/en/B", "a.example/en/", "block"),
        (
            "x://www.a.example/en/",
            "www.a.example",
            "/en/",
            "www.a.example/en/",
            "allow",
        ),
        ("x://ba.example/en/", "ba.example", "/en/", "example/", "allow"),
        ("x://test/y://z", "test", "/y://z", "test/", "block"),
        ("x://É.test?/en/", "É.test", "", None, "allow"),
        ("a.example/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified_df = classify_urls(
        corpus([(None, url) for url, *_ in cases], PAGES), tree, rules
    )
    assert_rows_equal(
        classified_df.drop("template", "purity"), [(None, *rest) for _, *rest in cases]
    )


def test_empty_labels_allow_all_and_empty_pages_return_no_rows(corpus):
    tree = learn_templates(corpus([], LABELLED))
    assert_rows_equal(
        classify_urls(corpus([(1, "x://a/b")], PAGES), tree).select("verdict"),
        [("allow",)],
    )
    assert_rows_equal(classify_urls(corpus([], PAGES), tree), [])


def reference_templates(pages, prefix=()):
    """Recursively yield ``(page_id, template)`` for one host's ``(page_id, segments, is_bad)`` rows."""
    depth = len(prefix)
    by_segment = defaultdict(list)
    children = defaultdict(list)
    yield from (
        (i, "/" + "/".join(prefix))
        for i, segments, _ in pages
        if len(segments) == depth
    )
    descendants = [page for page in pages if len(page[1]) > depth]
    for page in descendants:
        by_segment[page[1][depth]].append(page)
    for segment, group in by_segment.items():
        n = len(group)
        bad_rate = mean(page[2] for page in descendants)
        stddev = (n * bad_rate * (1 - bad_rate) * (1 - n / len(descendants))) ** 0.5
        is_significant = (
            n >= 5
            and abs(sum(page[2] for page in group) - n * bad_rate) >= 3 * stddev > 0
        )
        children[segment if is_significant else "*"] += group
    for template_segment, group in children.items():
        yield from reference_templates(group, (*prefix, template_segment))


def test_template_tree_matches_reference_at_any_depth(corpus):
    rng, pages = random.Random(0), []
    for i in range(1500):
        segments = rng.choices("abc", k=rng.choice([0, 1, 3, 12, 12]))
        has_bad_segment = segments[1:2] == ["a"] or segments[10:11] == ["b"]
        pages.append((i, segments, rng.random() < (0.9 if has_bad_segment else 0.1)))
    rows = [
        (i, "http://a.example/" + "/".join(segments), is_bad)
        for i, segments, is_bad in pages
    ]
    labelled_df = corpus(rows, f"page_id long, {LABELLED}")
    expected = list(reference_templates(pages))
    assert any(template.split("/")[11:12] == ["b"] for _, template in expected)
    classified_df = classify_urls(labelled_df, learn_templates(labelled_df))
    assert_rows_equal(classified_df.select("page_id", "template"), expected)


def test_pages_are_labelled_by_rule_or_visible_text(corpus):
    words = generate_text(100, seed=1)
    cases = [
        ("x://a.test/1", f"<p>{words}</p>", False),
        (
            "x://a.test/2",
            f"<NAV>{words}</nav><!-- {words} --><p>Thin<script>{words}",
            True,
        ),
        ("x://a.test/3", words + " #1$" * 200, True),
        ("x://a.test/4", "<!--" * 50_000, True),
        ("x://a.test/no/", words, True),
        (None, None, None),
    ]
    pages_df = corpus([case[:2] for case in cases], "url string, html string")
    labelled_df = label_pages(pages_df, [Rule("block", "test", "/no/")])
    assert_rows_equal(labelled_df, [(url, is_bad) for url, _, is_bad in cases])


@pytest.mark.parametrize("n_pages", [0, 120])
def test_learned_templates_classify_held_out_pages(spark, corpus, tmp_path, n_pages):
    rows = [
        (
            i,
            f"http://a.example/{'tag' if i % 2 else 'story'}/{i}",
            generate_text(3 if i % 2 else 99, i),
        )
        for i in range(n_pages)
    ]
    corpus(rows, f"{PAGES}, html string").write.parquet(f"{tmp_path}/pages.parquet")
    classified_df = url_verdicts(spark, str(tmp_path)).where("held_out")
    expected = [(0, "/story/*", "allow"), (1, "/tag/*", "block")] if rows else []
    assert_rows_equal(
        classified_df.selectExpr("page_id % 2", "template", "verdict").distinct(),
        expected,
    )


def test_sample_urls_are_parsed_and_use_longest_matching_rule(spark, medium_tables):
    expected = []
    for page in read_table(medium_tables, "pages"):
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (page["url"] or "").partition("://")[2]
        ).groups()
        host = host.encode().lower().decode()
        matches = [
            (rule.host + rule.path, rule.verdict)
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        longest_match = max(
            matches, key=lambda match: len(match[0]), default=(None, None)
        )
        expected.append((page["page_id"], host, path, *longest_match))
    classified_df = url_verdicts(spark, medium_tables).where(
        "verdict IN ('allow', 'block')"
    )
    verdict_expr = "if(rule IS NULL, NULL, verdict)"
    assert_rows_equal(
        classified_df.selectExpr("page_id", "host", "path", "rule", verdict_expr),
        expected,
    )
