"""Test URL rules and templates against hand-computed results. All sites are synthetic."""

import re
from itertools import product

from pyspark.sql import functions as F

from chartlake.llm import queries
from chartlake.llm.url_filter import classify_urls, is_junk_page
from chartlake.operators.frames import literal_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_physical_plan, values

URL_RULE_CASES = {
    "http://WWW.Example.com/en/a?/": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.example.com/en/#top": (
        "m.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://a.com": ("a.com", "", None, "allow"),
    "x://É.NET/es/\n://b": ("É.net", "/es/\n://b", "net/es/", "block"),
    "http://a.net?/fr/": ("a.net", "", None, "allow"),
    "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
    "http://a.org" + "/x" * 3000: ("a.org", "/x" * 3000, None, "allow"),
    "a.net/fr/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def judged(spark, rows, rules=()):
    pages_df = literal_table(spark, {"url": "string", "bad": "boolean"}, rows)
    return classify_urls(with_conflicting_columns(pages_df), rules, F.col("bad"))


def test_longest_matching_rule_applies_to_host_and_subdomains(spark):
    rows = judged(
        spark, [(url, None) for url in URL_RULE_CASES] * 2, queries.URL_RULES
    ).collect()
    assert len(rows) == 2 * len(URL_RULE_CASES)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == URL_RULE_CASES


def test_templates_generalize_paths_pool_labels_and_block_only_at_high_purity(
    spark, as_if_large
):
    rows = []
    for language in ("en", "de", "fr"):
        base_url = f"http://shop.example/{language}"
        # Six bad labels are too few to block a template, but all three languages are aggregated.
        rows += [(f"{base_url}/tag/{n}", True if n < 6 else None) for n in range(20)]
        rows += [
            (f"{base_url}/news/{'x' * n}-{language}", n == 1) for n in range(1, 31)
        ]
    rows += [(f"http://shop.example/ads/{n:032x}f", True) for n in range(30)]
    rows += [
        (f"http://other.example/en/tag/{n}", True if n < 2 else None) for n in range(20)
    ]
    counts_df = judged(spark, rows).groupBy("host", "template", "verdict").count()
    assert values(counts_df) == [
        ("other.example", "/en/tag/<num>", "allow", 20),
        ("shop.example", "/<wanted>/news/<any>", "allow", 90),
        ("shop.example", "/<wanted>/tag/<num>", "block", 60),
        ("shop.example", "/ads/<id>", "block", 30),
    ]


def test_paths_with_different_label_distributions_are_not_merged(spark):
    bad_percent = {"clean": 0, "mixed": 40}
    pages = product(bad_percent, range(100))
    rows = [
        (f"http://a.example/{name}/{n}", n < bad_percent[name]) for name, n in pages
    ]
    purity_df = judged(spark, rows).select("template", F.round("purity", 3)).distinct()
    assert values(purity_df) == [("/clean/<num>", 0.01), ("/mixed/<num>", 0.394)]


def test_junk_detection_uses_only_visible_text(spark):
    expected_by_html = {
        "<script>a&&b||c!!</script><p>Plain words &amp; more.</p>": False,
        "<p>BUY!! NOW!!</p>": True,
        "<p>so so so so so good</p>": True,
        "<br>": None,
        None: None,
    }
    pages_df = literal_table(
        spark, {"html": "string"}, [(html,) for html in expected_by_html]
    )
    assert (
        dict(values(pages_df, "html", is_junk_page(F.col("html")))) == expected_by_html
    )


def test_empty_input_returns_no_rows(spark):
    assert judged(spark, [], queries.URL_RULES).collect() == []


def test_query_classifies_every_page_without_python_udfs(spark, sample_dir):
    result_df = queries.url_template_filter(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow|RDD", get_physical_plan(result_df))
    verdicts = dict(values(result_df, "page_id", "verdict"))
    assert len(verdicts) == result_df.count() and set(verdicts.values()) == {
        "allow",
        "block",
    }
