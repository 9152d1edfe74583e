"""Compare the URL filter cascade with brute-force rule matching. All hosts are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.corpus import collect_by_id, executed_plan, table
from tickloom.llm.url_filter import build_cascade, cascade_contains, classify_urls

RULES_SCHEMA = "host string, path string, verdict string"


def collect_verdicts(spark, urls, rules, **options):
    pages = table(spark, list(enumerate(urls)), "page_id long, url string")
    rows = collect_by_id(
        classify_urls(pages, table(spark, rules, RULES_SCHEMA), **options), "page_id"
    )
    return [tuple(rows[page_id])[2:] for page_id in range(len(urls))]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    rules = [
        ("test", "/", "allow"),
        ("Site.test", "/en/", "block"),
        ("www.site.test", "/en/", "allow"),
        ("all.test", None, "block"),
        ("both.test", "/", "allow"),
        ("both.test", "/", "block"),
        ("both.test", "/", "block"),
        ("a.tie.test", "/", "allow"),
        ("tie.test", "/ab", "block"),
        (None, "/", "block"),
        ("other", "/", None),
    ]
    cases = {
        "https://M.SITE.test/en/1?q=/x#y": (
            "m.site.test",
            "/en/1",
            "site.test/en/",
            "block",
        ),
        "http://www.site.test/en/": (
            "www.site.test",
            "/en/",
            "www.site.test/en/",
            "allow",
        ),
        "http://site.test/EN/": ("site.test", "/EN/", "test/", "allow"),
        "http://offsite.test/en/": ("offsite.test", "/en/", "test/", "allow"),
        "http://site.test?u=http://all.test/": ("site.test", "", None, "allow"),
        "http://x.all.test#/a": ("x.all.test", "", "all.test", "block"),
        "http://both.test/": ("both.test", "/", "both.test/", "block"),
        "http://a.tie.test/ab": ("a.tie.test", "/ab", "a.tie.test/", "allow"),
        "http://É.other/\n": ("É.other", "/\n", None, "allow"),
        "http://site.test/en/"
        + "x" * 10**6: ("site.test", "/en/" + "x" * 10**6, "site.test/en/", "block"),
        "site.test/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert collect_verdicts(spark, list(cases), rules) == list(cases.values())


@pytest.mark.parametrize("rules_per_cascade", [1000, 40])
def test_verdicts_match_brute_force_on_random_rules(spark, rules_per_cascade):
    rng = random.Random(1)

    def generate_host_and_path(max_labels: int, max_path_chars: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "bb", "c"], k=rng.randint(1, max_labels)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_path_chars)))

    rules = [
        (*generate_host_and_path(3, 3), rng.choice(["allow", "block"]))
        for _ in range(70)
    ]
    url_parts = [generate_host_and_path(4, 5) for _ in range(600)] * 2
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        _, _, verdict, rule = max(matching_rules, default=(0, 0, "block", None))
        expected.append((host, path, rule, verdict))
    urls = [f"http://{host}{path}" for host, path in url_parts]
    actual = collect_verdicts(
        spark, urls, rules, default="block", rules_per_cascade=rules_per_cascade
    )
    assert actual == expected


def test_cascade_eliminates_first_level_false_positives(spark):
    def make_keys(count):
        return spark.range(count).selectExpr("array(id, id) AS key")

    levels = build_cascade(make_keys(2_000), make_keys(300_000), universe_size=300_000)
    universe = np.repeat(np.arange(300_000, dtype=np.uint64), 2).reshape(-1, 2)
    assert len(levels) >= 3
    assert cascade_contains(levels[:1], universe).sum() > 2_000
    assert np.flatnonzero(cascade_contains(levels, universe)).tolist() == list(
        range(2_000)
    )


def test_handles_empty_input_and_column_name_collisions(spark):
    assert collect_verdicts(spark, ["http://a.test/"], []) == [
        ("a.test", "/", None, "allow")
    ]
    rules = table(spark, [("test", "/", "block")], RULES_SCHEMA)
    pages = table(
        spark, [("http://a.test/", 1, 2, 3)], "url string, host int, rule int, key int"
    )
    result_df = classify_urls(pages, rules)
    assert result_df.first().asDict() == dict(
        url="http://a.test/",
        host="a.test",
        rule="test/",
        key=3,
        path="/",
        verdict="block",
    )
    assert "Join" not in executed_plan(result_df) and "Exchange" not in executed_plan(
        result_df
    )
    assert classify_urls(pages.limit(0), rules).count() == 0
