"""Tests for URL rules and path templates. All URLs are synthetic."""

from pyspark.sql.functions import col

from flightstate.llm import queries
from flightstate.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from tests.llm.support import run_sql, table, with_conflicting_columns
from tests.support import collect_records, collect_tuples


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    deep_path = "/x" * 50_000
    expected = [
        (None, "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        ("example.org/es/", "", "", None, ALLOW),
        (
            "HTTP://WWW.É.Example.ORG/es/A?b=/#c",
            "www.É.example.org",
            "/es/A",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/17#x://y",
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/en/27", "example.org", "/en/27", "org/", ALLOW),
        ("http://example.org/en/27", "example.org", "/en/27", "org/", ALLOW),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
        ("http://example.org?/es/", "example.org", "", None, ALLOW),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, ALLOW),
        ("://com/de/\n", "com", "/de/\n", "com/de/", BLOCK),
        ("http://a.com/DE/", "a.com", "/DE/", None, ALLOW),
        ("http://tie.net/", "tie.net", "/", "tie.net/", BLOCK),
        (f"http://a.org{deep_path}", "a.org", deep_path, "org/", ALLOW),
    ]
    pages_df = table(
        spark, "page_id bigint, url string", enumerate(row[0] for row in expected)
    )
    rules = [*queries.URL_RULES, Rule(ALLOW, "tie.net"), Rule(BLOCK, "tie.net")]
    classified_df = classify_urls(
        with_conflicting_columns(pages_df, "host template outline bad verdict"), rules
    )
    assert [
        row[1:]
        for row in collect_tuples(
            classified_df, "page_id", "url", "host", "path", "rule", "verdict"
        )
    ] == expected


def test_templates_propagate_labels_to_unlabelled_urls(spark):
    labelled = [(f"shop.example/item/{n}.html", False) for n in range(9)]
    labelled += [
        (f"shop.example/search/{word}", True)
        for word in "red green blue black white".split()
    ]
    labelled += [
        (f"forum.example/{user}/ads/{n}", True)
        for user in ("ann", "bo", "cy")
        for n in range(3)
    ]
    labelled += [
        (f"news.example/{section}/{n}", section == "ads")
        for section in ("ads", "home", "world")
        for n in range(9)
    ]
    labelled += [("few.example/ads/1", True), ("few.example/ads/2", None)]
    labelled += [(f"one.example/ads/{n}", True) for n in range(9)]
    expected = {
        "shop.example/item/77.html": ("shop.example/item/{n}.html", 1 / 11, ALLOW),
        "shop.example/search/pink": ("shop.example/search/*", 6 / 7, BLOCK),
        **{
            f"forum.example/dee/ads/{n}": ("forum.example/*/ads/{n}", 10 / 11, BLOCK)
            for n in range(3)
        },
        "news.example/ads/77": ("news.example/ads/{n}", 10 / 11, BLOCK),
        "news.example/home/77": ("news.example/home/{n}", 1 / 11, ALLOW),
        "few.example/ads/3": ("few.example/ads/{n}", 2 / 3, ALLOW),
        **{
            f"one.example/blog/{'ab12' * n}": ("one.example/blog/{id}", 1 / 2, ALLOW)
            for n in (4, 5, 6)
        },
    }
    rows = [
        (f"http://{url}", is_bad)
        for url, is_bad in [*labelled, *((url, None) for url in expected)]
    ]
    classified_rows = collect_records(
        classify_urls(
            table(spark, "url string, path boolean", rows), is_bad=col("path")
        )
    )
    actual = {
        row["url"].removeprefix("http://"): (
            row["template"],
            row["purity"],
            row["verdict"],
        )
        for row in classified_rows
    }
    assert {url: actual[url] for url in expected} == expected


def test_rules_provide_template_labels_and_take_precedence(spark):
    urls = [f"http://a.example/p/1{n}" for n in range(20)] + [
        "http://a.example/p/2",
        "http://a.example/p/3",
    ]
    rules = [Rule(BLOCK, "a.example", "/p/1"), Rule(ALLOW, "a.example", "/p/2")]
    classified_df = classify_urls(table(spark, "url string", zip(urls)), rules)
    assert collect_tuples(classified_df, "path", "rule", "verdict")[-2:] == [
        ("/p/2", "a.example/p/2", ALLOW),
        ("/p/3", None, BLOCK),
    ]


def test_bad_words_label_pages_but_only_templates_block(spark):
    expected = {f"big-CASINO7.example/en/{n}": BLOCK for n in range(4)}
    expected |= {f"big-casino.org/en/{n}": ALLOW for n in range(4)}
    expected |= {f"occasinos.example/en/{n}": ALLOW for n in range(4)}
    expected |= {
        f"news.example/town/{title}": ALLOW
        for title in ("casino-closes", "rain", "mayor", "bridge")
    }
    expected |= {
        f"news.example/guest/{letter}-casino": BLOCK for letter in "abcdefghijkl"
    }
    expected["news.example/guest/lucky-night"] = BLOCK
    pages_df = table(spark, "url string", [(f"http://{url}",) for url in expected])
    classified_rows = collect_records(
        classify_urls(pages_df, [Rule(ALLOW, "org")], bad_words=["Casino"])
    )
    assert {
        row["url"].removeprefix("http://"): row["verdict"] for row in classified_rows
    } == expected


def test_classifies_each_sample_page_exactly_once(spark, data_dir):
    classified_rows = collect_records(queries.url_verdicts(spark, data_dir), "page_id")
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    for row, page in zip(
        classified_rows,
        collect_records(run_sql("FROM pages", data_dir), "page_id"),
        strict=True,
    ):
        assert row["host"] + row["path"] in (page["url"] or "")
        assert row["verdict"] == verdict_by_rule.get(
            row["rule"], BLOCK if row["purity"] >= 0.8 else ALLOW
        )
