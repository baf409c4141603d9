"""Tests for the Bloom filter cascade and the URL filter. All URLs are synthetic."""

import random

import pytest

from tests.llm.support import (
    read_sample_rows,
    fetch_sql_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, create_df, rows
from trendspark.llm.cascade import BloomCascade
from trendspark.llm.reports import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from trendspark.llm.url_filter import classify_urls

CASES = [
    (
        "https://A.Example.ORG/es/1?q#f",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    ("x://com/de/x://y\nz", "com", "/de/x://y\nz", "com/de/", "block"),
    ("http://É.spam.com/fr/", "É.spam.com", "/fr/", "com/fr/", "allow"),
    ("http://www.spam.com#/fr/", "www.spam.com", "", None, "block"),
    ("http://nospam.com/", "nospam.com", "/", None, "allow"),
    (f"://{'a.' * 50_000}org/", f"{'a.' * 50_000}org", "/", "org/", "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def run_url_filter(spark, pages, rules, blocked_domains, **options):
    return classify_urls(
        with_conflicting_columns(create_df(spark, "page_id bigint, url string", pages)),
        create_df(spark, "host string, path string, verdict string", rules),
        create_df(spark, "domain string", zip(blocked_domains)),
        **options,
    )


def test_cascade_is_exact_over_key_universe(spark):
    universe_df = spark.range(60_000).selectExpr(
        "array(string(id), string(id % 10)) AS keys"
    )
    members_df = spark.range(0, 90_000, 7).selectExpr("string(id) AS key")
    cascade = BloomCascade.build(members_df, universe_df, 60_000)
    for keys, matched_keys in rows(
        universe_df.select("keys", cascade.listed_among("keys"))
    ):
        assert matched_keys == [key for key in keys if int(key) % 7 == 0]
    assert len(cascade.levels) > 2
    assert sum(table.nbytes for table, _, _ in cascade.levels) < 4 * members_df.count()


def test_applies_longest_matching_rule_with_blocklist_fallback(spark):
    pages = [(None, case[0]) for case in CASES * 2]
    edge_case_rules = [(None, "/", "block"), ("", "", "block"), ("com", "/", None)]
    edge_case_rules += [("a.c", "om:80", "block")]
    result_df = run_url_filter(
        spark, pages, URL_RULES * 2 + edge_case_rules, ["Spam.com", None, ""]
    )
    assert_rows(result_df, [(None, *case[1:]) for case in CASES * 2])


def test_lists_split_across_cascades_match_brute_force(spark):
    rng = random.Random(4)

    def random_host_and_path():
        host = ".".join(rng.choices("abcde", k=rng.randint(2, 4)))
        return host, "/".join(["", *rng.choices("xyz", k=rng.randint(0, 3))])

    urls = [random_host_and_path() for _ in range(1500)]
    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    rules += [(*urls[0], "allow"), (*urls[0], "block")]
    blocked_domains = [random_host_and_path()[0] for _ in range(30)]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        is_blocklisted = any(
            f".{host}".endswith(f".{domain}") for domain in blocked_domains
        )
        matching_rules = [
            (len(host_suffix + path_prefix), verdict, host_suffix + path_prefix)
            for host_suffix, path_prefix, verdict in rules
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        _, verdict, rule = max(
            matching_rules, default=(0, "block" if is_blocklisted else "allow", None)
        )
        expected.append((page_id, host, path, rule, verdict))
    pages = [
        (page_id, f"http://{host}{path}") for page_id, (host, path) in enumerate(urls)
    ]
    assert_rows(
        run_url_filter(spark, pages, rules, blocked_domains, keys_per_cascade=100),
        expected,
    )


@pytest.mark.parametrize(
    "pages, rules", [([], URL_RULES), ([(1, "http://a.org/")], [])]
)
def test_empty_tables(spark, pages, rules):
    assert rows(run_url_filter(spark, pages, rules, [])) == [
        (1, "a.org", "/", None, "allow")
    ] * len(pages)


def test_report_matches_reference_sql(spark, data_root, tmp_path):
    urls = [case[0] for case in CASES] + ["http://m.free-bets.example.net/"]
    pages = read_sample_rows(data_root, "pages") + [(-1, url, None) for url in urls]
    data_dir = write_corpus(tmp_path, pages=pages)
    assert_rows(
        url_verdicts(spark, data_dir),
        fetch_sql_rows(URL_VERDICTS_SQL, data_dir, "pages"),
    )
