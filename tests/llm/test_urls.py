import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from pipewatch.llm.queries import URL_RULES, url_verdicts
from pipewatch.llm.urls import compute_host_reputation, classify_urls
from tests.llm.corpus import CONFLICTING_COLUMNS, ascii_lower, collect_multiset


def judged(
    spark, urls: list, labelled_urls: list = (), rules: list = URL_RULES
) -> dict:
    pages_df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    result_rows = classify_urls(
        pages_df.union(pages_df).selectExpr(
            "*", *(f"1 AS `{name}`" for name in CONFLICTING_COLUMNS)
        ),
        spark.createDataFrame(list(labelled_urls), "url string, bad boolean"),
        spark.createDataFrame(list(rules), "host string, path string, verdict string"),
    ).collect()
    assert len(result_rows) == 2 * len(urls)
    return {urls[row.page_id]: row for row in result_rows}


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 100_000 + "org"
    long_path = "/" + "x" * 100_000
    cases = {
        "https://M.Example.ORG/es/1?a=/b": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?q=/es/": ("example.org", "", None, "allow"),
        "a://É.com/de/x://y.org/": ("É.com", "/de/x://y.org/", "com/de/", "block"),
        "http://a.com/DE/": ("a.com", "/DE/", None, "allow"),
        f"http://{long_host}{long_path}": (long_host, long_path, "org/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    incomplete_rules = [(None, "/", "block"), ("com", None, None)]
    rows_by_url = judged(spark, list(cases), rules=[*URL_RULES, *incomplete_rules])
    assert {url: tuple(row[1:5]) for url, row in rows_by_url.items()} == cases


def test_reputation_requires_enough_labels_and_is_inherited_from_domain(spark):
    def make_labelled_urls(host: str, n_bad: int, n_good: int) -> list:
        return [(f"http://{host}/", n < n_bad) for n in range(n_bad + n_good)]

    labelled_urls = [
        (None, None),
        ("http://fresh.net/", None),
        *make_labelled_urls("once.fine0.net", 1, 0),
    ]
    for n in range(10):
        labelled_urls += make_labelled_urls(
            f"www.fine{n}.net", 2, 38
        ) + make_labelled_urls(f"m.fine{n}.net", 3, 37)
    labelled_urls += make_labelled_urls("a.spam.co.uk", 58, 2) + make_labelled_urls(
        "b.spam.co.uk", 57, 3
    )
    labelled_urls += make_labelled_urls("shop.co.uk", 2, 98) + make_labelled_urls(
        "hacked.fine1.net", 200, 5
    )
    cases = {
        "http://a.spam.co.uk/": "block",
        "http://me@a.spam.co.uk.:8080/": "block",
        "http://new.spam.co.uk/": "block",
        "http://a.spam.co.uk/pardoned": "allow",
        "http://new.co.uk/": "allow",
        "http://hacked.fine1.net/": "block",
        "http://www.fine1.net/": "allow",
        "http://once.fine0.net/": "allow",
        "http://fresh.net/": "allow",
    }
    for n in range(300):
        labelled_urls += make_labelled_urls(f"h{n}.big.net", n % 3, 40)
    rows_by_url = judged(
        spark, list(cases), labelled_urls, [("spam.co.uk", "/pardoned", "allow")]
    )
    assert {url: row.verdict for url, row in rows_by_url.items()} == cases


def test_shrinkage_reduces_error_and_lower_bound_is_calibrated(spark):
    rng = np.random.default_rng(0)
    domain_rates = rng.beta(2, 5, 60).repeat(15)
    true_rates = rng.beta(20 * domain_rates, 20 * (1 - domain_rates))
    n = rng.integers(1, 15, len(true_rates))
    k = rng.binomial(n, true_rates)
    hostnames = [f"h{i}.d{i // 15}.com" for i in range(len(true_rates))]
    hosts_df = spark.createDataFrame(
        zip(hostnames, n.tolist(), k.tolist()), "host string, n long, k long"
    )
    reputation_pdf = (
        compute_host_reputation(hosts_df).toPandas().set_index("host").loc[hostnames]
    )
    assert np.mean((reputation_pdf.bad_rate - true_rates) ** 2) < 0.4 * np.mean(
        (k / n - true_rates) ** 2
    )
    assert 0.85 < np.mean(reputation_pdf.bad_rate_bound <= true_rates) < 0.99


def test_empty_tables(spark):
    assert judged(spark, [], rules=[]) == {}


def test_report_matches_brute_force_on_sample_corpus(spark, corpus):
    expected = Counter()
    for page in pq.read_table(f"{corpus}/pages.parquet").to_pylist():
        host_and_path = re.split("[?#]", (page["url"] or "").partition("://")[2])[0]
        host, slash, rest = host_and_path.partition("/")
        host, path = ascii_lower(host), slash + rest
        matching_rules = [
            domain + prefix
            for domain, prefix, _ in URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected[
            page["page_id"], host, path, max(matching_rules, key=len, default=None)
        ] += 1
    report_df = url_verdicts(spark, corpus)
    assert collect_multiset(report_df, "page_id", "host", "path", "rule") == expected
    assert report_df.where("n_labelled > 0").count() > 100
