"""Tests for URL rules and host reputation. All URLs and outcomes are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from reelwise.llm import urls
from reelwise.llm.urls import ALLOW, BLOCK, UrlRule
from tests.llm.support import (
    preserves_conflicting_columns,
    collect_dicts,
    with_conflicting_columns,
)
from tests.support import make_df, to_sorted_rows

OUTCOMES_SCHEMA = "url string, is_bad boolean"
RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def make_labelled_urls(host, n_bad, n_good):
    return [(f"https://{host}/{n}", n < n_bad) for n in range(n_bad + n_good)]


def test_rule_matching_and_edge_case_urls(spark):
    deeply_nested_host = "a." * 20_000 + "net"
    cases = [
        (
            "http://a.example.net/en/1?x=/de/",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("HTTP://Example.NET/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        (
            "http://example.com/de/#top",
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        (
            "http://example.com/de/#top",
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("http://É.org/fr/\nx", "É.org", "/fr/\nx", "org/fr/", "allow"),
        ("http://a.net?to=http://b.net/", "a.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        (f"http://{deeply_nested_host}/", deeply_nested_host, "/", "net/", "block"),
        ("a.net/x", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = with_conflicting_columns(
        make_df(spark, [case[:1] for case in cases], "url string"),
        "host",
        "verdict",
        "rules",
        "n",
    )
    classified_df = urls.classify_urls(
        pages, make_df(spark, [], OUTCOMES_SCHEMA), RULES
    )
    assert preserves_conflicting_columns(classified_df)
    assert to_sorted_rows(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == to_sorted_rows(cases)


def test_reputation_is_pooled_across_domain_hierarchy(spark):
    outcomes = [
        row
        for n in range(30)
        for row in make_labelled_urls(f"w{n % 3}.good{n // 3}.co.uk", 1, 19)
    ]
    outcomes += [
        row for n in range(8) for row in make_labelled_urls(f"w{n}.farm.co.uk", 19, 1)
    ]
    outcomes += [
        *make_labelled_urls("unlucky.good0.co.uk", 2, 0),
        *make_labelled_urls("w0.fine.org", 0, 9),
        (None, None),
    ]
    hosts = [
        "w1.farm.co.uk",
        "new.farm.co.uk:8080",
        "new.good1.co.uk",
        "unlucky.good0.co.uk",
        "unknown.example",
        "w2.farm.co.uk",
    ]
    pages = make_df(
        spark,
        [(n, f"http://{host}/") for n, host in enumerate(hosts)],
        "page_id int, url string",
    )
    classified_df = urls.classify_urls(
        pages,
        make_df(spark, outcomes, OUTCOMES_SCHEMA),
        [urls.UrlRule("allow", "W2.farm.co.uk")],
    )
    actual = to_sorted_rows(
        classified_df.select("page_id", "verdict", "bad_rate", "bad_rate_bound")
    )
    assert [verdict for _, verdict, _, _ in actual] == [
        "block",
        "block",
        "allow",
        "allow",
        "allow",
        "allow",
    ]
    assert all(0 <= bound <= rate <= 1 for _, _, rate, bound in actual)
    assert actual[2][2] < actual[3][2] < 0.2


def test_recovers_prior_strength_and_shrinkage_reduces_error(spark):
    rng = random.Random(0)
    true_rates = {f"h{n}.site.com": rng.betavariate(3, 7) for n in range(500)}
    bad_counts = {
        host: rng.binomialvariate(12, rate) for host, rate in true_rates.items()
    }
    outcomes = make_df(
        spark,
        [
            row
            for host, n_bad in bad_counts.items()
            for row in make_labelled_urls(host, n_bad, 12 - n_bad)
        ],
        OUTCOMES_SCHEMA,
    )
    smoothed_rates = {
        row["host"]: row["bad_rate"]
        for row in collect_dicts(urls.host_reputation(outcomes, outcomes))
    }
    slope = np.polyfit(
        list(bad_counts.values()), [smoothed_rates[host] for host in bad_counts], 1
    )[0]
    assert 1 / slope - 12 == pytest.approx(10, abs=3)
    errors = np.array(
        [
            (smoothed_rates[host] - rate, bad_counts[host] / 12 - rate)
            for host, rate in true_rates.items()
        ]
    )
    assert np.square(errors[:, 0]).sum() < 0.7 * np.square(errors[:, 1]).sum()


def test_lower_bound_matches_beta_quantile(spark):
    shape_params = [(1.0, 1.0), (2.0, 9.0), (30.0, 2.0), (400.0, 300.0)]
    bounds = make_df(spark, shape_params, "a double, b double").withColumn(
        "bound", urls.beta_lower_bound(col("a"), col("b"), 0.95)
    )
    for alpha, beta, bound in to_sorted_rows(bounds):
        assert bound == pytest.approx(
            np.quantile(np.random.default_rng(0).beta(alpha, beta, 200_000), 0.05),
            abs=0.015,
        )


def test_empty_table(spark):
    assert (
        collect_dicts(
            urls.classify_urls(
                make_df(spark, [], "url string"), make_df(spark, [], OUTCOMES_SCHEMA)
            )
        )
        == []
    )
