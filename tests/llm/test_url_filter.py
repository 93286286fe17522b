"""Tests for URL rules and host reputation against known bad rates. All hosts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.bounds import lower_bound
from tallyhouse.llm.queries import URL_RULES
from tallyhouse.llm.url_filter import compute_host_reputation, evaluate_urls
from tests.llm.support import assert_passed_through, dicts, with_clashing_columns
from tests.support import frame

OUTCOME_SCHEMA = "url string, bad boolean"


def make_outcomes(spark, **counts: tuple[int, int]):
    """Build labelled pages from (bad, total) counts per host, with underscores in place of dots."""
    rows = [
        (f"http://{host.replace('_', '.')}/{page}", page < bad_count)
        for host, (bad_count, labelled_count) in counts.items()
        for page in range(labelled_count)
    ]
    return frame(spark, rows, OUTCOME_SCHEMA)


def make_pages(spark, urls):
    return frame(spark, enumerate(urls), "page_id long, url string")


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.ORG/es/x?q#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/123",
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?next=/es/", "example.org", "", None, "allow"),
        ("http://com/de/", "com", "/de/", "com/de/", "block"),
        ("http://telecom/de/", "telecom", "/de/", None, "allow"),
        ("x://É.com/fr/\n?to=http://b.com/de/", "É.com", "/fr/\n", "com/fr/", "allow"),
        (
            "http://" + "a." * 50_000 + "com/de/",
            "a." * 50_000 + "com",
            "/de/",
            "com/de/",
            "block",
        ),
        *[
            (url, "", "", None, "allow")
            for url in ("example.org/es/", "", None, None, "://")
        ],
    ]
    clashing_columns = ("site", "bad", "domain", "_site")
    pages_df = with_clashing_columns(
        make_pages(spark, [case[0] for case in cases]), *clashing_columns, "host"
    )
    actual = dicts(evaluate_urls(pages_df, make_outcomes(spark), URL_RULES))
    columns = ("url", "host", "path", "rule", "verdict")
    assert [tuple(row[name] for name in columns) for row in actual] == cases
    assert_passed_through(actual, *clashing_columns)


def make_similar_host_counts() -> dict:
    counts = {
        f"h{host}_site{site}_com": (1, 20) for site in range(15) for host in range(3)
    }
    return counts | {f"h{host}_spam_co_uk": (18, 20) for host in range(6)}


def test_unseen_host_inherits_domain_reputation_when_hosts_are_similar(spark):
    urls = ["http://new.spam.co.uk/", "http://new.site1.com/", "http://new.shop.co.uk/"]
    actual = dicts(
        evaluate_urls(
            make_pages(spark, urls),
            make_outcomes(spark, **make_similar_host_counts()),
            {},
        )
    )
    assert [row["verdict"] for row in actual] == ["block", "allow", "allow"]


def test_only_large_host_samples_override_domain_prior(spark, as_if_large):
    counts = make_similar_host_counts() | {
        "rogue_site1_com": (95, 100),
        "shop_co_uk": (0, 9),
    }
    counts |= {"unlucky_site2_com": (3, 3), "young_spam_co_uk": (3, 3)}
    expected = {
        "http://h1.site1.com/": "allow",
        "http://rogue.site1.com/": "block",
        "http://user@ROGUE.site1.com.:8080/": "block",
        "http://rogue.site1.com/fr/": "allow",
        "http://new.site1.com/": "allow",
        "http://unlucky.site2.com/": "allow",
        "http://young.spam.co.uk/": "block",
        "http://shop.co.uk/": "allow",
        "http://10.0.0.1/": "allow",
    }
    actual = dicts(
        evaluate_urls(
            make_pages(spark, expected), make_outcomes(spark, **counts), URL_RULES
        )
    )
    assert {row["url"]: row["verdict"] for row in actual} == expected


def test_shrinkage_reduces_error_and_lower_bounds_have_expected_coverage(spark):
    rng = random.Random(8)
    true_rate_by_host = {}
    counts = {}
    for domain in range(60):
        domain_rate = rng.betavariate(2, 5)
        for host in range(8):
            name = f"h{host}_d{domain}_org"
            true_rate_by_host[name] = rng.betavariate(
                20 * domain_rate, 20 * (1 - domain_rate)
            )
            labelled_count = rng.choice([2, 5, 30])
            counts[name] = (
                rng.binomialvariate(labelled_count, true_rate_by_host[name]),
                labelled_count,
            )
    reputation = compute_host_reputation(make_outcomes(spark, **counts)).toPandas()
    true_rates = reputation["site"].str.replace(".", "_").map(true_rate_by_host)
    raw_mse = ((reputation["bad"] / reputation["labelled"] - true_rates) ** 2).mean()
    assert ((reputation["bad_rate"] - true_rates) ** 2).mean() < min(
        raw_mse, true_rates.var()
    ) / 3
    assert 0.88 < (reputation["lower_bound"] <= true_rates).mean() < 0.99


@pytest.mark.parametrize("alpha, beta", [(8, 4), (30, 10), (10, 90), (400, 300)])
def test_wilson_lower_bound_approximates_beta_quantile(spark, alpha, beta):
    bound = lower_bound(F.lit(alpha), F.lit(alpha + beta), 0.95)
    samples = np.random.default_rng(0).beta(alpha, beta, 200_000)
    assert (
        abs(spark.range(1).select(bound).first()[0] - np.quantile(samples, 0.05)) < 0.01
    )
