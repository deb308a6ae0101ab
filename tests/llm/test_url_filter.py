"""Test URL filter rules and host reputation on synthetic URLs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from caseload.llm import queries, url_filter
from caseload.llm.url_filter import ALLOW, BLOCK, Policy, Rule
from caseload.sources import folder
from tests.llm.corpus import uses_python_udf, table
from tests.support import assert_rows_equal

OUTCOMES = "url string, bad boolean"
PAGES = "page_id long, url string"


@pytest.fixture(scope="module")
def no_reputation(spark):
    return url_filter.reputation(table(spark, OUTCOMES, []))


def test_parses_urls_and_applies_longest_matching_rule(spark, no_reputation):
    expected = {
        None: ("", "", None, ALLOW),
        "example.net/en/": ("", "", None, ALLOW),
        "HTTP://A.Example.NET/en/X?q=/#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/en": ("example.net", "/en", "net/", BLOCK),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, ALLOW),
        "http://net/#x": ("net", "/", "net/", BLOCK),
        "http://planet/": ("planet", "/", None, ALLOW),
        "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
        "http://É.org/fr/a\nb": ("É.org", "/fr/a\nb", "org/fr/", ALLOW),
        "a/b://example.com/de/://c": (
            "example.com",
            "/de/://c",
            "example.com/de/",
            BLOCK,
        ),
        f"://{'a.' * 5000}net/": (f"{'a.' * 5000}net", "/", "net/", BLOCK),
    }
    rows = [(None if url is None else len(url), url) for url in expected] * 2
    conflicting_columns = ("host", "path", "rule", "verdict", "site", "key", "level")
    pages_df = table(spark, PAGES, rows).withColumns(
        dict.fromkeys(conflicting_columns, F.lit(0))
    )
    classified_df = url_filter.classify_urls(
        pages_df, no_reputation, queries.URL_POLICY
    )
    assert not uses_python_udf(classified_df)
    assert_rows_equal(
        classified_df.select("page_id", "host", "path", "rule", "verdict"),
        [(id_, *expected[url]) for id_, url in rows],
    )
    assert url_filter.classify_urls(pages_df.limit(0), no_reputation).collect() == []


def test_reputation_is_inherited_from_suffix_to_domain_to_host(spark, as_if_large):
    rng = random.Random(2)
    bad_rates = {f"fine{n}.co.uk": 0.05 for n in range(12)} | {
        f"junk{n}.co.uk": 0.95 for n in range(3)
    }
    bad_rates |= {f"junk{n}.zz": 0.95 for n in range(12)} | {
        f"fine{n}.yy": 0.05 for n in range(12)
    }
    outcomes = [
        (f"http://{host}.{domain}/{page}", rng.random() < rate)
        for domain, rate in bad_rates.items()
        for host in "abc"
        for page in range(20)
    ]
    outcomes += [
        ("http://once.fine0.co.uk/", True),
        (None, True),
        ("http://a.fine1.co.uk/", None),
    ]
    outcomes += [(f"http://hacked.fine2.co.uk/{page}", True) for page in range(200)]
    policy = Policy(rules=[Rule(ALLOW, "a.junk1.co.uk")])
    reputation_df = url_filter.reputation(table(spark, OUTCOMES, outcomes), policy)

    expected = {
        "a.fine0.co.uk": ("site", ALLOW),
        "once.fine0.co.uk": ("site", ALLOW),
        "hacked.fine2.co.uk": ("site", BLOCK),
        "user@a.junk0.co.uk.:8080": ("site", BLOCK),
        "a.junk1.co.uk": ("site", ALLOW),
        "new.junk0.co.uk": ("domain", BLOCK),
        "new.fine0.co.uk": ("domain", ALLOW),
        "new.co.uk": ("suffix", ALLOW),
        "new.yy": ("suffix", ALLOW),
        "10.0.0.1": ("all", ALLOW),
    }
    pages_df = table(
        spark, PAGES, [(0, f"http://{host}/") for host in [*expected, "new.zz"]]
    )
    rows_by_host = {
        row.host: row
        for row in url_filter.classify_urls(pages_df, reputation_df, policy).collect()
    }
    assert {
        host: (rows_by_host[host].level, rows_by_host[host].verdict)
        for host in expected
    } == expected
    assert rows_by_host["new.zz"].bad_rate > 0.9 > 0.1 > rows_by_host["new.yy"].bad_rate
    assert all(0 <= row.bad_rate_bound < row.bad_rate for row in rows_by_host.values())


def test_block_takes_precedence_among_equal_length_rules(spark, no_reputation):
    pages_df = table(spark, PAGES, [(1, "http://a.org/x/y")])
    for verdicts in ((ALLOW, BLOCK), (BLOCK, ALLOW)):
        policy = Policy(list(map(Rule, verdicts, ("a.org", "org"), ("/", "/x/"))))
        assert (
            url_filter.classify_urls(pages_df, no_reputation, policy).first().verdict
            == BLOCK
        )


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        (None, "a.com.sg b.com.sg pages.io y.ck www.ck"),
        (
            ["// A remark", "", None, "com.sg", "Pages.io", "*.ck", "!www.ck"],
            "a.com.sg b.com.sg a.pages.io b.pages.io x.y.ck www.ck",
        ),
    ],
)
def test_sites_under_public_suffix_are_separate_domains(spark, lines, expected):
    hosts = "www.a.com.sg b.com.sg a.pages.io b.pages.io w.x.y.ck a.www.ck".split()
    outcomes_df = table(spark, OUTCOMES, [(f"http://{host}/", False) for host in hosts])
    suffixes_df = lines and table(spark, "suffix string", [(line,) for line in lines])
    reputation_df = url_filter.reputation(outcomes_df, Policy(suffixes=suffixes_df))
    assert {
        row.name for row in reputation_df.filter("level = 'domain'").collect()
    } == set(expected.split())


def test_estimated_prior_strength_matches_generating_distribution(spark):
    rng = random.Random(3)
    bad_rates = [rng.betavariate(2, 6) for _ in range(600)]
    outcomes = [
        (f"http://h{n}.site.zz/", rng.random() < rate)
        for n, rate in enumerate(bad_rates)
        for _ in range(20)
    ]
    reputation_df = url_filter.reputation(table(spark, OUTCOMES, outcomes))
    (domain,) = reputation_df.filter("level = 'domain'").collect()
    assert 6 < domain.strength < 11
    host = reputation_df.filter("name = 'h0.site.zz'").first()
    prior_mean = domain.alpha / (domain.alpha + domain.beta)
    bad_count = sum(is_bad for _, is_bad in outcomes[:20])
    assert host.alpha == pytest.approx(bad_count + domain.strength * prior_mean)
    assert host.alpha + host.beta == pytest.approx(20 + domain.strength)


def test_query_classifies_every_page_using_available_labels(spark, sample_dir):
    rows = queries.url_verdicts(spark, sample_dir).collect()
    assert len({row.page_id for row in rows}) == len(rows) > 100
    assert {row.verdict for row in rows} == {ALLOW, BLOCK}
    assert "site" in {row.level for row in rows}

    urls = dict(
        folder.read_raw_table(spark, sample_dir, "pages")
        .select("page_id", "url")
        .collect()
    )
    for row in rows:
        host, path = re.search("://([^/?#]*)([^?#]*)", urls[row.page_id]).groups()
        matching_rules = [
            (len(rule.name), rule.name, rule.verdict)
            for rule in queries.URL_POLICY.rules
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        fallback = (0, None, BLOCK if row.bad_rate_bound > 0.4 else ALLOW)
        assert row[1:5] == (
            host.lower(),
            path,
            *max(matching_rules, default=fallback)[1:],
        )
