"""Tests for the URL filter, using synthetic URLs."""

import random

import pytest
from pyspark.sql import functions as F

from leadflow.llm.urls import filter_urls, lexical_features, train_url_model
from tests.llm.support import create_df, with_conflicting_columns
from tests.support import collect_sorted_tuples

LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/de/": "block",
}


def make_labelled_urls(seed, count):
    """Yield (url, blocked) pairs. Blocked URLs have a random hostname, many query parameters or a suspicious TLD."""
    rng = random.Random(seed)
    for _ in range(count):
        site, page = rng.choice(["news", "recipes", "my-library"]), rng.randrange(10**4)
        benign_url = f"https://{site}.{rng.choice(['test', 'example'])}/articles/{page}"
        random_host_url = f"https://{rng.getrandbits(56):x}.example/articles/{page}"
        tracking_url = (
            benign_url
            + "?"
            + "&".join(f"p{n}={page}" for n in range(rng.randint(4, 8)))
        )
        suspicious_tld_url = f"https://{site}.invalid/articles/{page}"
        variants = [
            benign_url,
            benign_url + "?page=2",
            benign_url + ".html",
            random_host_url,
            tracking_url,
            suspicious_tld_url,
        ]
        index = rng.randrange(len(variants))
        yield variants[index], index >= 3


def test_model_classifies_held_out_urls_and_rules_take_precedence(spark, no_broadcast):
    model = train_url_model(
        create_df(
            spark, [*make_labelled_urls(1, 3000), (None, None)], LABELLED_URL_SCHEMA
        ),
        max_rows=1000,
        trees=5,
    )
    held_out_df = create_df(spark, make_labelled_urls(2, 1000), LABELLED_URL_SCHEMA)
    predictions = collect_sorted_tuples(
        filter_urls(held_out_df, model, {"news.invalid/": "allow"}),
        "rule",
        "blocked",
        "verdict",
    )
    model_correct = [
        blocked == (verdict == "block")
        for rule, blocked, verdict in predictions
        if rule is None
    ]
    assert sum(model_correct) >= 0.98 * len(model_correct)
    assert {row for row in predictions if row[0]} == {("news.invalid/", True, "allow")}
    blank_urls_df = filter_urls(
        create_df(spark, [(None, None), ("", None)], LABELLED_URL_SCHEMA), model
    )
    assert blank_urls_df.filter("block_score BETWEEN 0 AND 1").count() == 2


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/A?x=/en/1",
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12#x",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        (
            "http://example.org?to=http://example.com/de/",
            "example.org",
            "",
            None,
            "allow",
        ),
        (
            "://É.example.com/de/\n" + "x" * 50_000,
            "É.example.com",
            "/de/\n" + "x" * 50_000,
            "com/de/",
            "block",
        ),
        ("example.com/de/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, enumerate(url for url, *_ in cases), "n long, url string"),
        "host",
        "features",
    )
    untrained_model = train_url_model(create_df(spark, [], LABELLED_URL_SCHEMA))
    result = filter_urls(pages_df, untrained_model, RULES)
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            result, "n", "url", "host", "path", "rule", "verdict"
        )
    ] == cases
    assert filter_urls(pages_df.limit(0), untrained_model).isEmpty()
    with pytest.raises(ValueError):
        filter_urls(pages_df, untrained_model, {"org": "maybe"})


def test_lexical_features(spark):
    features = lexical_features(
        F.lit("x://ab-1/p/q.html?a=1&b#c"), F.lit("ab-1"), F.lit("/p/q.html")
    )
    values = spark.range(1).withColumns(features).first().asDict()
    expected = {
        "length": 25,
        "path_depth": 2,
        "digit_ratio": 0.08,
        "host_entropy": 2,
        "parameters": 2,
    }
    assert {name: values[name] for name in expected} == pytest.approx(
        expected
    ) and values["extension_length"] == 4
