"""Tests for the URL rules and for the tree classifier on held-out URLs. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchlake.llm import queries, urls
from matchlake.llm.trees import fit_trees
from tests.llm.corpus import (
    row_multiset,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)
from tests.support.checks import query

CASES = [
    (
        "https://A.Example.COM/en/X?q=1",
        "a.example.com",
        "/en/X",
        "example.com/en/",
        "block",
    ),
    (
        "https://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/a", "notexample.com", "/en/a", "com/", "allow"),
    ("http://example.com/EN/a#/en/", "example.com", "/EN/a", "com/", "allow"),
    ("http://net/fr/1", "net", "/fr/1", "net/fr/", "block"),
    ("http://net/fr/1", "net", "/fr/1", "net/fr/", "block"),
    ("x://a.net/es/b://c.com/", "a.net", "/es/b://c.com/", "net/es/", "block"),
    ("http://a.net/es", "a.net", "/es", None, "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://É.com:80/\n", "É.com:80", "/\n", None, "allow"),
    (
        "http://a.org/" + "long/" * 20_000,
        "a.org",
        "/" + "long/" * 20_000,
        None,
        "allow",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "url string, label int")


def test_rules_classify_edge_case_urls_without_valid_labels(spark):
    pages_df = with_clashing_columns(
        spark.createDataFrame([case[:1] for case in CASES], "url string")
    )
    classified_df = urls.classify_urls(
        pages_df, queries.URL_RULES, make_labelled_df(spark, [("x", None), ("y", 7)])
    )
    assert row_multiset(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(CASES)
    assert row_multiset(classified_df, "suffix", "row", "block_score") == {
        ("mine", "mine", 0.5): len(CASES)
    }


def test_handles_empty_input(spark):
    train_df = make_labelled_df(spark, [(None, 1), ("a", 0)])
    assert urls.classify_urls(make_labelled_df(spark, []), {}, train_df).isEmpty()


def test_lexical_features_match_expected_values(spark):
    url = "a://b-1.c/d/22/?e=1&f#g&h"
    df = spark.createDataFrame(
        [(url, "b-1.c", "/d/22/")], "url string, host string, path string"
    )
    entropy = -sum(n / 25 * math.log2(n / 25) for n in Counter(url).values())
    features = df.selectExpr(*urls.LEXICAL_FEATURES.values()).first()
    assert tuple(features) == pytest.approx((25, 5, 2, 2, 1, 4 / 25, 2, entropy))


def test_trees_classify_held_out_spam_and_benign_urls(spark):
    rng = random.Random(0)

    def make_labelled_url(seed):
        host = generate_text(seed, 1)
        path = generate_text(-seed, rng.randint(1, 3)).replace(" ", "/")
        spam_urls = [
            f"http://{rng.getrandbits(60):x}.example/{path}",
            f"http://{host}.example/{path}?{'&'.join(['id=x'] * rng.randint(4, 9))}",
            f"http://{host}.invalid/{path}",
        ]
        return (
            (rng.choice(spam_urls), 1)
            if seed % 3 == 0
            else (f"http://{host}.example/{path}", 0)
        )

    train_df, test_df = (
        make_labelled_df(spark, list(map(make_labelled_url, range(start, start + 900))))
        for start in (0, 900)
    )
    classified_df = urls.classify_urls(test_df, {}, train_df)
    assert (
        classified_df.filter("(verdict = 'block') = (label = 1)").count() >= 0.98 * 900
    )


def test_trees_learn_a_feature_interaction(spark):
    grid_df = spark.range(900).selectExpr("id % 30 AS x", "id div 30 AS y")
    train_df = grid_df.withColumn("label", F.expr("int((x > 9) != (y > 19))"))
    scored_df = train_df.withColumn(
        "chance", fit_trees(train_df, ["x", "y"], trees=4).probability()
    )
    assert scored_df.filter("abs(chance - label) > 0.2").isEmpty()


def test_url_verdicts_on_sample_data(spark, samples):
    classified_df = queries.url_verdicts(spark, f"{samples}/sf0.01")
    rule_verdicts_df = classified_df.withColumn(
        "verdict", F.expr("if(rule IS NULL, NULL, verdict)")
    )
    expected = query(f"{samples}/sf0.01", queries.URL_RULE_MATCHES_SQL).fetchall()
    assert row_multiset(rule_verdicts_df, *classified_df.columns[:5]) == Counter(
        expected
    )
    assert classified_df.filter("verdict IN ('allow', 'block')").count() == len(
        expected
    )
    assert "Python" not in get_physical_plan(
        classified_df
    ) and "Arrow" not in get_physical_plan(classified_df)
