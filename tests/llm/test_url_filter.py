"""Test URL parsing, allow/block rules and the fitted classifier. All URLs are synthetic."""

import math
import runpy
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rivalgauge.llm.jobs import URL_RULES, url_verdicts
from rivalgauge.llm.starter_urls import starter_urls
from rivalgauge.llm.url_filter import (
    Rule,
    UrlModel,
    fit_url_model,
    classify_urls,
    url_host,
)
from rivalgauge.sources.tables import local_table
from tests.llm.corpus import with_clashing_columns

BLOCK_ALL = UrlModel((0.0,), 5.0)

CASES = [
    (
        "https://A.Example.ORG/es/X?q#f",
        "a.example.org",
        "/es/X",
        "example.org/es/",
        "block",
    ),
    ("https://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("https://example.org/en/27", "example.org", "/en/27", "org/", "allow"),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("https://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
    ("https://example.org?next=/es/", "example.org", "", None, "block"),
    ("ftp://x.com/fr/a://b.org/", "x.com", "/fr/a://b.org/", "com/fr/", "allow"),
    ("://com/de/", "com", "/de/", "com/de/", "block"),
    ("http://x.telecom/fr/", "x.telecom", "/fr/", None, "block"),
    ("http://Ü@x.org:80/a\nb#/c", "Ü@x.org:80", "/a\nb", None, "block"),
    (
        "http://x.org/" + "long/" * 50_000,
        "x.org",
        "/" + "long/" * 50_000,
        "org/",
        "allow",
    ),
    ("example.org/es/", "", "", None, "block"),
    ("", "", "", None, "block"),
    (None, "", "", None, "block"),
    (None, "", "", None, "block"),
]


def make_urls_df(spark, *urls):
    return local_table(spark, [{"url": url} for url in urls], "url string")


def test_parses_urls_and_applies_longest_matching_rule(spark):
    urls_df = with_clashing_columns(
        make_urls_df(spark, *(case[0] for case in CASES)), "host", "rule"
    )
    classified_df = classify_urls(urls_df, BLOCK_ALL, map(Rule.parse, URL_RULES))
    assert (
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
        == CASES
    )
    assert classify_urls(urls_df.limit(0), BLOCK_ALL).count() == 0


def test_block_rule_takes_precedence_on_equal_length(spark):
    rules = [Rule("allow", "a.org", "/"), Rule("block", "org", "/ab")]
    assert (
        classify_urls(make_urls_df(spark, "http://a.org/ab"), BLOCK_ALL, rules)
        .first()
        .rule
        == "org/ab"
    )


def test_precision_and_recall_on_unseen_hosts(spark):
    train_df = starter_urls(spark)
    path = Path(__file__).parent / "made_up_urls.csv"
    test_df = spark.read.csv(str(path), train_df.schema, header=True)
    assert (
        test_df.select(url_host("url"))
        .intersect(train_df.select(url_host("url")))
        .isEmpty()
    )
    rows = classify_urls(test_df, fit_url_model(train_df)).collect()
    predicted = {row.url for row in rows if row.verdict == "block"}
    expected = {row.url for row in rows if row.blocked}
    # 40% of the benign hosts are hard negatives, spelled to resemble a blocked host.
    assert len(predicted & expected) >= 0.8 * max(len(predicted), len(expected))


def test_block_probability_matches_hashed_ngram_reference(spark):
    model = UrlModel(tuple(math.sin(bucket) / 4 for bucket in range(97)), -0.3)
    normalized_by_url = {
        "https://WWW.Tea-Room24.test/a//Menü_7.html?x=1": ".www.tea.room0.a.menü.0.html.",
        "http://aaaaaaa.io": ".aaaaaaa.",
        "no address": ".",
    }
    for row in classify_urls(make_urls_df(spark, *normalized_by_url), model).collect():
        text = normalized_by_url[row.url]
        ngrams = [text[i : i + n] for n in (3, 4, 5) for i in range(len(text) - n + 1)]
        buckets = {
            hashed % 97
            for (hashed,) in make_urls_df(spark, *ngrams)
            .select(F.hash("url"))
            .collect()
        }
        margin = model.intercept + sum(model.weights[bucket] for bucket in buckets)
        assert row.block_probability == pytest.approx(
            1 / (1 + math.exp(-margin)), abs=1e-6
        )


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([True, True, None], "block")]
)
def test_single_class_labels_produce_constant_model(spark, labels, verdict):
    rows = [{"url": "http://a.test/", "blocked": label} for label in labels] + [
        {"blocked": False}
    ]
    model = fit_url_model(
        local_table(spark, rows, "url string, blocked boolean"), buckets=8
    )
    assert (
        classify_urls(make_urls_df(spark, "http://b.test/"), model).first().verdict
        == verdict
    )


def test_cli_accepts_custom_labels_and_rules(spark, tmp_path, monkeypatch):
    labelled_df = make_urls_df(
        spark, *(f"http://{name}.test/{n}" for name in ("tea", "gin") for n in range(9))
    )
    labelled_df = labelled_df.withColumn("blocked", col("url").contains("tea"))
    labelled_df.write.parquet(str(tmp_path / "labelled_urls.parquet"))
    pages_df = make_urls_df(
        spark, "http://a.test/tea", "http://b.test/gin", "http://c.test/gin"
    )
    pages_df.withColumn("page_id", col("url")).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    options = ["--rules", "block c.test", "--save", str(tmp_path / "verdicts")]
    monkeypatch.setattr("sys.argv", ["", "url_verdicts", str(tmp_path), *options])
    runpy.run_module("rivalgauge.llm", run_name="__main__")
    saved_rows = spark.read.parquet(options[-1]).orderBy("page_id").collect()
    assert [row.verdict for row in saved_rows] == ["block", "allow", "block"]
    with pytest.raises(ValueError, match="allow"):
        Rule.parse("deny c.test")


def test_classifies_sample_pages_without_udfs_shuffles_or_joins(spark, sample):
    classified_df = url_verdicts(spark, sample)
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Exchange", "Join")
    )
    model_predictions = classified_df.filter("rule IS NULL").collect()
    # In the sample, the hosts to block are those with a hyphen, such as "casino-win".
    outcomes = {(row.verdict, "-" in row.host) for row in model_predictions}
    assert outcomes == {("block", True), ("allow", False)}
