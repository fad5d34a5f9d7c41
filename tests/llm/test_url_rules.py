from __future__ import annotations

import random

from courtledger.llm.reports import URL_RULES, url_verdicts
from courtledger.llm.url_rules import apply_url_rules
from tests.compare import assert_same_table
from tests.llm import brute
from tests.llm.corpus import EDGE_CASE_URLS, uses_python_udf, stated, table

RULES_SCHEMA = "host string, path string, verdict string"


def test_report_matches_reference_sql_and_brute_force(spark, corpus_folder):
    report = url_verdicts(spark, corpus_folder)
    result = report.toArrow().sort_by("page_id")
    assert_same_table(result, stated(corpus_folder, "url_verdicts"))
    edge_case_rows = [
        tuple(row.values())[1:] for row in result.to_pylist()[-len(EDGE_CASE_URLS) :]
    ]
    assert edge_case_rows == [
        brute.evaluate_url_rules(url, URL_RULES) for url in EDGE_CASE_URLS
    ]
    assert not uses_python_udf(report)


def test_handles_deeply_nested_rules_across_ranges_with_host_skew(spark):
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ab", "b", "a-", "é"], k=rng.randint(1, 4)))
        return host, "".join(
            rng.choices(["/", "/x", "/xy", "/🙂"], k=rng.randint(0, 4))
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(250)
    ]
    urls = ["http://" + "".join(generate_host_and_path()) for _ in range(800)] + [
        f"http://b.a/x/{n}" for n in range(400)
    ]
    rows = apply_url_rules(
        table(spark, zip(urls), "url string"), table(spark, rules, RULES_SCHEMA)
    ).collect()
    assert sorted(row.url for row in rows) == sorted(urls)
    assert all(row[1:] == brute.evaluate_url_rules(row.url, rules) for row in rows)


def test_handles_edge_case_rules_and_conflicting_columns(spark):
    rules = [
        ("A.org", None, "BLOCK"),
        ("a.org", "/ok", "allow"),
        ("a.org", "/ok/both", "allow"),
        ("a.org", "/ok/both", "block"),
        (None, "/", "allow"),
        ("b.org", "/", None),
        ("b.org", "/", "maybe"),
    ]
    urls = [
        "ftp://a.org",
        "ftp://a.org/ok",
        "ftp://a.org/ok/both",
        "ftp://b.org/",
        None,
    ]
    ddl = "_rule int, link string, Host int, key string"
    pages = table(spark, [(i, url, 1, "x") for i, url in enumerate(urls)], ddl)
    result_df = apply_url_rules(
        pages, table(spark, rules, RULES_SCHEMA), url="link", default="block"
    ).orderBy("_rule")
    assert [(row.rule, row.verdict, row.key) for row in result_df.collect()] == [
        ("a.org", "block", "x"),
        ("a.org/ok", "allow", "x"),
        ("a.org/ok/both", "block", "x"),
        (None, "block", "x"),
        (None, "block", "x"),
    ]


def test_handles_empty_rules_and_empty_pages(spark):
    pages = table(spark, [("http://a.com/",)], "url string")
    assert apply_url_rules(pages, table(spark, [], RULES_SCHEMA)).first()[1:] == (
        "a.com",
        "/",
        None,
        "allow",
    )
    assert (
        apply_url_rules(pages.limit(0), table(spark, URL_RULES, RULES_SCHEMA)).collect()
        == []
    )
