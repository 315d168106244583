"""Tests for URL filtering rules, using synthetic URLs."""

from tests.builders import create_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, fetch_sql_rows
from tillhouse.llm import queries, sql
from tillhouse.llm.url_filter import index_rules, apply_url_rules, create_rule_table

PAGE_SCHEMA = "page_id long, url string"


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/en/1" + "x/" * 50_000
    cases = [
        (
            "https://WWW.Example.ORG/es/a?b=/c#d",
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?x=/es/", "example.org", "", None, "allow"),
        ("http://a.net/example.org/es/", "a.net", "/example.org/es/", None, "allow"),
        ("http://É.com/de/\nx", "É.com", "/de/\nx", "com/de/", "block"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("x://com/fr/://b", "com", "/fr/://b", "com/fr/", "allow"),
        *((url, "", "", None, "allow") for url in (None, "", "example.org/es/")),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (0, cases[1]), (None, cases[0])]
    pages_df = documents(
        spark, [(page_id, case[0]) for page_id, case in rows], PAGE_SCHEMA
    )
    expected = [(page_id, *case[1:]) for page_id, case in rows]
    assert_same_rows(
        apply_url_rules(pages_df, create_rule_table(spark, queries.CRAWL_RULES)),
        expected,
    )


def test_handles_wildcards_ties_and_invalid_rules(spark):
    rules = [
        *[
            ("block", "ad*.net", None),
            ("allow", "*", "/*.pdf"),
            ("allow", "A.io", "/(x)"),
            ("block", "a.io", "/(x)"),
        ],
        *[("allow", None, "/"), (None, "io", "/"), ("allow", "*", "/*.pdf")],
    ]
    urls = [
        "x://m.adserver.net",
        "x://bad.net/",
        "x://ad.network/",
        "x://b.io/a/b.pdfs",
        "x://a.io/(x)",
        "x://a.io/x",
    ]
    verdicts_df = apply_url_rules(
        documents(spark, enumerate(urls), PAGE_SCHEMA),
        create_rule_table(spark, rules),
        default="block",
    )
    expected = [
        (0, "ad*.net", "block"),
        (3, "*/*.pdf", "allow"),
        (4, "a.io/(x)", "block"),
    ]
    assert_same_rows(
        verdicts_df.drop("host", "path"),
        expected + [(page_id, None, "block") for page_id in (1, 2, 5)],
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    tokens_df = create_dataframe(
        spark,
        "token string",
        [(token,) for token in [""] * 9 + ["org"] * 5 + ["example"] * 3 + ["en"] * 4],
    )
    index_df = index_rules(
        create_rule_table(spark, queries.CRAWL_RULES[:3]), tokens_df
    ).select("rule", "token")
    assert_same_rows(
        index_df,
        [("org/", "org"), ("example.org/es/", "es"), ("example.org/en/1", "example")],
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            documents(spark, [], PAGE_SCHEMA),
            create_rule_table(spark, queries.CRAWL_RULES),
        ).collect()
        == []
    )
    verdicts_df = apply_url_rules(
        documents(spark, [(1, "x://a/b")], PAGE_SCHEMA), create_rule_table(spark, [])
    )
    assert_same_rows(verdicts_df, [(1, "a", "/b", None, "allow")])


def test_query_matches_reference_sql(spark, samples):
    sample_dir = samples / "sf0.1"
    assert_same_rows(
        queries.url_verdicts(spark, sample_dir),
        fetch_sql_rows(sample_dir, sql.URL_VERDICTS_SQL),
    )
