"""Test the range join of URLs and rules against brute-force rule matching. All URLs are synthetic."""

from __future__ import annotations

import random

import pytest

from coursecast.llm import jobs, jobs_sql
from coursecast.llm.url_filter import apply_url_rules
from tests.llm.support import table, with_clashing_columns
from tests.support import assert_matches_sql, rows

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


@pytest.mark.usefixtures("as_if_large")
def test_nested_rules_apply_across_range_partitions(spark):
    rng = random.Random(8)

    def random_address(max_depth: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randrange(max_depth))
            + [rng.choice(["x", "xy"])]
        )
        return host, rng.choice(
            [
                "",
                "/"
                + "".join(rng.choices("/aé\U0001f600", k=rng.randrange(max_depth + 1))),
            ]
            * 2
        )

    rules = [(*random_address(3), rng.choice(["allow", "block"])) for _ in range(70)]
    rules = [rule for rule in rules if rule[:2] != ("xy", "")]
    addresses = [random_address(5) for _ in range(900)] + [
        (f"hot{i % 50}.x", "/") for i in range(450)
    ]

    def match_rules(host: str, path: str) -> tuple:
        matches = [
            (len(h + p), v, h + p)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        _, verdict, rule = max(matches, default=(0, "unknown", None))
        return host, path, rule, verdict

    pages = table(
        spark,
        enumerate(f"https://{host}{path}?q=/a" for host, path in addresses),
        PAGES,
    )
    expected = [
        (page_id, *match_rules(*address)) for page_id, address in enumerate(addresses)
    ]
    assert {verdict for *_, verdict in expected} == {"allow", "block", "unknown"}
    assert (
        sorted(
            rows(
                apply_url_rules(
                    pages, table(spark, rules, RULES), default="unknown"
                ).drop("url")
            )
        )
        == expected
    )


def test_verdicts_match_reference_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.filter_urls(spark, medium_dir), jobs_sql.URL_VERDICTS, medium_dir
    )


def test_verdicts_for_edge_case_urls_match_reference_sql(spark, tmp_path):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "a://org",
        "a://org/",
        "a://.org/",
        "a://xorg/",
        "a://org./",
    ]
    urls += [
        "HTTP://É.EXAMPLE.Org/en/1A#/es/",
        "a://example.org:80/es/",
        "a://example.org?/es/",
        "a://b.com/DE/",
    ]
    urls += [
        "x?a://b.com/de/://org/",
        "a://b\n.com/de/\nmore",
        "a://" + "b." * 50_000 + "com/fr/" + "c" * 500_000,
    ]
    table(spark, enumerate(urls), PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    assert_matches_sql(
        jobs.filter_urls(spark, str(tmp_path)), jobs_sql.URL_VERDICTS, str(tmp_path)
    )


def test_handles_edge_case_rules_rows_and_column_collisions(spark):
    rules = [
        ("X", None, None),
        (None, "/", "block"),
        ("", "", "block"),
        ("y", "/a", "allow"),
        ("y", "/a", "block"),
    ]
    pages = table(
        spark, [(None, "a://b.x"), (1, "a://y/a"), (1, "a://y/a"), (2, None)], PAGES
    )
    result = apply_url_rules(
        with_clashing_columns(pages, "host", "Verdict", "strongest"),
        table(spark, rules, RULES),
    )
    assert sorted(
        rows(result.select("page_id", "host", "rule", "verdict", "strongest")), key=str
    ) == [
        *[(1, "y", "y/a", "block", "given")] * 2,
        (2, "", None, "allow", "given"),
        (None, "b.x", "x", "block", "given"),
    ]


def test_handles_empty_tables(spark):
    assert apply_url_rules(
        table(spark, [], PAGES), table(spark, [("x", "/", "block")], RULES)
    ).isEmpty()
    result = apply_url_rules(
        table(spark, [(1, "a://x/")], PAGES), table(spark, [], RULES)
    )
    assert rows(result) == [(1, "a://x/", "x", "/", None, "allow")]
