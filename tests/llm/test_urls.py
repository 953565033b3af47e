"""Tests for URL rule matching and precedence. All hosts are fictitious."""

from random import Random

from freightmart.llm import jobs
from freightmart.llm.urls import RULE_SCHEMA, apply_url_rules
from freightmart.sources.literals import create_literal_df
from tests.llm import support
from tests.support import collect_sorted_rows


def run_judge_urls(
    spark, pages: list[tuple], rules: list[tuple], **options
) -> list[tuple]:
    pages_df = support.with_conflicting_columns(
        create_literal_df(spark, pages, "page_id bigint, url string")
    )
    return collect_sorted_rows(
        apply_url_rules(
            pages_df, create_literal_df(spark, rules, RULE_SCHEMA), **options
        )
    )


def test_parses_and_classifies_known_urls(spark):
    cases = {
        "https://M.Example.ORG/es/x?a=/b": (
            "m.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://com/de/?u=http://org/": ("com", "/de/", "com/de/", "block"),
        "http://É.com/de/\n": ("É.com", "/de/\n", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    expected = [(page_id, *result) for page_id, result in enumerate(cases.values())]
    assert run_judge_urls(spark, list(enumerate(cases)), jobs.URL_RULES) == expected


def test_hash_prefix_collisions_do_not_affect_verdicts(spark):
    rng = Random(9)

    def sample_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    rules = [
        (*sample_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    url_parts = [sample_host_and_path() for _ in range(400)]

    def match_by_brute_force(host: str, path: str) -> tuple:
        matching_rules = [
            (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            for domain, path_prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        return host, path, rule, verdict

    pages = [
        (page_id, f"http://{host}{path}")
        for page_id, (host, path) in enumerate(url_parts)
    ]
    expected = [
        (page_id, *match_by_brute_force(*parts))
        for page_id, parts in enumerate(url_parts)
    ]
    assert (
        run_judge_urls(spark, pages, rules, default="block", prefix_bytes=1) == expected
    )


def test_handles_duplicate_rows_long_urls_and_incomplete_rules(spark):
    long_url = "http://" + "a." * 20_000 + "net/" + "b/" * 20_000
    pages = [(None, "http://net"), (None, "http://net"), (1, long_url), (1, None)]
    rules = [
        ("NET", None, "block"),
        ("net", "", "allow"),
        (None, "", "block"),
        ("net", "/", None),
    ]
    assert [(row[0], *row[3:]) for row in run_judge_urls(spark, pages, rules * 2)] == [
        (None, "net", "block"),
        (None, "net", "block"),
        (1, None, "allow"),
        (1, "net", "block"),
    ]


def test_handles_empty_rules_or_pages(spark):
    assert run_judge_urls(spark, [(1, "http://a/b")], []) == [
        (1, "a", "/b", None, "allow")
    ]
    assert run_judge_urls(spark, [], jobs.URL_RULES) == []
