from random import Random

from ledgerflow.llm.queries import url_verdicts
from ledgerflow.llm.url_filter import apply_url_rules
from ledgerflow.runtime import create_local_df
from ledgerflow.sql_statements import SqlStatements
from tests.support.results import assert_matches_sql, as_multiset, final_plan


def judge(spark, pages, rules):
    schema = "page_id bigint, url string, host string, key string"
    pages_df = create_local_df(spark, [(*page, "x", "y") for page in pages], schema)
    return apply_url_rules(
        pages_df,
        create_local_df(spark, rules, "host string, path string, verdict string"),
    )


def test_url_verdicts_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        url_verdicts(spark, sample_dir), sample_dir, SqlStatements()["url_verdicts"]
    )


def test_deeply_nested_rules_match_brute_force_search(spark):
    rng = Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ab", "a-b"], k=rng.randint(1, 3)))
        return host, "/" + "".join(rng.choices("x/é\U0010ffff", k=rng.randrange(5)))

    def get_expected_verdict(host: str, path: str) -> tuple:
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule[0]}")]
        matches = [
            (len(h + p), len(h), v, h + p)
            for h, p, v in host_rules
            if path.startswith(p)
        ]
        return max(matches)[:1:-1] if matches else (None, "allow")

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    url_parts = [generate_host_and_path() for _ in range(2000)] + [("a.a", "/x")] * 1000
    result = judge(
        spark,
        [(n, f"http://{host}{path}") for n, (host, path) in enumerate(url_parts)],
        rules,
    )
    assert as_multiset(result) == as_multiset(
        (n, *parts, *get_expected_verdict(*parts)) for n, parts in enumerate(url_parts)
    )
    assert "Python" not in final_plan(result)


def test_edge_case_urls_and_rules(spark):
    deep_host = "a." * 50_000 + "example.com"
    expected_by_url = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "HTTP://É.Example.COM/en/x?q=http://b/#c": (
            "É.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", None, "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", None, "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://x.org": ("x.org", "", "org", "block"),
        f"http://{deep_host}/en/": (deep_host, "/en/", "example.com/en/", "block"),
    }
    rules = [
        ("Example.com", "/en/", "block"),
        ("example.com", "/en/", "allow"),
        ("org", None, "block"),
    ]
    result = judge(
        spark,
        [(None, url) for url in expected_by_url] * 2,
        [*rules, (None, "", "block"), ("com", "/", None)],
    )
    assert as_multiset(result) == as_multiset(
        [(None, *expected) for expected in expected_by_url.values()] * 2
    )


def test_empty_pages_and_rules(spark):
    assert judge(spark, [], []).collect() == []
