import random
import re

from quarterbook.llm import queries
from quarterbook.llm.url_filter import apply_url_rules
from tests.llm.corpus import assert_rows, lower, write_corpus
from tests.support import make_df

COLUMNS = "page_id long, host string, path string, rule string, verdict string"


def expected_verdicts(pages, rules, default="allow"):
    for page_id, url in pages:
        parts = re.search("://([^/?#]*)([^?#]*)", url or "")
        host, path = (lower(parts[1]), parts[2]) if parts else ("", "")
        matches = [(0, default, None)]
        for rule, verdict in rules:
            rule_host = rule.split("/")[0]
            if f".{host}".endswith(f".{rule_host}") and path.startswith(
                rule[len(rule_host) :]
            ):
                matches.append((len(rule), verdict, rule))
        _, verdict, rule = max(matches)
        yield page_id, host, path, rule, verdict


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    cases = [
        (
            "http://WWW.Example.NET/en/?b/#c",
            "www.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?x=/en/", "example.net", "", None, "allow"),
        (
            "x://a.example.com/de/://b",
            "a.example.com",
            "/de/://b",
            "example.com/de/",
            "block",
        ),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("http://É.org/fr/\n", "É.org", "/fr/\n", "org/fr/", "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("file:///net/", "", "/net/", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    data_dir = write_corpus(
        tmp_path, pages=[(id_, case[0]) for id_, case in cases_with_ids]
    )
    expected = [(id_, *case[1:]) for id_, case in cases_with_ids]
    assert_rows(queries.url_verdicts(spark, data_dir), COLUMNS, expected)


def test_nested_rules_with_skewed_host_match_brute_force(spark):
    rng = random.Random(1)

    def generate_url(depth):
        host = (
            ".".join(rng.choices(["a", "ab", "a-b", "é", ""], k=rng.randint(1, depth)))
            + ".x"
        )
        return host + "".join(
            rng.choices(["/", "/p", "/pq", "/😀"], k=rng.randint(0, depth))
        )

    rules = [(generate_url(3), rng.choice(["allow", "block"])) for _ in range(300)]
    pages = [
        (n, f"http://{generate_url(4)}" if n % 3 else f"http://a.x/p/{n}")
        for n in range(1500)
    ]
    rules_df = make_df(
        spark, [*rules, (None, "block"), ("x", None)], "rule string, verdict string"
    )
    actual = apply_url_rules(
        make_df(spark, pages, "page_id long, url string"), rules_df, "block"
    )
    assert_rows(actual, COLUMNS, expected_verdicts(pages, rules, "block"))
