import random

import pytest

from reelsift.llm import queries
from reelsift.llm.queries_sql import URL_VERDICTS_SQL
from reelsift.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from reelsift.schema import InvalidDataError
from tests.llm.support import tables_dir, with_conflicting_columns
from tests.support import assert_same_rows, frame, rows, run_sql

URLS_SCHEMA = "page_id bigint, url string"


def test_url_verdicts_query_matches_reference_sql(spark):
    expected = run_sql(tables_dir(), URL_VERDICTS_SQL).fetchall()
    assert_same_rows(queries.url_verdicts(spark, tables_dir()).collect(), expected)


def test_url_parsing_and_rule_precedence(spark):
    deep_host = "a." * 5000 + "net"
    deep_path = "/fr" * 5000
    cases = {
        "https://WWW.Example.com/en/x?a=/b#c": (
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", BLOCK),
        "http://example.com/en": ("example.com", "/en", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None, ALLOW),
        "http://É.net/es/\n": ("É.net", "/es/\n", "net/es/", BLOCK),
        f"x://{deep_host}{deep_path}": (deep_host, deep_path, "net/fr/", BLOCK),
        "example.net/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = [
        *enumerate(cases),
        (1, "http://m.example.com/en/"),
        (None, "http://m.example.com/en/"),
    ]
    pages_df = with_conflicting_columns(frame(spark, URLS_SCHEMA, *pages))
    result_df = apply_url_rules(pages_df, frame(spark, RULE_SCHEMA, *queries.URL_RULES))
    assert_same_rows(
        result_df.collect(), [(page_id, *cases[url]) for page_id, url in pages]
    )


def test_hash_prefix_collisions_are_resolved_by_full_digest(spark, any_limits):
    rng = random.Random(2)

    def generate_host_path(num_labels: int, path_length: int) -> tuple[str, str]:
        return (
            ".".join(rng.choices("abc", k=num_labels)),
            ("/" + "".join(rng.choices("xy/", k=9)))[:path_length],
        )

    rules = [
        (
            rng.choice([ALLOW, BLOCK]),
            *generate_host_path(rng.randint(2, 4), rng.randint(0, 6)),
        )
        for _ in range(150)
    ]
    host_paths = [
        generate_host_path(rng.randint(1, 5), rng.randint(0, 8)) for _ in range(500)
    ]
    expected = []
    for page_id, (host, path) in enumerate(host_paths):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
            default=None,
        )
        expected.append(
            (
                page_id,
                host,
                path,
                *(
                    (best_rule[1] + best_rule[2], best_rule[0])
                    if best_rule
                    else (None, BLOCK)
                ),
            )
        )
    pages_df = frame(
        spark,
        URLS_SCHEMA,
        *(
            (page_id, f"https://{host}{path}")
            for page_id, (host, path) in enumerate(host_paths)
        ),
    )
    assert (
        rows(
            apply_url_rules(
                pages_df, frame(spark, RULE_SCHEMA, *rules), BLOCK, prefix_bytes=1
            )
        )
        == expected
    )


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(
        frame(spark, URLS_SCHEMA), frame(spark, RULE_SCHEMA, *queries.URL_RULES)
    ).isEmpty()
    result_df = apply_url_rules(
        frame(spark, URLS_SCHEMA, (1, "http://a.net/es/")), frame(spark, RULE_SCHEMA)
    )
    assert rows(result_df) == [(1, "a.net", "/es/", None, ALLOW)]


@pytest.mark.parametrize(
    "rule", [("deny", "a.net", "/"), (BLOCK, None, "/"), (BLOCK, "a.net", "es/")]
)
def test_rejects_invalid_rule(spark, rule):
    with pytest.raises(InvalidDataError, match="a rule needs"):
        apply_url_rules(frame(spark, URLS_SCHEMA), frame(spark, RULE_SCHEMA, rule))
