import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns
from tillstream.llm.queries import URL_RULES
from tillstream.llm.url_filter import TemplateSettings, filter_urls

PAGES = "page_id long, url string"
LABELS = "page_id long, bad boolean"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    deep_path = "/x" * 20_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/es/1", "", "", None, "allow"),
        ("http://Example.COM", "example.com", "", None, "allow"),
        ("http://example.com?u=/en/", "example.com", "", None, "allow"),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        (
            "http://a.example.com/en/#x",
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/?",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://É.NET/fr/a://b", "É.net", "/fr/a://b", "net/fr/", "block"),
        ("http://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
        (
            f"http://internet/es{deep_path}",
            "internet",
            f"/es{deep_path}",
            None,
            "allow",
        ),
    ]
    indexed_cases = [*enumerate(cases), (6, cases[6]), (None, cases[6])]
    pages = spark.createDataFrame(
        [(page_id, case[0]) for page_id, case in indexed_cases], PAGES
    )
    result = filter_urls(
        with_conflicting_columns(pages, "host", "verdict"),
        spark.createDataFrame([(1, None), (None, True)], LABELS),
        URL_RULES,
        TemplateSettings(depth=1),
    )
    expected = [(page_id, *case[1:]) for page_id, case in indexed_cases]
    assert_rows_equal(
        result.select("page_id", "host", "path", "rule", "verdict"), expected
    )


def test_templates_classify_pages_with_held_out_labels(spark):
    users = [first + second for first in "abcdefgh" for second in "stuvw"]
    sections = [
        ("a.test", "/shop/{n}", "/shop/{n}", True),
        ("a.test", "/news/{n}", "/news/{n}", False),
        ("b.test", "/{user}/ads/{n}.html", "/*/ads/{n}.html", True),
        ("b.test", "/{user}/posts/{id}", "/*/posts/{id}", False),
    ]
    rows = [
        (
            f"http://{host}{path.format(n=n, user=user, id=f'{n:032x}')}",
            template,
            is_bad,
        )
        for host, path, template, is_bad in sections
        for n, user in enumerate(users)
    ]
    pages = spark.createDataFrame([(n, row[0]) for n, row in enumerate(rows)], PAGES)
    labels = spark.createDataFrame(
        [(n, row[2]) for n, row in enumerate(rows) if n % 2], LABELS
    )
    expected = [
        (n, row[1], "block" if row[2] else "allow") for n, row in enumerate(rows)
    ]
    assert_rows_equal(
        filter_urls(pages, labels).select("page_id", "template", "verdict"), expected
    )


def test_duplicate_bad_labels_count_once_and_smoothing_prevents_blocking(spark):
    pages = [(0, "http://rare.test/a")] * 30 + [
        (n, "http://good.test/a") for n in range(1, 10)
    ]
    labels = [(0, True)] * 30 + [(n, False) for n in range(10)]
    result = filter_urls(
        spark.createDataFrame(pages, PAGES), spark.createDataFrame(labels, LABELS)
    )
    rare_page = result.filter("page_id = 0").first()
    host_purity = (1 + 8 * 0.1) / 9
    assert (rare_page.verdict, rare_page.purity) == (
        "allow",
        pytest.approx((1 + 8 * host_purity) / 9),
    )
