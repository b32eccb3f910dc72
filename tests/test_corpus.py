"""Tests for URL slugs, the current corpus, page versioning and wiki citations."""

from datetime import date

from stocktide.operators import corpus, scraping, wiki
from stocktide.sources.tables import FETCHES, SCRAPED_PAGES, TARGETS, WIKI_PAGES
from tests.building import (
    timestamp_for_day,
    make_fetch_result,
    make_df,
    collect_by_key,
    make_page,
    make_scrape_targets,
    values,
)


def current(*pages):
    return corpus.get_latest_pages(make_df(SCRAPED_PAGES, pages))


def make_wiki_pages_df(**bodies):
    return make_df(
        WIKI_PAGES, [{"wiki_path": path, "body": body} for path, body in bodies.items()]
    )


def test_generates_slugs_and_counts_collisions(spark):
    expected = {
        "https://www.shop.example/tag/apparel/": ("www_shop_example_tag_apparel", 1),
        "https://a.example/x-y": ("a_example_x_y", 2),
        "http://a.example/x_y": ("a_example_x_y", 2),
        "HTTPS://A.example/": ("HTTPS_A_example", 1),
        "https://a.example/x/?u=http://b.example/é": ("a_example_x_u_b_example", 1),
        f"https://{'a' * 99}/b": ("a" * 99 + "_", 1),
    }
    slugs_df = scraping.target_slugs(
        make_df(TARGETS, make_scrape_targets(*expected, *expected))
    )
    assert collect_by_key(slugs_df, "url", "slug", "urls_sharing") == expected


def test_load_summary_includes_skipped_sources(spark):
    targets_df = make_df(
        TARGETS,
        make_scrape_targets("a", "b") + make_scrape_targets("a", "c", source="weekly"),
    )
    fetches = [
        make_fetch_result(1, "a", "🧵 "),
        make_fetch_result(1, "a", "🧵 "),
        make_fetch_result(2, "a", "x", error=""),
        make_fetch_result(3, "a", ""),
    ]
    summary_df = scraping.load_summary(make_df(FETCHES, fetches), targets_df)
    assert values(summary_df.drop("run_date")) == [
        ("daily", 2, 1, 3, 1, 1, 1, 2),
        ("weekly", 1, 1, 0, 0, 0, 0, 0),
    ]


def test_manifest_identifies_targets_to_refetch(spark):
    targets_df = make_df(
        TARGETS, make_scrape_targets("recovered", "broke", "never worked", "new")
    )
    history_df = make_df(
        SCRAPED_PAGES, [make_page("broke", "text", 3), make_page("dropped", "text")]
    )
    failed_fetches = [
        make_fetch_result(1, "recovered"),
        make_fetch_result(2, "broke"),
        make_fetch_result(4, "broke"),
        make_fetch_result(5, "never worked"),
    ]
    fetches_df = make_df(
        FETCHES, [*failed_fetches, make_fetch_result(6, "recovered", "text")]
    )
    manifest_df = scraping.target_manifest(
        targets_df, scraping.fetch_outcomes(fetches_df, targets_df), history_df
    )
    assert collect_by_key(
        manifest_df, "url", "last_scraped", "misses_since", "state"
    ) == {
        "recovered": (timestamp_for_day(6), 0, "current"),
        "broke": (timestamp_for_day(3), 1, "failing"),
        "never worked": (None, 1, "never_loaded"),
        "new": (None, 0, "never_fetched"),
    }


def test_selects_latest_page_per_slug_including_error_pages(spark):
    pages_df = current(
        make_page("a/b", "good"),
        make_page("a-b", "z", 1),
        make_page("a_b", "Not found", 1),
        make_page("A/b", "x"),
    )
    assert collect_by_key(pages_df, "slug", "url", "content") == {
        "a_b": ("a_b", "Not found"),
        "A_b": ("A/b", "x"),
    }


def test_quality_flags(spark):
    padded_error = "Shop now. " * 60 + "Nothing Found"
    pages_df = current(
        make_page("a", "x" * 499),
        make_page("b", "x" * 500),
        make_page("c", padded_error),
        make_page("d", padded_error),
    )
    assert collect_by_key(
        corpus.flag_page_quality(pages_df),
        "slug",
        "is_short",
        "is_error_page",
        "copies",
    ) == {
        "a": (True, False, 1),
        "b": (False, False, 1),
        "c": (False, True, 2),
        "d": (False, True, 2),
    }


def test_coverage_counts_hosts_case_insensitively(spark):
    urls = [
        "https://A.example/1",
        "http://a.example:80",
        "https://www.a.example?x",
        "no-host",
    ]
    history_df = make_df(SCRAPED_PAGES, [make_page(url, "text") for url in urls])
    assert values(corpus.check_coverage(history_df)) == [(4, 2, False)]
    assert values(
        corpus.check_coverage(history_df, min_pages=4, min_sites=2), "passed"
    ) == [True]


def test_reverted_content_creates_new_version(spark):
    texts = ["old", "old", "newer", "old"]
    history_df = make_df(
        SCRAPED_PAGES, [make_page("a", text, n) for n, text in enumerate(texts)] * 2
    )
    assert values(corpus.page_versions(history_df).drop("url")) == [
        (1, timestamp_for_day(0), timestamp_for_day(2), 2, 3),
        (2, timestamp_for_day(2), timestamp_for_day(3), 1, 5),
        (3, timestamp_for_day(3), None, 1, 3),
    ]


def test_page_versions_break_timestamp_ties_by_max_content(spark):
    scrapes = [make_page("a", text) for text in ("apple", "zinc", "mango")] + [
        make_page("a", "zinc", 1)
    ]
    versions_df = corpus.page_versions(make_df(SCRAPED_PAGES, scrapes))
    assert values(versions_df, "version", "scrapes", "chars") == [(1, 2, 4)]


def test_front_matter_is_parsed_only_between_delimiters(spark):
    pages_df = make_wiki_pages_df(
        full="---\r\ntitle:  Peak \r\nsources:\r\n  - b.md\r\n- a.md\r\ntags:\r\n  - t\r\n"
        "updated: 2026-01-31\r\n---\r\nsources:\r\n  - later.md",
        sparse="---\ntitle:\nupdated: 2026-02-30\n---",
        unclosed="---\ntitle: Peak\nsources:\n  - a.md\n",
    )
    assert values(wiki.parse_front_matter(pages_df)) == [
        ("full", True, "Peak", date(2026, 1, 31), ["b.md", "a.md"]),
        ("sparse", True, None, None, []),
        ("unclosed", False, None, None, []),
    ]


def test_citations_are_counted_and_audited(spark):
    citation_lines = "".join(
        f"  - {name}.md\n" for name in ("same", "same", "changed", "gone", "SAME")
    )
    pages_df = make_wiki_pages_df(
        dated=f"---\nsources:\n{citation_lines}updated: 2026-01-01\n---\n",
        undated="---\nsources:\n  - same.md\n---\n",
        bare="No front matter",
    )
    scrapes = [
        make_page("same", "x", 0.9),
        make_page("same", "x", 5),
        make_page("changed", "y", 1),
        make_page("gone", "not found"),
    ]
    history_df = make_df(SCRAPED_PAGES, scrapes)
    check_df = wiki.citation_check(pages_df, current(*scrapes))
    assert values(check_df) == [
        ("bare", 0, 0, 0, False),
        ("dated", 4, 3, 1, True),
        ("undated", 1, 1, 0, False),
    ]
    audit_df = wiki.source_audit(
        pages_df, current(*scrapes), corpus.page_versions(history_df)
    )
    assert values(audit_df, "wiki_path", "source_file", "status") == [
        ("dated", "SAME.md", "missing"),
        ("dated", "changed.md", "stale"),
        ("dated", "gone.md", "error_page"),
        ("dated", "same.md", "current"),
        ("undated", "same.md", "undated"),
    ]
