"""Tests for the batch jobs: persisted output, state after a failure, and idempotent reruns.

The malformed responses and pages are synthetic test data.
"""

import pytest
from pyspark.errors import PySparkException

from stocktide.operators.checks import compute_value_counts
from stocktide.operators.slices import Selection
from stocktide.plans import buying, landing, marts, monthly, pages
from stocktide.sources.tables import (
    AREAS,
    CORPUS,
    DIM_CATEGORY,
    DIM_DATE,
    FACT_SALES,
    FETCH_LOG,
    FETCHES,
    HTML_PAGES,
    INVENTORY_PLAN,
    KNOWLEDGE_INDEX,
    MART_COUNTS,
    PAGE_HISTORY,
    PAYLOADS,
    QUALITY_REPORT,
    RAW_OBSERVATIONS,
    REFRESH_LOG,
    RESPONSE_LOG,
    SCRAPED_PAGES,
    TARGETS,
    WIKI_PAGES,
)
from stocktide.sources.warehouse import Transaction
from tests.building import (
    HEADER,
    cell,
    make_fetch_result,
    make_df,
    collect_by_key,
    append_input_file,
    make_page,
    make_payload,
    make_sales_payload,
    make_scrape_targets,
    values,
)
from tests.comparing import assert_same_rows

MALFORMED_PAYLOAD = make_payload(9, [HEADER, ["1", "0", "no", "448", "SM", "2024-Q1"]])


def responses(*rows):
    return make_df(PAYLOADS, rows)


def read_raw_cells(warehouse):
    return values(warehouse.read(RAW_OBSERVATIONS), "geo_level", "cell_value")


def stop(*_):
    raise InterruptedError


def test_full_load_overwrites_table_and_reports_rejected_payloads(warehouse):
    landing.load_feed(warehouse, responses(make_sales_payload(1, "old", [1])))
    payloads_df = responses(
        make_sales_payload(2, "US", [1]),
        make_sales_payload(3, "US", [5, 6]),
        make_payload(4, "<html>"),
    )
    for _ in range(2):
        result = landing.load_feed(warehouse, payloads_df)
        assert (result.rows_loaded, result.refused) == (2, {"invalid": 1})
        assert read_raw_cells(warehouse) == [("US", "5"), ("US", "6")]
    assert warehouse.read(RAW_OBSERVATIONS).filter("_loaded_at IS NULL").isEmpty()
    assert values(warehouse.read(RESPONSE_LOG), "payload_id") == [1, 2, 3, 4]


def test_load_without_valid_payloads_preserves_existing_rows(warehouse):
    landing.load_feed(warehouse, responses(make_sales_payload(1, "US", [1])))
    result = landing.load_feed(
        warehouse,
        responses(make_payload(2, [HEADER]), make_payload(3, "", http_status=503)),
    )
    assert (result.rows_loaded, result.refused) == (0, {"empty": 1, "http_error": 1})
    assert read_raw_cells(warehouse) == [("US", "1")]


def test_reload_processes_each_area_independently(warehouse):
    areas = ("replaced", "current", "refused", "untouched")
    landing.load_feed(
        warehouse,
        responses(
            *(make_sales_payload(n + 5, area, [1, 2]) for n, area in enumerate(areas))
        ),
    )
    previous_snapshot = warehouse.current()
    payloads_df = responses(
        make_sales_payload(10, "replaced", [9]),
        make_payload(11, "[]", "replaced"),
        make_sales_payload(1, "current", [9]),
        make_payload(12, "[]", "refused"),
        make_sales_payload(13, "added", [9]),
    )
    report_df = landing.area_report(
        landing.reload_feed(warehouse, payloads_df),
        previous_snapshot,
        warehouse.current(),
    )
    assert values(report_df) == [
        ("added", "added", 13, 0, 1, "2024-01"),
        ("current", "current", None, 2, 2, "2024-02"),
        ("refused", "refused", None, 2, 2, "2024-02"),
        ("replaced", "replaced", 10, 2, 1, "2024-01"),
        ("untouched", "untouched", None, 2, 2, "2024-02"),
    ]
    reloaded_df = warehouse.read(RAW_OBSERVATIONS).join(
        previous_snapshot.read(RAW_OBSERVATIONS), "_loaded_at", "left_anti"
    )
    assert values(reloaded_df, "geo_level") == ["added", "replaced"]


def test_failed_build_preserves_previous_marts(warehouse):
    landing.load_feed(warehouse, responses(make_sales_payload(1, "US", [1, 2])))
    marts.build_marts(warehouse)
    assert warehouse.spark.table(marts.STAGING_VIEW).count() == 2
    landing.load_feed(warehouse, responses(MALFORMED_PAYLOAD))
    with pytest.raises(PySparkException, match="Unreadable period"):
        marts.build_marts(warehouse)
    assert values(marts.read_star(warehouse.current()), "month", "region_name") == [
        (1, "United States"),
        (2, "United States"),
    ]


def test_incremental_refresh_matches_rebuild_and_writes_only_changed_areas(warehouse):
    marts.refresh_marts(
        warehouse,
        responses(
            make_sales_payload(1, "US", [1, 2]),
            make_sales_payload(2, "east", [1, 2, 3], "722"),
        ),
    )
    (initial_fact_dir,) = warehouse.current().folders[FACT_SALES.name]
    with pytest.raises(PySparkException, match="Unreadable period"):
        marts.refresh_marts(warehouse, responses(MALFORMED_PAYLOAD))
    assert warehouse.read(FACT_SALES).count() == len(read_raw_cells(warehouse)) == 5

    for _ in range(2):
        marts.refresh_marts(
            warehouse,
            responses(
                make_sales_payload(3, "east", [4, 8]),
                make_sales_payload(4, "west", [1]),
            ),
        )
    refreshed_snapshot = warehouse.current()
    assert refreshed_snapshot.folders[FACT_SALES.name][:-1] == [initial_fact_dir]
    assert values(refreshed_snapshot.read(DIM_CATEGORY), "category_code") == ["448"]
    marts.build_marts(warehouse)
    for table in (FACT_SALES, DIM_DATE, DIM_CATEGORY):
        assert_same_rows(refreshed_snapshot.read(table), warehouse.read(table))


def test_fact_and_staging_counts_use_single_fact_scan(warehouse, monkeypatch):
    # The incomplete and malformed cells are synthetic test data.
    edge_case_rows = [
        cell(1),
        cell(1),
        cell("z", category_code=None),
        cell("", ""),
        cell(2, None),
        cell(None),
    ]
    rows_to_reload = [cell(3, geo_level="east"), cell(4, geo_level="west")]
    with warehouse.publish() as txn:
        txn.replace(
            RAW_OBSERVATIONS, make_df(RAW_OBSERVATIONS, edge_case_rows + rows_to_reload)
        )
    scan_counts = []
    original_write = Transaction._write

    def count_scans_and_write(txn, table, df):
        if table == MART_COUNTS:
            df.collect()
            plan = df._jdf.queryExecution().executedPlan().toString()
            scan_counts.append(plan.partition("Initial Plan")[0].count("FileScan"))
        return original_write(txn, table, df)

    monkeypatch.setattr(Transaction, "_write", count_scans_and_write)
    marts.build_marts(warehouse, strict_periods=False)
    payloads_df = responses(
        make_sales_payload(1, "east", [5, "z"], None),
        make_sales_payload(2, "west", ["(S)"]),
    )
    marts.refresh_marts(warehouse, payloads_df, strict_periods=False)
    snapshot = warehouse.current()
    models = {
        FACT_SALES.name: snapshot.read(FACT_SALES),
        marts.STAGING_VIEW: marts.staging(snapshot).withColumnRenamed(
            "geo_level", "region_code"
        ),
    }
    actual_df = snapshot.read(MART_COUNTS)
    expected_df = compute_value_counts(models, marts.MART_CHECKS, by=MART_COUNTS.key)
    assert_same_rows(actual_df, expected_df.select(*actual_df.columns))
    assert scan_counts == [1, 1]


def test_refresh_removes_fully_suppressed_area_from_marts(warehouse):
    initial_df = responses(
        make_sales_payload(1, "US", [1]), make_sales_payload(2, "east", [2], "722")
    )
    marts.refresh_marts(warehouse, initial_df)
    initial_fact_dirs = warehouse.current().folders[FACT_SALES.name]
    marts.refresh_marts(
        warehouse, responses(make_sales_payload(3, "east", ["(S)"], "722"))
    )
    assert warehouse.current().folders[FACT_SALES.name][:-1] == initial_fact_dirs
    assert values(warehouse.read(FACT_SALES), "region_code") == ["US"]
    assert values(warehouse.read(DIM_CATEGORY), "category_code") == ["448"]


def test_refresh_syncs_marts_after_raw_only_reload(warehouse):
    marts.refresh_marts(warehouse, responses(make_sales_payload(1, "US", [1])))
    landing.reload_feed(warehouse, responses(make_sales_payload(2, "US", [7])))
    marts.refresh_marts(warehouse, responses(make_sales_payload(2, "US", [7])))
    assert values(warehouse.read(FACT_SALES), "sales_millions") == [7]


def test_page_load_skips_invalid_and_duplicate_fetches(warehouse):
    targets_df = make_df(TARGETS, make_scrape_targets("a", "b"))
    initial_fetches = [
        make_fetch_result(1, "a", "first", content="ignored"),
        make_fetch_result(2, "b", "", content=" "),
        make_fetch_result(3, "a", "partial", error=""),
        make_fetch_result(4, "a"),
        make_fetch_result(5, "not a target", "text"),
    ]
    result = pages.load_pages(
        warehouse, make_df(FETCHES, initial_fetches * 2), targets_df
    )
    assert result == pages.PageLoadResult(
        attempted=4, failed=1, empty=1, loaded=2, appended=2
    )
    result = pages.load_pages(
        warehouse,
        make_df(FETCHES, [*initial_fetches, make_fetch_result(6, "a", "first")]),
        targets_df,
    )
    assert (result.loaded, result.appended) == (3, 1)
    assert collect_by_key(warehouse.read(PAGE_HISTORY), "fetch_id", "content") == {
        1: "first",
        2: " ",
        6: "first",
    }
    assert collect_by_key(warehouse.read(CORPUS), "slug", "content") == {
        "a": "first",
        "b": " ",
    }
    skipped_df = warehouse.read(FETCH_LOG).filter("outcome != 'loaded'")
    assert collect_by_key(skipped_df, "fetch_id", "outcome") == {
        3: "failed",
        4: "empty",
    }


def test_html_load_converts_to_markdown_and_is_idempotent(warehouse):
    html_pages = [
        ("a", "<h1>Title</h1>Text"),
        ("b", "<nav>only a menu</nav>"),
        (None, "no address"),
    ]
    rows = [
        {"page_id": n, "url": url, "html": html}
        for n, (url, html) in enumerate(html_pages)
    ]
    targets_df = make_df(TARGETS, make_scrape_targets("a", "b"))
    for expected_appended in (1, 0):
        result = pages.load_html_pages(warehouse, make_df(HTML_PAGES, rows), targets_df)
        assert (result.attempted, result.empty, result.appended) == (
            2,
            1,
            expected_appended,
        )
    assert collect_by_key(warehouse.read(CORPUS), "slug", "content") == {
        "a": "# Title\n\nText"
    }


def test_reverted_html_content_becomes_current_version(warehouse):
    for text, expected_appended in (("A", 1), ("B", 1), ("A", 1), ("A", 0)):
        html_df = make_df(
            HTML_PAGES, [{"page_id": 1, "url": "https://a.example", "html": text}]
        )
        assert pages.load_html_pages(warehouse, html_df).appended == expected_appended
        assert values(warehouse.read(CORPUS), "content") == [text]


def test_html_load_accepts_url_without_host_and_logs_null_url(warehouse):
    rows = [
        {"page_id": n, "url": url, "html": "text"}
        for n, url in enumerate(["a/b", None])
    ]
    result = pages.load_html_pages(warehouse, make_df(HTML_PAGES, rows))
    assert (result.attempted, result.loaded, result.failed) == (2, 1, 1)
    assert values(warehouse.read(CORPUS), "slug", "source_name") == [
        ("a_b", "unknown site")
    ]


def test_corpus_merge_breaks_timestamp_and_url_ties_by_content(warehouse):
    for incoming, expected in (("m", "m"), ("a", "m"), ("z", "z")):
        pages.merge_corpus(
            warehouse, make_df(SCRAPED_PAGES, [make_page("a", incoming, 5)])
        )
        assert values(warehouse.read(CORPUS), "content") == [expected]


def test_replan_uses_reloaded_sales_within_selection(warehouse):
    category_by_area = {"kept": "448", "revised": "448", "unselected": "722"}
    initial_payloads = (
        make_sales_payload(n, area, [10] * 12, category_by_area[area])
        for n, area in enumerate(category_by_area)
    )
    landing.load_feed(warehouse, responses(*initial_payloads))
    payloads_df = responses(
        make_sales_payload(5, "revised", [10] * 10 + [21]),
        make_sales_payload(6, "new", [5] * 24),
    )
    plan = buying.replan(warehouse, payloads_df, 2026, Selection(["448"], 2024, 2025))
    assert values(plan.plan_changes.groupBy("geo_level", "change").count()) == [
        ("kept", "kept", 12),
        ("new", "added", 12),
        ("revised", "removed", 1),
        ("revised", "replanned", 11),
    ]
    assert collect_by_key(plan.order_window, "geo_level", "peak_month")["revised"] == 11
    assert set(values(plan.demand_forecast, "geo_level", "forecast")) == {("new", 5)}
    assert warehouse.read(INVENTORY_PLAN).count() == 35


def test_late_arriving_page_does_not_overwrite_newer_version(warehouse):
    pages.merge_corpus(
        warehouse,
        make_df(
            SCRAPED_PAGES, [make_page("a", "stored", 5), make_page("b", "stored", 5)]
        ),
    )
    for _ in range(2):
        pages.merge_corpus(
            warehouse,
            make_df(
                SCRAPED_PAGES, [make_page("a", "late", 4), make_page("b", "new", 6)]
            ),
        )
        assert collect_by_key(warehouse.read(CORPUS), "slug", "content") == {
            "a": "stored",
            "b": "new",
        }


def test_knowledge_base_rebuild_removes_stale_entries(warehouse):
    for name in ("old", "new"):
        with warehouse.publish() as txn:
            txn.replace(
                PAGE_HISTORY,
                make_df(PAGE_HISTORY, [make_page(name, f"#no\n## {name} \r\n")]),
            )
        pages.build_knowledge_base(
            warehouse, make_df(WIKI_PAGES, [{"wiki_path": name, "body": "🧵"}])
        )
    assert values(warehouse.read(CORPUS), "slug") == ["new"]
    assert values(
        warehouse.read(KNOWLEDGE_INDEX), "section", "file_name", "heading", "chars"
    ) == [
        ("raw", "new.md", "new", 13),
        ("wiki", "new", None, 1),
    ]


def test_interrupted_monthly_refresh_completes_on_restart(
    warehouse, tmp_path, monkeypatch
):
    append_input_file(
        tmp_path, PAYLOADS, [make_sales_payload(1, "US", [1, "n/a", "(S)"])]
    )
    append_input_file(tmp_path, AREAS, [{"geo_level": "east"}])
    append_input_file(tmp_path, TARGETS, make_scrape_targets("a"))
    append_input_file(
        tmp_path,
        FETCHES,
        [make_fetch_result(1, "a", "one"), make_fetch_result(2, "a", "two")],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(marts, "fact_sales", stop)
        monthly.monthly_refresh(warehouse, str(tmp_path))
    interrupted_snapshot = warehouse.current()
    assert interrupted_snapshot.holds(PAGE_HISTORY)
    assert not interrupted_snapshot.holds(DIM_DATE) and not interrupted_snapshot.holds(
        QUALITY_REPORT
    )

    result = monthly.monthly_refresh(warehouse, str(tmp_path))
    assert collect_by_key(
        result.report, "table_name", "row_count", "checks_run", "checks_failed"
    ) == {
        "raw_observations": (3, 0, 0),
        "page_history": (2, 0, 0),
        "corpus": (1, 0, 0),
        "staging": (2, 3, 1),
        "dim_date": (2, 2, 0),
        "dim_category": (1, 2, 0),
        "dim_region": (2, 2, 0),
        "fact_sales": (2, 5, 1),
    }
    assert not result.passed
    assert values(warehouse.read(REFRESH_LOG), "run_passed") == [False] * 8
