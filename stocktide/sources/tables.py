"""Definitions of all tables that jobs read or publish. Schemas are declared, never inferred."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Partition:
    """A partition column derived in SQL, since raw text is not low-cardinality or path-safe."""

    name: str
    sql: str


@dataclass(frozen=True)
class Table:
    """A named Parquet table.

    `key` is the upsert key: new rows replace all existing rows with the same key. A table without
    a key is append-only. Key columns are never null.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition: Partition | None = None

    @property
    def stored_schema(self) -> str:
        """The schema including the partition column, if any."""
        return (
            f"{self.schema}, {self.partition.name} string"
            if self.partition
            else self.schema
        )


# Input tables, as delivered by the fetchers and the dashboard.

OBSERVATIONS = Table(
    "retail_observations",
    "cell_value string, error_data string, time_slot_id string, seasonally_adj string, "
    "category_code string, data_type_code string, geo_level string, _loaded_at timestamp_ntz",
)
PAYLOADS = Table(
    "feed_payloads",
    "payload_id bigint, geo_level string, fetched_at timestamp_ntz, http_status int, body string",
)
AREAS = Table(
    "market_areas", "geo_level string, area_name string, parent_region string"
)
REQUESTS = Table(
    "dashboard_requests",
    "request_id bigint, requested_at timestamp_ntz, geo_level string, "
    "category_codes array<string>, year_min int, year_max int",
)
TARGETS = Table("scrape_targets", "url string, source_name string")
FETCHES = Table(
    "fetch_results",
    "fetch_id bigint, run_date date, url string, fetched_at timestamp_ntz, markdown string, "
    "content string, error string",
)
SCRAPED_PAGES = Table(
    "page_history",
    "url string, source_name string, content string, scraped_at timestamp_ntz, "
    "_loaded_at timestamp_ntz",
)
HTML_PAGES = Table("pages", "page_id bigint, url string, html string")
WIKI_PAGES = Table("wiki_pages", "wiki_path string, body string")
QUESTIONS = Table("kb_questions", "question_id bigint, question string")

INPUT_TABLES = (
    OBSERVATIONS,
    PAYLOADS,
    AREAS,
    REQUESTS,
    TARGETS,
    FETCHES,
    SCRAPED_PAGES,
    HTML_PAGES,
    WIKI_PAGES,
    QUESTIONS,
)

# Warehouse: landing tables.

RAW_OBSERVATIONS = Table("raw_observations", OBSERVATIONS.schema, key=("geo_level",))
RESPONSE_LOG = Table(
    "response_log",
    "payload_id bigint, geo_level string, fetched_at timestamp_ntz, status string, "
    "records bigint, short_records bigint, long_records bigint",
    key=("payload_id",),
)
LOADED_SNAPSHOTS = Table(
    "loaded_snapshots",
    "geo_level string, fetched_at timestamp_ntz, payload_id bigint, records bigint",
    key=("geo_level",),
)

# Warehouse: marts and data quality checks.

# Zero-copy snapshot of the raw table as of the last mart build.
MART_INPUT = Table("mart_input", RAW_OBSERVATIONS.schema, RAW_OBSERVATIONS.key)
DIM_DATE = Table(
    "dim_date", "period string, year int, month int, quarter int, season string"
)
DIM_CATEGORY = Table("dim_category", "category_code string, category_name string")
DIM_REGION = Table(
    "dim_region", "region_code string, region_name string, region_type string"
)
FACT_SALES = Table(
    "fact_sales",
    "period string, category_code string, data_type_code string, seasonally_adj string, "
    "region_code string, sales_millions double, month_over_month_pct double, "
    "year_over_year_pct double",
    key=("region_code",),
    partition=Partition("measure", "if(data_type_code = 'SM', 'SM', 'other')"),
)
# Per-area value counts for the staging and fact columns covered by quality checks.
MART_COUNTS = Table(
    "mart_counts",
    "region_code string, model string, column_name string, value string, row_count bigint",
    key=("region_code",),
)
# Zero-copy snapshot of `MART_COUNTS` as of the last quality check run.
CHECKED_COUNTS = Table("checked_counts", MART_COUNTS.schema, MART_COUNTS.key)
QUALITY_REPORT = Table(
    "quality_report",
    "model string, column_name string, check_name string, failures bigint, passed boolean",
)
REFRESH_LOG = Table(
    "refresh_log",
    "table_name string, row_count bigint, checks_run int, checks_failed int, failures bigint, "
    "run_passed boolean, finished_at timestamp_ntz",
)

# Warehouse: pages and the knowledge base.

FETCH_LOG = Table(
    "fetch_log",
    "fetch_id bigint, run_date date, url string, source_name string, fetched_at timestamp_ntz, "
    "outcome string, chars int",
    key=("fetch_id",),
)
HTML_LOADS = Table(
    "html_loads", "load_no bigint, digest string, started_at timestamp_ntz"
)
PAGE_HISTORY = Table("page_history", f"fetch_id bigint, {SCRAPED_PAGES.schema}")
CORPUS = Table(
    "corpus",
    "slug string, url string, source_name string, content string, scraped_at timestamp_ntz",
    key=("slug",),
)
KNOWLEDGE_INDEX = Table(
    "knowledge_index",
    "section string, file_name string, url string, source_name string, heading string, chars int",
)
INDEX_SUMMARIES = Table(
    "index_summaries", "section string, file_name string, url string, summary string"
)
PENDING_TOPICS = Table("unwritten_topics", "wiki_path string")
TOPIC_PAGES = Table(
    "topic_pages",
    "wiki_path string, title string, summary string, sources array<string>, updated date, "
    "body string",
)

# Warehouse: inventory planning.

INVENTORY_PLAN = Table(
    "inventory_plan",
    "geo_level string, category_code string, month int, seasonal_index double, baseline double, "
    "planned_sales double, risk string, action string, order_by date, pull_receipts boolean",
)
ORDER_WINDOW = Table(
    "order_window",
    "geo_level string, category_code string, peak_month int, peak_avg double, peak_start date, "
    "order_from date, order_by date",
)
DEMAND_FORECAST = Table(
    "demand_forecast",
    "geo_level string, category_code string, period string, forecast double, actual double, "
    "last_year double",
)

# Warehouse: tables maintained by streaming jobs.

ACTION_CALENDAR = Table(
    "action_calendar",
    "geo_level string, month int, month_name string, row_count bigint, avg_sales double, "
    "action string",
    key=("geo_level", "month"),
)
UNDATED_ROWS = Table(
    "undated_rows", "geo_level string, row_count bigint", key=("geo_level",)
)
SALES_YEARS = Table(
    "sales_years",
    "geo_level string, category_code string, year int, sales array<double>, "
    "loaded_at array<timestamp_ntz>",
    key=("geo_level", "category_code"),
)
DOWNTURN_ALERTS = Table(
    "downturn_alerts",
    "geo_level string, category_code string, period string, yoy_pct double, "
    "prior_yoy_pct double, alert boolean",
    key=("geo_level", "category_code"),
)

# Maps each warehouse table that can be bootstrapped from existing data to its input table.
INPUT_TABLE_BY_TARGET = {RAW_OBSERVATIONS: OBSERVATIONS, PAGE_HISTORY: SCRAPED_PAGES}

WAREHOUSE_TABLES = (
    RAW_OBSERVATIONS,
    RESPONSE_LOG,
    LOADED_SNAPSHOTS,
    DIM_DATE,
    DIM_CATEGORY,
    DIM_REGION,
    FACT_SALES,
    MART_COUNTS,
    QUALITY_REPORT,
    REFRESH_LOG,
    FETCH_LOG,
    HTML_LOADS,
    PAGE_HISTORY,
    CORPUS,
    KNOWLEDGE_INDEX,
    INDEX_SUMMARIES,
    TOPIC_PAGES,
    PENDING_TOPICS,
    INVENTORY_PLAN,
    ORDER_WINDOW,
    DEMAND_FORECAST,
    ACTION_CALENDAR,
    UNDATED_ROWS,
    SALES_YEARS,
    DOWNTURN_ALERTS,
)
