"""Test helpers for building small inputs and collecting results as plain Python values."""

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stocktide.scaling.joins import BROADCAST_BYTES_SETTING
from stocktide.sources.tables import Table

HEADER = [
    "cell_value",
    "time_slot_id",
    "seasonally_adj",
    "category_code",
    "data_type_code",
    "time",
]

# A year with a January trough and a December peak. Its mean is 100.
SEASONAL_MONTHLY_SALES = [40, 60, 90, 90, 90, 90, 90, 90, 90, 100, 130, 240]

NO_BROADCAST_CONF = {
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def timestamp_for_day(day_offset: float) -> datetime:
    """Return the timestamp `day_offset` days after the test base date, 2026-01-01."""
    return datetime(2026, 1, 1) + timedelta(days=day_offset)


def cell(value: object, period: str | None = "2024-01", **changes: object) -> dict:
    """Build a raw observation, defaulting to national unadjusted clothing sales."""
    return {
        "cell_value": None if value is None else str(value),
        "time_slot_id": period,
        "seasonally_adj": "no",
        "category_code": "448",
        "data_type_code": "SM",
        "geo_level": "US",
        "_loaded_at": timestamp_for_day(0),
        **changes,
    }


def make_monthly_observations(
    values: Iterable[object], start_year: int = 2023, **changes: object
) -> list[dict]:
    """Build observations for consecutive months, starting in January of `start_year`."""
    return [
        cell(value, f"{start_year + i // 12}-{i % 12 + 1:02d}", **changes)
        for i, value in enumerate(values)
    ]


def make_payload(
    payload_id: int, body: object, area: str = "US", **changes: object
) -> dict:
    """Build an API response fetched on day `payload_id`. A list body is serialized as JSON."""
    return {
        "payload_id": payload_id,
        "geo_level": area,
        "fetched_at": timestamp_for_day(payload_id),
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, list) else body,
        **changes,
    }


def make_sales_payload(
    payload_id: int, area: str, values: Sequence[object], category: str = "448"
) -> dict:
    """Build a valid API response with sales for consecutive months, starting in January 2024."""
    records = [
        [row["cell_value"], "0", "no", category, "SM", row["time_slot_id"]]
        for row in make_monthly_observations(values, 2024)
    ]
    return make_payload(payload_id, [HEADER, *records], area)


def make_page(
    url: str, content: str, scraped_day: float = 0, source: str = "daily"
) -> dict:
    """Build a page history row."""
    timestamps = {
        "scraped_at": timestamp_for_day(scraped_day),
        "_loaded_at": timestamp_for_day(scraped_day),
    }
    return {"url": url, "source_name": source, "content": content, **timestamps}


def make_fetch_result(
    fetch_id: int, url: str, markdown: str | None = None, **changes: object
) -> dict:
    """Build a scraper result fetched on day `fetch_id`."""
    time_fields = {
        "run_date": date(2026, 1, 1),
        "fetched_at": timestamp_for_day(fetch_id),
    }
    return {
        "fetch_id": fetch_id,
        "url": url,
        "markdown": markdown,
        **time_fields,
        **changes,
    }


def make_scrape_targets(*urls: str, source: str = "daily") -> list[dict]:
    """Build one scrape target row per URL."""
    return [{"url": url, "source_name": source} for url in urls]


def make_df(table: Table, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the table's schema. Columns missing from a row are null."""
    return SparkSession.active().createDataFrame(
        _to_arrow_table(table, rows), table.schema
    )


def append_input_file(data_dir: Path, table: Table, rows: Iterable[Mapping]) -> None:
    """Write the rows to a new Parquet file in the table's input directory."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the columns as sorted tuples, nulls first. A single column yields scalars."""
    columns = columns or tuple(df.columns)
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect the columns into a dict of tuples by a unique key. A single column yields scalars."""
    rows = values(df, key, *columns)
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[set[str], int]]:
    """Execute the query and return the column names and written record count of each shuffle."""
    df.collect()
    shuffle_metrics = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            shuffle_metrics.append((set(node.schema().fieldNames()), records_written))
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
    return shuffle_metrics


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(table.schema))
    )
