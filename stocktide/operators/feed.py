"""Validate and parse API responses, and detect changes between fetches.

A response is a JSON array of arrays, the first being the header, and holds the full history of
one area. It may be delivered more than once; rows with the same `payload_id` are duplicates.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.arithmetic import growth
from stocktide.functions.cells import figure
from stocktide.functions.measures import SALES, Measure
from stocktide.functions.periods import has_period, month_index, real_month_index
from stocktide.scaling.joins import lookup_join, prefilter
from stocktide.scaling.windows import Groups, repartition_for_sort, merge_wide_rows
from stocktide.sources.scratch import materialize

# Header names: the fields loaded into the raw table, the authoritative period field, and the
# fields in which the API echoes the requested area.
RECORD_FIELDS = (
    "cell_value",
    "error_data",
    "time_slot_id",
    "seasonally_adj",
    "category_code",
    "data_type_code",
)
PERIOD_FIELD = "time"
AREA_FIELDS = ("us", "market")

STATUS_OK = "ok"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CELL_KEY = ("period", "category_code", "data_type_code", "seasonally_adj")


def response_statuses(payloads: DataFrame) -> DataFrame:
    """Return each response's status ('http_error', 'invalid', 'empty', 'ok') and record counts."""
    arrays = F.col("arrays")
    header_size = F.size(arrays[0])
    status = (
        F.when(~_is_http_success(), "http_error")
        .when(arrays.isNull(), "invalid")
        .when(F.size(arrays) == 1, "empty")
        .otherwise(STATUS_OK)
    )
    counts = {
        "records": F.array_size(arrays) - 1,
        "short_records": F.array_size(
            F.filter(arrays, lambda row: F.size(row) < header_size)
        ),
        "long_records": F.array_size(
            F.filter(arrays, lambda row: F.size(row) > header_size)
        ),
    }
    return (
        _parse_payloads(payloads)
        .select(
            "payload_id",
            "geo_level",
            "fetched_at",
            status.alias("status"),
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
        )
        .distinct()
    )


def latest_snapshots(statuses: DataFrame) -> DataFrame:
    """Return the latest 'ok' response per area, ordered by `fetched_at`, then `payload_id`."""
    return (
        statuses.filter(F.col("status") == STATUS_OK)
        .groupBy("geo_level")
        .agg(F.max(F.struct("fetched_at", "payload_id", "records")).alias("newest"))
        .select("geo_level", "newest.*")
    )


def filter_newer_snapshots(incoming: DataFrame, loaded: DataFrame) -> DataFrame:
    """Keep incoming snapshots whose area has no loaded snapshot or an older one."""
    recency = F.struct("fetched_at", "payload_id")
    return (
        incoming.join(
            loaded.select("geo_level", recency.alias("loaded")), "geo_level", "left"
        )
        .filter(F.col("loaded").isNull() | (recency > F.col("loaded")))
        .drop("loaded")
    )


def validate_responses(payloads: DataFrame) -> DataFrame:
    """Return `response_statuses` with `is_current` flagging each area's latest 'ok' response."""
    statuses = materialize(response_statuses(payloads))
    current = latest_snapshots(statuses).select(
        "payload_id", F.lit(True).alias("is_current")
    )
    flagged = statuses.join(current, "payload_id", "left").fillna({"is_current": False})
    return flagged.drop("fetched_at")


def freshness(statuses: DataFrame) -> DataFrame:
    """Report each area's latest 'ok' fetch time and the number of responses rejected since.

    A load silently keeps existing rows after a bad response; `days_behind` measures their staleness.
    """
    recency = F.struct("fetched_at", "payload_id")
    latest = latest_snapshots(statuses).select("geo_level", recency.alias("newest"))
    last_fetched = F.max("fetched_at")
    last_usable = F.max("newest.fetched_at")
    return (
        lookup_join(statuses, latest, ["geo_level"])
        .groupBy("geo_level")
        .agg(
            F.count("*").alias("responses"),
            last_fetched.alias("last_fetched"),
            last_usable.alias("last_usable"),
            F.count_if(F.isnull("newest") | (recency > F.col("newest"))).alias(
                "refused_since"
            ),
            F.date_diff(last_fetched, last_usable).alias("days_behind"),
        )
    )


def decode_records(payloads: DataFrame) -> DataFrame:
    """Parse valid responses into one row per record, with `RECORD_FIELDS` as columns."""
    records = _explode_records(_deduplicate_successful_responses(payloads))
    return records.select("payload_id", "record_no", "geo_level", *RECORD_FIELDS)


def snapshot_records(payloads: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Parse only the responses listed in `snapshots` into the raw observation schema."""
    candidates = prefilter(
        payloads.filter(_is_http_success()), snapshots.select("payload_id")
    )
    num_records = snapshots.agg(F.sum("records")).first()[0] or 0
    deduped = merge_wide_rows(
        candidates, "payload_id", _deduplicate_successful_responses, num_records
    )
    selected = deduped.join(snapshots, "payload_id", "left_semi")
    return _explode_records(selected).select(*RECORD_FIELDS, "geo_level")


def header_drift(payloads: DataFrame) -> DataFrame:
    """Report schema drift by comparing each distinct response header with the expected fields."""
    headers = (
        _parse_payloads(payloads)
        .filter(F.col("arrays").isNotNull())
        .select(
            "payload_id", "geo_level", "fetched_at", F.col("arrays")[0].alias("names")
        )
        .distinct()
    )
    names = F.min("names")
    expected = F.lit([*RECORD_FIELDS, PERIOD_FIELD])
    known = F.concat(expected, F.lit(list(AREA_FIELDS)))
    return headers.groupBy(F.array_join("names", ",").alias("header")).agg(
        F.count("*").alias("payloads"),
        F.count_distinct("geo_level").alias("areas"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.array_join(F.sort_array(F.array_except(expected, names)), ",").alias(
            "missing_fields"
        ),
        F.array_join(F.sort_array(F.array_except(names, known)), ",").alias(
            "extra_fields"
        ),
        (F.size(F.array_distinct(names)) < F.size(names)).alias("has_repeat"),
    )


def revisions(payloads: DataFrame) -> DataFrame:
    """Return the cells added, revised or removed between an area's consecutive 'ok' responses."""
    ok_statuses = materialize(
        response_statuses(payloads).filter(F.col("status") == STATUS_OK)
    )
    # A response is compared at most twice: with the previous response and with the next.
    max_compared_records = 2 * (ok_statuses.agg(F.sum("records")).first()[0] or 0)
    # Shuffle the bodies rather than the exploded records, which are several times larger. Each
    # comparison then runs in a single task and covers at most two responses.
    paired = _deduplicate_successful_responses(payloads).join(
        _comparison_pairs(ok_statuses), "payload_id"
    )
    cells = (
        _explode_records(
            repartition_for_sort(paired, ["comparison"], max_compared_records)
        )
        .withColumnRenamed("time_slot_id", "period")
        .dropna(subset=_CELL_KEY)
        .filter(has_period(F.col("period")))
    )
    old_record_no = F.when(~F.col("is_later"), F.col("record_no"))
    new_record_no = F.when(F.col("is_later"), F.col("record_no"))
    old_value = F.max_by("cell_value", old_record_no)
    new_value = F.max_by("cell_value", new_record_no)
    change = (
        F.when(F.count(old_record_no) == 0, "added")
        .when(F.count(new_record_no) == 0, "removed")
        .when(~old_value.eqNullSafe(new_value), "revised")
    )
    # Aggregating strings requires a sort; a hash as the first grouping key makes it cheap.
    return (
        cells.withColumn("cell_hash", F.xxhash64("comparison", *_CELL_KEY))
        .groupBy(
            "cell_hash", "comparison", *_CELL_KEY, "geo_level", "previous_payload_id"
        )
        .agg(
            change.alias("change"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
        )
        .filter(F.col("change").isNotNull())
        .withColumnRenamed("comparison", "payload_id")
        .drop("cell_hash")
    )


def revision_profile(payloads: DataFrame, measure: Measure = SALES) -> DataFrame:
    """Summarize relative `revisions` to positive values by their age in months at fetch time.

    This shows how long a month's value takes to become stable enough for planning.
    """
    fetch_month = month_index(F.year("fetched_at"), F.month("fetched_at"))
    relative_change = growth(figure(F.col("new_value")), figure(F.col("old_value")))
    return (
        revisions(payloads)
        .filter(measure.matches() & relative_change.isNotNull())
        .join(payloads.select("payload_id", "fetched_at").distinct(), "payload_id")
        .groupBy((fetch_month - real_month_index(F.col("period"))).alias("months_old"))
        .agg(
            F.count("*").alias("revisions"),
            F.count_if(relative_change > 0).alias("upward"),
            F.avg(relative_change).alias("mean_shift"),
            F.avg(F.abs(relative_change)).alias("mean_size"),
            F.max(F.abs(relative_change)).alias("max_size"),
        )
        .dropna(subset="months_old")
    )


def _comparison_pairs(ok_statuses: DataFrame) -> DataFrame:
    """Pair each 'ok' response with its predecessor, if any, and emit one row per side."""
    pairs = Groups.measure(ok_statuses, ["geo_level"]).with_lags(
        ok_statuses,
        ["fetched_at", "payload_id"],
        {"previous_payload_id": ("payload_id", 1)},
    )
    return (
        pairs.filter(F.col("previous_payload_id").isNotNull())
        .select(F.col("payload_id").alias("comparison"), "previous_payload_id")
        .withColumn(
            "payload_id", F.explode(F.array("previous_payload_id", "comparison"))
        )
        .withColumn("is_later", F.col("payload_id") == F.col("comparison"))
    )


def _is_http_success() -> Column:
    return F.col("http_status").isNotNull() & (F.col("http_status") < 400)


def _deduplicate_successful_responses(payloads: DataFrame) -> DataFrame:
    """Deduplicate successful responses. Partial aggregation merges duplicates before the shuffle."""
    return payloads.filter(_is_http_success()).dropDuplicates(["payload_id"])


def _parse_payloads(payloads: DataFrame) -> DataFrame:
    """Replace `body` with the parsed `arrays`, which is null for a failed or invalid response."""
    # from_json ignores anything after the first value. To detect trailing content, wrap the body
    # in an array whose only other element must be a random sentinel.
    sentinel = uuid.uuid4().hex
    wrapped = F.when(
        _is_http_success(), F.concat(F.lit("["), "body", F.lit(f',[["{sentinel}"]]]'))
    )
    parsed = F.from_json(wrapped, "array<array<array<string>>>", _STRICT_JSON_OPTIONS)
    arrays = F.get("parts", 0)
    is_valid = (
        (F.size("parts") == 2)
        & (F.get("parts", 1) == F.array(F.array(F.lit(sentinel))))
        & (F.size(arrays) > 0)
        & F.forall(arrays, lambda row: row.isNotNull())
    )
    # The explode stops the optimizer from inlining the parse into every downstream filter.
    return (
        payloads.withColumn("parts", F.explode_outer(F.array(parsed)))
        .withColumn("arrays", F.when(is_valid, arrays))
        .drop("body", "parts")
    )


def _explode_records(payloads: DataFrame) -> DataFrame:
    """Return one row per record, with `record_no`, `RECORD_FIELDS` and the response metadata."""
    records = (
        _parse_payloads(payloads)
        .withColumn("layouts", _field_positions(F.col("arrays")))
        .select("*", F.posexplode_outer("arrays").alias("record_no", "record"))
        .filter(F.col("record_no") > 0)
    )
    layout = F.col("layouts")[F.size("record")]
    fields = {field: F.get("record", layout[field]) for field in RECORD_FIELDS}
    period = F.nullif(F.get("record", layout[PERIOD_FIELD]), F.lit(""))
    fields["time_slot_id"] = F.coalesce(period, fields["time_slot_id"])
    return records.withColumns(fields).drop("arrays", "layouts", "record")


def _field_positions(arrays: Column) -> Column:
    """Map each record length in a response to its field positions, with null for missing fields.

    Length matters because a duplicate header name resolves to its last position within the record.
    """

    def build_layout(length: Column) -> Column:
        names = F.slice(arrays[0], 1, length)

        def find_position(field: str) -> Column:
            from_end = F.array_position(F.reverse(names), field).cast("int")
            return F.when(from_end > 0, F.size(names) - from_end).alias(field)

        return F.struct(*map(find_position, (*RECORD_FIELDS, PERIOD_FIELD)))

    lengths = F.array_distinct(F.transform(arrays, lambda record: F.size(record)))
    return F.map_from_arrays(lengths, F.transform(lengths, build_layout))
