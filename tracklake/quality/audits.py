"""Data quality audits of the raw tables and join coverage between staging models."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, percentile

from tracklake.functions import json_values
from tracklake.models.staging import parse_records, with_record_id
from tracklake.operators.frames import derive, union_by_name, summarise
from tracklake.operators.joins import skew_safe_join
from tracklake.quality.suite import TRACK_HAS_ARTIST
from tracklake.records import Entity
from tracklake.scratch import checkpoint, materialise

RawTables = Mapping[Entity, DataFrame]

_STRICT_TYPES = ("bigint", "double", "boolean", "date")


def _audit_each_entity(
    raw: RawTables, audit_fn: Callable[[DataFrame, Entity], DataFrame]
) -> DataFrame:
    return union_by_name(
        derive(audit_fn(rows, entity), entity=f"'{entity.name}'")
        for entity, rows in raw.items()
    )


def day_summary(raw: RawTables) -> DataFrame:
    """Return the row count, distinct id count and last load time per entity and non-empty day."""
    return summarise(
        _audit_each_entity(raw, with_record_id),
        ["entity", "run_date"],
        row_count="count(*)",
        id_count="count(DISTINCT record_id)",
        last_loaded_at="max(loaded_at)",
    )


def load_calendar(raw: RawTables) -> DataFrame:
    """Report load status and late-arriving rows for every day from the first to last run date."""
    entity_names = [entity.name for entity in raw]
    daily_loads = summarise(
        _audit_each_entity(raw, lambda rows, _: rows.select("run_date", "loaded_at")),
        ["run_date"],
        **{name: f"count_if(entity = '{name}')" for name in entity_names},
        late_rows="count_if(cast(loaded_at AS date) > run_date)",
        last_loaded_at="max(loaded_at)",
    )
    calendar = daily_loads.selectExpr(
        "explode(sequence(min(run_date), max(run_date))) AS run_date"
    )
    counts_expr = f"array({', '.join(entity_names)})"
    status_expr = (
        f"CASE WHEN array_max({counts_expr}) = 0 THEN 'missing' "
        f"WHEN array_min({counts_expr}) > 0 THEN 'complete' ELSE 'incomplete' END"
    )
    days = calendar.join(daily_loads, "run_date", "left").fillna(0)
    return days.selectExpr(
        "run_date",
        *entity_names,
        f"{status_expr} AS status",
        "late_rows",
        "last_loaded_at",
    )


def volume_anomalies(
    raw: RawTables, lookback_days: int = 7, factor: float = 2
) -> DataFrame:
    """Find days when a source's row count deviates from its baseline by over ``factor`` times.

    The baseline is the median of the previous ``lookback_days`` calendar days, counting empty days
    as 0. This detects a missing provider even when other providers loaded data that day.
    """
    series_key = ["entity", "source"]
    records = _audit_each_entity(
        raw, lambda rows, entity: parse_records(rows, entity, ["source"])
    )
    # After aggregation each series has one row per day, so the date range bounds its window size.
    counts = checkpoint(
        summarise(records, [*series_key, "run_date"], row_count="count(*)")
    )
    date_ranges = summarise(counts, series_key, first_day="min(run_date)").withColumn(
        "last_day", counts.select(F.max("run_date")).scalar()
    )
    calendar = derive(date_ranges, run_date="explode(sequence(first_day, last_day))")
    daily_counts = summarise(
        union_by_name([counts, calendar]),
        [*series_key, "run_date"],
        row_count="coalesce(sum(row_count), 0)",
    )
    lookback_window = (
        Window.partitionBy(*series_key)
        .orderBy("run_date")
        .rowsBetween(-lookback_days, -1)
    )
    anomaly_expr = f"""
        CASE
            WHEN row_count * {factor} < usual_count THEN if(row_count = 0, 'missing', 'thin')
            WHEN row_count > {factor} * usual_count AND usual_count > 0 THEN 'surge'
        END
    """
    with_baseline = daily_counts.withColumn(
        "usual_count", percentile("row_count", 0.5).over(lookback_window)
    )
    return derive(with_baseline, finding=anomaly_expr).filter("finding IS NOT NULL")


def _validate_rows(rows: DataFrame, entity: Entity) -> DataFrame:
    strict_fields = [
        name
        for name, data_type in entity.fields.items()
        if data_type in _STRICT_TYPES and name not in entity.unchecked
    ]

    def parses_to_null(name: str) -> str:
        return f"{json_values.READERS[entity.fields[name]](f'record.{name}')} IS NULL"

    def is_present(name: str) -> str:
        return f"record.{name} IS NOT NULL AND NOT is_variant_null(record.{name})"

    def concat_failed_fields(conditions: Mapping[str, str]) -> str:
        name_exprs = ", ".join(
            f"if({conditions[name]}, '{name}', NULL)" for name in sorted(conditions)
        )
        return f"concat_ws(',', {name_exprs})"

    json_values.allow_duplicate_keys(rows.sparkSession)
    fields = {name: entity.fields[name] for name in (*entity.required, *strict_fields)}
    candidates = rows.filter(
        f"NOT {json_values.passes_fast_validation('raw_data', fields, entity.required)}"
    )
    record_expr = json_values.parse_keys("raw_data", fields)
    checked = derive(
        candidates.selectExpr("*", json_values.once(record_expr, "record")),
        missing=concat_failed_fields(
            {name: parses_to_null(name) for name in entity.required}
        ),
        unreadable=concat_failed_fields(
            {
                name: f"{is_present(name)} AND {parses_to_null(name)}"
                for name in strict_fields
            }
        ),
    )
    error_expr = """
        CASE
            WHEN record IS NULL THEN struct('not_object' AS reason, NULL AS bad_keys)
            WHEN missing != '' THEN struct('missing_key' AS reason, missing AS bad_keys)
            WHEN unreadable != '' THEN struct('bad_value' AS reason, unreadable AS bad_keys)
        END
    """
    classified = checked.selectExpr(*rows.columns, f"inline(array({error_expr}))")
    return classified.filter("reason IS NOT NULL")


def find_invalid_rows(raw: RawTables) -> DataFrame:
    """Return the original rows staging drops or cannot fully parse, with reason and bad keys."""
    return _audit_each_entity(raw, _validate_rows).distinct()


def duplicate_keys(raw: RawTables) -> DataFrame:
    """Find ids duplicated within a day; ``payloads`` above 1 indicates conflicting records."""
    with_ids = _audit_each_entity(raw, with_record_id).filter("record_id IS NOT NULL")
    key = ["entity", "run_date", "record_id"]
    rows = materialise(
        with_ids.selectExpr(*key, "ordinal", "unhex(sha2(raw_data, 256)) AS digest")
    )
    # Distinct counts are expensive, so compute them only for the few duplicated ids.
    duplicates = summarise(rows, key, row_count="count(*)").filter("row_count > 1")
    return summarise(
        skew_safe_join(rows, materialise(duplicates), key, "left_semi"),
        key,
        row_count="count(*)",
        ordinals="count(DISTINCT ordinal)",
        payloads="count(DISTINCT digest)",
    )


def schema_drift(raw: RawTables) -> DataFrame:
    """Return the keys and JSON types observed per source, with their first and last run dates."""
    # Parse via VARIANT because, unlike a parsed map, it deduplicates repeated keys.
    record_expr = json_values.as_object(json_values.parse("raw_data", "variant"))
    raw_rows = _audit_each_entity(raw, lambda rows, _: rows)
    json_values.allow_duplicate_keys(raw_rows.sparkSession)
    parsed = raw_rows.selectExpr(
        "entity", "run_date", json_values.once(record_expr, "record")
    )
    with_source = derive(parsed, source=json_values.as_text("record['source']"))
    keys = with_source.selectExpr(
        "entity", "source", "run_date", "explode(record) AS (key_name, value)"
    )
    return summarise(
        derive(keys, json_type=json_values.type_name("value")),
        ["entity", "source", "key_name", "json_type"],
        row_count="count(*)",
        first_run_date="min(run_date)",
        last_run_date="max(run_date)",
    )


def replacement_impact(
    raw: RawTables, incoming: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Count ids added, kept and lost per entity and day if ``incoming`` overwrites ``days``.

    A well-formed delivery can still be nearly empty, which only this comparison detects.
    """
    existing = {
        entity: rows.filter(col("run_date").isin(days)) for entity, rows in raw.items()
    }
    tagged_dfs = [
        derive(_audit_each_entity(existing, with_record_id), old="true"),
        derive(incoming, old="false"),
    ]
    id_presence = summarise(
        union_by_name(tagged_dfs).filter("record_id IS NOT NULL"),
        ["entity", "run_date", "record_id"],
        before="bool_or(old)",
        after="bool_or(NOT old)",
    )
    return summarise(
        id_presence,
        ["entity", "run_date"],
        added="count_if(NOT before)",
        kept="count_if(before AND after)",
        lost="count_if(NOT after)",
    )


def freshness(staged: Mapping[Entity, DataFrame], max_age_days: int = 7) -> DataFrame:
    """Report the lag behind the latest run date and the stale row count per entity and source.

    Staging retains a record until a newer one arrives, so a stalled source leaves no visible gap.
    """
    records = _audit_each_entity(
        staged, lambda rows, _: rows.select("source", "run_date")
    )
    daily_counts = checkpoint(
        summarise(records, ["entity", "source", "run_date"], rows="count(*)")
    )
    latest_run_date = daily_counts.select(F.max("run_date")).scalar()
    return summarise(
        daily_counts.withColumn("age", datediff(latest_run_date, "run_date")),
        ["entity", "source"],
        last_run_date="max(run_date)",
        days_behind="min(age)",
        staged_rows="sum(rows)",
        stale_rows=f"sum(if(age > {max_age_days}, rows, 0))",
    )


def orphan_artists(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Find artist names on staged tracks that have no match in the artist dimension."""
    models = {TRACK_HAS_ARTIST.model: tracks, TRACK_HAS_ARTIST.parent: artists}
    return summarise(
        TRACK_HAS_ARTIST.orphans(models),
        ["artist_name_key"],
        track_count="count(*)",
        sample_track_id="min(track_id)",
        last_run_date="max(run_date)",
    )


def join_coverage(
    tracks: DataFrame, artists: DataFrame, features: DataFrame
) -> DataFrame:
    """Count staged tracks per source that join to artists (by name or id) and to audio features."""
    feature_track_ids = features.selectExpr("track_id", "true AS measured")
    artist_names = artists.selectExpr("artist_name_key", "true AS named")
    artist_ids = artists.selectExpr(
        "artist_id_raw AS artist_id", "true AS identified"
    ).distinct()
    joined = tracks.join(feature_track_ids, "track_id", "left")
    joined = skew_safe_join(
        skew_safe_join(joined, artist_names, ["artist_name_key"]),
        artist_ids,
        ["artist_id"],
    )
    return summarise(
        joined,
        ["source"],
        tracks="count(*)",
        by_name="count(named)",
        by_id="count(identified)",
        by_neither="count_if(named IS NULL AND identified IS NULL)",
        with_features="count(measured)",
    )
