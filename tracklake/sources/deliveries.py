"""Validate deliveries of JSON array files and flatten them into ordered records.

A delivery is one extract for a run date and should contain all three entities. Each file is a row
with ``file_id``, ``entity``, ``run_date``, ``delivery``, ``landed_at`` and ``content``.
"""

from datetime import date
from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tracklake.functions import json_values
from tracklake.operators.frames import derive, summarise
from tracklake.operators.numbering import add_row_number, add_exclusive_prefix_sum
from tracklake.records import ENTITIES
from tracklake.scratch import materialise
from tracklake.sources import folders

DELIVERY_KEY = ["run_date", "delivery"]
ELEMENTS = json_values.parse("content", "array<variant>")

_ENTITY_NAMES = sorted(entity.name for entity in ENTITIES)


def read_delivery_files(
    spark: SparkSession, root: str, run_date: date | None = None
) -> DataFrame:
    """Read ``<root>/<entity>/<run_date>/*.json`` as one delivery per day, numbering files by path."""
    date_dirs = [
        f"{root}/{entity}/{name}"
        for entity in _ENTITY_NAMES
        for name in folders.list_names(spark, f"{root}/{entity}")
        if fnmatch(name, str(run_date or "????-??-??"))
    ]
    binary_df = spark.read.load(date_dirs, format="binaryFile", pathGlobFilter="*.json")
    files_df = binary_df.selectExpr(
        "path AS file_path",
        "split_part(path, '/', -3) AS entity",
        "cast(split_part(path, '/', -2) AS date) AS run_date",
        "1 AS delivery",
        "cast(modificationTime AS timestamp_ntz) AS landed_at",
        "try_validate_utf8(cast(content AS string)) AS content",
    )
    file_ids_df = add_row_number(
        files_df.select("delivery", "file_path"), ["delivery"], ["file_path"], "file_id"
    )
    return files_df.join(materialise(file_ids_df), ["delivery", "file_path"])


def with_record_counts(files_df: DataFrame) -> DataFrame:
    """Filter to known entities and add a ``records`` count, null if the file is not a JSON array."""
    json_values.allow_duplicate_keys(files_df.sparkSession)
    entity_files_df = files_df.filter(col("entity").isin(_ENTITY_NAMES))
    return derive(entity_files_df, records=f"array_size({ELEMENTS})")


def inspect_files(files_df: DataFrame) -> DataFrame:
    """Apply :func:`with_record_counts` and drop ``content``, which delivery validation does not need."""
    return with_record_counts(files_df).drop("content")


def audit_deliveries(file_stats_df: DataFrame) -> DataFrame:
    """Return validation results per delivery, marking each day's latest loadable one as ``chosen``."""
    missing_entities_sql = ", ".join(
        f"CASE WHEN count_if(entity = '{name}') = 0 THEN '{name}' END"
        for name in _ENTITY_NAMES
    )
    entity_counts_sql = ", ".join(
        f"sum(records) FILTER (WHERE entity = '{name}') AS {name}"
        for name in _ENTITY_NAMES
    )
    deliveries_df = summarise(
        file_stats_df,
        DELIVERY_KEY,
        landed_at="max(landed_at)",
        files="count(*)",
        bad_files="count(*) - count(records)",
        records="coalesce(sum(records), 0)",
        by_entity=f"struct({entity_counts_sql})",
        missing_entities=f"concat_ws(',', {missing_entities_sql})",
    )
    validated_df = derive(
        deliveries_df, loadable="bad_files = 0 AND missing_entities = ''"
    )
    latest_loadable_sql = (
        "max(if(loadable, delivery, NULL)) OVER (PARTITION BY run_date)"
    )
    return derive(validated_df, chosen=f"delivery <=> {latest_loadable_sql}")


def elements(files_df: DataFrame) -> DataFrame:
    """Explode each file into one row per array element, with its ``position`` and ``raw_data`` JSON."""
    json_values.allow_duplicate_keys(files_df.sparkSession)
    exploded_df = files_df.selectExpr(
        "* EXCEPT (content)", f"posexplode({ELEMENTS}) AS (position, element)"
    )
    return derive(exploded_df, raw_data="to_json(element)")


def flatten(files_df: DataFrame, file_stats_df: DataFrame) -> DataFrame:
    """Flatten the selected deliveries into raw rows, numbered within each entity and run date.

    ``file_stats_df`` is the materialised output of :func:`inspect_files`. Each file's starting
    ordinal is computed from those counts alone, which avoids sorting the records. All rows in a
    delivery use the arrival time of its last file as ``loaded_at``.
    """
    selected_df = (
        audit_deliveries(file_stats_df)
        .filter("chosen")
        .selectExpr(*DELIVERY_KEY, "landed_at AS loaded_at")
    )
    # Safe to broadcast: at most one delivery is selected per run date.
    non_empty_files_df = file_stats_df.filter("records > 0").join(
        broadcast(selected_df), DELIVERY_KEY
    )
    counts_df = non_empty_files_df.select(
        "entity", "run_date", "file_id", "loaded_at", "records"
    )
    prefix_sums_df = add_exclusive_prefix_sum(
        counts_df, ["entity", "run_date"], ["file_id"], "records", "first_ordinal"
    )
    offsets_df = materialise(
        prefix_sums_df.select("file_id", "loaded_at", "first_ordinal")
    )
    contents_df = files_df.select("file_id", "entity", "run_date", "content")
    records_df = elements(contents_df.join(offsets_df, "file_id"))
    id_cases_sql = ", ".join(
        f"'{entity.name}', {json_values.at('element', f'$.{entity.id_field}')}"
        for entity in ENTITIES
    )
    return records_df.selectExpr(
        "entity",
        "run_date",
        "first_ordinal + position AS ordinal",
        "file_id",
        "loaded_at",
        f"{json_values.as_text(f'decode(entity, {id_cases_sql}, NULL)')} AS record_id",
        "raw_data",
    )
