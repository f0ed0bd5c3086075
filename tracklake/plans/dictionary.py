"""Build a data dictionary of every warehouse column as it appears in the SQL catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tracklake.functions.text import quote_identifier, literal
from tracklake.operators.frames import literal_rows, union_by_name
from tracklake.plans.incremental import DIMENSION_AUDIT_COLUMN, FACT_AUDIT_COLUMN
from tracklake.plans.warehouse import MODELS, Warehouse
from tracklake.quality.rules import Rule
from tracklake.quality.suite import RULES

_METADATA_COLUMNS = ("layer", "model", "column_name", "data_type", "parents", "rules")
_DESCRIPTION_COLUMNS = ("model_description", "column_description")


def data_dictionary(warehouse: Warehouse, suite: Sequence[Rule] = RULES) -> DataFrame:
    """Return the type, lineage, rules, null count and descriptions of each non-audit column.

    Each model is scanned once to compute the counts for all of its columns.
    """
    spark = warehouse.spark
    entries = []
    count_dfs = []
    for name, model in MODELS.items():
        df = spark.table(warehouse.qualify(name))
        description = spark.catalog.getTable(warehouse.qualify(name)).description
        columns = df.drop(DIMENSION_AUDIT_COLUMN, FACT_AUDIT_COLUMN).schema
        for column in columns:
            rule_names = {
                r.name for r in suite if (r.model, r.column) == (name, column.name)
            }
            column_info = model.layer, name, column.name, column.dataType.simpleString()
            parents_and_rules = ",".join(sorted(model.parents)), ",".join(
                sorted(rule_names)
            )
            entries.append(
                (
                    *column_info,
                    *parents_and_rules,
                    description,
                    column.metadata.get("comment"),
                )
            )
        non_null_counts = ", ".join(
            f"{literal(c.name)}, count({quote_identifier(c.name)})" for c in columns
        )
        stats_df = df.selectExpr(
            "count(*) AS row_count", f"map({non_null_counts}) AS filled"
        )
        explode_expr = "explode(filled) AS (column_name, n)"
        count_dfs.append(
            stats_df.selectExpr(f"'{name}' AS model", "row_count", explode_expr)
        )
    field_names = (*_METADATA_COLUMNS, *_DESCRIPTION_COLUMNS)
    schema = ", ".join(f"{name} string" for name in field_names)
    metadata_df = literal_rows(
        spark, (dict(zip(field_names, entry)) for entry in entries), schema
    )
    return metadata_df.join(
        union_by_name(count_dfs), ["model", "column_name"]
    ).selectExpr(
        *_METADATA_COLUMNS,
        "row_count",
        "row_count - n AS null_count",
        *_DESCRIPTION_COLUMNS,
    )
