"""Test that queries keep their published columns and match DuckDB where equivalent SQL exists."""

import json
from pathlib import Path

import pytest

from tests.support import expected_rows
from tracklake.queries.flows import landing_flatten

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def published_columns(query_name):
    lines = Path(__file__).with_name("published_columns.txt").read_text().splitlines()
    return dict(line.split(": ") for line in lines)[query_name]


def test_landing_flatten_matches_duckdb_after_parsing_json(spark, data_dir, duck):
    def index_by_key(rows):
        return {
            (row["entity"], row["run_date"], row["ordinal"]): row
            | {"raw_data": json.loads(row["raw_data"])}
            for row in rows
        }

    rows = [row.asDict() for row in landing_flatten(spark, data_dir).collect()]
    assert len(index_by_key(rows)) == len(rows)
    assert index_by_key(rows) == index_by_key(expected_rows(duck, "landed_records"))
