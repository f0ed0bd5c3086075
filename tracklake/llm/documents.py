"""Document table conventions and helpers shared by all corpus operators.

A table has at least an integer ``doc_id`` and a ``text``. Both are nullable and ids need not be
unique, so a document is identified by its *row key*: its id and a hash of its text. Rows with the
same row key are *duplicate rows* of one document. Operators select the columns they need before
adding their own, so extra input columns never cause name collisions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from tracklake.operators.ranking import first_per_key

# ASCII whitespace characters, used as word delimiters.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

TEXT_OR_EMPTY = "coalesce(text, '')"
# Must match the stored key's type exactly, or a join would add a cast and reshuffle the texts.
ROW_KEY = (
    "CAST(struct(doc_id, xxhash64(text)) AS struct<doc_id bigint, text_hash bigint>)"
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's ``row_key`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(f"{ROW_KEY} AS row_key", f"{TEXT_OR_EMPTY} AS text")


def filter_by_row_keys(docs: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``row_key`` in ``row_keys``, shuffling the texts only once.

    If duplicate rows differ in their other columns, one is chosen deterministically.
    """
    keyed_rows = docs.selectExpr(f"{ROW_KEY} AS row_key", "struct(*) AS row")
    with_tiebreaker = keyed_rows.withColumn(
        "others", to_json(col("row").dropFields("text"))
    )
    deduplicated = first_per_key(with_tiebreaker, ["row_key"], ["others"])
    return deduplicated.join(row_keys.select("row_key"), "row_key", "left_semi").select(
        "row.*"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``body`` with ``name`` bound to ``value``.

    The optimiser may inline a plain column's expression into a lambda, where it would be evaluated
    once per array element. A value bound here is evaluated once per row.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
