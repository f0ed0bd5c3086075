"""Input tables for API responses, landing files and raw history, each stored as ``NAME.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tracklake.records import ENTITIES, RAW_SCHEMA, Entity
from tracklake.sources import folders

RESPONSES_SCHEMA = (
    "request_id bigint, provider string, endpoint string, request_arg string, feed_rank int, "
    "page int, attempt int, page_limit int, status int, body string, run_date date, "
    "fetched_at timestamp_ntz"
)
LANDING_FILES_SCHEMA = (
    "file_id bigint, entity string, run_date date, delivery int, landed_at timestamp_ntz, "
    "file_path string, content string"
)
SCHEMAS = {
    "api_responses": RESPONSES_SCHEMA,
    "landing_files": LANDING_FILES_SCHEMA,
    **{f"raw_{entity.name}": RAW_SCHEMA for entity in ENTITIES},
}


@dataclass(frozen=True)
class InputTables:
    """Reader for a directory of input tables, each a single Parquet file or a directory of them."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def stream(self, name: str, batch_bytes: int | None = None) -> DataFrame:
        """Read the table as a stream, in micro-batches of about ``batch_bytes`` if specified."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        # Files that keep an old modification time when copied in must not be skipped.
        reader = reader.option("maxFileAge", "36500d")
        if folders.is_file(self.spark, self._path(name)):
            # The streaming file source only accepts a single file through a glob pattern.
            return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
        return reader.parquet(self._path(name))

    def responses(self) -> DataFrame:
        return self.table("api_responses")

    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    def raw(self, entity: Entity) -> DataFrame:
        return self.table(f"raw_{entity.name}")

    def raw_tables(self) -> dict[Entity, DataFrame]:
        return {entity: self.raw(entity) for entity in ENTITIES}

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
