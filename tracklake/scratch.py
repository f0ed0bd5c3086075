"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tracklake.sources.folders import locate

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tracklake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, truncating lineage like :func:`checkpoint`.

    This enables column pruning downstream and gives the planner accurate size statistics, so it
    broadcasts the table if it is under the broadcast threshold and shuffles it otherwise.
    """
    return _read_checkpoint(rows, new_folder(rows.sparkSession, "table"))


def _read_checkpoint(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Workspace:
    """A temporary directory for a job's intermediate tables.

    The directory is deleted when the ``with`` block exits, so the final result must be written
    elsewhere, for example with :func:`materialise`.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_folder(spark, "work")

    def new_folder(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows`` as Parquet inside the workspace. See :func:`materialise`."""
        return _read_checkpoint(rows, self.new_folder())

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        fs, hadoop_path = locate(self._spark, self._folder)
        fs.delete(hadoop_path, True)
