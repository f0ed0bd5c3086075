import os
import uuid

import pyarrow as pa

from tracklake.llm.arrays import cache_per_worker


def test_tasks_on_same_worker_share_cached_value(spark):
    get_cached_value = cache_per_worker(spark, lambda: uuid.uuid4().hex)

    def report_worker_cache(batches):
        for _ in batches:
            yield pa.record_batch(
                {"worker": [os.getpid()], "built": [get_cached_value()]}
            )

    tasks_df = spark.range(48, numPartitions=48).mapInArrow(
        report_worker_cache, "worker bigint, built string"
    )
    rows = tasks_df.collect()
    assert len(rows) == 48
    assert len({row.built for row in rows}) == len({row.worker for row in rows})
