"""Intermediate tables and the batches that Python gets meanwhile."""

from __future__ import annotations

import pyarrow as pa

from shelfcast.llm.storage import BATCH_BYTES, temporary


def test_python_gets_small_batches_within_temporary_blocks(spark):
    largest = lambda: max(r.n for r in spark.range(0, 6000, 1, 1).selectExpr("repeat('x', 5000) AS text").mapInArrow(sizes, "n long").collect())

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.nbytes]})

    outside = largest()
    with temporary(spark):
        assert largest() < 9 << 20
    assert largest() == outside > 20 << 20 and spark.conf.get(BATCH_BYTES)
