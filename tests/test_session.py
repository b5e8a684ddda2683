"""Session helpers."""

import pyarrow as pa

from hirescope.session import limit_batches


def test_long_texts_come_in_small_batches(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    measure = lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches)
    texts = spark.range(0, 24, 1, 1).selectExpr("repeat(cast(id % 10 as string), 1000000) as text")
    try:
        limit_batches(spark, "4m")
        sizes = [r.size for r in texts.mapInArrow(measure, "size long").collect()]
    finally:
        spark.conf.set(key, before)
    assert sum(sizes) >= 24_000_000 and max(sizes) < 6_000_000
