"""Blocks stay small wherever the values of the ordering column lie."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from clinicflow.functions.numbering import plan_blocks, prefix_scan, serial_ids

PER_BLOCK = 50
VALUES = {
    "dense": range(2_000),
    "one far away": [*range(2_000), 10**15],
    "two ranges": [*range(-1_000, 0), *range(10**12, 10**12 + 1_000)],
    "wide gaps": range(0, 2_000 * 10**6, 10**6),
    "none": [],
}


@pytest.mark.parametrize("values", VALUES.values(), ids=VALUES)
def test_scan_over_blocks_of_bounded_size(spark, values):
    rows = [(v, v * 7919 % 1_000, v % 3 == 0) for v in values]
    df = spark.createDataFrame(rows, "seq long, height long, counted boolean").repartition(4)
    blocks = plan_blocks(df, "seq", PER_BLOCK)
    sizes = [r["count"] for r in df.groupBy(blocks.of(F.col("seq"))).count().collect()]
    assert max(sizes, default=0) <= PER_BLOCK
    assert len(sizes) <= 20 * max(1, len(rows) / PER_BLOCK)

    scanned = prefix_scan(df, "seq", blocks, counts={"n": F.col("counted")}, maxima={"highest": F.col("height")})
    found = [(r.seq, r.n, r.highest) for r in scanned.orderBy("seq").collect()]
    counts, highest = accumulate(int(r[2]) for r in rows), accumulate((r[1] for r in rows), max)
    assert found == list(zip(values, counts, highest))
    assert [r.id for r in serial_ids(df, "seq", blocks, 10).orderBy("seq").collect()] == list(range(11, 11 + len(rows)))
