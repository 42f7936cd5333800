"""Word statistics: edge cases, laws and comparison with reference SQL."""

from __future__ import annotations

import os

import pytest
from melodex.sources.files import write_kv_report


@pytest.fixture(scope="module")
def edge_lines(spark):
    # Lines with doubled spaces, a blank line, tabs and punctuation, and a no-break space.
    rows = [(0, "b1", 0, "a b  a"), (1, "b1", 7, ""), (2, "b2", 0, "\tA a,\t"),
            (3, "b2", 7, "x y"), (4, "b2", 12, "  \t "), (5, "b1", 8, "\u000bq r\r")]
    return spark.createDataFrame(rows, "line_id bigint, book string, byte_offset bigint, value string")


def test_output_of_others_is_not_replaced(spark, scratch):
    kept = f"{scratch}/kept"
    spark.range(1).write.parquet(kept)
    with pytest.raises(Exception, match="(?i)already exists"):
        write_kv_report(spark.createDataFrame([("a", 1)], "k string, v int"), "k", "v", kept)
