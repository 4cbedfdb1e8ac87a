"""Moving repaired lines from the quarantine to the requests, with a stop between the two writes; delivering a table in slices."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logweave.operators import incremental, ingest
from logweave.streaming import replay

GOOD = 'h - - [01/Jul/2031:12:00:00 +0000] "GET /{} HTTP/1.0" 200 5'


def test_a_stop_between_the_writes_does_no_harm(spark, tmp_path):
    """Lines made up for the test; the third run of the load holds nothing but repaired lines."""
    requests, quarantine = str(tmp_path / "requests"), str(tmp_path / "quarantine")
    text = {1: GOOD.format(1), 2: "broken", 3: GOOD.format(3).replace("Jul", "jul"), 4: None, 5: GOOD.format(5).replace("Jul", "jul")}
    schema = "line_id long, server string, collected_at timestamp, line string"
    for run, ids in {"a": [1, 2], "b": [3, 4], "c": [5]}.items():
        lines = spark.createDataFrame([(i, f"s{i}", None, text[i]) for i in ids], schema)
        incremental.merge_request_tables(spark, lines, requests, quarantine, run)
    fixes = [(3, GOOD.format(3)), (3, "worse"), (5, GOOD.format(5)), (2, "still broken"), (1, GOOD.format("other")), (9, GOOD.format(9))]
    repairs = spark.createDataFrame(fixes, "line_id long, line string")

    def held():
        read = lambda path, columns: sorted((r.line_id, r.server) for r in incremental.read_table(spark, path, columns).collect())
        return read(requests, ingest.REQUEST_COLUMNS), read(quarantine, ingest.QUARANTINE_COLUMNS)

    def stop():
        raise InterruptedError

    with pytest.raises(InterruptedError):
        incremental.replay_repairs(spark, repairs, requests, quarantine, "fix", stop)
    after = ([(1, "s1"), (3, "s3"), (5, "s5")], [(2, "s2"), (4, "s4")])
    for _ in range(2):
        incremental.replay_repairs(spark, repairs, requests, quarantine, "fix")
        assert held() == after
    more = spark.createDataFrame([(2, GOOD.format(2))], "line_id long, line string")
    incremental.replay_repairs(spark, more, requests, quarantine, "fix")
    assert held() == ([(i, f"s{i}") for i in (1, 2, 3, 5)], [(4, "s4")])


def test_one_large_file_is_delivered_in_parts_for_several_tasks(spark, tmp_path):
    texts = spark.range(0, 400_000, 1, 1).select(F.col("id").alias("text_id"), F.concat(F.sha2(F.col("id").cast("string"), 256), F.sha2(F.hex("id"), 256)).alias("text"))
    staged, landing = str(tmp_path / "staged"), str(tmp_path / "landing")
    replay.stage_slices(texts, "text_id", 1, staged)
    replay.deliver(spark, staged, landing, 0, texts.schema)
    for folder in (staged, landing):
        files = [pq.read_metadata(f) for f in Path(folder).rglob("*.parquet")]
        groups = [m.row_group(i).num_rows for m in files for i in range(m.num_row_groups)]
        assert sum(groups) == 400_000
        assert max(groups) <= 200_000
