"""A lake keeps its rows through merges, while its stream goes on."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest

from eventlane.operators import compaction
from eventlane.operators.decode import flatten_events
from eventlane.sources.tables import read_table
from eventlane.sources.topics import RAW_TOPIC, TopicLog
from eventlane.streaming import sinks as K


def test_merges_keep_every_row(spark, small_dir, tmp_path):
    records, path = read_table(spark, small_dir, "topic_records"), f"{tmp_path}/lake"
    log = TopicLog.parquet(f"{tmp_path}/log")

    def arrive(part):
        records.where(f"pmod(offset, 4) = {part}").coalesce(1).write.mode("append").parquet(log.path)
        K.finish(K.write_partitioned_lake(flatten_events(log.read_stream(spark, RAW_TOPIC)), path, f"{tmp_path}/progress"))

    def whole():
        rows = compaction.read_merged(spark, path).drop("_file", "_size")
        want = flatten_events(log.read(spark))
        assert rows.select(want.columns).exceptAll(want).isEmpty() and rows.count() == want.count()

    arrive(0)
    arrive(1)
    with pytest.MonkeyPatch.context() as m:
        m.setattr(compaction.Ledger, "note", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            compaction.compact_lake(spark, path)
    whole()
    first = compaction.compact_lake(spark, path).collect()
    assert all(r.files_after == 1 <= r.files_before for r in first), first[:6]
    assert max(r.files_before for r in first) == 2
    assert None in {r.event_date for r in first} and sum(r.rows for r in first) == flatten_events(log.read(spark)).count()
    whole()
    merged = lambda: sorted(glob.glob(f"{path}_merged/files/*/*/*.parquet"))
    before = merged()
    assert all(r.files_after == r.files_before == 1 for r in compaction.compact_lake(spark, path).collect()) and merged() == before
    assert pq.ParquetFile(before[0]).metadata.row_group(0).column(0).compression == "ZSTD"
    arrive(2)
    whole()
    assert all(r.files_after == 1 for r in compaction.compact_lake(spark, path).collect())
    whole()
    assert compaction.replaced_files(spark, path).count() > len(before)
