"""Streaming jobs survive a stop: resuming after more files arrive neither loses nor doubles rows."""

import pyarrow.parquet as pq

from cohortflow.functions.codes import dispensing_class
from cohortflow.sources.tables import Tables
from cohortflow.streaming import pickups as sp
from helpers import rows_of
from pyspark.sql import functions as F


def _split(src: str, folder, parts: int):
    """Write the pickup table as ``parts`` files; the last file holds the late-entered tail."""
    t = pq.read_table(src)
    n = t.num_rows
    size = (n + parts - 1) // parts
    for i in range(parts):
        pq.write_table(t.slice(i * size, size), folder / f"t_tarv_{i:02d}.parquet")


def test_restart_keeps_every_row_once(spark, data_dir, scratch):
    src = scratch / "all"
    src.mkdir()
    _split(str(data_dir / "sf0.01" / "t_tarv.parquet"), src, 4)
    live = scratch / "live"
    live.mkdir()
    files = sorted(src.iterdir())
    for f in files[:2]:
        (live / f.name).write_bytes(f.read_bytes())
    state = str(scratch / "state")
    daily_state = str(scratch / "daily_state")
    sp.overdue_pickups(spark, str(live), state)
    sp.daily_dispensing(spark, str(live), daily_state)
    for f in files[2:]:
        (live / f.name).write_bytes(f.read_bytes())
    streamed = sp.overdue_pickups(spark, str(live), state)
    tb = Tables(spark, str(data_dir / "sf0.01"))
    batch = sp.overdue_view(sp.latest_pickup_state(tb.t_tarv, "2019-12-21"), "2019-12-21")
    assert rows_of(streamed) == rows_of(batch)
    daily = sp.daily_dispensing(spark, str(live), daily_state)
    t = tb.t_tarv.dropDuplicates(["accessfilepath", "idtarv"])
    want = (t.groupBy("accessfilepath", F.col("datatarv").alias("day"),
                      dispensing_class(F.col("dias")).alias("class"))
            .agg(F.count(F.lit(1)).alias("pickups"), F.count_distinct("nid").alias("patients")))
    assert rows_of(daily) == rows_of(want, daily.columns)
    again = sp.overdue_pickups(spark, str(live), state)
    assert rows_of(again) == rows_of(streamed)


def test_table_of_many_files_streams_like_a_batch(spark, data_dir, scratch):
    """A pickup table stored as a folder of part files gives the batch result, also after a restart."""
    table = scratch / "t_tarv.parquet"
    table.mkdir()
    rows = pq.read_table(data_dir / "sf0.001" / "t_tarv.parquet")
    half = rows.num_rows // 2
    pq.write_table(rows.slice(0, half), table / "part-00000.parquet")
    sp.daily_dispensing(spark, str(scratch), str(scratch / "daily"))
    sp.overdue_pickups(spark, str(scratch), str(scratch / "overdue"))
    pq.write_table(rows.slice(half - 5), table / "part-00001.parquet")
    tb = Tables(spark, str(scratch))
    for _ in range(2):
        daily = sp.daily_dispensing(spark, str(scratch), str(scratch / "daily"))
        want = sp.daily_counts(tb.t_tarv.select("*", F.col("datatarv").alias("day"), dispensing_class(F.col("dias")).alias("class")))
        assert rows_of(daily) == rows_of(want, daily.columns)
        overdue = sp.overdue_pickups(spark, str(scratch), str(scratch / "overdue"))
        assert rows_of(overdue) == rows_of(sp.overdue_view(sp.latest_pickup_state(tb.t_tarv, "2019-12-21"), "2019-12-21"))


def test_daily_counts_hold_each_pickup_once_for_each_count(spark):
    rows = [("s", "1M", 1, "a"), ("s", "1M", 1, "a"), ("s", "1M", 2, "a"), ("s", "3M", 3, "b"), ("s", "1M", None, "c"), ("t", "1M", 1, None)]
    pickups = spark.createDataFrame(rows, "accessfilepath string, class string, idtarv long, nid string").withColumn("day", F.lit("2019-01-01").cast("date"))
    counts = sp.daily_counts(pickups)
    assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in counts.collect()) == [("s", "1M", 2, 2), ("s", "3M", 1, 1), ("t", "1M", 1, 0)]
    assert "Expand" not in counts._jdf.queryExecution().executedPlan().toString()
