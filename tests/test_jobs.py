"""Writing jobs: what a run publishes, read back from its store."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hoptime.operators import cleaning, reports
from hoptime.plans import jobs
from hoptime.schemas import CELL, SEGMENT_HISTORY
from hoptime.session import new_run_dir
from hoptime.sources.store import RunStore
from hoptime.sources.tables import read_table
from tests.conftest import rows_of, tables_dir


def test_cleaning_run_publishes_tables_and_reports_together(spark):
    log = read_table(spark, tables_dir("sf0.001"), "segment_history")
    store = RunStore(spark, new_run_dir(spark, "test-clean"))
    first = jobs.run_clean_refresh(store, log)
    again = jobs.run_clean_refresh(store, log)
    assert first.run_id != again.run_id and store.latest("segment_stats") == again.run_id
    for table in ("segment_stats", "segments_clean", "coverage_counts", "top_routes", "low_coverage", "unique_pairs"):
        assert rows_of(store.read(first.run_id, table)) == rows_of(store.read(again.run_id, table)) != []
    counts = store.read(again.run_id, "coverage_counts").first()
    assert counts["raw_segments"] == log.count()
    assert counts["kept"] + counts["outliers"] == again.clean.count()


def test_appended_ids_are_new_even_for_the_first_sighting(spark):
    log = read_table(spark, tables_dir("sf0.001"), "segment_history")
    stored = jobs.SegmentLog(RunStore(spark, new_run_dir(spark, "test-append")), log)
    row = log.limit(1).collect()[0].asDict() | {"id": 0}
    stored.append(spark.createDataFrame([row], SEGMENT_HISTORY))
    ids = stored.read().select("id")
    assert ids.distinct().count() == ids.count() == log.count() + 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_statistics_that_grew_equal_a_refresh_of_the_whole_log(spark, folder):
    log = read_table(spark, tables_dir(folder), "segment_history")
    parts = [log.where(F.col("id") % 10 != 0), log.where(F.col("id") % 20 == 0), log.where(F.col("id") % 20 == 10)]
    grown, whole = (RunStore(spark, new_run_dir(spark, "test-grown")) for _ in range(2))
    jobs.run_clean_refresh(grown, parts[0])
    for part in parts[1:]:
        assert jobs.run_growth(grown, part).count() > 0
    jobs.run_clean_refresh(whole, log)
    for table in ("cell_counts", "segment_stats", "segments_clean"):
        got, want = (s.read(s.latest(table), table) for s in (grown, whole))
        assert rows_of(got.select(want.columns)) == rows_of(want)


def test_reports_over_clean_rows_do_not_shuffle_the_log(spark):
    log = cleaning.time_buckets(read_table(spark, tables_dir("sf0.001"), "segment_history"))
    report = reports.route_sample_counts(cleaning.clean_histogram(log.withColumn("is_outlier", F.lit(0))))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning") == 1  # the sums of each task, by route


def test_flags_change_only_in_the_cells_given(spark):
    """Made-up rows: one cell gets new statistics, the other keeps its flags."""
    log = read_table(spark, tables_dir("sf0.001"), "segment_history").limit(2).collect()
    rows = [r.asDict() | {"id": i, "from_stop_id": stop, "travel_time_seconds": 500}
            for i, (r, stop) in enumerate(zip([log[0]] * 2, ("A", "B")))]
    clean = cleaning.time_buckets(spark.createDataFrame(rows, SEGMENT_HISTORY)).withColumn("is_outlier", F.lit(0))
    stats = clean.where("from_stop_id = 'A'").select(*CELL, F.lit(100.0).alias("median_seconds"), F.lit(5.0).alias("mad_seconds"))
    again = cleaning.flag_again(clean, stats)
    assert {r["from_stop_id"]: r["is_outlier"] for r in again.collect()} == {"A": 1, "B": 0}
