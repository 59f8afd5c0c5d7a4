"""The whole system as one scheduled run: collect, clean, publish, answer.

Everything is kept in one ``RunStore``. Each collected poll is entered in the
store together with the segments and vehicle state that came of it, so a poll
is never collected twice, and a run that broke off is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptime.operators import feed, predict
from hoptime.plans.jobs import SegmentLog, run_clean_refresh, run_collector
from hoptime.session import configure, new_run_dir
from hoptime.sources.store import RunStore
from hoptime.sources.tables import read_polls, read_table


def run_system(store: RunStore, polls: DataFrame, requests: DataFrame, first_log: DataFrame,
               first_state: DataFrame) -> DataFrame:
    """Collect the polls that are new, extend the segment log, publish statistics and
    clean rows over all of it with the coverage reports, and answer the requests.

    ``first_log`` and ``first_state`` are what was stored before the first run.
    Without new polls nothing is collected, and the answers stay the same.
    """
    log = SegmentLog(store, first_log)
    collected = store.latest("collected")
    ranges = store.read(collected, "collected") if collected else None
    if not feed.new_polls(polls, ranges).select("poll_seq").isEmpty():
        run_collector(store, polls, first_state, first_id=log.next_id())
    stats = run_clean_refresh(store, log.read()).stats
    run_id = store.new_run("answers")
    answers = predict.typical_travel_time(requests, stats.withColumn("statement", predict.statement()), "statement")
    store.write(run_id, "answers", answers)
    store.publish(run_id)
    return store.read(run_id, "answers")


def collect_clean_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run of the system over the stored tables: every travel request with its answer."""
    configure(spark)
    return run_system(RunStore(spark, new_run_dir(spark, "system")), read_polls(spark, tables_dir), *(
        read_table(spark, tables_dir, name) for name in ("travel_requests", "segment_history", "tracker_state")))
