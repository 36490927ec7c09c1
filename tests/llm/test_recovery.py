"""Tests that corpus queries return the same rows after losing shuffle output, as happens on executor failure."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

import corpus_pipeline
from tests.comparison import assert_tables_equal
from tidebook.catalog import get_public_functions
from tidebook.llm import queries


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister each new shuffle's map output once, soon after it completes. Yields the shuffle IDs lost so far."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event, lost_shuffle_ids = Event(), set()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def drop_shuffle_outputs(preexisting_ids: set[int]) -> None:
        while not stop_event.wait(0.02):
            for shuffle_id in get_shuffle_ids() - preexisting_ids - lost_shuffle_ids:
                status = tracker.shuffleStatuses().get(shuffle_id)
                if (
                    status.isDefined()
                    and status.get().findMissingPartitions().isEmpty()
                ):
                    status.get().removeOutputsOnExecutor(
                        spark.conf.get("spark.executor.id")
                    )
                    tracker.incrementEpoch()
                    lost_shuffle_ids.add(shuffle_id)

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(drop_shuffle_outputs, get_shuffle_ids())
        try:
            yield lost_shuffle_ids
        finally:
            stop_event.set()
            future.result()


def test_shuffle_output_loss_does_not_change_results(spark, sample_dir):
    all_queries = [*get_public_functions(queries).values(), corpus_pipeline.run]

    def run_all():
        with ThreadPoolExecutor(max_workers=len(all_queries)) as pool:
            return list(
                pool.map(lambda query: query(spark, sample_dir).toArrow(), all_queries)
            )

    baseline_results = run_all()
    with losing_shuffle_output(spark) as lost_shuffle_ids:
        recovered_results = run_all()
    assert len(lost_shuffle_ids) > len(all_queries)
    for actual, expected in zip(recovered_results, baseline_results):
        assert_tables_equal(actual, expected)
