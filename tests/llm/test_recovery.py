"""Verify that jobs return the same rows when executor shuffle output is lost mid-run."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from coverbook.llm import jobs
from tests.compare import assert_results_equal


def run_with_shuffle_loss(spark, action):
    """Run `action` while repeatedly unregistering all shuffle output to simulate executor loss.

    Each Spark job is disrupted at most once, so none exhausts its retries. Polling is faster until the first
    injected failure because jobs can finish quickly.
    """
    output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    disrupted_job_ids = set()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.3 if disrupted_job_ids else 0.005).not_done:
            if (
                active_job_ids := status_tracker.getActiveJobsIds()
            ) and disrupted_job_ids.isdisjoint(active_job_ids):
                output_tracker.removeOutputsOnExecutor("driver")
                disrupted_job_ids.update(active_job_ids)
    assert disrupted_job_ids
    return future.result()


@pytest.mark.parametrize(
    "job",
    [
        jobs.language_model_scores,
        jobs.near_duplicates,
        jobs.source_mix,
        jobs.document_shards,
    ],
)
def test_shuffle_output_loss_does_not_change_results(spark, small_tables, job):
    def run_job():
        return job(spark, small_tables).toArrow()

    assert_results_equal(run_with_shuffle_loss(spark, run_job), run_job())
