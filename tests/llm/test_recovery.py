"""Tests that results are unchanged when shuffle outputs are lost mid-run, as on executor loss."""

import threading
from contextlib import contextmanager

import corpus_pipeline
from statloom.llm import jobs

JOBS = (corpus_pipeline.run, jobs.language_model_scores, jobs.best_matches)


@contextmanager
def _simulate_shuffle_loss(spark):
    """Unregister all shuffle outputs once per Spark job and yield the set of affected job IDs."""
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    map_output_tracker = spark_env.mapOutputTracker()
    executor_id = spark_env.executorId()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_job_ids = set()

    def drop_shuffle_outputs():
        while not stop_event.wait(0.002):
            # Inject the failure only when a single job is active, so no stage exhausts its retries.
            active_job_ids = set(status_tracker.getActiveJobsIds())
            if len(active_job_ids) == 1 and not active_job_ids <= affected_job_ids:
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                affected_job_ids.update(active_job_ids)

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        thread.join()


def _count_retried_stages(spark, job_ids):
    status_tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job in map(status_tracker.getJobInfo, job_ids)
        if job
        for stage_id in job.stageIds
    }
    return sum(
        stage.currentAttemptId > 0
        for stage in map(status_tracker.getStageInfo, stage_ids)
        if stage
    )


def test_results_are_unchanged_after_shuffle_output_loss(spark, data_dir):
    def run_jobs():
        return [sorted(job(spark, data_dir).collect(), key=repr) for job in JOBS]

    expected = run_jobs()
    with _simulate_shuffle_loss(spark) as affected_job_ids:
        actual = run_jobs()
    assert _count_retried_stages(spark, affected_job_ids) > 0
    assert actual == expected
