"""Verify that jobs that salt, sort or number rows stay correct when shuffle output is lost mid-stage."""

import threading
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException

from tests.support import assert_matches_sql_definition, get_data_dir, setting

JOBS = [
    "merge_sources",
    "query_panel_sql",
    "rank_entities",
    "indicator_statistics",
    "export_panel_csv",
    "stream_decode_responses",
]


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering one upstream map output for each partially completed stage."""
    sc = spark.sparkContext
    map_output_tracker = sc._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    block_manager_id = (
        sc._jvm.org.apache.spark.SparkEnv.get().blockManager().blockManagerId()
    )
    stages_by_id = sc._jsc.sc().dagScheduler().stageIdToStage()
    affected_stages = set()
    stop_event = threading.Event()

    def drop_map_outputs():
        for stage_id in set(sc.statusTracker().getActiveStageIds()) - affected_stages:
            stage_info = sc.statusTracker().getStageInfo(stage_id)
            parents = stages_by_id.apply(stage_id).parents()
            if (
                stage_info
                and 0 < stage_info.numCompletedTasks < stage_info.numTasks // 2
                and parents.nonEmpty()
            ):
                map_output_tracker.unregisterMapOutput(
                    parents.head().shuffleDep().shuffleId(), 0, block_manager_id
                )
                affected_stages.add(stage_id)

    def inject_faults():
        while not stop_event.wait(0.002):
            # A stage may finish between being listed and being looked up.
            with suppress(Py4JError, PySparkException):
                drop_map_outputs()

    fault_injector = threading.Thread(target=inject_faults)
    fault_injector.start()
    try:
        yield affected_stages
    finally:
        stop_event.set()
        fault_injector.join()


def test_results_are_correct_after_shuffle_output_loss(spark, out, tiny_tasks):
    n_partitions = 8 * spark.sparkContext.defaultParallelism
    with setting(
        spark, "spark.sql.shuffle.partitions", n_partitions
    ), losing_shuffle_output(spark) as affected_stages:
        for name in JOBS:
            assert_matches_sql_definition(spark, name, get_data_dir("sf0.001"), out)
    assert affected_stages
