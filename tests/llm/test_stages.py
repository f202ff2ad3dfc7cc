"""Steps that are written leave nothing else on the disk."""

import time

from lakekit.llm.stages import STEP_CONF, written


def test_shuffle_files_go_once_a_step_is_written(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    names = lambda: {part for part in disk.getAllFiles().mkString(" ").split() if "shuffle_" in part}
    before, settings = names(), {key: spark.conf.get(key) for key in STEP_CONF}
    rows = written(spark.range(1000).repartition(5, "id"), "shuffled-rows")
    for _ in range(50):
        if names() <= before:
            break
        time.sleep(0.2)
    assert names() <= before and rows.count() == 1000
    assert settings == {key: spark.conf.get(key) for key in STEP_CONF}
