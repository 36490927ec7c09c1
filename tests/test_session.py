from __future__ import annotations

from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_set, count, expr

from tidebook.folders import HadoopFolder
from tidebook.session import (
    checkpointed,
    overridden,
    new_scratch_path,
    get_shared_dir,
    run_concurrently,
    staged,
    staged_with,
    staging_scope,
)


def make_stub_session(master, conf):
    """Return a minimal SparkSession stub for resolving the shared directory."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        applicationId="app",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_use_configured_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(cluster_session, "a").startswith(
        "hdfs:///shared/tidebook-app/a-"
    )
    assert new_scratch_path(cluster_session, "a") != new_scratch_path(
        cluster_session, "a"
    )
    assert cluster_session.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_checkpoint_dir_is_optional_only_in_local_mode():
    local_session = make_stub_session("local[2]", {})
    assert get_shared_dir(local_session) == get_shared_dir(local_session)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn", {}))


def test_staging_scope_cleans_up_only_its_own_staged_data(spark):
    outer_df = staged(spark.range(3))
    shared_dir = HadoopFolder(spark, get_shared_dir(spark))
    staged_before = shared_dir.find("staged-*")
    with staging_scope(spark):
        assert run_concurrently(
            spark, lambda: staged(spark.range(5)).count(), outer_df.count
        ) == [5, 3]
    assert (shared_dir.find("staged-*"), outer_df.count()) == (staged_before, 3)


def test_staging_scope_cleans_up_its_checkpoints(spark):
    get_shared_dir(spark)
    checkpoint_dir = HadoopFolder(spark, spark.sparkContext.getCheckpointDir())
    checkpoints_before = set(checkpoint_dir.find("rdd-*"))
    with staging_scope(spark):
        df = checkpointed(spark.range(3))
        assert (
            df.count(),
            len(set(checkpoint_dir.find("rdd-*")) - checkpoints_before),
        ) == (3, 1)
    assert set(checkpoint_dir.find("rdd-*")) <= checkpoints_before


def test_overlapping_config_overrides_restore_original_value(spark):
    conf_key = "spark.sql.shuffle.partitions"
    first_override, second_override = (
        overridden(spark, {conf_key: "3"}) for _ in range(2)
    )
    with ExitStack() as stack:
        with first_override:
            stack.enter_context(second_override)
        assert spark.conf.get(conf_key) == "3"
    assert spark.conf.get(conf_key) == "8"


def test_staging_write_collects_metrics_without_breaking_model_training(spark):
    df = spark.range(20).select(
        array_to_vector(array("id")).alias("features"), expr("id % 2 AS label")
    )
    staged_df, metrics = staged_with(df, rows=count("*"), labels=collect_set("label"))
    assert (metrics.rows, sorted(metrics.labels)) == (20, [0, 1])
    assert tuple(
        staged_with(df.filter("false"), rows=count("*"), most=F.max("label"))[1]
    ) == (0, None)
    assert (
        len(LogisticRegression(maxIter=1).fit(staged_df).transform(staged_df).collect())
        == 20
    )
