"""Test that intermediate tables are checkpointed to shared storage and that their size sets the join strategy."""

from __future__ import annotations

from tickmere.llm.tables import checkpoint_and_maybe_broadcast, stored


def executed_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_stored_writes_to_checkpoint_dir_and_preserves_session_conf(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    df = stored(spark.range(10).repartition(2), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )
    assert (df.count(), spark.conf.get(conf_key)) == (10, "false")


def test_broadcasts_small_table(spark, setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "BroadcastHashJoin" in executed_plan(
        spark.range(100).join(checkpoint_and_maybe_broadcast(spark.range(10)), "id"),
        capsys,
    )


def test_uses_skew_join_for_hot_key_above_broadcast_limit(spark, small_tasks, capsys):
    skewed_df = spark.range(0, 9000, 1, 4).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS payload"
    )
    plan = executed_plan(
        skewed_df.join(
            checkpoint_and_maybe_broadcast(skewed_df.groupBy("key").count()), "key"
        ),
        capsys,
    )
    assert "SortMergeJoin(skew=true)" in plan and "Broadcast" not in plan
