"""Session helpers: the shared folder and partition sizing."""

from __future__ import annotations

from salesmart.session import fresh_name, recommended_conf, run_folder, shared_dir, shuffle_partitions_for


def test_shared_dir_comes_from_the_session(spark):
    base = shared_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert run_folder(spark, "x").startswith(base + "/salesmart/x_")


def test_fresh_names_differ():
    assert fresh_name("a") != fresh_name("a")


def test_shuffle_partitions_scale_with_input():
    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(100 * 2**40) == 100 * 2**40 // (256 * 2**20)
    assert recommended_conf()["spark.sql.adaptive.skewJoin.enabled"] == "true"
