"""Cluster settings scale with the input and the cluster."""

from lategame.plans.tuning import MIB, cluster_conf, shuffle_partitions


def test_partitions_follow_the_data_size():
    assert shuffle_partitions(100 * 1024**4, 8000) == 409_600
    assert shuffle_partitions(10 * MIB, 8) == 24


def test_conf_for_a_large_cluster():
    conf = cluster_conf(100 * 1024**4, executors=1000, cores_per_executor=8)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert int(conf["spark.sql.shuffle.partitions"]) >= 400_000
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
