"""Tests for shuffle partition tuning and concurrent job execution."""

import time

import pytest

from carelake.session import run_concurrently, tune_shuffle_partitions


@pytest.mark.parametrize(
    "input_bytes, partitions", [(0, "8"), (2**40, "8192"), (100 * 2**40, "200000")]
)
def test_shuffle_partitions_scale_with_input_size(
    spark, configure, input_bytes, partitions
):
    configure({"spark.sql.shuffle.partitions": "8"})
    tune_shuffle_partitions(spark, input_bytes)
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []

    def run_action(name):
        if name == "failing":
            raise OSError(name)
        time.sleep(0.2)
        completed.append(name)

    with pytest.raises(OSError):
        run_concurrently(spark, run_action, ["failing", "slow"])
    assert completed == ["slow"]
