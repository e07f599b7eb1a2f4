"""How labelled pairs are divided for the attack model."""

from __future__ import annotations

import datetime as dt

import pytest

from logsift.plans.models import held_out_pairs


def _pairs(spark, yes, no):
    # Made-up verdicts for the test.
    rows = [(f"10.0.0.{k}", dt.datetime(2026, 3, 5, k % 24), 1.0 if k < yes else 0.0) for k in range(yes + no)]
    return spark.createDataFrame(rows, "srcip string, hour timestamp, label double")


def test_each_verdict_stays_in_training(spark):
    for fold in range(5):
        for yes, no in ((1, 1), (1, 3), (2, 40)):
            rows = held_out_pairs(_pairs(spark, yes, no), fold, 0.3).collect()
            assert {r.label for r in rows if not r.held_out} == {0.0, 1.0}
            again = held_out_pairs(_pairs(spark, yes, no).repartition(3), fold, 0.3).collect()
            assert sorted(rows) == sorted(again)


def test_one_verdict_is_not_enough(spark):
    with pytest.raises(ValueError):
        held_out_pairs(_pairs(spark, 0, 5), 0, 0.3)
