"""Physical-plan properties the jobs rely on to scale."""

from __future__ import annotations

import pytest

from tables import data_dir
from geoscore.plans import businesses, rsvp, scorecard


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture()
def root():
    return data_dir("sf0.01")


def test_spatial_joins_are_equi_joins_without_python(spark, root, capsys):
    for df in (businesses.point_in_polygon(spark, root), businesses.radius_join(spark, root),
               scorecard.area_scorecard(spark, root)):
        plan = plan_of(df, capsys)
        assert "BroadcastHashJoin" in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_limits_each_partition_before_the_shuffle(spark, root, capsys):
    plan = plan_of(businesses.nearest_k(spark, root), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_counts_combine_map_side_and_scan_only_used_columns(spark, root, capsys):
    plan = plan_of(rsvp.latest_counts(spark, root), capsys)
    assert "partial_max" in plan
    plan = plan_of(businesses.point_in_polygon(spark, root), capsys)
    assert "ReadSchema: struct<business_id:string,latitude:double,longitude:double>" in plan
