"""Physical plan shape of the main jobs: no Cartesian products or nested-loop joins, no Python in SQL-only jobs,
filters (including the fence envelope) and column pruning pushed into the ping scan."""

import contextlib
import io

import pytest

from compare import data_root
from sitepulse.plans import catalog, detection, fusion, imagery, macro, vessels

ROOT = data_root("sf0.01")

JOBS = {
    "daily": vessels.daily_port_traffic_counts,
    "features": vessels.vessel_feature_table,
    "profile": vessels.ping_file_profile,
    "hot": vessels.hot_vessel_share,
    "summary": imagery.yearly_detection_summary,
    "suppress": detection.suppress_duplicate_boxes,
    "match": fusion.asof_image_match,
    "scenes": catalog.select_best_scene,
    "fill": macro.fill_indicator_gaps,
}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cartesian_or_python(spark, name):
    text = plan_text(JOBS[name](spark, ROOT))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in text, f"{name} plan contains {bad}"


def test_ping_scan_is_pruned_and_filtered(spark):
    text = plan_text(vessels.daily_port_traffic_counts(spark, ROOT))
    details = [block for block in text.split("\n\n") if "vessel_pings.parquet" in block]
    assert details, "no ping scan in the plan"
    scan = details[0]
    pushed = [line for line in scan.splitlines() if line.startswith("PushedFilters")][0]
    for f in ("IsNotNull(mmsi)", "IsNotNull(lat)", "IsNotNull(lon)"):
        assert f in pushed
    # The envelope of all fences bounds both coordinates, so row groups far from every fence can be skipped.
    for f in ("GreaterThanOrEqual(lat,", "LessThanOrEqual(lat,", "GreaterThanOrEqual(lon,", "LessThanOrEqual(lon,"):
        assert f in pushed
    read_schema = [line for line in scan.splitlines() if line.startswith("ReadSchema")][0]
    assert "vessel_name" not in read_schema and "sog" not in read_schema
