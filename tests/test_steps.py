import pytest

from roadwatch.plans import steps
from tests.conftest import assert_same_rows, duck

STEPS = ["project_lane", "project_travel", "project_segment", "filter_exit_lane",
         "filter_eastbound_range", "filter_segment", "filter_speeders", "event_time",
         "tumbling_hour", "tumbling_seconds", "count_reports", "first_report",
         "vehicle_avg_speed", "vehicle_hourly_speed", "count_speeders", "earliest_speeder",
         "list_speeders", "fastest_vehicle"]


@pytest.mark.parametrize("name", STEPS)
def test_step_matches_reference_sql(spark, small_dir, name):
    df = getattr(steps, f"{name}_job")(spark, small_dir)
    assert_same_rows(df, duck(small_dir), getattr(steps, f"{name.upper()}_SQL"))
