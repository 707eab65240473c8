import pytest

from quarry.plans import cars as K
from quarry.plans import machines as M
from quarry.plans import ticks as T
from tests.compare import assert_same
from tests.conftest import sf_dir

CASES = [
    (K.car_speed_summary, K.CAR_SPEED_SUMMARY_SQL),
    (K.car_speed_deviation, K.CAR_SPEED_DEVIATION_SQL),
    (K.count_window_speed, K.COUNT_WINDOW_SPEED_SQL),
    (K.sliding_count_window_speed, K.SLIDING_COUNT_WINDOW_SPEED_SQL),
    (K.speed_quantile_buckets, K.SPEED_QUANTILE_BUCKETS_SQL),
    (K.reading_feature_transforms, K.READING_FEATURE_TRANSFORMS_SQL),
    (K.speed_density, K.SPEED_DENSITY_SQL),
    (M.machine_event_decode, M.MACHINE_EVENT_DECODE_SQL),
    (T.late_tick_windows, T.LATE_TICK_WINDOWS_SQL),
    (T.window_join_ticks, T.WINDOW_JOIN_TICKS_SQL),
    (T.window_cogroup_ticks, T.WINDOW_COGROUP_TICKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, job, sql):
    assert_same(job(spark, sf_dir()), duck, sql)
