"""Attribution and funnels don't depend on how a device's time is cut."""

import pytest

from clickstar.plans import journeys
from tests.compare import assert_same


@pytest.mark.parametrize("chunk_s", [60, 7200, 10 ** 9])
def test_touches_are_carried_over_any_stretch_of_time(spark, medium, chunk_s):
    assert_same(journeys.checkout_referrer_attribution(spark, medium, chunk_s), medium, journeys.CHECKOUT_REFERRER_ATTRIBUTION_SQL)


def test_every_cohort_starts_whole(spark, odd):
    rows = journeys.device_retention_cohorts(spark, odd).collect()
    assert {r.cohort_date for r in rows} == {r.cohort_date for r in rows if r.day_number == 0 and r.retention == 1}
    assert all(0 < r.n_devices <= r.cohort_size for r in rows)
