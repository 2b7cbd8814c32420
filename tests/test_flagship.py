import os

import pytest

from rivulet.plans.flagship import FLAGSHIP_TOP_EVENT_TYPES_SQL, flagship_top_event_types
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_flagship_matches_sql(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    n = assert_same(flagship_top_event_types(spark, folder), folder, FLAGSHIP_TOP_EVENT_TYPES_SQL)
    assert n > 0
