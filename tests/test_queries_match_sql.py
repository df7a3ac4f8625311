"""Each job's rows equal those of its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from helpers import assert_matches_sql
from flightdeck import queries as q
from flightdeck.model import features
from flightdeck.operators import (cleanse, state,
                                  traffic)

SCORES = features.DEPARTURE_DELAY_SCORES_SQL


def test_flagship_at_mid_scale(spark, mid_dir):
    assert_matches_sql(q.busiest_airports_daily(spark, mid_dir), mid_dir,
                       traffic.BUSIEST_AIRPORTS_DAILY_SQL)
