"""Message-log jobs against their reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_for, scale_folder
from tripgraph.plans import live, streams
from tripgraph.plans import live_sql as q

CASES = [
    (live.trip_event_decode, q.TRIP_EVENT_DECODE_SQL),
    (live.trip_event_rejects_by_reason, q.TRIP_EVENT_REJECTS_BY_REASON_SQL),
    (live.event_log_continuity, q.EVENT_LOG_CONTINUITY_SQL),
    (live.late_event_profile, q.LATE_EVENT_PROFILE_SQL),
    (live.cohort_event_filter, q.COHORT_EVENT_FILTER_SQL),
    (live.cohort_event_share_by_minute, q.COHORT_EVENT_SHARE_BY_MINUTE_SQL),
    (live.cell_count_zoom_levels, q.CELL_COUNT_ZOOM_LEVELS_SQL),
    (live.cohort_dropoffs_windowed_batch, q.COHORT_DROPOFFS_WINDOWED_BATCH_SQL),
    (live.event_geohash_check, q.EVENT_GEOHASH_CHECK_SQL),
    (live.geohash_cell_decode, q.GEOHASH_CELL_DECODE_SQL),
    (live.cohort_cell_counts, q.COHORT_CELL_COUNTS_SQL),
    (live.live_map_as_of, q.LIVE_MAP_AS_OF_SQL),
    (streams.publish_trip_events, q.PUBLISH_TRIP_EVENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    folder = scale_folder(scale)
    assert_same_rows(job(spark, folder), duck_for(folder), sql)
