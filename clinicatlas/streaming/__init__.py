"""Streaming jobs. Each processes the input files added since its last run and returns its output table.

Rerun a job with the same ``output_dir`` to resume. Rows may arrive out of order, duplicated or
arbitrarily late, so no job uses a watermark: seen IDs stay in the state store indefinitely.
"""

from clinicatlas.streaming.pages import (
    stream_daily_archive,
    stream_enriched_facilities,
    stream_listing_ingest,
)
from clinicatlas.streaming.reports import (
    stream_collector_sessions,
    stream_facility_master,
    stream_outcome_windows,
    stream_work_status,
)

__all__ = [
    "stream_collector_sessions",
    "stream_daily_archive",
    "stream_enriched_facilities",
    "stream_facility_master",
    "stream_listing_ingest",
    "stream_outcome_windows",
    "stream_work_status",
]
