"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""

from clinicatlas.plans.archive import (
    archive_entries,
    archive_replay,
    daily_archive_upsert,
    place_location_arrays,
)
from clinicatlas.plans.exports import (
    export_read_back,
    facility_batches_union,
    facility_flat_export,
    standardized_records,
)
from clinicatlas.plans.facilities import (
    approx_distance_quantiles,
    approx_distinct_facilities,
    facility_change_history,
    facility_contact_list,
    facility_entities,
    facility_master,
    field_completeness,
    listing_changes,
    opening_hours,
    search_cover_plan,
    species_coverage,
    veterinarian_roster,
    website_chains,
)
from clinicatlas.plans.geo import (
    coverage_by_state,
    doubtful_not_found,
    duplicate_facility_pairs,
    facility_density_clusters,
    facility_geocoding,
    facility_points,
    nearest_facilities,
    radius_search,
    reported_distance_check,
)
from clinicatlas.plans.logs import (
    approx_frequent_errors,
    log_events,
    log_work_row_times,
)
from clinicatlas.plans.models import (
    practice_type_model,
    record_match_model,
    search_yield_model,
    service_regions,
)
from clinicatlas.plans.pages import (
    capture_ingest,
    detail_contacts,
    detail_page_checks,
    detail_records,
    detail_sections,
    detail_social_links,
    detail_visit_resolution,
    extraction_rule_repair,
    link_substring_matches,
    listing_page_checks,
    listing_records,
    markup_drift,
    refresh_resolution,
    repaired_detail_records,
    result_names,
    revisit_records,
    search_outcomes,
    web_page_fields,
    web_page_links,
    wrong_hospital_pages,
)
from clinicatlas.plans.run import (
    directory_city_files,
    directory_run,
    directory_run_resume,
    successive_runs,
)
from clinicatlas.plans.work_list import (
    archive_key_collisions,
    attempt_resolution,
    pending_work,
    work_list_after_run,
    work_list_backup,
    work_list_extend,
    work_list_progress,
    work_list_status_merge,
)

__all__ = [
    "approx_distance_quantiles",
    "approx_distinct_facilities",
    "approx_frequent_errors",
    "archive_entries",
    "archive_key_collisions",
    "archive_replay",
    "attempt_resolution",
    "capture_ingest",
    "coverage_by_state",
    "daily_archive_upsert",
    "detail_contacts",
    "detail_page_checks",
    "detail_records",
    "detail_sections",
    "detail_social_links",
    "detail_visit_resolution",
    "directory_city_files",
    "directory_run",
    "directory_run_resume",
    "doubtful_not_found",
    "duplicate_facility_pairs",
    "export_read_back",
    "extraction_rule_repair",
    "facility_batches_union",
    "facility_change_history",
    "facility_contact_list",
    "facility_density_clusters",
    "facility_entities",
    "facility_flat_export",
    "facility_geocoding",
    "facility_master",
    "facility_points",
    "field_completeness",
    "link_substring_matches",
    "listing_changes",
    "listing_page_checks",
    "listing_records",
    "log_events",
    "log_work_row_times",
    "markup_drift",
    "nearest_facilities",
    "opening_hours",
    "pending_work",
    "place_location_arrays",
    "practice_type_model",
    "radius_search",
    "record_match_model",
    "refresh_resolution",
    "repaired_detail_records",
    "reported_distance_check",
    "result_names",
    "revisit_records",
    "search_cover_plan",
    "search_outcomes",
    "search_yield_model",
    "service_regions",
    "species_coverage",
    "standardized_records",
    "successive_runs",
    "veterinarian_roster",
    "web_page_fields",
    "web_page_links",
    "website_chains",
    "work_list_after_run",
    "work_list_backup",
    "work_list_extend",
    "work_list_progress",
    "work_list_status_merge",
    "wrong_hospital_pages",
]
