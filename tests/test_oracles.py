"""Each query against its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import importlib

import pytest
from helpers import compare_with_sql

# (module, query function, reference SQL constant, key columns)
CASES = [
    ("timeseries", "prepare_timeseries", "PREPARE_TIMESERIES_SQL", ["deployment", "mode", "time"]),
    ("timeseries", "cleaning_report", "CLEANING_REPORT_SQL", ["deployment", "mode"]),
    ("timeseries", "slice_time", "SLICE_TIME_SQL", ["deployment", "mode", "time"]),
    ("timeseries", "coverage_attributes", "COVERAGE_ATTRIBUTES_SQL", ["deployment", "mode"]),
    ("timeseries", "interpolate_position", "INTERPOLATE_POSITION_SQL", ["deployment", "mode", "time"]),
    ("profiles", "number_dives", "NUMBER_DIVES_SQL", ["deployment", "mode", "start_time", "end_time", "profile_time"]),
    ("profiles", "select_dive", "SELECT_DIVE_SQL", ["deployment", "mode", "time"]),
    ("profiles", "long_profiles", "LONG_PROFILES_SQL", ["deployment", "mode", "time"]),
    ("profiles", "sample_profiles_by_position", "SAMPLE_PROFILES_BY_POSITION_SQL", ["deployment", "mode", "position"]),
    ("profiles", "detect_profiles", "DETECT_PROFILES_SQL", ["deployment", "mode", "start_time"]),
    ("profiles", "dive_summary", "DIVE_SUMMARY_SQL", ["deployment", "mode", "dive"]),
    ("imagery", "image_metadata", "IMAGE_METADATA_SQL", ["path"]),
    ("imagery", "image_depth_histogram", "IMAGE_DEPTH_HISTOGRAM_SQL", ["deployment", "depth_bin"]),
    ("imagery", "audit_image_names", "AUDIT_IMAGE_NAMES_SQL", ["deployment"]),
    ("imagery", "image_batch_sample", "IMAGE_BATCH_SAMPLE_SQL", ["deployment", "path"]),
    ("imagery", "image_listing_export", "IMAGE_LISTING_EXPORT_SQL", ["path"]),
    ("quality", "outlier_iqr", "OUTLIER_IQR_SQL", ["deployment", "mode", "time"]),
    ("quality", "outlier_std", "OUTLIER_STD_SQL", ["deployment", "mode", "time"]),
    ("quality", "describe_sensors", "DESCRIBE_SENSORS_SQL", ["deployment", "mode", "sensor"]),
    ("quality", "daily_sensor_coverage", "DAILY_SENSOR_COVERAGE_SQL", ["deployment", "mode", "day", "sensor"]),
    ("quality", "dark_count_correction", "DARK_COUNT_CORRECTION_SQL", ["deployment", "mode", "time"]),
    ("quality", "rolling_stats", "ROLLING_STATS_SQL", ["deployment", "mode", "time"]),
    ("quality", "despike", "DESPIKE_SQL", ["deployment", "mode", "time"]),
    ("quality", "savitzky_golay", "SAVITZKY_GOLAY_SQL", ["deployment", "mode", "time"]),
    ("quality", "rolling_quantile", "ROLLING_QUANTILE_SQL", ["deployment", "mode", "time"]),
    ("quality", "horizontal_outliers", "HORIZONTAL_OUTLIERS_SQL", ["deployment", "mode", "dive"]),
    ("quality", "find_bad_profiles", "FIND_BAD_PROFILES_SQL", ["deployment", "mode", "dive"]),
    ("quality", "qc_dive_flags", "QC_DIVE_FLAGS_SQL", ["deployment", "mode", "dive"]),
    ("quality", "mixed_layer_depth", "MIXED_LAYER_DEPTH_SQL", ["deployment", "mode", "dive"]),
    ("quality", "mask_below_mld", "MASK_BELOW_MLD_SQL", ["deployment", "mode", "time"]),
    ("quality", "mld_trailing_mean", "MLD_TRAILING_MEAN_SQL", ["deployment", "mode", "dive"]),
    ("quality", "sampling_histogram", "SAMPLING_HISTOGRAM_SQL", ["deployment", "mode", "depth_bin", "spacing_bin"]),
    ("quality", "qc_physics", "QC_PHYSICS_SQL", ["deployment", "mode", "time", "variable"]),
    ("quality", "qc_par", "QC_PAR_SQL", ["deployment", "mode", "time"]),
    ("quality", "photic_depth", "PHOTIC_DEPTH_SQL", ["deployment", "mode", "dive"]),
    ("quality", "section_grid", "SECTION_GRID_SQL", ["deployment", "mode", "dive", "depth_bin"]),
    ("quality", "section_grid_auto", "SECTION_GRID_AUTO_SQL", ["deployment", "mode", "dive", "depth_bin"]),
    ("physics", "oxygen_metrics", "OXYGEN_METRICS_SQL", ["deployment", "mode", "time"]),
    ("physics", "catalog_cast_report", "CATALOG_CAST_REPORT_SQL", ["deployment", "mode", "column_name"]),
    ("physics", "surface_track_distance", "SURFACE_TRACK_DISTANCE_SQL", ["deployment", "mode"]),
    ("physics", "deployment_summary", "DEPLOYMENT_SUMMARY_SQL", ["deployment"]),
    ("manifests", "segment_conversion", "SEGMENT_CONVERSION_SQL", ["flight_path"]),
    ("manifests", "conversion_report", "CONVERSION_REPORT_SQL", ["source", "folder"]),
    ("manifests", "extension_audit", "EXTENSION_AUDIT_SQL", ["deployment", "suffix"]),
    ("manifests", "shore_archive_sync", "SHORE_ARCHIVE_SYNC_SQL", ["source_path"]),
    ("manifests", "cache_normalize_plan", "CACHE_NORMALIZE_PLAN_SQL", ["source_path"]),
    ("manifests", "filter_manifest_paths", "FILTER_MANIFEST_PATHS_SQL", ["path"]),
    ("manifests", "rename_plan", "RENAME_PLAN_SQL", ["path"]),
    ("manifests", "deployment_validation", "DEPLOYMENT_VALIDATION_SQL", ["deployment", "project", "mode"]),
    ("configs", "camera_config_timeline", "CAMERA_CONFIG_TIMELINE_SQL", ["deployment", "file_name", "line_no"]),
    ("configs", "camera_settings_timeline", "CAMERA_SETTINGS_TIMELINE_SQL", ["deployment", "file_name"]),
    ("products", "write_trajectory", "WRITE_TRAJECTORY_SQL", ["deployment", "mode", "time"]),
    ("products", "write_profile_products", "WRITE_PROFILE_PRODUCTS_SQL", ["deployment", "mode", "profile_time", "time"]),
    ("products", "profile_layer_means", "PROFILE_LAYER_MEANS_SQL", ["deployment", "mode", "profile_name", "layer_top"]),
    ("products", "acoustics_exports", "ACOUSTICS_EXPORTS_SQL", ["deployment", "mode", "time"]),
    ("physics", "depth_from_pressure", "DEPTH_FROM_PRESSURE_SQL", ["deployment", "mode", "time"]),
    ("manifests", "file_latency_report", "FILE_LATENCY_REPORT_SQL", ["deployment"]),
    ("segments", "segment_gaps", "SEGMENT_GAPS_SQL", ["deployment", "mission", "first_missing"]),
    ("segments", "realtime_agreement", "REALTIME_AGREEMENT_SQL", ["deployment", "mode", "segment", "copy_file"]),
    ("timeseries", "missing_navigation", "MISSING_NAVIGATION_SQL", ["deployment", "mode"]),
    ("imagery", "annotation_table", "ANNOTATION_TABLE_SQL", ["path"]),
    ("profiles", "summarize_profiles", "SUMMARIZE_PROFILES_SQL", ["deployment", "mode", "start_time"]),
]


def _run(spark, root, module, func, sql, keys):
    mod = importlib.import_module(f"glissade.plans.{module}")
    df = getattr(mod, func)(spark, root)
    compare_with_sql(df, getattr(mod, sql), root, keys, rtol=1e-7, atol=1e-7)


@pytest.mark.parametrize("module,func,sql,keys", CASES, ids=[c[1] for c in CASES])
def test_query_matches_sql_on_small_tables(spark, sf001, module, func, sql, keys):
    _run(spark, sf001, module, func, sql, keys)


@pytest.mark.parametrize("module,func,sql,keys", CASES, ids=[c[1] for c in CASES])
def test_query_matches_sql_on_odd_tables(spark, odd, module, func, sql, keys):
    _run(spark, odd, module, func, sql, keys)
