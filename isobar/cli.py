"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files isobar.zip --conf spark.checkpoint.dir=hdfs:///shared/isobar \\
        isobar/cli.py monthly_district_table /data/weather /data/out/monthly

(or ``python -m isobar.cli ...`` against a local master).  The session
comes from the environment; jobs keep their own outputs under the shared
checkpoint folder, and the returned table is written to the given path.
``weather_reports_from_files`` keeps all its outputs under ``--outputs`` and, with
``--stations``, reads weather CSV files directly.  Streaming jobs read a landing folder instead of a table folder and run from
:mod:`isobar.streaming.jobs`.
"""

import argparse

from pyspark.sql import SparkSession

from isobar.plans import analysis, climate, clean, files, incremental, ingest, models, monthly, reports

JOBS = {
    "clean_weather_table": clean.clean_weather_table,
    "clean_weather_by_month_partitions": clean.clean_weather_by_month_partitions,
    "monthly_district_table": monthly.monthly_district_table,
    "monthly_district_report": monthly.monthly_district_report,
    "peak_precipitation_report": monthly.peak_precipitation_report,
    "monthly_path_reconciliation": monthly.monthly_path_reconciliation,
    "monthly_district_table_from_feed": monthly.monthly_district_table_from_feed,
    "radiation_share_by_month": climate.radiation_share_by_month,
    "weekly_max_temperature": climate.weekly_max_temperature_job,
    "hottest_week_per_year": climate.hottest_week_per_year,
    "may_evapotranspiration_model": models.may_evapotranspiration_model,
    "scenario_scoring": models.scenario_scoring,
    "key_split_may_model": models.key_split_may_model,
    "model_stage_counts": models.model_stage_counts,
    "may_model_holdout_metrics_by_district": models.may_model_holdout_metrics_by_district,
    "monthly_evapotranspiration_models": models.monthly_evapotranspiration_models,
    "evapotranspiration_residual_outliers": models.evapotranspiration_residual_outliers,
    "may_feature_correlations": models.may_feature_correlations,
    "read_weather_files": ingest.read_weather_files,
    "read_weather_lines": ingest.read_weather_lines,
    "weather_line_validation": ingest.weather_line_validation,
    "delivery_file_audit": ingest.delivery_file_audit,
    "weather_file_ingest": ingest.weather_file_ingest,
    "clean_table_upsert": incremental.clean_table_upsert,
    "incremental_monthly_refresh": incremental.incremental_monthly_refresh,
    "observation_dedup": reports.observation_dedup_job,
    "clean_weather_table_as_listed": clean.clean_weather_table_as_listed,
    "weather_reports_from_files": files.weather_reports_from_files,
}
JOBS.update(
    {
        name: getattr(analysis, name)
        for name in (
            "station_neighbour_check station_break_points monthly_climate_grid regional_storm_events monthly_restatement_report "
            "district_drought_index district_temperature_trend temperature_quantiles_for_any_period may_low_evapotranspiration_conditions"
        ).split()
    }
)
JOBS.update(
    {
        name: getattr(reports, name)
        for name in (
            "district_lookup location_reference_check location_name_history unknown_location_readings "
            "observation_quality_profile date_text_audit late_arrival_report conflicting_daily_readings "
            "station_coverage_report iterative_outlier_screen reporting_gaps gap_filled_daily_series "
            "rolling_7day_precipitation dry_spell_runs heatwave_events day_over_day_temperature_change "
            "cumulative_growing_degree_days peak_month_per_district top_wettest_district_months "
            "yearly_district_summary district_climate_rollup monthly_climatology "
            "temperature_anomaly_by_district_month radiation_share_by_district_month "
            "radiation_share_by_year_month weekly_max_temperature_by_district rain_day_counts "
            "monthly_temperature_extremes elevation_band_climate daily_network_summary wind_rose_counts "
            "monthly_wetness_rank year_over_year_monthly_change precipitation_consistency_check "
            "approx_temperature_quantiles approx_distinct_stations_per_month climate_zone_clustering "
            "wettest_week_per_district station_freshness"
        ).split()
    }
)
# Jobs that continue where their last run ended when given its folder.
KEEPING_STATE = {"weather_file_ingest", "clean_table_upsert", "incremental_monthly_refresh"}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Run an isobar job and write its result as Parquet.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source_dir", help="folder holding observations/locations/feed_lines/scenarios .parquet")
    parser.add_argument("out", help="where to write the result")
    parser.add_argument("--state", help=f"folder kept between runs, for {', '.join(sorted(KEEPING_STATE))}")
    parser.add_argument("--outputs", help="folder for all outputs of weather_reports_from_files")
    parser.add_argument("--stations", help="station list CSV; weather_reports_from_files then reads source_dir as weather CSV files")
    args = parser.parse_args(argv)
    if args.state and args.job not in KEEPING_STATE:
        parser.error(f"{args.job} keeps no state between runs")
    if (args.outputs or args.stations) and args.job != "weather_reports_from_files":
        parser.error(f"{args.job} takes no --outputs or --stations")
    if args.stations and not args.outputs:
        parser.error("--stations needs --outputs")
    spark = SparkSession.builder.appName(f"isobar-{args.job}").getOrCreate()
    if args.stations:
        files.run_reports_from_csv(spark, args.source_dir, args.stations, args.outputs).write.mode("overwrite").parquet(args.out)
        return
    options = {name: value for name, value in (("state", args.state), ("out", args.outputs)) if value}
    JOBS[args.job](spark, args.source_dir, **options).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
