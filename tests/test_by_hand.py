"""Query tests on small synthetic inputs with hand-computed results: ties, inclusive bounds, gaps and nulls."""

import math
from datetime import date

import pytest

from fairskies.queries.catalog import all_queries
from tests import awkward_tables
from tests.builders import (
    ABSENT,
    RUN_DATE,
    archive_row,
    build_attempt_responses,
    current_row,
    day,
    forecast_row,
    timestamp_at_hour,
)
from tests.comparing import values

NULL_MEASURES = dict.fromkeys(
    ["rain_sum", "snowfall_sum", "temperature_2m_min", "temperature_2m_max"]
)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a named query on the given input tables."""

    def run_query(name: str, **tables):
        awkward_tables.write(tmp_path, tables)
        return all_queries()[name](spark, str(tmp_path))

    return run_query


def names(*cities):
    return [{"city": city} for city in cities]


def members(*cities):
    return [
        {"city_id": city_id, "city": city} for city_id, city in enumerate(cities, 1)
    ]


def build_max_temperature_rows(city: str, start_date: date, *temperatures, **overrides):
    offset = (start_date - RUN_DATE).days
    return [
        archive_row(1, city, day(offset + n), temperature_2m_max=t, **overrides)
        for n, t in enumerate(temperatures)
    ]


def build_full_day_forecast(batch_seq: int, day_offset: int, **noon_overrides):
    """Build 24 hourly forecast rows for one city."""
    return [
        forecast_row(
            batch_seq,
            "A",
            24 * day_offset + hour,
            **(noon_overrides if hour == 12 else {}),
        )
        for hour in range(24)
    ]


def test_infer_csv_schema_infers_types_and_reports_header_drift(ask):
    contents = {
        "A": "code,rain,note\n3,n/a,\n-4,3.0\n",
        "B": "code,when\n5,2024-10-09\n",
        "C": "",
    }
    files = [
        {"path": f"raw/archive/{RUN_DATE}/archive_meteo_{city}.csv", "content": text}
        for city, text in contents.items()
    ]
    assert values(ask("infer_csv_schema", raw_files=files).drop("dataset")) == [
        ("code", "integer", 2, 1, 3, 0),
        ("note", None, 1, 2, 0, 2),
        ("rain", "double", 1, 2, 1, 1),
        ("when", "string", 1, 2, 1, 0),
    ]


def test_task_id_collision_is_flagged_only_for_distinct_city_names(ask):
    tasks = ask(
        "plan_extraction_tasks",
        city_list=names("Él Rey", "él_rey", "Oslo ", "Oslo ", None),
    )
    assert values(tasks, "city", "task_id", "clash") == [
        ("Oslo ", "extract_oslo_", False),
        ("Él Rey", "extract_él_rey", True),
        ("él_rey", "extract_él_rey", True),
    ]
    assert values(tasks, "current_path")[0] == (
        "raw/forecast/2024-10-27/current_meteo_Oslo .csv",
    )


def test_geocode_candidates_deduplicates_and_skips_failed_responses(ask):
    rows = (
        build_attempt_responses(
            1, None, changes={"geocoding.results.1.latitude": ABSENT}
        )
        * 2
    )
    rows += build_attempt_responses(
        2, "A", changes={"geocoding": (404, '{"results": [{}]}')}
    )
    assert values(ask("geocode_candidates", api_responses=rows).drop("run_date")) == [
        (1, None, 0, "First", 1.5, 2.5),
        (1, None, 1, "Second", None, 9.0),
    ]


def test_geocode_first_match_uses_latest_valid_response(ask):
    relocation = {"geocoding.results.0.latitude": 7.0, "archive": ABSENT}
    rows = (
        build_attempt_responses(1, "A")
        + build_attempt_responses(2, "A", changes=relocation)
        + build_attempt_responses(3, "A", changes={"geocoding.results": []})
    )
    assert values(ask("geocode_first_match", api_responses=rows)) == [
        ("A", RUN_DATE, 2, 7.0, 2.5, 2)
    ]


def test_ambiguous_geocodes_flags_only_distant_same_name_candidates(ask):
    def same_name_candidate(latitude):
        return {
            "geocoding.results.1": {
                "name": "First",
                "latitude": latitude,
                "longitude": 2.5,
            }
        }

    rows = build_attempt_responses(
        1, "Far", changes=same_name_candidate(2.5)
    ) + build_attempt_responses(2, "Far", changes=same_name_candidate(2.5))
    rows += build_attempt_responses(
        3, "Near", changes=same_name_candidate(1.9)
    ) + build_attempt_responses(4, "Other name")
    assert values(ask("ambiguous_geocodes", api_responses=rows)) == [
        ("Far", 2, 1, pytest.approx(111.195, abs=1e-3))
    ]


def test_city_needs_retry_unless_any_attempt_succeeded(ask):
    missing_forecast = {"forecast": ABSENT}
    rows = (
        build_attempt_responses(1, "A")
        + build_attempt_responses(2, "A", changes=missing_forecast)
        + build_attempt_responses(3, "A", day(1), changes=missing_forecast) * 2
    )
    assert values(
        ask("cities_to_retry", api_responses=rows, city_list=names("A", "B", None))
    ) == [
        ("A", day(1), 1, RUN_DATE),
        ("B", RUN_DATE, 0, None),
        ("B", day(1), 0, None),
    ]


def test_archive_range_is_inclusive_and_keeps_duplicates(ask):
    rows = [
        archive_row(1, "A", reading_date)
        for reading_date in (
            date(2022, 12, 31),
            date(2023, 1, 1),
            RUN_DATE,
            RUN_DATE,
            day(1),
        )
    ]
    assert values(ask("filter_archive_range", raw_archive=rows), "date") == [
        (date(2023, 1, 1),),
        (RUN_DATE,),
        (RUN_DATE,),
    ]


def test_forecast_horizon_spans_five_days_with_exclusive_end(ask):
    rows = [forecast_row(1, "A", hour) for hour in (-1, 0, 119, 120)]
    assert values(ask("filter_forecast_horizon", raw_forecast=rows), "time") == [
        (timestamp_at_hour(0),),
        (timestamp_at_hour(119),),
    ]


def test_remerge_treats_only_last_batch_of_run_date_as_latest(ask):
    rows = [
        forecast_row(1, "A", 1, rain=1.0),
        forecast_row(2, "A", 2),
        forecast_row(2, "A", 3),
    ]
    rows += [
        forecast_row(3, "A", 30, run_date=day(1)),
        forecast_row(3, "A", 31, run_date=day(1), rain=1.0),
    ]
    history = ask("remerge_old_run_date", raw_forecast=rows)
    assert values(history, "run_date", "time", "rain") == [
        (RUN_DATE, timestamp_at_hour(3), 0.0),
        (day(1), timestamp_at_hour(31), 1.0),
    ]


def test_history_shapes_counts_distinct_readings_and_includes_empty_histories(ask):
    rows = [forecast_row(1, "A", 0), forecast_row(2, "A", 1), forecast_row(1, "a")]
    assert values(ask("history_shapes", raw_forecast=rows)) == [
        ("archive", 0, 10, 0),
        ("current", 0, 8, 0),
        ("forecast", 2, 8, 2),
    ]


def test_history_head_orders_duplicate_reading_by_latest_batch(ask):
    rows = [current_row(1, city) for city in "AbCDEF"] + [current_row(2, "A")]
    assert values(ask("history_head", raw_current=rows), "pos", "city") == list(
        enumerate("CDEFb")
    )


def test_measure_series_keeps_all_versions_of_a_day_and_drops_nulls(ask):
    rows = [
        archive_row(1, "Port Velmarou", **NULL_MEASURES | {"rain_sum": 0.0}),
        archive_row(1, "port velmarou"),
    ]
    rows.append(archive_row(2, "Port Velmarou", temperature_2m_min=math.nan))
    series = values(ask("city_measure_series", raw_archive=rows), "measure", "value")
    assert series == [
        ("rain_sum", 0.0),
        ("rain_sum", 0.0),
        ("temperature_2m_max", 20.0),
    ]


def test_validation_accepts_boundary_values_and_reports_each_violation_once(ask):
    archive = [
        archive_row(
            1, "A", temperature_2m_min=-90.0, temperature_2m_max=60.0, rain_sum=math.nan
        ),
        archive_row(2, "A", temperature_2m_min=62.0, temperature_2m_max=61.0),
        archive_row(3, "A", rain_sum=-0.1, snowfall_sum=-0.1, temperature_2m_min=20.0),
    ]
    current = [
        current_row(4, "A", cloud_cover=100),
        current_row(5, "A", cloud_cover=101),
    ] * 2
    assert values(
        ask("validate_readings", raw_archive=archive, raw_current=current),
        "batch_seq",
        "rule",
    ) == [
        (2, "min_above_max"),
        (2, "temperature_range"),
        (3, "negative_precipitation"),
        (5, "cloud_range"),
    ]


def test_reconcile_cities_assigns_first_matching_status(ask):
    tables = {
        "raw_archive": [archive_row(1, "New")] * 2,
        "raw_current": [current_row(1, "Known"), current_row(1, "X")],
    }
    reconciled = ask(
        "reconcile_cities",
        city_list=names("New", None),
        city_dim=members("Idle", "Known"),
        **tables,
    )
    assert values(reconciled) == [
        ("Idle", False, 1, 0, 0, 0, "no_data"),
        ("Known", False, 2, 0, 0, 1, "known"),
        ("New", True, None, 2, 0, 0, "new"),
        ("X", False, None, 0, 0, 1, "orphan"),
    ]


def test_merge_growth_audit_uses_batch_order_not_run_date_order(ask):
    rows = [
        current_row(1, "A", run_date=day(1)),
        current_row(2, "A"),
        current_row(2, "A"),
        current_row(3, "B"),
    ]
    audit = ask("merge_growth_audit", raw_current=rows)
    assert values(audit) == [
        ("current", RUN_DATE, 3, 2, 2, 1, 2),
        ("current", day(1), 1, 1, 1, 1, 0),
    ]


def test_dedup_key_without_time_drops_and_duplicates_hours(ask):
    rows = [forecast_row(1, "A", hour, temperature_2m=10.0) for hour in range(3)]
    rows.append(forecast_row(2, "A", 2, temperature_2m=20.0))
    assert values(ask("forecast_dedup_impact", raw_forecast=rows)) == [
        ("A", 3, 2, 2, 1, 15.0, 10.0)
    ]


def test_archive_gaps_merges_null_and_missing_days_and_covers_range_boundaries(ask):
    def january_row(day_of_month: int, batch_seq: int = 1, **overrides):
        return archive_row(
            batch_seq,
            "A",
            date(2023, 1, day_of_month),
            run_date=date(2023, 1, 7),
            **overrides,
        )

    rows = [
        january_row(2),
        january_row(2, 2, **NULL_MEASURES),
        january_row(3, **NULL_MEASURES),
        january_row(5),
        january_row(9),
    ]
    gaps = ask("archive_gaps", raw_archive=rows).selectExpr(
        "day(gap_start)", "day(gap_end)", "n_days"
    )
    assert values(gaps) == [(1, 1, 1), (3, 4, 2), (6, 7, 2)]


def test_reverting_to_earlier_values_creates_new_version(ask):
    rain_by_batch = {1: None, 2: math.nan, 4: 1.0, 7: None}
    rows = [
        archive_row(batch_seq, "A", rain_sum=rain, latitude=float(batch_seq))
        for batch_seq, rain in rain_by_batch.items()
    ]
    revisions = ask("archive_revisions", raw_archive=rows)
    versions = values(
        revisions, "version", "rain_sum", "from_batch_seq", "to_batch_seq"
    )
    assert versions == [(1, None, 1, 4), (2, 1.0, 4, 7), (3, None, 7, None)]


def test_reverting_to_earlier_coordinates_counts_as_change(ask):
    rows = [
        current_row(batch_seq, "A", latitude=latitude)
        for batch_seq, latitude in enumerate([10.0, 10.0, 11.0, 10.0])
    ]
    changes = values(
        ask("coordinate_changes", raw_current=rows),
        "batch_seq",
        "old_latitude",
        "latitude",
        "distance_km",
    )
    one_degree_km = pytest.approx(6371 * math.pi / 180)
    assert changes == [(2, 10.0, 11.0, one_degree_km), (3, 11.0, 10.0, one_degree_km)]


def test_forecast_revisions_skips_incomplete_and_counts_unchanged_forecasts(ask):
    readings = [(10.0, 0.0), (None, 9.0), (14.0, 0.1), (14.0, 0.1)]
    rows = [
        forecast_row(n, "A", temperature_2m=temperature, rain=rain)
        for n, (temperature, rain) in enumerate(readings)
    ]
    assert values(ask("forecast_revisions", raw_forecast=rows * 2)) == [
        ("A", RUN_DATE, 2, 2.0, 4.0, 1)
    ]


def test_forecast_accuracy_scores_only_complete_days_within_horizon(ask):
    rows = build_full_day_forecast(
        1, 4, temperature_2m=23.0, rain=0.2
    ) + build_full_day_forecast(2, 4, temperature_2m=19.0)
    rows += build_full_day_forecast(1, 5) + build_full_day_forecast(1, 0, rain=None)
    archive = [archive_row(1, "A", day(offset)) for offset in (0, 4, 5)]
    accuracy = ask("forecast_accuracy_by_lead", raw_forecast=rows, raw_archive=archive)
    assert values(accuracy) == [("A", 4, 2, 1.0, 2.0, 0.5)]


def test_climate_normals_aggregate_across_years_and_ignore_nulls_per_metric(ask):
    rows = [
        archive_row(1, "A", RUN_DATE, rain_sum=1.0, sunset=timestamp_at_hour(26)),
        archive_row(1, "A", date(2023, 10, 1), rain_sum=0.5, temperature_2m_max=None),
        archive_row(1, "A", date(2024, 1, 1), sunrise=None, **NULL_MEASURES),
    ]
    assert values(ask("monthly_climate_normals", raw_archive=rows)) == [
        ("A", 1, 1, *[None] * 6),
        ("A", 10, 2, 10.0, 20.0, 0.75, 0.0, 0.5, 16.0),
    ]


def test_best_month_requires_twenty_days_and_breaks_ties_by_earliest_month(ask):
    rows = build_max_temperature_rows("A", date(2024, 1, 1), *[20.0] * 19, None)
    rows += build_max_temperature_rows(
        "A", date(2024, 2, 1), *[18.0, 28.0, 17.9, 28.1] * 5
    )
    rows += build_max_temperature_rows(
        "A", date(2024, 3, 1), *[20.0, 0.0] * 15
    ) + build_max_temperature_rows("Wet", RUN_DATE, *[20.0] * 20, rain_sum=1.0)
    assert values(ask("best_month_per_city", raw_archive=rows)) == [
        ("A", 2, 20, 0.5),
        ("Wet", 10, 20, 0.0),
    ]


def test_top_destinations_breaks_ties_by_day_count_then_name(ask):
    rows = [
        row
        for city in "ABCDEFGHIJ"
        for row in build_max_temperature_rows(city, RUN_DATE, *[20.0] * 20)
    ] + build_max_temperature_rows("Z", RUN_DATE, *[20.0] * 21)
    top_destinations = ask("top_destinations_by_month", raw_archive=rows)
    assert values(top_destinations, "rank", "city") == list(enumerate("ZABCDEFGHI", 1))


def test_rollup_year_over_year_change_requires_consecutive_years(ask):
    may_highs = {2021: 5.0, 2023: 10.0, 2024: 18.0}
    rows = [
        row
        for year, high in may_highs.items()
        for row in build_max_temperature_rows("A", date(year, 5, 1), high)
    ]
    rollup = values(
        ask("weather_rollup", raw_archive=rows),
        "level",
        "year",
        "n_days",
        "mean_max",
        "mean_max_change",
    )
    yearly_stats = [(2021, 1, 5.0, None), (2023, 1, 10.0, None), (2024, 1, 18.0, 8.0)]
    assert rollup[:2] == [("all", None, 3, 11.0, None), ("city", None, 3, 11.0, None)]
    assert rollup[2:] == [
        (level, *stats)
        for level in ("city_month", "city_year", "month")
        for stats in yearly_stats
    ]


def test_rolling_windows_use_calendar_days(ask):
    rows = [
        row
        for n, high in {0: 10.0, 6: 20.0, 7: None, 30: None}.items()
        for row in build_max_temperature_rows("A", day(n), high)
    ]
    trend = values(
        ask("rolling_weather_trend", raw_archive=rows),
        "date",
        "mean_max_7d",
        "mean_max_30d",
        "n_days_30d",
    )
    assert trend == [
        (RUN_DATE, 10.0, 10.0, 1),
        (day(6), 15.0, 15.0, 2),
        (day(7), 20.0, 15.0, 3),
        (day(30), None, 20.0, 3),
    ]


def test_dry_spells_end_at_missing_or_null_days_and_break_ties_by_earliest_start(ask):
    rows = [
        archive_row(1, "A", day(n), snowfall_sum=None if n == 15 else 0.0)
        for n in range(22)
        if n != 7
    ]
    spells = ask(
        "longest_dry_spells", raw_archive=[*rows, archive_row(1, "Wet", rain_sum=0.1)]
    )
    assert values(spells) == [("A", RUN_DATE, day(6), 7, 2), ("Wet", None, None, 0, 0)]


def test_clean_daily_series_interpolates_gaps_of_at_most_seven_days(ask):
    observed_highs = {0: None, 1: 20.0, 2: 5.0, 3: 99.9, 9: 28.0, 18: 20.0}
    rows = [
        archive_row(1, "A", day(n), temperature_2m_max=high, rain_sum=1.0 - n)
        for n, high in observed_highs.items()
    ]
    series = values(
        ask("clean_daily_series", raw_archive=rows),
        "date",
        "temperature_2m_max",
        "max_source",
        "rain_sum",
    )
    dates, temperatures, sources, rain_sums = zip(*series)
    assert dates == tuple(map(day, range(19)))
    assert temperatures == (None, *range(20, 29), *[None] * 8, 20)
    assert sources == (
        "missing",
        "observed",
        *["interpolated"] * 7,
        "observed",
        *["missing"] * 8,
        "observed",
    )
    assert rain_sums == (1.0, 0.0, *[None] * 17)
