"""Physical plans keep the work in the JVM and shuffle only where needed."""

from __future__ import annotations

import pytest

from marquee.plans import forecasts, history, listings, quality, responses, schedule


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


ALL = [
    listings.listings_clean, forecasts.forecasts_clean, schedule.schedule,
    schedule.day_weather, schedule.holiday_lookup, responses.page_records,
    responses.missing_pages, quality.duplicate_listings, quality.forecast_coverage,
    history.price_history, history.venue_rankings, history.current_schedule,
    history.market_week_prices, history.distinct_events_approx,
]


@pytest.mark.parametrize("query", ALL, ids=lambda q: q.__name__)
def test_no_python_and_no_cartesian_product(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


@pytest.mark.parametrize("query", [listings.listings_clean, forecasts.forecasts_clean,
                                   listings.first_venue, responses.page_records])
def test_cleaning_never_shuffles(spark, small_dir, query):
    assert "Exchange" not in _plan(query(spark, small_dir))


def test_test_flag_and_nested_fields_reach_the_scan(spark, small_dir):
    plan = _plan(listings.listings_clean(spark, small_dir))
    assert "PushedFilters: [IsNotNull(test), Not(EqualTo(test,true))]" in plan
    text = " ".join(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "images" not in text and "promoter" not in text and "postalCode" in text


def test_forecast_scan_reads_only_needed_period_fields(spark, small_dir):
    plan = _plan(forecasts.forecasts_clean(spark, small_dir))
    assert "detailedForecast" not in plan and "windSpeed" not in plan


def test_scope_filter_is_pushed_down(spark, small_dir):
    plan = _plan(listings.within_scope(spark, small_dir))
    assert "In(country, [US])" in plan or "EqualTo(country,US)" in plan


def test_pages_of_a_request_are_not_gathered(spark, small_dir):
    """One request may have any number of pages; they are matched row by row."""
    plan = _plan(responses.missing_pages(spark, small_dir))
    assert "collect_set" not in plan and "LeftAnti" in plan
