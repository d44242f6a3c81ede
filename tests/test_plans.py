"""Physical plans of the reports: pushed filters, bounded top-N, no Python."""

from __future__ import annotations

import pytest

from reelframe.plans import catalog_jobs as J


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,pushed", [
    ("titles_in_language", "EqualTo(language,uk)"),
    ("long_movies", "EqualTo(titleType,movie)"),
    ("adult_titles_by_region", "EqualTo(isAdult,1)"),
    ("adult_titles_by_region", "Not(EqualTo(region,\\N))"),
    ("people_born_before", "LessThan(birthYear,1901)"),
    ("long_titles", "GreaterThan(runtimeMinutes,120)"),
    ("top_titles_per_decade", "GreaterThan(startYear,0)"),
])
def test_filters_reach_the_scan(spark, sf001, name, pushed):
    assert pushed in _plan(getattr(J, name)(spark, sf001))


@pytest.mark.parametrize("name", ["top_titles_per_decade", "titles_per_genre_rating",
                                  "top_titles_per_genre"])
def test_top_n_per_group_trims_before_shuffle(spark, sf001, name):
    assert "WindowGroupLimit" in _plan(getattr(J, name)(spark, sf001))


@pytest.mark.parametrize("name", ["adult_titles_by_region", "series_by_episode_count"])
def test_global_top_k_is_bounded(spark, sf001, name):
    assert "TakeOrderedAndProject" in _plan(getattr(J, name)(spark, sf001))


@pytest.mark.parametrize("name", ["titles_in_language", "people_born_before", "long_titles",
                                  "cast_characters", "adult_titles_by_region",
                                  "series_by_episode_count", "top_titles_per_decade",
                                  "titles_per_genre_rating", "busiest_people",
                                  "characters_played"])
def test_reports_stay_in_the_jvm(spark, sf001, name):
    plan = _plan(getattr(J, name)(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                        "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(J.titles_in_language(spark, sf001))
    assert "ReadSchema: struct<title:string,language:string>" in plan


LAZY_JOBS = [(J, n) for n in (
    "titles_in_language", "people_born_before", "long_titles", "cast_characters",
    "adult_titles_by_region", "series_by_episode_count", "top_titles_per_decade",
    "titles_per_genre_rating", "top_titles_per_genre", "titles_with_ratings",
    "episodes_per_series", "distinct_adult_titles_by_region", "busiest_people", "orphan_credits",
    "director_filmography", "genre_decade_counts", "characters_played", "known_for_resolved",
    "top_rated_titles", "decade_title_counts", "catalog_missing_profile",
    "repeated_catalog_rows", "approx_distinct_titles_per_region", "approx_runtime_quantiles")]


@pytest.mark.parametrize("module,name", LAZY_JOBS)
def test_no_cross_products(spark, sf001, module, name):
    plan = _plan(getattr(module, name)(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_no_cross_products_in_feed_and_dump_jobs(spark, sf001):
    from reelframe.plans import dump_jobs, feed_jobs, operator_jobs
    jobs = [dump_jobs.parse_title_dumps, dump_jobs.quarantine_dump_lines, dump_jobs.dump_change_log,
            dump_jobs.infer_delimited_schema, feed_jobs.profile_value_types,
            feed_jobs.unify_field_types, feed_jobs.order_fields, feed_jobs.schema_drift_by_day,
            feed_jobs.build_key_aliases, feed_jobs.anonymize_keep_keys, feed_jobs.late_feed_records,
            operator_jobs.join_bridge, operator_jobs.filter_conjunction, operator_jobs.top_k]
    for job in jobs:
        plan = _plan(job(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job
