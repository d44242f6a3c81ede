"""Catalog reports as runnable jobs: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` holds the catalog tables (``{name}.parquet``).  Each job loads
only the tables it needs, with missing-value tokens as NULL, and returns the
lazy result; callers write it or collect it.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from reelframe.operators import models
from reelframe.operators.graph import connected_components, hops_from
from reelframe.operators.random_walk import walk_scores
from reelframe.operators.sketches import (approx_distinct_per_group, approx_quantiles_per_group,
                                          frequent_items)
from reelframe.plans import catalog_matching as G
from reelframe.plans import catalog_summaries as C
from reelframe.plans import catalog_upkeep as U
from reelframe.plans import reports as R
from reelframe.plans.feed_intake import typed_titles
from reelframe.session import materialize, scratch_path
from reelframe.sources.catalog import CATALOG_SCHEMAS, load_raw_table, load_table, stored_present
from reelframe.sources.sinks import read_csv, read_text_lines, to_json_line, write_csv
from reelframe.sources.sinks import write_json_lines as sink_json_lines


def _t(spark: SparkSession, source_dir: str, name: str, stored_filter=None) -> DataFrame:
    return load_table(spark, source_dir, name, stored_filter=stored_filter)


def titles_in_language(spark: SparkSession, source_dir: str, language: str = "uk") -> DataFrame:
    akas = _t(spark, source_dir, "title_akas", F.col("language") == F.lit(language))
    return R.titles_in_language(akas, language)


def people_born_before(spark: SparkSession, source_dir: str, year: int = 1901) -> DataFrame:
    return R.people_born_before(_t(spark, source_dir, "name_basics"), year)


def long_titles(spark: SparkSession, source_dir: str, minutes: int = 120) -> DataFrame:
    return R.long_titles(_t(spark, source_dir, "title_basics"), minutes)


def cast_characters(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.cast_characters(_t(spark, source_dir, "title_principals",
                                stored_present("characters")),
                             _t(spark, source_dir, "name_basics"),
                             _t(spark, source_dir, "title_basics"))


def adult_titles_by_region(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    return R.adult_titles_by_region(_t(spark, source_dir, "title_akas", stored_present("region")),
                                    _t(spark, source_dir, "title_basics"), k)


def series_by_episode_count(spark: SparkSession, source_dir: str, k: int = 50) -> DataFrame:
    return R.series_by_episode_count(_t(spark, source_dir, "title_basics"),
                                     _t(spark, source_dir, "title_episode"), k)


def top_titles_per_decade(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return R.top_titles_per_decade(_t(spark, source_dir, "title_basics"),
                                   _t(spark, source_dir, "title_ratings"), n)


def titles_per_genre_rating(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return R.titles_per_genre_rating(_t(spark, source_dir, "title_basics"),
                                     _t(spark, source_dir, "title_ratings"), n)


def top_titles_per_genre(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return R.top_titles_per_genre(_t(spark, source_dir, "title_basics"),
                                  _t(spark, source_dir, "title_ratings"), n)


def titles_with_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.titles_with_ratings(_t(spark, source_dir, "title_basics"),
                                 _t(spark, source_dir, "title_ratings"))


def episodes_per_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.episodes_per_series(_t(spark, source_dir, "title_episode"),
                                 _t(spark, source_dir, "title_basics"))


def distinct_adult_titles_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.distinct_adult_titles_by_region(_t(spark, source_dir, "title_akas",
                                                stored_present("region")),
                                             _t(spark, source_dir, "title_basics"))


def people_born_19th_century(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.people_born_between(_t(spark, source_dir, "name_basics"), 1801, 1900)


def long_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.long_movies(_t(spark, source_dir, "title_basics", F.col("titleType") == "movie"))


def busiest_people(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    return R.busiest_people(_t(spark, source_dir, "title_principals"),
                            _t(spark, source_dir, "name_basics"), k)


def orphan_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.orphan_credits(_t(spark, source_dir, "title_principals"),
                            _t(spark, source_dir, "name_basics"),
                            _t(spark, source_dir, "title_basics"))


def director_filmography(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.director_filmography(_t(spark, source_dir, "title_crew"),
                                  _t(spark, source_dir, "name_basics"),
                                  _t(spark, source_dir, "title_basics"))


def genre_decade_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.genre_decade_counts(_t(spark, source_dir, "title_basics"))


def known_for_resolved(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.known_for_resolved(_t(spark, source_dir, "name_basics"),
                                _t(spark, source_dir, "title_basics"))


def top_rated_titles(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    return R.top_rated_titles(_t(spark, source_dir, "title_basics"),
                              _t(spark, source_dir, "title_ratings"), k)


def decade_title_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.decade_title_counts(_t(spark, source_dir, "title_basics"))


def characters_played(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.characters_played(_t(spark, source_dir, "title_principals"))


def sentinel_to_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """The alias table with every exact missing-value token as NULL."""
    return _t(spark, source_dir, "title_akas")


def read_akas_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """The alias table exactly as stored: tokens stay text."""
    return load_raw_table(spark, source_dir, "title_akas")


def catalog_missing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.catalog_missing_profile({n: load_raw_table(spark, source_dir, n)
                                      for n in CATALOG_SCHEMAS})


def repeated_catalog_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.repeated_rows(load_raw_table(spark, source_dir, "title_akas"), "title_akas",
                           "titleId").unionByName(
        R.repeated_rows(load_raw_table(spark, source_dir, "title_principals"),
                        "title_principals", "tconst"))


REPORT_COLUMNS = StructType([StructField("str_decade", StringType()),
                             StructField("primaryTitle", StringType()),
                             StructField("top", IntegerType())])


def write_report_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top titles per decade written as header-less gzip CSV, then read back."""
    path = scratch_path(spark, "report-csv")
    write_csv(top_titles_per_decade(spark, source_dir), path)
    return read_csv(spark, path, REPORT_COLUMNS)


def write_json_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings written as JSON lines (nulls kept), then read back with their tconst."""
    path = scratch_path(spark, "ratings-json")
    sink_json_lines(load_raw_table(spark, source_dir, "title_ratings")
                    .select("tconst", "averageRating", "numVotes"), path)
    lines = read_text_lines(spark, path)
    return lines.select(F.get_json_object("line", "$.tconst").alias("tconst"), "line")


# The eight classic reports, in their usual order, as (name, job).
CLASSIC_REPORTS = [
    ("titles_in_language", titles_in_language),
    ("people_born_before", people_born_before),
    ("long_titles", long_titles),
    ("cast_characters", cast_characters),
    ("adult_titles_by_region", adult_titles_by_region),
    ("series_by_episode_count", series_by_episode_count),
    ("top_titles_per_decade", top_titles_per_decade),
    ("titles_per_genre_rating", titles_per_genre_rating),
]


def catalog_report_run(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Run the eight classic reports and write each as a gzip CSV folder.

    Returns (report, folder, rows) with the row count of each folder as
    read back.  ``target`` defaults to a fresh folder under the checkpoint
    root.
    """
    root = target or scratch_path(spark, "catalog-reports")
    out = None
    for name, job in CLASSIC_REPORTS:
        folder = f"{root}/{name}"
        report = job(spark, source_dir)
        write_csv(report, folder)
        counted = read_csv(spark, folder, report.schema).agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("report"), F.lit(folder).alias("folder"), "rows")
        out = counted if out is None else out.unionByName(counted)
    return out


def catalog_reference_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """References between the catalog tables, and how many of them point nowhere."""
    return C.reference_check({n: _t(spark, source_dir, n) for n in CATALOG_SCHEMAS})


def genre_rating_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.genre_rating_trends(_t(spark, source_dir, "title_basics"),
                                 _t(spark, source_dir, "title_ratings"))


def season_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.season_ratings(_t(spark, source_dir, "title_episode"), _t(spark, source_dir, "title_ratings"),
                            _t(spark, source_dir, "title_basics"))


def person_careers(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.person_careers(_t(spark, source_dir, "title_principals"), _t(spark, source_dir, "name_basics"),
                            _t(spark, source_dir, "title_basics"), _t(spark, source_dir, "title_ratings"))


def title_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalog as one nested document per title, also written as compressed JSON lines."""
    documents = materialize(C.title_documents({n: _t(spark, source_dir, n) for n in CATALOG_SCHEMAS}),
                            "title-documents")
    sink_json_lines(documents, scratch_path(spark, "title-documents-json"), compression="gzip")
    return documents


def person_title_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of time a random walk between people and their titles spends at each person."""
    return walk_scores(_t(spark, source_dir, "title_principals"))


def approx_distinct_titles_per_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct titles per region (HyperLogLog++, about 1% error)."""
    akas = _t(spark, source_dir, "title_akas").where(F.col("region").isNotNull())
    return approx_distinct_per_group(akas, "region", "titleId", 0.01, "approx_titles")


def approx_runtime_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile runtime per title type."""
    basics = _t(spark, source_dir, "title_basics").where(F.col("runtimeMinutes").isNotNull())
    return approx_quantiles_per_group(basics, "titleType", "runtimeMinutes",
                                      {"p50": 0.5, "p90": 0.9})


def approx_frequent_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """People holding at least 1% of all credits, counts within 0.1% of all credits."""
    credits = load_raw_table(spark, source_dir, "title_principals")
    return frequent_items(credits, "nconst", 0.01, 0.001).select(
        F.col("item").alias("nconst"), F.col("estimate").alias("approx_credits"))


def collaboration_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of people connected through shared titles, labelled by smallest nconst."""
    return connected_components(_t(spark, source_dir, "title_principals"))


def collaboration_distance(spark: SparkSession, source_dir: str,
                           source: str = "nm0000001") -> DataFrame:
    """Fewest shared-title steps from ``source`` to every reachable person."""
    return hops_from(_t(spark, source_dir, "title_principals"), source)


def rating_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted ratings of held-out titles from catalog attributes."""
    return models.rating_regression(_t(spark, source_dir, "title_basics"),
                                    _t(spark, source_dir, "title_ratings"))


def adult_title_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that a held-out title is adult, from catalog attributes."""
    return models.adult_title_classifier(_t(spark, source_dir, "title_basics"))


def duplicate_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of titles that are probably one work entered several times."""
    return G.duplicate_titles(_t(spark, source_dir, "title_basics"), _t(spark, source_dir, "title_principals"))


def related_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten titles most related to each title through the people on both."""
    return G.related_titles(_t(spark, source_dir, "title_principals"))


def fill_catalog_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog titles with missing values filled from partner records."""
    titles = typed_titles(load_raw_table(spark, source_dir, "title_feed"), "received_at")
    return U.fill_gaps(_t(spark, source_dir, "title_basics"), titles.where("reason is null"))


def anonymize_catalog(spark: SparkSession, source_dir: str, secret: str | None = None) -> DataFrame:
    """The catalog's tables masked and written as a copy that joins; its rows as JSON lines.

    Without a ``secret`` the stand-ins of ids are drawn anew, and no later copy will match.
    """
    copies = U.mask_catalog({n: load_raw_table(spark, source_dir, n) for n in CATALOG_SCHEMAS},
                            secret or secrets.token_hex(32))
    return reduce(DataFrame.unionByName, [
        to_json_line(materialize(rows, f"masked-{name}")).select(F.lit(name).alias("table_name"), "line")
        for name, rows in copies.items()])
