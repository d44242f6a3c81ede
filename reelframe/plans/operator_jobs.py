"""The building blocks of the reports, each run on its own over the catalog.

Every job applies one operator -- a projection, a filter, a join, a count, a
ranking or a column expression -- to the catalog tables, so each can be
checked and timed alone.  ``source_dir`` holds the tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.catalog import decade, decade_label
from reelframe.operators.ranking import cap_per_group as cap
from reelframe.operators.ranking import top_k as head
from reelframe.operators.ranking import top_n_per_group as top_n
from reelframe.sources.catalog import load_table, stored_present


def _t(spark: SparkSession, source_dir: str, name: str, stored_filter=None) -> DataFrame:
    return load_table(spark, source_dir, name, stored_filter=stored_filter)


def project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alias rows reduced to (titleId, title); repeated rows stay."""
    return _t(spark, source_dir, "title_akas").select("titleId", "title")


def derive_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles with a derived decade column (NULL for missing or non-positive years)."""
    basics = _t(spark, source_dir, "title_basics")
    return basics.select("tconst", "startYear", F.when(F.col("startYear") > 0,
                                                       decade("startYear")).alias("decade"))


def filter_equal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles whose titleType equals 'movie' exactly (case-sensitive)."""
    movies = _t(spark, source_dir, "title_basics", F.col("titleType") == "movie")
    return movies.where(F.col("titleType") == "movie").select("tconst", "primaryTitle")


def filter_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """People born strictly before 1901; NULL years drop out."""
    names = _t(spark, source_dir, "name_basics")
    return names.where(F.col("birthYear") < 1901).select("nconst", "birthYear")


def filter_present(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credits whose characters cell is present (neither NULL nor the token)."""
    credits = _t(spark, source_dir, "title_principals", stored_present("characters"))
    return (credits.where(F.col("characters").isNotNull())
            .select("tconst", "ordering", "nconst", "characters"))


def filter_conjunction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alias rows with a region whose title is adult: predicates from both join sides."""
    akas = _t(spark, source_dir, "title_akas", stored_present("region"))
    basics = _t(spark, source_dir, "title_basics").select(F.col("tconst").alias("titleId"),
                                                          "isAdult")
    joined = akas.join(basics, "titleId")
    return (joined.where(F.col("region").isNotNull() & (F.col("isAdult") == 1))
            .select("titleId", "ordering", "region"))


def join_inner_on(spark: SparkSession, source_dir: str) -> DataFrame:
    """Episodes joined to their series on differently named keys."""
    episodes = _t(spark, source_dir, "title_episode")
    basics = _t(spark, source_dir, "title_basics")
    return (episodes.join(basics, episodes.parentTconst == basics.tconst, "inner")
            .select(episodes.tconst, episodes.parentTconst,
                    basics.primaryTitle.alias("seriesTitle")))


def join_inner_using(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles joined to ratings on the shared key, one copy of it kept."""
    return (_t(spark, source_dir, "title_basics").join(_t(spark, source_dir, "title_ratings"),
                                                       "tconst")
            .select("tconst", "primaryTitle", "averageRating"))


def join_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credits resolved against both people and titles (inner on both)."""
    credits = _t(spark, source_dir, "title_principals").select("tconst", "nconst")
    return (credits.join(_t(spark, source_dir, "name_basics").select("nconst", "primaryName"),
                         "nconst")
            .join(_t(spark, source_dir, "title_basics").select("tconst", "primaryTitle"), "tconst")
            .select("tconst", "nconst", "primaryName", "primaryTitle"))


def group_count_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alias rows per present region."""
    akas = _t(spark, source_dir, "title_akas", stored_present("region"))
    return akas.groupBy("region").count()


def group_count_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-NULL episode numbers per series id."""
    episodes = _t(spark, source_dir, "title_episode")
    return episodes.groupBy("parentTconst").agg(F.count("episodeNumber").alias("numbered"))


def top_n_per_group(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The n best-rated titles of each title type, ties by tconst."""
    rated = (_t(spark, source_dir, "title_basics").select("tconst", "titleType")
             .join(_t(spark, source_dir, "title_ratings").select("tconst", "averageRating"),
                   "tconst"))
    return top_n(rated, ["titleType"], [F.desc_nulls_last("averageRating"), F.asc("tconst")], n,
                 "rank").select("titleType", "tconst", "rank")


def cap_per_group(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """Up to n titles per (genres string, rating), lowest tconst first."""
    rated = (_t(spark, source_dir, "title_basics").select("tconst", "genres")
             .join(_t(spark, source_dir, "title_ratings").select("tconst", "averageRating"),
                   "tconst"))
    return cap(rated, ["genres", "averageRating"], n, [F.asc("tconst")], "rank").select(
        "genres", "averageRating", "tconst", "rank")


def sort_desc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alias-row counts per region, sorted by count descending, then region."""
    return group_count_rows(spark, source_dir).orderBy(F.desc("count"), F.asc("region"))


def top_k(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k regions with the most alias rows, ties by region."""
    return head(group_count_rows(spark, source_dir), [F.desc("count"), F.asc("region")], k)


def expr_substring(spark: SparkSession, source_dir: str) -> DataFrame:
    """First three digits of each start year (the year as text)."""
    basics = _t(spark, source_dir, "title_basics")
    return basics.select("tconst", F.substring(F.col("startYear").cast("string"), 1, 3)
                         .alias("century_digits"))


def expr_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start year as text, and that text read back as a number."""
    basics = _t(spark, source_dir, "title_basics")
    text = F.col("startYear").cast("string")
    return basics.select("tconst", text.alias("year_text"),
                         text.try_cast("int").alias("year_again"))


def expr_arithmetic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decade of each positive start year by integer arithmetic."""
    basics = _t(spark, source_dir, "title_basics").where(F.col("startYear") > 0)
    return basics.select("tconst", decade("startYear").alias("decade"))


def expr_concat_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decade labels such as '1990-s' for positive start years."""
    basics = _t(spark, source_dir, "title_basics").where(F.col("startYear") > 0)
    return basics.select("tconst", decade_label("startYear").alias("str_decade"))
