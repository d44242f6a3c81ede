"""Catalog reports over the seven catalog tables.

Each report is a function from DataFrames to a DataFrame.  Inputs are the
tables as returned by ``reelframe.sources.catalog.load_table`` (missing-value
tokens already NULL).  Constants are parameters with the classic defaults.

Scale notes, shared by all reports:

- Filters are written on bare columns so they reach the Parquet scan.
- Joins carry no broadcast hint: titles, people and ratings all grow with the
  catalog, so Spark chooses from statistics and adaptive execution revises it.
- Where a join key is skewed (a hot person in credits, hot series in
  episodes) the skewed side is aggregated to one row per key before the join,
  or the join is left to adaptive skew handling when rows must survive.
- Top-N and top-k cuts stay next to their sort so they are planned as
  ``WindowGroupLimit`` / ``TakeOrderedAndProject`` and trim rows map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions.catalog import decade, decade_label, list_items
from reelframe.operators.ranking import top_k, top_k_ranked, top_n_per_group


# --- the eight classic reports -------------------------------------------------

# A JSON array of strings and nothing else; the strings themselves are parsed later.
_STRING = r'"(?:[^"\\]++|\\.)*+"[ \t\r\n]*+'
STRING_ARRAY = rf"\A[ \t\r\n]*+\[[ \t\r\n]*+(?:{_STRING}(?:,[ \t\r\n]*+{_STRING})*+)?+\][ \t\r\n]*+\z"


def titles_in_language(akas: DataFrame, language: str = "uk") -> DataFrame:
    """Alias rows whose language equals ``language`` exactly -> (title, language).

    Case-sensitive and untrimmed; region is not consulted and repeated alias
    rows stay repeated.
    """
    return akas.where(F.col("language") == F.lit(language)).select("title", "language")


def people_born_before(names: DataFrame, year: int = 1901) -> DataFrame:
    """People with birthYear strictly below ``year`` -> (primaryName, birthYear)."""
    return names.where(F.col("birthYear") < F.lit(year)).select("primaryName", "birthYear")


def long_titles(basics: DataFrame, minutes: int = 120) -> DataFrame:
    """Titles of any type running longer than ``minutes`` -> (primaryTitle, runtimeMinutes)."""
    return (basics.where(F.col("runtimeMinutes") > F.lit(minutes))
            .select("primaryTitle", "runtimeMinutes"))


def cast_characters(principals: DataFrame, names: DataFrame, basics: DataFrame) -> DataFrame:
    """Credits naming a character, with the person's and the title's names.

    Inner matches on both sides, one row per credit row (repeats kept), the
    characters cell returned unparsed.  The credit table is the large side;
    the hot person is handled by adaptive skew-join splitting, since every
    credit row must survive.
    """
    credits = principals.where(F.col("characters").isNotNull()).select(
        "tconst", "nconst", "characters")
    return (credits
            .join(basics.select("tconst", "primaryTitle"), "tconst")
            .join(names.select("nconst", "primaryName"), "nconst")
            .select("primaryName", "primaryTitle", "characters"))


def adult_titles_by_region(akas: DataFrame, basics: DataFrame, k: int = 100) -> DataFrame:
    """Alias rows of adult titles counted per region; the ``k`` largest regions.

    Counts alias rows (several aliases of one title count each time).  Ties
    are broken by region ascending.  Titles are unique by tconst, so a
    semi-join keeps exactly the inner-join rows without carrying title
    columns through the shuffle; the count is combined map-side, which keeps
    the few heavy regions cheap.
    """
    adult = basics.where(F.col("isAdult") == 1).select(F.col("tconst").alias("titleId"))
    counts = (akas.where(F.col("region").isNotNull())
              .join(adult, "titleId", "left_semi")
              .groupBy("region").count())
    return top_k(counts, [F.desc("count"), F.asc("region")], k)


def series_by_episode_count(basics: DataFrame, episodes: DataFrame, k: int = 50) -> DataFrame:
    """Episodes numbered above zero per parent title text; the ``k`` largest.

    Series sharing a primaryTitle merge, a missing title is one NULL group.
    Episodes are first counted per parent id, so the hot series collapse to
    one row each before they meet the title table.
    """
    per_parent = (episodes.where(F.col("episodeNumber") > 0)
                  .groupBy("parentTconst").agg(F.count("*").alias("n")))
    per_title = (per_parent
                 .join(basics.select(F.col("tconst").alias("parentTconst"), "primaryTitle"),
                       "parentTconst")
                 .groupBy("primaryTitle").agg(F.sum("n").alias("episode_count")))
    return top_k(per_title, [F.desc("episode_count"), F.asc_nulls_last("primaryTitle")], k)


def _rated_titles(basics: DataFrame, ratings: DataFrame, cols: list[str]) -> DataFrame:
    return basics.select("tconst", *cols).join(
        ratings.select("tconst", "averageRating", "numVotes"), "tconst")


def top_titles_per_decade(basics: DataFrame, ratings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-rated titles of each decade -> (str_decade, primaryTitle, top)."""
    return decade_charts(basics, ratings, n).drop("tconst")


def decade_charts(basics: DataFrame, ratings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-rated titles of each decade -> (str_decade, tconst, primaryTitle, top).

    Ranked by averageRating descending (NULL last), ties by tconst; titles
    without a positive startYear drop out; votes play no part.
    """
    rated = (_rated_titles(basics.where(F.col("startYear") > 0), ratings,
                           ["primaryTitle", "startYear"])
             .withColumn("decade", decade("startYear")))
    ranked = top_n_per_group(rated, ["decade"],
                             [F.desc_nulls_last("averageRating"), F.asc("tconst")], n, "top")
    return ranked.select(decade_label("startYear").alias("str_decade"), "tconst", "primaryTitle", "top")


def titles_per_genre_rating(basics: DataFrame, ratings: DataFrame, n: int = 10,
                            per_rating: bool = True) -> DataFrame:
    """Up to ``n`` titles per (genres string, exact rating) -> (genres, primaryTitle, ng).

    The whole genres string is the group ('Comedy,Drama' is one group, NULL
    another).  Within a group titles are taken by tconst ascending.  With
    ``per_rating=False`` the rating is not part of the group and titles are
    ranked best-rated first, which is ``top_titles_per_genre``.
    """
    rated = _rated_titles(basics, ratings, ["primaryTitle", "genres"])
    if per_rating:
        ranked = top_n_per_group(rated, ["genres", "averageRating"], [F.asc("tconst")], n, "ng")
    else:
        ranked = top_n_per_group(rated, ["genres"],
                                 [F.desc_nulls_last("averageRating"), F.asc("tconst")], n, "ng")
    return ranked.select("genres", "primaryTitle", "ng")


def top_titles_per_genre(basics: DataFrame, ratings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-rated titles of each whole genres string -> (genres, primaryTitle, ng)."""
    return titles_per_genre_rating(basics, ratings, n, per_rating=False)


# --- further catalog questions -------------------------------------------------

def titles_with_ratings(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Titles joined to their ratings (inner on tconst)."""
    return _rated_titles(basics, ratings, ["primaryTitle", "titleType", "startYear"]).select(
        "tconst", "primaryTitle", "titleType", "startYear", "averageRating", "numVotes")


def episodes_per_series(episodes: DataFrame, basics: DataFrame) -> DataFrame:
    """Episode count, distinct seasons and highest episode number per series id.

    Aggregated per parentTconst before the join, so the long-running series
    are one row each when they meet the title table.
    """
    per_parent = episodes.groupBy("parentTconst").agg(
        F.count("*").alias("episode_count"),
        F.count_distinct("seasonNumber").alias("season_count"),
        F.max("episodeNumber").alias("max_episode"))
    return (per_parent
            .join(basics.select(F.col("tconst").alias("parentTconst"), "primaryTitle"),
                  "parentTconst")
            .select("parentTconst", "primaryTitle", "episode_count", "season_count",
                    "max_episode"))


def distinct_adult_titles_by_region(akas: DataFrame, basics: DataFrame) -> DataFrame:
    """Distinct adult titles per region (each title once per region), all regions."""
    adult = basics.where(F.col("isAdult") == 1).select(F.col("tconst").alias("titleId"))
    return (akas.where(F.col("region").isNotNull())
            .select("region", "titleId").distinct()
            .join(adult, "titleId", "left_semi")
            .groupBy("region").agg(F.count("*").alias("title_count")))


def people_born_between(names: DataFrame, first: int = 1801, last: int = 1900) -> DataFrame:
    """People born from ``first`` to ``last`` inclusive -> (nconst, primaryName, birthYear)."""
    return (names.where(F.col("birthYear").between(first, last))
            .select("nconst", "primaryName", "birthYear"))


def long_movies(basics: DataFrame, minutes: int = 120, title_type: str = "movie") -> DataFrame:
    """Titles of type ``title_type`` running longer than ``minutes``."""
    return (basics.where((F.col("titleType") == title_type)
                         & (F.col("runtimeMinutes") > F.lit(minutes)))
            .select("tconst", "primaryTitle", "runtimeMinutes"))


def busiest_people(principals: DataFrame, names: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` people credited on the most distinct titles, ranked 1..k.

    Distinct (nconst, tconst) pairs are counted per person; the distinct step
    and the count both combine map-side, so the hot person costs one partial
    row per task.  Only the ``k`` winners are joined to names.
    """
    counts = (principals.where(F.col("nconst").isNotNull())
              .select("nconst", "tconst").distinct()
              .groupBy("nconst").agg(F.count("*").alias("title_count")))
    ranked = top_k_ranked(counts, [F.desc("title_count"), F.asc("nconst")], k)
    return (ranked.join(names.select("nconst", "primaryName"), "nconst", "left")
            .select("rank", "nconst", "primaryName", "title_count"))


def orphan_credits(principals: DataFrame, names: DataFrame, basics: DataFrame) -> DataFrame:
    """Credits whose person or title is missing from the catalog, once per credit key.

    Two anti-joins flag the missing side; no credit column beyond the key is
    shuffled.
    """
    credits = principals.select("tconst", "ordering", "nconst").distinct()
    person_ok = names.select("nconst").withColumn("has_person", F.lit(True))
    title_ok = basics.select("tconst").withColumn("has_title", F.lit(True))
    flagged = (credits.join(person_ok, "nconst", "left").join(title_ok, "tconst", "left")
               .where(F.col("has_person").isNull() | F.col("has_title").isNull()))
    missing = (F.when(F.col("has_person").isNull() & F.col("has_title").isNull(), "both")
               .when(F.col("has_person").isNull(), "person").otherwise("title"))
    return flagged.select("tconst", "ordering", "nconst", missing.alias("missing"))


def director_filmography(crew: DataFrame, names: DataFrame, basics: DataFrame) -> DataFrame:
    """Each director's titles, from the comma-joined directors lists."""
    pairs = (crew.select("tconst", F.explode(list_items("directors")).alias("nconst"))
             .distinct())
    return (pairs.join(names.select("nconst", "primaryName"), "nconst")
            .join(basics.select("tconst", "primaryTitle", "startYear"), "tconst")
            .select("nconst", "primaryName", "tconst", "primaryTitle", "startYear"))


def genre_decade_counts(basics: DataFrame) -> DataFrame:
    """Titles per single genre item and decade; each title counts once per genre."""
    items = (basics.where(F.col("genres").isNotNull() & (F.col("startYear") > 0))
             .select("tconst", decade("startYear").alias("decade"),
                     F.explode(F.array_distinct(list_items("genres"))).alias("genre")))
    return items.groupBy("genre", "decade").agg(F.count("*").alias("title_count"))


def known_for_resolved(names: DataFrame, basics: DataFrame) -> DataFrame:
    """Each person's known-for list resolved to title names, with list positions."""
    items = names.select("nconst", F.posexplode(list_items("knownForTitles"))
                         .alias("pos0", "tconst"))
    return (items.join(basics.select("tconst", "primaryTitle"), "tconst")
            .select("nconst", (F.col("pos0") + 1).cast("int").alias("position"),
                    "tconst", "primaryTitle"))


def top_rated_titles(basics: DataFrame, ratings: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` best-rated titles overall, ranked by rating, votes and tconst."""
    rated = (ratings.where(F.col("averageRating").isNotNull())
             .join(basics.select("tconst", "primaryTitle"), "tconst"))
    ranked = top_k_ranked(rated, [F.desc("averageRating"), F.desc_nulls_last("numVotes"),
                                  F.asc("tconst")], k)
    return ranked.select("rank", "tconst", "primaryTitle", "averageRating", "numVotes")


def decade_title_counts(basics: DataFrame) -> DataFrame:
    """Titles per decade label such as 1990-s."""
    return (basics.where(F.col("startYear") > 0)
            .groupBy(decade_label("startYear").alias("str_decade"))
            .agg(F.count("*").alias("title_count")))


def characters_played(principals: DataFrame) -> DataFrame:
    """Character names parsed out of credit cells, one row per character.

    A cell qualifies only when it is a JSON array whose every element is a
    JSON string; anything else yields no rows.  Parsing stays in the JVM:
    the cell becomes a variant, each element's kind is checked, and strings
    are decoded with their escapes resolved.
    """
    credits = (principals.where(F.col("characters").isNotNull())
               .select("tconst", "ordering", "nconst",
                       "characters", F.try_parse_json("characters").alias("v"))
               .dropDuplicates(["tconst", "ordering", "nconst"]))
    elems = F.try_variant_get(F.col("v"), "$", "array<variant>")
    strings_only = F.forall(elems, lambda e: F.schema_of_variant(e) == F.lit("STRING"))
    # The JVM parser tolerates text after the value, so the whole cell is matched as well.
    whole = F.col("characters").rlike(STRING_ARRAY)
    good = credits.where(whole & elems.isNotNull() & strings_only)
    return (good.select("tconst", "ordering", "nconst",
                        F.posexplode(elems).alias("pos0", "elem"))
            .select("tconst", "ordering", "nconst",
                    (F.col("pos0") + 1).cast("int").alias("position"),
                    F.variant_get("elem", "$", "string").alias("character")))


def catalog_missing_profile(tables: dict[str, DataFrame], token: str = "\\N") -> DataFrame:
    """Row count and missing cells (NULL or exactly ``token``) for every column.

    One aggregate per table computes all its columns in a single scan; the
    per-table rows are unpivoted and unioned.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count("*").alias("__rows")]
        for f in df.schema.fields:
            c = F.col(f"`{f.name}`")
            missing = c.isNull()
            if f.dataType.typeName() == "string":
                missing = missing | (c == F.lit(token))
            aggs.append(F.sum(F.when(missing, 1).otherwise(0)).cast("long").alias(f.name))
        counted = df.agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").alias("missing_count"))
            for f in df.schema.fields]))
        parts.append(counted.select(F.lit(name).alias("table_name"), F.col("__rows").alias("row_count"),
                                    stacked.alias("s"))
                     .select("table_name", "s.column_name", "row_count",
                             F.coalesce("s.missing_count", F.lit(0)).alias("missing_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_rows(df: DataFrame, table_name: str, title_col: str,
                  order_col: str = "ordering") -> DataFrame:
    """Groups of identical rows stored more than once, keyed by title and ordering.

    Rows that agree on (title, ordering) are copies of each other, so the
    count runs over those two key columns only; it combines map-side.
    """
    return (df.groupBy(F.col(title_col).alias("tconst"), F.col(order_col).alias("ordering"))
            .agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(table_name).alias("table_name"), "tconst", "ordering", "copies"))
