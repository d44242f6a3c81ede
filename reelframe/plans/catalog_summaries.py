"""Summaries that draw on several catalog tables: trends, seasons, careers, documents.

Inputs are tables as ``load_table`` returns them (missing-value tokens already NULL).
Hot ids are summed to one row each before they are joined, so that no join carries the
repeated rows of a busy person or a long series.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions.catalog import decade, list_items

# Every column that refers to another table: (table, column, is a list, target table).
REFERENCES = [
    ("title_ratings", "tconst", False, "title_basics"),
    ("title_akas", "titleId", False, "title_basics"),
    ("title_principals", "tconst", False, "title_basics"),
    ("title_episode", "tconst", False, "title_basics"),
    ("title_episode", "parentTconst", False, "title_basics"),
    ("title_crew", "tconst", False, "title_basics"),
    ("name_basics", "knownForTitles", True, "title_basics"),
    ("title_principals", "nconst", False, "name_basics"),
    ("title_crew", "directors", True, "name_basics"),
    ("title_crew", "writers", True, "name_basics"),
]
KEYS = {"title_basics": "tconst", "name_basics": "nconst"}


def reference_check(tables: dict[str, DataFrame]) -> DataFrame:
    """References of each kind, how many point nowhere, and to how many distinct ids.

    One row per entry of ``REFERENCES``, also for those without any reference.
    """
    spark = tables["title_basics"].sparkSession
    used = reduce(DataFrame.unionByName, [
        tables[table].select(F.lit(f"{table}.{column}").alias("reference"), F.lit(target).alias("target"),
                             (F.explode(list_items(column)) if is_list else F.col(column)).alias("id"))
        for table, column, is_list, target in REFERENCES])
    known = reduce(DataFrame.unionByName, [
        tables[t].select(F.lit(t).alias("target"), F.col(key).alias("id")) for t, key in KEYS.items()])
    counted = (used.where(F.col("id").isNotNull()).groupBy("reference", "target", "id")
               .agg(F.count("*").alias("n"))
               .join(known.distinct().withColumn("found", F.lit(True)), ["target", "id"], "left"))
    sums = counted.groupBy("reference").agg(
        F.sum("n").alias("reference_count"),
        F.sum(F.when(F.col("found").isNull(), F.col("n"))).alias("dangling_count"),
        F.count(F.when(F.col("found").isNull(), 1)).alias("dangling_ids"))
    names = spark.createDataFrame([(f"{r[0]}.{r[1]}",) for r in REFERENCES], "reference string")
    return names.join(sums, "reference", "left").na.fill(0)


def weighted_rating(rating: Column, votes: Column) -> Column:
    """Mean rating weighted by votes, over rows with both; NULL if there are none."""
    votes = F.when(rating.isNotNull() & (votes > 0), votes.cast("double"))
    return F.sum(rating * votes) / F.sum(votes)


def genre_rating_trends(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Titles, mean and vote-weighted rating per single genre and decade."""
    rating = F.col("averageRating").cast("double")
    titles = (basics.where(F.col("startYear") > 0).select("tconst", "startYear", "genres")
              .join(ratings.where(F.col("averageRating").isNotNull()), "tconst"))
    return (titles.select(F.explode(F.array_distinct(list_items("genres"))).alias("genre"),
                          decade("startYear").alias("decade"), "averageRating", "numVotes")
            .groupBy("genre", "decade")
            .agg(F.count("*").alias("title_count"), F.avg(rating).alias("average_rating"),
                 weighted_rating(rating, F.col("numVotes")).alias("weighted_rating")))


def season_ratings(episodes: DataFrame, ratings: DataFrame, basics: DataFrame) -> DataFrame:
    """Each season's episodes, mean rating and best-rated episode, with the series' title."""
    rating, votes = F.col("averageRating").cast("double"), F.col("numVotes")
    rank = F.when(rating.isNotNull(), F.struct(-rating, votes.isNull(), -votes, "tconst"))
    seasons = (episodes.where(F.col("parentTconst").isNotNull() & F.col("seasonNumber").isNotNull())
               .join(ratings, "tconst", "left").groupBy("parentTconst", "seasonNumber")
               .agg(F.count("*").alias("episode_count"), F.count("averageRating").alias("rated_count"),
                    F.avg(rating).alias("average_rating"), F.min_by("tconst", rank).alias("best_episode")))
    series = basics.select(F.col("tconst").alias("parentTconst"), F.col("primaryTitle").alias("series_title"))
    return (seasons.join(series, "parentTconst", "left")
            .select("parentTconst", "seasonNumber", "series_title", "episode_count", "rated_count",
                    "average_rating", "best_episode"))


def person_careers(principals: DataFrame, names: DataFrame, basics: DataFrame,
                   ratings: DataFrame) -> DataFrame:
    """Titles, active years, main category and vote-weighted rating of each credited person.

    Only credits whose person and title are in the catalog count, each title once.
    """
    titles = basics.select("tconst", "startYear").join(ratings, "tconst", "left")
    # Credits are dealt out by title before repeated ones are dropped: hardly any repeat, so a task
    # that looked for them in its part of the table would hold all of that.
    credits = principals.select("nconst", "tconst", "category").repartition("tconst")
    # One row per person and title, with the person's categories there.
    known = (credits.join(titles, "tconst").groupBy("nconst", *titles.columns)
             .agg(F.collect_set("category").alias("categories")))
    main = (known.select("nconst", F.explode("categories").alias("category")).groupBy("nconst", "category")
            .agg(F.count("*").alias("n")).groupBy("nconst")
            .agg(F.min_by("category", F.struct(-F.col("n"), "category")).alias("main_category")))
    careers = (known.groupBy("nconst")
               .agg(F.count("*").alias("title_count"), F.min("startYear").alias("first_year"),
                    F.max("startYear").alias("last_year"),
                    weighted_rating(F.col("averageRating").cast("double"), F.col("numVotes"))
                    .alias("weighted_rating")))
    return (names.select("nconst", "primaryName").join(careers, "nconst").join(main, "nconst", "left")
            .select("nconst", "primaryName", "title_count", "first_year", "last_year", "main_category",
                    "weighted_rating"))


def _listed(rows: DataFrame, key: str, name: str, fields: list[str]) -> DataFrame:
    """``fields`` of each key's rows as a list sorted by ``ordering``, NULL last; repeated rows count once."""
    others = [c for c in rows.columns if c not in (key, *fields)]
    entry = F.struct(F.col("ordering").isNull().alias("last"), *fields, *others)
    # Dealt out first: lists made before that would hold hardly less than the rows.
    return (rows.repartition(key).groupBy(F.col(key).alias("tconst"))
            .agg(F.sort_array(F.collect_set(entry)).alias("all"))
            .select("tconst", F.transform("all", lambda e: F.struct(*[e[f].alias(f) for f in fields]))
                    .alias(name)))


def title_documents(tables: dict[str, DataFrame]) -> DataFrame:
    """One nested document per title: ratings, place in a series, crew, aliases and credits.

    Repeated alias and credit rows count once; what a title lacks is NULL or an empty list.
    """
    names = tables["name_basics"].select("nconst", F.col("primaryName").alias("name"))
    credits = tables["title_principals"].join(names, "nconst", "left")
    people = _listed(credits, "tconst", "credits", ["ordering", "nconst", "name", "category", "characters"])
    akas = _listed(tables["title_akas"], "titleId", "akas",
                   ["ordering", "title", "region", "language"])
    titles = tables["title_basics"]
    for other in (tables["title_ratings"], tables["title_episode"], tables["title_crew"], akas, people):
        titles = titles.join(other, "tconst", "left")

    def filled(name: str) -> Column:
        items = F.col(name) if name in ("akas", "credits") else list_items(name)
        return F.coalesce(items, F.array().cast(titles.select(items).schema[0].dataType)).alias(name)

    return titles.select(
        "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear",
        "runtimeMinutes", filled("genres"), "averageRating", "numVotes", "parentTconst", "seasonNumber",
        "episodeNumber", filled("directors"), filled("writers"), filled("akas"), filled("credits"))
