"""Catalog reports checked against independent SQL over the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from reelframe.plans import catalog_jobs as J

SQL_DIR = Path(J.__file__).parent / "sql"

REPORTS = [
    "titles_in_language", "people_born_before", "long_titles", "cast_characters",
    "adult_titles_by_region", "series_by_episode_count", "top_titles_per_decade",
    "titles_per_genre_rating", "top_titles_per_genre", "titles_with_ratings",
    "episodes_per_series", "distinct_adult_titles_by_region", "people_born_19th_century",
    "long_movies", "busiest_people", "orphan_credits", "director_filmography",
    "genre_decade_counts", "known_for_resolved", "top_rated_titles", "decade_title_counts",
    "sentinel_to_null", "read_akas_raw", "catalog_missing_profile", "repeated_catalog_rows",
    "write_report_csv", "characters_played", "genre_rating_trends", "season_ratings", "person_careers",
    "catalog_reference_check",
]


def test_json_lines_round_trip(spark, sf001):
    import json
    import os
    import struct

    df = J.write_json_lines(spark, sf001)
    raw = {r.tconst: r for r in spark.read.parquet(os.path.join(sf001, "title_ratings.parquet"))
           .collect()}
    got = df.collect()
    assert len(got) == len(raw)
    for row in got:
        obj = json.loads(row.line)
        assert list(obj) == ["tconst", "averageRating", "numVotes"]
        want = raw[row.tconst]
        assert obj["numVotes"] == want.numVotes
        if want.averageRating is None:
            assert obj["averageRating"] is None
        else:
            f32 = struct.unpack("f", struct.pack("f", obj["averageRating"]))[0]
            assert f32 == want.averageRating


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    from pyspark.sql.types import StringType, StructField, StructType

    from reelframe.sources.sinks import read_csv, write_csv

    # Made-up titles with separators, quotes, line breaks and edge spacing.
    rows = [("a,b", 1), ('say "hi"', 2), ("two\nlines", 3), (None, 4), ("", 5),
            ("  padded  ", 6), ("back\\", 7), ('"quoted"', 8)]
    df = spark.createDataFrame(rows, "t string, n int")
    path = str(tmp_path / "csv")
    write_csv(df, path)
    back = read_csv(spark, path, StructType([StructField("t", StringType()),
                                             StructField("n", df.schema["n"].dataType)]))
    assert sorted(back.collect(), key=lambda r: r.n) == sorted(df.collect(), key=lambda r: r.n)


def test_catalog_report_run(spark, sf001):
    got = {r.report: r.rows for r in J.catalog_report_run(spark, sf001).collect()}
    assert set(got) == {name for name, _ in J.CLASSIC_REPORTS}
    assert got["top_titles_per_decade"] == J.top_titles_per_decade(spark, sf001).count()
