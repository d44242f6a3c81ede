"""Round trips through files and the laws the profile merge must keep."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reelframe.plans import catalog_jobs as J
from reelframe.plans import json_schema as S
from reelframe.plans import reports as R
from reelframe.plans.feed_jobs import merge_value_profiles
from reelframe.plans.feed_profile import profile_value_types
from reelframe.sources.catalog import CATALOG_SCHEMAS, load_table
from reelframe.sources.json_lines import field_nodes
from tests.conftest import rows_of


def test_catalog_from_gzip_tsv_matches_parquet(spark, sf001, tmp_path):
    """Write two tables as the published gzip TSV dumps and run a report from them."""
    dumps = tmp_path / "dumps"
    for name, file_name in [("title_basics", "title.basics.tsv.gz"),
                            ("title_ratings", "title.ratings.tsv.gz")]:
        raw = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        text = raw.select(F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("\\N"))
                                               for c in raw.columns]).alias("value"))
        header = spark.createDataFrame([("\t".join(raw.columns),)], "value string")
        out = str(dumps / f"{name}.dir")
        header.unionByName(text).coalesce(1).write.mode("overwrite") \
            .option("compression", "gzip").text(out)
        part = [f for f in os.listdir(out) if f.endswith(".gz")][0]
        os.replace(os.path.join(out, part), str(dumps / file_name))
    from_tsv = R.top_titles_per_decade(load_table(spark, str(dumps), "title_basics", fmt="tsv"),
                                       load_table(spark, str(dumps), "title_ratings", fmt="tsv"))
    from_parquet = J.top_titles_per_decade(spark, sf001)
    assert rows_of(from_tsv) == rows_of(from_parquet)
    assert load_table(spark, str(dumps), "title_basics", fmt="tsv").schema == \
        CATALOG_SCHEMAS["title_basics"]


def test_profiles_merge_like_the_whole(spark, sf001):
    feed = spark.read.parquet(os.path.join(sf001, "title_feed.parquet"))
    whole_nodes = field_nodes(feed)
    half_a = feed.where(F.dayofmonth("received_at") <= 15)
    half_b = feed.where(F.dayofmonth("received_at") > 15)
    merged = S.merge_schema_profiles(S.schema_profile(field_nodes(half_b)),
                                     S.schema_profile(field_nodes(half_a)))
    whole = S.schema_profile(whole_nodes)
    assert rows_of(S.schema_fields(S.resolve_schema(merged))) == \
        rows_of(S.schema_fields(S.resolve_schema(whole)))
    kinds = merge_value_profiles(profile_value_types(field_nodes(half_a)),
                                 profile_value_types(field_nodes(half_b)))
    assert rows_of(kinds) == rows_of(profile_value_types(whole_nodes))


def test_schema_does_not_depend_on_partitioning(spark, sf001):
    feed = spark.read.parquet(os.path.join(sf001, "title_feed.parquet"))
    one = S.schema_fields(S.infer_json_schema(field_nodes(feed.coalesce(1))))
    many = S.schema_fields(S.infer_json_schema(field_nodes(feed.repartition(7, "partner"))))
    assert rows_of(one) == rows_of(many)


def test_struct_records_schema(spark):
    # Made-up parsed records with a nested struct and an array.
    df = spark.createDataFrame(
        [(1, ("a", 1, [1.5, 2.0])), (2, (None, 2, []))],
        "id long, rec struct<name:string,n:bigint,xs:array<double>>")
    got = {r.field: (r.type, r.mode)
           for r in S.schema_fields(S.infer_struct_schema(df, "rec", "id")).collect()}
    assert got == {"name": ("STRING", "NULLABLE"), "n": ("INTEGER", "NULLABLE"),
                   "xs": ("FLOAT", "REPEATED")}
