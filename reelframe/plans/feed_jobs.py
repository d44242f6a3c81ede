"""Partner-feed jobs as ``job(spark, source_dir) -> DataFrame``.

``source_dir`` holds ``title_feed.parquet`` with ``(record_id, partner,
received_at, line)``: one JSON text per row, of any quality.  Profiles are
computed over the object lines; other lines are skipped (or reported by the
line classifier and the diagnostics).
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.plans import feed_intake as I
from reelframe.plans import feed_profile as P
from reelframe.plans import json_schema as S
from reelframe.plans import masking as M
from reelframe.plans.feed_load import load_by_document
from reelframe.plans.profile_store import ProfileStore
from reelframe.plans.schema_inference import infer_record_schema as _record_schema
from reelframe.session import materialize, scratch_path
from reelframe.sources.catalog import load_raw_table
from reelframe.sources.feed import parse_feed_timestamp, with_line_facts
from reelframe.sources.json_lines import field_evidence, field_nodes, field_sets, keep_objects, line_status
from reelframe.sources.sinks import write_json_lines


def feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(source_dir, "title_feed.parquet"))


def _nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return field_nodes(feed(spark, source_dir))


def read_feed_lines(spark: SparkSession, source_dir: str, fail_on_invalid: bool = False
                    ) -> DataFrame:
    """Each feed line's status: object, not_object or unparsable.

    With ``fail_on_invalid`` the job stops at the first line that is no object.
    """
    f = feed(spark, source_dir)
    if fail_on_invalid:
        keep_objects(f, on_invalid="fail")
    return line_status(f)


def discover_field_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.discover_field_paths(_nodes(spark, source_dir))


def profile_value_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.profile_value_types(_nodes(spark, source_dir))


def profile_temporal_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.profile_temporal_strings(_nodes(spark, source_dir))


def profile_quoted_scalars(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.profile_quoted_scalars(_nodes(spark, source_dir))


def unify_field_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.unify_field_types(_nodes(spark, source_dir))


def profile_arrays(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.profile_arrays(_nodes(spark, source_dir))


def profile_empty_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.profile_empty_fields(_nodes(spark, source_dir))


def resolve_field_modes(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.resolve_field_modes(_nodes(spark, source_dir))


def fold_field_case(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.fold_field_case(_nodes(spark, source_dir))


def sanitize_field_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.sanitize_field_names(_nodes(spark, source_dir))


def order_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.order_fields(_nodes(spark, source_dir))


def schema_drift_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.schema_drift_by_day(feed(spark, source_dir))


def schema_diagnostics(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.schema_diagnostics(feed(spark, source_dir))


def infer_json_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visible fields of the feed's schema, with parent, position, type and mode."""
    return S.schema_fields(S.infer_json_schema(_nodes(spark, source_dir)))


def evolve_schema(spark: SparkSession, source_dir: str, since: str = "2026-12-01") -> DataFrame:
    """Records received on or after the day ``since`` evolving the schema of all earlier ones.

    The seed is the schema inferred from the earlier records, with REQUIRED
    on the top-level fields every one of their objects holds with a value;
    the later records then add fields, widen types and (``infer_mode``)
    relax REQUIRED fields that meet nulls.  Both parts are profiled in one pass over the feed.
    """
    early = P.utc_day("received_at") < F.lit(since).cast("date")
    store = ProfileStore(spark, scratch_path(spark, "feed-profiles"), by="part")
    store.add("feed", feed(spark, source_dir).withColumn("part", F.when(early, "earlier").otherwise("later")))
    profiles = store.evidence()
    return evolve_from_profiles(profiles.where("part = 'earlier'"), profiles.where("part = 'later'"))


def evolve_from_profiles(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The schema of ``earlier`` evolved by ``later``, both rows of a ``ProfileStore``."""
    objects = earlier.where("depth = 0 and kind = 'object'").agg(F.sum("n")).first()[0] or 0
    profile = materialize(S.schema_profile(earlier.where("depth > 0")), "early-profile")
    seed = (S.resolve_schema(profile).join(profile.select("keys", "hard_count"), "keys")
            .withColumn("mode", F.when((F.col("depth") == 1) & (F.col("mode") == "NULLABLE")
                                       & (F.col("hard_count") == objects), F.lit("REQUIRED"))
                        .otherwise(F.col("mode"))))
    evolved = S.evolve_schema(later.where("depth > 0"), S.resolved_profile(seed), infer_mode=True)
    return evolved.select("field", "name", "type", "mode", "status", "seed_type", "seed_mode",
                          "change")


def merge_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value-kind profiles of every month received, stored in one pass and then merged."""
    store = ProfileStore(spark, scratch_path(spark, "feed-profiles"))
    store.add("feed", feed(spark, source_dir).withColumn("month", F.trunc(P.utc_day("received_at"), "month")))
    return P.profile_value_types(store.nodes())


def merge_value_profiles(*profiles: DataFrame) -> DataFrame:
    """Sum value-kind profiles of separate batches (order-free)."""
    union = profiles[0]
    for p in profiles[1:]:
        union = union.unionByName(p)
    return union.groupBy("path", "kind").agg(F.sum("value_count").alias("value_count"))


def infer_record_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schema of title_basics rows treated as records (cells as stored)."""
    return _record_schema(load_raw_table(spark, source_dir, "title_basics"))


def build_key_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The alias of every key of the feed, by the path of the object that holds it."""
    keys = M.block_keys(M.line_blocks(feed(spark, source_dir)), paths=True)
    return M.key_aliases(keys).select(F.array_join("parent_keys", ".").alias("parent"), "key_name", "alias")


def anonymize_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Masked feed records with aliased keys, also written as JSON lines."""
    out = M.anonymize_records(feed(spark, source_dir))
    write_json_lines(out, scratch_path(spark, "anonymized-feed"), line_col="line")
    return out


def anonymize_keep_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Masked feed records with keys kept, also written as JSON lines."""
    out = M.anonymize_keep_keys(feed(spark, source_dir))
    write_json_lines(out, scratch_path(spark, "masked-feed"), line_col="line")
    return out


def masking_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schema of the feed before and after masking values, per field.

    ``same`` is false where masking changes the inferred type or mode
    (quoted numbers and booleans become text, oversized integers become
    floats); such fields are the ones masked test data would not reproduce.
    """
    seen = materialize(field_evidence(feed(spark, source_dir), views={"before": None, "after": M.mask_object})
                       .where("depth > 0"), "masking-views")
    before, after = (S.infer_json_schema(seen.where(F.col("view") == view), keep_nulls=True)
                     for view in ("before", "after"))
    b = before.select("keys", "field", F.col("type").alias("type_before"),
                      F.col("mode").alias("mode_before"), F.col("status").alias("status_before"))
    a = after.select("keys", F.col("type").alias("type_after"),
                     F.col("mode").alias("mode_after"), F.col("status").alias("status_after"))
    j = b.join(a, "keys", "full_outer").withColumn("field", F.coalesce("field", F.array_join("keys", ".")))
    same = (F.col("type_before").eqNullSafe(F.col("type_after"))
            & F.col("mode_before").eqNullSafe(F.col("mode_after"))
            & F.col("status_before").eqNullSafe(F.col("status_after")))
    return j.withColumn("same", same).drop("keys")


def mask_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """name_basics with every cell masked by kind (tokens are text and masked too)."""
    return M.mask_values(load_raw_table(spark, source_dir, "name_basics"))


def late_records(feed_df: DataFrame, max_seconds: int = 3600) -> DataFrame:
    """Object lines whose received_at is more than ``max_seconds`` after updated."""
    facts = with_line_facts(feed_df.select("record_id", "received_at", "line"))
    updated = parse_feed_timestamp("updated_text")
    diff = F.unix_micros("received_at") - F.unix_micros(updated)
    return (facts.where(F.col("status") == "object")
            .select("record_id", "tconst", diff.alias("micros"))
            .where(F.col("micros") > F.lit(max_seconds * 1_000_000))
            .select("record_id", "tconst",
                    F.floor(F.col("micros") / F.lit(1_000_000)).cast("long")
                    .alias("lateness_seconds")))


def late_feed_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed records that arrived more than an hour after their updated time."""
    return late_records(feed(spark, source_dir))


def schema_document_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed's schema document as one JSON text, plus the Spark schema it maps to.

    The document is a list of ``{fields, mode, name, type}`` objects, siblings ordered by
    lower-cased name.  Returns one row: document, field_count and spark_schema (DDL).
    """
    resolved = materialize(S.infer_json_schema(_nodes(spark, source_dir)), "fields")
    document = materialize(S.document_text(resolved), "document")
    struct = S.to_struct_type(json.loads(document.first().document))
    return document.select("document", F.lit(resolved.where("status = 'ok'").count()).alias("field_count"),
                           F.lit(struct.simpleString()).alias("spark_schema"))


def feed_conformance(feed_df: DataFrame) -> DataFrame:
    """Per partner: object records, those whose every field agrees with the feed's schema.

    The schema is inferred from all partners (nulls kept).  A record falls
    out when it holds a field the schema had to drop -- a type or mode
    conflict, an invalid array, or anything under such a field.  Records that hold
    the same fields are looked up together.
    """
    resolved = S.infer_json_schema(field_nodes(feed_df), keep_nulls=True)
    dropped = resolved.where(F.col("status").isin("conflict", "hidden")).select("keys")
    sets = materialize(field_sets(feed_df, "partner").withColumn("number", F.monotonically_increasing_id()),
                       "field-sets")
    held = sets.select("number", F.explode("fields").alias("keys"))
    bad = (held.select("number", F.transform("keys", F.lower).alias("keys"))
           .join(dropped, "keys", "left_semi").select("number").distinct().withColumn("bad", F.lit(True)))
    return (sets.join(bad, "number", "left").groupBy("partner")
            .agg(F.sum("records").alias("objects"),
                 F.sum(F.when(F.col("bad").isNull(), F.col("records")).otherwise(0)).alias("conforming"))
            .withColumn("share", F.col("conforming") / F.col("objects")))


def title_feed_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each partner's feed records that fit the schema of the whole feed."""
    return feed_conformance(feed(spark, source_dir))


def load_feed_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed as a typed title table; lines that do not fit go to a quarantine table."""
    return I.load_feed_titles(feed(spark, source_dir))[0]


def strict_feed_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partner deliveries accepted or rejected as a whole, with the line that stopped each."""
    return I.strict_intake(feed(spark, source_dir))[0]


def load_feed_by_inferred_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed as a nested warehouse table whose schema is inferred from the feed."""
    document = S.schema_document(S.infer_json_schema(_nodes(spark, source_dir), sanitize_names=True))
    return materialize(load_by_document(feed(spark, source_dir), document), "feed-table")
