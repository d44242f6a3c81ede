"""Chat formatting from every participant's point of view.

A dialogue is rendered once per participant: that speaker's turns become the
assistant's, all others are named users, and the loss mask covers exactly what
the chosen speaker says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
TURNS_PER_PART = 1024


def _name(speaker: Column) -> Column:
    return F.regexp_replace(speaker, r"[^\p{L}\p{N}_-]", "_")


def rotate_perspectives(turns: DataFrame, system_roles=("system",),
                        turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Render dialogues (``conv_id, turn, role, text``) once per participant.

    Returns ``conv_id, part, speaker, text, train_spans, n_turns``; ``train_spans`` are
    ``[start, stop)`` code points of the speaker's words with their end marker.

    - ``system_roles`` are instructions: shown to all, never a point of view.
    - A null role speaks as ``unknown``; a null text is empty; a null turn comes first.
    - Rows that are equal in all four columns were delivered twice and count once;
      different rows of one turn follow each other by role, then text.
    - Template markers inside a text are broken up by a blank, so that no text can
      start or end a turn.
    - Dialogues are cut into parts of ``turns_per_part`` turn numbers, so that no row
      grows without bound; ``part`` counts from 0.  Instructions of the first part head the later
      ones too; other turns of earlier parts are not repeated.
    """
    said = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
        F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|im_(start|end)\|>", "<| im_$1 |>")
        .alias("text")).distinct()
    said = said.withColumn("part", F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0)))
    # Hardly any dialogue has several parts, so hardly anything is joined here.
    long = (said.groupBy("conv_id").agg(F.min("part").alias("first"), F.max("part").alias("last"))
            .where("first < last").select(F.col("conv_id").alias("conv"), "first"))
    cut = said.join(long, F.col("conv_id").eqNullSafe(F.col("conv")))
    later = cut.where("part > first").select("conv", F.col("part").alias("later")).distinct()
    heads = (cut.where((F.col("part") == F.col("first")) & F.col("role").isin(*system_roles))
             .select("conv_id", "turn", "role", "text")
             .join(later, F.col("conv_id").eqNullSafe(F.col("conv")))
             .select("conv_id", "turn", "role", "text", F.col("later").alias("part")))
    said = said.unionByName(heads)
    parts = said.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    speakers = (said.where(~F.col("role").isin(*system_roles))
                .select(F.col("conv_id").alias("conv"), F.col("role").alias("speaker")).distinct())

    def piece(t: Column) -> Column:
        own = t["role"] == F.col("speaker")
        head = (F.when(own, F.lit("assistant"))
                .when(t["role"].isin(*system_roles), t["role"])
                .otherwise(F.concat(F.lit("user name="), _name(t["role"]))))
        return F.struct(F.concat(F.lit(OPEN), head, F.lit("\n")).alias("head"),
                        F.concat(t["text"], F.lit(CLOSE)).alias("body"), own.alias("own"))

    def advance(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["head"])
        stop = start + F.length(p["body"])
        span = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        return F.struct((stop + 1).alias("at"),
                        F.when(p["own"], F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast("array<struct<start:int,stop:int>>")
    return (parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("conv")))
            .withColumn("pieces", F.transform("turns", piece))
            .select("conv_id", "part", "speaker",
                    F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "\n")
                    .alias("text"),
                    F.aggregate("pieces", F.struct(F.lit(0).alias("at"), none.alias("spans")),
                                advance, lambda s: s["spans"]).alias("train_spans"),
                    F.size("turns").alias("n_turns")))
