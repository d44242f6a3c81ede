"""Mix document sources to target weights without sorting the documents.

Each source gets a token budget from its weight.  Whole passes over a source
are taken as far as the budget goes; what is left is filled with the documents
whose hash lies below a threshold.  The threshold comes from histograms: sizes
summed by source and hash digit show the one bucket where the budget is
reached, and only that bucket is refined by the next digit.  Everything is
built-in DataFrame work, and each histogram is summed before it is shuffled,
so a source holding most of the rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from reelframe.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
DIGIT_BITS = 16
DIGITS = 3


def word_count(text: Column) -> Column:
    """Words of a text (runs without ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(source_sizes: DataFrame, weights=(5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Targets for rows ``(source, source_size)``, one per source.

    Sources in code-point order (null last) take the weights in turn and
    divide ``share`` times the whole size.  No target exceeds ``most`` times its
    source; what is cut off goes to the other sources by weight.  With sources
    sorted by limit per weight, those cut off come first, so running sums give
    the common level of the others at once.  The window holds one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((place - 1) % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    before = (Window.orderBy("ratio", F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    level = ((budget - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything)
                - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (source_sizes
            .select("source", "source_size", weight.alias("weight"),
                    (F.col("source_size") * F.lit(float(most))).alias("most"))
            .withColumn("ratio", F.col("most") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("common", F.max(F.when(F.col("ratio") > F.col("level"), F.col("level")))
                        .over(everything))
            .select("source", "source_size",
                    F.when(F.col("ratio") > F.col("common"), F.col("common") * F.col("weight"))
                    .otherwise(F.col("most")).alias("target")))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole passes, and the hash value up to which one more copy is taken."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    state = targets.select(
        "source", "source_size", "target", F.coalesce(whole, F.lit(0)).alias("passes"),
        F.lit(0).cast("long").alias("prefix"),
        (F.col("target") - F.coalesce(whole, F.lit(0)) * F.col("source_size")).alias("need"))
    by_source = Window.partitionBy("source").orderBy("bucket")
    for digit in range(DIGITS):
        state = materialize(state, "mix-state")
        # The hash up to this digit; within one prefix it orders like the digit alone.
        bucket = F.shiftrightunsigned("hash", 64 - DIGIT_BITS * (digit + 1))
        edge = state.select(F.col("source").alias("edge"), "prefix", "need")
        found = F.col("source").eqNullSafe(F.col("edge"))
        if digit:
            found &= F.shiftrightunsigned("hash", 64 - DIGIT_BITS * digit) == F.col("prefix")
        histogram = (sized.join(edge, found).groupBy("source", bucket.alias("bucket"))
                     .agg(F.sum("size").alias("size"), F.first("need").alias("need"))
                     .withColumn("upto", F.sum("size").over(by_source)))
        crossed = (histogram.where((F.col("upto") >= F.col("need")) & (F.col("size") > 0))
                   .groupBy(F.col("source").alias("edge"))
                   .agg(F.min(F.struct("bucket", "size", (F.col("need") - F.col("upto") + F.col("size"))
                                       .alias("left"))).alias("at")))
        last = digit == DIGITS - 1
        # In the last bucket, one document as a rule, the nearer side of the budget wins.
        prefix = (F.when(F.col("at.left") * 2 > F.col("at.size"), F.col("at.bucket"))
                  .otherwise(F.col("at.bucket") - 1)) if last else F.col("at.bucket")
        state = (state.join(crossed, F.col("source").eqNullSafe(F.col("edge")), "left")
                 .select("source", "source_size", "target", "passes",
                         F.coalesce(prefix, F.lit(-1)).alias("prefix"),
                         F.coalesce("at.left", F.lit(0.0)).alias("need")))
    return materialize(state, "mix-state")


def mix_sources(docs: DataFrame, weights=(5, 2, 1), share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are ignored.
    Returns ``doc_id, source, size, source_size, target, copies``, one row per
    input row.  Empty and null texts have size 0, and a source of such texts a
    target of 0.  Rows that repeat both id and size are taken or left together.
    The choice depends on the rows alone, so another run takes the same ones.
    """
    sized = materialize(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id").alias("hash")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    limits = _thresholds(sized, source_targets(totals, weights, share, most)) \
        .withColumnRenamed("source", "edge")
    below = F.shiftrightunsigned("hash", 64 - DIGIT_BITS * DIGITS) <= F.col("prefix")
    return (sized.join(limits, F.col("source").eqNullSafe(F.col("edge")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("passes") + below.cast("long")).alias("copies")))
