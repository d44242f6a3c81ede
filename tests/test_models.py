"""Held-out quality of the catalog models."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from reelframe.operators.models import holdout_flag
from reelframe.plans import catalog_jobs as J


def _auc(pairs):
    ranked = sorted(pairs)
    pos = sum(1 for _, y in ranked if y == 1)
    neg = len(ranked) - pos
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg = (i + 1 + j) / 2
        rank_sum += avg * sum(1 for k in range(i, j) if ranked[k][1] == 1)
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_rating_regression_beats_mean(spark, sf01):
    pred = J.rating_regression(spark, sf01)
    ratings = J._t(spark, sf01, "title_ratings").where(F.col("averageRating").isNotNull())
    rated = ratings.join(J._t(spark, sf01, "title_basics").select("tconst"), "tconst")
    mean = rated.where(~holdout_flag()).agg(F.avg("averageRating")).first()[0]
    holdout = rated.where(holdout_flag())
    assert pred.count() == holdout.count()
    ev = pred.join(holdout, "tconst").agg(
        F.sqrt(F.avg((F.col("predicted") - F.col("averageRating")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("averageRating")) ** 2)).alias("base")).first()
    assert ev.model <= 0.95 * ev.base


def test_adult_classifier_probabilities(spark, sf01):
    pred = J.adult_title_classifier(spark, sf01)
    labels = (J._t(spark, sf01, "title_basics").where(F.col("isAdult").isin(0, 1))
              .where(holdout_flag()).select("tconst", "isAdult"))
    rows = pred.join(labels, "tconst").collect()
    assert len(rows) == labels.count() == pred.count()
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    assert _auc([(r.probability, r.isAdult) for r in rows]) > 0.7

    def loss(chances):
        clipped = [min(max(c, 1e-6), 1 - 1e-6) for c in chances]
        return -sum(math.log(c if r.isAdult else 1 - c) for c, r in zip(clipped, rows)) / len(rows)

    share = (J._t(spark, sf01, "title_basics").where(F.col("isAdult").isin(0, 1) & ~holdout_flag())
             .agg(F.avg("isAdult")).first()[0])
    assert loss([r.probability for r in rows]) <= 0.7 * loss([share] * len(rows))
