"""Sketches and graph walks against exact plain-Python answers."""

from __future__ import annotations

import os
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import functions as F

from reelframe.operators.graph import connected_components, hops_from
from reelframe.operators.sketches import frequent_items
from reelframe.plans import catalog_jobs as J


def _table(spark, source, name):
    return spark.read.parquet(os.path.join(source, f"{name}.parquet"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_within_five_percent(spark, which, request):
    source = request.getfixturevalue(which)
    exact = {r.region: r.n for r in _table(spark, source, "title_akas")
             .where("region is not null and region <> '\\\\N'")
             .groupBy("region").agg(F.count_distinct("titleId").alias("n")).collect()}
    got = {r.region: r.approx_titles for r in J.approx_distinct_titles_per_region(spark, source).collect()}
    assert set(got) == set(exact)
    for region, n in exact.items():
        assert abs(got[region] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_runtime_quantile_ranks(spark, which, request):
    source = request.getfixturevalue(which)
    pdf = _table(spark, source, "title_basics").select("titleType", "runtimeMinutes").toPandas()
    pdf = pdf[pdf.runtimeMinutes.notna()]
    pdf["titleType"] = pdf.titleType.where(pdf.titleType != "\\N", None)
    got = {r.titleType: (r.p50, r.p90) for r in J.approx_runtime_quantiles(spark, source).collect()}
    groups = {(k if isinstance(k, str) else None): sorted(g.runtimeMinutes.tolist())
              for k, g in pdf.groupby("titleType", dropna=False)}
    assert set(got) == set(groups)
    for k, values in groups.items():
        n = len(values)
        for q, est in zip((0.5, 0.9), got[k]):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (k, est)
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n) + 1


def test_frequent_items_bounds(spark):
    # Made-up credits: one person on a third of the rows, a few mid-sized, a long tail.
    rows = ["hot"] * 3000 + [f"mid{i}" for i in range(5) for _ in range(150)] + \
        [f"tail{i}" for i in range(5000)] + [None] * 50
    df = spark.createDataFrame([(r,) for r in rows], "nconst string").repartition(7)
    got = {r.item: r.estimate for r in frequent_items(df, "nconst", 0.01, 0.001).collect()}
    total = len(rows)
    exact = Counter(r for r in rows if r is not None)
    must = {k for k, n in exact.items() if n >= 0.01 * total}
    assert must <= set(got)
    for k, est in got.items():
        assert exact[k] >= 0.009 * total
        assert exact[k] - 0.001 * total <= est <= exact[k]


def _exact_graph(pdf):
    by_title, by_person = defaultdict(set), defaultdict(set)
    for t, p in zip(pdf.tconst, pdf.nconst):
        if p is None or t is None:
            continue
        by_title[t].add(p)
        by_person[p].add(t)
    return by_title, by_person


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_components_and_hops(spark, which, request):
    source = request.getfixturevalue(which)
    credits = J._t(spark, source, "title_principals")
    pdf = credits.select("tconst", "nconst").toPandas()
    pdf = pdf.where(pdf.notna(), None)
    by_title, by_person = _exact_graph(pdf)
    comp = {}
    for start in sorted(by_person):
        if start in comp:
            continue
        seen, queue = {start}, deque([start])
        while queue:
            p = queue.popleft()
            for t in by_person[p]:
                for q in by_title[t]:
                    if q not in seen:
                        seen.add(q)
                        queue.append(q)
        label = min(seen)
        for p in seen:
            comp[p] = label
    got = {r.nconst: r.component for r in connected_components(credits).collect()}
    assert got == comp
    source_person = "nm0000001"
    dist = {source_person: 0} if source_person in by_person else {}
    queue = deque(dist)
    while queue:
        p = queue.popleft()
        for t in by_person[p]:
            for q in by_title[t]:
                if q not in dist:
                    dist[q] = dist[p] + 1
                    queue.append(q)
    got_hops = {r.nconst: r.hops for r in hops_from(credits, source_person).collect()}
    assert got_hops == dist
