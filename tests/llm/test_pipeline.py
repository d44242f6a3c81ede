"""The corpus pipeline as a whole, and each stage on odd rows.  All texts are made up."""

from __future__ import annotations

import pyarrow as pa
import pytest

import corpus_pipeline
from reelframe.llm import row_keys
from reelframe.session import BATCH_ROWS, conclude
from tests.llm.test_corpus_operators import invented

# Columns named like those that the stages work with.
COLUMNS = ["doc_id", "text", "lang", "source", "row", "extra", "leaking", "copies", "text_hash", "a.b"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    passage = invented(99, 40)
    near = invented(1, 80).split()
    texts = [(1, invented(1, 80)), (2, invented(1, 80)), (2, invented(2, 80)), (3, " ".join([*near[:-1], "changed"])),
             (None, invented(3, 80)), (None, invented(3, 80)), (None, invented(4, 80)), (7, f"{invented(5, 50)} {passage}"),
             (7, invented(6, 70)), (8, None), (8, "½ ² 12 !"), (9, ""), (11, invented(8, 60)), (11, invented(8, 60))]
    rows = [(i, t, "aa", f"s{n % 2}", *["clash"] * 6) for n, (i, t) in enumerate(texts)]
    schema = ", ".join(f"`{c}` {'long' if c == 'doc_id' else 'string'}" for c in COLUMNS)
    spark.createDataFrame(rows, schema).write.parquet(str(root / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(root / "benchmark.parquet"))
    return str(root)


def _rows(docs) -> list[tuple]:
    assert docs.columns == COLUMNS
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


@pytest.mark.parametrize("most_sent", [0, row_keys.MOST_SENT])
def test_stages_keep_clean_texts_whatever_their_ids(spark, folder, monkeypatch, most_sent):
    monkeypatch.setattr(row_keys, "MOST_SENT", most_sent)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    identified = corpus_pipeline.keep_identified(spark, docs, folder)
    assert not {t for _, t in _rows(identified)} & {None, "", "½ ² 12 !"} and identified.count() == 11
    single = corpus_pipeline.drop_near_duplicates(spark, identified, folder)
    assert _rows(single) == sorted([
        (1, invented(1, 80)), (2, invented(2, 80)), (None, invented(3, 80)), (None, invented(4, 80)),
        (7, f"{invented(5, 50)} {invented(99, 40)}"), (7, invented(6, 70)), (11, invented(8, 60))], key=str)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, single, folder)
    assert _rows(clean) == [r for r in _rows(single) if invented(99, 40) not in r[1]]
    mixed = _rows(corpus_pipeline.mix_to_weights(spark, clean, folder))
    assert set(mixed) <= set(_rows(clean)) and len(mixed) > len(set(mixed))


def test_the_whole_run_and_an_empty_table(spark, folder, tmp_path):
    tokens = corpus_pipeline.run(spark, folder).collect()
    assert tokens and {r.doc_id for r in tokens} <= {1, 2, None, 7, 11}
    assert sum(r.n_tokens for r in tokens) == max(r.start + r.n_tokens for r in tokens)
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_stages_hand_texts_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows]})

    before = spark.conf.get(BATCH_ROWS)
    found = conclude(spark, "sizes", lambda: spark.range(0, 5000, 1, 1).mapInArrow(sizes, "rows long"))
    assert [r.rows for r in found.collect()] == [1000] * 5
    assert spark.conf.get(BATCH_ROWS) == before
