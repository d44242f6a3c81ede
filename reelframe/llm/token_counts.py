"""Exact token counts of whole texts.

Arrow batches are regrouped by bytes, not by rows, before they are encoded, and
only lengths leave the function.  A long text is first cut where no token can
span the cut, so that one document never fills a batch of its own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_BYTES = 1 << 20
PIECE_CHARS = 1 << 16
BETWEEN_WORDS = re.compile(r"(?<=[0-9A-Za-z]) (?=[0-9A-Za-z])")


class PieceCounter:
    """Counts with a sentencepiece model."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        # A blank opens the next token, and the model adds one before each text: then
        # a single blank between two words can be dropped and both sides encoded alone.
        inner = any("▁" in self.model.id_to_piece(i).lstrip("▁")
                    for i in range(self.model.get_piece_size()))
        self.splits = not inner and self.model.encode("a b") == self.model.encode("a") + self.model.encode("b")

    def __call__(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.model.encode(texts, num_threads=1)]


class FileCounter:
    """Counts with a tokenizers file; its texts are never cut."""

    splits = False

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks keep all cores busy
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.no_truncation()
        self.model.no_padding()

    def __call__(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.model.encode_batch_fast(texts, add_special_tokens=False)]


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text at the first blank between two words after every ``size`` characters."""
    start = 0
    while len(text) - start > size and (cut := BETWEEN_WORDS.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


def count_tokens(docs: DataFrame, tokenizer: str, batch_bytes: int = BATCH_BYTES,
                 piece_chars: int = PIECE_CHARS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row of ``docs`` (``doc_id, text``).

    ``tokenizer`` is the path, on every machine, of a ``.model`` (sentencepiece) or
    ``.json`` (tokenizers) file.  No special tokens are added; null texts are empty.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = (PieceCounter if tokenizer.endswith(".model") else FileCounter)(tokenizer)
        for batch in batches:
            tokens = np.zeros(batch.num_rows, np.int64)
            sizes = np.zeros(batch.num_rows, np.int64)
            waiting: list[str] = []
            rows: list[int] = []
            held = 0
            for row, text in enumerate(batch.column("text")):
                if not (text := text.as_py()):
                    continue
                for piece in pieces(text, piece_chars) if counter.splits else [text]:
                    size = len(piece.encode())
                    waiting.append(piece)
                    rows.append(row)
                    held += size
                    if held >= batch_bytes:
                        np.add.at(tokens, rows, counter(waiting))
                        waiting, rows, held = [], [], 0
                sizes[row] = len(text.encode())
            if waiting:
                np.add.at(tokens, rows, counter(waiting))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(tokens)],
                ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
