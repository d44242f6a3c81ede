"""Score texts with a probabilistic suffix tree over words, learned from the whole corpus.

A state of the tree is a context: the last words before a token, one or more.  A
context is kept if it diverges enough from the next shorter one: predicting its own
continuations, each left out in turn, must gain more than it costs to name the word that
makes the context longer, one of the vocabulary.  A kept state's distribution is smoothed with that of the
shorter one, down to the smoothed word frequencies at the root.  A token is scored by
its longest kept context.

The tree grows with the corpus and is never in one place: each block of documents asks
for the counts of its own contexts (``word_blocks``), one length after the other, until
no context of a length is kept.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from reelframe.llm.word_blocks import (ASKED, ASKED_ARROW, Block, ask, bucket_count, distinct, each_block,
                                       squeeze, squeeze_keys, told, totals, unsqueeze, unsqueeze_keys, with_answers,
                                       word_blocks)
from reelframe.session import discard, materialize, shuffles_removed

PRIOR = 2.0
TREE = 1 << 30
END = np.uint64(0x5DEECE66D1CE4E5B)
MIX = np.uint64(0x9E3779B97F4A7C15)


def _runs(contexts: np.ndarray, tokens: np.ndarray, depth: int) -> np.ndarray:
    """Hashes of contexts of ``depth`` words, each with the token that follows."""
    joined = contexts * MIX + tokens + np.uint64(depth)
    joined = (joined ^ (joined >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return joined ^ (joined >> np.uint64(27))


class _Tokens:
    """A block as one stream of tokens, an end token after each document.

    ``names`` are the sorted hashes of the distinct tokens, ``which`` tells the token at each position.
    """

    def __init__(self, block: Block, learn: Callable) -> None:
        self.sizes = block.sizes + 1
        self.starts = np.cumsum(self.sizes) - self.sizes
        place = np.arange(int(self.sizes.sum())) - np.repeat(self.starts, self.sizes)
        self.names, _, rank = distinct(np.append(block.words, END))
        self.which = np.full(len(place), rank[-1])
        self.which[np.repeat(block.sizes, self.sizes) > place] = rank[block.codes]
        self.learned = np.array([bool(learn(i)) for i in block.ids])
        self.weights = np.repeat(self.learned, self.sizes)


class _Tree:
    """A block's tokens, scored by the contexts tested so far.

    Documents have ``ids, learned, sizes, known, base, score``.  The other arrays run along the
    positions ``at`` whose context of ``depth`` words is being tested: the ``token`` there and
    its ``chance`` after shorter contexts, the ``context`` before it, how often the learned texts
    have that (``seen``), and the context with the token (``run``), which they have ``follows`` times.
    """

    def __init__(self, tokens: _Tokens, ids: list, counts: np.ndarray, size: tuple[int, int]) -> None:
        count = counts[tokens.which]
        root = (count + 1.0) / (size[0] + size[1] + 1)
        self.depth = 0
        self.ids, self.learned, self.sizes = ids, tokens.learned, tokens.sizes
        self.known = np.add.reduceat((count > 0).astype(np.int64), tokens.starts)
        self.base = np.add.reduceat(np.log10(root), tokens.starts)
        self.score = self.base.copy()
        self.at = np.arange(len(count), dtype=np.int32)
        self.token = self.run = tokens.names[tokens.which]
        self.context, self.seen = np.zeros(len(count), np.uint64), np.zeros(len(count), np.uint32)
        self.follows, self.chance = count, root

    def document(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)[self.at]

    def longer(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which positions go on to contexts one longer, the entries before them, and their new runs."""
        document = self.document()
        # A context seen once has nothing to predict when its continuation is left out.
        before = np.flatnonzero((np.diff(self.at) == 1) & (np.diff(document) == 0) & (self.follows[:-1] > 1))
        return before + 1, before, _runs(self.run[before], self.token[before + 1], self.depth + 1)

    def ask_runs(self, number: int, buckets: int) -> pa.Table:
        go, _, runs = self.longer()
        keys, _, which = distinct(runs)
        return ask(number, self.depth + 1, buckets, keys,
                   np.bincount(which, self.learned[self.document()[go]], len(keys)))

    def settle(self, answers: pa.Table, prior: float) -> None:
        """Score the tokens after contexts that are kept."""
        kept = told(answers, -self.depth)[distinct(self.context)[2]] > 0
        chance = np.where(kept, (self.follows + prior * self.chance) / (self.seen + prior), self.chance)
        self.score += np.bincount(self.document(), np.log10(chance / self.chance), len(self.sizes))
        self.chance = chance

    def lengthen(self, answers: pa.Table) -> np.ndarray:
        """Go on to contexts one longer; returns where each run that this block accounts for stands."""
        go, before, runs = self.longer()
        self.at, self.token, self.chance = self.at[go], self.token[go], self.chance[go]
        self.context, self.seen, self.run = self.run[before], self.follows[before], runs
        self.depth += 1
        sums = told(answers, self.depth)
        _, first, which = distinct(runs)
        self.follows = (sums >> 1)[which]
        return first[(sums & 1) == 1]

    def ask_gains(self, number: int, buckets: int, one: np.ndarray, prior: float) -> pa.Table:
        """What predicting continuations, each left out in turn, gains over the shorter context."""
        contexts, _, owner = distinct(self.context)
        n, p = self.follows[one].astype(float), self.chance[one]
        gain = n * np.log((n - 1 + prior * p) / (self.seen[one] - 1.0 + prior) / p)
        return ask(number, -self.depth, buckets, contexts, np.bincount(owner[one], gain, len(contexts)))

    def row(self, number: int) -> pa.Table:
        """The tree as a row ``ASKED`` of topic ``TREE``; its ``bucket`` is the number of positions.

        Runs follow from contexts and tokens and are left out; ``seen`` is written once a context.
        """
        packed = {}
        contexts = distinct(self.context)
        for name, value in (vars(self) | {"seen": self.seen[contexts[1]]}).items():
            if name in ("token", "context", "chance"):
                names, _, which = contexts if name == "context" else distinct(value.view(np.uint64))
                value = squeeze_keys(names), squeeze(which)
            elif isinstance(value, np.ndarray):
                value = squeeze(value), value.dtype.str
            if name != "run":
                packed[name] = value
        return pa.Table.from_pylist([{"block": number, "topic": TREE, "bucket": len(self.at), "keys": pickle.dumps(packed),
                                      "adds": b""}], ASKED_ARROW)

    @classmethod
    def read(cls, data: bytes) -> _Tree:
        tree, packed = cls.__new__(cls), pickle.loads(data)
        for name, value in packed.items():
            if isinstance(value, tuple) and isinstance(value[1], bytes):
                value = unsqueeze_keys(value[0])[unsqueeze(value[1], np.int32)]
            elif isinstance(value, tuple):
                value = unsqueeze(value[0], np.dtype(value[1]))
            setattr(tree, name, value)
        tree.chance = tree.chance.view(np.float64)
        tree.seen = tree.seen[unsqueeze(packed["context"][1], np.int32)]
        tree.run = _runs(tree.context, tree.token, tree.depth) if tree.depth else tree.token
        return tree


def score_texts(docs: DataFrame, learn: Callable, prior: float = PRIOR) -> DataFrame:
    """Log10 probability of every text of ``docs`` (``doc_id, text``; other columns are ignored).

    ``learn(doc_id)`` tells whether the tree learns from a document.  Returns ``doc_id, learned,
    n_tokens, n_known, train_tokens, base_score, score``; ``base_score`` takes word
    frequencies alone.

    Words are runs without ASCII white space, A-Z in lower case; each text has an end
    token, which is all that null and empty texts have.  Without a text to learn from all tokens
    are unknown.  ``prior`` is the weight of the shorter context in counts.
    """
    with shuffles_removed(docs.sparkSession):
        trees, size = _grown(docs, learn, prior)
    kind = docs.schema["doc_id"].dataType.simpleString()
    id_type = to_arrow_type(docs.schema["doc_id"].dataType)

    def score(batches):
        for batch in batches:
            for data in batch.column("keys"):
                tree = _Tree.read(data.as_py())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(tree.ids, id_type), "learned": tree.learned, "n_tokens": tree.sizes,
                    "n_known": tree.known, "train_tokens": np.full(len(tree.sizes), size[0]),
                    "base_score": tree.base, "score": tree.score})

    return trees.mapInArrow(score, f"doc_id {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, "
                                   "base_score double, score double")


def _grown(docs: DataFrame, learn: Callable, prior: float) -> tuple[DataFrame, tuple[int, int]]:
    """The trees of all blocks after the last kept context, and how many tokens and different ones were learned."""
    blocks = word_blocks(docs)
    buckets = bucket_count(blocks)

    def first(number: int, block: Block) -> pa.Table:
        tokens = _Tokens(block, learn)
        return ask(number, 0, buckets, tokens.names,
                   np.bincount(tokens.which, tokens.weights, len(tokens.names)))

    answers = materialize(totals(each_block(blocks, first, ASKED)), "answers")

    def vocabulary(batches):
        for batch in batches:
            sums = [unsqueeze(s.as_py(), np.uint32) for s in batch.column("sums")]
            yield pa.RecordBatch.from_pydict({
                "tokens": [int((s[s % 2 == 1] >> 1).sum(dtype=np.int64)) for s in sums],
                "words": [int((s % 2).sum(dtype=np.int64)) for s in sums]})

    size = tuple(x or 0 for x in answers.mapInArrow(vocabulary, "tokens long, words long")
                 .agg(F.sum("tokens"), F.sum("words")).first())

    def plant(number: int, block: Block, known: pa.Table) -> pa.Table:
        tree = _Tree(_Tokens(block, learn), block.ids, told(known, 0) >> 1, size)
        return pa.concat_tables([tree.row(number), tree.ask_runs(number, buckets)])

    def grow(left: pa.Table, known: pa.Table) -> pa.Table:
        number, tree = left["block"][0].as_py(), _Tree.read(left["keys"][0].as_py())
        if tree.depth:
            tree.settle(known, prior)
        one = tree.lengthen(known)
        return pa.concat_tables([tree.row(number), tree.ask_gains(number, buckets, one, prior),
                                 tree.ask_runs(number, buckets)])

    def gaining(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"kept": [bool(unsqueeze(s.as_py(), np.uint8).any())
                                                       for s in batch.column("sums")]})

    grown = materialize(with_answers(blocks, answers, plant, ASKED), "tree")
    discard(answers, blocks)
    cost = math.log(size[1] + 1)
    depth = 0
    # Certain predictions gain next to nothing more, so this ends however long the repeated texts are.
    while True:
        answers = materialize(totals(grown.where(F.col("topic") != TREE), cost), "answers")
        trees = grown.where(F.col("topic") == TREE)
        # Fewer positions go on each time.  Every block writes to every bucket, so there are only as many as hold them.
        open_positions = trees.agg(F.sum("bucket")).first()[0] or 0
        buckets = min(buckets, bucket_count(blocks, open_positions))
        if depth and answers.where(F.col("topic") == -depth).mapInArrow(gaining, "kept boolean").where("kept").isEmpty():
            break
        longer = materialize(trees.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(grow, ASKED), "tree")
        discard(grown, answers)
        grown, depth = longer, depth + 1

    return trees, size
