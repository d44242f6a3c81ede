"""Language identification with a linear-chain conditional random field over words.

Each word gets a language from its affixes, letter n-grams and its own form (the
lexicon), and from the words around it through learned transitions, so that a text
that switches language is labelled piece by piece.  A document's language is the one
with the largest share of its words, by forward-backward marginals.

The model is fitted on a bounded sample of labelled documents; every text is then
labelled whole, in the tasks that read it.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window, functions as F

WORD = regex.compile(r"\p{L}+")
SLOTS = 1 << 18
DOCS_PER_LANGUAGE = 200
MOST_LANGUAGES = 128  # a megabyte of weights each
WORDS_PER_DOC = 120
RUN = 30
ROUNDS = 40
KNOWN_WORDS = 300_000
BATCH_BYTES = 1 << 20
UNKNOWN = "und"


def features(word: str) -> list[int]:
    """Slots of a word's features: its form, affixes, and letter trigrams with the word's ends."""
    marked = f"^{word}$"
    names = ["=" + word, "1<" + word[0], "2<" + word[:2], "1>" + word[-1], "2>" + word[-2:]]
    names += [marked[i:i + 3] for i in range(len(marked) - 2)]
    return [crc32(name.encode()) % SLOTS for name in names]


def _emissions(words: list[str], weights: np.ndarray) -> np.ndarray:
    """Scores of each word for each language."""
    slots = [features(w) for w in words]
    sizes = np.array([len(s) for s in slots])
    return np.add.reduceat(weights[np.concatenate(slots)], np.cumsum(sizes) - sizes) / np.sqrt(sizes)[:, None]


def marginals(scores: np.ndarray, sizes: np.ndarray, transitions: np.ndarray,
              pairs: np.ndarray | None = None) -> np.ndarray:
    """Forward-backward over many sequences at once.

    ``scores`` holds the word scores of all sequences one after another, ``sizes`` (none 0) their
    lengths.  Returns each word's distribution; ``pairs``, if given, gains the expected number
    of each transition.
    """
    order = np.argsort(-sizes, kind="stable")
    starts = (np.cumsum(sizes) - sizes)[order]
    # Sequences by falling length: those still running at step t are the first running[t].
    running = np.searchsorted(-sizes[order], -np.arange(sizes.max()), side="left")
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(transitions)
    ahead = np.empty_like(local)
    state = local[starts]
    ahead[starts] = state = state / state.sum(axis=1, keepdims=True)
    for t in range(1, len(running)):
        at = starts[:running[t]] + t
        state = state[:running[t]] @ step * local[at]
        state /= state.sum(axis=1, keepdims=True)
        ahead[at] = state
    behind = np.ones((len(sizes), len(step)))
    out = ahead
    for t in range(len(running) - 2, -1, -1):
        n = running[t + 1]
        at = starts[:n] + t
        after = local[at + 1] * behind[:n]
        if pairs is not None:
            joint = ahead[at][:, :, None] * step * after[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        behind[:n] = after @ step.T
        behind[:n] /= behind[:n].sum(axis=1, keepdims=True)
        # ahead[at] is not read again once step t is done.
        both = ahead[at] * behind[:n]
        out[at] = both / both.sum(axis=1, keepdims=True)
    return out


class Tagger:
    """A fitted model: ``languages``, feature ``weights`` and ``transitions``."""

    def __init__(self, languages: list[str], weights: np.ndarray, transitions: np.ndarray) -> None:
        self.languages, self.weights, self.transitions = languages, weights, transitions
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(languages)))

    @classmethod
    def fit(cls, samples: list[tuple[str, list[str]]], rounds: int = ROUNDS) -> Tagger:
        """Fit on ``(language, words)`` samples by gradient ascent with adaptive steps.

        Runs of ``RUN`` words from different documents are chained, four to a sequence, so
        that the model also learns how languages follow each other.
        """
        languages = sorted({lang for lang, _ in samples})
        runs = [(languages.index(lang), words[i:i + RUN])
                for lang, words in samples for i in range(0, len(words), RUN)]
        runs = [runs[i] for i in np.random.default_rng(0).permutation(len(runs))]
        words = [w for _, run in runs for w in run]
        truth = np.repeat([lang for lang, _ in runs], [len(run) for _, run in runs])
        lengths = np.array([len(run) for _, run in runs])
        sizes = np.add.reduceat(lengths, np.arange(0, len(runs), 4))
        kinds = {w: i for i, w in enumerate(dict.fromkeys(words))}
        which = np.array([kinds[w] for w in words])
        slots = [features(w) for w in kinds]
        per = np.array([len(s) for s in slots])
        slots, owner = np.concatenate(slots), np.repeat(np.arange(len(kinds)), per)
        first, scale = np.cumsum(per) - per, 1 / np.sqrt(per)[:, None]
        n = len(languages)
        weights, change = np.zeros((SLOTS, n)), np.zeros((n, n))
        speed, change_speed = np.full((SLOTS, n), 1e-8), np.full((n, n), 1e-8)
        aim = np.eye(n)[truth]
        starts = np.zeros(len(words), bool)
        starts[np.cumsum(sizes) - sizes] = True
        seen = np.zeros((n, n))
        np.add.at(seen, (truth[:-1][~starts[1:]], truth[1:][~starts[1:]]), 1)
        for _ in range(rounds):
            scores = np.add.reduceat(weights[slots], first) * scale
            pairs = np.zeros((n, n))
            wrong = aim - marginals(scores[which], sizes, change, pairs)
            by_kind = np.stack([np.bincount(which, wrong[:, k], len(kinds)) for k in range(n)], 1) * scale
            step = np.stack([np.bincount(slots, by_kind[owner, k], SLOTS) for k in range(n)], 1) - 0.1 * weights
            speed += step ** 2
            weights += 0.3 * step / np.sqrt(speed)
            step = seen - pairs - change
            change_speed += step ** 2
            change += 0.3 * step / np.sqrt(change_speed)
        return cls(languages, weights.astype(np.float32), change)

    def _lookup(self, words: list[str]) -> np.ndarray:
        """Word scores; each distinct word's features are summed once."""
        if new := list(dict.fromkeys(w for w in words if w not in self.known)):
            if len(self.known) + len(new) > KNOWN_WORDS:
                self.known, self.scores = {}, self.scores[:0]
                new = list(dict.fromkeys(words))
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.scores = np.concatenate([self.scores, _emissions(new, self.weights)])
        return self.scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def label(self, words: list[str]) -> list[tuple[str, float]]:
        """Language and probability of each word of one text."""
        if not words:
            return []
        found = marginals(self._lookup([w.lower() for w in words]), np.array([len(words)]), self.transitions)
        return [(self.languages[i], float(p[i])) for i, p in zip(found.argmax(axis=1), found)]

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """Each language's share of the words of each text; zeros for texts without letters."""
        words = [WORD.findall((t or "").lower()) for t in texts]
        sizes = np.array([len(w) for w in words], np.int64)
        out = np.zeros((len(texts), len(self.languages)))
        filled = sizes > 0
        if filled.any():
            found = marginals(self._lookup([w for ws in words for w in ws]), sizes[filled], self.transitions)
            ends = np.cumsum(sizes[filled])
            out[filled] = np.add.reduceat(found, ends - sizes[filled]) / sizes[filled][:, None]
        return out


def sample_labelled(docs: DataFrame, per_language: int = DOCS_PER_LANGUAGE,
                    words_per_doc: int = WORDS_PER_DOC, languages: int = MOST_LANGUAGES
                    ) -> list[tuple[str, list[str]]]:
    """A bounded training sample from ``docs`` (``text, lang``).

    Of the ``languages`` labels with the most different texts, the ``per_language`` texts with the
    lowest hash each, copies counted once; of a text at most ``words_per_doc`` words, in runs
    spread over the whole of it.
    """
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picked = []
            for text in batch.column("text").to_pylist():
                words = WORD.findall(text.lower())
                every = -(-len(words) // words_per_doc) * RUN
                picked.append([w for i in range(0, len(words), every or 1) for w in words[i:i + RUN]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("place"), pa.array(picked, pa.list_(pa.string()))],
                ["lang", "place", "words"])

    texts = docs.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("order"))
    hashes = texts.select("lang", "order").distinct()
    usual = hashes.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    picked = (hashes.join(F.broadcast(usual), "lang", "left_semi").withColumn("place", place)
              .where(F.col("place") <= per_language).select("lang", "order", "place"))
    # At most ``languages * per_language`` short rows.
    chosen = (texts.join(F.broadcast(picked), ["lang", "order"]).groupBy("lang", "place")
              .agg(F.min("text").alias("text")).mapInArrow(pick, "lang string, place int, words array<string>"))
    return [(r.lang, r.words) for r in chosen.orderBy("lang", "place").collect() if r.words]


def identify_languages(docs: DataFrame, labelled: DataFrame, per_language: int = DOCS_PER_LANGUAGE) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id, text``).

    The model learns from ``labelled`` (``text, lang``); rows without either are left out.
    ``score`` is the share of the text's words in its language.  Texts that are null or
    have no letter, and all texts if nothing is labelled, are ``und`` with score 0.
    """
    samples = sample_labelled(labelled, per_language)
    kind = docs.schema["doc_id"].dataType.simpleString()
    if not samples:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    fitted = Tagger.fit(samples)
    model = docs.sparkSession.sparkContext.broadcast((fitted.languages, fitted.weights, fitted.transitions))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(*model.value)
        for batch in batches:
            # By length, so that texts labelled together take about as many steps.
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            order = np.argsort(sizes, kind="stable")
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes[order], dtype=np.int64) // BATCH_BYTES)) + 1
            for part in np.split(order, cuts) if len(order) else ():
                rows = batch.take(pa.array(part))
                shares = tagger.shares(rows.column("text").to_pylist())
                best, score = shares.argmax(axis=1), shares.max(axis=1)
                names = [tagger.languages[i] if s else UNKNOWN for i, s in zip(best, score)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(names, pa.string()),
                                                  pa.array(np.minimum(score, 1.0))],
                                                 ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(label, f"doc_id {kind}, lang_pred string, score double")
