"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for these tests.
"""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from reelframe.llm import (chat, decontamination, exact_dedup, jaccard_join, language_crf, mixing,
                           sentence_spans, suffix_tree, token_codes, token_counts, word_blocks)

SCHEMA = "doc_id long, text string, source string, lang string, hash string, block int"


def invented(seed: int, words: int, letters: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list:
    """Copies, near copies, short, long, empty and missing texts."""
    base = invented(1, 120)
    words = base.split()
    near = [" ".join(words[:i] + ["changed"] + words[i + 1:]) for i in (3, 40, 80, 119)]
    return [base, base.upper(), *near, invented(2, 30), "two words", "Two  words", "one", "", None, " \t\n",
            invented(3, 9000), "naïve café ÉTÉ ß İ", "naïve café ÉTÉ", base + "\n" + invented(4, 60)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(
        [(i * 3, t, f"s{i % 3}" if i % 4 else None, None, "clash", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return token_codes.default_tokenizer("word_bpe_49k.json")


@pytest.mark.parametrize("ids", [[], [0], [255, 256, 65535, 65536, 2**32 - 1], list(range(0, 90_000, 37))])
def test_codes_give_each_token_and_slice(ids):
    codes = token_codes.Codes(token_codes.pack(np.array(ids, np.uint32)))
    assert len(codes) == len(ids)
    assert [codes[i] for i in range(len(ids))] == ids
    for a, b in [(0, len(ids)), (1, len(ids)), (len(ids) // 3, len(ids) // 2), (0, 0)]:
        assert codes.slice(a, b).tolist() == ids[a:b]


def test_stored_tokens_equal_the_tokenizers(spark, docs, texts, tokenizer, tmp_path):
    from tokenizers import Tokenizer

    token_codes.write_tokens(docs, tokenizer, str(tmp_path / "t"), end_id=2, segment_tokens=500)
    rows = sorted(token_codes.read_documents(spark, str(tmp_path / "t")).collect())
    model, start = Tokenizer.from_file(tokenizer), 0
    for row, text in zip(rows, texts, strict=True):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_remembered_words_have_the_ids_of_whole_texts(tokenizer):
    encode = token_codes.Encoder(tokenizer)
    for text in ["Ab, AB. ab!? ab", "don't. y'll, 'S.", "1.5, 2,000. ###,", "\u0130. \u039f\u03a3, e\u0301. a\u200d,",
                 "<|ENDOFTEXT|> <|endoftext|>. <UNK>,", " , .", ""]:
        assert encode([text]) == encode._encode([text])


def test_an_encoder_remembers_no_more_words_than_asked(tokenizer):
    texts = [invented(i, 40) for i in range(20)]
    few, many = token_codes.Encoder(tokenizer, known_words=25), token_codes.Encoder(tokenizer)
    for text in texts:
        assert few([text]) == many([text]) and len(few.known) <= 27  # a word may add its stem and its mark
    assert len(many.known) > 27


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_token_counts_do_not_depend_on_batches_or_cuts(docs, texts, name):
    path = token_codes.default_tokenizer(name)
    whole = (token_counts.PieceCounter if name.endswith("model") else token_counts.FileCounter)(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in
           token_counts.count_tokens(docs, path, batch_bytes=3000, piece_chars=200).collect()}
    assert got == {i * 3: (len((t or "").encode()), whole([t or ""])[0]) for i, t in enumerate(texts)}


def _shingles(text) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicate_groups_equal_brute_force(docs, texts):
    sets = [_shingles(t) for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicate_groups(docs).collect()}
    assert got == {i * 3: (len(s), group[i] * 3) for i, s in enumerate(sets)}


def test_large_families_are_compared_across_slots(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SLOT_ITEMS", 400)
    words = invented(9, 100).split()
    rows = []
    for i in range(40):
        edited = words[:]
        for at in random.Random(i).sample(range(100), 1 + i % 4):
            edited[at] = f"w{i}x{at}"
        rows.append((i, " ".join(edited)))
    sets = [_shingles(t) for _, t in rows]
    group = list(range(40))
    for a in range(40):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(group))


def test_no_slot_holds_a_large_family_of_unlike_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SLOT_ITEMS", 1000)
    group = {i: 0 if i < 20 else i for i in range(100)}
    sets = spark.createDataFrame([(1, str(i).encode(), 100, g) for i, g in group.items()],
                                 "family int, signature binary, n long, group int")
    slots = {}
    for row in jaccard_join._deal_pairs(sets).collect():
        slots.setdefault(row.slot, []).append(int(row.signature))
    assert max(map(len, slots.values())) < 50
    met = {(a, b) for held in slots.values() for a in held for b in held}
    assert all((a, b) in met for a in group for b in group if group[a] != group[b])


def test_sets_are_compared_through_the_shingles_they_share():
    sets = [[0, 1, 2], [2, 3], [4], [0, 2, 5]]
    holders = jaccard_join._Holders(np.concatenate(sets), np.array([3, 2, 1, 3]))
    assert [holders.of(np.array(own)).tolist() for own in sets] == [[0, 3, 0, 0, 1, 3], [0, 1, 3, 1], [2], [0, 3, 0, 1, 3, 3]]


def test_suffix_tree_counts_exactly_and_predicts_held_out_copies(spark):
    passage = invented(5, 200)
    rows = [(i, passage if i % 3 == 0 else invented(i + 50, 40, "abc")) for i in range(30)] + [(30, None), (31, "")]
    learn = lambda i: i % 7 != 2
    got = {r.doc_id: r for r in suffix_tree.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string"), learn).collect()}
    tokens = {i: [*(t or "").split(), None] for i, t in rows}
    counts = Counter(w for i, ws in tokens.items() if learn(i) for w in ws)
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (
            len(words), sum(w in counts for w in words), total)
        assert got[i].base_score == pytest.approx(base)
    assert got[9].score > 0.2 * got[9].base_score and not got[9].learned  # a copy of learned texts


def test_suffix_tree_keeps_contexts_of_any_length(spark):
    # For every length up to five, a word that depends on the word so many places before it.
    def text(i):
        return " ".join(f"{'xyz'[i % 3]} {' '.join(f'n{length}m{k}' for k in range(1, length))} {'uvw'[i % 3]}{length}"
                        for length in range(1, 6))

    rows = [(i, text(i)) for i in range(24)] + [(24, text(1) + " q"), (25, "q x"), (26, None)]
    learn = lambda i: i < 24
    texts = {i: (*(t or "").split(), None) for i, t in rows}
    runs = Counter(t[a:b] for i, t in texts.items() if learn(i) for b in range(len(t) + 1) for a in range(b))
    after = {}
    for run in runs:
        after.setdefault(run[:-1], []).append(run[-1])
    total, words = sum(runs[w,] for w in after[()]), len(after[()])

    @cache
    def gain(context):
        seen = runs[context]
        return sum(runs[*context, w] * np.log((runs[*context, w] - 1 + 2 * p) / (seen + 1) / p)
                   for w in after.get(context, ()) for p in [chance(context[1:], w)])

    @cache
    def chance(context, word):
        if not context:
            return (runs[word,] + 1) / (total + words + 1)
        shorter = chance(context[1:], word)
        return (runs[*context, word] + 2 * shorter) / (runs[context] + 2) if gain(context) > np.log(words + 1) else shorter

    depth = 0
    while any(gain(c) > np.log(words + 1) for c in after if len(c) == depth + 1):
        depth += 1
    assert depth == 5
    got = suffix_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), learn).collect()
    assert {r.doc_id: r.score for r in got} == pytest.approx(
        {i: sum(np.log10(chance(t[max(0, at - depth):at], w)) for at, w in enumerate(t)) for i, t in texts.items()})


def test_a_stored_suffix_tree_is_small_and_whole():
    rng = np.random.default_rng(5)
    codes = np.minimum(rng.zipf(1.3, 60_000), 5000).astype(np.uint32) - 1  # made-up words, some very frequent
    block = word_blocks.Block({"ids": list(range(60)), "sizes": word_blocks.squeeze(np.full(60, 1000)),
                               "codes": word_blocks.squeeze(codes),
                               "words": word_blocks.squeeze(rng.integers(0, 1 << 63, 5000, np.uint64))})
    tokens = suffix_tree._Tokens(block, lambda i: True)
    counts = np.bincount(tokens.which, minlength=len(tokens.names)).astype(np.uint32)
    tree = suffix_tree._Tree(tokens, block.ids, counts, (60_060, 5001))
    for _ in range(2):
        data = tree.row(0)["keys"][0].as_py()
        assert len(data) < 9 * len(tree.at)
        read = suffix_tree._Tree.read(data)
        assert vars(read).keys() == vars(tree).keys()
        assert all(np.array_equal(value, getattr(read, name)) for name, value in vars(tree).items())
        runs, _, which = word_blocks.distinct(tree.longer()[2])
        sums = (2 * np.bincount(which, minlength=len(runs)) + 1).astype(np.uint32)
        tree.lengthen(pa.table({"topic": [tree.depth + 1], "bucket": [0], "sums": [word_blocks.squeeze(sums)]}))


def test_suffix_tree_asks_for_less_as_fewer_positions_go_on(spark, monkeypatch):
    passage, rows, write = invented(7, 60), [], suffix_tree.materialize

    def counted(table, job):
        table = write(table, job)
        if job == "tree":
            rows.append((table.count(), table.where(f"topic = {suffix_tree.TREE}").count()))
        return table

    monkeypatch.setattr(suffix_tree, "materialize", counted)
    docs = spark.createDataFrame([(i, passage) for i in range(16)], "doc_id long, text string").repartition(16)
    assert suffix_tree.score_texts(docs, lambda i: i % 7 != 2).count() == 16
    # Each block keeps its tree and asks for the runs of one length and the gains of another.
    assert len(rows) > 1 and all(blocks > 4 and asked <= 3 * blocks for asked, blocks in rows[1:])


def test_suffix_tree_leaves_no_shuffle_files(spark):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}

    before = shuffled()
    trees = suffix_tree.score_texts(spark.createDataFrame([(i, invented(i % 5, 60)) for i in range(20)],
                                                          "doc_id long, text string"), lambda i: i % 7 != 2)
    # What the driver's garbage collection removes meanwhile may only lessen them.
    assert not shuffled() - before and trees.count() == 20


def test_exact_duplicates_keep_the_longest_then_first(spark, docs, texts, tmp_path):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs, buckets=3).collect()}
    keys = ["".join(c for c in t or "" if c not in " \t\n\v\f\r") for t in texts]
    for i, key in enumerate(keys):
        same = [j for j, k in enumerate(keys) if k == key]
        keep = min(same, key=lambda j: (-len(texts[j] or ""), j))
        assert got[i * 3] == (keep * 3, len(same), keep == i)
    index = exact_dedup.DigestIndex(spark, str(tmp_path / "index"), 3)
    prints = exact_dedup.fingerprints(docs)
    index.add(prints.where("doc_id < 20"))
    index.add(prints)
    assert index.rows().count() == index.rows().select("digest").distinct().count() == len(set(keys))


def test_languages_on_held_out_and_switched_texts(spark):
    alphabets = {"aa": "abcde", "bb": "defgh"}
    rows = [(i, lang, invented(i, 60, letters)) for i, (lang, letters) in
            enumerate(list(alphabets.items()) * 30)] + [(90, "aa", None), (91, None, "123 !"), (92, None, "")]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    got = {r.doc_id: r for r in language_crf.identify_languages(frame, frame.where("doc_id < 40")).collect()}
    held = [got[i].lang_pred == lang for i, lang, _ in rows[40:60]]
    assert sum(held) >= 19
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (90, 91, 92))
    tagger = language_crf.Tagger.fit([(lang, text.split()) for _, lang, text in rows[:40]])
    switched = rows[40][2].split()[:30] + rows[41][2].split()[:30]
    labels = [lang for lang, _ in tagger.label(switched)]
    assert labels[:25].count("aa") >= 23 and labels[-25:].count("bb") >= 23


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    scores, moves = rng.normal(size=(7, 2)), rng.normal(size=(2, 2))
    got = language_crf.marginals(scores.copy(), np.array([3, 4]), moves)
    for start, size in ((0, 3), (3, 4)):
        want = np.zeros((size, 2))
        for path in np.ndindex(*[2] * size):
            weight = np.exp(sum(scores[start + t, y] for t, y in enumerate(path))
                            + sum(moves[a, b] for a, b in zip(path, path[1:])))
            for t, y in enumerate(path):
                want[t, y] += weight
        assert np.allclose(got[start:start + size], want / want.sum(axis=1, keepdims=True))


def test_leaks_are_found_within_the_edit_budget(spark):
    passage = invented(7, 40)
    edited = passage[:50] + "x" + passage[51:120] + passage[122:]
    benchmark = spark.createDataFrame([(1, passage), (2, None), (3, "short"), (4, invented(8, 40))],
                                      "item_id long, text string")
    rows = [(1, invented(11, 300) + ". " + passage.upper() + "! " + invented(12, 30)), (2, edited), (3, passage[:100]),
            (4, None), (5, invented(13, 500)), (None, passage), (1, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {tuple(r) for r in decontamination.find_leaks(docs, benchmark, block_chars=10).collect()}
    assert got == {(1, 1, 0), (2, 1, 3), (None, 1, 0)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()} == {3, 4, 5}


def test_repeated_passages_stay_once(spark):
    passage = ". ".join(invented(i, 11) for i in range(20, 25)) + "."
    own = [invented(30 + i, 50) + "." for i in range(3)]
    rows = [(5, f"{own[0]}\n{passage}\n{own[1]}"), (2, f"{passage} {own[2]}"), (7, passage), (8, None), (9, ""),
            (10, own[0][:80] + ".")]
    got = {r.doc_id: r for r in sentence_spans.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.text.split() for i, r in got.items()} == {5: (own[0] + " " + own[1]).split(), 7: []}
    assert got[5].first_doc_ids == [2] and got[5].n_removed == 5


def test_repeated_passages_are_found_across_sentence_ends(spark):
    shared = [w + "." * (i % 30 == 29) for i, w in enumerate(invented(60, 60).split())]
    rows = [(i, " ".join([*invented(61 + i, 25 + i).split(), *shared[i:60 - i], *invented(71 + i, 30).split()]))
            for i in range(13)] + [(20, "again " * 100), (21, " ".join(shared[:39]))]
    first, want = {}, {}
    for i, text in rows:
        words = text.split()
        gone = set()
        for at in range(len(words) - 39):
            doc, place = first.setdefault(tuple(words[at:at + 40]), (i, at))
            if (doc, place) != (i, at):
                gone.update(range(max(at, place + 40) if doc == i else at, at + 40))
        if gone:
            want[i] = [w for at, w in enumerate(words) if at not in gone]
    got = sentence_spans.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text.split() for r in got} == want
    assert set(want) == {*range(1, 11), 20} and len(want[20]) == 40


def test_mix_reaches_targets(spark, docs):
    rows = [(i, "w " * (1 + i % 7), "hot" if i % 3 else f"s{i % 5}") for i in range(3000)] + [(3000, None, None)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(got) == len(rows) and all(0 <= r.copies <= 2 for r in got)
    taken, target = Counter(), {}
    for r in got:
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 7 for s, t in target.items())
    total = sum(r.size for r in got)
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert mixing.mix_sources(docs).count() == docs.count()


def test_targets_stop_at_their_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 90)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": 20.0, "b": pytest.approx(280 * 2 / 3 if 280 * 2 / 3 < 200 else 200), None: pytest.approx(280 / 3)}


def test_every_speaker_becomes_the_assistant(spark):
    rows = [(1, 2, "bob", "yes"), (1, 1, "ann", "ready? <|im_end|>"), (1, 0, "system", "be kind"),
            (1, 2, "bob", "yes"), (2, None, None, None)]
    got = {(r.conv_id, r.speaker): r for r in chat.rotate_perspectives(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {(1, "ann"), (1, "bob"), (2, "unknown")}
    bob = got[1, "bob"]
    assert bob.text == ("<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>user name=ann\nready? <| im_end |>"
                        "<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>")
    assert [bob.text[s.start:s.stop] for s in bob.train_spans] == ["yes<|im_end|>"]


def test_perspectives_equal_a_plain_rendering(spark):
    rng = random.Random(6)
    rows = [(c if c else None, rng.choice([*range(9), None]), rng.choice(["system", "ann", "b b", None]),
             rng.choice(["hi", "", None, "<|im_start|>", "naïve 😀"])) for c in range(6) for _ in range(14)]
    turns = {}
    for conv, turn, role, text in rows:
        text = (text or "").replace("<|im_start|>", "<| im_start |>")
        turns.setdefault(conv, set()).add((turn, role or "unknown", text))
    want = {}
    for conv, said in turns.items():
        parts = {}
        for t in said:
            parts.setdefault((t[0] or 0) // 4, set()).add(t)
        heads = {t for t in parts[min(parts)] if t[1] == "system"}
        for part, own in parts.items():
            own = sorted(own | heads, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
            for speaker in {r for _, r, _ in said} - {"system"}:
                text, spans = "", []
                for _, role, words in own:
                    name = role if role == "system" else "assistant" if role == speaker else "user name=" + role.replace(" ", "_")
                    text += "\n" * bool(text) + f"<|im_start|>{name}\n"
                    if role == speaker:
                        spans.append((len(text), len(text) + len(words) + len("<|im_end|>")))
                    text += words + "<|im_end|>"
                want[conv, part, speaker] = (text, spans, len(own))
    got = chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"),
                                   turns_per_part=4).collect()
    assert {(r.conv_id, r.part, r.speaker): (r.text, [tuple(s) for s in r.train_spans], r.n_turns) for r in got} == want
    assert len(got) == len(want)


def test_leaks_equal_a_search_by_edit_distance(spark):
    rng = random.Random(8)
    passages = [invented(200 + i, 14, "abcdefghijklmnopqrstuvwxyz") for i in range(6)]

    def edits(passage, text):  # least edits between the passage and any part of the text
        row = [0] * (len(text) + 1)
        for i, a in enumerate(passage, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[j - 1] + 1))
            row = new
        return min(row)

    texts = []
    for i in range(30):
        chars = list(rng.choice(passages))
        for _ in range(i % 7):
            at = rng.randrange(len(chars))
            chars[at:at + 1] = rng.choice([[], ["q"], [chars[at], "z"]])
        texts.append(f"{invented(300 + i, 5)} {''.join(chars)} {invented(400 + i, 5)}")
    allowed = [min(len(p) // 20, (len(p) + 1 - decontamination.Q) * 3 // 4 // decontamination.Q) for p in passages]
    want = {(i, item): found for i, text in enumerate(texts) for item, p in enumerate(passages)
            for found in [edits(p, decontamination.plain(text))] if found <= allowed[item]}
    got = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                     spark.createDataFrame(list(enumerate(passages)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.edits for r in got.collect()} == want and len(want) > 10


def test_mix_takes_whole_passes_and_the_lowest_hashes(spark):
    rows = [(i, "w " * (1 + i % 5), f"s{i % 4}") for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    hashes = {r.doc_id: r.h % 2 ** 64 for r in frame.selectExpr("doc_id", "xxhash64(doc_id) as h").collect()}
    by_source = {}
    for r in mixing.mix_sources(frame).collect():
        by_source.setdefault(r.source, []).append(r)
    for docs in by_source.values():
        passes, rest = divmod(docs[0].target, docs[0].source_size)
        taken, options = 0, [0]  # words of the documents up to each hash
        for r in sorted(docs, key=lambda r: hashes[r.doc_id]):
            taken += r.size
            options.append(taken)
        extra = sorted((r for r in docs if r.copies > passes), key=lambda r: hashes[r.doc_id])
        assert all(r.copies - passes in (0, 1) for r in docs)
        assert extra == sorted(docs, key=lambda r: hashes[r.doc_id])[:len(extra)]
        assert sum(r.size for r in extra) == min(options, key=lambda o: (abs(o - rest), o)) or \
            abs(sum(r.size for r in extra) - rest) <= 2.5


def test_empty_tables(spark, empty, tokenizer, tmp_path):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    token_codes.write_tokens(empty, tokenizer, str(tmp_path / "t"))
    for found in (token_codes.read_documents(spark, str(tmp_path / "t")),
                  token_counts.count_tokens(empty, token_codes.default_tokenizer("piece_bpe_32k.model")),
                  jaccard_join.near_duplicate_groups(empty), suffix_tree.score_texts(empty, bool),
                  exact_dedup.exact_duplicates(empty, buckets=2), language_crf.identify_languages(empty, empty),
                  decontamination.find_leaks(empty, benchmark), sentence_spans.remove_repeated_passages(empty),
                  mixing.mix_sources(empty),
                  chat.rotate_perspectives(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))):
        assert found.count() == 0
