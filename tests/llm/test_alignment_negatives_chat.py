"""Tokenizer alignment, hard negatives and chat formatting against plain Python versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.conftest import as_rows
from vejrlake.llm import alignment, chat, negatives

# ---------------------------------------------------------------- tokenizer alignment


def _aligned(texts):
    """Tokens, groups and overlapping pairs of every text, encoded whole."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_text, b_model = alignment.read_tokenizers()
    a, b = Tokenizer.from_str(a_text), SentencePieceProcessor(model_proto=b_model)
    a.encode_special_tokens = True
    byte = alignment.byte_of_character()
    found = []
    for text in texts:
        a_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids
        b_ids = b.encode(text or "")
        a_parts = [bytes(byte[c] for c in a.id_to_token(i)) for i in a_ids]
        b_parts = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
            found.append(None)
            continue
        # The token of each kind that every byte belongs to.
        a_of, b_of = (np.repeat(np.arange(len(parts)), [len(p) for p in parts]) for parts in (a_parts, b_parts))
        pairs = np.unique(np.stack([a_of, b_of]), axis=1).T.tolist()
        groups, taken = [], (-1, -1)
        for at in range(len(a_of)):
            if at + 1 == len(a_of) or (a_of[at] != a_of[at + 1] and b_of[at] != b_of[at + 1]):
                groups.append("|".join(",".join(map(str, ids[last + 1:of[at] + 1])) for ids, of, last in ((a_ids, a_of, taken[0]), (b_ids, b_of, taken[1]))))
                taken = a_of[at], b_of[at]
        found.append((len(a_ids), len(b_ids), len(groups), [(a_ids[i], b_ids[j]) for i, j in pairs], ";".join(groups)))
    return found


# Texts at the edges of both tokenizers: control strings, spaces of all kinds, marks and letters beyond ASCII.
ODD_TEXTS = ["<s> </s> <unk> <0x41>", "a  b   c", " lead", "trail ", "tab\there \n\n x", "▁ as text", "nb  sp 　 wide  em", "日本語 の テキスト", "é é é ß",
             "it's we'll 12 345", "\x00 \x1c x", "😀 😀 ok", " ", "  ", "\n"]


def test_alignment_equals_whole_texts(spark, corpus):
    rows = [(r[0], r[1]) for r in corpus] + [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    expected, found = [], _aligned([t for _, t in rows])
    documents = Counter(pair for f in found if f for pair in set(f[3]))
    best = {}
    for (a, _), n in documents.items():
        best[a] = max(n, best.get(a, 0))
    for (doc_id, _), f in zip(rows, found):
        if f is None:
            expected.append((doc_id, 0, 0, 0, 0, "", 0, 0))
        else:
            counts = [(documents[p], p[0]) for p in f[3]]
            expected.append((doc_id, *f[:3], len(f[3]), hashlib.sha256(f[4].encode()).hexdigest(), sum(n == best[a] for n, a in counts), sum(n for n, _ in counts)))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, n_a string").repartition(4)
    got = alignment.align_tokenizers(docs, alignment.read_tokenizers())
    assert as_rows(got.collect()) == as_rows(expected)


def test_alignment_of_no_documents(spark, empty):
    assert alignment.align_tokenizers(empty, alignment.read_tokenizers()).count() == 0


# ---------------------------------------------------------------- hard negatives


def _hard_negatives(rows, every, top):
    chosen = {}
    for i, label, vector in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            scaled = (label, [math.floor(256 * x) for x in vector])
            chosen[i] = min(chosen.get(i, scaled), scaled)
    out = []
    for anchor, (label, v) in chosen.items():
        if anchor % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, (other, w) in chosen.items() if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == label][:top]:
            inside = [r for r in ranked if r[2] != label and 80 * -p <= 100 * -r[0] <= 100 * -p][:top]
            out += [(anchor, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(inside, 1)]
    return out


@pytest.fixture(scope="module")
def vectors():
    """Made-up embeddings: clusters, many copies, ties, nulls, values that aren't finite, and repeated ids."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(4)), (centres[i % 6] + rng.normal(size=8) * 0.3).tolist()) for i in range(1500)]
    rows += [(2000 + i, i % 4, [0.5] * 8) for i in range(300)]
    rows += [(3000, None, [0.1] * 8), (3010, 1, None), (3020, 1, [None] * 8), (3030, 1, [float("nan")] * 8), (3040, 1, [float("inf")] + [0.0] * 7),
             (None, 1, [0.2] * 8), (3050, 2, [0.5, 0.5]), (3060, 2, []), (20, 3, [0.4] * 8), (20, 3, [0.4] * 8)]
    return rows


@pytest.mark.parametrize("block_rows, anchors", [(64, 16), (1_024, 1_024)])
def test_hard_negatives_equal_brute_force(spark, vectors, monkeypatch, block_rows, anchors):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(negatives, "ANCHORS_A_GROUP", anchors)
    monkeypatch.setattr(negatives, "GROUPS_AT_ONCE", 3)
    table = spark.createDataFrame([(*r, "clash") for r in vectors], "vec_id long, label int, embedding array<double>, score string").repartition(3)
    got = negatives.hard_negatives(table, every=20)
    expected = _hard_negatives(vectors, 20, 5)
    assert expected and as_rows(got.collect()) == as_rows(expected)


def test_hard_negatives_of_no_rows(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<double>")
    assert negatives.hard_negatives(table).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = negatives.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


# ---------------------------------------------------------------- chat formatting


def test_chat_reads_back_exactly(spark):
    # Made-up turns: control strings, backslashes, neighbouring turns of one role, ties, repeated rows and nulls.
    rng = random.Random(8)
    parts = ["\\", "### ", "####", "#", "</turn>", "</turn", "<", ": ", "assistant", "\n", " ", "å", "😀", "$1", "ok"]
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "system", "a:b\\", None]), "".join(rng.choices(parts, k=rng.randrange(9))))
            for c in range(60) for t in range(rng.randrange(1, 9))]
    rows += [(100, 0, "user", None), (100, 1, "assistant", None), (101, 2, "assistant", "b"), (101, 2, "assistant", "b"), (101, 2, "assistant", "a"),
             (101, None, "user", "first"), (None, 0, "user", "x"), (102, 0, "user", "word " * 200_000)]
    rows += [(103, t, "assistant", f"{t}") for t in range(3000)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, segments string").repartition(3)
    formatted = chat.format_conversations(table)
    got = {r.conv_id: r for r in formatted.select("conv_id", "segments", chat.formatted_text().alias("text"), chat.learned_text().alias("learned"),
                                                  chat.parsed_turns(chat.formatted_text()).alias("turns")).collect()}
    digests = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    by_conv = {}
    for conv, turn, role, text in rows:
        by_conv.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    assert got.keys() == by_conv.keys() == digests.keys()
    for conv, turns in by_conv.items():
        turns = [t[2:] for t in sorted(turns)]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert [tuple(t) for t in got[conv].turns] == turns and got[conv].learned == learned
        headers = sum(i == 0 or turns[i][0] != turns[i - 1][0] for i in range(len(turns)))
        assert sum(s.text.startswith("### ") and not s.loss for s in got[conv].segments) == headers
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert tuple(digests[conv])[1:] == (len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned),
                                            hashlib.sha256(learned.encode()).hexdigest(), len(got[conv].text))


def test_chat_of_no_turns(spark):
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
