"""Each operator against a plain Python version of what it promises."""

from __future__ import annotations

import hashlib
import math
import random
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from vejrlake.llm import decontamination, licenses, ngrams, packing, quality, recompression, simhash, suffixes, textarrays, tokens, toxicity

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alnum(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def same(rows, expected):
    assert sorted(map(tuple, rows), key=repr) == sorted(expected, key=repr)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(tokens.tokenizer_text())
    return lambda text, end: tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def test_repeated_passages(docs, corpus, empty):
    lists = [(2**63 - 1 if r[0] is None else r[0], spaced(r[1])) for r in corpus]
    least: dict = {}
    for rank, w in lists:
        for i in range(len(w) - 12):
            least[tuple(w[i:i + 13])] = min(rank, least.get(tuple(w[i:i + 13]), rank))
    expected = []
    for r, (rank, w) in zip(corpus, lists):
        gone = {j for i in range(len(w) - 12) if least[tuple(w[i:i + 13])] < rank for j in range(i, i + 13)}
        expected.append((r[0], len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    same(recompression.remove_repeated_passages(docs, keep=["doc_id"]).collect(), expected)
    out = recompression.remove_repeated_passages(empty)
    assert out.count() == 0 and out.columns == ["doc_id", "text", "source", "extra", "n_words", "n_removed", "clean_text"]


@pytest.mark.parametrize("crowded", [1_000, 1])
def test_repeated_strings(docs, corpus, empty, monkeypatch, crowded):
    monkeypatch.setattr(suffixes, "CROWDED", crowded)
    raw = [(r[1] or "").encode() for r in corpus]
    count = Counter(b[i:i + 200] for b in raw for i in range(len(b) - 199))
    expected = []
    for r, b in zip(corpus, raw):
        gone = np.zeros(len(b) + 1, np.int8)
        for i in range(len(b) - 199):
            if count[b[i:i + 200]] > 1:
                gone[i:i + 200] = 1
        edges = np.flatnonzero(np.diff(gone, prepend=0)).tolist()
        expected.append((r[0], len(b), int(gone.sum()), edges, bytes(x for x, g in zip(b, gone) if not g)))
    found = suffixes.remove_repeated_strings(docs, keep=["doc_id"]).collect()
    same([(*r[:4], bytes(r[4])) for r in found], expected)
    for r in suffixes.remove_repeated_strings(docs, whole_characters=True).collect():
        bytes(r["clean_bytes"]).decode()
    assert suffixes.remove_repeated_strings(empty).count() == 0


def test_common_passage_fills_no_bucket(spark, tmp_path, monkeypatch):
    sort = suffixes.repeated_suffixes

    def sort_little(text, starts, size):
        assert len(text) < 400_000
        return sort(text, starts, size)

    monkeypatch.setattr(suffixes, "repeated_suffixes", sort_little)
    rng = np.random.default_rng(3)
    parts = rng.integers(97, 123, (4001, 250)).astype(np.uint8)
    passage = parts[-1].tobytes().decode()
    rows = [(i, f"{a.tobytes().decode()}, {passage}; {a[::-1].tobytes().decode()}") for i, a in enumerate(parts[:-1])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    found = suffixes.remove_repeated_strings(spark.read.parquet(str(tmp_path / "docs"))).select("n_removed", "spans").distinct().collect()
    # Neighbouring bytes that happen to be equal go, too.
    assert all(len(r["spans"]) == 2 and r["spans"][0] <= 250 and r["spans"][1] >= 504 and r["n_removed"] < 270 for r in found)


@pytest.mark.parametrize("size", [71, 100, 200])
def test_suffix_ties(size):
    rng = np.random.default_rng(size)
    base = rng.integers(97, 100, 600).astype(np.uint8)
    text = np.concatenate([base, rng.integers(97, 100, 300).astype(np.uint8), base[50:400], np.full(450, 97, np.uint8), base[3:]])
    starts, raw = np.arange(len(text) - size + 1), text.tobytes()
    count = Counter(raw[i:i + size] for i in starts)
    assert suffixes.repeated_suffixes(text, starts, size).tolist() == [count[raw[i:i + size]] > 1 for i in starts]


def test_simhash_groups(docs, corpus, empty):
    def fingerprint(text):
        w = spaced((text or "").translate(LOWER))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = [fingerprint(r[1]) for r in corpus]
    reach = []
    for start in range(len(prints)):
        seen, todo = {start}, [start]
        while todo:
            a = todo.pop()
            new = {b for b in range(len(prints)) if b not in seen and (prints[a] ^ prints[b]).bit_count() <= 2}
            seen |= new
            todo += new
        reach.append(min((corpus[i][0] for i in seen if corpus[i][0] is not None), default=None))
    same(simhash.near_duplicate_groups(docs).drop("group_fingerprint").collect(),
         [(r[0], f"{p:016x}", c) for r, p, c in zip(corpus, prints, reach)])
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_fingerprint_lists_are_never_broadcast(spark):
    few = spark.range(1000).selectExpr("id AS fingerprint")
    assert "Broadcast" not in simhash.close_pairs(few)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("block", [50_000, 3])
def test_benchmark_overlap(spark, docs, corpus, empty, monkeypatch, block):
    monkeypatch.setattr(decontamination, "ITEMS_PER_BLOCK", block)
    texts = [(i, " ".join(spaced(corpus[70 + i][1])[25:60]).upper() + "!") for i in range(6)] + [(9, None), (None, "..."), (10, "willow3 oak5"), (10, corpus[5][1])]
    windows = defaultdict(set)
    for i, x in texts:
        w = alnum(x)
        for a in range(max(0, len(w) - 10) + 1 if w else 0):
            windows[tuple(w[a:a + 10])].add(str(i))
    expected = []
    for r in corpus:
        w, hit, items = alnum(r[1]), set(), set()
        for size in {len(k) for k in windows}:
            for a in range(len(w) - size + 1):
                if found := windows.get(tuple(w[a:a + size])):
                    hit |= set(range(a, a + size))
                    items |= found
        expected.append((r[0], len(w), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)))
    benchmark = spark.createDataFrame(texts, "item_id long, text string")
    same(decontamination.find_benchmark_text(docs, benchmark, keep=["doc_id"]).collect(), expected)
    assert decontamination.find_benchmark_text(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert decontamination.find_benchmark_text(empty, benchmark).count() == 0


def test_token_files(spark, docs, corpus, encode, tmp_path):
    tokens.write_tokens(docs, str(tmp_path / "out"), tokens.tokenizer_text(), end_id=1)
    rows = spark.read.parquet(str(tmp_path / "out")).orderBy("part", "part_start").collect()
    ordered = sorted(corpus, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    assert [(r["doc_id"], r["ids"]) for r in rows] == [(r[0], encode(r[1], 1)) for r in ordered]


def test_token_places_are_read_back(spark, docs, empty, encode, tmp_path):
    rows = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).select("doc_id", "text")
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in tokens.token_files(spark, str(tmp_path)).collect()}
    before = 0
    for doc_id, text in sorted((r["doc_id"], r["text"]) for r in spark.read.parquet(str(tmp_path / "documents.parquet")).collect()):
        ids = encode(text, 1)
        assert tuple(found.pop(doc_id)) == (doc_id, before, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        before += len(ids)
    assert not found
    empty.write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert tokens.token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing(docs, corpus, encode, empty):
    pieces = packing.pack_documents(docs, tokens.tokenizer_text(), window=256).collect()
    sequences, whole = defaultdict(list), defaultdict(list)
    for r in corpus:
        whole[r[0]].append(encode(r[1], 2))
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        assert any(len(ids) == p["doc_tokens"] and zlib.crc32(np.array(ids[p["start"]:p["start"] + p["length"]], "<u4").tobytes()) == p["ids_crc32"]
                   for ids in whole[p["doc_id"]])
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 256 or at < 256 and at & (at - 1) == 0
    assert sum(p["length"] for p in pieces) == sum(len(ids) for x in whole.values() for ids in x)
    assert packing.pack_documents(empty, tokens.tokenizer_text()).count() == 0


def test_mixture_follows_targets(spark):
    queued = spark.createDataFrame([(s, i, 10) for s, n in (("a", 300), ("b", 100)) for i in range(n)], "source string, row long, n_tokens long")
    first = packing.schedule(queued, 100, {"a": 0.5, "b": 0.5}).where("position < 1000").groupBy("source").count().collect()
    assert {r["source"]: r["count"] for r in first} == {"a": 50, "b": 50}


def test_language_model(docs, corpus, empty):
    model = ngrams.train(docs)
    count = Counter(w for r in corpus for w in [*spaced((r[1] or "").translate(LOWER)), None])
    assert (model.tokens, model.distinct) == (sum(count.values()), len(count))
    scored = ngrams.score_texts(docs, model, ["doc_id"]).collect()
    assert len(scored) == len(corpus) and all(r["score"] < 0 and r["n_known"] == r["n_tokens"] for r in scored)
    # Over all words that can follow a context, an unknown one included, probabilities add up to one.
    words = [w for w in count if w is not None]
    for context in ("oak1", "unheard-of"):
        before = model.log_probabilities(pa.array([f"{context} {w}" for w in [*words, "unheard-of-too"]]))
        end = model.log_probabilities(pa.array([context]))
        total = sum(10 ** before[1::3]) + 10 ** end[1]
        assert total == pytest.approx(1, abs=1e-4)
    assert ngrams.score_texts(docs, ngrams.train(empty)).count() == len(corpus)


def kneser_ney(texts):
    """Log10 probabilities by an interpolated modified Kneser-Ney trigram model, counted with dictionaries."""
    start = object()
    triples = Counter()
    for words in texts:
        padded = [start, None, *words, None]  # a text begins after an end; what stands before that is no word
        triples.update(zip(padded, padded[1:], padded[2:]))
    pairs = Counter((b, c) for _, b, c in triples)
    singles = Counter(c for _, c in pairs)
    vocabulary = {c for _, _, c in triples}

    def discounts(counts):
        n = [max(1, sum(c == k for c in counts.values())) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        return [0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1 * k), 0.95 * k) for k in (1, 2, 3))]

    def level(counts, context_of):
        d = discounts(counts)
        total, free = Counter(), Counter()
        for gram, c in counts.items():
            total[context_of(gram)] += c
            free[context_of(gram)] += d[min(c, 3)]
        return lambda gram, lower: ((counts[gram] - d[min(counts[gram], 3)] + free[context_of(gram)] * lower) / total[context_of(gram)]
                                    if total[context_of(gram)] else lower)

    by_triple, by_pair, by_word = level(triples, lambda g: g[:2]), level(pairs, lambda g: g[0]), level(singles, lambda g: None)

    def score(words):
        padded = [start, None, *words, None]
        return [math.log10(by_triple((a, b, c), by_pair((b, c), by_word(c, 1 / (len(vocabulary) + 1)))))
                for a, b, c in zip(padded, padded[1:], padded[2:])]
    return score


def test_language_model_equals_a_plain_count(spark):
    rng = random.Random(3)
    texts = [[rng.choice("abcdefghij") * rng.choice((1, 1, 1, 2)) for _ in range(rng.randrange(0, 30))] for _ in range(80)]
    model = ngrams.train(spark.createDataFrame([(" ".join(t),) for t in texts], "text string").repartition(5))
    score = kneser_ney(texts)
    for t in [*texts[:20], ["a", "unheard", "b", "c"], ["unheard"], []]:
        assert list(model.log_probabilities(pa.array([" ".join(t)]))) == pytest.approx(score(t), abs=1e-5)


def test_language_model_reads_texts_three_times(spark, corpus):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    texts = spark.createDataFrame([(r[1],) for r in corpus], "text string")
    ngrams.train(texts.mapInArrow(counted, "text string"))
    assert read.value == 3 * len(corpus)


def test_lower_words_equal_spans_and_hashes(monkeypatch):
    monkeypatch.setattr(textarrays, "HASHED_BYTES", 8)
    for column in (["Oak  PINE\toak", None, "", " \n", "Ærø a-rather-long-word x", "x"], [None], ["é"], []):
        t = textarrays.Texts(pa.array(column, pa.string()))
        starts, ends = t.spans(textarrays.SPACED)
        found, hashes = t.lower_words()
        assert list(found) == list(starts) and list(hashes) == list(t.hashes(starts, ends, lower=True))


def test_language_model_knows_what_stood_once(spark):
    texts = ["red fox ran home", "old dog ran away", "grey cat sat still"]
    model = ngrams.train(spark.createDataFrame([(x,) for x in texts], "text string"))
    after = {x: model.log_probabilities(pa.array([x]))[-2] for x in ("grey cat sat", "grey cat still", "red fox ran home", "old dog ran home", "grey cat sat home")}
    assert after["grey cat sat"] > after["grey cat still"] + 0.2
    # The word two places back tells which of two known pairs goes on.
    assert after["red fox ran home"] > after["old dog ran home"] + 0.05 > after["grey cat sat home"] + 0.05


def test_toxicity_of_held_out_texts(spark, docs, corpus, empty):
    # Made-up insults; a label is 1 where one stands.
    insults = ["blockhead", "nitwit", "scoundrel"]
    rows = [(i, f"{r[1]} {insults[i % 3]} pine" if i % 2 else r[1]) for i, r in enumerate(corpus * 6) if r[1]]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows] + [(None, 1), (5, None)], "doc_id long, toxic long")
    scored = toxicity.score_toxicity(texts, toxicity.train(texts, labels)).collect()
    held_out = [r for r in scored if zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0]
    assert np.mean([r["predicted"] == r["doc_id"] % 2 for r in held_out]) > 0.95
    unlearned = toxicity.train(empty, labels)
    assert {r["predicted"] for r in toxicity.score_toxicity(docs, unlearned).collect()} == {0}


def test_toxicity_of_pairs():
    # Made-up texts: each word stands in as many toxic texts as clean ones, and only the pair tells.
    rng = np.random.default_rng(1)
    labels = np.array([i % 2 == i // 2 % 2 for i in range(4000)], float)
    texts = [" ".join([*(f"word{k}" for k in rng.integers(0, 400, 40)), ("villagers", "sailors")[i % 2], ("vermin", "thieves")[i // 2 % 2]]) for i in range(4000)]
    terms, borders = toxicity.distinct_terms(pa.array(texts))
    model = toxicity.fit([terms[a:b] for a, b in zip(borders[:3000], borders[1:])], labels[:3000])
    held_out = model.scores(*toxicity.distinct_terms(pa.array(texts[3000:])))
    assert np.mean((held_out >= 0.5) == labels[3000:]) > 0.95


def test_license_notices(spark, docs, corpus):
    notes = [(1, "Some text\nReleased under the MIT License.\nmore"), (2, "apache license gnu general public license"), (3, "license mit"),
             (4, "permission is hereby granted free of charge to any person obtaining copies of this software and documentation files"), (5, None)]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(notes, "doc_id long, text string")).collect()}
    assert [(found[i]["n_base"], found[i]["first_word"], found[i]["last_word"], found[i]["base_labels"], found[i]["labels"]) for i in range(1, 6)] == [
        (1, 5, 5, "mit", "mit"), (2, 0, 2, "apache,gpl", "apache,gpl"), (0, None, None, "", ""), (0, None, None, "", "mit"), (0, None, None, "", "")]
    assert 0.8 <= found[4]["score"] < 1
    assert licenses.scan_licenses(docs).where("labels <> ''").count() == 0


@pytest.mark.parametrize("width", [70, 80])
def test_wrapped_license_notices(spark, width):
    notes = [(i, "\n".join(["Some code.", *textwrap.wrap(notice, width), "More code."])) for i, (_, notice) in enumerate(licenses.NOTICES)]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(notes, "doc_id long, text string")).collect()}
    for i, (label, _) in enumerate(licenses.NOTICES):
        assert label in found[i]["labels"].split(",") and found[i]["score"] == 1


def test_similar_licenses_are_told_apart(spark):
    permission = next(n for _, n in licenses.NOTICES if n.startswith("Permission"))
    terms = next(n for label, n in licenses.NOTICES if label == "bsd").replace("following ", "")
    notes = [(1, "Licensed under CC BY 4.0", "cc-by"), (2, "Released under the Apache License", "apache"), (3, "Licensed under CC BY-NC 4.0", "cc-by,cc-by-nc-4.0"),
             (4, f"{permission} {terms}", "bsd,mit"), (5, "This work is licensed under the GNU General Public License, version 2", "gpl")]
    found = licenses.scan_licenses(spark.createDataFrame(notes, "doc_id long, text string, expected string")).collect()
    assert {r["doc_id"]: r["labels"] for r in found} == {i: expected for i, _, expected in notes}


def test_long_boilerplate_lines_stay_failed(spark):
    menu = " | ".join(["Home", "News", "Privacy policy", *(f"Topic {i}" for i in range(20))])
    notice = "We store what this page needs, as the privacy policy says in " + " ".join(f"part{i}" for i in range(30)) + "."
    judged = quality.judge_lines(spark.createDataFrame([(1, f"{menu}\n{notice}\n{notice}")], "doc_id long, text string"), with_text=True).first()
    assert judged["clean_text"] == notice and judged["n_kept_words"] == len(notice.split())


def test_quality_counts(spark, docs, corpus):
    def counts(text):
        w, seen, repeated = spaced(text), set(), 0
        triples = Counter(zip(w, w[1:], w[2:]))
        inside = {j for i in range(len(w) - 2) if triples[tuple(w[i:i + 3])] > 1 for j in range(i, i + 3)}
        for line in (text or "").split("\n"):
            if spaced(line):
                repeated += line in seen
                seen.add(line)
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(inside), len(w) < 50 or 2 * len(inside) > len(w)
    out = quality.judge_lines(docs, keep=["doc_id"]).collect()
    same([r[:7] for r in out], [(r[0], *counts(r[1])) for r in corpus])
    menu = "Home | News | Sport | More\n" * 3 + "A plain sentence of a few more words, which ends as it should.\n" + "Read more\nbuy now\n" * 30
    judged = quality.judge_lines(spark.createDataFrame([(1, menu)], "doc_id long, text string"), max_repeat_percent=100, with_text=True).first()
    assert not judged["kept"] and judged["clean_text"].startswith("A plain sentence")
