"""Each operator against a brute-force version or exact round trip on small rows that the tests make up."""

import hashlib
import math
import os
import random
import re
import sys
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from faregrid.llm import (
    bpe, components, exact_dedup, language_id, license_scan, line_quality, mixing, near_dedup, toxicity, url_blocking,
)
from faregrid.llm.queries import tokenizer_definition
from faregrid.llm.shingles import shingle_sets

#: ``TEXT`` and ``kept`` clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, kept string, component string, `_id` int"


def _docs(spark, texts, sources=None):
    rows = [(i, t, (sources or {}).get(i, "s"), "x", "y", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _prose(seed, n, words=200):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(min(n, words * 50)))


@pytest.fixture(scope="module")
def texts():
    base = _prose(1, 120)
    other = _prose(2, 90)
    near = base.split()
    near[10] = "changed"
    return [base, other, None, "", "one two", " ".join(near), base, "One TWO", other[:200] + " " + _prose(3, 80), "é" * 80, "é" * 80, base.upper(), _prose(4, 6000)]


def test_exact_duplicates(spark, texts):
    got = {r.doc_id: r for r in exact_dedup.duplicate_groups(_docs(spark, texts), support=0.2).collect()}
    for i, text in enumerate(texts):
        same = [j for j, t in enumerate(texts) if (t or "") == (text or "")]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    docs = _docs(spark, texts)
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len({t or "" for t in texts})


def test_only_copies_go_when_ids_are_missing_or_shared(spark):
    rows = [(None, "a"), (5, "a"), (None, "b"), (7, "c"), (7, "d"), (9, "d")]
    left = exact_dedup.drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in left.collect()} == {(5, "a"), (None, "b"), (7, "c"), (9, "d")}


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates(spark, texts):
    sets = [_shingles(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicate_groups(_docs(spark, texts)).collect()}
    assert got == {i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize("part", [2000, 90])
def test_few_near_copies_among_many_pages_of_one_template(spark, monkeypatch, part):
    monkeypatch.setattr(near_dedup, "PART", part, raising=False)
    template = _prose(20, 205)
    # Any two pages have a similarity of about 0.7, only each page below 15 and its copy 0.76.
    pages = [f"{template} {_prose(1000 + i, 42)}" for i in range(900)]
    pairs = {800 + i: i for i in range(15)}
    for copy, page in pairs.items():
        pages[copy] = " ".join([*pages[page].split()[:-33], *_prose(copy, 33).split()])
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicate_groups(_docs(spark, pages)).collect()}
    assert got == {i: pairs.get(i, i) for i in range(900)}


def test_parity_bits_never_exceed_the_difference():
    rng = np.random.default_rng(5)
    for size in (1, 40, 900, 5000):
        a, b = (np.unique(rng.integers(0, 2 * size, size).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) for _ in range(2))
        changed = sum(int(x).bit_count() for x in (near_dedup.parity_bits(a) ^ near_dedup.parity_bits(b)).view(np.uint64))
        assert changed <= len(np.setxor1d(a, b))
    assert not near_dedup.parity_bits(np.zeros(0, np.uint64)).any()


def _earliest(pieces, holders):
    first = {}
    for piece, holder in zip(pieces, holders):
        for j in range(len(piece) - 49):
            first[piece[j : j + 50]] = min(first.get(piece[j : j + 50], holder), holder)
    return [first[piece[j : j + 50]] for piece in pieces for j in range(len(piece) - 49)]


def test_mix_reaches_targets(spark):
    rng = random.Random(3)
    texts = [None if i % 50 == 0 else "w " * rng.randint(0, 60) for i in range(600)]
    docs = _docs(spark, texts, {i: [None, "a", "b", "c"][i % 4] for i in range(600)})
    weights = mixing.cyclic_weights(docs, [5, 2, 1])
    assert {r.source: r.weight for r in weights.collect()} == {"a": 5, "b": 2, "c": 1, None: 5}
    plan = mixing.mixing_plan(docs, weights).collect()
    assert sorted(plan) == sorted(mixing.mixing_plan(docs.repartition(7), weights).collect())
    taken = {}
    for row in plan:
        assert row.size == len((texts[row.doc_id] or "").split()) and 0 <= row.taken <= 3 * row.size
        taken.setdefault((row.target, row.source_size), [0])[0] += row.taken
    assert len(taken) == 4
    assert all(abs(got - target) <= 60 and target <= 3 * size + 1e-6 for (target, size), (got,) in taken.items())


def test_mixed_rows_keep_all_columns(spark):
    # The extra columns clash with names that mixing uses itself.
    docs = spark.createDataFrame([(i, "a b c", "ab"[i % 2], "x", i, 7) for i in range(40)], "doc_id long, text string, source string, `_copy` string, copies long, mixed int")
    mixed = mixing.mix_documents(docs, mixing.cyclic_weights(docs, [3, 1]))
    assert mixed.columns == docs.columns
    taken = {r["doc_id"]: r["taken"] // 3 for r in mixing.mixing_plan(docs, mixing.cyclic_weights(docs, [3, 1])).collect()}
    assert {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {i: n for i, n in taken.items() if n}


def test_near_copies_without_an_id_stay(spark):
    text = _prose(77, 60)
    docs = spark.createDataFrame([(1, text), (2, text + " x"), (None, text), (None, "another text of a few words")], "doc_id long, text string")
    assert sorted(r.doc_id or 0 for r in near_dedup.drop_near_duplicates(docs).collect()) == [0, 0, 1]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_tokens_match_the_tokenizers_library(texts):
    from tokenizers import Tokenizer

    theirs = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ours = bpe.WordBpe(tokenizer_definition())
    odd = [*texts, "<|endoftext|> It's ΣΑΣ İ \x1c\x85 日本語 12³ ''' aaaaaaaaaaaa", "x" * 3000, *[_prose(s, 40).replace("e", " É") for s in range(50)]]
    for text, ids in zip(odd, ours.encode(odd)):
        expected = theirs.encode(text or "", add_special_tokens=False).ids
        assert ids == b"".join(i.to_bytes(4, "little") for i in expected)
        assert ours.decode(ids) == theirs.decode(expected, skip_special_tokens=False)


def test_remembered_words_stay_small_and_common_ones_are_kept():
    tokenizer = bpe.WordBpe(tokenizer_definition())
    for part in range(6):
        texts = ["common words " + " ".join(f"{chr(97 + part)}{chr(97 + i)}" + "".join(chr(97 + n // 26**k % 26) for k in range(4)) for n in range(2000)) for i in range(25)]
        again = tokenizer.encode(texts)
    held = sys.getsizeof(tokenizer.known) + sum(sys.getsizeof(word) + sys.getsizeof(ids) for word, ids in tokenizer.known.items())
    assert held < 30e6
    assert again == bpe.WordBpe(tokenizer_definition()).encode(texts)
    assert "common" in tokenizer.known


def test_hashing_a_long_text_leaves_no_memory_behind():
    data = np.frombuffer(b"some words " * 100_000, np.uint8)
    tracemalloc.start()
    try:
        shingle_sets(data, np.array([0, len(data)]))
        assert tracemalloc.get_traced_memory()[0] < 1e6
    finally:
        tracemalloc.stop()


def test_license_phrases_and_notices(spark):
    texts = ["The MIT License. mit-license!", "gnu general public license, apache", None, "x Released under a the MIT license", "general public", "redistribution and use in source, and binary forms with or without any modification are permitted"]
    got = {r.doc_id: r for r in license_scan.scan_licenses(_docs(spark, texts)).collect()}
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (5, 2, 1, 3, "mit")
    assert (got[1].n_base, got[1].first_word, got[1].base_labels) == (1, 1, "gpl")
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].labels, got[2].score) == (0, 0, None, "", 0.0)
    assert got[4].n_base == 0 and got[5].labels == "bsd" and got[5].base_labels == ""


def test_line_rules(spark):
    clean = "\n".join(_prose(s, 30) for s in range(5))
    texts = [clean, None, "a b c a b c", clean + "\n" + "\n".join("Home | News | " * 12 + str(i) for i in range(9)), "same line here\n" * 40]
    got = {r.doc_id: r for r in line_quality.judge_lines(_docs(spark, texts)).collect()}
    assert [got[i].kept for i in range(5)] == [True, False, False, False, False]
    assert (got[2].n_words, got[2].n_repeat_words, got[2].word_chars) == (6, 6, 6)
    assert got[4].n_dup_lines == 39 and got[1].base_failed
    assert line_quality.clean_lines(clean) == clean


def test_short_lines_are_judged_together(spark):
    bars = "\n".join(f"page{i} | b{i} | c{i} | d{i}" for i in range(60))
    links = "\n".join(f"topic{i} page" for i in range(60))
    verse = "\n".join(" ".join(_prose(i, 40).split()[:5]) for i in range(40))
    titled = "\n\n".join(f"Part {i}\n\n{_prose(i, 60)}" for i in range(8))
    got = {r.doc_id: r for r in line_quality.judge_lines(_docs(spark, [bars, links, verse, titled, ""])).collect()}
    assert [got[i].kept for i in range(5)] == [False, False, True, True, False]
    assert line_quality.clean_lines(verse) == verse and line_quality.clean_lines(titled) == titled
    assert line_quality.clean_lines(f"{links}\n\n{titled}").strip() == titled


def test_page_verdicts_follow_links(spark):
    rules = spark.createDataFrame([("bad.com", "/", "block"), ("bad.com", "/ok/", "allow")], "host string, path string, action string")
    pages = [(0, "http://www.BAD.com/x?q"), (1, "https://bad.com/ok/1"), (2, "http://alias.net/a#t"), (3, "http://far.net/"), (4, None), (5, "no scheme"), (6, "http://free.net/b")]
    links = [("http://far.net", "http://alias.net/a"), ("http://alias.net/a", "http://bad.com/x?q"), ("http://free.net/b", "http://bad.com/ok/1")]
    got = url_blocking.judge_pages(
        spark.createDataFrame(pages, "page_id long, url string"), rules, spark.createDataFrame(links, "source string, target string")
    )
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == {
        0: ("www.bad.com", "/x", "bad.com/", "block"), 1: ("bad.com", "/ok/1", "bad.com/ok/", "allow"), 2: ("alias.net", "/a", None, "block"),
        3: ("far.net", "/", None, "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("free.net", "/b", None, "allow"),
    }


def test_toxic_words_are_learned(spark):
    # Made-up texts; "vilewordX" stands for an insult.
    texts = [_prose(i, 60) + (f" vileword{i % 7} " + _prose(i + 900, 20) + " vileword" if i % 4 == 0 else "") for i in range(400)] + [None]
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(301, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(400)) and 0 <= scores[400] < 0.5
    # With labels of one class, or none, nothing can be learned, and no text is taken for toxic.
    for few in (labels.limit(0), labels.where("toxic = 0"), labels.where("toxic = 1")):
        nothing = toxicity.fit_toxicity(docs, few)
        assert all(r.score < 0.5 for r in toxicity.score_toxicity(docs, nothing).collect())
        assert toxicity.drop_toxic(docs, nothing).count() == docs.count()
    assert toxicity.score_toxicity(docs.limit(0), toxicity.fit_toxicity(docs.limit(0), labels)).collect() == []


def test_an_insult_late_in_an_unbroken_run_is_seen(spark):
    # Made-up sentences without spaces; the last two characters of every second one stand for an insult.
    rng = random.Random(8)
    sentence = lambda: "".join(chr(rng.randint(0x4E00, 0x4E40)) for _ in range(30))
    texts = [sentence() + ("\u9f98\u9f99" if i % 2 else "") for i in range(300)]
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 1) for i in range(200, 300))
    assert toxicity.words_of("Ein Volltrottel, \u4e00\u4e01\u4e02 x") == ["ein", "volltrottel", "\u4e00\u4e01", "\u4e01\u4e02", "x"]


def test_model_holds_all_telling_words(spark):
    # Invented words, 30,000 of them only in documents marked toxic and 30,000 only in others.
    letters = "abcdefghijklmnopqrstuvwxyzäöüßéè"
    words = ["".join(letters[i >> shift & 31] for shift in (0, 5, 10, 15)) for i in range(60_000)]
    rng = random.Random(1)
    docs = _docs(spark, [" ".join(rng.sample(words[i % 2 :: 2], 30_000)) for i in range(40)]).repartition(4)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert model.words.keys() == set(words)


def test_rare_toxic_words_are_learned_from_all_labels(spark):
    # Made-up texts; "vileword" and "nastyword" stand for insults, the second one a rare one.
    insult = lambda i: "" if i % 2 else " nastyword " if i % 20 == 0 else " vileword "
    docs = _docs(spark, [insult(i).join(_prose(10 * i + j, 12) for j in range(5)) for i in range(800)])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(600)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, per_class=20)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 0) for i in range(600, 800))


def test_languages_are_told_apart(spark):
    vocabulary = {"aa": "the and with from house", "bb": "der und mit von häuser", "cc": "les une avec été dans"}
    rng = random.Random(1)
    make = lambda lang: " ".join(rng.choice(vocabulary[lang].split()) for _ in range(30))
    rows = [(i, make(lang), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 60)] + [(500, None, None), (501, "12 !!", "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_language_model(docs.where("doc_id < 120"))
    got = {r.doc_id: r.language for r in language_id.identify_languages(docs, model).collect()}
    assert sum(got[i] == lang for i, _, lang in rows[120:180]) >= 57
    assert got[500] == got[501] == "und"
