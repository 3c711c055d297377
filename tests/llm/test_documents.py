"""Mixing, packing, near duplicates, languages and licenses on small made-up
documents, against brute force where there is one."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vulnlake.llm import jaccard, licenses
from vulnlake.llm.crf import forward_backward
from vulnlake.llm.jaccard import distinct_documents, similar_documents
from vulnlake.llm.language import held_out, language_report, letter_words
from vulnlake.llm.mixing import mix_documents, mix_report
from vulnlake.llm.packing import best_fit, default_tokenizer, local_search, pack_documents
from vulnlake.llm.tokens import WordTokens

SCHEMA = "doc_id long, text string, lang string, source string, component string, draw int"


def documents(spark, texts, sources=None):
    """Rows with columns whose names the operators use themselves."""
    rows = [(i, text, "en", sources[i] if sources else "a", "x", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_mix_reaches_targets_and_limits(spark):
    rng = random.Random(1)
    texts = [" ".join(["word"] * rng.randint(1, 9)) for _ in range(600)] + [None, ""]
    docs = documents(spark, texts, [[None, "a", "b", "c"][min(i % 7, 3)] for i in range(602)])
    rows = mix_report(docs).collect()
    assert len(rows) == 602 and sorted(rows) == sorted(mix_report(docs).collect())
    assert all(r.taken <= 2 * r.size and r.target <= 2 * r.source_size for r in rows)
    by_source = {r.source: r for r in rows}
    assert {s: r.weight for s, r in by_source.items()} == {"a": 5, "b": 2, "c": 1, None: 5}
    for source, row in by_source.items():
        assert abs(sum(r.taken for r in rows if r.source == source) - row.target) <= 9
    assert sum(r.target for r in by_source.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert mix_documents(docs).columns == docs.columns
    assert mix_report(docs.limit(0)).count() == 0


def test_packing_is_gapless_and_tight(spark):
    docs = documents(spark, [None, "", "one two", "long " * 5000, *["some words here " * 40] * 60])
    rows = pack_documents(docs, default_tokenizer()).collect()
    assert sum(r.length for r in rows if r.doc_id == 3) == 5001 and {r.length for r in rows if r.doc_id < 2} == {1}
    fills = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fills.get(r.sequence_id, 0)
        fills[r.sequence_id] = r.offset + r.length
    assert max(fills.values()) <= 2048 and len(fills) <= sum(fills.values()) // 2048 + 2


def test_local_search_empties_a_bin():
    lengths = np.array([5, 3, 3, 4, 4, 1])
    bins = [[0, 1], [2, 3], [4], [5]]
    found = local_search(bins, lengths, 10)
    assert len(found) == 2 and sorted(r for b in found for r in b) == list(range(6))
    assert all(lengths[b].sum() <= 10 for b in found) and len(best_fit(lengths, 10)) >= 2


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("split_rows", [jaccard.SPLIT_ROWS, 1])
def test_near_duplicates_match_brute_force(spark, monkeypatch, split_rows):
    monkeypatch.setattr(jaccard, "SPLIT_ROWS", split_rows)
    rng = random.Random(2)
    base = [[rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(n)] for n in (4, 9, 14, 60, 200) for _ in range(4)]
    texts = [None, "", " \n", "one"]
    for words in base:
        for edits in (0, 0, 1, 2, 5):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    docs, parent = documents(spark, texts), list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    sets = [shingle_set(t) for t in texts]
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            parent[max(root(i), root(j))] = min(root(i), root(j))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert found == {i: (len(s), root(i)) for i, s in enumerate(sets)}
    kept = distinct_documents(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(len(texts)) if root(i) == i]
    assert similar_documents(docs.limit(0)).count() == 0


def test_forward_backward_sums_over_all_label_paths():
    rng = np.random.default_rng(3)
    scores, step, starts = rng.normal(size=(7, 2)), rng.normal(size=(2, 2)), np.array([1, 0, 0, 0, 1, 0, 0], bool)
    total, chance = 0.0, np.zeros((7, 2))
    for path in np.ndindex(*(2,) * 7):
        weight = np.exp(sum(scores[t, y] for t, y in enumerate(path))
                        + sum(step[path[t - 1], path[t]] for t in range(1, 7) if not starts[t]))
        total += weight
        chance[range(7), path] += weight
    assert np.allclose(forward_backward(scores, starts, step)[0], chance / total)


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    words = {"de": "der und nicht schule strasse zeit".split(), "fr": "le est vous maison toujours eau".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang) for i, lang in enumerate(["de", "fr"] * 100)]
    docs = spark.createDataFrame([*rows, (900, None, "de"), (901, "12 !?", "fr"), (None, "der und", None)],
                                 "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_report(docs).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows if found[i].held_out)
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[None].lang_pred == "de"
    assert {r.lang_pred for r in language_report(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}
    assert docs.where(held_out(F.col("doc_id"))).count() == sum(r.held_out for r in found.values())


def test_licenses_are_found_anywhere_in_a_text(spark):
    templates = spark.createDataFrame(licenses.TEMPLATES, "license string, text string")
    filler = " ".join(f"word{i}" for i in range(300))
    long = dict((t, name) for name, t in licenses.TEMPLATES)
    texts = [f"{filler} {text} {filler}" for text in long] + [filler, None, "", "MIT License"]
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(documents(spark, texts), templates).collect()}
    assert found == {(i, name) for i, name in enumerate(long.values())}


def test_notices_of_few_words_are_found_whole(spark):
    templates = spark.createDataFrame(licenses.TEMPLATES, "license string, text string")
    texts = ["one two. All rights reserved.", "ALL RIGHTS RESERVED", "All rights are reserved.", "rights reserved",
             "// SPDX-License-Identifier: MIT\nimport x", "SPDX-License-Identifier: other"]
    found = {tuple(r) for r in licenses.find_licenses(documents(spark, texts), templates).collect()}
    reserved = "LicenseRef-All-Rights-Reserved"
    assert found == {(0, reserved, 1.0, 2), (1, reserved, 1.0, 0), (4, "MIT", 1.0, 0)}


def test_related_licenses_are_told_apart(spark):
    templates = spark.createDataFrame(licenses.TEMPLATES, "license string, text string")
    filler = " ".join(f"word{i}" for i in range(100))
    notices = [(name, text) for name, text in licenses.TEMPLATES if "GPL" in name]
    texts = [f"{filler} {text} {filler}" for _, text in notices] + [f"{notices[0][1]} {filler} {notices[2][1]}"]
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(documents(spark, texts), templates).collect()}
    both = {(len(notices), notices[0][0]), (len(notices), notices[2][0])}
    assert found == {(i, name) for i, (name, _) in enumerate(notices)} | both


def test_signs_are_no_letters():
    assert letter_words("½ ² ³ 12") == [] and letter_words("m² ½x Ωmega") == ["m", "x", "ωmega"]


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(2)
    words = {lang: [f"{lang}{rng.randrange(1 << 30):x}" for _ in range(300)] for lang in ("fr", "de")}
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(60)), lang, "ab"[i % 3 % 2], 1) for i, lang in enumerate(["fr", "de"] * 60)]
    odd = [(200, None, "fr", "a", 0), (201, "", None, None, 0), (202, "1 2 3", "de", "b", 5), (203, rows[0][1], None, None, 1), (203, rows[0][1], None, None, 1)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in packed}
    assert ids <= set(range(120)) and len(ids) > 100
    docs.limit(0).write.mode("overwrite").parquet(str(tmp_path / "empty/documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0


def test_words_encoded_in_a_row_keep_their_own_ids():
    memo = WordTokens(default_tokenizer())
    # Words made up for the test, of one and of several ids.
    words = ["a", "the", "zqxjkvbw", "internationalisation", "vulnerable", "x" * 300]
    assert memo._encode_plain(words) == memo._encode_each(words)
    # A tokenizer that doesn't mark the ends of words.
    memo.ends[:] = False
    assert memo._encode_plain(words) == memo._encode_each(words)


def test_texts_are_encoded_like_the_tokenizer_does():
    memo = WordTokens(default_tokenizer())
    # Texts made up for the test. A text's words come to Python once, however often they are repeated.
    texts = [None, "", " ", "\n", "a\n\nb", "Ünï ñandú, ÉTÉ!", "ΑΣ ΟΔΟΣ", "İstanbul", "<|endoftext|> x", "한국어 韓国", "don't\tI'm", "ªº ß ǅ", "one two " * 999]
    learned = []
    learn = memo._learn
    memo._learn = lambda words: (learned.extend(words), learn(words))
    expected = [np.array(memo.tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert memo.encode(texts) == memo.encode(texts) == expected and memo.encode([]) == []
    assert len(learned) == len(set(learned))
