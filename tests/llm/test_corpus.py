"""Corpus operators against brute force, round trips and held-out texts. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flightdeck.llm import (exact_dedup, fingerprint, fixity, fuse_filter, language, mixture, near_dedup, packing,
                            quotes, substring_dedup, suffix_tree)
from flightdeck.llm.words import mix, word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, tag string"


def sentence(draw: random.Random, size: int) -> list[str]:
    return [draw.choice("aeiou") + str(draw.randrange(400)) for _ in range(size)]


def table(spark, texts: list[tuple]):
    """Documents with null labels and two columns named like internal ones."""
    rows = [(k, t, "en", f"s{(k or 0) % 3}" if k else None, None, "x", "y") for k, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    draw = random.Random(4)
    shared, base = sentence(draw, 20), sentence(draw, 120)
    found = [(k, " ".join(sentence(draw, 30) + shared + sentence(draw, 9))) for k in range(1, 9)]
    found += [(20 + k, " ".join(base[:10 * k] + ["edited"] + base[10 * k:])) for k in range(1, 5)]
    found += [(30, " ".join(base)), (31, " ".join(base)), (31, " ".join(base)), (None, " ".join(base))]
    found += [(40, None), (41, ""), (42, " \n\t"), (43, "one two"), (44, "one two"), (None, None)]
    found += [(50, " ".join(sentence(draw, 60_000))), (51, "x" * 600_000)]
    return found


def test_word_hashes_split_at_ascii_space_only():
    column = pa.array(["a b\tc", None, "", "B a", "a"])
    words = word_hashes(column, fold_case=True)
    assert np.diff(words.rows).tolist() == [3, 0, 0, 1, 1]
    assert words.hashes[0] == words.hashes[4] and words.lengths.tolist() == [1, 1, 1, 4, 1]


def test_repeats_match_brute_force(spark, texts):
    docs = [(k if k is not None else 1 << 63, (t or "").encode().split()) for k, t in texts]
    first: dict = {}
    for k, words in docs:
        for i in range(len(words) - 12):
            run = tuple(words[i:i + 13])
            first[run] = min(first.get(run, k), k)
    want = []
    for k, words in docs:
        cut = [False] * len(words)
        for i in range(len(words) - 12):
            if first[tuple(words[i:i + 13])] < k:
                cut[i:i + 13] = [True] * 13
        want.append((k, len(words), sum(cut), b" ".join(w for w, c in zip(words, cut) if not c).decode()))
    found = substring_dedup.remove_repeats(table(spark, texts)).collect()
    assert sorted((1 << 63 if r[0] is None else r[0], *r[1:4]) for r in found) == sorted(want)
    assert all(sum(x.length for x in r.repeats) == r.n_removed for r in found)


def test_fuse_filter_has_no_false_negatives():
    for size in (0, 1, 2, 5, 3000):
        keys, others = mix(np.arange(size, dtype=np.uint64)), mix(np.arange(size, size + 50_000, dtype=np.uint64))
        made = fuse_filter.build(keys)
        assert fuse_filter.contains(keys, *made).all()
        assert fuse_filter.contains(others, *made).mean() < 0.01


def test_exact_copies_match_brute_force(spark, texts):
    groups = defaultdict(list)
    for k, t in texts:
        groups[t or ""].append(k)
    docs = table(spark, texts)
    found = exact_dedup.exact_duplicates(*exact_dedup.halves(docs)).collect()
    want = []
    for k, t in texts:
        keep = max((x for x in groups[t or ""] if x is not None), default=None)
        want.append((k, keep, len(groups[t or ""]), k == keep, hashlib.sha256((t or "").encode()).hexdigest()))
    assert Counter(tuple(r) for r in found) == Counter(want)
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_sizes_of_groups_come_from_the_screened_join(spark, texts, monkeypatch):
    write = exact_dedup.written

    def marked(df, folder, name):
        return write(df.withColumn("group_size", F.col("group_size") + 1000) if name == "decided" else df, folder, name)

    monkeypatch.setattr(exact_dedup, "written", marked)
    found = exact_dedup.exact_duplicates(*exact_dedup.halves(table(spark, texts))).collect()
    assert len(found) == len(texts) and all(r.group_size > 1000 for r in found)


def common(left: list, right: list) -> int:
    above = [0] * (len(right) + 1)
    for x in left:
        row = [0]
        for k, y in enumerate(right):
            row.append(above[k] + 1 if x == y else max(above[k + 1], row[-1]))
        above = row
    return above[-1]


def test_alignment_matches_full_dynamic_programme():
    draw = random.Random(2)
    for _ in range(150):
        left = [draw.randrange(draw.choice([3, 300])) for _ in range(draw.randrange(60))]
        right = [x for x in left if draw.random() < 0.9] + [7] * draw.randrange(3)
        same = common(left, right)
        a, b = np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)
        assert near_dedup.common_in_order(a, b, 1000) == same
        assert near_dedup.aligned(a, b) == (same >= 0.8 * (len(left) + len(right) - same) - 1e-9)


def test_near_copies(spark, texts):
    docs = table(spark, texts)
    rows = near_dedup.near_duplicates(docs).collect()
    classes = {r.doc_id: r.class_id for r in rows if r.doc_id is not None}
    assert len(rows) == len(texts)
    assert {classes[k] for k in (21, 22, 23, 24, 30, 31)} == {21}
    assert classes[44] == 43 and classes[42] == 42 and classes[50] == 50
    assert len({classes[k] for k in range(1, 9)}) == 8
    kept = near_dedup.without_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len({(r.class_id, r.class_size) for r in rows})


def test_languages_held_out_and_odd_texts(spark):
    draw = random.Random(1)
    words = {"xx": ["lorat", "mivel", "sotan", "ruvil"], "yy": ["grunk", "blokt", "zwerp", "knarf"]}
    rows = [(k, " ".join(draw.choices(words[x], k=12)), x) for k in range(60) for x in words]
    trees = language.fit(spark.createDataFrame([*rows, (0, None, "xx"), (0, "a", None)], "id int, text string, lang string"))
    asked = [(1, "mivel sotan LORAT", "xx"), (2, "knarf zwerp", "yy"), (3, None, "und"), (4, "12 !?", "und"), (5, "", "und")]
    asked = spark.createDataFrame(asked, "id int, text string, score string")
    found = language.identify(asked.withColumnRenamed("score", "want"), trees).collect()
    assert all(r.want == r.lang_pred and 0 <= r.score <= 1 for r in found) and len(found) == 5
    nothing = language.fit(asked.selectExpr("text", "cast(null as string) lang"))
    assert {r.lang_pred for r in language.identify(asked, nothing).collect()} == {"und"}


def test_very_long_texts_teach_their_language(spark):
    rows = [("lorat mivel sotan " * 500_000, "xx"), ("grunk blokt zwerp", "yy")]
    trees = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert trees.languages == ["xx", "yy"]


def test_languages_are_learned_from_whole_texts(spark):
    """Made-up texts that begin alike for 40,000 characters and differ after that."""
    rows = [("0123 " * 8000 + word * 8000, lang) for word, lang in (("abab ", "xx"), ("cdcd ", "yy"))]
    trees = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([("abab abab", "xx"), ("cdcd cdcd", "yy")], "text string, lang string")
    assert all(r.lang == r.lang_pred for r in language.identify(asked, trees).collect())


def test_documents_without_a_language_get_the_predicted_one(spark):
    rows = [(1, "lorat mivel sotan ruvil", "xx"), (2, "grunk blokt zwerp knarf", "yy"), (3, "mivel lorat", None),
            (4, "zwerp grunk", None), (5, "mivel sotan", "yy"), (6, "12 !?", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = corpus_pipeline.identify_language(spark, docs, "")
    assert found.columns == docs.columns
    assert {r.doc_id: r.lang for r in found.collect()} == {1: "xx", 2: "yy", 3: "xx", 4: "yy", 5: "yy"}


def test_suffix_tree_is_a_distribution_and_beats_frequencies(spark, tmp_path):
    draw = random.Random(3)
    pairs = [("red", "fox"), ("old", "oak"), ("big", "sea")]
    rows = [(k, " ".join(" ".join(draw.choice(pairs)) for _ in range(40)) + f" rare{k}") for k in range(60)]
    docs = spark.createDataFrame([*rows, (99, None), (None, "red unseen")], "doc_id long, text string")
    training = docs.where("doc_id < 40")
    scores = suffix_tree.score_texts(docs, training).collect()
    assert len(scores) == 62 and all(r.score > r.base_score for r in scores if r.doc_id is not None and r.doc_id < 99)
    tree = suffix_tree.fit(training, str(tmp_path / "tree"))
    assert tree.total == 40 * 82
    root = {r.key: r.weight for r in tree.weights.where("word").collect()}
    pairs, triples = (spark.read.parquet(str(tmp_path / "tree" / f"states_{k}")).where("entry is not null").collect()
                      for k in (2, 3))
    assert pairs
    entries = {r.key: r.entry for r in pairs + triples}
    rests = {r.context: r.rest for r in pairs + triples}
    step, size = int(suffix_tree._STEP), 1 << 64

    def key(context: int, shorter: int) -> int:
        return (context * step + shorter + size // 2) % size - size // 2

    def chance(before: list[int], word: int | None) -> float:
        """Of a word (None: unseen) after up to two others."""
        result, run = root.get(word, 0.0), word
        for k in range(1, len(before) + 1):
            context = before[-1] if k == 1 else key(*before)
            run = None if word is None else key(context, run)
            result += rests.get(context, 0.0) + entries.get(run, 0.0)
        return tree.unseen * np.exp(result)

    words = [int(x) for x in suffix_tree.tokens(pa.array(["red fox old oak big sea"]))[0].view(np.int64)[:-1]]
    for before in [[], *([a] for a in words), *([a, b] for a in words for b in words)]:
        assert sum(chance(before, w) for w in root) + chance(before, None) == pytest.approx(1)


def test_token_counts_and_base_scores_match_brute_force(spark, texts):
    """Against plain counting, with texts that are null, empty, blank, repeated or very long."""
    texts = [*texts, (60, "One ONE one\x0btwo \u00c9 \u00e9"), (61, "never seen")]
    docs = table(spark, texts)
    split = [(k, [w.lower() for w in (t or "").encode().split()] + [None]) for k, t in texts]
    learned = [words for k, words in split if k is not None and k % 5 != 1]
    counts = Counter(w for words in learned for w in words)
    total, words_known = sum(counts.values()), len(counts)

    def base(words):
        return sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (words_known + 1))) for w in words)

    def ordered(rows):
        return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))

    expected = ordered((k, len(w), sum(x in counts for x in w), total, base(w)) for k, w in split)
    found = ordered((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score)
                    for r in suffix_tree.score_texts(docs, docs.where("doc_id % 5 != 1")).collect())
    assert [r[:4] for r in found] == [r[:4] for r in expected]
    assert [r[4] for r in found] == pytest.approx([r[4] for r in expected], rel=1e-5)


def test_context_counts_whatever_the_size_of_the_corpus(spark):
    # The other words only make the corpus larger: the pair is less than a millionth of it.
    filler = " ".join(["x y"] * 20_000)
    rows = [(k, "left right " * 2) for k in range(2)] + [(9, "left"), (10, "right")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    large = docs.union(spark.range(150).select(F.col("id") + 100, F.lit(filler)))
    asked = docs.where("doc_id = 0")
    scores = suffix_tree.score_texts(asked, large).first()
    assert scores.train_tokens > 6_000_000 and scores.score > scores.base_score + 10


def test_fingerprints_estimate_shingle_overlap():
    draw = random.Random(5)
    base = sentence(draw, 2000)
    texts = [" ".join(base), " ".join(base[:1000] + sentence(draw, 1000)), "one two", "one  two", None, " "]
    prints = fingerprint.sketch(pa.array(texts))
    assert fingerprint.similarity(prints[0], prints[1]) == pytest.approx(1 / 3, abs=0.08)
    assert prints[2] == prints[3] and prints[4] == prints[5] == b""
    assert fingerprint.similarity(prints[4], prints[5]) == 1 and fingerprint.similarity(prints[0], prints[4]) == 0


def test_packing_respects_capacity_and_conflicts(spark, texts):
    docs = packing.measured(table(spark, texts))
    rows = packing.pack(docs, capacity=1000).collect()
    bins = defaultdict(list)
    for r in rows:
        bins[r.shard, r.sequence].append(r)
    assert all(sum(r.length for r in b) <= 1000 for b in bins.values())
    assert all(max(Counter(r.source for r in b if r.source).values(), default=1) == 1 for b in bins.values())
    assert sum(r.length for r in rows) == sum(len((t or "").encode()) for _, t in texts)


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", "1", 10), ("a", "x", "2", 500), ("a", "y", "1", 500), ("b", "x", "1", 1000)],
                                   "l0 string, l1 string, l2 string, tokens long")
    names = {"a": 1.0, "b": 1.0, "a/x": 1.0, "a/y": 1.0, "a/x/1": 1.0, "a/x/2": 1.0}
    found = {(r.l0, r.l1, r.l2): r.share for r in mixture.budgets(leaves, 0.4, 1, names).collect()}
    assert found == pytest.approx({("a", "x", "1"): 10, ("a", "x", "2"): 191, ("a", "y", "1"): 201, ("b", "x", "1"): 402})


def test_budget_passes_by_nodes_of_weight_zero(spark):
    """What a branch of weight 0 could hold is no room; its siblings and their parents' siblings get it."""
    leaves = spark.createDataFrame([("a", "en", "x", 600), ("a", "en", "y", 100), ("b", "en", "x", 600), ("c", "de", "x", 100)],
                                   "l0 string, l1 string, l2 string, tokens long")
    weights = {"a": 0.5, "b": 0.5, "c": 0.0, "a/en/x": 0.0}
    found = {(r.l0, r.l2): r.share for r in mixture.budgets(leaves, 600 / 1400, 1, weights).collect()}
    assert found == pytest.approx({("a", "x"): 0, ("a", "y"): 100, ("b", "x"): 500, ("c", "x"): 0})


def test_mixture_keeps_rows_whole(spark, texts):
    docs = table(spark, texts)
    everything = mixture.mixed(docs, share=1.0, max_epochs=1)
    assert everything.count() == len(texts) and everything.select("row.*").columns == docs.columns
    part = mixture.mixed(docs, share=0.5, max_epochs=2).collect()
    assert sum(r.tokens for r in part) <= 0.5 * sum(len((t or "").encode()) for _, t in texts) + 1


def test_quotes_lead_back_to_their_messages(spark):
    # Made-up messages; the greeting occurs in two conversations.
    rows = [(1, "Hello"), (2, "Hi there\n\n> hello"), (3, "Fine.\n\n> Hi  there\n>> Hello"), (4, "Hello"),
            (5, "Other\n> Hello"), (6, None), (None, "> Hello"), (7, "> nobody said this")]
    found = quotes.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    links = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.body) for r in found if r.message_id}
    assert links == {1: (1, 0, None, "Hello"), 2: (1, 1, 1, "Hi there"), 3: (1, 2, 2, "Fine."), 4: (4, 0, None, "Hello"),
                     5: (4, 1, 4, "Other"), 6: (6, 0, None, ""), 7: (7, 0, None, "")}
    assert len(found) == 8


def test_audit_finds_damage_and_its_offset(spark):
    # The damage is made for the test.
    pages = [(k, f"http://site/{k}", "<p>" + "z" * (k % 7)) for k in range(300)] + [(None, None, None), (5, "again", "x")]
    first = fixity.archived(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert fixity.audit(first, first).count() == 0
    other = first.where("record_id is null or record_id != 17").selectExpr(
        "record_id", "if(record_id = 290, 'broken', content) content").union(
        spark.createDataFrame([(999, "new")], "record_id long, content string"))
    found = {r.record_id: r for r in fixity.audit(first, other).collect()}
    assert {k: r.finding for k, r in found.items()} == {17: "missing", 290: "damaged", 999: "added"}
    sizes = [(r[0] if r[0] is not None else -1, len(r[1])) for r in first.collect()]
    assert found[290].offset == sum(n for k, n in sizes if k < 290)


def test_empty_tables(spark, texts):
    docs = table(spark, texts).limit(0)
    messages = docs.selectExpr("doc_id message_id", "text")
    pages = fixity.archived(docs.selectExpr("doc_id page_id", "text url", "text html"))
    for found in (substring_dedup.remove_repeats(docs), exact_dedup.exact_duplicates(docs, docs),
                  near_dedup.near_duplicates(docs), suffix_tree.score_texts(docs, docs), quotes.conversations(messages),
                  packing.pack(packing.measured(docs)), mixture.mixed(docs), fixity.audit(pages, pages),
                  language.identify(docs, language.fit(docs))):
        assert found.count() == 0
