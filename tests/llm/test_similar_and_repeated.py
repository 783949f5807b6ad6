import itertools
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from layerline.llm.components import connected_components
from layerline.llm.repeated_passages import chain_matches, cut_passages, document_key, follow, follow_all, repeated_passages
from layerline.llm.similar_texts import similarity_classes
from layerline.llm.words import stored
from tests.llm.corpus import documents, odd_documents, prose


def edited(text: str, *places: int) -> str:
    words = text.split()
    for place in places:
        words[place] = f"new{place}"
    return " ".join(words)


def runs(text: str) -> set:
    words = text.split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def shuffle_files(spark) -> set:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {path for folder in folders for path in Path(folder.getPath()).rglob("shuffle_*.data")}


def test_stored_frames_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    kept = stored(spark, spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "counts")
    assert shuffle_files(spark) <= before
    assert sorted(map(tuple, kept.collect())) == [(k, 100) for k in range(10)]


def test_links_equal_a_comparison_of_all_pairs(spark):
    base = prose(1, 200)
    texts = {k: edited(base, *range(k % 7, 200, 31 + k)) for k in range(30)}
    texts |= {100 + k: prose(100 + k, 60) for k in range(20)} | {200: base, 201: base, 202: "a b", 203: "a b c"}
    found = {row.doc_id: row for row in similarity_classes(spark, documents(spark, texts)).collect()}
    sets = {frozenset(runs(text)): k for k, text in sorted(texts.items(), reverse=True)}
    linked = {k: 0 for k in sets.values()}
    for (a, one), (b, other) in itertools.combinations(sets.items(), 2):
        if len(a & b) >= 0.8 * len(a | b):
            linked[one] += 1
            linked[other] += 1
            assert found[one].class_id == found[other].class_id
    assert {k: found[k].n_links for k in linked} == linked
    assert found[200].class_id == found[201].class_id and found[200].n_copies >= 2
    assert all(found[k].class_id == k for k in range(100, 120))


def test_odd_documents_have_a_class_each(spark):
    rows = similarity_classes(spark, odd_documents(spark)).collect()
    assert len(rows) == 11
    classes = {row.doc_id: row.class_id for row in rows}
    assert classes[7] == classes[6] == 6 and classes[2] == 2 and classes[None] is None
    assert similarity_classes(spark, documents(spark, {1: "a"}).limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    roots = {row.node: row.root for row in connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}


def test_chain_takes_matches_in_order_and_leaves_others():
    places, others = np.array([0, 10, 20, 30, 25]), np.array([100, 110, 121, 131, 5])
    chains = chain_matches(places, others)
    assert chains[0] == (0, 38, 100, 139) and (25, 33, 5, 13) in chains


def test_seeds_at_the_greatest_distance_are_chained():
    # A passage of 50 words may have no other seeds than these two.
    assert chain_matches(np.array([12, 28]), np.array([112, 128]), 20) == [(12, 36, 112, 136)]
    assert chain_matches(np.array([12]), np.array([112]), 20) == []


def test_chains_are_parted_where_texts_differ_for_long():
    places = np.array([0, 10, 20, 60, 70, 80])
    assert sorted(chain_matches(places, places + 5, 20)) == [(0, 28, 5, 33), (60, 88, 65, 93)]


def test_following_passes_replaced_missing_and_added_words():
    a = np.arange(40)
    b = np.concatenate([a[:10], [900], a[11:20], a[22:30], [901, 902], a[30:35], [7, 7, 7, 7]])
    assert follow(a, b)[0] == 35 and follow(a, a[::-1].copy())[2] == 0


def test_shared_passages_are_found_and_cut_once(spark):
    passage = prose(9, 70)
    texts = {k: f"{prose(20 + k, 40)} {edited(passage, 35) if k == 3 else passage}\n{prose(50 + k, 30)}" for k in range(5)}
    texts |= {10: prose(70, 300), 11: " ".join(passage.split()[:30])}
    docs = documents(spark, texts)
    found = repeated_passages(spark, docs).select("doc_id", F.explode("passages").alias("p")).select("doc_id", "p.*").collect()
    assert len({row.doc_id for row in found}) == 4 and all(row.start == 40 and row.end == 110 for row in found)
    cut = {row.doc_id: row.text for row in cut_passages(spark, docs).collect()}
    whole = [k for k in range(5) if cut[k] == texts[k]]
    assert len(whole) == 1 and cut[10] == texts[10] and cut[11] == texts[11]
    assert all(cut[k].split() == (prose(20 + k, 40) + " " + prose(50 + k, 30)).split() for k in range(5) if k not in whole)


def test_copies_are_cut_when_the_first_holder_has_only_a_part(spark):
    passage = prose(9, 100)
    part = f"{prose(300, 40)} {' '.join(passage.split()[:70])} {prose(301, 30)}"
    texts = {k: f"{prose(20 + k, 40)} {passage} {prose(50 + k, 30)}" for k in range(10)}
    lowest = documents(spark, texts).agg(F.min(document_key())).first()[0]
    ids = documents(spark, {k: part for k in range(100, 300)}).where(document_key() < lowest).select("doc_id").collect()
    first = min(row.doc_id for row in ids)
    cut = {row.doc_id: row.text for row in cut_passages(spark, documents(spark, texts | {first: part})).collect()}
    assert cut[first] == part
    left = sorted(len(cut[k].split()) - 70 for k in range(10))
    assert left == [0] * 9 + [30]


def test_every_exact_repeat_is_found(spark):
    lines = [prose(400 + k, 30) for k in range(3)]
    texts = {k: f"{prose(20 + k, 40)} {' '.join(lines)} {prose(50 + k, 30)}" for k in range(2)}
    texts |= {10 + k: f"{prose(500 + k, 40)} {lines[k % 3]} {prose(600 + k, 40)}" for k in range(60)}
    texts |= {100: "again " * 60, 101: "again " * 400, 102: "one two three " * 50, 103: "two three one " * 90}
    docs = documents(spark, texts)
    cut = {row.doc_id: row.text.split() for row in cut_passages(spark, docs).collect()}
    runs = [run for words in cut.values() for run in {tuple(words[k : k + 50]) for k in range(len(words) - 49)}]
    assert len(runs) == len(set(runs))
    assert sorted(len(cut[k]) for k in (0, 1)) == [70, 160] and all(" ".join(cut[k]) == texts[k] for k in range(10, 70))


def test_edited_repeats_are_found_when_their_lines_have_many_holders(spark):
    lines = [prose(700 + k, 30) for k in range(3)]
    passage = " ".join(lines)
    texts = {k: f"{prose(20 + k, 40)} {edited(passage, 14, 45, 74) if k else passage} {prose(50 + k, 30)}" for k in range(2)}
    texts |= {10 + k: f"{prose(500 + k, 40)} {lines[k % 3]} {prose(600 + k, 40)}" for k in range(60)}
    docs = documents(spark, texts)
    found = repeated_passages(spark, docs).select("doc_id", F.explode("passages").alias("p")).select("doc_id", "p.*").collect()
    assert [(row.doc_id in (0, 1), row.start, row.end, row.equal_words) for row in found] == [(True, 40, 130, 87)]
    cut = {row.doc_id: row.text for row in cut_passages(spark, docs).collect()}
    assert sorted(len(cut[k].split()) for k in (0, 1)) == [70, 160] and all(cut[k] == texts[k] for k in range(10, 70))


def test_passages_grow_with_the_holders_and_not_with_their_pairs(spark):
    lines = [prose(700 + k, 30) for k in range(3)]
    texts = {k: f"{prose(800 + k, 40)} {edited(' '.join(lines), 14, 45, 74).replace('new', f'own{k}x')} {prose(900 + k, 30)}" for k in range(60)}
    texts |= {100 + k: f"{prose(1000 + k, 40)} {lines[k % 3]} {prose(1200 + k, 40)}" for k in range(120)}
    docs = documents(spark, texts)
    found = repeated_passages(spark, docs).select("doc_id", F.explode("passages").alias("p")).select("doc_id", "p.*").collect()
    assert len(found) < 10 * 60
    cut = {row.doc_id: row.text for row in cut_passages(spark, docs).collect()}
    assert sorted(len(cut[k].split()) for k in range(60)) == [70] * 59 + [160] and all(cut[k] == texts[k] for k in range(100, 220))


def test_following_many_texts_at_once_equals_following_each():
    chance, pairs = np.random.default_rng(5), []
    for k in range(300):
        a = chance.integers(0, 1000 if k % 2 else 3, chance.integers(1, 60))
        b = np.delete(np.insert(a, chance.integers(0, len(a), 3), 5000 + k), chance.integers(0, len(a), 2))[:60]
        pairs.append((a, b))
    tables = (np.array([np.pad(pair[side], (0, 60 - len(pair[side])), constant_values=end) for pair in pairs]) for side, end in ((0, -1), (1, -2)))
    assert follow_all(*tables)[0].T.tolist() == [list(follow(a, b)) for a, b in pairs]


def test_cutting_keeps_odd_rows_and_columns(spark):
    docs = odd_documents(spark)
    cut = cut_passages(spark, docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    texts = {row.doc_id: row.text for row in cut.collect()}
    assert texts[1] is None and texts[2] == "" and texts[4] == "x" * 300_000 and sorted([texts[6], texts[7]]) == ["", prose(6, 80)]
