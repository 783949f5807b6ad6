import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from layerline.llm import mixing, neighbours, sharding
from layerline.llm.quotations import parse_message, reply_threads
from tests.llm.corpus import documents, odd_documents, prose


def clamped(sizes: list[float], weights: list[float], share: float, most: float) -> list[float]:
    """Targets by repeated clamping."""
    limits, full = [most * size for size in sizes], set()
    while True:
        rest = share * sum(sizes) - sum(limits[k] for k in full)
        open_weight = sum(w for k, w in enumerate(weights) if k not in full)
        targets = [limits[k] if k in full else rest * w / open_weight for k, w in enumerate(weights)]
        above = {k for k, target in enumerate(targets) if target > limits[k] + 1e-9}
        if not above:
            return targets
        full |= above


def test_targets_equal_repeated_clamping(spark):
    sizes, weights = [100, 7, 900, 40, 40, 3000], [3.0, 1.0, 2.0, 3.0, 1.0, 2.0]
    rows = [(None if k == 5 else f"s{k}", size, weight) for k, (size, weight) in enumerate(zip(sizes, weights))]
    found = mixing.fill_targets(spark.createDataFrame(rows, "source string, source_size long, weight double")).collect()
    expected = dict(zip((row[0] for row in rows), clamped(sizes, weights, 1.5, 2.0)))
    assert {row.source: row.target for row in found} == pytest.approx(expected)


def test_taken_words_come_near_the_targets_and_reruns_agree(spark):
    docs = documents(spark, {k: prose(k, 5 + k % 40) for k in range(1500)})
    results = []
    for _ in range(2):
        sized, plan = mixing.mix_plan(spark, docs)
        results.append(sorted(tuple(row) for row in mixing.with_repeats(sized, plan, 17).select("doc_id", "source", "size", "target", "repeats").collect()))
    assert results[0] == results[1]
    for source in ("s0", "s1", "s2", None):
        own = [row for row in results[0] if row[1] == source]
        assert abs(sum(row[2] * row[4] for row in own) - own[0][3]) <= 45 and max(row[4] for row in own) <= 2


def test_odd_and_no_documents_can_be_mixed_and_sharded(spark):
    for docs in (odd_documents(spark), odd_documents(spark).limit(0)):
        sized, plan = mixing.mix_plan(spark, docs)
        assert mixing.with_repeats(sized, plan, 17).count() == docs.count()
        shards = sharding.number_slots(sharding.assign_shards(spark, sharding._sized(docs), 3), 3).collect()
        assert len(shards) == docs.count()


def test_shards_are_even_and_slots_without_gaps(spark):
    docs = documents(spark, {k: prose(k, 20 + k % 50) for k in range(3000)}).withColumn("source", F.lit("same"))
    rows = sharding.number_slots(sharding.assign_shards(spark, sharding._sized(docs), 7), 7).select("shard", "slot", "size").toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() < 1.03 * sizes.min()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in rows.groupby("shard")["slot"])


def test_neighbours_reach_the_recall_and_break_ties_by_id(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(1500, 16))
    vectors[200:260] = vectors[200]
    rows = [(k, vector.tolist()) for k, vector in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(spark, table, "vec_id % 20 = 0", 10).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        order = [k for k in np.lexsort((np.arange(1500), -scores.round(9))) if k != query][:10]
        hits += len(set(order) & set(own.vec_id))
        assert sorted(own["rank"]) == list(range(1, 11))
    assert hits >= 0.9 * len(found) and found.query_id.nunique() == 75
    assert found[found.query_id == 200].sort_values("rank").vec_id.tolist() == list(range(201, 211))
    assert neighbours.nearest_neighbours(spark, table.limit(0), "true").count() == 0


def test_queries_in_small_remote_groups_get_all_their_neighbours(spark):
    # Seven clusters that fill a leaf each, and five vectors in a leaf of their own.
    vectors = np.repeat(np.eye(8), [140] * 7 + [5], axis=0)
    vectors += np.random.default_rng(4).normal(size=vectors.shape) * 0.001
    table = spark.createDataFrame([(k, vector.tolist()) for k, vector in enumerate(vectors)], "vec_id long, embedding array<double>").coalesce(1)
    found = neighbours.nearest_neighbours(spark, table, "vec_id >= 980").groupBy("query_id").count().collect()
    assert [row["count"] for row in found] == [20] * 5


#: Invented mails that quote each other.
MAILS = [
    (1, 1, "Shall we meet?\nOn Monday."),
    (2, 2, "On 3 May A wrote:\n> Shall we meet?\n> On Monday.\nYes, gladly."),
    (3, 3, "> > Shall we meet?\n> Yes, gladly.\nFine."),
    (4, 4, ">> On Monday.\n> a mail that is lost\nToo late?"),
    (5, 5, "Something else"),
    (6, 6, "> Something new\nno such mail here"),
    (7, 7, None),
    (7, 7, None),
]
MAIL_SCHEMA = "message_id long, sent long, text string"


def test_threads_follow_the_quotes(spark):
    rows = reply_threads(spark, spark.createDataFrame(MAILS, MAIL_SCHEMA)).collect()
    found = {row.message_id: (row.reply_to, row.thread_id, row.depth, row.text) for row in rows}
    assert found[2] == (1, 1, 1, "Yes, gladly.") and found[3] == (2, 1, 2, "Fine.")
    assert found[4] == (1, 1, 1, "Too late?") and found[5][:3] == (None, 5, 0)
    assert found[6] == (None, 6, 0, "no such mail here") and found[7] == (None, 7, 0, "") and len(rows) == 7
    assert reply_threads(spark, spark.createDataFrame([], MAIL_SCHEMA)).count() == 0


def test_messages_that_share_an_id_are_all_kept(spark):
    # Invented mails: two under one id, two without an id, and one sent twice.
    mails = [(1, 1, "Who has the key?"), (1, 1, "Where is the lamp?"), (None, None, "One"), (None, None, "Two")]
    mails += [(2, 2, "> Who has the key?\nI do."), (3, 3, "> Where is the lamp?\nUpstairs.")] * 2
    rows = {row.text: row for row in reply_threads(spark, spark.createDataFrame(mails, MAIL_SCHEMA)).collect()}
    assert sorted(rows) == ["I do.", "One", "Two", "Upstairs.", "Where is the lamp?", "Who has the key?"]
    assert rows["I do."].reply_key == rows["I do."].thread_key == rows["Who has the key?"].message_key
    assert rows["Upstairs."].reply_key == rows["Where is the lamp?"].message_key and rows["Upstairs."].thread_id == 1


def replied_to(thread: list[str], earlier: dict[int, list[str]]) -> int | None:
    """The message that ``thread`` (own text, then quotes by level) answers, by comparing all."""
    for level in range(1, len(thread)):
        quotes = thread[level:]
        writers = {key: other for key, other in earlier.items() if other[0] == quotes[0]}
        for below in (8, 4, 2, 1, 0):
            agreeing = [key for key, other in writers.items() if below < min(len(quotes), len(other)) and other[: below + 1] == quotes[: below + 1]]
            if agreeing:
                return max(agreeing)
    return None


def test_repeated_answers_lead_to_the_right_message(spark):
    """Invented threads of few, often repeated answers; every fifth message is lost."""
    draw, threads = random.Random(5), {}
    for key in range(300):
        above = threads[draw.randrange(key)] if key > 3 and draw.random() < 0.9 else []
        threads[key] = [draw.choice(["Yes.", "No.", "Yes.", "Go on!", f"Point {key % 40}"]), *above[:6]]
    kept = {key: thread for key, thread in threads.items() if key % 5}
    mails = [(key, key, "\n".join(">" * level + text for level, text in reversed(list(enumerate(thread))))) for key, thread in kept.items()]
    rows = reply_threads(spark, spark.createDataFrame(mails, MAIL_SCHEMA).repartition(7)).collect()
    found = {row.message_id: row.reply_to for row in rows}
    assert found == {key: replied_to(thread, {k: t for k, t in kept.items() if k < key}) for key, thread in kept.items()}
    depth = {row.message_id: row.depth for row in rows}
    assert all(row.depth == (0 if row.reply_to is None else depth[row.reply_to] + 1) for row in rows)


def test_levels_of_nested_quotes():
    levels = {p["level"] for p in parse_message("> > a\n>b\nc\n>>> d")["passages"]}
    assert levels == {0, 1, 2, 3}
