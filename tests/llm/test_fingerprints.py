import itertools
import random
import re

import xxhash
from pyspark.sql import functions as F

from layerline.llm.components import connected_components
from layerline.llm.fingerprints import close_fingerprints, fingerprint_groups
from tests.llm.corpus import documents, odd_documents, prose


def plain_fingerprint(text: str | None) -> int:
    """The fingerprint bit by bit."""
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int]) -> dict[int, int]:
    """Smallest key that links of at most two bits lead to, by comparing all pairs."""
    found = {key: key for key in prints}
    while True:
        before = dict(found)
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                found[a] = found[b] = min(found[a], found[b])
        if found == before:
            return found


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def test_groups_equal_a_comparison_of_all_pairs(spark):
    texts = {}
    for k in range(12):
        words = prose(k, 150).split()
        for copy in range(6):
            changed = list(words)
            if copy:
                changed[copy * 7] = "Another"
            texts[10 * k + copy] = " ".join(changed).upper() if copy == 5 else "\n ".join(changed)
    texts |= {500: "Two words", 501: "two\tWORDS", 502: "one", 503: None, 504: "É é"}
    rows = fingerprint_groups(spark, documents(spark, texts)).collect()
    prints = {key: plain_fingerprint(text) for key, text in texts.items()}
    assert {r.doc_id: r.fingerprint for r in rows} == {key: f"{value:016x}" for key, value in prints.items()}
    assert {r.doc_id: r.component_id for r in rows} == components(prints)


def test_crowded_halves_lose_no_link(spark):
    chance = random.Random(3)
    prints = {chance.getrandbits(64) for _ in range(60)}
    for base in list(prints)[:4]:
        prints |= {base ^ (1 << chance.randrange(64)) ^ (1 << chance.randrange(64)) ^ (1 << chance.randrange(32)) for _ in range(60)}
    prints |= {0, 1 << 63, 1 << 31, 3 << 62, (1 << 64) - 1}
    by_value = {signed(value): value for value in prints}
    frame = spark.createDataFrame([(value,) for value in by_value], "print long")
    for crowded in (1, 5, 10_000):
        roots = {r.node: r.root for r in connected_components(spark, close_fingerprints(spark, frame, crowded)).collect()}
        assert {value: roots.get(value, value) for value in by_value} == components(by_value)


def test_changed_halves_are_never_broadcast(spark):
    prints = spark.range(50).select(F.xxhash64("id").alias("print"))
    plan = close_fingerprints(spark, prints)._jdf.queryExecution().executedPlan().toString()
    broadcast = [line for line in plan.splitlines() if "HashJoin" in line and "Inner" in line]
    assert "SortMergeJoin" in plan and not broadcast


def test_odd_documents(spark):
    docs = odd_documents(spark)
    rows = fingerprint_groups(spark, docs).collect()
    assert len(rows) == docs.count()
    assert {r.fingerprint for r in rows if r.doc_id in (1, 2, 3, None)} == {"0" * 16}
    assert {r.component_id for r in rows if r.doc_id in (1, 2, 3, None)} == {1}
    assert {r.component_id for r in rows if r.doc_id in (6, 7)} == {6}
    assert fingerprint_groups(spark, docs.limit(0)).count() == 0
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert {r.component_id for r in fingerprint_groups(spark, nameless).collect()} == {None}
