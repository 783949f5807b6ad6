import hashlib
import zlib

from pyspark.sql import functions as F

from layerline.llm.manifest import dataset_proofs, document_proofs, folded, leaf_digest
from tests.llm.corpus import documents, odd_documents


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a tree built node by node, and what stands beside each leaf's way up."""
    ways = [[] for _ in nodes]
    level = nodes
    for height in range(64):
        if len(level) == 1:
            return level[0], ways
        for k, way in enumerate(ways):
            at = k >> height
            way.append((level[at - 1], "") if at % 2 else ("", level[at + 1] if at + 1 < len(level) else ""))
        level = [sha("".join(level[k : k + 2])) for k in range(0, len(level), 2)]


def expected(rows: list) -> dict:
    groups = {}
    for row in sorted(rows, key=lambda r: (r.lang is not None, (r.lang or "").encode(), r.doc_id is not None, r.doc_id or 0)):
        groups.setdefault(row.lang, []).append(row)
    built = {lang: tree([leaf(r.doc_id, r.source, r.lang, r.n_chars, r.text) for r in members]) for lang, members in groups.items()}
    root, above = tree([subroot for subroot, _ in built.values()])
    found = {}
    for (lang, members), way_on in zip(groups.items(), above):
        subroot, ways = built[lang]
        for row, way in zip(members, ways):
            way = way + way_on
            changed = zlib.crc32(str(row.doc_id).encode()) % 7 == 0 and row.doc_id is not None and row.n_chars is not None
            digest = leaf(row.doc_id, row.source, row.lang, row.n_chars + 1 if changed else row.n_chars, row.text)
            for left, right in way:
                digest = sha(left + digest + right)
            found.setdefault(row.doc_id, set()).add((leaf(row.doc_id, row.source, row.lang, row.n_chars, row.text), subroot, root, sha("".join(a + b for a, b in way)), digest, digest == root))
    return found


def compare(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    rows = document_proofs(spark, folder).collect()
    found = {}
    for row in rows:
        found.setdefault(row.doc_id, set()).add(tuple(row[1:]))
    assert found == expected(docs.collect())
    assert len(rows) == docs.count()


def test_proofs_equal_trees_built_node_by_node(spark, scratch):
    texts = {k: f"text {k}" for k in range(1, 1200)}
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") == 5, "zz").when(F.col("doc_id") < 900, F.col("lang")).otherwise("é"))
    compare(spark, scratch, docs)


def test_odd_documents(spark, scratch):
    compare(spark, scratch, odd_documents(spark))


def test_single_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, "a", "n")], "id long, part string, node string")
    assert [tuple(r) for r in dataset_proofs(spark, one, "part", "id").select("node", "subroot", "root").collect()] == [("n", "n", "n")]
    assert dataset_proofs(spark, one.limit(0), "part", "id").count() == 0


def test_folding_a_changed_value_misses_the_root(spark):
    rows = spark.range(300).select("id", (F.col("id") % 3).cast("string").alias("part"), leaf_digest(F.col("id")).alias("node"))
    tried = dataset_proofs(spark, rows, "part", "id").select(
        (folded(F.col("node"), F.col("proof")) == F.col("root")).alias("kept"),
        (folded(leaf_digest(F.col("id") + 1), F.col("proof")) == F.col("root")).alias("changed"),
    )
    assert {tuple(r) for r in tried.collect()} == {(True, False)}
