import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from layerline.llm.token_links import document_token_links
from tests.llm.corpus import documents, odd_documents, prose


def spelled(entry: str) -> bytes:
    """Bytes of a byte-level vocabulary entry, from the bytes that are written as themselves."""
    plain = set(range(33, 127)) | set(range(161, 173)) | set(range(174, 256))
    rest = [b for b in range(256) if b not in plain]
    return bytes(ord(c) if ord(c) in plain else rest[ord(c) - 256] for c in entry)


def expected(rows) -> list[tuple]:
    """Every text's row, with tokens aligned by comparing the ends of all of them."""
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    aligned, counts = [], Counter()
    for row in rows:
        text = row.text or ""
        a = [(i, spelled(a_side.id_to_token(i))) for i in a_side.encode(" " + text, add_special_tokens=False).ids]
        pieces = [(i, b_side.id_to_piece(i)) for i in b_side.encode(text)]
        b = [(i, bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()) for i, p in pieces]
        joined = b"".join(t for _, t in b)
        if not text or joined != (" " + text).encode() or joined != b"".join(t for _, t in a):
            aligned.append((row.doc_id, 0, 0, [], []))
            continue
        ends = []
        for side in (a, b):
            at, found = 0, {}
            for k, (_, token) in enumerate(side):
                at += len(token)
                found[at] = k
            ends.append(found)
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            k, m = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(str(t) for t, _ in a[i:k]) + "|" + ",".join(str(t) for t, _ in b[j:m]))
            links.append((a[k - 1][0], b[m - 1][0]))
            i, j = k, m
        counts.update(links)
        aligned.append((row.doc_id, len(a), len(b), groups, links))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (doc_id, n_a, n_b, len(groups), len(links), sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for doc_id, n_a, n_b, groups, links in aligned
    ]


def compare(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    found = [tuple(row) for row in document_token_links(spark, folder).collect()]
    assert sorted(found, key=str) == sorted(expected(docs.collect()), key=str)


def test_links_equal_a_comparison_of_all_ends(spark, scratch):
    texts = {k: f"The cat's {prose(k, 5)} don't cost 1,234.50 €, naïve élan\n\n  Дом 東京 {k}" for k in range(40)}
    texts |= {50: "<|endoftext|> <s> <0x41>", 51: "a▁b", 52: " ", 53: "  two  ", 54: "é" * 50, 55: "tab\tend \r\n", 56: "the the the cat"}
    compare(spark, scratch, documents(spark, texts))


def test_odd_documents(spark, scratch):
    compare(spark, scratch, odd_documents(spark))


def test_no_documents(spark, scratch):
    documents(spark, {1: "a"}).limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert document_token_links(spark, scratch).count() == 0
