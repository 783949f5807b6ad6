import gc
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from layerline.llm import byte_pairs, page_text, quality_rules, toxicity
from tests.llm.corpus import documents, odd_documents, prose


def counted(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    repeated = {k + j for k in range(len(words) - 7) if runs[tuple(words[k : k + 8])] > 1 for j in range(8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_a_plain_count(spark):
    line = "one two three four five six seven eight nine"
    docs = odd_documents(spark).union(documents(spark, {20: f"{line}\n{line} \n{line}\n\n#a|b", 21: f"é {line} x {line}"}))
    rows = quality_rules.measure(docs.withColumnRenamed("quality", "q")).collect()
    for row in rows:
        q = row.quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == counted(row.text), row.doc_id


def test_binomial_tail_is_the_exact_sum():
    from math import comb

    for rejected, good, limit in ((0, 100, 0.05), (3, 400, 0.02), (7, 900, 0.02)):
        exact = sum(comb(good, k) * limit**k * (1 - limit) ** (good - k) for k in range(rejected + 1))
        assert quality_rules.binomial_tail(rejected, good, limit) == pytest.approx(exact, rel=1e-9)


def test_rules_reject_symbol_junk_and_few_good_texts(spark):
    texts = {k: prose(k, 30) if k % 4 else prose(k, 30).replace(" ", "%% ") for k in range(4000)}
    docs = documents(spark, texts).withColumn("lang", F.lit("en")).drop("quality")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(0, 4000)], "doc_id long, quality int")
    measured = quality_rules.measure(docs)
    judged = quality_rules.judge(measured, quality_rules.fit_cutoffs(measured, labels)).select("doc_id", "kept").collect()
    wrong = [row.doc_id for row in judged if row.kept != (row.doc_id % 4 > 0)]
    assert len(wrong) < 40
    unlabelled = quality_rules.judge(measured, quality_rules.fit_cutoffs(measured, labels.limit(0)))
    assert unlabelled.where("kept").count() == 4000


@pytest.fixture(scope="module")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_token_ids_equal_those_of_another_encoder_and_decode(spark, vocabulary_path):
    with open(vocabulary_path, encoding="ascii") as lines:
        ranks = byte_pairs.read_ranks(lines)
    other = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_pairs.encode_documents(odd_documents(spark), byte_pairs.Vocabulary(spark, vocabulary_path))
    for row in encoded.collect():
        assert row.token_ids == other.encode_ordinary(row.text or "") and row.decoded == (row.text or "")


def test_encoder_is_freed_after_its_task(spark, vocabulary_path):
    known = 12_345
    docs = documents(spark, {k: prose(k, 30) for k in range(64)}).repartition(16)
    vocabulary = byte_pairs.Vocabulary(spark, vocabulary_path, max_known=known)
    rows = docs.select("text", byte_pairs.token_ids(vocabulary, F.col("text")).alias("ids")).collect()
    codec = vocabulary.new_codec()
    assert len(rows) == 64 and all(row.ids == codec.encode(row.text).tolist() for row in rows)

    @arrow_udf("int")
    def encoders_left(ids: pa.Array) -> pa.Array:
        left = sum(type(x).__name__ == "BytePairCodec" and x.max_known == known for x in gc.get_objects())
        return pa.array([left] * len(ids), pa.int32())

    assert {row.left for row in docs.select(encoders_left("doc_id").alias("left")).collect()} == {0}


def test_few_states_give_the_same_ids(vocabulary_path):
    with open(vocabulary_path, encoding="ascii") as lines:
        ranks = byte_pairs.read_ranks(lines)
    small, large = byte_pairs.BytePairTransducer(ranks, max_states=50), byte_pairs.BytePairTransducer(ranks)
    for word in prose(3, 300).encode().split():
        assert small.encode(word) == large.encode(word)


#: An invented page with parts around and inside the article that are no part of it.
PAGE = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><header><h1>Site</h1></header>
<div class="top-menu"><a href="/">Home</a></div><div class="story"><h2>Title</h2><p>First, long &amp; plain
 paragraph, with commas, that says something about nothing in particular.<div class="ad">Buy</div>
<p>Second one,&nbsp;with a <a href="/x">link</a> and <b>bold</b> text, also long enough to count.</div>
<div id="comments"><p>I, too, have, many, commas, and a lot to say about this very long article.</p></div><footer>F</footer>"""


def test_page_keeps_the_article_only():
    assert page_text.main_text(PAGE).split("\n\n") == [
        "Title",
        "First, long & plain paragraph, with commas, that says something about nothing in particular.",
        "Second one, with a link and bold text, also long enough to count.",
    ]


def test_whole_article_is_kept_around_its_largest_part():
    long = "A sentence of this invented page, with commas, that is long enough to count for much. " * 4
    parts = ["Title", *[f"{k} {long}".strip() for k in range(20)], "Short section", "A few words.", *(f"Item {k}" for k in range(30)), "The end."]
    inner = "".join(f"<p>{text}</p>" for text in parts[1:21])
    items = "".join(f"<li>{text}</li>" for text in parts[23:53])
    for tag in ("article", "main"):
        page = f"<body><nav>Menu</nav><{tag}><h1>Title</h1><div>{inner}</div><section><h2>{parts[21]}</h2><p>{parts[22]}</p></section><ul>{items}</ul><p>The end.</p></{tag}><div>Below</div></body>"
        assert page_text.main_text(page).split("\n\n") == parts


def test_names_of_outer_elements_lose_no_article():
    sentence = "A sentence of this invented page, with commas, that is long enough. "
    parts = ["Title", sentence * 3 + "One.", "Short.", sentence * 4 + "Two."]
    article = f"<h1>{parts[0]}</h1><p>{parts[1]}</p><p>{parts[2]}</p><p>{parts[3]}</p>"
    beside = f"<div class='sidebar'><p>{sentence}</p></div><section id='comments'><p>{sentence * 2}</p></section>"
    for name in ("has-sidebar", "has-banner", "no-comments", "comments-open", "menu-closed"):
        for page in (
            f"<body class='{name}'><div>{article}</div>{beside}</body>",
            f"<body><div class='{name}'><article class='{name}'>{article}</article>{beside}</div></body>",
            f"<body><div class='{name}'><main>{article}</main></div>{beside}</body>",
        ):
            assert page_text.main_text(page).split("\n\n") == [" ".join(part.split()) for part in parts], page


def test_title_and_short_blocks_beside_the_inner_part_are_kept():
    sentence = "A sentence of this invented page, with commas, that is long enough to count."
    inner = "".join(f"<p>{sentence} {k}</p>" for k in range(8))
    page = f"<body><ul><li><a href='/'>Home</a></ul><div><h1>Title</h1><p>By a writer</p><div>{inner}</div><h2>End</h2></div></body>"
    assert page_text.main_text(page).split("\n\n") == ["Title", "By a writer", *(f"{sentence} {k}" for k in range(8)), "End"]


def test_formulas_are_text():
    page = "<article><p>Here, <math><mi>x</mi><mo>=</mo><msup><mi>y</mi><mn>2</mn></msup></math> holds.</p></article>"
    assert page_text.main_text(page) == "Here, x=y2 holds."


def test_odd_pages(spark):
    pages = spark.createDataFrame([(None,), ("",), ("<" * 2000,), ("<div>" * 3000 + "text",), ("<p a='>'>x, y<p>z",)], "html string")
    texts = [row[0] for row in pages.select(page_text.page_main_text("html")).collect()]
    assert texts[0] == texts[1] == "" and texts[3] == "text" and texts[4] == "x, y\n\nz"


def test_toxicity_separates_held_out_texts(spark):
    # "grobble" and "snarkish" stand for abuse here; all texts are invented.
    texts = {k: prose(k, 40) + (" you grobble" if k % 8 == 0 else " snarkish thing" if k % 8 == 1 else "") for k in range(900)}
    docs = documents(spark, texts).union(odd_documents(spark).withColumn("doc_id", F.col("doc_id") + 5000))
    labels = spark.createDataFrame([(k, int(k % 8 < 2)) for k in range(900)] + [(3, None), (5, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, F.col("doc_id") < 600)
    scored = docs.select("doc_id", toxicity.toxicity(spark, model, F.col("text")).alias("score")).collect()
    right = [(row.score >= 0.5) == (row.doc_id % 8 < 2) for row in scored if row.doc_id is not None and 600 <= row.doc_id < 900]
    assert sum(right) > 0.95 * len(right) and all(0 <= row.score <= 1 for row in scored)
    assert toxicity.train(docs, labels.limit(0), F.lit(True)).constant == 0


def test_a_short_insult_in_a_long_text_is_found():
    # "grobble" stands for abuse here; all texts are invented. Few are toxic, and lengths differ much.
    draw = random.Random(3)
    syllables = ["ka", "lo", "mi", "ren", "tus", "va", "shi", "por", "del", "qua", "ne", "bri"]
    word = lambda: "".join(draw.choices(syllables, k=draw.randint(1, 4)))
    texts = [[word() for _ in range(draw.choice([20, 60, 200, 1500]))] for _ in range(1200)]
    toxic = [int(k % 10 == 0) for k in range(1200)]
    for text, is_toxic in zip(texts, toxic):
        if is_toxic:
            text.insert(draw.randrange(len(text)), "grobble")
    texts = [" ".join(text) for text in texts]
    model = toxicity.ToxicityModel.fit(texts[:800], toxic[:800])
    found = model.scores(pa.array(texts[800:])) >= toxicity.THRESHOLD
    assert found[::10].mean() > 0.95 and found.sum() <= 41
