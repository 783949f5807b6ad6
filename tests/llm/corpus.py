"""Small invented documents for the text corpus tests."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, target string, quality string"


def prose(seed: int, words: int) -> str:
    """Made-up words that no other seed shares."""
    chance = random.Random(seed)
    return " ".join("".join(chance.choice("abcdefghij") for _ in range(chance.randint(2, 9))) for _ in range(words))


def documents(spark: SparkSession, texts: dict) -> DataFrame:
    """Documents with two columns whose names the operators use themselves."""
    rows = [(i, text, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, len(text or ""), "own", "own") for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null, empty, very long and repeated texts, a repeated row, and a row of nulls."""
    texts = {1: None, 2: "", 3: " \n\t ", 4: "x" * 300_000, 5: prose(5, 30_000), 6: prose(6, 80), 7: prose(6, 80), 8: "é 中文 😀\n\n>", 9: "word"}
    docs = documents(spark, texts)
    nothing = spark.createDataFrame([(None,) * 7], SCHEMA)
    return docs.union(docs.where("doc_id = 6")).union(nothing)
