"""Small invented documents for the text operators: copies, odd rows and clashing columns."""

import random

from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())])
ODD = [None, "", " \n\t ", "é", "one", "a  b c d", "x " * 40, "\x0b\x0cw\r\nW", "né" * 300]


def prose(count: int, seed: int = 7, vocabulary: int = 60, longest: int = 90) -> list[str]:
    """Texts over a small made-up vocabulary, some with passages of others."""
    r = random.Random(seed)
    words = ["".join(r.choices("aeioulmnrst", k=r.randint(2, 7))) for _ in range(vocabulary)]
    texts = []
    for _ in range(count):
        text = r.choices(words, k=r.randint(1, longest))
        if texts and r.random() < 0.5:
            other = r.choice(texts).split(" ")
            at = r.randrange(len(other))
            text[len(text) // 2:len(text) // 2] = other[at:at + r.randint(5, 40)]
        texts.append(" ".join(text) + r.choice(["", "\n", "."]))
    return texts


def documents(spark, texts, columns=()):
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DOCUMENTS)
    for c in columns:
        df = df.selectExpr("*", f"'kept aside' as `{c}`")
    return df
