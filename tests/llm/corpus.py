"""Helpers for building small synthetic corpora."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ka lo mi ne su ta ri vo ze pu é ß 語 🙂".split()
# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "_spare",
    "_SPARE_",
    "row",
    "key",
    "owner",
    "version",
    "digest",
    "found",
    "a.b",
    "c d",
)


def table(spark, rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    data = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(data).repartition(2)


def documents(spark, rows):
    return table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df, *output_cols):
    """Add columns that an operator must preserve, and ``output_cols`` that it must overwrite."""
    return df.select(
        "*", *[F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *output_cols)]
    )


def conflicting_columns_preserved(rows):
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def generate_words(rng, n, syllables=SYLLABLES):
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n)]


def generate_text(rng, n):
    return " ".join(generate_words(rng, n))


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return " ".join(words)


def generate_corpus_with_duplicates(seed):
    """Generate ``(doc_id, text)`` rows for deduplication tests.

    Includes exact duplicates, near-duplicates, shared passages, periodic text and edge cases.
    """
    rng = random.Random(seed)
    original = generate_text(rng, 220)
    passage = generate_text(rng, 70)
    repeated = generate_text(rng, 60)
    texts = [original, original, original.upper(), original.replace(" ", " \t\n")]
    texts += [apply_random_edits(rng, original, n % 14) for n in range(40)]
    texts += [
        f"{generate_text(rng, 3 * n)} {passage} {generate_text(rng, n)}"
        for n in range(20)
    ]
    texts += [generate_text(rng, n) for n in (1, 4, 5, 49, 50, 300)] * 2
    texts += [generate_text(rng, 150) for _ in range(8)]
    texts += [
        f"{repeated} {generate_text(rng, 9)} {repeated}",
        "x" * 201,
        "y" * 200,
        "ab " * 400,
        "ab " * 51,
    ]
    texts += [None, None, "", " \n ", "\0" * 300, "no break here"]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -3))
    duplicate = (500, generate_text(rng, 80))
    return [
        *rows,
        duplicate,
        duplicate,
        (500, generate_text(rng, 80)),
        (None, original),
        (None, generate_text(rng, 90)),
    ]
