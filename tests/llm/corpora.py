"""Synthetic text generators and DataFrame helpers for the corpus tests."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id BIGINT, text STRING"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row _id_hash _text_hash _lane _lanes words key edge position starts ends uses ticket repeats "
    "repeat set_id root label tree node seed item place offset features site sites count a.b"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
_SHORT_WORDS = "a an of to in on at by is it".split()


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that the columns added by ``with_conflicting_columns`` are present and unchanged."""
    assert {
        tuple(row[name] for name in CONFLICTING_COLUMNS) for row in df.collect()
    } == {tuple(CONFLICTING_COLUMNS)}


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row, as a tuple of the given columns (all by default)."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(3, 5))) for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate random text formatted as sentences."""
    words = [
        rng.choice([w, w, rng.choice(_SHORT_WORDS)])
        for w in generate_words(rng, num_words)
    ]
    sentences = [
        " ".join(words[start : start + 11]) for start in range(0, num_words, 11)
    ]
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def generate_low_quality_text(rng: random.Random, num_words: int) -> str:
    """Generate deliberately corrupted text: all caps, symbol-heavy or a single repeated word."""
    words = generate_prose(rng, num_words).split()
    variants = [
        [f"{w.upper()}!!" for w in words],
        [f"{w}$#" for w in words],
        words[:1] * num_words,
    ]
    return " ".join(rng.choice(variants))


def generate_toxic_text(rng: random.Random, num_words: int) -> str:
    """Generate prose containing variants of an insult invented for the tests."""
    words = generate_prose(rng, num_words).split()
    for position in rng.sample(range(num_words), max(num_words // 30, 2)):
        words[position] = rng.choice(["grölk", "Grölks,", '"grölkish"'])
    return " ".join(words)


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words
