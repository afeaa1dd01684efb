"""Synthetic document generators and DataFrame helpers for the tests."""

import itertools
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogs.operators.frames import create_local_df

SYLLABLES = "ba de fi go hu ka le mi no pu ré sa ti vo wü zan".split()
WORDS = [
    "".join(parts)
    for n in (1, 2, 3)
    for parts in itertools.product(SYLLABLES, repeat=n)
]
# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "address block bucket component_id content count cuts depth document entry findings group hash "
    "host id ids kept label length list n_bytes offset original path payload piece rank row rule "
    "score sequence_id set_id shard slot start vector version words a.b"
).split()


def make_sentence(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=num_words)).capitalize() + "."


def make_text(seed: int, num_sentences: int = 10) -> str:
    rng = random.Random(seed)
    return " ".join(
        make_sentence(rng, rng.randint(8, 14)) for _ in range(num_sentences)
    )


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that expose name collisions."""
    df = create_local_df(spark, rows, schema).repartition(3)
    extra_columns = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sort_rows(rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
