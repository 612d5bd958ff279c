"""Builders for small test corpora. All texts are synthetic."""

import re
from collections.abc import Iterable
from itertools import product
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.llm.documents import WORD_PATTERN

VOCABULARY = list(
    map("".join, product("bdfgklmnñst", "aeiouéü", "lnrs", ("", "a", "en")))
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "no\xa0break \x00 \x1c 😀 İß",
    "a\n\na\n \n \na",
]


def build_partitioned_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
):
    """Build a DataFrame with the rows spread across several partitions."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    table = pa.Table.from_struct_array(pa.array(list(rows), row_type))
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns whose value is the column name, to test for name collisions."""
    return df.withColumns({name: F.lit(name) for name in names})


def tokenize(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def sample_words(random: Random, count: int) -> list[str]:
    return random.choices(VOCABULARY, k=count)


def prose(random: Random, count: int) -> str:
    return " ".join(sample_words(random, count))


def replace_random_words(random: Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new tokens."""
    words = text.split(" ")
    for index in random.sample(range(len(words)), num_edits):
        words[index] = f"new{random.getrandbits(40)}"
    return " ".join(words)


def junk(random: Random, count: int) -> str:
    """Generate low-quality text: symbol noise, all caps, menu separators or repeated words."""
    corrupt_word = random.choice(
        [
            "{}###".format,
            lambda word: f"{word.upper()}!!",
            "{} |".format,
            "{0} {0} {0}".format,
        ]
    )
    return " ".join(map(corrupt_word, sample_words(random, count)))


def make_labelled_texts(seed: int, count: int) -> list[tuple[int, str, int]]:
    """Generate (id, text, quality) rows, about a quarter of which are low quality."""
    random = Random(seed)
    labels = [int(random.random() > 0.25) for _ in range(count)]
    return [
        (doc_id, (prose if quality else junk)(random, random.randint(55, 120)), quality)
        for doc_id, quality in enumerate(labels)
    ]
