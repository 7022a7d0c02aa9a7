"""Helpers for building small test corpora. All texts, names and numbers here and in these tests are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.session import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": "ka lo mi na pu ri so ta ve ki".split(),
    "bb": "sch ung ein keit ber ach zu ü ge st".split(),
    "cc": "eau oi ré que ment ille é ou an ç".split(),
}

# Names of the operators' intermediate and output columns, plus some names that require quoting.
COLLIDING_COLUMN_NAMES = (
    "row salt shard digest serial tie key size node rank content score threshold Rejected kept keep_id copies chance "
    "row_hash language fingerprint spans sequence_id offset unseen draw a.b c`d"
).split()


def random_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate random text in a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with three partitions from ``(doc_id, text[, lang[, source]])`` rows."""
    return create_small_df(
        spark, ((*row, None, None)[:4] for row in rows), DOCUMENT_SCHEMA
    ).repartition(3)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, duplicate rows and a duplicate ID."""
    long_text = random_text(random.Random(0), 40_000)
    return [
        (None, None, None, None),
        (None, "no id but a text", "aa", "web"),
        (-5, "", "aa", "web"),
        (901, " \t\r\n", None, "web"),
        (902, None, "aa", None),
        (903, long_text, "aa", "books"),
        (904, "said twice over", "aa", "web"),
        (904, "said twice over", "aa", "web"),
        (905, "one id", "aa", None),
        (905, "with two texts 😀 é\x00", "bb", ""),
    ]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        F.lit(f"own {name}").alias(name) for name in COLLIDING_COLUMN_NAMES
    ]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )
