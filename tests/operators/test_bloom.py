import pytest
from pyspark.sql import functions as F

from geomart.operators.bloom import KeyFilter
from tests.support import collect_row_counts, get_physical_plan


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(20_000).select(F.nullif("id", F.lit(0)).alias("key"))


def test_filter_has_few_false_positives_and_avoids_shuffle(rows):
    candidates_df = KeyFilter.of(rows.filter("key < 1000"), ["key"]).likely(rows)
    assert 999 <= candidates_df.count() < 1500
    assert (
        "Exchange"
        not in get_physical_plan(candidates_df).partition("BroadcastExchange")[0]
    )


@pytest.mark.parametrize("most_words", [1, 1000])
def test_split_is_exact_even_when_filter_is_saturated(rows, most_words):
    is_match = F.isnull("key") | (F.col("key") < 1000)
    key_filter = KeyFilter.of(rows.filter(is_match), ["key"], most_words)
    assert collect_row_counts(key_filter.matching(rows)) == collect_row_counts(
        rows.filter(is_match)
    )
    assert collect_row_counts(key_filter.others(rows)) == collect_row_counts(
        rows.filter(~is_match)
    )
    assert collect_row_counts(key_filter.likely(rows)) + collect_row_counts(
        key_filter.ruled_out(rows)
    ) == collect_row_counts(rows)
