"""Turn raw documents into packed training sequences: toxicity filtering, exact and fuzzy dedup, mixing and packing.

Every stage takes the session, the previous stage's output, and the table directory. All but the last preserve the input
schema. Each result is materialized as Parquet, so losing an executor only recomputes part of one stage.

No stage truncates long texts or restricts the names of extra columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from geomart.llm.exact_dedup import drop_exact_duplicates
from geomart.llm.jaccard_join import drop_near_duplicates
from geomart.llm.mixing import mix_sources
from geomart.llm.queries import (
    SOURCE_WEIGHTS,
    build_packing_manifest,
    read_corpus_table,
    train_toxicity_model,
)
from geomart.llm.toxicity import drop_toxic
from geomart.scratch import staged


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below their language's toxicity threshold, using a model trained on ``sf_dir`` labels.

    Null text is scored as an empty string, a null language uses the base threshold, and a score equal to the threshold
    is rejected. Each row is scored independently, even if its id is null or duplicated.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the first of each group.

    Null and empty texts are duplicates of each other. Null ids sort last, a row hash breaks ties between equal ids, and
    identical rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked by word 5-gram Jaccard similarity of at least 0.8.

    Texts that are null or have no words never match and are all kept. Null ids sort last, a row hash breaks ties between
    equal ids, and identical rows that contain words collapse to one.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so each source has its target share of words. Repeated documents keep their id.

    A null source is treated as a separate source, and texts that are null or have no words are dropped. Each row counts
    as a document, even if its id is null or duplicated, and a row hash breaks ties between documents of equal size.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every document, including repeats, to a position in a training sequence.

    A null or empty text yields one chunk containing only the EOS token. Each row counts as a document, even if its id is
    null or duplicated, and a hash breaks ties between chunks of equal length. Extra columns are dropped.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
