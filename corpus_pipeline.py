"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns, including extra columns with any name. Every stage
handles texts of any length without truncation, passes through nulls in other columns, and returns
an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from scrollgauge.llm.bpe import encode_and_decode
from scrollgauge.llm.frames import stored_steps
from scrollgauge.llm.mixing import cyclic_weights, plan_mix
from scrollgauge.llm.near_duplicates import drop_near_duplicates
from scrollgauge.llm.prefixes import Similarity
from scrollgauge.llm.quality import filter_by_quality_score
from scrollgauge.llm.queries import (
    DOCUMENTS,
    labelled_quality_model,
    load_tokenizer,
    token_digests,
)
from scrollgauge.llm.repeats import strip_repeated_text
from scrollgauge.queries.inputs import read_input
from scrollgauge.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the data in ``sf_dir``.

    Null texts and texts without words are dropped. Duplicate rows are all kept or all dropped, and
    the score threshold is inclusive.
    """
    return filter_by_quality_score(docs, labelled_quality_model(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster.

    Documents match at 80% Jaccard similarity or more over 5-word shingles. Null texts and texts
    without words never match and are kept. Null ids sort last, and rows with the same id and text
    are deduplicated.
    """
    return drop_near_duplicates(docs, Similarity(words=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and drop documents that become empty.

    Null and empty input texts are unchanged, duplicate rows count as repeats of each other, and
    ``n_chars`` is recomputed.
    """
    return strip_repeated_text(docs, min_bytes=200).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match source weights that cycle through 1, 2 and 3.

    Upsampled copies keep their id, and a null source sorts last. Texts without words are dropped,
    and duplicate rows get the same number of copies.
    """
    return plan_mix(docs, cyclic_weights(docs)).mixed()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, plus digests of the ids and the decoded bytes.

    A null text produces no ids, and duplicate rows are kept. Input columns that share a name with
    an output column are overwritten, and any ``decoded`` column is dropped.
    """
    return (
        encode_and_decode(docs, load_tokenizer())
        .withColumns(token_digests())
        .drop("text", "decoded")
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage as Parquet."""
    docs = read_input(spark, sf_dir, DOCUMENTS)
    *cleaning_stages, (_, last_stage) = STAGES
    with stored_steps(spark) as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
