"""Predefined queries that run each operator on a data directory's documents, pages or embeddings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from scrollgauge.llm.bpe import Tokenizer, encode_and_decode
from scrollgauge.llm.extraction import extract_main_text
from scrollgauge.llm.language import fit_language_model, identify_languages
from scrollgauge.llm.mixing import cyclic_weights, plan_mix
from scrollgauge.llm.near_duplicates import near_duplicate_groups
from scrollgauge.llm.neighbours import nearest_neighbours
from scrollgauge.llm.prefixes import Similarity
from scrollgauge.llm.quality import (
    THRESHOLD,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from scrollgauge.llm.repeats import annotate_repeats
from scrollgauge.llm.sharding import assign_shards
from scrollgauge.queries.inputs import read_input

DOCUMENTS = "documents"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether doc_id hashes to the given deterministic fold. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and span count, holding out one third from training."""
    docs = read_input(spark, data_dir, DOCUMENTS).withColumn("held_out", _in_fold(3, 1))
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~col("held_out")))
    )
    n_spans = size("spans").alias("n_spans")
    return predictions.select("doc_id", "held_out", "lang_pred", "score", n_spans)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, with source weights cycling through 1, 2, 3."""
    docs = read_input(spark, data_dir, DOCUMENTS)
    plan_df = plan_mix(docs, cyclic_weights(docs)).annotated()
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def labelled_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a quality model whose positives are the documents labelled good outside the 20% holdout."""
    labels = read_input(spark, data_dir, "labels")
    trusted = labels.filter((col("quality") == 1) & ~_in_fold(5, 0))
    return fit_quality_model(read_input(spark, data_dir, DOCUMENTS), trusted)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    docs = read_input(spark, data_dir, DOCUMENTS)
    return score_quality(docs, labelled_quality_model(spark, data_dir)).select(
        "doc_id",
        _in_fold(5, 0).alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity >= 0.9 on 3-word shingles."""
    docs = read_input(spark, data_dir, DOCUMENTS)
    return near_duplicate_groups(docs, Similarity(words=3, percent=90))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose vec_id is a multiple of 20."""
    embeddings = read_input(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def load_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    return Tokenizer.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def token_digests() -> dict[str, Column]:
    """Return expressions for the token count and SHA-256 digests of ``token_ids`` and ``decoded``."""
    ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": sha2(ids_csv, 256),
        "decoded_sha256": sha2("decoded", 256),
    }


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    docs = read_input(spark, data_dir, DOCUMENTS)
    digests = token_digests()
    return (
        encode_and_decode(docs, load_tokenizer())
        .withColumns(digests)
        .select("doc_id", *digests)
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing repeated substrings of at least 200 bytes."""
    annotated = annotate_repeats(read_input(spark, data_dir, DOCUMENTS), min_bytes=200)
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return annotated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_input(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 64 shards."""
    return assign_shards(read_input(spark, data_dir, DOCUMENTS), range(64))
