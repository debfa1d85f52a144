"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
input table directory. Every stage except the last preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evalframe.llm import jaccard_join, packing, secret_scan, toxicity
from evalframe.llm.planning import unused_column_names
from evalframe.llm.queries import (
    BYTE_RANKS,
    WORD_TOKENIZER,
    corpus_lexicon,
    read_corpus_table,
)
from evalframe.llm.tokenizer import get_tokenizer_path
from evalframe.sources.scratch import materialise


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon learned from the labelled documents in the input tables.

    Each text is scored independently and in full, so identical texts and duplicate rows get the same result.
    Null and empty texts are kept. No other column is read or modified, and empty input yields empty output.
    """
    return toxicity.drop_toxic(docs, corpus_lexicon(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group regardless of text length.

    Duplicate rows are reduced to one. Rows with a null id, a null text or no words are always kept. Other columns
    pass through unchanged regardless of their names, and empty input yields empty output.
    """
    return jaccard_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and random-looking strings, keeping the affected documents and recomputing ``n_chars``.

    A bare digest, such as a commit hash, is redacted only in a secret-like assignment. Each text is scanned
    independently and in full. Null and empty texts, duplicate rows, other columns and empty input are preserved.
    """
    [original_length_col], length = unused_column_names(docs, "length"), F.length(
        "text"
    ).cast("bigint")
    scanner = secret_scan.Scanner(
        get_tokenizer_path(BYTE_RANKS), kinds=("assign", "access", secret_scan.RANDOM)
    )
    redacted_df = secret_scan.redact_secrets(
        docs.withColumn(original_length_col, length), scanner
    )
    n_chars = F.when(length != F.col(original_length_col), length).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(original_length_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return each chunk's token ids and position in a packed 4096-token sequence.

    Every row is treated as a document, including duplicates and rows with a null id. A null or empty text yields
    only the end token, and a long text is split into multiple chunks. Ties in length are broken by id, other
    columns are ignored, and empty input yields no chunks.
    """
    return packing.pack_documents(docs, get_tokenizer_path(WORD_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
