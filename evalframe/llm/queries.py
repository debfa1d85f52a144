"""Queries that run the corpus operators on a directory of tables with production settings.

Each query takes either ``(spark, tables_dir)`` or a DataFrame of embeddings. Large outputs, such as token ids, are
returned as digests so that runs or versions can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evalframe.llm import (
    bit_codes,
    bpe,
    hard_negatives,
    packing,
    secret_scan,
    sharding,
    simhash,
    token_files,
    toxicity,
    vectors,
    voronoi_search,
)
from evalframe.llm.chunks import TOKEN_ID
from evalframe.llm.jaccard_join import JaccardJoin
from evalframe.llm.lexicon_fit import learn_lexicon
from evalframe.llm.tokenizer import get_tokenizer_path
from evalframe.llm.whitening import Whitening
from evalframe.sources.store import Store

# Vocabulary files, resolved relative to TOKENIZER_DIR.
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"

N_SHARDS = 24


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return JaccardJoin(read_corpus_table(spark, tables_dir, "documents")).groups()


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hex SimHash over four-word shingles and its cluster at Hamming distance <= 4."""
    groups = simhash.groups(read_corpus_table(spark, tables_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and checksum."""
    pieces = packing.pack_documents(
        read_corpus_table(spark, tables_dir, "documents"),
        get_tokenizer_path(WORD_TOKENIZER),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def exact_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 5 inner products for every 50th embedding, in fixed point with eight fractional bits."""
    embeddings = vectors.filter_finite_vectors(
        read_corpus_table(spark, tables_dir, "embeddings")
    )
    quantised = embeddings.withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    )
    return voronoi_search.top_k(
        quantised.filter(F.col("vec_id") % 50 == 0), quantised, 5
    )


def approximate_neighbours(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Index all embeddings and return 20 approximate nearest neighbours for every 20th embedding."""
    embeddings = read_corpus_table(spark, tables_dir, "embeddings")
    index = bit_codes.build_index(embeddings, Store(spark, output))
    return index.search(embeddings.filter(F.col("vec_id") % 20 == 0), 20)


def whitening_report(quantised: DataFrame, n_components: int = 8) -> DataFrame:
    """Whiten integer embeddings and return one row per vector and leading component, with fit diagnostics.

    ``deviation`` is a vector's squared distance from the mean, scaled by ``n`` squared to make it an exact integer.
    It is null on bigint overflow.
    """
    whitening = Whitening(quantised.select("vec_id", "embedding"), n_components)
    n, sums = whitening.whitener.moments[:2]
    totals = F.lit([str(total) for total in sums]).cast("array<decimal(38, 0)>")

    def squared_diff(value: Column, total: Column) -> Column:
        diff = (
            F.coalesce(value, F.lit(0)).cast("decimal(19, 0)") * n - total
        ).try_cast("bigint")
        return F.try_multiply(diff, diff)

    deviation = F.aggregate(
        F.zip_with("embedding", totals, squared_diff),
        F.lit(0).cast("bigint"),
        F.try_add,
    )
    whitened = whitening.rows(F.col("vec_id"), deviation.alias("deviation"))
    explained = F.lit(whitening.whitener.explained.tolist()).cast("array<double>")
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(whitening.identity_error()).alias("identity_error"),
    )


def training_triplets(labelled: DataFrame) -> DataFrame:
    """Mine hard negatives for every 100th labelled embedding, in fixed point with eight fractional bits."""
    quantised = labelled.withColumn("embedding", vectors.fixed_point("embedding", 8))
    return hard_negatives.mine_hard_negatives(
        quantised.filter(F.col("vec_id") % 100 == 0), quantised
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out for classifier evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def corpus_lexicon(spark: SparkSession, tables_dir: str) -> toxicity.Lexicon:
    docs, labels = (
        read_corpus_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    return learn_lexicon(docs, labels.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on the training split."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    score = toxicity.toxicity_score(spark, corpus_lexicon(spark, tables_dir))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    model = bpe.ByteBpe(get_tokenizer_path(BYTE_TOKENIZER))
    decoded = bpe.decode(
        bpe.encode(read_corpus_table(spark, tables_dir, "documents"), model), model
    )
    return decoded.select(
        "doc_id",
        (F.length("ids") / TOKEN_ID.itemsize).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by size in bytes.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard moves every boundary.
    """
    checksum = F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0))
    docs = read_corpus_table(spark, tables_dir, "documents")
    with_stats = docs.withColumns(
        {"size": sharding.document_size(), "text_crc32": checksum}
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded = sharding.shard_documents(with_stats, N_SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def token_file_round_trip(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write documents to token files, read them back and return each document's offset, length and checksum."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    commit = token_files.write_token_files(
        docs, Store(spark, output), get_tokenizer_path(WORD_TOKENIZER)
    )
    return token_files.read_token_files(commit).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the pattern matches, and the spans of all findings."""
    scanner = secret_scan.Scanner(get_tokenizer_path(BYTE_RANKS), whole_matches=True)
    scanned = secret_scan.find_secrets(
        read_corpus_table(spark, tables_dir, "documents"), scanner
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return scanned.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ],
        F.sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )
