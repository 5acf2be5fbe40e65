"""Queries that run the corpus operators on a directory of Parquet tables, one output row per item.

The tables are documents (doc_id, text), labels (doc_id, quality), pages (page_id, url, html) and
embeddings (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from innledger.llm import (
    packing,
    quality,
    search,
    secret_scan,
    sentence_pieces,
    simhash,
    warc,
)
from innledger.llm.exact_dedup import DigestIndex
from innledger.llm.html_extraction import extract_main_text
from innledger.llm.licenses import scan_licenses
from innledger.llm.workers import get_tokenizer_path
from innledger.sources.hotel import table_path
from innledger.sources.scratch import new_scratch_path

QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors of every 50th vector by quantized inner product, excluding self."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"),
        search.quantise_embedding("embedding").alias("vector"),
    )
    query_vectors = vectors.filter(col("id") % QUERY_SAMPLE_INTERVAL == 0)
    top_k = search.search_top_k(
        query_vectors, vectors, NUM_NEIGHBOURS, skip_own_id=True
    )
    return top_k.withColumnRenamed("id", "vec_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads and return the records read back."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir, keep_payloads=False).records.select(
        warc.page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_id("refers_to").alias("refers_to"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component (min id, Hamming distance <= 2)."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = sentence_pieces.encode(docs, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    return encoded.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens"), "lossless"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained without the one-third holdout set."""
    docs = read_table(spark, data_dir, "documents")
    score = train_quality_model(docs, read_table(spark, data_dir, "labels")).score(
        "text"
    )
    scored = docs.select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing its host's template boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, if any."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents with a new digest index, keeping the largest id per distinct text."""
    index = DigestIndex(spark, new_scratch_path(spark, "digests"))
    dedup_results = index.add(read_table(spark, data_dir, "documents"))
    return dedup_results.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents into sequences with power-of-two lengths of up to 2048 tokens."""
    return build_sequence_manifest(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plaintext secret counts and span digest, plus all secret spans."""
    docs = read_table(spark, data_dir, "documents")
    scanned = docs.select(
        "doc_id", secret_scan.find_secret_spans("text").alias("spans")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    plaintext_kinds = secret_scan.PLAINTEXT_KINDS
    return scanned.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in plaintext_kinds
        ),
        sha2(format_spans(filter_spans(*plaintext_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Train a classifier for ``labels.quality``, excluding the one-third holdout set."""
    return quality.train(
        docs, labels.filter(~_is_holdout()).selectExpr("doc_id", "quality AS label")
    )


def build_sequence_manifest(docs: DataFrame) -> DataFrame:
    """Return the sequence assignment of each chunk, with a checksum in place of its token ids."""
    chunks = packing.tokenize_and_chunk(
        docs, get_tokenizer_path(PACKING_TOKENIZER_FILE), EOS_TOKEN_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    chunk_metadata = chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    return packing.bucket_sequences(chunk_metadata)


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
