"""Ready-made corpus queries: each reads a folder of Parquet tables and works on whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import config
from tidewater.llm import (
    balanced_shards,
    cross_entropy,
    lexicon_fingerprint,
    license_index,
    merkle_manifest,
    overlap_join,
    prefix_bpe,
    quality_trees,
    sequence_packing,
    source_mix,
    token_records,
    vector_codes,
    vector_forest,
)

SHARDS = 40
SEQUENCE_LENGTH = 2048
BROADCAST_LABELS = 1_000_000
"""Labelled ids up to which they are sent to the texts; for more, the join shuffles both sides."""
GOOD_FROM = 0.3
"""Least score of a document that counts as good: low, since losing clean text costs more than keeping some junk."""


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return vector_forest.linked_vectors(config.read_table(spark, tables_dir, "embeddings"))


def domain_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much closer each document is to those labelled good and not toxic than to the whole corpus."""
    docs = config.read_table(spark, tables_dir, "documents")
    wanted = config.read_table(spark, tables_dir, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")
    if wanted.count() <= BROADCAST_LABELS:
        wanted = F.broadcast(wanted)
    return cross_entropy.score_texts(docs, docs.join(wanted, "doc_id", "left_semi"))


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 % or more."""
    return overlap_join.similar_documents(config.read_table(spark, tables_dir, "documents"), words=4, percent=85)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned without the fifth of the labels that is held out."""
    docs = config.read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = config.read_table(spark, tables_dir, "labels").where(~held_out)
    scored = quality_trees.score_quality(docs.select("doc_id", "text"), quality_trees.train_quality_model(docs, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mixture of the documents in which every source has the same share of bytes."""
    return source_mix.mix_sources(config.read_table(spark, tables_dir, "documents"))


def record_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as binary token records with an offset index; returns what the files hold."""
    folder = config.fresh_dir(spark, "token-records")
    width = token_records.write_token_records(config.read_table(spark, tables_dir, "documents"), f"{folder}/records")
    index = token_records.write_index(spark, f"{folder}/records", f"{folder}/index", width)
    return index.select("doc_id", "start", "n_tokens", "ids_crc32", "path", "offset", "bytes")


def fingerprint_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced version, to see how well they hold."""
    docs = config.read_table(spark, tables_dir, "documents")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return lexicon_fingerprint.compare_with_edits(docs, lexicon_fingerprint.lexicon_band(docs), ranges)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's byte-level BPE ids and of the bytes they decode to."""
    return prefix_bpe.digest_round_trip(config.read_table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names, and where."""
    docs = config.read_table(spark, tables_dir, "documents")
    return license_index.scan_licenses(docs, license_index.LicenseIndex(license_index.document_counts(docs)))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 40 shards of near-equal bytes; copies of a text lie together.

    A document weighs its UTF-8 bytes plus 16 for its record header; a null text has no bytes.
    """
    docs = config.read_table(spark, tables_dir, "documents")
    config.shared_dir(spark)
    slim = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("text_key"),
    ).checkpoint()
    return balanced_shards.assign_shards(slim, "text_key", "doc_id", "size", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's token ids lie in training sequences of 2,048 ids, with their checksums."""
    pieces = sequence_packing.cut_documents(config.read_table(spark, tables_dir, "documents"), SEQUENCE_LENGTH)
    spans = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return sequence_packing.pack_pieces(spans, SEQUENCE_LENGTH).withColumn("offset", F.col("offset").cast("long"))


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight one-byte codes for every embedding, with its squared error and the error summed over its label."""
    coded, codebooks = vector_codes.encode_vectors(config.read_table(spark, tables_dir, "embeddings"))
    totals = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    if totals.count() <= BROADCAST_LABELS:
        totals = F.broadcast(totals)
    components = ",".join(map(str, codebooks.ravel().tolist()))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id",
        F.lower(F.hex("codes")).alias("code"),
        "error",
        "label_error",
        F.sha2(F.lit(components), 256).alias("codebooks_sha256"),
    )


def verify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents' Merkle manifest, put to the test: every row is proven, one in seven after a change of its ``n_chars``.

    Rows whose ``n_chars`` is null stay unchanged.
    """
    docs = config.read_table(spark, tables_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaf = lambda n_chars: merkle_manifest.digest_of(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    # A null id or length changes nothing.
    seen = F.when(changed & F.col("n_chars").isNotNull(), leaf(F.col("n_chars") + 1))
    manifest = merkle_manifest.build_manifest(docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), seen.alias("seen")), "lang", "doc_id", "leaf")
    proven = manifest.proofs().withColumn("folded_root", merkle_manifest.folded(F.coalesce("seen", "leaf"), F.col("steps")))
    root = F.lit(manifest.root).cast("string")
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        root.alias("root"),
        F.sha2(F.array_join(merkle_manifest.siblings(F.col("steps")), ""), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )
