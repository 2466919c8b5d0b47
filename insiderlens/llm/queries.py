"""Queries that each run one operator on a full corpus table, as `query(spark, corpus_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from insiderlens.llm.corpus import read_documents, read_table, select_trusted_documents
from insiderlens.llm.cross_entropy import cross_entropy_difference
from insiderlens.llm.embedding_duplicates import embedding_duplicates
from insiderlens.llm.language import fit_language_models, identify_language
from insiderlens.llm.matrices import read_segments, write_matrices
from insiderlens.llm.mentions import IDENTIFIER_FORMATS
from insiderlens.llm.minhash import MinHash, near_duplicates
from insiderlens.llm.packing import pack_pieces
from insiderlens.llm.personal_data import find_personal_data
from insiderlens.llm.pieces import Vocabulary, chunk_documents
from insiderlens.llm.quality import assess_quality, fit_likelihood_ratios
from insiderlens.llm.sentence_pieces import SentencePieces
from insiderlens.llm.sharding import assign_shards
from insiderlens.llm.stages import SEQUENCE_TOKENS
from insiderlens.llm.token_alignment import align_tokenizers
from insiderlens.scratch import new_scratch_path

NUM_SHARDS = 24

# Bytes used by a stored document's id, in addition to its text.
_ID_BYTES = 8


def duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate documents (80% bigram overlap) and pick one to keep per cluster."""
    return near_duplicates(
        read_documents(spark, corpus_dir), MinHash(shingle_words=2)
    ).drop("n_rows")


def sentence_piece_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    round_trip = SentencePieces(spark).round_trip("text").alias("coded")
    return (
        read_documents(spark, corpus_dir)
        .select("doc_id", "text", round_trip)
        .select(
            "doc_id",
            array_size("coded.ids").cast("long").alias("n_ids"),
            "coded.ids",
            col("coded.decoded").eqNullSafe(col("text")).alias("round_trips"),
        )
    )


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return quality metrics and flags per document, using those labelled good as trusted text."""
    docs_df = read_documents(spark, corpus_dir).select("doc_id", "text")
    assessed_df = assess_quality(
        docs_df,
        fit_likelihood_ratios(docs_df, select_trusted_documents(docs_df, corpus_dir)),
    )
    return assessed_df.select(*assessed_df.drop("text", "score").columns, "score")


def token_matrices(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all documents to shared scratch storage as token id matrices and list the segments."""
    matrices = write_matrices(
        read_documents(spark, corpus_dir), new_scratch_path(spark)
    )
    checksums = {f"{name}_crc32": crc32(name) for name in ("ids", "positions")}
    return read_segments(matrices).withColumns(checksums).drop("ids", "positions")


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs_df = read_documents(spark, corpus_dir).select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    predictions_df = identify_language(
        docs_df, fit_language_models(docs_df.where(~col("held_out")))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "rejected", "cross_entropy"
    )


def duplicate_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster embeddings at a cosine similarity of 0.9 and pick one to keep per cluster."""
    return embedding_duplicates(read_table(spark, corpus_dir, "embeddings"))


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and checksum."""
    vocabulary = Vocabulary(end_id=2, dtype="<u4", match_specials=True)
    chunks_df = chunk_documents(
        read_documents(spark, corpus_dir), SEQUENCE_TOKENS, vocabulary
    )
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign 24 size-balanced shards by length, source and language, co-locating equal texts."""
    text = coalesce("text", lit(""))
    dimensions = ["n_chars", "source", "lang"]
    docs_df = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        *dimensions,
        (octet_length(text).cast("long") + _ID_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    return assign_shards(
        docs_df, dimensions, shards=NUM_SHARDS, group_column="text_hash"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def target_domain_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, with good, non-toxic ones as the target."""
    target_df = read_table(spark, corpus_dir, "labels").where(
        "quality = 1 AND toxic = 0"
    )
    return cross_entropy_difference(read_documents(spark, corpus_dir), target_df)


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the known-format spans."""

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            kind = when(span["learned"], "learned").otherwise(span["kind"])
            return concat_ws(":", kind, span["start"], span["end"])

        return array_join(transform(spans, format_span), ",")

    def count_matches(values: Column, target: object) -> Column:
        return size(F.filter(values, lambda value: value == target)).cast("long")

    known_spans = F.filter("spans", lambda span: ~span["learned"])
    return find_personal_data(read_documents(spark, corpus_dir)).documents.select(
        "doc_id",
        *[
            count_matches(known_spans["kind"], kind).alias(f"n_{kind}")
            for kind in IDENTIFIER_FORMATS
        ],
        sha2(format_spans(known_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_matches(col("spans.learned"), True).alias("n_learned"),
    )


def tokenizer_alignment(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Align each document's tokens across two vocabularies and hash the alignment groups."""

    def hash_groups(groups: Column) -> Column:
        return when(groups == "", "").otherwise(sha2(groups, 256))

    alignment = align_tokenizers(
        read_documents(spark, corpus_dir), condense=hash_groups
    )
    return alignment.documents.withColumnRenamed("groups", "groups_sha256")
