"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes (spark, docs, folder), where `folder` is the corpus directory, and fits any model
it needs on the input `docs`. All but the last are filters that preserve the input schema, whatever
its column names. Texts are evaluated without truncation, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from insiderlens.llm.corpus import select_trusted_documents
from insiderlens.llm.language import fit_language_models, identify_language
from insiderlens.llm.minhash import drop_near_duplicates
from insiderlens.llm.packing import pack_pieces
from insiderlens.llm.pieces import chunk_documents
from insiderlens.llm.quality import assess_quality, fit_likelihood_ratios
from insiderlens.llm.tasks import configure_arrow_batch_size

SEQUENCE_TOKENS = 1024


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or dissimilar to the trusted documents."""
    ratios = fit_likelihood_ratios(docs, select_trusted_documents(docs, folder))
    return assess_quality(_wrap_rows(docs), ratios).where("kept").select("row.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labeled in `lang`.

    Labels are optional per document, but with no labels at all, every document is dropped.
    """
    configure_arrow_batch_size(spark)
    identified = identify_language(_wrap_rows(docs), fit_language_models(docs))
    return identified.where(~col("rejected")).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Exact duplicate rows are kept once. Rows with a null id or no words are always kept.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in the 1024-token sequences.

    A null or empty text yields one chunk with only the end token. Duplicate rows are each packed.
    """
    configure_arrow_batch_size(spark)
    return pack_pieces(chunk_documents(docs, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select `text` and the full row as a struct, so added columns cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("row"))
