"""Readers for a corpus: a directory with one Parquet file or directory `<table>.parquet` per table.

- `documents` (doc_id, text, lang, source, n_chars)
- `labels` (doc_id, quality, toxic): binary labels (0 or 1) for a subset of the documents
- `embeddings` (vec_id, embedding)
- `conversations` (conv_id, turn, role, text)
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from insiderlens.llm.tasks import configure_arrow_batch_size
from insiderlens.sources.inputs import spread


def read_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read a corpus table. As the entry point for corpus jobs, also set a small Arrow batch size."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents, partitioned across all cores even if the input is one small file."""
    return spread(read_table(spark, corpus_dir, "documents"))


def select_trusted_documents(
    docs: DataFrame, corpus_dir: str, max_trusted: int = 1_000_000
) -> DataFrame:
    """Return (doc_id, text) for the `docs` labeled as high quality in the corpus.

    If there are more than `max_trusted` such labels, those with the lowest id hashes are sampled.
    This limit allows the ids to be broadcast, which avoids shuffling the text.
    """
    high_quality = read_table(docs.sparkSession, corpus_dir, "labels").where(
        col("quality") == 1
    )
    uniform_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    oversampled = high_quality.where(
        uniform_hash * high_quality.count() <= 2 * max_trusted
    )
    trusted_ids = (
        oversampled.select("doc_id").orderBy(uniform_hash, "doc_id").limit(max_trusted)
    )
    return docs.select("doc_id", "text").join(
        broadcast(trusted_ids), "doc_id", "left_semi"
    )
