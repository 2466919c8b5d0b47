"""Corpus pipeline: quality filter, language filter, near-duplicate removal, sequence packing."""

from pyspark.sql import DataFrame, SparkSession

from insiderlens.llm import stages
from insiderlens.llm.corpus import read_documents
from insiderlens.scratch import keep_table, scratch_tables

STAGES = [
    ("quality_rules", stages.keep_good_quality),
    ("language_id", stages.keep_known_languages),
    ("near_duplicates", stages.keep_one_of_near_duplicates),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in `sf_dir`, materializing each stage's output."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with scratch_tables(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep_table(final_stage(spark, docs, sf_dir))
