"""From raw documents to a training mix, in five stages.

Each stage reads what the one before it kept.  The first four return documents;
the last returns how much of each document the mix takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakekit.llm.decontamination import remove_contaminated
from lakekit.llm.ngram_join import drop_near_copies
from lakekit.llm.quality_model import keep_good
from lakekit.llm.source_mix import mixed_documents
from lakekit.llm.stages import written
from lakekit.llm.suffix_dedup import drop_earlier_passages
from lakekit.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are neither of low quality nor toxic, as learned from ``labels``."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return drop_near_copies(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 bytes and more that an earlier document has."""
    return drop_earlier_passages(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a notable share of benchmark text."""
    return remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Decide how many words the mix takes from each document."""
    return mixed_documents(docs)


STAGES = [
    ("quality", quality),
    ("near_copies", near_copies),
    ("repeated_passages", repeated_passages),
    ("benchmark_passages", benchmark_passages),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to shared storage before the next one starts."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
