"""From raw documents to token ids, in stages that each read what the last one kept.

Every stage is a function of a session, the documents so far and the folder with
the raw tables (labels, benchmark items). All but the last return documents with
their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowsmith.llm import byte_bpe, contamination, line_dedup, near_duplicates, quality
from rowsmith.llm.stored import stored

STAGES = [
    ("quality classifier", quality.keep_good),
    ("line dedup", line_dedup.keep_new_lines),
    ("near dedup", near_duplicates.keep_first_of_class),
    ("benchmark decontamination", contamination.drop_contaminated),
    ("byte-level BPE", byte_bpe.tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents; each result is written once and read by the next stage."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir))
    return docs
