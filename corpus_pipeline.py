"""From raw documents to token files: quality, near copies, decontamination, mixing, output.

Each stage reads what the one before wrote, so a run can be taken up again at any stage.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crease.llm.contamination import drop_contaminated
from crease.llm.host_quality import keep_quality
from crease.llm.mixing import mixed_rows
from crease.llm.near_copies import keep_first_copies
from crease.llm.texts import stored
from crease.llm.token_files import token_round_trip
from crease.sources.tables import raw_path


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, given how their sources do."""
    return keep_quality(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    return keep_first_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(raw_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target asks for; a document taken twice is two rows."""
    return mixed_rows(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write compressed token files and return every document's place and checksum in them."""
    return token_round_trip(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", quality),
    ("near copies", near_copies),
    ("decontamination", decontaminate),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again by the next stage."""
    docs = spark.read.parquet(raw_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
