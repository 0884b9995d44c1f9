"""From raw documents to token files: the stages of a training corpus, each a step on the last one's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionstats.llm.decontamination import without_contaminated
from regionstats.llm.language import in_a_known_language
from regionstats.llm.mixing import mixed
from regionstats.llm.ngram_join import one_of_each_group
from regionstats.llm.tables import documents, read_table
from regionstats.llm.token_files import token_records
from regionstats.session import Workspace


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text has a language; null texts and those without a letter have none."""
    return in_a_known_language(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies. Rows are judged by their text, also where ids are null or repeated."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark; those without words stay."""
    return without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the weight of their source asks for, at least once, in a new order; a null source is one too."""
    return mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the corpus in the order in which ``docs`` was written; position, size and checksum of each record."""
    return token_records(docs, order=F.struct("_metadata.file_name", "_metadata.row_index"))


STAGES = [
    ("language", keep_languages),
    ("near copies", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; each result is written before the next stage reads it."""
    work = Workspace(spark, "corpus_pipeline")
    out = documents(spark, tables_dir)
    for name, stage in STAGES:
        out = work.save(stage(spark, out, tables_dir), name.replace(" ", "_"))
    return out
