"""Training data pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage consumes the previous stage's output. All but the last preserve the input schema, and
all accept an empty DataFrame. No stage truncates or skips very long texts, and none depends on
row order.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotwise.llm import jobs
from lotwise.llm.corpus import WORD_PATTERN
from lotwise.llm.decontamination import drop_contaminated
from lotwise.llm.near_duplicates import drop_near_duplicates
from lotwise.runtime import materialize_phase, spread


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out null or blank documents and those rejected by the quality classifier.

    The threshold is inclusive and duplicates are treated alike. Without labels, drop only blanks.
    """
    score = jobs.quality_score(docs, jobs.read_corpus_table(spark, sf_dir, "labels"))
    return spread(docs, "doc_id").filter(
        col("text").rlike(WORD_PATTERN) & (score >= jobs.QUALITY_THRESHOLD)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate cluster.

    Blank texts form singleton clusters. Ties on id are broken by the text hash.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item by five or more words.

    Null and empty texts never match, and duplicate rows are treated alike.
    """
    return drop_contaminated(docs, jobs.read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to meet each source's target.

    Blank texts are dropped, and duplicate rows count as separate documents. Words that fall in an
    unselected block are removed from their document. Quotient ties are broken by source name.
    """
    return jobs.build_training_mix(docs).apply(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return a listing of the contents."""
    return jobs.export_and_list_documents(docs, folder)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each result is materialized as Parquet in the shared directory and read back by the next stage.
    Token files are written to ``token_dir``, which defaults to a new subdirectory there.
    """
    docs = jobs.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        options = {"folder": token_dir} if stage is write_tokens else {}
        docs = materialize_phase(partial(stage, spark, docs, sf_dir, **options))
    return docs
