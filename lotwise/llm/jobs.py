"""Corpus jobs over the ``documents``, ``labels``, ``benchmark`` and ``conversations`` tables.

Jobs that train a model hold out a fifth of the documents, selected by ID, and flag them in
``held_out`` for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from lotwise.llm.conversations import repair_conversations
from lotwise.llm.corpus import doc_id, assign_fold
from lotwise.llm.decontamination import find_overlaps
from lotwise.llm.fingerprints import fingerprint_documents
from lotwise.llm.katz import fit_katz_model
from lotwise.llm.language import fit_language_identifier
from lotwise.llm.licenses import scan_licenses
from lotwise.llm.mixing import BLOCK_WORDS, MixPlan, plan_mix
from lotwise.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from lotwise.llm.packing import pack_documents
from lotwise.llm.periodic_runs import collapse_runs
from lotwise.llm.quality import fit_quality_classifier
from lotwise.llm.token_counts import DEFAULT_RANKS, count_by_line
from lotwise.llm.token_files import TokenFileLayout, read_documents, write_token_files
from lotwise.llm.window_cuts import WindowConfig
from lotwise.runtime import new_folder
from lotwise.sources.files import Location

# Minimum score for a document to be classified as high quality.
QUALITY_THRESHOLD = 0.3
TRAINING_TOKENIZER = "word_bpe_49k.json"
TRAINING_LAYOUT = TokenFileLayout(end_id=1)
PACKING_TOKENIZER = "byte_bpe_50k.json"

# All-pairs DuckDB equivalent of near_duplicate_groups. Assumes unique document IDs.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), places AS (
    SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM words
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER t, lead(word, 2) OVER t, lead(word, 3) OVER t,
        lead(word, 4) OVER t
    ) AS shingle
    FROM places WINDOW t AS (PARTITION BY doc_id ORDER BY i) QUALIFY i <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes p ON p.doc_id = a JOIN sizes q ON q.doc_id = b
    WHERE 100 * shared >= 75 * (p.n + q.n - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(
    spark: SparkSession, data_dir: str, examples_per_language: int = 1000
) -> DataFrame:
    """Predict each document's language with a model fit on ``lang`` in the training split."""
    docs = _documents(spark, data_dir)
    identifier = fit_language_identifier(
        docs.filter(~_is_held_out(0)), examples_per_language
    )
    prediction = identifier.predict(spark, col("text"))
    return (
        docs.select(doc_id(), _is_held_out(0), prediction.alias("found"))
        .select("doc_id", "held_out", "found.*")
        .withColumnRenamed("lang", "lang_pred")
    )


def document_licenses(
    spark: SparkSession, data_dir: str, min_dice: float = 0.8
) -> DataFrame:
    """Detect license texts and notices in each document."""
    return scan_licenses(_documents(spark, data_dir), min_dice=min_dice)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document that is independent of paragraph order."""
    return fingerprint_documents(_documents(spark, data_dir))


def document_quality(
    spark: SparkSession, data_dir: str, max_examples: int = 10_000
) -> DataFrame:
    """Score each document's quality from the ``labels`` of its nearest neighbors."""
    docs = _documents(spark, data_dir)
    score = quality_score(
        docs, read_corpus_table(spark, data_dir, "labels"), max_examples
    )
    scored = docs.select(doc_id(), _is_held_out(0), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def line_token_counts(
    spark: SparkSession,
    data_dir: str,
    ranks_file: str = DEFAULT_RANKS,
    rule: str = "last",
) -> DataFrame:
    """Count the tokens on each line of each document."""
    docs = _documents(spark, data_dir)
    counts = count_by_line(docs, ranks_file, rule)
    return counts.drop("name").withColumnRenamed("section_no", "line_no")


def source_mix(
    spark: SparkSession, data_dir: str, seed: int = 0, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    return build_training_mix(_documents(spark, data_dir), seed, block_words).usage()


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 2
) -> DataFrame:
    """Compute each document's log10 probability under a Katz backoff model of the corpus."""
    docs = _documents(spark, data_dir)
    model = fit_katz_model(docs.filter(~_is_held_out(1)), order)
    train_tokens = lit(model.totals.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        _is_held_out(1),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark passage, verbatim or with substituted words."""
    docs = _documents(spark, data_dir)
    return find_overlaps(docs, read_corpus_table(spark, data_dir, "benchmark"))


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.75
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    docs = _documents(spark, data_dir)
    return find_near_duplicates(docs, SimilarityConfig(threshold))


def export_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files, read them back and list each with its checksum."""
    return export_and_list_documents(read_corpus_table(spark, data_dir), out_dir)


def packed_pieces(spark: SparkSession, data_dir: str, length: int = 2048) -> DataFrame:
    """Pack all documents into training sequences, and list each piece with its checksum."""
    window_config = WindowConfig(end_id=TRAINING_LAYOUT.end_id, length=length)
    pieces = pack_documents(
        read_corpus_table(spark, data_dir), PACKING_TOKENIZER, window_config
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def collapsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's runs of repeated words and its text with each run collapsed."""
    return collapse_runs(_documents(spark, data_dir))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost edits that make roles alternate."""
    return repair_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    ).turns()


def quality_score(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> Column:
    """Fit a classifier, excluding held-out labels, and return its quality score for ``text``."""
    classifier = fit_quality_classifier(
        docs, labels.filter(~_is_held_out(0)), max_examples
    )
    return classifier.score(docs.sparkSession, col("text"))


def build_training_mix(
    docs: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS
) -> MixPlan:
    """Plan a mix of 1.5 times the corpus word count, with weights 3:1:2 and at most two epochs."""
    return plan_mix(
        docs, (3, 1, 2), volume=1.5, max_epochs=2, block_words=block_words, seed=seed
    )


def export_and_list_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write token files, by default to a new shared folder, and list the documents in them."""
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "tokens")
    write_token_files(docs, folder, TRAINING_TOKENIZER, TRAINING_LAYOUT)
    return read_documents(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, repartitioning across all cores if in one file with few row groups."""
    docs = read_corpus_table(spark, folder)
    parallelism = spark.sparkContext.defaultParallelism
    location = Location(spark, f"{folder}/documents.parquet")
    if location.is_file() and location.row_groups() <= parallelism / 2:
        return docs.repartition(parallelism, "doc_id")
    return docs


def _is_held_out(fold: int) -> Column:
    """Return whether a document is in the given fold. Documents with a null ID are in no fold."""
    return assign_fold().eqNullSafe(fold).alias("held_out")
