"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate, tokenize.

Each stage takes the session, the previous stage's output, and the corpus directory containing the `labels` and
`benchmark` tables. All but the last return `COLUMNS`, the columns of `documents`. See `routeworks.llm.documents`
for the handling of null, empty and very long texts, duplicate rows, null ids, extra columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2, size

from routeworks.llm import (
    byte_bpe,
    decontamination,
    jaccard_join,
    line_dedup,
    quality_classifier,
)
from routeworks.llm.documents import configure_corpus_session, save_step
from routeworks.llm.lexicon import resolve_tokenizer_path
from routeworks.llm.queries import BYTE_RANKS_FILE, read_corpus_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the co-trained quality classifier. Keep all rows if either class has no labels."""
    model = quality_classifier.fit_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return quality_classifier.score_quality(docs, model).filter("kept").select(*COLUMNS)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans and update `n_chars`. Drop documents that become blank as a result."""
    configure_corpus_session(spark)
    deduped_df = line_dedup.remove_repeated_lines(docs).filter(
        r"n_removed_lines = 0 OR text RLIKE '\\S'"
    )
    return deduped_df.withColumn(
        "n_chars", expr("IF(n_removed_lines = 0, n_chars, length(text))")
    ).select(*COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row of the earliest document in each group.

    Near duplicates are matched at a Jaccard threshold of 0.8 on 5-word shingles. Both current and original texts
    are compared, because line deduplication can hide a near duplicate.
    """
    originals = read_corpus_table(spark, sf_dir)
    return jaccard_join.drop_near_duplicates(
        docs.select(*COLUMNS), width=5, threshold=0.8, originals=originals
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, allowing up to one edit per ten characters."""
    return decontamination.drop_contaminated(
        docs.select(*COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token `ids`, token count and SHA-256 of the decoded bytes. Null text yields no ids."""
    configure_corpus_session(spark)
    vocabulary = byte_bpe.Vocabulary.load(resolve_tokenizer_path(BYTE_RANKS_FILE))
    return byte_bpe.encode(docs, vocabulary).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "decoded_sha256": sha2(byte_bpe.decode("ids", vocabulary), 256),
        }
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to the checkpoint directory and reading it back."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = save_step(stage(spark, docs, sf_dir))
    return docs
