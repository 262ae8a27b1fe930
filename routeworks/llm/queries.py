"""Query entry points, each of which applies one operator to a corpus directory.

The directory contains `documents.parquet` and, for the queries that need them, `labels.parquet`, `benchmark.parquet`
and `embeddings.parquet`. Large outputs are reported as digests, so that two runs can be compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2

from routeworks.functions.relational import aggregate, null_safe_join
from routeworks.llm import (
    byte_bpe,
    decontamination,
    jaccard_join,
    language_id,
    line_dedup,
    nearest_neighbours,
    quality_classifier,
    quality_rules,
    secret_scan,
    source_divergence,
    substring_dedup,
    token_files,
)
from routeworks.llm.documents import (
    DOC_KEY_COLUMNS,
    select_keyed_text,
    configure_corpus_session,
)
from routeworks.llm.lexicon import resolve_tokenizer_path
from routeworks.sources.master import table_path
from routeworks.sources.scratch import new_scratch_path

# Vocabulary files in TOKENIZER_DIR, and the end-of-document token id used in token files.
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

_IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return configure_corpus_session(spark).read.parquet(table_path(data_dir, name))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with two co-trained views and flag whether it is kept."""
    docs = read_corpus_table(spark, data_dir)
    model = quality_classifier.fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    scored = quality_classifier.score_quality(docs, model)
    return scored.select(
        "doc_id", "kept", "quality_score", "content_score", "metadata_score"
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line spans, keeping the first occurrence."""
    return line_dedup.remove_repeated_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the ids are `held_out` from training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir)
    model = language_id.fit_language_model(docs.filter(f"NOT {_IS_HELD_OUT}"))
    predictions = language_id.identify_languages(docs, model)
    return predictions.selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "lang_pred", "score", "family_pred"
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, using an 85% Jaccard similarity threshold on 4-word shingles."""
    components = jaccard_join.jaccard_join(
        read_corpus_table(spark, data_dir), width=4, threshold=0.85
    )
    return components.documents.select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count and the closest item by edit distance."""
    docs = read_corpus_table(spark, data_dir)
    matches = decontamination.find_benchmark_items(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    leaks = aggregate(
        matches,
        DOC_KEY_COLUMNS,
        "count(*) AS items",
        "min(struct(distance, item_id)) AS closest",
    )
    return null_safe_join(
        select_keyed_text(docs).drop("text"), leaks, DOC_KEY_COLUMNS
    ).selectExpr(
        "doc_id",
        "items IS NOT NULL AS contaminated",
        "coalesce(items, 0) AS n_items",
        "closest.item_id AS closest_item",
        "closest.distance AS closest_distance",
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of the pattern matches."""

    def format_spans_sql(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pattern_spans_sql = (
        f"filter(secrets, span -> span.kind IN {secret_scan.PATTERN_KINDS})"
    )
    return secret_scan.find_secrets(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in secret_scan.PATTERN_KINDS
        ),
        f"sha2({format_spans_sql(pattern_spans_sql)}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
        "bigint(size(filter(secrets, span -> span.format IS NOT NULL))) AS n_confirmed",
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that have an exact or near duplicate in an earlier document."""
    deduplicated = substring_dedup.remove_repeated_passages(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id", "size(passages) AS n_passages", "n_removed_chars", "text"
    )


def round_trip_byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.load(resolve_tokenizer_path(BYTE_RANKS_FILE))
    return byte_bpe.encode(read_corpus_table(spark, data_dir), vocabulary).select(
        "doc_id",
        expr("bigint(size(ids)) AS n_tokens"),
        expr("sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256"),
        sha2(byte_bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def round_trip_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files in the checkpoint directory, read them back, and summarise each document."""
    output_dir = new_scratch_path(spark, "token-files")
    token_files.write_token_files(
        read_corpus_table(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        output_dir,
        EOS_TOKEN_ID,
    )
    reloaded = token_files.read_token_files(spark, output_dir)
    return reloaded.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def weigh_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and its quality prediction from rules weighted by estimated accuracy."""
    scored = quality_rules.apply_quality_rules(read_corpus_table(spark, data_dir))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability"
    )


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five approximate nearest neighbours of each embedding whose id is divisible by 50, excluding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours.search(
        nearest_neighbours.build_index(vectors, k=5), vectors.filter("vec_id % 50 = 0")
    )


def audit_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each source's word distribution diverges from others in the same language, and report outliers."""
    return source_divergence.audit_sources(read_corpus_table(spark, data_dir))
