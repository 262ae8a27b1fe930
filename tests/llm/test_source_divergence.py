"""Tests for the source divergence audit, checked against brute-force sums over all terms."""

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from routeworks.llm import queries, source_divergence
from routeworks.llm.source_divergence import BlockingConfig, audit_sources
from tests.llm.corpus import TextGenerator, make_edge_case_rows, with_colliding_columns
from tests.results import collect_sorted


def documents(spark, rows):
    return spark.createDataFrame(
        list(rows), "lang string, source string, text string"
    ).coalesce(2)


def brute_force_divergence(rows, top_terms: int = 200) -> list[tuple]:
    counts_by_lang = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(
            rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        counts_by_lang[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_smoothed_freqs(
        term_counts: Counter, vocabulary: list[bytes]
    ) -> dict[bytes, int]:
        total = sum(term_counts[term] for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + 1) // (total + len(vocabulary))
            for term in vocabulary
        }

    results = []
    for lang, counts_by_source in counts_by_lang.items():
        vocabulary = [
            term for term, n_documents in doc_freqs[lang].items() if n_documents >= 3
        ]
        lang_freqs = compute_smoothed_freqs(
            sum(counts_by_source.values(), Counter()), vocabulary
        )
        source_freqs = {
            source: compute_smoothed_freqs(term_counts, vocabulary)
            for source, term_counts in counts_by_source.items()
        }
        for source, p in source_freqs.items():
            other_sources = (
                (other.encode(), q)
                for other, q in source_freqs.items()
                if other != source
            )
            pair_divergences = {
                other: sum((p[term] - q[term]) ** 2 // q[term] for term in vocabulary)
                for other, q in other_sources
            }
            overrepresented_terms = (
                term
                for term in vocabulary
                if counts_by_source[source][term] and p[term] > lang_freqs[term]
            )
            terms = {
                term: (p[term] - lang_freqs[term]) ** 2 // lang_freqs[term]
                for term in overrepresented_terms
            }
            for part, values, limit in (
                ("pair", pair_divergences, None),
                ("term", terms, top_terms),
            ):
                ranked = enumerate(
                    sorted(values.items(), key=lambda item: (-item[1], item[0]))[
                        :limit
                    ],
                    start=1,
                )
                results += [
                    (lang, source, part, item.decode(), value, rank)
                    for rank, (item, value) in ranked
                ]
    return sorted(results)


def test_divergence_matches_hand_computed_values(spark):
    rows = [("en", "a", "X x, y"), ("en", "a", "x-y"), ("en", "b", "y1y_x rare")]
    # Smoothed frequencies of x and y: 4/7 and 3/7 in source a, 2/5 and 3/5 in source b, 1/2 each across the language.
    assert collect_sorted(audit_sources(documents(spark, rows))) == [
        (
            "en",
            "a",
            "pair",
            "b",
            171428571**2 // 400000001 + 171428572**2 // 600000001,
            1,
        ),
        ("en", "a", "term", "x", 71428571**2 // 500000001, 1),
        (
            "en",
            "b",
            "pair",
            "a",
            171428571**2 // 571428572 + 171428572**2 // 428571429,
            1,
        ),
        ("en", "b", "term", "y", 100000000**2 // 500000001, 1),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "blocking",
    [BlockingConfig(terms=300, sources=4), BlockingConfig(terms=2000, sources=1)],
)
def test_divergence_is_exact_regardless_of_block_size(spark, monkeypatch, blocking):
    monkeypatch.setattr(source_divergence, "_STRIP_COLUMNS", 16)
    generator = TextGenerator(13)
    languages = generator.choices(["en", "fr"], k=300)
    rows = [
        (
            lang,
            f"s{max(generator.randrange(-5, 11), 0)}",
            generator.prose(generator.randrange(150), lang),
        )
        for lang in languages
    ]
    assert collect_sorted(
        audit_sources(documents(spark, rows), top_terms=7, blocking=blocking)
    ) == brute_force_divergence(rows, 7)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, ("", None, "web")[index % 3], text)
        for index, (_, text) in enumerate(make_edge_case_rows())
    ]
    rows += [
        ("", "silent", None),
        ("none kept", "a", "one"),
        ("none kept", "b", "two"),
        ("alone", "a", "x"),
    ]
    rows += [("ties", "a", "É é ￿ 😀 z")] * 3 + [
        ("ties", source, "other") for source in ("😀", "￿", "b")
    ]
    docs = with_colliding_columns(
        documents(spark, rows), "term", "count", "share", "rank"
    )
    assert collect_sorted(audit_sources(docs)) == brute_force_divergence(rows)
    assert audit_sources(documents(spark, [])).isEmpty()


def test_smoothed_frequency_is_exact_for_counts_above_ten_billion(spark):
    count, total = 7 * 10**13 + 1, 9 * 10**14
    counts_df = spark.sql(f"SELECT {count} AS count, {total} AS total, 5 AS n_terms")
    assert counts_df.selectExpr(
        source_divergence._smoothed_frequency_sql("count", "total")
    ).first()[0] == 1 + 10**9 * (count + 1) // (total + 5)


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    columns = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["lang", "source", "text"]
    ).to_pydict()
    result = queries.audit_source_divergence(spark, sample_dir)
    assert result.dtypes[2:] == [
        ("part", "string"),
        ("item", "string"),
        ("value", "bigint"),
        ("rank", "int"),
    ]
    assert collect_sorted(result) == brute_force_divergence(zip(*columns.values()))
