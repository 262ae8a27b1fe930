"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import batched, combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from routeworks.llm import jaccard_join, queries
from routeworks.llm.segments import Segmentation
from tests.llm.corpus import (
    TextGenerator,
    assert_colliding_columns_preserved,
    make_edge_case_rows,
    table,
    with_colliding_columns,
)
from tests.results import get_physical_plan, collect_sorted


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_clusters(
    texts: dict[int, str], width: int, threshold_pct: int
) -> list[tuple[int, int, int]]:
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(sorted(sets, key=lambda doc_id: len(sets[doc_id])), 2):
        if (
            sets[a]
            and 100 * len(sets[a]) >= threshold_pct * len(sets[b])
            and clusters[a] is not clusters[b]
        ):
            overlap = len(sets[a] & sets[b])
            if 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap):
                merged = clusters[a] | clusters[b]
                clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(sets[doc_id]), min(clusters[doc_id])) for doc_id in texts
    )


def families(generator: TextGenerator) -> dict[int, str]:
    """Generate texts near the similarity threshold: stars, chains, extended texts and variants of an omitted base."""
    vocabulary, texts = generator.words(500), []
    for length in [*range(1, 30), *range(30, 400, 9)]:
        variants = [generator.words(length)]
        for _ in range(generator.randrange(7)):
            parent = generator.choice(variants)
            extended = parent + generator.words(generator.randrange(length // 4 + 2))
            variants.append(
                generator.choice(
                    [
                        extended,
                        generator.edited(
                            parent, generator.randrange(length // 25 + 2), vocabulary
                        ),
                    ]
                )
            )
        texts += variants
    base_words = generator.words(150)
    texts += [
        generator.edited(base_words, generator.choice([1, 2, 2, 3]), vocabulary)
        for _ in range(150)
    ]
    return dict(
        zip(
            generator.sample(range(10**6), len(texts)),
            map(" ".join, texts),
            strict=True,
        )
    )


@given(
    st.integers(1, 5000), st.integers(0, 5000), st.sampled_from([30, 50, 80, 85, 100])
)
def test_size_compatible_sets_share_a_band_with_sufficient_budget(
    size, size_delta, threshold_pct
):
    segmentation = Segmentation(4, Fraction(threshold_pct, 100))
    larger_size = min(size + size_delta, size * 100 // threshold_pct)
    min_overlap = -(-(size + larger_size) * threshold_pct // (100 + threshold_pct))
    band = max(segmentation.budgets(size))
    for budget in (
        segmentation.budgets(size)[band],
        segmentation.budgets(larger_size)[band],
    ):
        assert (
            size + larger_size - 2 * min_overlap
            <= budget
            < segmentation.segment_count(band)
        )


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (1, 60)])
def test_clusters_and_links_match_brute_force_with_small_blocks(
    spark, monkeypatch, width, percent
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 1500)
    texts = families(TextGenerator(percent))
    result = jaccard_join.jaccard_join(
        table(spark, texts.items()), width, percent / 100
    )
    expected = brute_force_clusters(texts, width, percent)
    component_sizes = Counter(component for *_, component in expected)
    assert collect_sorted(
        result.documents,
        "doc_id",
        "n_shingles",
        "component_id",
        "component_size",
        "is_first",
    ) == [
        (doc_id, size, component, component_sizes[component], doc_id == component)
        for doc_id, size, component in expected
    ]
    for doc_id, other_id, overlap, union_size in result.links.collect():
        left = shingles(texts[doc_id], width)
        right = shingles(texts[other_id], width)
        assert (overlap, union_size) == (len(left & right), len(left | right))
        assert percent * union_size <= 100 * overlap < 100 * union_size


def test_templated_pages_are_not_compared_pairwise(spark, monkeypatch):
    text_counts = []
    original_block_pairs = jaccard_join._block_pairs

    def record_text_count(*args):
        pairs_df = original_block_pairs(*args)
        text_counts.append(
            pairs_df.selectExpr("ifnull(sum(size(ours) + size(theirs)), 0)").first()[0]
        )
        return pairs_df

    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 3000)
    monkeypatch.setattr(jaccard_join, "_block_pairs", record_text_count)
    template = TextGenerator(2).words(300)

    def render_page(page_id: int, num_fields: int) -> str:
        field_positions = range(10, 10 + 24 * num_fields, 24)
        return " ".join(
            f"field{page_id}-{i}" if i in field_positions else word
            for i, word in enumerate(template)
        )

    texts = {doc_id: render_page(doc_id, 8 + doc_id % 5) for doc_id in range(400)}
    texts |= {
        400: render_page(7, 9),
        401: render_page(401, 0),
        402: render_page(402, 2),
    }
    result = jaccard_join.jaccard_join(table(spark, texts.items()), 4, 0.85)
    assert collect_sorted(
        result.documents, "doc_id", "n_shingles", "component_id"
    ) == brute_force_clusters(texts, 4, 85)
    assert text_counts[0] < 4 * len(texts)


def test_block_verification_uses_a_separate_physical_plan(spark, monkeypatch):
    plans = []
    original_block_pairs = jaccard_join._block_pairs

    def record_plan(*args):
        plans.append(get_physical_plan(pairs_df := original_block_pairs(*args)))
        return pairs_df

    monkeypatch.setattr(jaccard_join, "_block_pairs", record_plan)
    words = TextGenerator(3).words(100)
    texts = {doc_id: " ".join([*words, f"own{doc_id}"]) for doc_id in range(5)}
    result = jaccard_join.jaccard_join(table(spark, texts.items()), 4, 0.85)
    assert collect_sorted(
        result.documents, "doc_id", "n_shingles", "component_id"
    ) == brute_force_clusters(texts, 4, 85)
    assert plans[0].count("Join") == 2 and "Aggregate" not in plans[0]


def test_link_count_is_linear_in_cluster_size_and_threshold_is_inclusive(spark):
    generator = TextGenerator(5)
    base_words = generator.words(200)
    vocabulary = generator.words(2000)
    near_duplicates = [base_words] * 300 + [
        generator.edited(base_words, 1, vocabulary) for _ in range(1500)
    ]
    numbers = [str(number) for number in range(300)]
    at_threshold = [numbers[:104], numbers[:84]]
    below_threshold = [numbers[150:255], numbers[150:234]]
    texts = [
        *map(" ".join, at_threshold + below_threshold),
        "Only  TWO",
        "only\ntwo",
        "É",
        "é",
        *map(" ".join, near_duplicates),
    ]
    result = jaccard_join.jaccard_join(table(spark, enumerate(texts)))
    components = [
        component
        for _, component in collect_sorted(result.documents, "doc_id", "component_id")
    ]
    assert components == [0, 0, 2, 3, 4, 4, 6, 7] + [8] * 1800
    assert result.links.count() <= 1501


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    result_df = queries.group_similar_documents(spark, sample_dir)
    assert collect_sorted(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_clusters(sample_texts, 4, 85)


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    rows = make_edge_case_rows()
    duplicates = [(50, rows[1][1]), (51, rows[-2][1] + " and more"), (52, ""), (52, "")]
    deduped_rows = jaccard_join.drop_near_duplicates(
        with_colliding_columns(table(spark, rows + duplicates), "picked", "repeated")
    ).collect()
    assert Counter((row.doc_id, row.text) for row in deduped_rows) == Counter(
        {*rows, (52, "")}
    )
    assert_colliding_columns_preserved(deduped_rows)


def test_deduplication_across_trimmed_and_original_texts_matches_brute_force(spark):
    generator = TextGenerator(8)
    texts = families(generator)
    texts |= {
        doc_id + 10**6 * generator.choice([-1, 1]): texts[doc_id]
        for doc_id in generator.sample(sorted(texts), 40)
    }
    lines_by_doc = {
        doc_id: [*map(" ".join, batched(text.split(), 9))]
        for doc_id, text in texts.items()
    }
    originals = {doc_id: "\n".join(lines) for doc_id, lines in lines_by_doc.items()}
    trimmed = {
        doc_id: "\n".join(lines[generator.choice([0, 1, len(lines) // 2]) :] or lines)
        for doc_id, lines in lines_by_doc.items()
    }
    versions = {
        2 * doc_id + offset: text
        for offset, docs in enumerate((trimmed, originals))
        for doc_id, text in docs.items()
    }
    duplicate_ids = {
        version // 2
        for version, _, root in brute_force_clusters(versions, 5, 80)
        if root // 2 != version // 2
    }
    deduped_df = jaccard_join.drop_near_duplicates(
        table(spark, trimmed.items()), originals=table(spark, originals.items())
    )
    assert collect_sorted(deduped_df, "doc_id", "text") == sorted(
        row for row in trimmed.items() if row[0] not in duplicate_ids
    )


def test_text_similar_only_to_its_original_is_not_indexed(spark, monkeypatch):
    indexed_counts = []
    original_index = jaccard_join._index

    def record_indexed_count(candidates_df, segmentation):
        indexed_counts.append(candidates_df.count())
        return original_index(candidates_df, segmentation)

    monkeypatch.setattr(jaccard_join, "_index", record_indexed_count)
    generator = TextGenerator(3)
    trimmed = {doc_id: " ".join(generator.words(400)) for doc_id in range(100)}
    originals = {
        doc_id: f"{text}\nAll rights reserved." for doc_id, text in trimmed.items()
    }
    deduped_df = jaccard_join.drop_near_duplicates(
        table(spark, trimmed.items()), originals=table(spark, originals.items())
    )
    assert deduped_df.count() == len(trimmed)
    assert indexed_counts == [0]


def test_empty_table_produces_no_clusters(spark):
    result = jaccard_join.jaccard_join(table(spark, []))
    assert result.documents.isEmpty() and result.links.isEmpty()
