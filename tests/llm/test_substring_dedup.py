"""Tests for substring deduplication: seed chaining, alignment and passage removal."""

import io
import re
from collections import Counter, defaultdict
from contextlib import redirect_stdout
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from routeworks.llm import excerpts, first_holders, queries, reach, seed_holders
from routeworks.llm.chaining import (
    Aligner,
    Excerpt,
    PassageConfig,
    find_collinear_chains,
)
from routeworks.llm.substring_dedup import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    TextGenerator,
    assert_colliding_columns_preserved,
    levenshtein,
    make_edge_case_rows,
    table,
    with_colliding_columns,
)
from tests.results import collect_sorted


def make_unique_words(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(count)]


def find_best_local_alignment(text: list[str], source: list[str]) -> range:
    """Return the word positions in `text` of the best Smith-Waterman alignment, scoring +1 per word and -5 per edit."""
    best = (0, 0, 0)
    row = [(0, 0)] * (len(source) + 1)
    for end, word in enumerate(text, start=1):
        prev_row, row = row, [(0, end)]
        for pos, source_word in enumerate(source):
            moves = (
                (prev_row[pos], 1 if word == source_word else -4),
                (prev_row[pos + 1], -4),
                (row[pos], -5),
            )
            row.append(
                max(
                    (0, end), *((score + gain, start) for (score, start), gain in moves)
                )
            )
        best = max(best, (*max(row), -end))
    return range(best[1], -best[2])


def capture_explain_output(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def make_near_duplicate_pairs(count: int, words_per_edit: int) -> list[list[str]]:
    """Generate texts containing a 50- to 100-word passage, each followed by a text with an edited copy of it."""
    generator = TextGenerator(words_per_edit)
    texts = []
    for i in range(count):
        passage = make_unique_words(f"p{i}-", generator.randint(50, 100))
        edited = generator.edited(
            passage, len(passage) // words_per_edit, make_unique_words("spare", 99)
        )
        texts += [
            [*generator.words(9), *words, *generator.words(9)]
            for words in (passage, edited)
        ]
    return texts


def get_covered_word_positions(
    spark, texts: list[list[str]], **options
) -> list[set[int]]:
    covered = [set() for _ in texts]
    for row in find_repeated_passages(
        table(spark, enumerate(map(" ".join, texts))), **options
    ).collect():
        word_offset = " ".join(texts[row.doc_id]).count(" ", 0, row.start)
        covered[row.doc_id].update(range(word_offset, word_offset + row.n_words))
    return covered


@given(
    st.sets(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=1, max_size=25),
    st.integers(1, 40),
)
@settings(deadline=None)
def test_first_chain_is_optimal_and_all_chains_are_increasing(anchors, reward):
    best_scores = {}
    for pos, source_pos in sorted(anchors):
        predecessor_scores = (
            score - (pos - x) - (source_pos - y)
            for (x, y), score in best_scores.items()
            if x < pos and y < source_pos
        )
        best_scores[pos, source_pos] = reward + max([0, *predecessor_scores])
    chains = list(find_collinear_chains(list(anchors), reward))
    assert reward * len(chains[0]) - sum(chains[0][-1]) + sum(chains[0][0]) == max(
        best_scores.values()
    )
    assert sorted(sum(chains, [])) == sorted(anchors)
    assert all(
        a[0] < b[0] and a[1] < b[1]
        for chain in chains
        for a, b in zip(chain, chain[1:])
    )


def test_rejects_config_that_could_miss_passages():
    with pytest.raises(ValueError, match="between two seeds"):
        PassageConfig(min_words=20)


def test_removes_verbatim_edited_interrupted_and_swapped_passages(spark):
    first = make_unique_words("é", 120)
    second = make_unique_words("b", 70)
    edited = [*first[:3], "x", *first[4:40], *first[42:80], "y", "z", *first[80:]]
    unique_words = make_unique_words("own", 40)
    texts = [
        ["😀", *first, *second, "end"],
        ["😀😀", "ü", *first[10:60], "after"],
        ["before", *first[10:59], "after"],
        ["before", *edited, "after"],
        [*first[:60], *unique_words, *first[60:]],
        [*second, "between", *first],
        [*make_unique_words("twice", 60), *make_unique_words("twice", 60)],
    ]
    deduped = (
        remove_repeated_passages(table(spark, enumerate(map(" ".join, texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text.split() for row in deduped] == [
        texts[0],
        ["😀😀", "ü", "after"],
        texts[2],
        ["before", *edited[:4], "after"],
        unique_words,
        ["between"],
        texts[6],
    ]
    assert all(len(row.text) + row.n_removed_chars == row.n_chars for row in deduped)
    assert [
        (passage.source_id, passage.n_words, passage.edits)
        for passage in deduped[3].passages
    ] == [(0, 116, 4)]


def test_short_edited_passages_cover_reference_alignment(spark):
    texts = make_near_duplicate_pairs(120, words_per_edit=10)
    covered = get_covered_word_positions(spark, texts)
    best_spans = {
        doc_id: find_best_local_alignment(texts[doc_id], texts[doc_id - 1])
        for doc_id in range(1, len(texts), 2)
    }
    expected_ids = [doc_id for doc_id, span in best_spans.items() if len(span) >= 50]
    assert len(expected_ids) > 80 and not any(covered[::2])
    assert [
        doc_id
        for doc_id in expected_ids
        if not covered[doc_id].issuperset(best_spans[doc_id])
    ] == []


def test_finds_passage_whose_parts_first_appear_in_other_documents(spark):
    passage = make_unique_words("é😀", 50)
    padding = make_unique_words("pad", 30)
    texts = [
        passage[:49] + padding,
        padding + passage[1:],
        passage,
        ["before", *passage, "after"],
    ]
    texts += [["la"] * 30 + padding, ["la"] * 50, ["before", *["la"] * 5000, "after"]]
    deduped = (
        remove_repeated_passages(table(spark, enumerate(map(" ".join, texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text.split() for row in deduped] == [
        *texts[:3],
        ["before", "after"],
        *texts[4:6],
        ["before", "after"],
    ]
    assert [
        (match.source_id, match.n_words, match.edits) for match in deduped[3].passages
    ] == [(2, 50, 0)]
    assert {match.source_id for match in deduped[6].passages} == {5} and len(
        deduped[6].passages
    ) <= 2 * 5000 / 50

    passage = make_unique_words("é😀", 60)
    edited = [*passage[:30], "changed", *passage[31:]]
    texts = [
        passage[:49] + padding,
        padding + passage[11:],
        passage,
        ["before", *edited, "after"],
    ]
    deduped = (
        remove_repeated_passages(table(spark, enumerate(map(" ".join, texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text.split() for row in deduped] == [*texts[:3], ["before", "after"]]
    assert [
        (match.source_id, match.n_words, match.edits) for match in deduped[3].passages
    ] == [(2, 60, 1)]


def test_finds_edited_passage_whose_only_seeds_are_in_boilerplate(spark):
    boilerplate = make_unique_words("line", 10)
    sources = [
        [
            *make_unique_words(f"a{i}-", 28),
            *boilerplate,
            *make_unique_words(f"b{i}-", 28),
        ]
        for i in range(60)
    ]
    edit_positions = {*range(6, 28, 7), *range(38, 66, 7)}
    copies = [
        ["changed" if pos in edit_positions else word for pos, word in enumerate(words)]
        for words in sources
    ]
    assert (
        get_covered_word_positions(spark, sources + copies, block_rows=16)
        == [set()] * 60 + [set(range(66))] * 60
    )


def replace_every_nth_word(step: int, words: list[str]) -> list[str]:
    return [
        "changed" if pos % step == step - 1 else word for pos, word in enumerate(words)
    ]


def test_extends_alignment_whose_score_only_improves_far_from_seed(spark):
    texts = []
    for case, (plateau_length, decoy_length) in enumerate(
        [(110, 0), (110, 10), (900, 10), (900, 600)]
    ):
        prefix, middle, suffix = (
            make_unique_words(f"{case}{label}", size)
            for label, size in zip("abc", (10, plateau_length, 290))
        )
        texts += [
            prefix[:decoy_length] + make_unique_words(f"{case}d", 60),
            (prefix + middle)[:decoy_length] + make_unique_words(f"{case}e", 60),
        ]
        texts += [
            prefix + middle + suffix,
            prefix
            + replace_every_nth_word(5, middle)
            + replace_every_nth_word(8, suffix),
        ]
    assert get_covered_word_positions(spark, texts)[3::4] == [
        set(range(size)) for size in (407, 407, 1197, 1197)
    ]


def test_covers_every_seed_that_extends_to_a_passage_in_any_earlier_document(
    spark, monkeypatch
):
    monkeypatch.setattr(excerpts, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(first_holders, "BUCKET_ENTRIES", 2000)
    generator = TextGenerator(4)
    lines = [make_unique_words(f"line{i}-", 9 + 4 * i) for i in range(6)]
    texts = [
        generator.words(45) + generator.choice(lines) + generator.words(45)
        for _ in range(40)
    ]
    for _ in range(140):
        original, step = generator.choice(texts), generator.choice([4, 5, 6, 7, 8, 12])
        edited = [
            old if old.startswith("line") else new
            for old, new in zip(original, replace_every_nth_word(step, original))
        ]
        trimmed = edited[
            generator.randrange(30) : len(edited) - generator.randrange(30)
        ]
        texts.append(
            generator.words(15)
            + generator.edited(trimmed, generator.randrange(3), generator.words(9))
            + generator.words(15)
        )
    covered = get_covered_word_positions(spark, texts, block_rows=8)

    seed_index = defaultdict(list)
    later_source_matches = 0
    for doc_id, words in enumerate(texts):
        seeds = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
        positions_by_source = defaultdict(list)
        for pos, seed in enumerate(seeds):
            for source_id, source_pos in seed_index[seed]:
                positions_by_source[source_id].append(pos)
                if not covered[doc_id].issuperset(range(pos, pos + 8)):
                    aligner = Aligner(
                        Excerpt(np.array(words)),
                        Excerpt(np.array(texts[source_id])),
                        PassageConfig(),
                    )
                    assert not aligner.passage((pos, source_pos), (pos, source_pos))
        for source_id, positions in positions_by_source.items():
            span = (
                find_best_local_alignment(words, texts[source_id])
                if len(set(words) & set(texts[source_id])) > 25
                else range(0)
            )
            aligned_positions = [
                pos
                for pos in positions
                if len(span) >= 50 and span.start <= pos <= span.stop - 8
            ]
            assert all(
                covered[doc_id].issuperset(range(pos, pos + 8))
                for pos in aligned_positions
            )
            later_source_matches += bool(aligned_positions) and all(
                seed_index[seeds[pos]][0][0] != source_id for pos in aligned_positions
            )
        for pos, seed in enumerate(seeds):
            seed_index[seed].append((doc_id, pos))
    assert later_source_matches > 15


@given(st.randoms(), st.sampled_from([3, 4, 5, 6, 8]), st.sampled_from([2, 4]))
@settings(deadline=None, max_examples=150)
def test_ngram_filter_has_no_false_negatives(rng, step, ngram_size):
    generator = TextGenerator(rng.random())
    flanks = [generator.choices(range(50), k=generator.randrange(60)) for _ in range(2)]
    edited = [
        generator.edited(flank, len(flank) // step, list(range(50))) for flank in flanks
    ]
    source, text = (
        [*left, *range(100, 108), *right] for left, right in (flanks, edited)
    )
    anchor = len(edited[0]), len(flanks[0])
    ngrams = {
        tuple(source[pos : pos + ngram_size])
        for pos in range(len(source) - ngram_size + 1)
    }
    match_mask = np.array(
        [tuple(text[pos : pos + ngram_size]) in ngrams for pos in range(len(text))]
    )
    if passage := Aligner(
        Excerpt(np.array(text)), Excerpt(np.array(source)), PassageConfig()
    ).passage(anchor, anchor):
        strictest_config = PassageConfig(min_words=passage.end - passage.start)
        seed_span = np.array([[anchor[0]], [anchor[0] + 8]])
        text_span = np.array([[0], [len(text)]])
        assert reach.may_reach_passage_length(
            match_mask, ngram_size, seed_span, text_span, 1000, strictest_config
        ).all()


@pytest.mark.parametrize(
    ("length", "source_length"), [(70, 45), (45, 70), (400, 20), (49, 49)]
)
def test_skips_alignment_for_repeated_word_runs_below_min_length(
    monkeypatch, length, source_length
):
    extend_calls = []
    original_extend = Aligner._extend
    monkeypatch.setattr(
        Aligner,
        "_extend",
        lambda *args: extend_calls.append(args) or original_extend(*args),
    )
    text = np.array([*range(100, 200), *[1] * length, *range(200, 300)])
    source = np.array([*range(300, 400), *[1] * source_length, *range(400, 500)])
    aligner = Aligner(
        Excerpt(text[:400], goes_on=len(text) > 400), Excerpt(source), PassageConfig()
    )
    assert (
        aligner.passages((100, 100 + min(length, 70), 100, 100 + source_length)) == []
    )
    assert not aligner.cut_short and not extend_calls


@pytest.mark.parametrize(
    ("middle", "source_middle"),
    [
        ([*[1] * 45, 7, 8, 9, 2, 6, 3], [*[1] * 45, 3, 4, 5, 2]),
        ([*[1] * 15, *[2] * 45], [*[1] * 45, *[2] * 15]),
    ],
    ids=["stray shared words", "too few words in common"],
)
def test_prunes_repeats_that_cannot_form_a_passage_before_seed_extension(
    middle, source_middle
):
    text = np.array([*range(100, 200), *middle, *range(200, 300)])
    source = np.array([*range(300, 400), *source_middle, *range(400, 500)])
    bounded, unbounded = (
        Aligner(Excerpt(text), Excerpt(source), PassageConfig()) for _ in range(2)
    )
    ends = 100 + middle.count(1), 100 + source_middle.count(1)
    assert not bounded.may_align(100, ends[0], 100, ends[1])
    anchors = [
        (pos, source_pos)
        for pos in range(100, ends[0] - 7)
        for source_pos in range(100, ends[1] - 7)
    ]
    assert not any(unbounded.passage(anchor, anchor) for anchor in anchors)


@given(
    st.integers(0, 2**32),
    st.sampled_from([2, 3, 8, 40]),
    st.sampled_from([3, 12, 70]),
    st.sampled_from([3, 5]),
)
@settings(deadline=None, max_examples=300)
def test_bounded_alignment_matches_unbounded_alignment(
    seed, vocab_size, max_run_length, words_per_edit
):
    generator = TextGenerator(seed)
    config = PassageConfig(words_per_edit=words_per_edit)

    def make_word_runs() -> list[int]:
        return sum(
            (
                [generator.randrange(vocab_size)] * generator.randint(1, max_run_length)
                for _ in range(12)
            ),
            [],
        )

    flanks = make_word_runs(), make_word_runs()
    source_flanks = [
        (
            generator.edited(flank, len(flank) // 9, list(range(90)))
            if generator.random() < 0.5
            else make_word_runs()
        )
        for flank in flanks
    ]
    excerpt_pair, span_bounds = [], []
    for left, right in (flanks, source_flanks):
        words = np.array([*left, *[0] * (length := generator.randint(8, 60)), *right])
        excerpt_pair.append(
            Excerpt(words, generator.randrange(2), generator.random() < 0.5)
        )
        span_bounds += [len(left), len(left) + length]
    bounded = Aligner(*excerpt_pair, config)
    unbounded = Aligner(*excerpt_pair, config)
    is_candidate = bounded.may_align(*span_bounds)
    for _ in range(10):
        anchor = generator.randint(
            span_bounds[0], span_bounds[1] - 8
        ), generator.randint(span_bounds[2], span_bounds[3] - 8)
        assert unbounded.passage(anchor, anchor) == (
            bounded.passage(anchor, anchor) if is_candidate else None
        )
        assert unbounded.cut_short == bounded.cut_short


def test_boilerplate_avoids_exhaustive_comparison_and_shuffles_only_excerpts(
    spark, monkeypatch
):
    unresolved_counts, shuffled_word_counts = [], []
    original_compare_all = seed_holders._compare_all
    original_with_both_excerpts = excerpts._with_both_excerpts

    def measure_excerpts(*args):
        pairs_df = original_with_both_excerpts(*args)
        shuffled_word_counts.append(
            pairs_df.selectExpr(
                "ifnull(sum(length(ours.words) + length(theirs.words)), 0) div 4"
            ).first()[0]
        )
        return pairs_df

    monkeypatch.setattr(excerpts, "_with_both_excerpts", measure_excerpts)
    monkeypatch.setattr(
        seed_holders,
        "_compare_all",
        lambda *args: unresolved_counts.append(args[0].count())
        or original_compare_all(*args),
    )
    generator = TextGenerator(6)
    line = make_unique_words("line", 10)
    passage = make_unique_words("passage", 60)
    texts = [generator.words(200) + line + generator.words(200) for _ in range(600)]
    long_text = sum((words[50:60] + generator.words(300) for words in texts), [])
    texts += [
        long_text,
        passage[:49] + generator.words(9),
        generator.words(9) + passage[11:],
    ]
    texts += [[f"own{i}", *passage] for i in range(300)]
    checkpoints_before = set(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("corpus-*")
    )
    assert (
        get_covered_word_positions(spark, texts, block_rows=64)
        == [set()] * 604 + [set(range(1, 61))] * 299
    )
    assert unresolved_counts[0] <= 2 and sum(shuffled_word_counts) < 2 * sum(
        map(len, texts)
    )
    assert (
        len(
            set(Path(spark.conf.get("spark.checkpoint.dir")).glob("corpus-*"))
            - checkpoints_before
        )
        == 1
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_excerpt_lookup_shuffles_only_requested_documents(spark):
    corpus_df = spark.range(5000).selectExpr(
        "id AS doc", "3L AS n_words", "binary('aaaabbbbcccc') AS words"
    )
    requests_df = spark.range(0, 5000, 100).selectExpr(
        "id AS doc", "1L AS start", "2L AS end"
    )
    excerpts_df = excerpts.with_excerpts(requests_df, corpus_df, 0)
    assert sorted((row.doc, row.excerpt.words) for row in excerpts_df.collect()) == [
        (doc, b"bbbb") for doc in range(0, 5000, 100)
    ]
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+)",
        capture_explain_output(excerpts_df),
    )
    assert shuffle_row_counts and max(map(float, shuffle_row_counts)) < 100


def test_passages_cover_every_verbatim_repeat_in_concatenated_fragments(spark):
    generator = TextGenerator(7)
    fragments = [
        make_unique_words(f"patch{i}-", generator.randrange(9, 45)) for i in range(8)
    ]
    fragments += [["la"] * 17, ["tic", "tac"] * 11]
    texts = [
        sum(generator.choices(fragments, k=generator.randrange(1, 9)), [])
        for _ in range(300)
    ]
    covered = set()
    for row in find_repeated_passages(
        table(spark, enumerate(map(" ".join, texts)))
    ).collect():
        word_offset = " ".join(texts[row.doc_id]).count(" ", 0, row.start)
        covered |= {
            (row.doc_id, pos) for pos in range(word_offset, word_offset + row.n_words)
        }
        assert row.source_id < row.doc_id and row.n_words >= max(50, 5 * row.edits)

    first_doc_by_ngram, repeated = {}, set()
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(words[start : start + 50]), doc_id)
                < doc_id
            ):
                repeated |= {(doc_id, pos) for pos in range(start, start + 50)}
    assert repeated and not repeated - covered


@pytest.mark.usefixtures("as_on_a_cluster")
def test_frequent_passage_is_aligned_once_per_document(spark):
    generator = TextGenerator(8)
    passage = generator.words(150)
    replacement_words = generator.words(300)
    middles = (
        [] if doc_id % 3 else generator.edited(passage, doc_id % 8, replacement_words)
        for doc_id in range(450)
    )
    texts = [
        " ".join(generator.words(60) + next(middles) + generator.words(9))
        for _ in range(450)
    ]
    matches = find_repeated_passages(table(spark, enumerate(texts))).collect()
    first_doc_matches = [row for row in matches if row.source_id == 0]
    assert sorted(row.doc_id for row in first_doc_matches) == list(range(3, 450, 3))
    assert all(row.n_words > 130 for row in first_doc_matches) and len(
        matches
    ) < 2 * len(first_doc_matches)
    for row in matches[::5]:
        matched_text = texts[row.doc_id][row.start : row.end]
        source_text = texts[row.source_id][row.source_start : row.source_end]
        assert (
            levenshtein(matched_text.split(), source_text.split())
            <= row.edits
            <= row.n_words / 5
            == len(matched_text.split()) / 5
        )


def test_query_removes_all_50_grams_seen_in_earlier_documents(
    spark, sample_dir, sample_texts
):
    def hash_ngrams(text: str, length: int) -> set[int]:
        words = text.split()
        return {
            hash(tuple(words[start : start + length]))
            for start in range(len(words) - length + 1)
        }

    rows = sorted(queries.deduplicate_passages(spark, sample_dir).collect())
    assert [row.doc_id for row in rows] == list(sample_texts) and any(
        row.n_passages for row in rows
    )
    seen_long_ngrams, seen_short_ngrams = set(), set()
    for row in rows:
        original = sample_texts[row.doc_id]
        assert not hash_ngrams(row.text, 50) & seen_long_ngrams
        assert row.text == original or hash_ngrams(original, 20) & seen_short_ngrams
        seen_long_ngrams |= hash_ngrams(original, 50)
        seen_short_ngrams |= hash_ngrams(original, 20)


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    copies = [
        (0, rows[1][1]),
        (9, rows[-2][1]),
        (9, rows[-2][1]),
        (10, "again " * 50_000),
        (11, "again " * 50_000),
    ]
    deduped = remove_repeated_passages(
        with_colliding_columns(table(spark, rows + copies), "passages", "cut", "spans")
    ).collect()
    expected_copies = [(0, ""), (9, ""), (9, ""), copies[3], (11, " ")]
    assert Counter((row.doc_id, row.text) for row in deduped) == Counter(
        rows + expected_copies
    )
    assert {row.cut for row in deduped} == {"mine"}
    assert_colliding_columns_preserved(deduped)
    assert collect_sorted(remove_repeated_passages(table(spark, []))) == []
