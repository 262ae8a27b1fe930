"""Text quality signals: character, line and word counts computed over each full text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routeworks.llm.words import (
    Words,
    count_per_segment,
    mix64,
    to_byte_buffer,
    shingle_hashes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_BYTES = np.arange(256)
_IS_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
_IS_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_IS_LOWER = (_BYTES >= ord("a")) & (_BYTES <= ord("z"))
# In UTF-8, every character has exactly one byte outside the continuation range.
_IS_CHAR_START = (_BYTES < 0x80) | (_BYTES >= 0xC0)
_IS_LETTER = _IS_UPPER | _IS_LOWER | (_BYTES >= 0x80)

_CHARACTER_CLASSES = {
    "word_chars": _IS_CHAR_START & ~_IS_SPACE,
    "n_symbols": np.isin(_BYTES, list(SYMBOLS)),
    "n_letters": _IS_CHAR_START & _IS_LETTER,
    "n_capitals": _IS_UPPER,
    "n_digits": np.isin(_BYTES, list(b"0123456789")),
    "n_full_stops": _BYTES == ord("."),
    "n_exclamations": _BYTES == ord("!"),
}
_WORD_COUNTS = (
    "n_words",
    "n_repeat_words",
    "n_echo_words",
    "n_short_words",
    "n_bare_words",
)

SIGNAL_NAMES = (*_CHARACTER_CLASSES, "n_lines", "n_dup_lines", *_WORD_COUNTS)


def count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count characters by class. All non-ASCII characters count as letters, and only A-Z count as uppercase."""
    data, bounds = to_byte_buffer(texts)
    histograms = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, bounds[1:-1])]
    )
    return {
        name: histograms[:, byte_mask].sum(axis=1)
        for name, byte_mask in _CHARACTER_CLASSES.items()
    }


def count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count the non-blank lines of each text, and how many duplicate an earlier line of the same text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    is_nonblank = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )
    text_indices = pc.list_parent_indices(line_lists).to_numpy()[is_nonblank]
    line_ids = lines.dictionary_encode().indices.to_numpy()[is_nonblank]
    n_lines = np.bincount(text_indices, minlength=len(texts))
    n_distinct = np.bincount(
        np.unique(text_indices << 32 | line_ids) >> 32, minlength=len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def count_words(words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Count the words of each text, in total and by category.

    - `n_repeat_words`: words in a trigram that occurs at least twice in the text.
    - `n_echo_words`: words equal to the next word.
    - `n_short_words`: words of up to three bytes that start or end with a letter, like most function words.
    - `n_bare_words`: words that neither start nor end with a letter.
    """
    salted_hashes = hashes + mix64(words.owners().astype(np.uint64))
    has_edge_letter = (
        _IS_LETTER[words.data[words.starts]] | _IS_LETTER[words.data[words.ends - 1]]
    )
    masks = {
        "n_repeat_words": _in_repeated_window(words, salted_hashes),
        "n_echo_words": salted_hashes[:-1] == salted_hashes[1:],
        "n_short_words": has_edge_letter & (words.ends - words.starts <= 3),
        "n_bare_words": ~has_edge_letter,
    }
    return {"n_words": words.counts} | {
        name: count_per_segment(mask, words.bounds) for name, mask in masks.items()
    }


def _in_repeated_window(words: Words, salted_hashes: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(words.opens_window(REPEAT_WINDOW))
    window_hashes = shingle_hashes(salted_hashes, REPEAT_WINDOW)[starts]
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    covered = np.zeros(len(salted_hashes), bool)
    covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return covered


def all_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    return (
        count_characters(texts)
        | count_lines(texts)
        | count_words(words, words.hashes())
    )
