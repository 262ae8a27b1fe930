"""Batch tokenization with the tokenizers library, caching token ids per word when the tokenizer allows it."""

import json
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache, cached_property
from string import punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from routeworks.llm.documents import Columns
from routeworks.llm.lexicon import Codebook, Lexicon
from routeworks.llm.words import Words, to_binary_array, offsets_from_counts

_WHITESPACE_TEST_TEXT = " Two  words,\ta line's\r\nend \v\f42 (and more) "
# Latin letters, which normalization never combines with adjacent letters.
_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]


@dataclass
class BatchTokenizer:
    """Encodes texts as token ids. The tokenizer is loaded from the JSON `definition` once per task."""

    definition: str
    end_id: int
    lexicon: Lexicon = field(default_factory=Lexicon)
    codebook: Codebook = field(default_factory=Codebook)

    def __post_init__(self) -> None:
        if self.end_id < 0:
            raise ValueError("Token ids are not negative")
        tokenizer = self._load()
        self.id_count = max(self.end_id, *tokenizer.get_vocab().values()) + 1
        self.id_type = np.min_scalar_type(self.id_count - 1)
        # A word's ids are context-independent if the tokenizer uses an end-of-word suffix and drops whitespace.
        text_encoding = tokenizer.encode(
            _WHITESPACE_TEST_TEXT, add_special_tokens=False
        )
        word_encoding = tokenizer.encode(
            _WHITESPACE_TEST_TEXT.split(),
            is_pretokenized=True,
            add_special_tokens=False,
        )
        has_end_of_word_suffix = bool(
            json.loads(self.definition)["model"].get("end_of_word_suffix")
        )
        self.words_stand_alone = (
            has_end_of_word_suffix and text_encoding.ids == word_encoding.ids
        )

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return self._load()

    def __call__(self, texts: pa.Array) -> Columns:
        ids, offsets = (
            self._by_distinct_words(texts)
            if self.words_stand_alone
            else self._by_texts(texts)
        )
        terminated_ids = np.insert(ids.astype(self.id_type), offsets[1:], self.end_id)
        return {
            "ids": to_binary_array(terminated_ids, offsets + np.arange(len(offsets)))
        }

    def _by_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._encode(text) for text in texts.to_pylist()]
        return np.concatenate(ids), offsets_from_counts(
            [len(token_ids) for token_ids in ids]
        )

    def _by_distinct_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        word_ids, new_words, first_new_id = self.lexicon.number(words.spellings())
        ids, counts = array("i"), []
        for token_ids in self._encode_words(
            new_words.view(pa.string()).to_numpy(zero_copy_only=False)
        ):
            ids.fromlist(token_ids)
            counts.append(len(token_ids))
        self.codebook.learn(first_new_id, np.asarray(ids), counts)
        return self.codebook.spell(word_ids, words.bounds)

    def _encode_words(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the token ids of each word.

        Normalization and pre-tokenization cost more than tokenization itself, so words made of plain
        Latin letters take a fast path that calls the model directly.
        """
        model = self.tokenizer.model
        fast_path_letters = set(self.prepared_letters)
        translation_table = str.maketrans(self.prepared_letters)
        encode_punctuation = cache(self._encode)
        for word in words:
            stem = word.rstrip(punctuation)
            if stem and fast_path_letters.issuperset(stem):
                yield [
                    token.id
                    for token in model.tokenize(stem.translate(translation_table))
                ] + encode_punctuation(word[len(stem) :])
            else:
                yield self._encode(word)

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def prepared_letters(self) -> dict[str, str]:
        """Map each letter to its normalized, pre-tokenized form.

        The mapping is empty unless the tokenizer keeps consecutive letters together and splits off punctuation.
        """
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if (
            normalizer is None
            or pre_tokenizer is None
            or any(token.content[0].isalpha() for token in added_tokens)
        ):
            return {}

        def pre_tokenize(text: str) -> list[str]:
            return [
                piece
                for piece, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        letter_map = {
            letter: pieces[0]
            for letter in _LETTERS
            if len(pieces := pre_tokenize(letter)) == 1
        }
        keeps_letters_together = pre_tokenize("".join(letter_map)) == [
            "".join(letter_map.values())
        ]
        splits_punctuation = all(
            pre_tokenize(f"a{char}") == pre_tokenize("a") + pre_tokenize(char)
            for char in punctuation
        )
        return letter_map if keeps_letters_together and splits_punctuation else {}
