"""Detect credentials in text by matching regular expressions and by decoding and parsing candidates.

A long base64 or hex string is usually an image or a checksum. It is reported as a key only if its decoded
nested length fields are consistent, and as a token only if its header is consistent with its signature.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from routeworks.llm import key_formats
from routeworks.llm.documents import add_arrow_columns

# Secret kinds detected by regex alone: (pattern, capture group to check, minimum length of that group).
_PATTERNS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
# Secret kinds that must start at a word boundary and whose first capture group must parse successfully.
_PARSED_PATTERNS = {
    "signed_token": (r"(e[wy][\w-]{8,}\.[\w-]+\.[\w-]+)", key_formats.signed_token),
    "credentials": (
        r"(?i:basic)\x20+([A-Za-z0-9+/]{12,}=*)",
        key_formats.basic_credentials,
    ),
}
# A key may be line-wrapped, or embedded in a string literal with escaped line breaks. It starts with an ASN.1
# sequence or the OpenSSH magic bytes. Each encoding is (prefix pattern, digit pattern, bits per digit, decoder).
_LINE_BREAK = r"(?:(?:\r?\n|(?:\\r)?\\n)[\x20\t]*)"
_KEY_ENCODINGS = (
    (r"(?:M[A-I]|b3Bl)", r"[A-Za-z0-9+/_-]", 6, key_formats.from_base64),
    (r"(?:30|6[Ff]70)", r"[0-9A-Fa-f]", 4, key_formats.from_hex),
)
_DIGITS_AFTER_PREFIX = 28

PATTERN_KINDS = tuple(_PATTERNS)
SECRET_KINDS = (*PATTERN_KINDS, *_PARSED_PATTERNS, "private_key")

_CANDIDATE_PATTERN = "|".join(
    [pattern for pattern, *_ in (*_PATTERNS.values(), *_PARSED_PATTERNS.values())]
    + [
        f"{prefix}{digit}{{{_DIGITS_AFTER_PREFIX}}}"
        for prefix, digit, *_ in _KEY_ENCODINGS
    ]
)


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    format: str | None = None


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add a `secrets` column with the kind, start, end and, if parsed, the format of each secret.

    Offsets are zero-based code point positions, and the end is exclusive. Spans are sorted by start, then in
    `SECRET_KINDS` order. Spans of the same kind never overlap, but those of different kinds may. An assignment's
    span runs from its name to the end of its value. Null or empty text yields an empty array. There is no
    shuffle, so duplicate rows and unusual ids pass through; see `documents`.
    """
    return add_arrow_columns(
        docs,
        _scan,
        "secrets array<struct<kind: string, start: int, end: int, format: string>>",
    )


def _scan(texts: pa.Array) -> dict[str, list]:
    """Scan a batch for secrets, prefiltering with one combined regex because most texts have no candidates."""
    secrets: list[list[Secret]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, _CANDIDATE_PATTERN).to_numpy(
            zero_copy_only=False
        )
    ):
        text = texts[row].as_py()
        findings = [
            *_find_pattern_secrets(text),
            *_find_parsed_secrets(text),
            *_find_private_keys(text),
        ]
        secrets[row] = sorted(
            findings, key=lambda secret: (secret.start, SECRET_KINDS.index(secret.kind))
        )
    return {"secrets": secrets}


def _find_pattern_secrets(text: str) -> Iterator[Secret]:
    for kind, (pattern, group, min_length) in _PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[group]) >= min_length:
                yield Secret(kind, *match.span())


def _find_parsed_secrets(text: str) -> Iterator[Secret]:
    for kind, (pattern, parse) in _PARSED_PATTERNS.items():
        for match in re.finditer(rf"(?<![\w-]){pattern}", text, re.ASCII):
            if secret_format := parse(match[1]):
                yield Secret(kind, *match.span(1), secret_format)


def _find_private_keys(text: str) -> Iterator[Secret]:
    """Yield private key spans. Each ends at the key's declared length, regardless of any trailing text."""
    for prefix_pattern, digit_pattern, bits_per_digit, decode in _KEY_ENCODINGS:
        end = 0
        for candidate in re.finditer(
            f"{prefix_pattern}(?=({digit_pattern}{{{_DIGITS_AFTER_PREFIX}}}))", text
        ):
            start = candidate.start()
            if start < end or not key_formats.has_key_header(
                data := decode(candidate[0] + candidate[1])
            ):
                continue
            data, candidate_end = _read_key(
                text, start, data, digit_pattern, bits_per_digit, decode
            )
            if key := key_formats.parse_private_key(data):
                end = candidate_end
                yield Secret("private_key", start, end, key[0])


def _read_key(
    text: str,
    start: int,
    header: bytes,
    digit_pattern: str,
    bits_per_digit: int,
    decode: Callable,
) -> tuple[bytes, int]:
    """Decode the key at `start` up to its declared size, skipping line breaks. Return its bytes and end offset."""
    chunk_regex = re.compile(f"{_LINE_BREAK}?({digit_pattern}{{1,256}})")
    encoded = ""
    pos = start
    size = key_formats.get_declared_size(header)
    while (remaining := -(-8 * size // bits_per_digit) - len(encoded)) <= len(
        text
    ) - pos:
        if remaining <= 0:
            data = decode(encoded)
            if (size := key_formats.get_declared_size(data)) <= len(data):
                return data, pos
        elif match := chunk_regex.match(text, pos):
            chunk = match[1][:remaining]
            encoded += chunk
            pos = match.start(1) + len(chunk)
        else:
            break
    return b"", start
