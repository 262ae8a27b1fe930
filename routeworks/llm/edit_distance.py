"""Levenshtein distance using the bit-parallel algorithm of Myers (1999)."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence


def iter_last_row_distances[Bits](
    match_masks: Iterable[Bits], pattern_length: Bits, anchored: bool
) -> Iterator[Bits]:
    """Yield the edit distance between a pattern and the text prefix ending at each symbol.

    `match_masks` has one bitmask per text symbol, marking its positions in the pattern. Unless `anchored`, the
    match may start anywhere. Masks are either Python integers, for a pattern of any length, or uint64 arrays,
    to vectorize over many pairs whose patterns have fewer than 64 symbols.
    """
    full_mask = (1 << pattern_length) - 1
    last_bit = pattern_length - 1
    vertical_pos = full_mask
    vertical_neg = full_mask & 0
    distance = pattern_length
    for match_mask in match_masks:
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance = (
            distance
            + (horizontal_pos >> last_bit & 1)
            - (horizontal_neg >> last_bit & 1)
        )
        horizontal_pos = horizontal_pos << 1 | anchored
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos)
        ) & full_mask
        vertical_neg = horizontal_pos & diagonal_zero & full_mask
        yield distance


def distance(first: Sequence[Hashable], second: Sequence[Hashable]) -> int:
    if first == second:
        return 0
    return (
        _compute_distances(first, second, anchored=True)[-1] if first else len(second)
    )


def find_best_match(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int, int]:
    """Return (distance, start, end) for the first span of `text` with the minimum edit distance to `pattern`."""
    distances_by_end = _compute_distances(pattern, text, anchored=False)
    min_distance = min(distances_by_end)
    end = distances_by_end.index(min_distance)
    window = text[max(end - len(pattern) - min_distance, 0) : end]
    return (
        min_distance,
        end
        - _compute_distances(pattern[::-1], window[::-1], anchored=True).index(
            min_distance
        ),
        end,
    )


def _compute_distances(
    pattern: Sequence[Hashable], text: Sequence[Hashable], anchored: bool
) -> list[int]:
    symbol_masks: dict[Hashable, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    return [
        len(pattern),
        *iter_last_row_distances(
            (symbol_masks[symbol] for symbol in text), len(pattern), anchored
        ),
    ]
