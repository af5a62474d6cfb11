"""Bit-parallel approximate matching (Myers, "A fast bit-vector algorithm ...", 1999)."""

from collections.abc import Hashable, Iterable, Sequence


def best_match(
    pattern: Sequence[Hashable], text: Iterable[Hashable]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first substring of ``text`` that best matches ``pattern``.

    Two bit vectors encode the positive and negative vertical deltas in a column of the distance matrix,
    so each column is computed in a few integer operations, for a pattern of any length.
    """
    symbol_masks: dict[Hashable, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_bit) - bool(horiz_neg & last_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best
