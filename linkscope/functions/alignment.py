"""Align two sequences of named, timed steps."""

from collections.abc import Sequence

# A step's name and its duration in microseconds.
Step = tuple[str | None, int]

_PAIR, _SKIP_THEIRS, _SKIP_OURS = range(3)


def align_sequences(ours: Sequence[Step], theirs: Sequence[Step]) -> list[int | None]:
    """Return the matching index in ``theirs`` for each step in ``ours``, or None if the step is unmatched.

    Steps are matched by name, preserving the order of both sequences. The alignment maximizes the number
    of matches, breaking ties by the smallest total duration difference and then by the earliest matches.

    Only a band around the diagonal is searched. An alignment that leaves it has more unmatched steps
    than the band's margin, so the band is widened until its best alignment has no more (Ukkonen, 1985).
    """
    margin = 0
    while True:
        matches = _align_within_band(ours, theirs, margin)
        unmatched_count = min(len(ours), len(theirs)) - (
            len(ours) - matches.count(None)
        )
        if unmatched_count <= margin:
            return matches
        margin = min(unmatched_count, 2 * margin + 1)


def _align_within_band(
    ours: Sequence[Step], theirs: Sequence[Step], margin: int
) -> list[int | None]:
    length_diff = len(theirs) - len(ours)
    # A single match must outweigh the sum of all duration differences.
    match_reward = 1 + sum(abs(micros) for _, micros in (*ours, *theirs))

    def get_band(i: int) -> range:
        return range(
            max(i + min(length_diff, 0) - margin, 0),
            min(i + max(length_diff, 0) + margin + 1, len(theirs)),
        )

    # scores[j] is the best score for aligning the remaining steps of ours with theirs[j:].
    scores = [0] * (len(theirs) + 1)
    moves = [bytearray() for _ in ours]
    for i in reversed(range(len(ours))):
        (name, micros), diagonal, best_match = ours[i], scores[get_band(i).stop], -1
        for j in reversed(get_band(i)):
            score = (
                diagonal + match_reward - abs(micros - theirs[j][1])
                if name == theirs[j][0]
                else -1
            )
            best_skip = max(scores[j], diagonal)
            diagonal = scores[j]
            best_match = max(best_match, score)
            scores[j] = max(best_skip, best_match)
            moves[i].append(
                _SKIP_OURS
                if best_skip > best_match
                else _SKIP_THEIRS if best_match > score else _PAIR
            )

    matches, j = [], 0
    for i, reversed_moves in enumerate(moves):
        j = max(j, get_band(i).start)
        remaining_moves = reversed_moves[::-1][j - get_band(i).start :]
        if remaining_moves and remaining_moves[0] != _SKIP_OURS:
            j += remaining_moves.index(_PAIR) + 1
            matches.append(j - 1)
        else:
            matches.append(None)
    return matches
