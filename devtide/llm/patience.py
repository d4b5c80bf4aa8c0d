"""Align two word sequences with the patience diff algorithm."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence

# The (left, right) positions of a matched word.
Pair = tuple[int, int]


def align(left: Sequence[str], right: Sequence[str]) -> list[Pair]:
    """Return the position pairs of matched words, strictly increasing in both sequences.

    Words that are unique in both sequences serve as anchors, and their longest increasing subsequence is kept. Each gap
    between anchors is then aligned the same way, since a repeated word may be unique within the gap.
    """
    pairs: list[Pair] = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_span, right_span = gaps.pop()
        anchors = longest_increasing_subsequence(
            _find_anchors(
                _word_positions(left, left_span), _word_positions(right, right_span)
            )
        )
        if anchors:
            pairs += anchors
            boundaries = [
                (left_span.start - 1, right_span.start - 1),
                *anchors,
                (left_span.stop, right_span.stop),
            ]
            new_gaps = (
                (range(a + 1, b), range(c + 1, d))
                for (a, c), (b, d) in zip(boundaries, boundaries[1:])
            )
            gaps += filter(all, new_gaps)
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Find a longest subsequence increasing in right position by patience sorting. Expects pairs sorted by left."""
    pile_tops: list[int] = []
    top_nodes: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        top_nodes[pile : pile + 1] = [(pair, top_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _word_positions(words: Sequence[str], span: range) -> dict[str, list[int]]:
    positions = defaultdict(list)
    for pos in span:
        positions[words[pos]].append(pos)
    return positions


def _find_anchors(
    left: dict[str, list[int]], right: dict[str, list[int]]
) -> list[Pair]:
    """Pair words that are unique on both sides, falling back to the rarest shared word's occurrences in order."""
    shared = [
        (positions, right[word]) for word, positions in left.items() if word in right
    ]
    unique = [
        (left_pos[0], right_pos[0])
        for left_pos, right_pos in shared
        if len(left_pos) == len(right_pos) == 1
    ]
    return unique or list(
        zip(
            *min(
                shared,
                key=lambda positions: len(positions[0]) + len(positions[1]),
                default=(),
            )
        )
    )
