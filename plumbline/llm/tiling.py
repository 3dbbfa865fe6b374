"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

# Rolling hash modulus (a Mersenne prime) and base. Hash matches are always verified token by token.
MODULUS, BASE = 2**61 - 1, 1_000_003


class Tile(NamedTuple):
    """A span of tokens that matches between the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to a length of ``min_match``.

    Ties are broken by earliest position in the pattern, then in the text. ``None`` in the text never
    matches. The search length starts at the full pattern length and is halved after each scan.
    """
    pattern, text, tiles = list(pattern), list(text), []
    search_length = max(len(pattern), min_match)
    while True:
        queue = [
            (-match.length, match)
            for match in _find_maximal_matches(pattern, text, search_length)
        ]
        heapq.heapify(queue)
        while queue:
            match = heapq.heappop(queue)[1]
            segments = list(_find_unmarked_segments(pattern, text, match))
            if segments == [match]:
                tiles.append(match)
                for tokens, start in (
                    (pattern, match.pattern_start),
                    (text, match.text_start),
                ):
                    tokens[start : start + match.length] = [None] * match.length
                continue
            for segment in segments:
                if segment.length >= search_length:
                    heapq.heappush(queue, (-segment.length, segment))
        if (
            search_length == min_match
            or sum(tile.length for tile in tiles) > len(pattern) - min_match
        ):
            return tiles
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(
    pattern: list[int | None], text: list[int | None], search_length: int
) -> Iterator[Tile]:
    starts_by_hash = defaultdict(list)
    for start, window_hash in _rolling_hashes(pattern, search_length):
        starts_by_hash[window_hash].append(start)

    def tokens_match(p: int, t: int) -> bool:
        return (
            0 <= p < len(pattern)
            and 0 <= t < len(text)
            and pattern[p] is not None
            and pattern[p] == text[t]
        )

    for t, window_hash in _rolling_hashes(text, search_length):
        for p in starts_by_hash.get(window_hash, ()):
            if not tokens_match(p - 1, t - 1):
                length = 0
                while tokens_match(p + length, t + length):
                    length += 1
                if length >= search_length:
                    yield Tile(p, t, length)


def _rolling_hashes(tokens: list[int | None], width: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and hash of every window of unmarked tokens."""
    outgoing_weight = pow(BASE, width, MODULUS)
    window_hash = 0
    run_length = 0
    for end, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        window_hash = (
            window_hash * BASE
            + token
            - (tokens[end - width] * outgoing_weight if run_length > width else 0)
        ) % MODULUS
        if run_length >= width:
            yield end - width + 1, window_hash


def _find_unmarked_segments(
    pattern: list[int | None], text: list[int | None], match: Tile
) -> Iterator[Tile]:
    p, t, length = match
    for is_unmarked, offsets in groupby(
        range(length), lambda i: None not in (pattern[p + i], text[t + i])
    ):
        if is_unmarked:
            first, *rest = offsets
            yield Tile(p + first, t + first, 1 + len(rest))
