"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Hashable, Mapping, Sequence
from itertools import combinations, groupby


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(sequence: Sequence, width: int) -> list[Sequence]:
    sequence = sequence if isinstance(sequence, bytes) else tuple(sequence)
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def make_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(lowercase_ascii(text))
    return set(sliding_windows(words, min(width, len(words)))) if words else set()


def find_connected_components(
    sets: Mapping[Hashable, set], threshold_percent: int
) -> dict:
    """Map each key to the smallest key in its connected component, linking sets that meet the Jaccard threshold."""
    components = {key: {key} for key in sets}
    for (key_a, a), (key_b, b) in combinations(sets.items(), 2):
        if (
            a
            and components[key_a] is not components[key_b]
            and 100 * len(a & b) >= threshold_percent * len(a | b)
        ):
            components[key_a] |= components[key_b]
            components.update(dict.fromkeys(components[key_b], components[key_a]))
    return {key: min(component) for key, component in components.items()}


def repeated_positions(
    sequences: Sequence[Sequence], width: int, keep_first: bool
) -> list[set[int]]:
    """Return each sequence's positions covered by duplicate n-grams, excluding first occurrences if `keep_first`."""
    ngrams_by_sequence = [sliding_windows(sequence, width) for sequence in sequences]
    counts = Counter(ngram for ngrams in ngrams_by_sequence for ngram in ngrams)
    seen = set()
    covered = []
    for ngrams in ngrams_by_sequence:
        covered.append(set())
        for start, ngram in enumerate(ngrams):
            if ngram in seen if keep_first else counts[ngram] > 1:
                covered[-1].update(range(start, start + width))
            seen.add(ngram)
    return covered


def positions_to_spans(positions: set[int]) -> list[dict]:
    runs = [
        [position for _, position in run]
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def repeated_passages(texts: Sequence[bytes], width: int) -> list[tuple[int, set[int]]]:
    """For each text, return the number of words covered by duplicate n-grams and the byte offsets they span."""
    matches_by_text = [
        list(re.finditer(rb"[^\x20\x09-\x0D]+", text.lower())) for text in texts
    ]
    words_by_text = [[match[0] for match in matches] for matches in matches_by_text]
    results = []
    for matches, positions in zip(
        matches_by_text, repeated_positions(words_by_text, width, keep_first=False)
    ):
        byte_ranges = (
            range(matches[span["start"]].start(), matches[span["end"] - 1].end())
            for span in positions_to_spans(positions)
        )
        results.append((len(positions), set().union(*byte_ranges)))
    return results


def remove_byte_positions(data: bytes, positions: set[int]) -> bytes:
    return bytes(
        byte for position, byte in enumerate(data) if position not in positions
    )
