"""Pure Python reference implementations of the operators, written from their specifications."""

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, cycle

WHITESPACE = " \t\n\x0b\x0c\r"
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def measurements(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words covered by repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    covered = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def remove_shared_lines(rows: list[tuple]) -> list[tuple]:
    """Deduplicate lines across documents. Return each row's ID, line count, dropped line count and remaining text."""

    def normalize(line: str) -> str:
        return line.strip(WHITESPACE).translate(LOWER_ASCII)

    ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: max(ids - {None})
        for line, ids in ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    result = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return result


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(LOWER_ASCII))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def cluster_near_duplicates(rows: list[tuple], min_percent: int) -> list[tuple]:
    """Cluster by all-pairs Jaccard similarity. Return each row's ID, shingle count and smallest ID in its cluster."""
    shingle_sets = [shingles(row[1]) for row in rows]
    clusters = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        if (
            min_size
            and 100 * min_size >= min_percent * max_size
            and clusters[a] is not clusters[b]
        ):
            intersection_size = len(shingle_sets[a] & shingle_sets[b])
            if 100 * intersection_size >= min_percent * (
                min_size + max_size - intersection_size
            ):
                for member in (merged := clusters[a] | clusters[b]):
                    clusters[member] = merged
    min_ids = [
        min({rows[index][0] for index in members} - {None}, default=None)
        for members in clusters
    ]
    return [
        (row[0], len(shingle_set), min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids, strict=True)
    ]


def compute_mix_targets(
    sizes: dict[str | None, int], budget: Fraction = Fraction(1)
) -> dict[str | None, Fraction]:
    """Compute source targets for cyclic weights 5, 2, 1, iteratively redistributing any excess over three epochs."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / uncapped_weight
            for source, weight in weights.items()
            if source not in capped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, share in shares.items()
            if share > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
