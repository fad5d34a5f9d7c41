"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence

import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(items: Sequence, n: int) -> list[tuple]:
    return [tuple(items[i : i + n]) for i in range(len(items) - n + 1)]


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def evaluate_url_rules(
    url: str | None, rules: Iterable[tuple[str, str, str]]
) -> tuple[str, str, str | None, str]:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, rest = host_and_path.partition("/")
    host, path = lower_ascii(host), slash + rest
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (
        (host, path, best_rule[0] + best_rule[1], best_rule[2])
        if best_rule
        else (host, path, None, "allow")
    )


def remove_duplicate_ngrams(texts: Iterable[str | None], n: int) -> list[list[str]]:
    """Return each text's words after removing previously seen n-grams. ``texts`` must be in corpus order."""
    seen, results = set(), []
    for text in texts:
        tokens, removed_positions = words(text), set()
        for i, ngram in enumerate(ngrams(tokens, n)):
            if ngram in seen:
                removed_positions.update(range(i, i + n))
            seen.add(ngram)
        results.append(
            [token for i, token in enumerate(tokens) if i not in removed_positions]
        )
    return results


def compute_text_counts(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = ngrams(tokens, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def jaccard(left: str, right: str, shingle_size: int = 5) -> float:
    a, b = (
        set(ngrams(words(text), shingle_size)) or {tuple(words(text))}
        for text in (left, right)
    )
    return len(a & b) / len(a | b)


def simhash(text: str | None, shingle_size: int = 4) -> int:
    tokens = words(lower_ascii(text or ""))
    shingles = ngrams(tokens, min(shingle_size, len(tokens))) if tokens else []
    hashes = [
        format(xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest(), "064b")
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    component_ids: dict[int, int] = {}
    for root in sorted(fingerprints):
        frontier = [] if root in component_ids else [root]
        while frontier:
            fingerprint = fingerprints[frontier.pop()]
            neighbors = [
                node
                for node in fingerprints
                if node not in component_ids
                and (fingerprint ^ fingerprints[node]).bit_count() <= max_distance
            ]
            component_ids.update(dict.fromkeys(neighbors, root))
            frontier += neighbors
    return component_ids


def best_fit_sequence_lengths(lengths: Iterable[int], capacity: int) -> list[int]:
    """Return the sorted sequence lengths produced by best-fit decreasing bin packing."""
    bin_sizes: list[int] = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, size in enumerate(bin_sizes) if size + length <= capacity
        ]
        if candidate_bins:
            bin_sizes[max(candidate_bins, key=bin_sizes.__getitem__)] += length
        else:
            bin_sizes.append(length)
    return sorted(bin_sizes)
