"""Brute-force reference implementations of the corpus operators, written directly from their definitions."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import xxhash


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def edf_order(weights: dict, block_counts: dict) -> list:
    """Return the source of each slot under earliest-deadline-first scheduling, until a source is exhausted."""
    sources = sorted(weights, key=lambda source: (source is None, source))
    shares = {
        source: Fraction(weights[source], sum(weights.values())) for source in sources
    }
    n_scheduled, order = Counter(), []
    while True:
        released = [
            source
            for source in sources
            if math.floor(n_scheduled[source] / shares[source]) <= len(order)
        ]
        source = min(
            released,
            key=lambda source: math.ceil((n_scheduled[source] + 1) / shares[source]),
        )
        if n_scheduled[source] == block_counts.get(source, 0):
            return order
        n_scheduled[source] += 1
        order.append(source)


def ngram_counts(texts: list[str | None], order: int) -> Counter:
    counts = Counter()
    for text in texts:
        words = tuple(tokenize(text and text.lower()))
        counts[()] += len(words)
        counts.update(
            words[i : i + n]
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
    return counts


def backoff_log_score(
    text: str | None,
    counts: Counter,
    order: int,
    held_out_counts: Counter | None = None,
) -> float:
    def get_count(ngram: tuple) -> int:
        return counts[ngram] - (held_out_counts[ngram] if held_out_counts else 0)

    def score_ngram(ngram: tuple) -> float:
        if not ngram:
            return 1 / max(get_count(()), 1)
        return (
            get_count(ngram) / get_count(ngram[:-1])
            if get_count(ngram)
            else 0.4 * score_ngram(ngram[1:])
        )

    words = tuple(tokenize(text and text.lower()))
    return sum(
        (
            math.log(score_ngram(words[max(0, end - order) : end]))
            for end in range(1, len(words) + 1)
        ),
        0.0,
    )


def base_counts(text: str | None) -> tuple:
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    window_counts = Counter(windows)
    n_repeated_words = len(
        {
            i + k
            for i, window in enumerate(windows)
            if window_counts[window] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def simhash(text: str | None) -> int:
    words = tokenize(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hash_bits = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def hamming_components(fingerprints, max_distance: int = 4) -> dict:
    nodes = set(fingerprints)
    edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return components(nodes, edges)


def remove_repeated_spans(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the maximal removed spans and the remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        content[i : i + length]
        for content in contents
        for i in range(len(content) - length + 1)
    )
    results = []
    for content in contents:
        mask = bytearray(len(content))
        for i in range(len(content) - length + 1):
            if window_counts[content[i : i + length]] > 1:
                mask[i : i + length] = b"\x01" * length
        spans = [match.span() for match in re.finditer(b"\x01+", mask)]
        results.append(
            (
                spans,
                bytes(
                    byte for byte, is_removed in zip(content, mask) if not is_removed
                ),
            )
        )
    return results
