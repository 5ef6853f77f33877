"""Synthetic test documents and brute-force reference implementations of the operators."""

import math
import random
from collections import Counter
from itertools import combinations

from tests.support import create_df

DOCUMENTS = {"doc_id": "bigint", "text": "string"}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc salt digest word bits probable class_id count starts ends bytes kept draw posteriors verdict".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "é" * 150,
    "a\x00b \U0001f6b2\N{NO-BREAK SPACE}中文 " * 30,
]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro su ta vü wi xo zu".split()


def prose(seed, words=60, syllables=_SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def edited(text, num_edits, seed):
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, texts):
    """Create a three-partition DataFrame from (id, text) pairs or from plain texts numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, DOCUMENTS, rows).repartition(3)


def with_conflicting_columns(docs_df):
    return docs_df.selectExpr(
        "*", *(f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    for left, right in edges:
        low, high = sorted((roots[left], roots[right]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def shingle_weights(text):
    words = (text or "").lower().encode().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def weighted_jaccard_similarity(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (sum(left.values()) + sum(right.values()) - intersection)


def find_near_duplicate_clusters(texts):
    """Map each document ID to its near-duplicate cluster by comparing all pairs of texts."""
    weights = {doc_id: shingle_weights(text) for doc_id, text in texts.items()}
    return find_connected_components(
        texts,
        (
            pair
            for pair in combinations(texts, 2)
            if weighted_jaccard_similarity(*map(weights.get, pair)) >= 0.8
        ),
    )


def find_removed_byte_offsets(texts, length):
    """Map each document ID to the byte offsets removed by deduplicating substrings of `length` bytes."""
    seen, removed = set(), {}
    for doc_id in sorted(texts):
        data, removed[doc_id] = (texts[doc_id] or "").encode(), set()
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[doc_id].update(range(start, start + length))
            seen.add(data[start : start + length])
    return removed
