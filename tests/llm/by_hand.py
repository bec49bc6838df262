"""Naive reference implementations used to verify the corpus operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict


def shingle_set(text, width=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def jaccard_components(documents, width=5, threshold_pct=80):
    """Return (doc_id, n_shingles, component_id) for each (doc_id, text) pair with a unique ID."""
    sets = {doc_id: shingle_set(text, width) for doc_id, text in documents}
    components = {doc_id: {doc_id} for doc_id in sets}
    postings = defaultdict(list)
    for doc_id, shingles in sets.items():
        for other, overlap in Counter(
            other for s in shingles for other in postings[s]
        ).items():
            if 100 * overlap >= threshold_pct * (
                len(shingles) + len(sets[other]) - overlap
            ):
                merged = components[doc_id] | components[other]
                components.update(dict.fromkeys(merged, merged))
        for shingle in shingles:
            postings[shingle].append(doc_id)
    return sorted(
        (doc_id, len(sets[doc_id]), min(components[doc_id])) for doc_id in sets
    )


def remove_repeated_substrings(texts, length):
    """Return (removed spans, remaining bytes) for each text."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + length])
        for data in contents
        for i in range(len(data) - length + 1)
    )
    results = []
    for data in contents:
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[hash(data[i : i + length])] > 1:
                mask[i : i + length] = b"x" * length
        remaining = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", mask)], remaining)
        )
    return results


def contamination(text, items, width=13):
    """Return (n_words, n_hit, item_ids) for a text, given benchmark (item_id, text) pairs."""

    def tokenize(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(len(item), width)
        ngrams = {item[i : i + size] for i in range(len(item) - size + 1) if size}
        for i in range(len(words) - size + 1):
            if words[i : i + size] in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


class KneserNey:
    """Recursive modified Kneser-Ney model over token lists.

    ``base_prob`` returns a token's base probability.
    """

    def __init__(self, sequences, order, base_prob, start, end):
        self.order = order
        self.base = base_prob
        self.start = start
        self.end = end
        counts = Counter(
            ngram for tokens in sequences if tokens for ngram in self.grams(tokens)
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[length] = self.estimate_discounts(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimate_discounts(n):
        if all(n[count] for count in range(1, 5)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                count - (count + 1) * y * n[count + 1] / n[count] for count in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def grams(self, tokens):
        padded = [self.start] * (self.order - 1) + tokens + [self.end]
        return [tuple(padded[i : i + self.order]) for i in range(len(tokens) + 1)]

    def probability(self, ngram):
        lower_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else self.base(ngram[0])
        )
        next_counts = self.followers.get(ngram[:-1])
        if not next_counts:
            return lower_prob
        discounts = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        backoff = sum(discounts[min(n, 3)] for n in next_counts.values())
        return (count - discounts[min(count, 3)] + backoff * lower_prob) / sum(
            next_counts.values()
        )

    def perplexity(self, tokens):
        log_probs = [math.log(self.probability(ngram)) for ngram in self.grams(tokens)]
        return math.exp(-sum(log_probs) / len(log_probs))
