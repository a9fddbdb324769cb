"""Naive Python reference implementations that share no logic with the operators under test."""

import math
import re
from collections import Counter, defaultdict

import xxhash


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text):
    return words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def rule_counts(text):
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    covered = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(covered),
    )


def simhash(text):
    tokens = lowercase_words(text)
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1)) if tokens]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(fingerprints, radius):
    """Map each ID to the minimum ID in its connected component, linked within a Hamming radius."""
    component_ids = {}
    for root_id in sorted(fingerprints):
        stack = [] if root_id in component_ids else [root_id]
        component_ids.setdefault(root_id, root_id)
        while stack:
            current = fingerprints[stack.pop()]
            for other_id, other in fingerprints.items():
                if (
                    other_id not in component_ids
                    and ((current ^ other) % 2**64).bit_count() <= radius
                ):
                    component_ids[other_id] = root_id
                    stack.append(other_id)
    return component_ids


class TrigramModel:
    """Unquantised reference trigram model. An empty token marks the start and end of a document."""

    def __init__(self, texts, prior, prior_growth):
        self.prior = prior
        self.prior_growth = prior_growth
        self.counts, self.contexts = Counter(), Counter()
        for text in texts:
            for u, v, w in self.trigrams(text):
                self.counts.update([(w,), (v, w), (u, v, w)])
                self.contexts.update([(), (v,), (u, v)])
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    @staticmethod
    def trigrams(text):
        tokens = ["", "", *lowercase_words(text), ""]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def unigram(self, w):
        return (self.counts[w,] + 1) / (self.contexts[()] + len(self.vocabulary) + 1)

    def probability(self, u, v, w):
        strength = self.prior + self.contexts[v,] ** self.prior_growth
        bigram = (self.counts[v, w] + strength * self.unigram(w)) / (
            self.contexts[v,] + strength
        )
        if not v:
            return bigram
        return (self.counts[u, v, w] + self.prior * bigram) / (
            self.contexts[u, v] + self.prior
        )

    def describe(self, text):
        """Return the total and in-vocabulary token counts, and unigram and trigram log10 scores."""
        trigrams = self.trigrams(text)
        return (
            len(trigrams),
            sum(self.counts[w,] > 0 for *_, w in trigrams),
            sum(math.log10(self.unigram(w)) for *_, w in trigrams),
            sum(math.log10(self.probability(*trigram)) for trigram in trigrams),
        )


def mix_targets(sizes, weights, max_rate):
    targets, uncapped = {}, set(sizes)
    while uncapped:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        per_weight = remaining_budget / sum(weights[source] for source in uncapped)
        capped = {
            source
            for source in uncapped
            if per_weight * weights[source] > max_rate * sizes[source]
        }
        if not capped:
            return targets | {
                source: per_weight * weights[source] for source in uncapped
            }
        targets |= {source: max_rate * sizes[source] for source in capped}
        uncapped -= capped
    return targets


def literal_identifiers(text):
    def extract_digits(match):
        return [int(char) for char in match if char in "0123456789"]

    def passes_luhn(digits):
        doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
        return (
            sum(doubled[n] if i % 2 else n for i, n in enumerate(digits[::-1])) % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 16 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def remove_repeated_spans(texts, length):
    """Map each document ID to its original size in bytes, removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = [run.span() for run in re.finditer(b"x+", duplicate_mask)]
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (len(data), spans, remaining)
    return results


def sequence_lengths(placements):
    """Return sequence lengths from (sequence, offset, length) rows. Fail on a gap or an overlap."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())
