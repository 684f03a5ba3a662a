"""Brute-force Python reference implementations of the exact operators on (id, text) pairs."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").translate(_LOWER)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def windows(items, length):
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def shingles(text, length):
    tokens = words(lower(text))
    return set(windows(tokens, min(length, len(tokens)))) if tokens else set()


def jaccard_links(rows, shingle_size, threshold_pct):
    """Return the Jaccard similarity of each pair of row indices that meets the threshold."""
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    links = {}
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        min_size, max_size = sorted((len(left), len(right)))
        if min_size and 100 * min_size >= threshold_pct * max_size:
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                links[i, j] = overlap / (min_size + max_size - overlap)
    return links


def jaccard_clusters(rows, shingle_size, threshold_pct):
    """Return each row's ID, shingle count and the minimum ID in its connected component."""
    components = [{index} for index in range(len(rows))]
    for i, j in jaccard_links(rows, shingle_size, threshold_pct):
        merged = components[i] | components[j]
        for index in merged:
            components[index] = merged
    min_ids = [
        min({rows[n][0] for n in component} - {None}, default=None)
        for component in components
    ]
    return [
        (id_, len(shingles(text, shingle_size)), min_id)
        for (id_, text), min_id in zip(rows, min_ids)
    ]


def remove_repeated_spans(rows, window_size):
    """Map each distinct row to its words after span deduplication in ID order, nulls last."""
    seen, remaining_words = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        tokens, removed = words(row[1]), set()
        for start, window in enumerate(windows(tokens, window_size)):
            if window in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        remaining_words[row] = [
            word for i, word in enumerate(tokens) if i not in removed
        ]
    return remaining_words


def contamination_stats(rows, benchmark_items, window_size=13):
    """Yield each row's ID, word count, matched word positions and sorted benchmark item IDs."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    inverted_index = defaultdict(set)
    for item_id, text in benchmark_items:
        if tokens := tokenize(text):
            for window in windows(tokens, min(window_size, len(tokens))):
                inverted_index[window].add(item_id)
    widths = {len(window) for window in inverted_index}
    for doc_id, text in rows:
        tokens, hit_positions, item_ids = tokenize(text), set(), set()
        for width in widths:
            for start, window in enumerate(windows(tokens, width)):
                if window in inverted_index:
                    hit_positions.update(range(start, start + width))
                    item_ids |= inverted_index[window]
        yield doc_id, len(tokens), sorted(hit_positions), sorted(
            str(id_) for id_ in item_ids - {None}
        )


def unigram_stats(rows, training_rows):
    """Yield (ID, token count, known count, training token count, add-one log10 probability)."""

    def tokenize(text):
        return [*words(lower(text)), None]

    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    total = counts.total()
    for doc_id, text in rows:
        frequencies = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        yield doc_id, len(frequencies), sum(map(bool, frequencies)), total, score


def repetition_counts(text, lengths=()):
    """Return the same counts as ``measure_repetition``, in output column order."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    duplicate_lines = list((Counter(lines) - Counter(set(lines))).elements())
    trigram_counts = Counter(windows(tokens, 3))
    starts = [
        start
        for start, window in enumerate(windows(tokens, 3))
        if trigram_counts[window] > 1
    ]
    counts = [
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(duplicate_lines),
        sum(len(word) for line in duplicate_lines for word in words(line)),
        len({start + offset for start in starts for offset in range(3)}),
    ]
    for length in lengths:
        (remaining_words,) = remove_repeated_spans([(0, text)], length).values()
        counts.append(counts[1] - sum(map(len, remaining_words)))
    return tuple(counts)


def base_spans(text):
    """Return (kind, start, end) for each well-formed PII match of the reference regexes."""

    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_luhn_valid(digits):
        doubled = [n * (1 + i % 2) for i, n in enumerate(reversed(digits))]
        return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: all(int(octet) <= 255 for octet in match.split(".")),
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
