"""Brute-force reference implementations of the corpus operators, using all-pairs comparison."""

import re
import string
from collections import Counter, defaultdict
from itertools import combinations
from math import inf

from tests.llm.corpora import words

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_component_lookup(edges):
    """Return a function that maps an id to the smallest id in its connected component."""
    parent = {}

    def find(node):
        while parent.get(node, node) != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return find


def shingles(text, width):
    tokens = words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    } - {()}


def near_duplicate_groups(docs, width):
    doc_shingles = [(doc_id, shingles(text, width)) for doc_id, text, *_ in docs]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if doc_id is not None and shingle_set
    ]

    def is_near_duplicate(a, b):
        return 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) and 9 * len(
            a & b
        ) >= 4 * (len(a) + len(b))

    find_group = make_component_lookup(
        (a_id, b_id)
        for (a_id, a), (b_id, b) in combinations(candidates, 2)
        if is_near_duplicate(a, b)
    )
    return [
        (doc_id, len(shingle_set), find_group(doc_id), find_group(doc_id) == doc_id)
        for doc_id, shingle_set in doc_shingles
    ]


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def is_within_edit_distance(a, b, max_edits):
    """Check whether the Levenshtein distance is at most ``max_edits``.

    Uses banded dynamic programming and exits early once an entire row exceeds the limit.
    """
    row = {j: j for j in range(max_edits + 1)}
    for i, char in enumerate(a, 1):
        prev_row, row = row, {0: i}
        for j in range(max(1, i - max_edits), min(len(b), i + max_edits) + 1):
            substitution_cost = prev_row.get(j - 1, inf) + (char != b[j - 1])
            row[j] = min(
                substitution_cost, prev_row.get(j, inf) + 1, row.get(j - 1, inf) + 1
            )
        if min(row.values()) > max_edits:
            return False
    return row.get(len(b), inf) <= max_edits


def dedup_lines(docs, max_edits=1):
    """Remove exact and near-duplicate lines, returning ``(doc_id, text, n_exact_lines, n_near_lines)`` rows.

    Distinct texts with the same id must not share lines.
    """
    seen_by_length, results = defaultdict(set), {}
    for doc_id, text in sorted(
        {(doc_id, text) for doc_id, text, *_ in docs if None not in (doc_id, text)}
    ):
        retained_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            normalized = " ".join(words(line))
            candidates = (
                seen
                for delta in range(-max_edits, max_edits + 1)
                for seen in seen_by_length[len(normalized) + delta]
            )
            if normalized in seen_by_length[len(normalized)]:
                n_exact += 1
            elif normalized and any(
                is_within_edit_distance(normalized, candidate, max_edits)
                for candidate in candidates
            ):
                n_near += 1
            else:
                retained_lines.append(line)
            if normalized:
                seen_by_length[len(normalized)].add(normalized)
        results[doc_id, text] = "\n".join(retained_lines), n_exact, n_near
    return [
        (doc_id, *results.get((doc_id, text), (text, 0, 0)))
        for doc_id, text, *_ in docs
    ]


def compute_base_quality(text):
    """Return the quality metrics ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)``."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def extract_letter_runs(text):
    return re.findall(
        "[a-z\u00c0-\u00ff]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )


def find_spelling_variants(
    occurrences, min_length=6, min_count=5, min_frequency_ratio=5
):
    """Map spelling variants to canonical forms, returning ``(word, form, root, n, n_near, form_n)`` rows."""
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors, forms = defaultdict(list), {}
    for a, b in combinations(counts, 2):
        if (
            (a[0] == b[0] or a[-1] == b[-1])
            and abs(len(a) - len(b)) < 2
            and is_one_edit_apart(a, b)
        ):
            neighbors[a].append(b)
            neighbors[b].append(a)
    for word, candidates in neighbors.items():
        most_frequent = min(
            candidates, key=lambda candidate: (-counts[candidate], candidate)
        )
        if counts[most_frequent] >= min_frequency_ratio * counts[word]:
            forms[word] = most_frequent

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbors[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]
