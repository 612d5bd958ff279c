"""Brute-force reference implementations of the exact operators, favouring clarity over scale."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

from tests.llm.corpus import tokenize

Documents = list[tuple[int | None, str | None]]

_BASE_SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in _BASE_SECRET_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def get_word_ngrams(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def remove_duplicate_ngrams(documents: Documents, width: int) -> list[list[str]]:
    """Return each row's words, excluding n-grams that also occur in a document with a lower id."""
    min_id_by_ngram = {}
    for doc_id, text in documents:
        for ngram in (
            get_word_ngrams(tokenize(text), width) if doc_id is not None else ()
        ):
            min_id_by_ngram[ngram] = min(doc_id, min_id_by_ngram.get(ngram, doc_id))
    deduplicated = []
    for doc_id, text in documents:
        words, removed_indices = tokenize(text), set()
        for start, ngram in enumerate(get_word_ngrams(words, width)):
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id:
                removed_indices.update(range(start, start + width))
        deduplicated.append(
            [word for index, word in enumerate(words) if index not in removed_indices]
        )
    return deduplicated


def compute_text_counts(text: str | None) -> dict[str, int]:
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    trigrams = get_word_ngrams(words, 3)
    trigram_counts = Counter(trigrams)
    repeated_indices = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
    }


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = tokenize((text or "").encode().lower().decode())
    return set(get_word_ngrams(words, min(width, len(words)))) if words else set()


def components(documents: Documents, width: int, threshold: str) -> dict[int, int]:
    """Map each id to the lowest id in its connected component, using all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: set(map(hash, get_shingles(text, width))) for doc_id, text in documents
    }
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id in combinations(
        sorted(shingle_sets, key=lambda doc_id: len(shingle_sets[doc_id])), 2
    ):
        smaller = shingle_sets[left_id]
        larger = shingle_sets[right_id]
        if smaller and denominator * len(smaller) >= numerator * len(larger):
            overlap = len(smaller & larger)
            if denominator * overlap >= numerator * (
                len(smaller) + len(larger) - overlap
            ):
                merged = clusters[left_id] | clusters[right_id]
                clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in clusters.items()}
