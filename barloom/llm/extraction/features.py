"""Per-node features based on subtree statistics, attributes, position and siblings.

No feature depends on the words in a text, so a single model works for all languages.
"""

from collections.abc import Iterator

import numpy as np

from barloom.llm.extraction.dom import DomForest
from barloom.llm.extraction.markup import (
    CONTENT_HINT,
    GROUP_BY_TAG,
    HINT_WORDS,
    INLINE_GROUP,
)


def extract_node_features(forest: DomForest) -> np.ndarray:
    """Return the feature matrix, with one row per node."""
    subtrees = _SubtreeStats(forest)
    extractors = (
        _density_features,
        _attribute_features,
        _position_features,
        _landmark_features,
        _prose,
        _sibling_features,
    )
    columns = [
        column for extractor in extractors for column in extractor(forest, subtrees)
    ]
    return np.array(columns, np.float32).T.copy()


class _SubtreeStats:
    """Statistics aggregated over each node's subtree."""

    def __init__(self, forest: DomForest):
        self.is_text = forest.chars > 0
        self.chars = forest.subtree_sums(forest.chars)
        self.link_density = forest.subtree_sums(forest.link_chars) / np.maximum(
            self.chars, 1
        )
        self.page_share = self.chars / np.maximum(self.chars[forest.root], 1)
        self.tags = forest.subtree_sums(forest.inline_tags + ~self.is_text)
        self.paragraphs = forest.subtree_sums(
            self.is_text & (forest.group == GROUP_BY_TAG["p"])
        )
        self.is_headline = self.is_text & (forest.group == GROUP_BY_TAG["h1"])
        self.headlines = forest.subtree_sums(self.is_headline)
        self.articles = forest.subtree_sums(forest.hints == CONTENT_HINT)


def _density_features(
    forest: DomForest, subtrees: _SubtreeStats
) -> Iterator[np.ndarray]:
    yield subtrees.is_text
    yield subtrees.chars / (subtrees.tags + 1)
    for nodes in (slice(None), forest.parent, forest.parent[forest.parent]):
        yield subtrees.chars[nodes]
        yield subtrees.link_density[nodes]
        yield subtrees.page_share[nodes]
        yield subtrees.paragraphs[nodes]
        yield subtrees.headlines[nodes]


def _attribute_features(
    forest: DomForest, subtrees: _SubtreeStats
) -> Iterator[np.ndarray]:
    yield from (forest.group == group for group in range(INLINE_GROUP + 1))
    yield from (
        forest.hints[forest.suspect] >> bit & 1 for bit in range(len(HINT_WORDS))
    )
    yield forest.hints & CONTENT_HINT
    yield forest.hints > CONTENT_HINT
    yield np.sign(forest.suspect - forest.article)
    yield subtrees.articles
    yield subtrees.articles[forest.root]
    # A hint is a weaker signal when it is on a wrapper around most of the page.
    for hinted_ancestor in (forest.suspect, forest.article):
        has_hint = hinted_ancestor != forest.root
        yield has_hint
        yield has_hint & (
            subtrees.headlines[hinted_ancestor] + subtrees.articles[hinted_ancestor]
            == 0
        )
        for totals in (subtrees.page_share, subtrees.headlines, subtrees.articles):
            yield np.where(has_hint, totals[hinted_ancestor], -1)


def _position_features(
    forest: DomForest, subtrees: _SubtreeStats
) -> Iterator[np.ndarray]:
    def page_prefix_sums(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[forest.root]

    share_before = page_prefix_sums(forest.chars) / np.maximum(
        subtrees.chars[forest.root], 1
    )
    yield forest.depth
    yield forest.depth - forest.depth[forest.article]
    yield share_before
    yield 1 - share_before - subtrees.page_share
    yield page_prefix_sums(subtrees.is_headline)
    yield subtrees.headlines[forest.root]


def _landmark_features(
    forest: DomForest, subtrees: _SubtreeStats
) -> Iterator[np.ndarray]:
    """Yield features for the page's article markup and each node's relation to the headline block."""
    in_article = forest.article != forest.root
    yield forest.subtree_sums(subtrees.is_headline & in_article)[forest.root]
    article_chars = forest.subtree_sums(
        forest.chars * (forest.article > forest.suspect)
    )
    yield article_chars[forest.root] / np.maximum(subtrees.chars[forest.root], 1)

    text_counts = forest.subtree_sums(subtrees.is_text)
    has_headline_and_body = (subtrees.headlines > 0) & (
        text_counts > subtrees.headlines
    )
    is_innermost = has_headline_and_body & (
        forest.subtree_sums(has_headline_and_body) == 1
    )
    container = np.where(
        has_headline_and_body, np.arange(len(has_headline_and_body)), forest.parent
    )
    while (container[container] != container).any():
        container = container[container]
    yield np.where(has_headline_and_body[container], is_innermost[container], -1)
    yield forest.depth - forest.depth[container]
    yield subtrees.page_share[container]


def _prose(forest: DomForest, subtrees: _SubtreeStats) -> Iterator[np.ndarray]:
    """Yield features relating each node to the element with the page's highest prose score.

    Each text node adds to the scores of its three nearest ancestors, weighted by the square root of
    its non-link length. Scores are computed twice: over all text nodes, and over those without a
    boilerplate hint.
    """
    sqrt_lengths = np.sqrt(np.maximum(forest.chars - forest.link_chars, 0))
    for weights in (sqrt_lengths, sqrt_lengths * (forest.suspect <= forest.article)):
        scores = np.zeros(len(weights))
        ancestors = forest.parent
        for level_weight in (0.8, 1, 0.4):
            scores += level_weight * np.bincount(ancestors, weights, len(weights))
            ancestors = forest.parent[ancestors]
        max_scores = np.ones(len(scores))
        np.maximum.at(max_scores, forest.root, scores)
        scores /= max_scores[forest.root]
        yield scores
        yield forest.subtree_sums(scores == 1)
        ancestors = forest.parent
        for _ in range(int(forest.depth.max()).bit_length()):
            scores = np.maximum(scores, scores[ancestors])
            ancestors = ancestors[ancestors]
        yield scores
    for tag in ("h2", "button"):
        tag_counts = forest.subtree_sums(
            subtrees.is_text & (forest.group == GROUP_BY_TAG[tag])
        )
        yield from (tag_counts, tag_counts[forest.parent[forest.parent]])


def _sibling_features(
    forest: DomForest, subtrees: _SubtreeStats
) -> Iterator[np.ndarray]:
    """Yield sibling features. Text nodes rarely have siblings, so they use their block's values."""
    nodes = np.arange(len(forest.parent))
    block = np.where(subtrees.is_text, forest.parent, nodes)
    is_child = forest.depth > 0
    group_keys = forest.parent * (INLINE_GROUP + 1) + forest.group
    sibling_counts = np.maximum(np.bincount(forest.parent, is_child), 1)[forest.parent]
    max_child_chars = np.ones(len(nodes), subtrees.chars.dtype)
    np.maximum.at(max_child_chars, forest.parent, subtrees.chars * is_child)
    yield sibling_counts[block]
    yield (np.bincount(group_keys, is_child)[group_keys] / sibling_counts)[block]
    yield (subtrees.chars[forest.parent] / sibling_counts)[block]
    yield (subtrees.chars / max_child_chars[forest.parent])[block]
    yield (nodes == forest.parent + 1)[block]
    yield (forest.end == forest.end[forest.parent])[block]
