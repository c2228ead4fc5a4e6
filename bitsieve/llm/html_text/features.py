"""Classifier features derived from each DOM node's subtree, markup hints, depth and siblings."""

from __future__ import annotations

import numpy as np

from bitsieve.llm.html_text.dom import HINTS, Nodes

_INHERITED_HINTS = ("main", "main_word", "header", "header_word")
# Minimum number of non-link characters for a block to count as prose.
_PROSE_LENGTH = 80


def extract_node_features(nodes: Nodes) -> np.ndarray:
    """Return a matrix with one row per feature and one column per node."""
    node_idx = np.arange(len(nodes.texts))
    parent = nodes.parent
    root = nodes.root
    nonlink_length = nodes.length - nodes.link_length
    subtree_length = nodes.below(nodes.length)
    subtree_nonlink = nodes.below(nonlink_length)
    link_density = 1 - _safe_ratio(subtree_nonlink, subtree_length)
    is_boilerplate = boilerplate_mask(nodes)
    boilerplate_depth = nodes.above(is_boilerplate)
    subtree_prose = nodes.below(
        nonlink_length * (nonlink_length >= _PROSE_LENGTH) * (boilerplate_depth == 0)
    )
    text_offset = np.cumsum(nonlink_length) - nonlink_length

    subtree_features = [
        nodes.length > 0,
        subtree_length,
        link_density,
        _safe_ratio(subtree_length, nodes.end - node_idx),
        _safe_ratio(subtree_nonlink, nodes.below(nodes.length > 0)),
        _safe_ratio(subtree_nonlink, subtree_nonlink[root]),
        _safe_ratio(subtree_prose, subtree_prose[root]),
        _safe_ratio(subtree_prose[parent], subtree_prose[root]),
        _safe_ratio(text_offset - text_offset[root], subtree_nonlink[root]),
        nodes.depth,
    ]
    hint_features = [nodes.hinted(hint) for hint in HINTS] + [boilerplate_depth]
    hint_features += [
        (nodes.above(nodes.hinted(hint)) > 0) & (boilerplate_depth == 0)
        for hint in _INHERITED_HINTS
    ]
    for hint in ("main", "main_word"):
        landmarks = nodes.hinted(hint) & (boilerplate_depth == 0)
        num_below = nodes.below(landmarks)
        num_above = nodes.above(landmarks)
        hint_features += [
            num_below > 0,
            (num_below[root] > 0) & (num_below == 0) & (num_above == 0),
        ]

    # The content root is the innermost multi-block element with nearly all of the page's prose.
    has_most_prose = (subtree_prose >= 0.8 * subtree_prose[root]) & (
        nodes.below(nodes.length > 0) > 1
    )
    is_content_root = has_most_prose & (nodes.below(has_most_prose) == 1)
    next_sibling = np.minimum(nodes.end, len(node_idx) - 1)
    has_next = (nodes.end < nodes.end[parent]) & (nodes.depth > 0)
    prev_sibling = np.full(len(node_idx), -1)
    prev_sibling[next_sibling[has_next]] = node_idx[has_next]
    parent_child_count = np.bincount(parent, nodes.depth > 0, len(node_idx))[parent]
    sibling_features = [
        has_most_prose,
        nodes.above(is_content_root),
        parent_child_count,
        _safe_ratio(subtree_length, subtree_length[parent]),
        _safe_ratio(subtree_length[parent], parent_child_count),
        link_density[parent],
        link_density[parent[parent]],
        np.where(has_next, subtree_nonlink[next_sibling], -1),
        np.where(has_next, link_density[next_sibling], -1),
        np.where(prev_sibling >= 0, subtree_nonlink[prev_sibling], -1),
        np.where(prev_sibling >= 0, link_density[prev_sibling], -1),
    ]
    # A text block that is an only child has no siblings, so it uses its parent's features.
    source_idx = np.where(
        (nodes.length > 0) & (parent_child_count == 1), parent, node_idx
    )
    return np.array(
        subtree_features + hint_features + sibling_features, np.float32
    ).take(source_idx, axis=1)


def boilerplate_mask(nodes: Nodes) -> np.ndarray:
    """Return a mask of the elements whose markup identifies them as boilerplate.

    Elements containing ``main`` are excluded, since some sites wrap the whole page in a form.
    Names such as ``content-sidebar-wrap`` are ignored on a titled article and its ancestors.
    """
    is_titled_article = nodes.hinted("main") & (nodes.below(nodes.hinted("title")) > 0)
    has_boilerplate_name = nodes.hinted("furniture_word") & (
        nodes.below(is_titled_article) == 0
    )
    has_boilerplate_hint = (
        has_boilerplate_name | nodes.hinted("furniture") | nodes.hinted("control")
    )
    return (
        has_boilerplate_hint
        & (nodes.length == 0)
        & (nodes.below(nodes.hinted("page_main")) == 0)
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
