"""DOM node features, derived from a node's tags, names, subtree, siblings, ancestors and page.

An element whose text is all in one child is kept or dropped with that child. Such a chain is
collapsed into a single candidate: its top node, with the tags and names of all its members.
"""

from dataclasses import dataclass

import numpy as np

from caseload.llm.html_nodes import NODE_FLAGS, Nodes

_MIN_PAGES = 3
# In the context features, a name weight beyond this magnitude flags a region as likely boilerplate.
_MIN_INFORMATIVE_WEIGHT = 0.3


class CandidateNodes:
    """The nodes to classify: those with text that are roots or have a sibling with text.

    Attributes:
        places: Indices of the candidate nodes.
        tokens: Hashed name tokens of their chains; `owner` maps each token to its chain's top node.
    """

    def __init__(self, nodes: Nodes):
        self.nodes = nodes
        node_idx = np.arange(len(nodes.text))
        self.own_chars = np.fromiter(map(len, nodes.text), np.int64, len(node_idx))
        self.chars = nodes.subtree_sums(self.own_chars)
        has_all_parent_text = (self.chars > 0) & (
            self.chars == self.chars[nodes.parent]
        )
        top = np.where(has_all_parent_text, nodes.parent, node_idx)
        while (top != top[top]).any():
            top = top[top]
        self.top = top
        self.page = np.cumsum(nodes.depth == 0) - 1
        self.places = np.flatnonzero((top == node_idx) & (self.chars > 0))
        self.marks = np.zeros_like(nodes.marks)
        np.bitwise_or.at(self.marks, top, nodes.marks)
        has_text = self.chars[nodes.owner] > 0
        self.tokens = nodes.tokens[has_text]
        self.owner = top[nodes.owner[has_text]]


@dataclass(frozen=True)
class NameWeights:
    """Sorted hashed `tokens` and their weights, from -1 (always dropped) to 1 (always kept)."""

    tokens: np.ndarray
    leanings: np.ndarray

    @classmethod
    def fit(
        cls, candidates: CandidateNodes, is_eligible: np.ndarray, is_content: np.ndarray
    ) -> "NameWeights":
        """Fit token weights on the eligible nodes, counting each page once per token and label."""
        train_mask = is_eligible[candidates.owner]
        owner = candidates.owner[train_mask]
        observations = np.unique(
            [candidates.tokens[train_mask], candidates.page[owner], is_content[owner]],
            axis=1,
        )
        tokens, token_idx, page_counts = np.unique(
            observations[0], return_inverse=True, return_counts=True
        )
        weights = (
            2 * np.bincount(token_idx, observations[2], len(tokens)) - page_counts
        ) / (page_counts + 1)
        return cls(
            tokens[page_counts >= _MIN_PAGES], weights[page_counts >= _MIN_PAGES]
        )

    def of(self, tokens: np.ndarray) -> np.ndarray:
        """Look up the weight of each token, returning 0 for unknown tokens."""
        idx = np.searchsorted(self.tokens, tokens)
        return np.append(self.leanings, 0)[idx] * (
            np.append(self.tokens, -1)[idx] == tokens
        )


def _name_features(
    candidates: CandidateNodes, weights: NameWeights
) -> list[np.ndarray]:
    """Return each node's min, whole-word min, max and mean token weight, and its word count."""
    token_weights = weights.of(candidates.tokens)
    owner = candidates.owner
    n_nodes = len(candidates.top)
    is_whole_word = candidates.tokens % 2 == 0
    min_weight, min_word_weight, max_weight = np.zeros((3, n_nodes))
    np.minimum.at(min_weight, owner, token_weights)
    np.minimum.at(min_word_weight, owner[is_whole_word], token_weights[is_whole_word])
    np.maximum.at(max_weight, owner, token_weights)
    mean_weight = np.bincount(owner, token_weights, n_nodes) / np.maximum(
        np.bincount(owner, None, n_nodes), 1
    )
    return [
        min_weight,
        min_word_weight,
        max_weight,
        mean_weight,
        np.bincount(owner, is_whole_word, n_nodes),
    ]


def _sibling_features(candidates: CandidateNodes) -> tuple[np.ndarray, ...]:
    """Return each node's previous and next sibling with text, and its count of similar siblings.

    A missing sibling defaults to the node itself. Similar nodes share a parent and the same flags.
    """
    nodes = candidates.nodes
    order = candidates.places[nodes.depth[candidates.places] > 0]
    order = order[np.argsort(nodes.parent[order], kind="stable")]
    same_parent = nodes.parent[order[1:]] == nodes.parent[order[:-1]]
    prev_sibling = np.arange(len(nodes.text))
    next_sibling = np.arange(len(nodes.text))
    left = order[:-1][same_parent]
    right = order[1:][same_parent]
    prev_sibling[right], next_sibling[left] = left, right
    group_keys = nodes.parent << 32 | candidates.marks
    _, group_idx, group_sizes = np.unique(
        group_keys, return_inverse=True, return_counts=True
    )
    return prev_sibling, next_sibling, group_sizes[group_idx]


def features(candidates: CandidateNodes, weights: NameWeights) -> np.ndarray:
    """Build the feature matrix, with one row per node in `candidates.places`."""
    nodes = candidates.nodes
    own_chars = candidates.own_chars
    chars = candidates.chars
    parent = nodes.parent
    n_nodes = len(nodes.text)
    root = nodes.roots[candidates.page]
    subtree_sum = nodes.subtree_sums
    path_sum = nodes.path_sums
    parent_top = candidates.top[nodes.parent]

    def has_flag(*flags: str) -> np.ndarray:
        return (nodes.marks & sum(NODE_FLAGS[flag] for flag in flags)) != 0

    def sum_children(values: np.ndarray) -> np.ndarray:
        children = candidates.places[nodes.depth[candidates.places] > 0]
        return np.bincount(parent_top[children], values[children], n_nodes)

    leaves = np.flatnonzero(own_chars)
    starts_block = np.zeros(n_nodes, bool)
    starts_block[leaves] = np.diff(nodes.block[leaves], prepend=-1) > 0
    n_punct = np.fromiter(
        (text.count(".") + text.count(",") for text in nodes.text), np.int64, n_nodes
    )
    own_nonlink_chars = own_chars - nodes.link_chars
    n_blocks = np.maximum(subtree_sum(starts_block), 1)
    nonlink_chars = subtree_sum(own_nonlink_chars)
    link_density = 1 - (nonlink_chars + 1) / (chars + 1)
    page_share = nonlink_chars / np.maximum(nonlink_chars[root], 1)
    is_inline = has_flag("text", "inline") & (
        subtree_sum(~has_flag("text", "inline")) == 0
    )
    line_chars = np.where(
        is_inline, np.bincount(nodes.block, own_chars)[nodes.block], 0
    )

    # Layout wrappers often have names like "with-sidebar", so detect them by the headline inside.
    name_features = _name_features(candidates, weights)
    is_headline = has_flag("headline")
    is_wrapper = (subtree_sum(is_headline | has_flag("article")) > 0) & (
        page_share > 0.3
    )
    is_wrapper &= (subtree_sum(is_headline) > 0) | (subtree_sum(is_headline)[root] == 0)
    is_boilerplate = (
        has_flag("footer", "menu", "sidebar", "form", "notice") & ~is_wrapper
    )
    has_negative_name = (name_features[0] < -_MIN_INFORMATIVE_WEIGHT) & ~is_wrapper
    article_depth = path_sum(has_flag("article") & (path_sum(is_boilerplate) == 0))
    in_masthead = (
        path_sum(
            (has_flag("header") & ~is_wrapper | has_negative_name)
            & (article_depth == 0)
        )
        > 0
    )
    is_title = is_headline & (path_sum(is_boilerplate) == 0)
    is_title &= ~in_masthead | (subtree_sum(is_title & ~in_masthead)[root] == 0)

    # Prose is non-link text outside headings and tagged boilerplate. Clean prose also excludes
    # text under an element with a negatively weighted name.
    is_heading = has_flag("headline", "heading")
    prose = own_nonlink_chars * (
        path_sum(is_heading | is_boilerplate | has_flag("header") & ~is_wrapper) == 0
    )
    clean_prose = prose * (path_sum(has_negative_name) == 0)
    subtree_prose = subtree_sum(prose) * ~has_negative_name
    sibling_prose = sum_children(subtree_prose)[parent_top] - subtree_prose
    last_title = np.maximum.accumulate(
        np.where(is_title | (nodes.depth == 0), np.arange(n_nodes), 0)
    )
    chars_since_title = [
        np.cumsum(counts) - counts - np.cumsum(counts)[last_title]
        for counts in (prose, clean_prose)
    ]

    # A page's main container is the element whose direct paragraphs contain the most text.
    container = np.where(n_blocks[parent_top] == 1, parent[parent_top], parent)
    main_containers = np.zeros((2, n_nodes), bool)
    for is_main, counts in zip(main_containers, (prose, clean_prose)):
        is_main[
            np.lexsort((-np.bincount(container, counts, n_nodes), candidates.page))[
                nodes.roots
            ]
        ] = True
    landmarks = [
        *main_containers,
        is_title,
        has_flag("article") & (path_sum(is_boilerplate | has_negative_name) == 0),
    ]

    *siblings, n_similar = _sibling_features(candidates)
    is_paragraph = (candidates.marks & NODE_FLAGS["paragraph"]) != 0
    columns = [
        *((candidates.marks & bit) != 0 for bit in NODE_FLAGS.values()),
        *(has_flag("text"), has_flag("section"), is_inline),
        *name_features,
        *(name_features[i][parent_top] for i in (0, 2)),
        *(
            chars,
            n_blocks,
            link_density,
            chars / n_blocks,
            page_share,
            subtree_sum(n_punct) / (chars + 1),
        ),
        *(
            line_chars,
            line_chars - chars * is_inline,
            subtree_sum(is_heading),
            subtree_sum(has_flag("form")),
        ),
        *(
            sum_children(values)
            for values in (
                np.ones(n_nodes),
                is_heading,
                (n_similar > 1) & (n_blocks > 1),
            )
        ),
        sum_children(chars * is_paragraph) / (chars + 1),
        sum_children(subtree_prose) / (chars + 1),
        sum_children(has_flag("section") & ~has_flag("classed"))[parent_top],
        (subtree_sum(prose) == subtree_sum(prose)[parent])
        & (subtree_sum(is_title)[parent] > subtree_sum(is_title)),
        *(
            sibling_prose,
            sibling_prose / (chars + 1),
            chars / np.maximum(chars[parent], 1),
        ),
        *(
            subtree_sum(counts)[idx] - subtree_sum(counts)
            for counts in (prose, clean_prose)
            for idx in (parent, root)
        ),
        *chars_since_title,
        *(
            values[parent_top]
            for values in (n_blocks, link_density, page_share, n_similar)
        ),
        *(
            subtree_sum(mask)[idx] > 0
            for mask in landmarks
            for idx in (slice(None), parent, root)
        ),
        *(path_sum(mask)[parent] > 0 for mask in landmarks),
        *(
            subtree_sum(mask)[idx] > subtree_sum(mask)
            for mask in landmarks[1:3]
            for idx in siblings
        ),
        *(values[idx] for values in (chars, link_density) for idx in siblings),
        *(is_paragraph[idx] for idx in siblings),
        *(idx == np.arange(n_nodes) for idx in siblings),
        *(
            path_sum(has_flag(*flags))[parent] > 0
            for flags in (["code"], ["item", "table"], ["header"])
        ),
        *(
            path_sum(subtree_sum(main_containers[1]) == 0),
            last_title != root,
            nodes.depth,
            n_similar,
        ),
        (np.arange(n_nodes) - root) / (nodes.end[root] - root),
    ]
    return np.stack(
        [column[candidates.places] for column in columns], axis=1, dtype=np.float32
    )
