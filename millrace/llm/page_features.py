"""Extract markup, text and structural features for every DOM node in a batch of pages."""

from collections.abc import Sequence

import numpy as np

from millrace.llm.arrays import sizes_to_offsets, parent_indices, safe_divide
from millrace.llm.crf import BOILERPLATE, CONTENT, UNKNOWN, Forest, group_nodes_by_depth
from millrace.llm.dom import NodeHint, NodeKind, Page


class PageTrees:
    """The DOM nodes and text lengths of one or more pages, indexed consecutively across pages."""

    def __init__(self, pages: Sequence[Page]):
        sizes = np.array([len(page.nodes) for page in pages])
        self.roots = sizes_to_offsets(sizes)[:-1]
        self.page = parent_indices(sizes)
        nodes = np.array(list(zip(*(node for page in pages for node in page.nodes))))
        parent, self.depth, self.kind, self.hints, self.given_label = nodes
        self.parent = np.where(parent < 0, -1, parent + self.roots[self.page])
        self.levels = group_nodes_by_depth(self.depth)

        node, in_link, texts = zip(*(text for page in pages for text in page.texts))
        node = np.add(node, self.roots.repeat([len(page.texts) for page in pages]))
        n_chars = np.fromiter(map(len, map(str.strip, texts)), int)
        self.linked = np.bincount(node, n_chars * np.array(in_link), len(self.page))
        self.plain = np.bincount(node, n_chars, len(self.page)) - self.linked

    def forest(self) -> Forest:
        """Return the trees with their node features, all in the range [0, 1]."""
        plain_chars = self._within(self.plain)
        link_chars = self._within(self.linked)
        text_fraction = safe_divide(plain_chars, self._on_page(plain_chars))
        has_content_hint = self._has(NodeHint.CONTENT)
        is_content_area = has_content_hint | self._is(NodeKind.ARTICLE, NodeKind.MAIN)
        is_boilerplate = self._marked(text_fraction, is_content_area)
        in_boilerplate = self._below(is_boilerplate)
        is_candidate = ~is_boilerplate & ~in_boilerplate
        is_article = self._is(NodeKind.ARTICLE) & is_candidate

        title_score = 2.0 * self._is(NodeKind.TITLE) + (
            self._is(NodeKind.HEADING) & is_content_area[self.parent]
        )
        is_title = self._best(
            is_candidate * title_score * (1 + self._below(is_article))
        )
        contains_title = self._holds(is_title)
        is_title_parent = self._best(contains_title * ~is_title * (1.0 + self.depth))
        is_likely_content = is_article | (is_title_parent & (self.depth > 0))
        boost = (
            1
            + contains_title
            + has_content_hint
            + 3 * (is_likely_content | self._below(is_likely_content))
        )
        is_densest = self._best(self._density(is_candidate) * boost)
        contains_densest = self._holds(is_densest)
        is_common_ancestor = contains_densest & (
            contains_title | ~self._on_page(contains_title)
        )
        is_content_root = self._best(is_common_ancestor * (1.0 + self.depth))
        is_secondary_box = self._is(NodeKind.BOX) & ~contains_densest & ~contains_title
        is_peripheral = is_secondary_box & is_candidate & ~self._below(is_content_root)
        link_density = safe_divide(link_chars, plain_chars + link_chars)
        features = [
            np.ones(len(self.page)),
            *(self._is(kind) & is_candidate for kind in NodeKind),
            is_boilerplate,
            in_boilerplate,
            has_content_hint & is_candidate,
            self._below(is_article),
            self._within(is_article) > is_article,
            self._holds(self._is(NodeKind.CONTROL)) & is_secondary_box,
            link_density,
            link_density * (is_secondary_box | self._is(NodeKind.LIST)),
            text_fraction,
            np.minimum(np.log1p(plain_chars) / 8, 1),
            is_title,
            is_title_parent,
            contains_title,
            is_densest,
            contains_densest,
            is_content_root,
            is_common_ancestor & ~is_content_root,
            self._below(is_content_root),
            is_secondary_box & (self.depth == 1),
            is_peripheral,
            self._below(is_peripheral),
            is_common_ancestor & self._holds(is_peripheral),
        ]
        feature_matrix = np.column_stack(features)
        return Forest(self.parent, self.depth, feature_matrix, feature_matrix)

    def labels(self) -> np.ndarray:
        """Return each page's explicit labels, falling back to weak labels inferred from markup.

        On a page with a single article element, everything outside it is boilerplate, and its
        direct child headings and paragraphs without hints are content. Other nodes stay unknown.
        """
        explicit_labels = self.given_label.copy()
        is_labelled = self._on_page(self._holds(explicit_labels != UNKNOWN))
        explicit_labels[self.roots] = np.maximum(
            explicit_labels[self.roots], BOILERPLATE
        )
        for nodes in self.levels[1:]:
            unlabelled = nodes[explicit_labels[nodes] == UNKNOWN]
            explicit_labels[unlabelled] = explicit_labels[self.parent[unlabelled]]

        is_article = self._is(NodeKind.ARTICLE)
        is_titled_article = is_article & self._holds(self._is(NodeKind.TITLE))
        has_single_article = (self._within(is_article) == 1) & (
            self._within(is_titled_article) == 1
        )
        is_text = self._is(NodeKind.TITLE, NodeKind.HEADING, NodeKind.PARAGRAPH) & (
            self.hints == 0
        )
        cases = [
            (is_labelled, explicit_labels),
            (~self._on_page(has_single_article), UNKNOWN),
            (~is_article & ~self._below(is_article), BOILERPLATE),
            (is_article | (is_text & is_article[self.parent]), CONTENT),
        ]
        return np.select(*zip(*cases), UNKNOWN)

    def _marked(
        self, text_fraction: np.ndarray, is_content_area: np.ndarray
    ) -> np.ndarray:
        """Flag the nodes whose tag or name indicates boilerplate.

        The exceptions are a header that contains the article's title, and a form or a container
        with a name like ``sidebar-left`` that wraps the article.
        """
        is_article = self._is(NodeKind.ARTICLE)
        is_title = self._is(NodeKind.TITLE)
        contains_title = self._holds(is_title)
        contains_titled_article = self._holds(is_article & contains_title)
        in_fallback_area = (
            is_content_area | self._below(is_content_area)
        ) & ~self._on_page(contains_titled_article)
        is_last_title = self._best(is_title * np.arange(len(is_title)))
        is_content_header = contains_title & self._below(is_article)
        is_content_header |= self._holds(is_last_title) & in_fallback_area
        is_site_header = (
            self._is(NodeKind.HEADER) | self._has(NodeHint.HEADER)
        ) & ~is_content_header

        n_sibling_articles = np.bincount(self.parent + 1, is_article)[self.parent + 1]
        in_article_list = is_article & (n_sibling_articles > 1)
        is_content_start = self._best(
            1.0
            * (
                is_content_area & ~in_article_list
                | is_title & ~self._below(is_site_header)
            )
        )
        contains_main_text = (self._within(is_content_start) > is_content_start) & (
            text_fraction > 0.5
        )
        is_wrapper = (
            contains_main_text
            | contains_titled_article
            | self._holds(self._is(NodeKind.MAIN))
        )
        is_other_boilerplate = (
            self._is(NodeKind.CONTROL) | self._has(NodeHint.SURROUND)
        ) & ~is_wrapper
        return self._is(NodeKind.SURROUND) | is_site_header | is_other_boilerplate

    def _density(self, mask: np.ndarray) -> np.ndarray:
        """Score text density from a node's text, its paragraphs and downweighted other children."""
        is_text = self._is(
            NodeKind.TITLE, NodeKind.HEADING, NodeKind.PARAGRAPH, NodeKind.ITEM
        )
        n_chars = self.plain * mask
        child_chars = np.bincount(
            self.parent + 1, n_chars * np.where(is_text, 1, 0.6), len(n_chars) + 1
        )
        return n_chars * ~is_text + child_chars[1:]

    def _is(self, *kinds: NodeKind) -> np.ndarray:
        return np.isin(self.kind, kinds)

    def _has(self, hint: NodeHint) -> np.ndarray:
        return self.hints & hint > 0

    def _within(self, values: np.ndarray) -> np.ndarray:
        """Sum values over each node's subtree, including the node itself."""
        sums = values.astype(float)
        for nodes in reversed(self.levels[1:]):
            np.add.at(sums, self.parent[nodes], sums[nodes])
        return sums

    def _holds(self, flags: np.ndarray) -> np.ndarray:
        return self._within(flags) > 0

    def _on_page(self, values: np.ndarray) -> np.ndarray:
        """Propagate each root's value to every node in its page."""
        return values[self.roots][self.page]

    def _below(self, flags: np.ndarray) -> np.ndarray:
        """Flag the nodes that have a flagged ancestor."""
        is_descendant = np.zeros(len(flags), bool)
        for nodes in self.levels[1:]:
            is_descendant[nodes] = (
                is_descendant[self.parent[nodes]] | flags[self.parent[nodes]]
            )
        return is_descendant

    def _best(self, scores: np.ndarray) -> np.ndarray:
        """Flag the first highest-scoring node in each page, if its score is positive."""
        is_best = np.zeros(len(scores), bool)
        is_best[np.lexsort((-scores, self.page))[self.roots]] = True
        return is_best & (scores > 0)
