"""Extract the main content of a page using per-element statistics from its site's style tree."""

from collections.abc import Sequence
from typing import NamedTuple

from skyledger.llm.html_outline import HEADING_TAGS, Outline

# The more styles a node has, the more its importance depends on its presentation rather than on its children.
_ATTENUATION = 0.9
# Minimum fraction of its parent's information that a subtree needs to be selected as the main content.
_MAIN_SHARE = 0.7
# Lower minimum that applies if the subtree contains the headline or is an article element.
_HINTED_SHARE = 0.3
# Importance at or above which a node's text varies across pages more than it repeats.
_VARIATION_THRESHOLD = 0.5
# Baseline importance, even for repeated text. Without it, a site of identical pages would have no main subtree.
_IMPORTANCE_FLOOR = 0.01

# Without a class, these are pruned only with their parent, since valid articles repeat headings, sentences and cells.
_PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
_ITEM_TAGS = {"li", "dt", "dd", "tr", "td", "th"}


class NodeStatistics(NamedTuple):
    """Statistics for one style tree node.

    Character counts are per page and exclude descendants. `content_chars` also excludes links and boilerplate.
    """

    styles: int
    style_entropy: float
    text_importance: float
    chars: float
    content_chars: float

    def shared_by(self, n_elements: int) -> "NodeStatistics":
        """Divide the character counts evenly among the elements that map to this node on one page."""
        return NodeStatistics(
            *self[:3], self.chars / n_elements, self.content_chars / n_elements
        )


def flag_boilerplate(outline: Outline) -> list[bool]:
    """Flag elements in subtrees marked as boilerplate, ignoring markers on elements that wrap the page's content."""
    elements = outline.elements
    chars = [0] * len(elements)
    for block in outline.blocks:
        chars[block.element] += len(block.text) - block.link_chars
    subtree_tags = [{element.tag} & {"main", "h1"} for element in elements]
    for index in range(len(elements) - 1, 0, -1):
        if elements[index].tag == "article" and "h1" in subtree_tags[index]:
            subtree_tags[index].add("main")
        chars[elements[index].parent] += chars[index]
        subtree_tags[elements[index].parent] |= subtree_tags[index]
    is_boilerplate = [False]
    for element, tags, size in zip(elements[1:], subtree_tags[1:], chars[1:]):
        is_wrapper = (
            "main" in tags
            or size == chars[0]
            and element.tag == "form"
            or "h1" in tags
            and 2 * size > chars[0]
        )
        is_boilerplate.append(
            is_boilerplate[element.parent] or bool(element.marks) and not is_wrapper
        )
    return is_boilerplate


class _Page:
    """A page's element tree, with character counts and composite importance for each subtree."""

    def __init__(
        self,
        parents: Sequence[int],
        labels: Sequence[str],
        nodes: Sequence[NodeStatistics],
    ) -> None:
        self.parents, self.labels = parents, labels
        self.tags = [label.partition(" ")[0] for label in labels]
        self.children: list[list[int]] = [[] for _ in parents]
        self.chars = [node.chars for node in nodes]
        self.content = [node.content_chars for node in nodes]
        self.information = [
            node.content_chars * (node.text_importance + _IMPORTANCE_FLOOR)
            for node in nodes
        ]
        self.importance = [0.0] * len(parents)
        weighted_sums = [node.content_chars * node.text_importance for node in nodes]
        for index in reversed(range(len(parents))):
            if self.content[index]:
                content_weight = (
                    _ATTENUATION ** nodes[index].styles if self.children[index] else 1
                )
                style_score = (1 - content_weight) * nodes[index].style_entropy
                self.importance[index] = (
                    style_score
                    + content_weight * weighted_sums[index] / self.content[index]
                )
            if index:
                parent = parents[index]
                self.children[parent].append(index)
                weighted_sums[parent] += self.content[index] * self.importance[index]
                for totals in (self.chars, self.content, self.information):
                    totals[parent] += totals[index]

    def most_informative(self, tag: str) -> int | None:
        candidates = (
            index
            for index, name in enumerate(self.tags)
            if name == tag and self.information[index]
        )
        return max(candidates, key=self.information.__getitem__, default=None)

    def headline(self) -> int | None:
        """Return the best `h1`, scored by its importance times the information of its enclosing article (or parent)."""
        enclosing_article = [0]
        for index in range(1, len(self.tags)):
            enclosing_article.append(
                index
                if self.tags[index] == "article"
                else enclosing_article[self.parents[index]]
            )

        def score_heading(index: int) -> float:
            container = enclosing_article[index] or self.parents[index]
            return (self.importance[index] + _IMPORTANCE_FLOOR) * self.information[
                container
            ]

        headings = (
            index
            for index, tag in enumerate(self.tags)
            if tag == "h1" and self.information[index]
        )
        return max(headings, key=score_heading, default=None)

    def path_to(self, index: int | None) -> list[int]:
        """Return the element and its ancestors, innermost first, excluding the root."""
        path = []
        while index:
            path.append(index)
            index = self.parents[index]
        return path

    def continues(self, sibling: int, subtree: int) -> bool:
        """Check whether `sibling` continues the article in `subtree` with page-specific prose or a similar section."""
        is_similar = self.labels[sibling] == self.labels[subtree] and self.labels[
            subtree
        ] not in ("div", "tr", "td")
        return self.importance[sibling] >= _VARIATION_THRESHOLD and (
            is_similar or self.tags[sibling] in _PROSE_TAGS - {"h1"}
        )

    def is_important(self, index: int, threshold: float) -> bool:
        return (
            self.content[index] > 0
            and self.importance[index] * self.content[index]
            >= threshold * self.chars[index]
        )

    def is_widget(self, index: int, threshold: float) -> bool:
        """Detect a minor container with a fixed title, such as "Your views". Its contents are boilerplate too."""
        is_minor = 2 * self.information[index] < self.information[self.parents[index]]
        is_container = (
            self.tags[index] in ("div", "section")
            and self.labels[index] != self.tags[index]
        )
        title = min(self.children[index], default=None)
        return (
            is_minor
            and is_container
            and title is not None
            and self.content[title] > 0
            and self.importance[title] < threshold
        )

    def main_branch(self, headline: int | None) -> int:
        """Return the headline's enclosing article, else a sufficiently informative one, else the dominant subtree."""
        headline_path = self.path_to(headline)
        if articles := [
            index for index in headline_path if self.tags[index] == "article"
        ]:
            return articles[0]
        article = self.most_informative("article")
        if article and self.information[article] >= _HINTED_SHARE * self.information[0]:
            return article
        main = self.most_informative("main") or 0
        hinted = set(headline_path)
        while child := self._main_child(main, hinted):
            main = child
        return main

    def _main_child(self, index: int, hinted: set[int]) -> int | None:
        def score_child(child: int) -> float:
            min_share = _HINTED_SHARE if child in hinted else _MAIN_SHARE
            return self.information[child] / (min_share * self.information[index])

        candidates = [
            child for child in self.children[index] if self.information[child]
        ]
        best = max(candidates, key=score_child, default=None)
        if (
            best is None
            or score_child(best) < 1
            or not (self.children[best] or self.tags[best] == "td")
        ):
            return None
        return (
            None
            if any(self.continues(child, best) for child in candidates if child != best)
            else best
        )


def compute_keep_mask(
    parents: Sequence[int],
    labels: Sequence[str],
    nodes: Sequence[NodeStatistics],
    min_importance: float,
) -> list[bool]:
    """Keep the headline and main subtree, pruning descendants below `min_importance` times that subtree's importance.

    Each descendant's importance is scaled by the fraction of its text that is neither links nor boilerplate.
    """
    page = _Page(parents, labels, nodes)
    headline = page.headline()
    main = page.main_branch(headline)
    threshold = min_importance * page.importance[main]
    # Rows and cells directly under the main element are page layout, so they are pruned like any other subtree.
    layout = {
        main,
        *(child for child in page.children[main] if page.tags[child] == "tr"),
    }
    keep_mask = [index == main for index in range(len(parents))]
    for index in range(main + 1, len(parents)):
        if keep_mask[parents[index]]:
            is_exempt = (
                labels[index] in _PROSE_TAGS
                or labels[index] in _ITEM_TAGS
                and parents[index] not in layout
            )
            keep_mask[index] = (
                is_exempt
                or page.is_important(index, threshold)
                and not page.is_widget(index, threshold)
            )
    if headline and page.is_important(headline, threshold):
        keep_mask[headline] = True
    return keep_mask
