"""Select the container holding a page's main content, optionally using host-level path votes."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

from fraudmart.llm.html_tree import Element, HtmlTree


class Page:
    """A page's containers, grouped by DOM path and scored by non-link text length."""

    def __init__(self, html: str):
        self._tree = HtmlTree(html)
        self._own_prose = _own_prose(self._tree)
        self._alike = _group_by_paths(self._own_prose)

    def best_container(self) -> Element | None:
        """Return the likeliest article container, ignoring votes, or None if there is no content."""

        def score(elements: list[Element]) -> int:
            return _weight(elements[0]) * sum(
                self._own_prose[element] for element in elements
            )

        best_group = max(self._alike.values(), key=score, default=None)
        return best_group and _expand_container(best_group[0])

    def main_text(self, votes: Mapping[str, int]) -> str:
        """Extract the text at the paths with the most ``votes``, falling back to ``best_container``.

        If the top-voted container is present but empty, the page is treated as having no article.
        """
        tree, best = self._tree, self.best_container()
        if not best:
            return ""

        def rank_key(paths: tuple[str, str]) -> tuple[int, int, int]:
            """Rank by generalized-path votes, then exact-path votes, then weighted text length.

            Positional paths can shift between pages, so their exact votes are weighted by length.
            """
            elements = self._alike[paths]
            exact_votes, general_votes = (votes.get(path, 0) for path in paths)
            text_score = sum(_weight(element) * element.prose for element in elements)
            return (
                general_votes,
                exact_votes * _has_name_or_title(elements[0]),
                (exact_votes + general_votes) * text_score,
            )

        candidates = (
            paths
            for paths, elements in self._alike.items()
            if _can_override_best(elements[0], best)
        )
        selected = max([best.paths(), *candidates], key=rank_key)
        empty_container_votes = (
            votes.get(element.paths()[1], 0) for element in tree.empty_containers
        )
        if (
            not best.is_article
            and max(empty_container_votes, default=0) > rank_key(selected)[0]
        ):
            return ""
        block_indices = (
            i
            for element in self._alike[selected]
            for i in range(element.start, element.end)
        )
        return "\n".join(
            tree.blocks[i].text for i in sorted(block_indices) if tree.is_content[i]
        )


def _own_prose(tree: HtmlTree) -> Counter:
    """Count non-link content characters per container, excluding nested containers."""
    totals = Counter()
    for (_, non_link_chars, element), is_content in zip(tree.blocks, tree.is_content):
        if is_content:
            while element.parent and not element.is_container:
                element = element.parent
            totals[element] += non_link_chars
    return totals


def _group_by_paths(
    containers: Iterable[Element],
) -> dict[tuple[str, str], list[Element]]:
    """Group the containers and their ancestors by DOM path."""
    groups, seen = defaultdict(list), set()
    for container in containers:
        for element in container.ancestry():
            if element in seen:
                break
            seen.add(element)
            groups[element.paths()].append(element)
    return groups


def _weight(container: Element) -> int:
    """Return a score multiplier favoring containers in an article or ``main``, or with the title."""
    ancestors = list(container.ancestry())
    in_article = any(element.is_article for element in ancestors)
    in_main = any(element.tag == "main" for element in ancestors)
    return (
        1
        + 4 * in_article
        + in_main
        + 2 * (container.holds_title and len(ancestors) > 1)
    )


def _expand_container(container: Element) -> Element:
    """Expand to the enclosing article, or else to ancestors that add headings or paragraphs."""
    articles = [element for element in container.ancestry() if element.is_article]
    if articles:
        return max(reversed(articles), key=lambda element: element.tag == "article")
    for parent in container.ancestry():
        if parent is not container and parent.is_container:
            if container.holds_title or not parent.has_paragraphs:
                break
            container = parent
    return container


def _has_name_or_title(container: Element) -> bool:
    return bool(container.names or container.holds_title)


def _can_override_best(container: Element, best: Element) -> bool:
    """Return whether votes may select ``container`` over ``best``.

    This guards against a path from one page layout matching another layout by coincidence.
    """
    if not best.holds_title or not best.parent:
        return bool(container.parent)
    return _has_name_or_title(container) and container not in best.ancestry()
