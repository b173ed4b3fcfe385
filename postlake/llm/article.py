"""Extract the article text from a page's HTML tree, given the site's template subtrees."""

from collections.abc import Iterator
from dataclasses import dataclass

from postlake.llm.html_tree import HEADINGS, PROSE, Element, ElementKind

# A block other than a paragraph or heading is treated as a menu if its link density exceeds this
# threshold and its non-link text is short enough to be labels.
_MENU_LINK_SHARE = 0.8
_MENU_LABEL_CHARS = 40
_PARAGRAPHS = HEADINGS | {"p", "pre", "blockquote", "li", "dt", "dd", "td", "th"}


@dataclass(frozen=True)
class SiteTemplate:
    """Hashes of subtrees on many (``recurring``) or nearly all (``pervasive``) pages of a site."""

    recurring: frozenset[int] = frozenset()
    pervasive: frozenset[int] = frozenset()


def article_text(
    elements: list[Element], template: SiteTemplate = SiteTemplate()
) -> tuple[str, int]:
    """Return the article text and the number of template subtrees removed from the page."""
    page = _Page(elements, template)
    return page.text(), len(page.deleted)


class _Page:
    def __init__(self, elements: list[Element], template: SiteTemplate) -> None:
        self._root, self._template = elements[0], template
        self.deleted = set(self._template_subtrees()) if template.recurring else set()
        # Number of non-link characters that each element would contribute to the text.
        self._weights = dict.fromkeys(elements, 0)
        # Largest such count for one group of sibling paragraphs anywhere in the element's subtree.
        self._runs = dict.fromkeys(elements, 0)
        for element in reversed(elements):
            if not self._is_dropped(element):
                self._weigh(element)

    def text(self) -> str:
        article = self._article()
        fragments, stack = [], [article]
        while stack:
            node = stack.pop()
            if type(node) is str:
                fragments.append(node)
            elif node is article or self._belongs(node, article):
                stack += [" ", *reversed(node.content), " "]
            else:
                fragments.append(" ")
        return " ".join("".join(fragments).split())

    def _template_subtrees(self) -> Iterator[Element]:
        """Yield the outermost template subtrees to remove.

        Articles also share stock sentences, so body text is removed only if it appears on nearly
        all pages. Even then it is kept if the page is a near-duplicate of a widely copied article.
        """
        recurring = self._template.recurring
        pervasive = self._template.pervasive
        stack = [(self._root, False)]
        while stack:
            parent, in_content = stack.pop()
            blocks = [child for child in parent.children if child.chars]
            leaves = [child for child in blocks if not child.children]
            content_styles = {
                (c.tag, c.classes) for c in leaves if c.digest not in recurring
            }
            shared = [
                c.chars for c in leaves if c.digest in pervasive and c.tag in PROSE
            ]
            is_near_duplicate = (
                in_content and len(shared) >= 3 and 2 * sum(shared) > parent.chars
            )
            for child in blocks:
                is_prose = (
                    child.tag in PROSE or (child.tag, child.classes) in content_styles
                )
                is_body = in_content and (
                    child.holds_headline or 2 * child.chars > parent.chars
                )
                is_article_text = (
                    is_body or is_prose and (in_content or bool(content_styles))
                )
                is_template = (
                    child.digest in pervasive and not is_near_duplicate
                    if is_article_text
                    else child.digest in recurring
                )
                is_content_root = child.kind in (ElementKind.MAIN, ElementKind.ARTICLE)
                if is_template and not child.holds_main:
                    yield child
                elif child.children:
                    stack.append((child, in_content or is_content_root))

    def _weigh(self, element: Element) -> None:
        weight = run = element.chars - element.link_chars
        max_child_run = 0
        for child in element.children:
            non_link_chars = child.chars - child.link_chars
            child_weight = self._weights[child]
            weight += child_weight - non_link_chars
            run += (0 if child.children else child_weight) - non_link_chars
            max_child_run = max(max_child_run, self._runs[child])
        self._weights[element], self._runs[element] = weight, max(run, max_child_run)

    def _is_dropped(self, element: Element) -> bool:
        if element.kind in (
            ElementKind.SUSPECT,
            ElementKind.COMMENTS,
        ) and not self._is_wrapper(element):
            return True
        return element.kind is ElementKind.SURROUNDING or element in self.deleted

    def _is_wrapper(self, element: Element) -> bool:
        """Return whether the element wraps the article, even if it is named like boilerplate."""
        has_article = element.holds_article and element.kind is not ElementKind.COMMENTS
        is_large = 2 * element.chars >= self._root.chars and element.tag != "header"
        return (
            element.holds_main or is_large and (element.holds_headline or has_article)
        )

    def _belongs(self, element: Element, article: Element) -> bool:
        if self._is_dropped(element):
            return False
        article_found = article is not self._root
        if element.kind is ElementKind.HEADER and not self._is_wrapper(element):
            return (
                article.kind is ElementKind.ARTICLE
                or article_found
                and element.holds_headline
            )
        link_heavy = element.link_chars > _MENU_LINK_SHARE * element.chars
        if link_heavy and not element.children:
            return element.tag in _PARAGRAPHS and (article_found or element.tag != "td")
        return (
            not link_heavy
            or self._runs[element] > _MENU_LABEL_CHARS
            or element.holds_headline
        )

    def _article(self) -> Element:
        """Return the element marked up as the article, or the one with the headline and body."""
        weight = self._weights.get
        scope = max(
            self._outermost(self._root, ElementKind.MAIN),
            key=weight,
            default=self._root,
        )
        candidates = self._outermost(scope, ElementKind.ARTICLE)
        best = max(
            candidates, key=lambda c: (c.holds_headline, weight(c)), default=None
        )
        if best and best.holds_headline:
            return best
        headline_outside = scope is not self._root and scope.holds_headline
        if best and not headline_outside and self._runs[best] == self._runs[scope]:
            return best

        while headline_blocks := [
            c for c in scope.children if c.holds_headline and c.children
        ]:
            best = max(headline_blocks, key=weight)
            peers = [
                c
                for c in scope.children
                if (c.tag, c.classes) == (best.tag, best.classes)
            ]
            # Siblings with the same tag and classes and their own paragraphs continue the article.
            has_more_sections = any(
                c is not best and 2 * self._runs[c] > weight(c) for c in peers
            )
            is_header = best.kind is ElementKind.HEADER and not self._is_wrapper(best)
            if (
                has_more_sections
                and best.tag != "td"
                or is_header
                or self._runs[best] < self._runs[scope]
            ):
                break
            scope = best
        return scope

    def _outermost(self, scope: Element, kind: ElementKind) -> Iterator[Element]:
        stack = scope.children[::-1]
        while stack:
            element = stack.pop()
            if self._weights[element] and element.kind is kind:
                yield element
            elif self._weights[element]:
                stack += reversed(element.children)
