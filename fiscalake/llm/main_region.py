"""Main content detection: separate the article from adverts, comments and teasers, which also vary between pages."""

import re
from collections.abc import Sequence
from itertools import compress

from fiscalake.llm.outlines import Outline
from fiscalake.llm.page_blocks import FLOW_TAGS

# Tags, and first or last words of class names, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("nav aside header footer form dialog menu".split())
_BOILERPLATE_WORDS = frozenset("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar search
    header masthead banner footer contentinfo copyright sidebar aside complementary widget related recommended
    notice alert cookie cookies consent popup modal dialog newsletter subscribe share sharing social
    ad ads adsense advert adverts advertisement advertising promo sponsor sponsored
    comment comments reply replies
    """.split())
# Class names that describe an article or its surrounding layout, even if they contain a boilerplate word.
_IGNORED_CLASS_PATTERN = re.compile(
    r"(has|with|without|no|tag|category)-|(article|entry|post|story)-header$"
)

# Minimum fraction of a container's variable text a child needs to be treated as containing the whole article.
_DOMINANT_TEXT_SHARE = 0.6


def candidate_weights(outline: Outline, weights: Sequence[float]) -> list[float]:
    """Return the node weights, zeroing boilerplate and anything outside the main `<article>`, if there is one."""
    weights, article_end, total_weight = list(weights), 0, sum(weights)
    for node, tag in enumerate(outline.tags):
        if tag in ("article", "main"):
            article_end = max(article_end, outline.ends[node])
        if _is_boilerplate(outline.labels[node]):
            # Some layouts wrap the whole page in a form, and an article may have its own header.
            subtree = outline.below(node)
            may_be_content = 2 * sum(weights[subtree]) > total_weight or (
                tag in ("header", "article") and node < article_end
            )
            if "main" not in outline.tags[subtree] and not (
                may_be_content and "h1" in outline.tags[subtree]
            ):
                weights[subtree] = [0] * (subtree.stop - node)
    article_range = _find_declared_article(outline, weights)
    return [
        weight if not article_range or node in article_range else 0
        for node, weight in enumerate(weights)
    ]


def article_nodes(outline: Outline, weights: Sequence[float]) -> set[int]:
    """Return the article's nodes, given the amount of variable text in each node.

    Unless the page declares it with `<article>`, the article spans from the headline to the end of the
    innermost container with most of that text.
    """
    weights = candidate_weights(outline, weights)
    region = _find_declared_article(outline, weights)
    if not region:
        container = _find_content_container(outline, weights)
        headlines = [
            node
            for node in range(outline.ends[container])
            if outline.tags[node] == "h1" and weights[node]
        ]
        region = range(min([container, *headlines[-1:]]), outline.ends[container])
    return {node for node in region if weights[node]}


def _is_boilerplate(label: str) -> bool:
    tag, *names = label.split(".")
    name_parts = (
        name.split("-")
        for name in (tag, *names)
        if not _IGNORED_CLASS_PATTERN.match(name)
    )
    return tag in _BOILERPLATE_TAGS or any(
        {parts[0], parts[-1]} & _BOILERPLATE_WORDS for parts in name_parts
    )


def _find_declared_article(outline: Outline, weights: Sequence[float]) -> range:
    """Return the node range of the main `<article>` and its similar siblings; empty if absent or only a teaser."""

    def rank_key(node: int) -> tuple[bool, float]:
        subtree = outline.below(node)
        return "h1" in compress(outline.tags[subtree], weights[subtree]), sum(
            weights[subtree]
        )

    main_article = max(
        (node for node, tag in enumerate(outline.tags) if tag == "article"),
        key=rank_key,
        default=None,
    )
    if main_article is None:
        return range(0)
    (has_headline, weight), (page_has_headline, total_weight) = rank_key(
        main_article
    ), rank_key(0)
    if page_has_headline > has_headline or (
        not has_headline and 0 < weight < (1 - _DOMINANT_TEXT_SHARE) * total_weight
    ):
        return range(0)
    siblings = next(
        children for children in outline.children if main_article in children
    )
    similar_siblings = [
        node
        for node in siblings
        if (outline.labels[node], rank_key(node)[0])
        == (outline.labels[main_article], has_headline)
    ]
    return range(similar_siblings[0], outline.ends[similar_siblings[-1]])


def _find_content_container(
    outline: Outline, weights: Sequence[float], node: int = 0
) -> int:
    """Descend while one child has most of the text and is neither a paragraph nor one of several similar sections."""
    child_weights = {
        child: weight
        for child in outline.children[node]
        if (weight := sum(weights[outline.below(child)]))
    }
    child = max(child_weights, key=child_weights.get, default=None)
    if (
        child is None
        or outline.tags[child] in FLOW_TAGS
        or child_weights.pop(child)
        < _DOMINANT_TEXT_SHARE * sum(weights[outline.below(node)])
    ):
        return node

    def get_signature(sibling: int) -> str | list[str]:
        is_generic = outline.labels[sibling] in ("div", "tr", "td")
        return (
            outline.lines[outline.below(sibling)]
            if is_generic
            else outline.labels[sibling]
        )

    if get_signature(child) in map(get_signature, child_weights) or {"h1", "p"} <= {
        outline.tags[sibling] for sibling in child_weights
    }:
        return node
    return (
        child
        if outline.tags[child] == "article"
        else _find_content_container(outline, weights, child)
    )
