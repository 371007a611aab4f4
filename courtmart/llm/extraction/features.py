"""Extract model features from each block's text, ancestors and location in the page.

Locations are relative to the main container ("core" in feature names), which is the container most
likely to be the article body. All features are language-independent.
"""

from bisect import bisect
from collections import Counter
from collections.abc import Container, Iterator

from courtmart.llm.extraction.blocks import CONTENT, HEADINGS, Block, Element, Page

# Tags that structure running text. Their blocks are assigned to the enclosing container.
_FLOW_TAGS = HEADINGS | set(
    "blockquote dd dl dt figcaption figure li ol p pre table tbody tfoot thead tr ul".split()
)
_SENTENCE_ENDS = tuple(".!?…。")
_WORD_COUNT_BINS = (2, 4, 8, 16, 40)
_LINK_DENSITY_BINS = (0.01, 0.4, 0.8)
# Multipliers applied to block scores when selecting the main container.
_BOILERPLATE_ANCESTOR_WEIGHT = 0.01
_CONTENT_BONUS = 4
_HEADLINE_PROXIMITY = 12


def extract_block_features(page: Page) -> list[tuple[str, ...]]:
    """Return the names of the active features for each block."""
    if not page.blocks:
        return []
    roles = resolve_inherited_roles(page)
    containers, wrappers = _find_containers(page)
    headline = _find_headline(page, roles)
    main_container = _find_main_container(page, roles, containers, headline)
    main_ancestors = set(_iter_self_and_ancestors(main_container))
    local_roles = resolve_inherited_roles(page, ignoring=main_ancestors)
    regions = _assign_regions(page, main_container, main_ancestors, headline)

    signature_scores = Counter()
    link_share_sums = Counter()
    block_counts = Counter(containers)
    for block, container, wrapper in zip(page.blocks, containers, wrappers):
        link_share_sums[container] += block.link_share
        if (
            container is main_container
            and local_roles[block.holder] <= {CONTENT}
            and block is not headline
        ):
            signature_scores[block.box.tag, block.box.style, wrapper] += _score_block(
                block
            )
    dominant_signature = max(signature_scores, key=signature_scores.get, default=None)
    headline_region = headline and regions[headline.box]
    has_content_signal = CONTENT in main_container.roles or headline_region not in (
        None,
        "outside",
    )
    context_features = [
        f"core within {role}, {has_content_signal}"
        for role in sorted(roles[main_container])
    ]

    features = []
    for block, container, wrapper in zip(page.blocks, containers, wrappers):
        tag = "heading" if block.box.tag in HEADINGS else block.box.tag
        region = "headline" if block is headline else regions[block.box]
        location = (
            "nested" if region == "core" and container is not main_container else region
        )
        link_density_bin = bisect(_LINK_DENSITY_BINS, block.link_share)
        base_features = (
            f"tag {tag}",
            f"tag {tag} in {wrapper}",
            f"words {bisect(_WORD_COUNT_BINS, block.text.count(' ') + 1)}",
            f"links {link_density_bin}",
            f"links around {bisect(_LINK_DENSITY_BINS, link_share_sums[container] / block_counts[container])}",
            f"boilerplate {bool(local_roles[block.holder] - {CONTENT})}",
            f"usual {(block.box.tag, block.box.style, wrapper) == dominant_signature}",
            f"sentence {block.text.endswith(_SENTENCE_ENDS)}",
            f"headline in {headline_region}",
        )
        features.append(
            (
                location,
                f"{location}, container {container.tag}",
                f"parent {block.box.parent and block.box.parent.tag}",
                f"inline {block.holder is not block.box and block.holder.tag}",
                f"tag {tag}, links {link_density_bin}",
                *base_features,
                *(f"{location}, {feature}" for feature in base_features),
                *(f"within {role}" for role in sorted(local_roles[block.holder])),
                *(context_features if region != "outside" else ()),
            )
        )
    return features


def resolve_inherited_roles(
    page: Page, ignoring: Container[Element] = ()
) -> dict[Element, frozenset[str]]:
    """Map each element to its own and inherited roles. Elements in ``ignoring`` contribute none."""
    roles = {None: frozenset()}
    for element in page.elements:
        adds_roles = element.roles and element not in ignoring
        roles[element] = (
            roles[element.parent] | element.roles
            if adds_roles
            else roles[element.parent]
        )
    return roles


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _score_block(block: Block) -> float:
    """Score a block by its number of non-link characters, down-weighting short blocks."""
    non_link_chars = len(block.text) * (1 - block.link_share)
    return max(non_link_chars - 25, non_link_chars / 10)


def _find_containers(page: Page) -> tuple[list[Element], list[str]]:
    """Return each block's container and the tag of any single-block wrapper between the two.

    A container is the nearest ancestor that groups multiple blocks or has the content role.
    """
    block_counts = Counter(block.box for block in page.blocks)
    for element in reversed(page.elements):
        block_counts[element.parent] += block_counts[element]
    nearest = {None: (page.elements[0], "")}
    for element in page.elements:
        if element.tag in _FLOW_TAGS:
            nearest[element] = nearest[element.parent]
        elif (
            block_counts[element] > 1
            or CONTENT in element.roles
            or element.tag in ("html", "body")
        ):
            nearest[element] = element, ""
        else:
            nearest[element] = nearest[element.parent][0], element.tag
    containers, wrappers = zip(*(nearest[block.box] for block in page.blocks))
    return list(containers), list(wrappers)


def _find_headline(page: Page, roles: dict) -> Block | None:
    """Return the heading most likely to be the article title rather than the site name, if any."""

    def score_heading(block: Block) -> tuple[int, int]:
        block_roles = roles[block.holder]
        base_score = 2 * (block.box.tag == "h1") + 2 * (block.text in page.title)
        penalty = (block.link_share > 0.5) + bool(block_roles - {CONTENT})
        return base_score and base_score + (CONTENT in block_roles) - penalty, len(
            block.text
        )

    headings = (block for block in page.blocks if block.box.tag in HEADINGS)
    best = max(headings, key=score_heading, default=None)
    return best if best and score_heading(best)[0] > 1 else None


def _find_main_container(
    page: Page, roles: dict, containers: list[Element], headline: Block | None
) -> Element:
    weights = {None: 1.0}
    for element in page.elements:
        factor = (
            _BOILERPLATE_ANCESTOR_WEIGHT
            if element.roles and element.roles != {CONTENT}
            else 1
        )
        weights[element] = weights[element.parent] * factor
    scores = Counter()
    boosts = {}
    awaiting_body_text = False
    for block, container in zip(page.blocks, containers):
        block_weight = weights[block.holder] * (
            _CONTENT_BONUS if CONTENT in roles[block.holder] else 1
        )
        scores[container] += block_weight * (
            1 if block is headline else _score_block(block)
        )
        follows_headline = (
            awaiting_body_text and weights[block.holder] >= weights[headline.box]
        )
        if block is headline or (follows_headline and block.link_share < 0.5):
            boosts[container] = _HEADLINE_PROXIMITY
            awaiting_body_text = block is headline
    return max(
        scores, key=lambda container: scores[container] * boosts.get(container, 1)
    )


def _assign_regions(
    page: Page,
    main_container: Element,
    main_ancestors: set[Element],
    headline: Block | None,
) -> dict[Element, str]:
    """Map each element to a region: main container, matching sibling, same article or outside."""
    headline_ancestors = _iter_self_and_ancestors(headline.box if headline else None)
    article_roots = {
        next(
            (element for element in headline_ancestors if element in main_ancestors),
            None,
        ),
        next(
            (
                element
                for element in _iter_self_and_ancestors(main_container)
                if element.tag == "article"
            ),
            None,
        ),
    }
    sibling_key = (
        (main_container.parent, main_container.tag, main_container.style)
        if main_container.style or main_container.tag == "section"
        else None
    )
    regions = {None: "outside"}
    for element in page.elements:
        if element is main_container:
            regions[element] = "core"
        elif (element.parent, element.tag, element.style) == sibling_key:
            regions[element] = "twin"
        elif element in article_roots and element.tag not in ("html", "body"):
            regions[element] = (
                f"same {'article' if element.tag == 'article' else 'part'}"
            )
        else:
            regions[element] = regions[element.parent]
    return regions
