"""Match a host's template equivalence classes to a page and extract text from its content slots."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from innledger.llm.markup import CONTAINER_TAGS, PROSE_TAGS, Node

# Text blocks up to this length may be bylines; longer ones may be article paragraphs.
_MAX_BYLINE_CHARS = 60
_HEADING_TAGS = ("h1", "h2", "h3")


class TokenRole(NamedTuple):
    """A token's equivalence class, rank within it, min/max count per page and mean text length."""

    group: int
    rank: int
    group_size: int
    fewest: int
    most: int
    mean_chars: float

    @property
    def repeats(self) -> bool:
        """Whether the template emits the token in a loop whose length varies between pages."""
        return self.fewest < self.most


def is_template_candidate(node: Node, nodes: list[Node]) -> bool:
    """Return whether a node can be part of the template.

    Only unlabelled prose in a marked article is excluded: it is content however often it recurs.
    """
    if node.tag or not node.in_article:
        return True
    parent = nodes[node.parent]
    return (
        parent.labelled
        or parent.tag not in PROSE_TAGS
        and parent.tag not in ("article", "td")
    )


def fit_template(
    nodes: list[Node], roles: dict[int, TokenRole]
) -> dict[int, TokenRole]:
    """Return the roles of nodes in valid equivalence classes, keyed by node index.

    A class is valid if it is ordered (its tokens appear as complete runs in the host's order) and
    nested (each run lies between two adjacent tokens of the enclosing class).
    """
    node_roles = {
        idx: roles[node.token] for idx, node in enumerate(nodes) if node.token in roles
    }
    expected_ranks = defaultdict(int)
    invalid_groups = set()
    for role in node_roles.values():
        if role.rank != expected_ranks[role.group]:
            invalid_groups.add(role.group)
        expected_ranks[role.group] = (role.rank + 1) % role.group_size
    invalid_groups.update(group for group, rank in expected_ranks.items() if rank)

    group_stack = []
    for role in node_roles.values():
        if role.group not in invalid_groups:
            if role.rank == 0:
                group_stack.append(role.group)
            while group_stack[-1] != role.group:
                invalid_groups.add(group_stack.pop())
            if role.rank == role.group_size - 1:
                group_stack.pop()
    return {
        idx: role
        for idx, role in node_roles.items()
        if role.group not in invalid_groups
    }


def main_text(nodes: list[Node], template: dict[int, TokenRole]) -> str:
    """Extract the main region's slot text, prepending the headline if it is outside the region.

    If the template leaves no slots, the host's pages are duplicates and the template is ignored.
    """
    text_indices = [
        idx for idx, node in enumerate(nodes) if node.text and not node.furniture
    ]
    slots = [idx for idx in text_indices if idx not in template]
    if not slots:
        slots, template = text_indices, {}
    article_end, comments_start = _find_article_bounds(nodes, template, slots)
    weights = _compute_slot_weights(nodes, template, article_end, comments_start)
    regions = _find_main_regions(nodes, template, weights)
    region_indices = {
        idx for region in regions for idx in range(region, nodes[region].end)
    }
    selected = [idx for idx in slots if idx in region_indices and idx < comments_start]
    if selected and not nodes[regions[0]].has_headline:
        selected = (
            _find_headline(
                nodes, [idx for idx in slots if idx < regions[0]], selected[0]
            )
            + selected
        )
    return "\n".join(nodes[idx].text for idx in selected)


def _find_headline(
    nodes: list[Node], preceding_slots: list[int], first_slot: int
) -> list[int]:
    """Find the last h1 before the article.

    Falls back to an immediately preceding h2 if the article doesn't start with a heading.
    """
    if headlines := [
        idx for idx in preceding_slots if _get_parent_node(nodes, idx).tag == "h1"
    ]:
        return headlines[-1:]
    if _get_parent_node(nodes, first_slot).tag in _HEADING_TAGS:
        return []
    return [
        idx for idx in preceding_slots[-1:] if _get_parent_node(nodes, idx).tag == "h2"
    ]


def _find_article_bounds(
    nodes: list[Node], template: dict[int, TokenRole], slots: list[int]
) -> tuple[int, int]:
    """Return the indices of the article's last paragraph and the start of the comments after it.

    Each defaults to the end of the page. Both sections are template loops: the article repeats
    paragraphs, and the comments repeat records that start with a byline.
    """
    comment_indices = set()
    for idx, role in template.items():
        if (
            role.repeats
            and idx not in comment_indices
            and _starts_with_byline(nodes, slots, idx)
        ):
            comment_indices.update(range(idx, nodes[idx].end))

    def is_article_paragraph(idx: int) -> bool:
        role = template.get(nodes[idx].parent)
        in_prose_loop = (
            role is not None and role.repeats and role.mean_chars > _MAX_BYLINE_CHARS
        )
        return (
            in_prose_loop
            and _get_parent_node(nodes, idx).tag == "p"
            and idx not in comment_indices
        )

    article_end = next(filter(is_article_paragraph, reversed(slots)), len(nodes))
    comments_start = min(
        (idx for idx in comment_indices if idx > article_end), default=len(nodes)
    )
    while comments_start < len(nodes) and nodes[comments_start].parent > article_end:
        comments_start = nodes[comments_start].parent
    return article_end, comments_start


def _starts_with_byline(nodes: list[Node], slots: list[int], idx: int) -> bool:
    """Return whether an element starts with a byline followed by text in a different role."""
    if nodes[idx].tag not in ("div", "li"):
        return False
    first = bisect_left(slots, idx)
    if bisect_left(slots, nodes[idx].end) - first < 2:
        return False
    byline, body = (_get_parent_node(nodes, slot) for slot in slots[first : first + 2])
    is_byline = (
        nodes[slots[first]].chars <= _MAX_BYLINE_CHARS
        and byline.tag not in _HEADING_TAGS
    )
    return is_byline and body.tag in ("p", "div") and body.token != byline.token


def _get_parent_node(nodes: list[Node], idx: int) -> Node:
    return nodes[nodes[idx].parent]


def _compute_slot_weights(
    nodes: list[Node],
    template: dict[int, TokenRole],
    article_end: int,
    comments_start: int,
) -> list[float]:
    """Compute the length of slot text under each node that precedes the comments.

    Up to the end of the article, use the host's mean length where known, so that a short article
    still outweighs an advert. Otherwise use the length on this page.
    """
    weights = [0.0] * len(nodes)
    template_chars = [0] * len(nodes)
    for idx in range(comments_start - 1, 0, -1):
        node, role = nodes[idx], template.get(idx)
        if node.furniture:
            continue
        if node.text:
            (template_chars if role else weights)[idx] = node.chars
        elif (
            role
            and idx < article_end
            and (role.most == 1 or node.tag in PROSE_TAGS and weights[idx])
        ):
            weights[idx] = max(
                role.mean_chars - template_chars[idx], min(weights[idx], 1)
            )
        weights[node.parent] += weights[idx]
        template_chars[node.parent] += template_chars[idx]
    return weights


def _find_main_regions(
    nodes: list[Node], template: dict[int, TokenRole], weights: list[float]
) -> list[int]:
    """Find the article elements with a headline, or else the innermost dominant text container."""
    candidates = [
        idx
        for idx, node in enumerate(nodes)
        if node.tag == "article" and node.has_headline
    ]
    if articles := [idx for idx in candidates if weights[idx]]:
        token = nodes[max(articles, key=weights.__getitem__)].token
        return [idx for idx in articles if nodes[idx].token == token]

    region = 0
    while nodes[region].tag != "article":
        children = [idx for idx in _iter_children(nodes, region) if weights[idx]]
        tags = {nodes[idx].tag for idx in children}
        if not children or "p" in tags and (region or "h1" in tags):
            break
        best_child = max(children, key=weights.__getitem__)
        if role := template.get(best_child):
            is_repeated = role.repeats
        else:
            is_repeated = (
                sum(nodes[idx].token == nodes[best_child].token for idx in children) > 1
            )
        is_dominant = 2 * weights[best_child] > sum(weights[idx] for idx in children)
        if (
            is_repeated
            or not is_dominant
            or nodes[best_child].tag not in CONTAINER_TAGS
        ):
            break
        region = best_child
    return [region]


def _iter_children(nodes: list[Node], parent_idx: int) -> Iterator[int]:
    idx = parent_idx + 1
    while idx < nodes[parent_idx].end:
        yield idx
        idx = nodes[idx].end
