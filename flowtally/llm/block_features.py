"""Extract features for each leaf block of a page from its ancestors, position and text.

Class names have no hard-coded meaning; their weights are learned. They also depend on context.
Class names on an element that wraps the body text describe the page layout, as in "has-sidebar",
so only the names of elements below those wrappers count as a block's own.
"""

from collections import Counter
from dataclasses import dataclass

from flowtally.llm.html_blocks import BLOCK_TAGS, Block, Element

# HTML tag groups: headings, structure within a text, and the standard's semantic tags for
# peripheral and main content.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_STRUCTURE = _HEADINGS.union(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody th thead tr ul".split()
)
_PERIPHERAL_TAGS = frozenset("aside dialog footer nav".split())
_MAIN_CONTENT_TAGS = frozenset("article main".split())

_MAX_MARKS = 24
# Approximate size of the window after the title in which to search for the body text.
_OPENING_CHARS = 400
_OPENING_BLOCKS = 20


@dataclass(slots=True, eq=False)
class _Node:
    """An element spanning text blocks `first` to `last`, with state inherited from its ancestors."""

    tag: str
    names: tuple[str, ...]
    parent: "_Node | None"
    first: int
    last: int = -1
    # `holder` is the nearest enclosing container with multiple blocks. `route` hashes the
    # containers between the node and its holder, and `path` hashes all containers up to the root.
    holder: "_Node | None" = None
    route: int = 0
    path: int = 0
    block_tag: str = "body"
    main: "_Node | None" = None
    is_beside: bool = False
    marks: tuple[str, ...] = ()
    boxed: str = "no"

    def holds(self, index: int | None) -> bool:
        return index is not None and self.first <= index <= self.last

    def sum_of(self, prefix_sums: list[float]) -> float:
        return prefix_sums[self.last + 1] - prefix_sums[self.first]

    @property
    def is_container(self) -> bool:
        is_single_block_cell = self.tag == "td" and self.first == self.last
        return (
            self.tag in BLOCK_TAGS
            and self.tag not in _TEXT_STRUCTURE
            and not is_single_block_cell
        )


def _tree(blocks: list[Block]) -> tuple[list[_Node], list[_Node]]:
    """Build the element tree and return all nodes (parents first) and the node of each block."""
    nodes: dict[Element, _Node] = {}
    for index, block in enumerate(blocks):
        unvisited, element = [], block.element
        while element is not None and element not in nodes:
            unvisited.append(element)
            element = element.parent
        for element in reversed(unvisited):
            nodes[element] = _Node(
                element.tag, element.names, nodes.get(element.parent), index
            )
        nodes[block.element].last = index
    root, *descendants = nodes.values()
    for node in reversed(descendants):
        node.parent.last = max(node.parent.last, node.last)
    root.holder = root
    for node in descendants:
        parent = node.parent
        signature = (node.tag, node.names[:2])
        node.holder, node.route, node.path = parent.holder, parent.route, parent.path
        if node.is_container:
            node.path, node.route = hash((parent.path, signature)), hash(
                (parent.route, signature)
            )
            if node.first < node.last:
                node.holder, node.route = node, 0
        node.block_tag = node.tag if node.tag in BLOCK_TAGS else parent.block_tag
        node.main = node if node.tag in _MAIN_CONTENT_TAGS else parent.main
        node.is_beside = parent.is_beside or node.tag in _PERIPHERAL_TAGS
    return [root, *descendants], [nodes[block.element] for block in blocks]


class _PageOutline:
    """Estimated positions of a page's title and body text, without interpreting class names."""

    def __init__(self, blocks: list[Block]):
        self.blocks = blocks
        nodes, self.leaves = _tree(blocks)
        self._prose = [0.0]
        self._linked = [0.0]
        self._all = [0]
        for block, leaf in zip(blocks, self.leaves):
            total_chars = len(block.text)
            link_chars = len(block.text) * block.link_share
            prose_chars = 0 if leaf.block_tag in _HEADINGS else total_chars - link_chars
            self._prose.append(self._prose[-1] + prose_chars)
            self._linked.append(self._linked[-1] + link_chars)
            self._all.append(self._all[-1] + total_chars)

        self.title = self._title()
        self.body = self._body()
        self.holder, self.route = (
            self.leaves[self.body[0]].holder,
            self.leaves[self.body[0]].route,
        )
        self.main = self.leaves[self.body[0]].main
        self.frame = self.holder
        while self.title is not None and not self.frame.holds(self.title):
            self.frame = self.frame.parent
        for node in nodes[1:]:
            self._mark(node)

    def _title(self) -> int | None:
        """Return the index of the title block, if any.

        Prefers the first <h1> in the main content, then the last one before the prose midpoint.
        """
        headings = [i for i, leaf in enumerate(self.leaves) if leaf.block_tag == "h1"]
        headings = [i for i in headings if not self.leaves[i].is_beside]
        in_main = [i for i in headings if self.leaves[i].main]
        in_first_half = [i for i in headings if self._prose[i] <= self._prose[-1] / 2]
        return next(iter(in_main + in_first_half[-1:] + headings), None)

    def _body(self) -> list[int]:
        """Return the block indices of the body text.

        Picks the (`holder`, `route`) group with the most prose shortly after the title.
        """
        title_index, weights = self.title or 0, Counter()
        for index, leaf in enumerate(self.leaves):
            prose_chars = self._prose[index + 1] - self._prose[index]
            title_distance = (
                max(0.0, self._prose[index] - self._prose[title_index]) / _OPENING_CHARS
            )
            weight = (min(prose_chars, 400) + 20 * (prose_chars > 0)) / (
                1 + title_distance
            ) ** 2
            weight *= 0.02 if leaf.is_beside else 0.2 if index < title_index else 1
            if leaf.main:
                weight *= 20 if leaf.main.holds(self.title) else 2
            if self.title is not None:
                weight *= 0.8 ** max(0, min(index - title_index, _OPENING_BLOCKS))
            weights[leaf.holder, leaf.route] += weight * (2 if leaf.route == 0 else 1)
        ((best_group, _),) = weights.most_common(1)
        return [
            i
            for i, leaf in enumerate(self.leaves)
            if (leaf.holder, leaf.route) == best_group
        ]

    def _share(self, node: _Node, relative_to: _Node | None = None) -> float:
        """Return a node's prose length as a fraction of the page's, or of another node's."""
        return node.sum_of(self._prose) / (
            (relative_to.sum_of(self._prose) if relative_to else self._prose[-1]) or 1
        )

    def _wraps_body(self, node: _Node) -> bool:
        """Check whether a node contains the body text and is more than a notice or comment."""
        if not (node.holds(self.body[0]) and node.holds(self.body[-1])):
            return False
        contains_main = (
            self.main and node.holds(self.main.first) and node.holds(self.main.last)
        )
        return (
            contains_main
            or node.holds(self.title)
            or self._share(node, self.frame) >= 0.5
        )

    def _mark(self, node: _Node) -> None:
        """Set a node's tag and class name features, including those inherited from its parent.

        A body wrapper's names are included, under a separate prefix, only if it may be a false match.
        """
        parent = node.parent
        if self._wraps_body(node):
            node_features = [f"around={node.tag}"] if node.tag in BLOCK_TAGS else []
            if not node.holds(self.title) and self._share(node) < 0.8:
                node_features += (f"doubted={name}" for name in node.names)
        else:
            node_features = [f"in={node.tag}"] if node.tag in BLOCK_TAGS else []
            node_features += (f"name={name}" for name in node.names)
            container_type = (
                ("named" if node.names else "plain") if node.is_container else "no"
            )
            node.boxed = (
                parent.boxed
                if parent.boxed == "named" or container_type == "no"
                else container_type
            )
        node.marks = (
            tuple(dict.fromkeys((*node_features, *parent.marks)))[:_MAX_MARKS]
            if node_features
            else parent.marks
        )

    def _kinship(self, index: int) -> str:
        """Classify a block's relationship to the body text in the element tree."""
        leaf = self.leaves[index]
        if leaf.holder is self.holder:
            return "same" if leaf.route == self.route else "odd"
        if leaf.holder.path == self.holder.path and leaf.route == self.route:
            return f"twin {leaf.holder.tag},{bool(leaf.holder.names)}"
        if leaf.holder.parent is self.holder and leaf.route == self.route:
            return f"nested {leaf.holder.tag}"
        return "deeper" if self.holder.holds(index) else "apart"

    def _position(self, index: int) -> str:
        if index == self.title:
            return "title"
        if index < self.body[0]:
            return "lead" if self.title is not None and index > self.title else "before"
        return "amid" if index <= self.body[-1] else "after"

    def _scope(self, index: int) -> str:
        """Label whether a block is in the main content element or, if there is none, in `frame`."""
        if self.main:
            return f"{self.main.tag} {self.main.holds(index)}"
        is_whole_page = self.frame.last - self.frame.first + 1 == len(self.blocks)
        return "page" if is_whole_page else f"frame {self.frame.holds(index)}"

    def features(self, index: int) -> tuple[str, ...]:
        (text, _, link_density), leaf = self.blocks[index], self.leaves[index]
        relation = self._kinship(index)
        position = self._position(index)
        scope = self._scope(index)
        container = leaf.holder
        leading_blocks = self.blocks[
            container.first : min(container.last + 1, container.first + _OPENING_BLOCKS)
        ]
        container_link_density = container.sum_of(self._linked) / container.sum_of(
            self._all
        )
        # The further the body is from the title, the more likely it was misidentified.
        title_gap = (
            None if self.title is None else max(-1, min(self.body[0] - self.title, 4))
        )
        is_body_heading = leaf.block_tag in _HEADINGS and 0 < self.body[0] - index <= 2
        length_bucket = min(len(text).bit_length() // 2, 5)
        return (
            *leaf.marks,
            f"block={leaf.block_tag}",
            f"opens={container.first == index},{relation},{leaf.block_tag in _HEADINGS}",
            f"holder={container.tag},opens with={self.leaves[container.first].block_tag},{relation == 'same'}",
            f"longest={min(max(len(block.text) for block in leading_blocks) // 100, 9)},{relation == 'same'}",
            f"named={leaf.boxed == 'named'},beside={leaf.is_beside},linked={link_density > 0.5}",
            f"named={leaf.boxed == 'named'},beside={leaf.is_beside},{leaf.block_tag}",
            f"kin={relation},{position},{leaf.boxed}",
            f"kin={relation},{scope}",
            f"kin={relation},share={round(3 * self._share(container))}",
            f"gap={title_gap},{position},titled={container.holds(self.title)}",
            f"heads body={is_body_heading},gap={title_gap}",
            f"scope={scope}",
            f"scope={scope},{position}",
            f"boxed={leaf.boxed},{leaf.block_tag}",
            f"boxed={leaf.boxed},{position},length={length_bucket}",
            f"links={round(3 * link_density)}",
            f"links around={round(3 * container_link_density)}",
            f"linked={link_density > 0.5},{leaf.block_tag}",
            f"sentence={text[-1] in '.!?…。'}",
            f"copyright={'©' in text},{relation}",
        )


def block_features(blocks: list[Block]) -> list[tuple[str, ...]]:
    """Return the feature names for each block of a page, in time linear in the page size."""
    return (
        list(map(_PageOutline(blocks).features, range(len(blocks)))) if blocks else []
    )
