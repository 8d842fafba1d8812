"""An adaptive radix tree over byte keys that are whole turns of fixed width."""

from __future__ import annotations

from bisect import bisect_left
from hashlib import md5

#: Bytes of a turn's id.
TURN = 16
#: Children that a node lists in order; beyond that it has one place per byte.
_LISTED = 48


class Node:
    """All keys that share ``key[:until]``; bytes without a branch are skipped."""

    __slots__ = ("key", "sizes", "until", "n", "least", "edge", "bytes", "nodes")

    def __init__(self, key: bytes, sizes: list[int], until: int, n: int, least: int):
        self.key, self.sizes, self.until, self.n, self.least = key, sizes, until, n, least
        self.edge, self.bytes, self.nodes = 0, bytearray(), []

    def child(self, byte: int) -> Node | None:
        if self.bytes is None:
            return self.nodes[byte]
        at = bisect_left(self.bytes, byte)
        return self.nodes[at] if at < len(self.bytes) and self.bytes[at] == byte else None

    def put(self, byte: int, node: Node) -> None:
        if self.bytes is None:
            self.nodes[byte] = node
            return
        at = bisect_left(self.bytes, byte)
        if at < len(self.bytes) and self.bytes[at] == byte:
            self.nodes[at] = node
        elif len(self.bytes) < _LISTED:
            self.bytes.insert(at, byte)
            self.nodes.insert(at, node)
        else:
            places = [None] * 256
            for b, x in zip(self.bytes, self.nodes):
                places[b] = x
            places[byte] = node
            self.bytes, self.nodes = None, places

    def children(self) -> list[Node]:
        return self.nodes if self.bytes is not None else [x for x in self.nodes if x]


def _shared(a: bytes, b: bytes, begin: int, end: int) -> int:
    """Up to where two keys agree, which they do before begin."""
    end = min(end, len(a), len(b))
    if a[begin:end] == b[begin:end]:
        return end
    while end - begin > 1:
        middle = (begin + end) // 2
        if a[begin:middle] == b[begin:middle]:
            begin = middle
        else:
            end = middle
    return begin


def insert(root: Node, key: bytes, sizes: list[int], conv_id: int) -> None:
    """Add one conversation: its turns' ids in a row and their texts' sizes."""
    node = root
    while True:
        node.n += 1
        node.least = min(node.least, conv_id)
        at = node.until
        if at == len(key):
            return
        below = node.child(key[at])
        if below is None:
            node.put(key[at], Node(key, sizes, len(key), 1, conv_id))
            return
        agree = _shared(key, below.key, at, below.until)
        if agree < below.until:
            middle = Node(below.key, below.sizes, agree, below.n, below.least)
            middle.put(below.key[agree], below)
            node.put(key[at], middle)
            below = middle
        node = below


def mark_edge(root: Node, key: bytes, mark: int) -> None:
    """Mark the nodes above one key, which keys elsewhere may share."""
    node = root
    while node:
        node.edge |= mark
        node = node.child(key[node.until]) if node.until < len(key) else None


def turn_nodes(root: Node):
    """(node, parent, depth, size, edge, least, parent_least, n, children, leaves,
    saved) of each depth at which a turn ends, subtrees summed up.

    What lies under a marked node isn't complete here, so its own sums leave out
    marked nodes below, and no sum of another node goes into marked ones twice.
    parent_least is None below marked nodes, whose least member isn't known.
    """
    # From the top: digests of the turns so far.
    order, waiting = [], [(root, -1, md5(), None)]
    while waiting:
        node, begin, digest, parent = waiting.pop()
        own = []
        for depth in range((begin // TURN + 1) * TURN, node.until + 1, TURN):
            digest.update(node.key[max(0, depth - TURN) : depth])
            own.append((digest.digest(), parent, depth))
            parent = (own[-1][0], None if node.edge else node.least)
        order.append((node, own))
        waiting += [(x, node.until, digest.copy(), parent) for x in node.children()]
    # From the bottom: sums, kept by node until the parent takes them.
    hanging: dict[int, tuple[int, int, int]] = {}
    for node, own in reversed(order):
        below = [hanging.pop(id(x)) for x in node.children()]
        children, leaves, saved = map(sum, zip(*below)) if below else (0, 0, 0)
        for name, parent, depth in reversed(own):
            size = node.sizes[depth // TURN - 1] if depth else 0
            if not node.edge:
                leaves, saved = leaves if children else 1, saved + (node.n - 1) * size
            yield name, parent and parent[0], depth // TURN, size, node.edge, node.least, parent and parent[1], node.n, children, leaves, saved
            children, leaves, saved = (0, 0, 0) if node.edge else (1, leaves, saved)
        hanging[id(node)] = children, leaves, saved
