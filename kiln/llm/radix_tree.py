"""An adaptive radix tree over byte strings.

Chains without a fork are one node with a path.  A node keeps its children in the
smallest layout that holds them: sorted bytes for up to 16, an index of all bytes
for up to 48, and one slot for each byte beyond that.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator


class Sorted:
    """Up to 16 children next to their sorted bytes."""

    __slots__ = ("bytes", "nodes")

    def __init__(self) -> None:
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.bytes.find(byte)
        return self.nodes[at] if at >= 0 else None

    def add(self, byte: int, node: Node) -> Sorted | Indexed:
        if len(self.nodes) == 16:
            return Indexed(self).add(byte, node)
        at = bisect_left(self.bytes, byte)
        self.bytes.insert(at, byte)
        self.nodes.insert(at, node)
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return zip(self.bytes, self.nodes)


class Indexed:
    """Up to 48 children, found through their byte's place in an index."""

    __slots__ = ("places", "nodes")

    def __init__(self, smaller: Sorted) -> None:
        self.places, self.nodes = bytearray(256), []
        for byte, node in smaller.items():
            self.add(byte, node)

    def get(self, byte: int) -> Node | None:
        place = self.places[byte]
        return self.nodes[place - 1] if place else None

    def add(self, byte: int, node: Node) -> Indexed | Direct:
        if len(self.nodes) == 48:
            return Direct(self).add(byte, node)
        self.nodes.append(node)
        self.places[byte] = len(self.nodes)
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, self.nodes[place - 1]) for byte, place in enumerate(self.places) if place)


class Direct:
    """A slot for each of the 256 bytes."""

    __slots__ = ("nodes",)

    def __init__(self, smaller: Indexed) -> None:
        self.nodes: list[Node | None] = [None] * 256
        for byte, node in smaller.items():
            self.nodes[byte] = node

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def add(self, byte: int, node: Node) -> Direct:
        self.nodes[byte] = node
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, node) for byte, node in enumerate(self.nodes) if node)


class Node:
    """``path`` follows the byte that leads here; ``value`` belongs to the key that ends after it."""

    __slots__ = ("path", "children", "value")

    def __init__(self, path: bytes = b"", value: int | None = None) -> None:
        self.path, self.children, self.value = path, Sorted(), value

    def split(self, at: int) -> None:
        """Ends this node after ``at`` bytes of its path; a child takes the rest."""
        rest = Node(self.path[at + 1 :], self.value)
        rest.children = self.children
        self.children = Sorted().add(self.path[at], rest)
        self.path, self.value = self.path[:at], None


def insert(root: Node, key: bytes, value: int) -> None:
    """Adds a key, or gives it a new value."""
    node, at = root, 0
    while True:
        if not key.startswith(node.path, at):
            ahead = key[at : at + len(node.path)]
            node.split(next((k for k, byte in enumerate(ahead) if byte != node.path[k]), len(ahead)))
        at += len(node.path)
        if at == len(key):
            node.value = value
            return
        child = node.children.get(key[at])
        if child is None:
            node.children = node.children.add(key[at], Node(key[at + 1 :], value))
            return
        node, at = child, at + 1


def walk(root: Node) -> list[tuple[Node, int, int]]:
    """(node, place of its parent in this list, depth in bytes at its end); parents stand before children."""
    found = [(root, -1, len(root.path))]
    for place, (node, _, depth) in enumerate(found):
        found += [(child, place, depth + 1 + len(child.path)) for _, child in node.children.items()]
    return found
