"""An adaptive radix tree over byte keys.

A node holds the bytes on the way to it that no other key leaves (path
compression), and keeps its children in the smallest layout that has room:
a short list, an index over a list, or a full table.
"""

from __future__ import annotations


class _Short:
    """Up to 16 children, found by searching their first bytes."""

    __slots__ = ("firsts", "nodes")

    def __init__(self):
        self.firsts, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.firsts.find(byte)
        return None if at < 0 else self.nodes[at]

    def add(self, byte: int, node: Node) -> _Short | _Indexed:
        if len(self.nodes) == 16:
            return _Indexed(self).add(byte, node)
        self.firsts.append(byte)
        self.nodes.append(node)
        return self


class _Indexed:
    """Up to 48 children; one place for each possible byte says where its child is."""

    __slots__ = ("nodes", "places")

    def __init__(self, short: _Short):
        self.places, self.nodes = bytearray(256), short.nodes
        for place, byte in enumerate(short.firsts, 1):
            self.places[byte] = place

    def get(self, byte: int) -> Node | None:
        place = self.places[byte]
        return self.nodes[place - 1] if place else None

    def add(self, byte: int, node: Node) -> _Indexed | _Full:
        if len(self.nodes) == 48:
            return _Full(self).add(byte, node)
        self.nodes.append(node)
        self.places[byte] = len(self.nodes)
        return self


class _Full:
    """A child or nothing for each possible byte."""

    __slots__ = ("table",)

    def __init__(self, indexed: _Indexed):
        self.table = [indexed.get(byte) for byte in range(256)]

    @property
    def nodes(self) -> list[Node]:
        return [node for node in self.table if node]

    def get(self, byte: int) -> Node | None:
        return self.table[byte]

    def add(self, byte: int, node: Node) -> _Full:
        self.table[byte] = node
        return self


class Node:
    """``span``: bytes from the parent to here; ``value``: what is stored under the key that ends here."""

    __slots__ = ("children", "span", "value")

    def __init__(self, span: bytes, value=None):
        self.span, self.value, self.children = span, value, None

    def add(self, child: Node) -> None:
        self.children = (self.children or _Short()).add(child.span[0], child)


def shared_length(a: bytes, b: bytes) -> int:
    """How many bytes ``a`` and ``b`` have in common at their start."""
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


class RadixTree:
    def __init__(self):
        self.root = Node(b"")

    def insert(self, key: bytes, value) -> None:
        """Store ``value``, which replaces an earlier one under the same ``key``."""
        node, at = self.root, 0
        while True:
            if not key.startswith(node.span, at):
                kept = shared_length(node.span, key[at : at + len(node.span)])
                rest = Node(node.span[kept:], node.value)
                rest.children = node.children
                node.span, node.value, node.children = node.span[:kept], None, None
                node.add(rest)
            at += len(node.span)
            if at == len(key):
                node.value = value
                return
            child = node.children.get(key[at]) if node.children else None
            if child is None:
                node.add(Node(key[at:], value))
                return
            node = child
