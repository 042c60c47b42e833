"""An adaptive radix tree over byte keys that are runs of fixed-width ids."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator


class Sorted:
    """Up to ``room`` children beside their sorted key bytes."""

    __slots__ = ("room", "bytes", "children")

    def __init__(self, room: int = 4):
        self.room, self.bytes, self.children = room, bytearray(), []

    def get(self, byte: int) -> Branch | None:
        at = self.bytes.find(byte)
        return None if at < 0 else self.children[at]

    def add(self, byte: int, child: Branch) -> Sorted | Indexed:
        if len(self.bytes) == self.room:
            grown = Sorted(16) if self.room < 16 else Indexed()
            for old, branch in self.items():
                grown.add(old, branch)
            return grown.add(byte, child)
        at = bisect_left(self.bytes, byte)
        self.bytes.insert(at, byte)
        self.children.insert(at, child)
        return self

    def items(self) -> Iterator[tuple[int, Branch]]:
        return zip(self.bytes, self.children)


class Indexed:
    """Up to 48 children; a table of 256 bytes tells where each one is."""

    __slots__ = ("places", "children")

    def __init__(self) -> None:
        self.places, self.children = bytearray(b"\xff" * 256), []

    def get(self, byte: int) -> Branch | None:
        at = self.places[byte]
        return None if at == 255 else self.children[at]

    def add(self, byte: int, child: Branch) -> Indexed | Direct:
        if len(self.children) == 48:
            grown = Direct()
            for old, branch in self.items():
                grown.add(old, branch)
            return grown.add(byte, child)
        self.places[byte] = len(self.children)
        self.children.append(child)
        return self

    def items(self) -> Iterator[tuple[int, Branch]]:
        return ((byte, self.children[at]) for byte, at in enumerate(self.places) if at != 255)


class Direct:
    """A slot for each of the 256 bytes."""

    __slots__ = ("slots",)

    def __init__(self) -> None:
        self.slots: list[Branch | None] = [None] * 256

    def get(self, byte: int) -> Branch | None:
        return self.slots[byte]

    def add(self, byte: int, child: Branch) -> Direct:
        self.slots[byte] = child
        return self

    def items(self) -> Iterator[tuple[int, Branch]]:
        return ((byte, child) for byte, child in enumerate(self.slots) if child is not None)


class Branch:
    """A compressed path, the record of the key that ends after it, and what follows."""

    __slots__ = ("path", "record", "edges")

    def __init__(self, path: bytes, record: object = None):
        self.path, self.record, self.edges = path, record, Sorted()


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common beginning of two different keys."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle] == b[:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTree:
    """Records by key; keys that begin alike share their path."""

    def __init__(self) -> None:
        self.root: Branch | None = None

    def insert(self, key: bytes, record: object) -> None:
        if self.root is None:
            self.root = Branch(key, record)
            return
        branch, at = self.root, 0
        while True:
            path = branch.path
            if not key.startswith(path, at):
                same = _shared(path, key[at:at + len(path)])
                rest = Branch(path[same + 1:], branch.record)
                rest.edges = branch.edges
                branch.path, branch.record = path[:same], None
                branch.edges = Sorted().add(path[same], rest)
            at += len(branch.path)
            if at == len(key):
                branch.record = record
                return
            child = branch.edges.get(key[at])
            if child is None:
                branch.edges = branch.edges.add(key[at], Branch(key[at + 1:], record))
                return
            branch, at = child, at + 1

    def branches(self) -> Iterator[tuple[Branch, int, int, int]]:
        """(branch, index of its parent, bytes before it, bytes up to its end), parents first.

        The byte that leads to a branch counts as its own; the root has parent -1 and
        begins at -1.
        """
        waiting = [(self.root, -1, -1, len(self.root.path))] if self.root else []
        index = 0
        while waiting:
            branch, parent, begin, end = waiting.pop()
            yield branch, parent, begin, end
            waiting += [(child, index, end, end + 1 + len(child.path)) for _, child in branch.edges.items()]
            index += 1
