"""A compressed radix trie of byte strings that spills subtrees to disk."""

from __future__ import annotations

import pickle
import shutil
import tempfile
from collections.abc import Callable, Iterator


def _common(a: bytes, i: int, b: bytes, j: int, limit: int) -> int:
    """Length of the common start of a[i:] and b[j:], at most ``limit``."""
    if a[i:i + limit] == b[j:j + limit]:
        return limit
    low, step = 0, 16
    while a[i + low:i + low + step] == b[j + low:j + low + step]:
        low, step = low + step, step * 2
    high = min(low + step, limit)
    while high - low > 1:
        middle = (low + high) // 2
        if a[i + low:i + middle] == b[j + low:j + middle]:
            low = middle
        else:
            high = middle
    return low


class _Node:
    """The edge into a node, ``text[start:end]``, and what hangs below it."""
    __slots__ = ("text", "start", "end", "children", "value", "spill")

    def __init__(self, text: bytes, start: int, end: int, value: object = None):
        self.text, self.start, self.end, self.value = text, start, end, value
        self.children: dict[int, _Node] = {}
        self.spill = None


class RadixTrie:
    """Maps whole byte strings to values; equal strings merge their values.

    When the strings held exceed ``budget`` bytes, the largest branch at the first
    fork moves to a temporary file, and later strings below it go there directly.
    ``drain`` replays each file through a trie of its own, so memory stays within
    the budget plus one string."""

    def __init__(self, merge: Callable[[object, object], object], budget: int = 64 << 20):
        self.merge, self.budget, self.held = merge, budget, 0
        self.root = _Node(b"", 0, 0)

    def insert(self, text: bytes, value: object) -> None:
        node, at, n = self.root, 0, len(text)
        while at < n:
            child = node.children.get(text[at])
            if child is None:
                node.children[text[at]] = _Node(text, at, n, value)
                self._grown(n)
                return
            size = child.end - child.start
            same = _common(child.text, child.start, text, at, min(size, n - at))
            if same < size:  # fork inside the edge
                fork = _Node(child.text, child.start, child.start + same)
                child.start += same
                fork.children[child.text[child.start]] = child
                node.children[text[at]] = fork
                child = fork
            at += same
            if child.spill is not None:
                pickle.dump((text, value), child.spill)
                return
            node = child
        node.value = value if node.value is None else self.merge(node.value, value)

    def _grown(self, size: int) -> None:
        self.held += size + 200
        if self.held > self.budget:
            self._spill()

    def _spill(self) -> None:
        fork = self.root
        while len(fork.children) == 1 and fork.value is None:
            fork = next(iter(fork.children.values()))
        sizes = {k: sum(len(text) + 200 for text, _ in self._terminals(child))
                 for k, child in fork.children.items() if child.spill is None}
        if not sizes:
            return
        branch = fork.children[max(sizes, key=sizes.get)]
        file = tempfile.TemporaryFile()
        for item in self._terminals(branch):
            pickle.dump(item, file)
        for older in self._spilled(branch):
            older.seek(0)
            shutil.copyfileobj(older, file)
            older.close()
        self.held -= max(sizes.values())
        branch.children, branch.value, branch.spill = {}, None, file

    @staticmethod
    def _spilled(top: _Node) -> list:
        """Temporary files of the nodes below ``top``."""
        found, stack = [], [top]
        while stack:
            node = stack.pop()
            if node.spill is not None:
                found.append(node.spill)
            stack += node.children.values()
        return found

    @staticmethod
    def _terminals(top: _Node) -> Iterator[tuple[bytes, object]]:
        """Strings and values below ``top``; the edge text of a terminal starts its string."""
        stack = [top]
        while stack:
            node = stack.pop()
            if node.value is not None:
                yield node.text[:node.end], node.value
            stack += node.children.values()

    def drain(self) -> Iterator[tuple[bytes, object]]:
        """All strings with their merged values, once each; empties the trie."""
        spilled = self._spilled(self.root)
        yield from self._terminals(self.root)
        self.root, self.held = _Node(b"", 0, 0), 0
        for file in spilled:
            file.seek(0)
            below = RadixTrie(self.merge, self.budget)
            while True:
                try:
                    below.insert(*pickle.load(file))
                except EOFError:
                    break
            file.close()
            yield from below.drain()
