"""A hierarchical navigable small-world graph over one shard's vectors, in flat arrays.

Nodes are in random order, and each layer holds the first sixteenth of the nodes of the layer below,
so a layer is one array of neighbours. Many nodes or queries move through a layer side by side: in
every step each looks at the neighbours of the best node that it hasn't left yet.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Links that a new node makes; the bottom layer has room for twice as many, the others for as many.
LINKS = 16
#: Nodes that a search keeps while a layer is built, and on the way down to the bottom layer.
BUILD_BEAM, WAY_BEAM = 64, 4
#: Each layer holds one in this many nodes of the layer below, down to this many.
THINNING, TOP = 16, 32
#: Nodes added to a layer, or queries answered, at a time.
TOGETHER = 1024
#: Marks of visited nodes held at a time.
MARKS = 1 << 25


def best_of(nodes: np.ndarray, scores: np.ndarray, keep: int, *more: np.ndarray) -> list[np.ndarray]:
    """The ``keep`` best columns of each row, best first."""
    order = np.argsort(-scores.astype(np.float32), axis=1, kind="stable")[:, :keep]
    return [np.take_along_axis(a, order, axis=1) for a in (nodes, scores, *more)]


def search_layer(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes near each query and their products, best first; -1 where a layer has fewer.

    ``entries`` are distinct nodes of the layer for each query, or -1.
    """
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(links) + 1), dtype=bool)  # the last column stands for no node
    seen[:, -1] = True
    seen[rows[:, None], entries] = True
    scores = np.where(entries >= 0, np.einsum("qed,qd->qe", vectors[entries], queries), -np.inf).astype(np.float32)
    room = max(0, beam - entries.shape[1])
    nodes = np.pad(entries, ((0, 0), (0, room)), constant_values=-1)
    scores = np.pad(scores, ((0, 0), (0, room)), constant_values=-np.inf)
    left = nodes < 0
    while True:
        waiting = np.where(left, -np.inf, scores)
        rows = np.flatnonzero((waiting > -np.inf).any(axis=1))
        if not len(rows):
            return best_of(nodes, scores, beam)
        at = waiting[rows].argmax(axis=1)
        left[rows, at] = True
        near = links[nodes[rows, at]]
        new = ~seen[rows[:, None], near]
        seen[rows[:, None], near] = True
        product = np.where(new, np.einsum("qed,qd->qe", vectors[near], queries[rows]), -np.inf).astype(np.float32)
        all_nodes = np.concatenate((nodes[rows], np.where(new, near, -1)), axis=1)
        all_scores = np.concatenate((scores[rows], product), axis=1)
        all_left = np.concatenate((left[rows], ~new), axis=1)
        keep = np.argpartition(-all_scores, beam - 1, axis=1)[:, :beam]
        nodes[rows], scores[rows], left[rows] = (np.take_along_axis(a, keep, axis=1) for a in (all_nodes, all_scores, all_left))


def spread(vectors: np.ndarray, nodes: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` links for each row of candidates (best first), first those that are nearest in their direction.

    A candidate that is nearer to a chosen one than to the node itself can be reached through that
    one; such candidates only fill what room is left.
    """
    own = vectors[nodes]
    between = own @ own.transpose(0, 2, 1)
    chosen = np.zeros(nodes.shape, dtype=bool)
    for c in range(nodes.shape[1]):
        hidden = (chosen & (between[:, c] > scores[:, c, None])).any(axis=1)
        chosen[:, c] = (nodes[:, c] >= 0) & ~hidden & (chosen.sum(axis=1) < most)
    order = np.argsort(np.where(chosen, 0, np.where(nodes >= 0, 1, 2)), axis=1, kind="stable")[:, :most]
    return np.take_along_axis(nodes, order, axis=1)


def link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Make the links of new nodes go both ways; nodes with too many keep the best spread ones."""
    source, target = np.repeat(new, links.shape[1]), links[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    product = np.einsum("ed,ed->e", vectors[source], vectors[target])
    order = np.lexsort((-product, target))
    source, target = source[order], target[order]
    known, begins, sizes = np.unique(target, return_index=True, return_counts=True)
    rank = np.arange(len(target)) - np.repeat(begins, sizes)
    added = np.full((len(known), links.shape[1]), -1, dtype=np.int32)
    some = rank < links.shape[1]
    added[np.repeat(np.arange(len(known)), sizes)[some], rank[some]] = source[some]
    added[(added[:, :, None] == links[known][:, None, :]).any(axis=2)] = -1
    nodes = np.concatenate((links[known], added), axis=1)
    room = (nodes >= 0).sum(axis=1) <= links.shape[1]
    links[known[room]] = best_of(nodes[room], nodes[room] >= 0, links.shape[1])[0]
    known, nodes = known[~room], nodes[~room]
    for k in range(0, len(known), TOGETHER):
        part, own = nodes[k:k + TOGETHER], known[k:k + TOGETHER]
        scores = np.where(part >= 0, np.einsum("qed,qd->qe", vectors[part], vectors[own]), -np.inf)
        links[own] = spread(vectors, *best_of(part, scores, part.shape[1]), links.shape[1])


@dataclass
class NeighbourGraph:
    """Vectors of equal length (the last component makes them so) and the neighbours of each layer, bottom first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @staticmethod
    def levelled(vectors: np.ndarray) -> np.ndarray:
        """Scaled vectors with a component that gives all the same length, so that a large product means near."""
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        longest = lengths.max(initial=0) or 1.0
        rest = np.sqrt(np.maximum(0, 1 - (lengths / longest) ** 2))
        return np.column_stack((vectors / longest, rest)).astype(np.float32)

    @staticmethod
    def shaped(flat: list[np.ndarray], n: int) -> list[np.ndarray]:
        """Layers from their flat arrays; the bottom one has ``n`` nodes."""
        layers = []
        for links in flat:
            layers.append(links.reshape(n, -1))
            n //= THINNING
        return layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> NeighbourGraph:
        """The graph of distinct vectors in random order."""
        graph, sizes = cls(cls.levelled(vectors), []), [len(vectors)]
        while sizes[-1] // THINNING >= TOP:
            sizes.append(sizes[-1] // THINNING)
        for size in reversed(sizes):
            links = np.full((size, 2 * LINKS if size == sizes[0] else LINKS), -1, dtype=np.int32)
            graph.layers.insert(0, links)
            begin = 0
            while begin < size:
                end = min(size, begin + min(max(begin, TOGETHER // 2), TOGETHER, max(1, MARKS // size)))
                graph.add(links, begin, end)
                begin = end
        return graph

    def add(self, links: np.ndarray, begin: int, end: int) -> None:
        """Link nodes to near ones among those before them and among each other."""
        own = self.vectors[begin:end]
        product = own @ own.T
        np.fill_diagonal(product, -np.inf)
        nodes = np.broadcast_to(np.arange(begin, end, dtype=np.int32), product.shape)
        nodes, scores = best_of(nodes, product, BUILD_BEAM)
        nodes = np.where(scores > -np.inf, nodes, -1)
        if begin:
            found = search_layer(self.vectors, links[:begin], own, self.way_down(own, below=begin), BUILD_BEAM)
            nodes, scores = (np.concatenate(pair, axis=1) for pair in zip((nodes, scores), found))
        nodes, scores = best_of(nodes, scores, BUILD_BEAM)
        links[begin:end, :LINKS] = -1
        chosen = spread(self.vectors, nodes, scores, LINKS)
        links[begin:end, :chosen.shape[1]] = chosen
        link_back(self.vectors, links, np.arange(begin, end))

    def way_down(self, queries: np.ndarray, below: int | None = None) -> np.ndarray:
        """Entries to the first layer for each query, found through the layers above it."""
        entries = np.zeros((len(queries), 1), dtype=np.int32)
        for links in reversed(self.layers[1:]):
            if below is None or len(links) <= below:
                entries = search_layer(self.vectors, links, queries, entries, WAY_BEAM)[0]
        return entries

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Up to ``beam`` nodes with large inner products for each query, or all, if there are no more than that."""
        if len(self.vectors) <= beam:
            return np.broadcast_to(np.arange(len(self.vectors)), (len(queries), len(self.vectors)))
        lengths = np.sqrt((queries * queries).sum(axis=1, keepdims=True))
        queries = np.column_stack((queries / np.where(lengths > 0, lengths, 1), np.zeros(len(queries)))).astype(np.float32)
        step = max(1, min(TOGETHER, MARKS // len(self.vectors)))
        found = [search_layer(self.vectors, self.layers[0], part, self.way_down(part), beam)[0]
                 for part in (queries[k:k + step] for k in range(0, len(queries), step))]
        return np.concatenate(found) if found else np.empty((0, beam), np.int32)
