"""Topics of documents: a tree of splits over their weighted terms, learnt from a sample.

Documents become short vectors by random signs for each term, which keeps the angles between them. Everything that
decides a document's topic is in whole numbers, so a repeated task finds the same topic on any machine.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

DIMENSIONS = 64
SATURATION = 1.2
# Documents of the sample that are not split further, and the longest way to a topic.
LEAST_SPLIT, DEEPEST = 8, 32


@lru_cache(maxsize=1)
def signs(terms: int) -> np.ndarray:
    return np.random.RandomState(0).randint(0, 2, (terms, DIMENSIONS)).astype(np.int32) * 2 - 1


def term_vector(ids: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, int]:
    """A document's vector, and the id of its most telling term."""
    terms, times = np.unique(ids, return_counts=True)
    weights = np.rint(1000 * rarity[terms] * times / (times + SATURATION)).astype(np.int32)
    return np.einsum("i,ij->j", weights, signs(len(rarity))[terms], dtype=np.int64), int(terms[np.argmax(weights)]) if len(terms) else 0


@dataclass
class TopicTree:
    """Node i sends a vector to ``children[i, 1]`` if it lies on the side of ``normals[i]``; a child below 0 is topic -1 - child."""

    normals: np.ndarray
    children: np.ndarray

    def topics(self, vectors: np.ndarray) -> np.ndarray:
        at = np.zeros(len(vectors), np.int64)
        while len(moving := np.flatnonzero(at >= 0)):
            nodes = at[moving]
            side = (vectors[moving] * self.normals[nodes]).sum(1) > 0
            at[moving] = self.children[nodes, side.astype(int)]
        return -1 - at


def split(units: np.ndarray) -> np.ndarray:
    """The direction that tells two groups of unit vectors apart, by k-means from two that are far from each other."""
    first = units[np.argmin(units @ units.mean(0))]
    normal = units[np.argmin(units @ first)] - first
    for _ in range(8):
        side = units @ normal > 0
        if side.all() or not side.any():
            break
        a, b = units[~side].sum(0), units[side].sum(0)
        normal = b / max(np.linalg.norm(b), 1e-9) - a / max(np.linalg.norm(a), 1e-9)
    return np.rint(normal * 10_000).astype(np.int64)


def grow_tree(vectors: np.ndarray) -> TopicTree:
    """Split the sample until its groups are small; neighbouring topics are alike."""
    units = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    normals, children, topics = [np.zeros(DIMENSIONS, np.int64)], [[0, 0]], 0
    waiting = [(np.arange(len(units)), 0, 0, 0)]
    while waiting:
        members, parent, place, depth = waiting.pop()
        side = None
        if len(members) > LEAST_SPLIT and depth < DEEPEST:
            normal = split(units[members])
            side = (vectors[members] * normal).sum(1) > 0
        if side is None or side.all() or not side.any():
            children[parent][place] = -1 - topics
            topics += 1
            continue
        if depth:
            children[parent][place] = len(normals)
            normals.append(normal)
            children.append([0, 0])
        else:
            normals[0] = normal
        node = len(normals) - 1
        waiting += [(members[side], node, 1, depth + 1), (members[~side], node, 0, depth + 1)]
    if not normals[0].any():
        children[0] = [-1, -1]
    return TopicTree(np.array(normals), np.array(children))
