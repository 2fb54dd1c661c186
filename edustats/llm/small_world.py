"""A hierarchical navigable small-world graph over unit vectors, in array operations.

Every node links to near neighbours that lie in different directions. Each upper
layer holds about one in ``THINNING`` nodes of the layer below. A search walks
down the layers and keeps the best nodes seen in a beam; many queries walk at once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LINKS = 24
THINNING = 16
TOGETHER = 256
STEPS = 4


@dataclass
class Layer:
    """The nodes of a layer (numbers of the vectors) and their links (places in ``nodes``, -1 for none)."""

    nodes: np.ndarray
    links: np.ndarray


@dataclass
class Graph:
    vectors: np.ndarray
    layers: list[Layer] = field(default_factory=list)  # the full layer comes last
    beam: int = 32


def build(vectors: np.ndarray, seed: int = 1) -> Graph:
    """Insert the vectors in random order, in batches no larger than what is there."""
    order = np.random.default_rng(seed).permutation(len(vectors))
    graph = Graph(vectors)
    size, sizes = len(vectors), []
    while size > LINKS:
        sizes.append(size)
        size //= THINNING
    for size in reversed(sizes or [len(vectors)]):
        graph.layers.append(_build_layer(graph, np.sort(order[:size])))
    return graph


def _build_layer(graph: Graph, nodes: np.ndarray) -> Layer:
    data = graph.vectors[nodes]
    links = np.full((len(nodes), LINKS), -1, np.int32)
    turn = np.random.default_rng(len(nodes)).permutation(len(nodes)).astype(np.int32)
    at = 0
    while at < len(turn):
        new = turn[at:at + min(max(at, 2 * LINKS), 1024)]
        near = _nearest(data[new] @ data[new].T, new, 2 * LINKS, skip_self=True)
        if at:
            found, _ = _walk(data, links, data[new], np.repeat(turn[:1][None], len(new), 0), 2 * LINKS)
            near = np.concatenate([found, near], axis=1)
        links[new] = _diverse(data, new, near)
        # The chosen neighbours link back; those that are full choose again.
        source = np.repeat(new, LINKS)
        target = links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((-np.einsum("id,id->i", data[source], data[target]), target))
        source, target = source[order], target[order]
        touched, first, count = np.unique(target, return_index=True, return_counts=True)
        width = min(int(count.max()), 2 * LINKS) if len(count) else 0
        place = first[:, None] + np.arange(width)
        back = np.where(np.arange(width) < count[:, None], source[np.minimum(place, len(source) - 1)], -1)
        links[touched] = _diverse(data, touched, np.concatenate([links[touched], back], axis=1))
        at += len(new)
    return Layer(nodes, links)


def _nearest(similar: np.ndarray, ids: np.ndarray, k: int, skip_self: bool = False) -> np.ndarray:
    if skip_self:
        np.fill_diagonal(similar, -np.inf)
    k = min(k, similar.shape[1])
    top = np.argpartition(-similar, k - 1, axis=1)[:, :k]
    return np.where(np.take_along_axis(similar, top, 1) > -np.inf, ids[top], -1)


def _diverse(data: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``LINKS`` neighbours: first those nearer to the node than to a neighbour already chosen."""
    out = np.full((len(nodes), LINKS), -1, np.int32)
    for part in range(0, len(nodes), TOGETHER):
        node, near = nodes[part:part + TOGETHER], np.sort(candidates[part:part + TOGETHER], axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[near == node[:, None]] = -1
        own = np.where(near >= 0, np.einsum("ncd,nd->nc", data[near], data[node]), -np.inf)
        order = np.argsort(-own, axis=1)[:, :3 * LINKS]
        near, own = np.take_along_axis(near, order, 1), np.take_along_axis(own, order, 1)
        between = data[near] @ data[near].transpose(0, 2, 1)
        chosen = np.zeros(near.shape, bool)
        for c in range(near.shape[1]):
            closest = np.where(chosen, between[:, c], -np.inf).max(axis=1)
            chosen[:, c] = (near[:, c] >= 0) & (closest < own[:, c]) & (chosen.sum(axis=1) < LINKS * 3 // 4)
        # Free places go to the nearest of the others.
        rank = np.argsort(np.where(near < 0, 2, np.where(chosen, 0, 1)), axis=1, kind="stable")[:, :LINKS]
        out[part:part + TOGETHER, :rank.shape[1]] = np.take_along_axis(near, rank, 1)
    return out


def _walk(data: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``beam`` nodes found for every query and their similarities; -1 fills up."""
    ids, values = [], []
    for part in range(0, len(queries), TOGETHER):
        q, start = queries[part:part + TOGETHER], starts[part:part + TOGETHER]
        rows = np.arange(len(q))[:, None]
        best = np.full((len(q), beam), -1, np.int32)
        score = np.full((len(q), beam), -np.inf, np.float32)
        done = np.zeros((len(q), beam), bool)
        seen = np.zeros((len(q), len(data) + 1), bool)  # the last column stands for "no node"
        seen[:, -1] = True
        new = start
        while True:
            new = np.sort(np.where(seen[rows, new], -1, new), axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            seen[rows, new] = True
            near = np.where(new >= 0, np.einsum("qcd,qd->qc", data[new], q), -np.inf)
            best, score = np.concatenate([best, new], axis=1), np.concatenate([score, near], axis=1)
            done = np.concatenate([done, np.zeros(new.shape, bool)], axis=1)
            top = np.argpartition(-score, beam - 1, axis=1)[:, :beam]
            best, score, done = (np.take_along_axis(x, top, 1) for x in (best, score, done))
            waiting = np.where(done | (best < 0), -np.inf, score)
            if not (waiting > -np.inf).any():
                break
            k = min(STEPS, beam)
            turn = np.argpartition(-waiting, k - 1, axis=1)[:, :k]
            open_ = np.take_along_axis(waiting, turn, 1) > -np.inf
            new = np.where(open_[:, :, None], links[best[rows, turn]], -1).reshape(len(q), -1)
            np.put_along_axis(done, turn, True, 1)
        ids.append(best)
        values.append(score)
    return np.concatenate(ids), np.concatenate(values)


def within(graph: Graph, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) with a similarity of at least ``least`` that the search finds.

    A beam full of such vectors may hide more, so its query is searched again
    with twice the beam until some place is left.
    """
    where = np.zeros((len(queries), 1), np.int32)
    for upper, lower in zip(graph.layers[:-1], graph.layers[1:], strict=True):
        found, score = _walk(graph.vectors[upper.nodes], upper.links, queries, where, 8)
        place = np.where(found >= 0, np.searchsorted(lower.nodes, upper.nodes[found]), -1)
        where = np.take_along_axis(place, np.argsort(-score, axis=1)[:, :4], 1).astype(np.int32)
    base = graph.layers[-1]
    todo, beam = np.arange(len(queries)), min(graph.beam, len(graph.vectors))
    pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    while len(todo):
        found, score = _walk(graph.vectors[base.nodes], base.links, queries[todo], where[todo], beam)
        full = (score.min(axis=1) >= least) & (beam < len(graph.vectors))
        row, column = np.nonzero((score >= least) & ~full[:, None])
        pairs.append((todo[row], base.nodes[found[row, column]]))
        todo, beam = todo[full], min(2 * beam, len(graph.vectors))
    return tuple(np.concatenate(x) for x in zip(*pairs, strict=True))


def audit(graph: Graph, least: float, recall: float, sample: int = 512, seed: int = 2) -> Graph:
    """Widen the beam until the vectors of a sample find their true neighbours.

    Recall is the mean over the vectors that have neighbours, so one large group cannot hide what small ones miss.
    """
    chosen = np.random.default_rng(seed).permutation(len(graph.vectors))[:sample]
    near = graph.vectors[chosen] @ graph.vectors.T >= least
    near[np.arange(len(chosen)), chosen] = False
    true = near.sum(axis=1)
    while graph.beam < len(graph.vectors) and true.any():
        query, found = within(graph, graph.vectors[chosen], least)
        hits = np.bincount(query[near[query, found]], minlength=len(chosen))
        if (hits[true > 0] / true[true > 0]).mean() >= recall:
            break
        graph.beam *= 2
    return graph
