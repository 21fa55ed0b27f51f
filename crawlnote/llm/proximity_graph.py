"""A robust-pruned proximity graph over unit vectors, built and searched in batches."""

from __future__ import annotations

import numpy as np

DEGREE, BEAM, SLACK, BATCH = 24, 48, 1.2, 256


def beam_search(points: np.ndarray, links: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk from node 0 to the nodes nearest to each query.

    Each step expands the nearest node not yet expanded and keeps the best ``beam``
    nodes seen.  Returns their numbers, nearest first and -1 for none, and their
    squared distances.
    """
    n, rows = len(queries), np.arange(len(queries))[:, None]
    nodes, done = np.full((n, beam), -1), np.ones((n, beam), bool)
    far = np.full((n, beam), np.inf, np.float32)
    nodes[:, 0], done[:, 0], far[:, 0] = 0, False, 2 - 2 * (queries @ points[0])
    seen = np.zeros((n, len(points)), bool)
    seen[:, 0] = True
    while True:
        open_rows = np.flatnonzero(~done.all(1))
        if not len(open_rows):
            return nodes, far
        at = rows[:len(open_rows)]
        first = np.argmin(done[open_rows], axis=1)[:, None]
        around = links[nodes[open_rows[:, None], first][:, 0]]
        done[open_rows[:, None], first] = True
        new = (around >= 0) & ~seen[open_rows[:, None], around]
        seen[open_rows[:, None], np.where(new, around, 0)] = True
        away = 2 - 2 * np.einsum("qrd,qd->qr", points[around], queries[open_rows])
        all_far = np.concatenate([far[open_rows], np.where(new, away, np.inf)], axis=1)
        order = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        far[open_rows] = all_far[at, order]
        nodes[open_rows] = np.concatenate([nodes[open_rows], np.where(new, around, -1)], axis=1)[at, order]
        done[open_rows] = np.concatenate([done[open_rows], ~new], axis=1)[at, order]


def prune(points: np.ndarray, of: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Choose up to ``DEGREE`` diverse links for the nodes ``of``: take the nearest
    candidate, drop those that are ``SLACK`` times nearer to it than to the node,
    and repeat.  Candidates may hold -1, the node itself and repeats."""
    own = points[of]
    away = 2 - 2 * np.einsum("ncd,nd->nc", points[candidates], own)
    away[(candidates < 0) | (candidates == of[:, None])] = np.inf
    order = np.argsort(away, axis=1, kind="stable")
    away, candidates = np.take_along_axis(away, order, 1), np.take_along_axis(candidates, order, 1)
    vectors, links = points[candidates], np.full((len(of), DEGREE), -1)
    for place in range(DEGREE):
        first = np.argmin(away == np.inf, axis=1)
        rows = np.flatnonzero(away[np.arange(len(of)), first] < np.inf)
        if not len(rows):
            break
        links[rows, place] = candidates[rows, first[rows]]
        between = 2 - 2 * np.einsum("ncd,nd->nc", vectors[rows], vectors[rows, first[rows]])
        away[rows] = np.where(SLACK * between <= away[rows], np.inf, away[rows])
        away[rows, first[rows]] = np.inf
    return links


def build(points: np.ndarray) -> np.ndarray:
    """Links of every node, -1 for none.  Node 0 should lie near the centre.

    Nodes enter in batches that grow with the graph: each one searches the graph so
    far, keeps diverse links among what it met, and is offered to them in turn."""
    links = np.full((len(points), DEGREE), -1)
    start = 1
    while start < len(points):
        new = np.arange(start, min(len(points), 2 * start, start + BATCH))
        found = beam_search(points[:start], links[:start], points[new], BEAM)[0]
        links[new] = prune(points, new, found)
        source, target = np.repeat(new, DEGREE), links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        offered = np.full((len(nodes), int(count.max())), -1)
        offered[np.repeat(np.arange(len(nodes)), count), np.arange(len(target)) - np.repeat(first, count)] = source
        for at in range(0, len(nodes), BATCH):
            part = nodes[at:at + BATCH]
            links[part] = prune(points, part, np.concatenate([links[part], offered[at:at + BATCH]], axis=1))
        start = new[-1] + 1
    return links
