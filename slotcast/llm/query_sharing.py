"""Sum term scores for a batch of queries, computing each shared partial sum only once."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from itertools import chain

import numpy as np

from slotcast.llm.batches import lengths_to_offsets, segment_positions


def mine_shared_sets(
    queries: Sequence[Collection[int]], n_terms: int
) -> list[list[int]]:
    """Return the operands of each sum, with shared sets first and queries last.

    An operand is a term ID, or ``n_terms`` plus the index of an earlier sum. Each step greedily
    pairs the most frequent operand with the one it co-occurs with most often. The operands common
    to all queries containing that pair are replaced in those queries by a single shared set, which
    can itself become part of a later shared set.
    """
    operand_queries: defaultdict[int, set[int]] = defaultdict(set)
    for query_id, terms in enumerate(queries):
        for term in terms:
            operand_queries[term].add(query_id)
    unshared_terms = [
        [term for term in terms if len(operand_queries[term]) == 1] for terms in queries
    ]
    operands = [
        {term for term in terms if len(operand_queries[term]) > 1} for terms in queries
    ]
    heap = sorted(
        (-len(query_ids), term)
        for term, query_ids in operand_queries.items()
        if len(query_ids) > 1
    )
    shared_sets: list[list[int]] = []
    while heap:
        priority, seed = heapq.heappop(heap)
        if -priority == len(operand_queries[seed]):
            cooccurrences = Counter(
                chain.from_iterable(
                    operands[query_id] for query_id in operand_queries[seed]
                )
            )
            del cooccurrences[seed]
            pair_count, paired_operand = max(
                zip(cooccurrences.values(), cooccurrences), default=(0, seed)
            )
            if pair_count < 2:
                continue
            matching_queries, node = operand_queries[seed] & operand_queries[
                paired_operand
            ], n_terms + len(shared_sets)
            common_operands = set.intersection(
                *(operands[query_id] for query_id in matching_queries)
            )
            for query_id in matching_queries:
                operands[query_id] -= common_operands
                operands[query_id].add(node)
            for operand in common_operands:
                operand_queries[operand] -= matching_queries
            operand_queries[node] = matching_queries
            shared_sets.append(sorted(common_operands))
            heapq.heappush(heap, (-len(matching_queries), node))
        if len(operand_queries[seed]) > 1:
            heapq.heappush(heap, (-len(operand_queries[seed]), seed))
    return shared_sets + [
        sorted([*unshared, *remaining])
        for unshared, remaining in zip(unshared_terms, operands)
    ]


class SharingGraph:
    """A DAG linking terms to queries through shared partial sums.

    Attributes:
        n_sums: The number of shared sets and queries, each of which needs an accumulator.
    """

    def __init__(self, queries: Sequence[Collection[int]], n_terms: int) -> None:
        sums = mine_shared_sets(queries, n_terms)
        self.n_sums = len(sums)
        self._first_query = len(sums) - len(queries)
        edges = sorted(
            (operand, target)
            for target, inputs in enumerate(sums)
            for operand in inputs
        )
        operands, self._targets = np.array(edges, np.int64).reshape(-1, 2).T
        self._first_edges = np.searchsorted(operands, np.arange(n_terms + 1))
        self._steps = [
            (source - n_terms, target) for source, target in edges if source >= n_terms
        ]

    def evaluate(
        self,
        terms: np.ndarray,
        documents: np.ndarray,
        values: np.ndarray,
        n_documents: int,
    ) -> np.ndarray:
        """Sum the ``values`` of each query's postings into a query-by-document matrix."""
        first_edges = self._first_edges[terms]
        out_degrees = self._first_edges[terms + 1] - first_edges
        targets = self._targets[
            np.repeat(first_edges, out_degrees)
            + segment_positions(lengths_to_offsets(out_degrees))
        ]
        accumulators = np.zeros((self.n_sums, n_documents), np.int64)
        flat_indices = targets * n_documents + np.repeat(documents, out_degrees)
        np.add.at(
            accumulators.reshape(-1), flat_indices, np.repeat(values, out_degrees)
        )
        # Sums are indexed in topological order, so each is complete before it is added to others.
        for source, target in self._steps:
            accumulators[target] += accumulators[source]
        return accumulators[self._first_query :]
