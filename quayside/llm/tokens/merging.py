"""Byte-pair encoding (BPE) merges, driven by a priority queue with one bucket per merge rank.

All pre-tokens in a batch share one linked list and one queue. Each step pops the lowest pending
rank and applies all of its merges at once. Pre-tokens are independent, so the result matches
merging each separately: lowest rank first, and leftmost first within a rank. No step scans a
pre-token, so a very long one costs no more per byte than many short ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from quayside.llm.arrays import (
    flatten_binary_array,
    build_list_array,
    lengths_to_offsets,
    run_start_mask,
)

NO_MERGE = np.iinfo(np.int32).max

# A node's initial code is its byte value (plus 256 at the end of a pre-token) or the boundary code.
_LAST_BYTE, _BOUNDARY = 256, 512
_MERGED_SENTINEL = -1


class RankQueue:
    """Bucket queue of positions by rank. A tree of 64-bit bitmaps tracks the non-empty buckets."""

    def __init__(self, num_ranks: int) -> None:
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * (num_ranks // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * ((len(self._levels[-1]) + 63) // 64))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, rank: int, positions: np.ndarray) -> None:
        if rank in self._buckets:
            self._buckets[rank].append(positions)
            return
        self._buckets[rank] = [positions]
        for words in self._levels:
            rank, bit = divmod(rank, 64)
            words[rank] |= 1 << bit

    def push_each(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue each position at its corresponding rank, skipping ``NO_MERGE``."""
        is_mergeable = ranks != NO_MERGE
        ranks = ranks[is_mergeable]
        positions = positions[is_mergeable]
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        starts = run_start_mask(ranks).nonzero()[0]
        offsets = [*starts.tolist(), len(ranks)]
        for rank, start, end in zip(ranks[starts].tolist(), offsets, offsets[1:]):
            self.push(rank, positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Pop the lowest rank and its positions by following the lowest set bit at each level."""
        rank = 0
        for words in reversed(self._levels):
            word = words[rank]
            rank = 64 * rank + (word & -word).bit_length() - 1
        index = rank
        for words in self._levels:
            index, bit = divmod(index, 64)
            words[index] ^= 1 << bit
            if words[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank), dtype=np.intp)


class _MergePairIndex:
    """Index from each token to the tokens it merges with on one side, and their merge ranks."""

    def __init__(
        self, tokens: np.ndarray, other: np.ndarray, ranks: np.ndarray, size: int
    ) -> None:
        order = tokens.argsort(kind="stable")
        self._other = other[order]
        self._ranks = ranks[order]
        self._offsets = lengths_to_offsets(np.bincount(tokens, minlength=size))

    def ranks(
        self, token: int, neighbors: np.ndarray, scratch: np.ndarray
    ) -> np.ndarray:
        """Look up merge ranks. ``scratch`` must be all ``NO_MERGE`` and is restored on return."""
        span = slice(self._offsets[token], self._offsets[token + 1])
        scratch.put(self._other[span], self._ranks[span])
        pair_ranks = scratch.take(neighbors)
        scratch.put(self._other[span], NO_MERGE)
        return pair_ranks


class MergeRules:
    """The BPE merge rules of a vocabulary.

    ``merges`` has one (left id, right id, rank, merged id) row per rule. ``byte_ids`` maps the 256
    byte values to token ids, and ``last_byte_ids`` does the same for a pre-token's final byte.
    """

    def __init__(
        self, merges: np.ndarray, byte_ids: list[int], last_byte_ids: list[int]
    ) -> None:
        left, right, rank, merged = np.asarray(merges, np.int32).reshape(-1, 4).T
        self.boundary = 1 + int(
            np.hstack([left, right, merged, byte_ids, last_byte_ids]).max()
        )
        self.merged = np.zeros(rank.max(initial=0) + 1, np.int32)
        self.merged[rank] = merged
        self.with_next = _MergePairIndex(left, right, rank, self.boundary + 1)
        self.with_previous = _MergePairIndex(right, left, rank, self.boundary + 1)
        self.code_ids = np.array([*byte_ids, *last_byte_ids, self.boundary], np.int32)

    def apply(self, pretokens: pa.Array) -> pa.ListArray:
        """Return the token ids for each pre-token. Pre-tokens must be non-empty."""
        return _TokenLinkedList(self, pretokens).merged()


class _TokenLinkedList:
    """A doubly linked list of tokens. Each node stores the rank of its merge with the next node."""

    def __init__(self, rules: MergeRules, pretokens: pa.Array) -> None:
        data, offsets = flatten_binary_array(pretokens)
        codes = data.astype(np.int32)
        codes[offsets[1:] - 1] += _LAST_BYTE
        codes = np.insert(codes, offsets, _BOUNDARY)
        nodes = np.arange(len(codes), dtype=np.int32)

        self._rules = rules
        self._blank = np.full(rules.boundary + 1, NO_MERGE, np.int32)
        self._boundaries = offsets + np.arange(len(offsets))
        self._token = rules.code_ids.take(codes)
        self._previous, self._next = nodes - 1, nodes + 1
        code_ranks = np.stack(
            [
                rules.with_next.ranks(token, rules.code_ids, self._blank)
                for token in rules.code_ids
            ]
        )
        self._rank = code_ranks.take(codes * len(code_ranks) + np.roll(codes, -1))
        self._queue = RankQueue(len(rules.merged))
        self._queue.push_each(self._rank, nodes)

    def merged(self) -> pa.ListArray:
        while self._queue:
            rank, nodes = self._queue.pop()
            # An entry is stale if either of its nodes has been merged since it was enqueued.
            nodes = nodes[self._rank[nodes] == rank]
            if len(nodes):
                nodes.sort()
                self._merge_in_order(rank, nodes)
        tokens = self._token[self._token != _MERGED_SENTINEL]
        is_boundary = tokens == self._rules.boundary
        boundaries = is_boundary.nonzero()[0]
        return build_list_array(
            tokens[~is_boundary], boundaries - np.arange(len(boundaries))
        )

    def _merge_in_order(self, rank: int, nodes: np.ndarray) -> None:
        token = int(self._rules.merged[rank])
        selected = self._without_overlaps(nodes)
        left_ranks, right_ranks = self._new_ranks(token, selected)
        if min(left_ranks.min(), right_ranks.min()) < rank:
            # A merge creates a lower-rank pair, which takes priority over the pre-token's remaining
            # merges. Apply only the first merge in each pre-token and requeue the rest.
            is_first = run_start_mask(self._boundaries.searchsorted(nodes))
            self._queue.push(rank, nodes[~is_first])
            selected = nodes[is_first]
            left_ranks, right_ranks = self._new_ranks(token, selected)
        self._merge(token, selected, left_ranks, right_ranks)

    def _without_overlaps(self, nodes: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs: in a run such as ``aaaa``, only every second pair merges."""
        overlaps = self._next[nodes[:-1]] == nodes[1:]
        if not overlaps.any():
            return nodes
        index = np.arange(len(nodes))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, index)
        )
        return nodes[(index - run_start) % 2 == 0]

    def _new_ranks(
        self, token: int, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each merged node's left and right pair ranks, assuming left-to-right merging."""
        next_nodes = self._next.take(self._next[nodes])
        prev_tokens = self._token.take(self._previous[nodes])
        prev_tokens[1:][next_nodes[:-1] == nodes[1:]] = token
        return (
            self._rules.with_previous.ranks(token, prev_tokens, self._blank),
            self._rules.with_next.ranks(
                token, self._token.take(next_nodes), self._blank
            ),
        )

    def _merge(
        self,
        token: int,
        nodes: np.ndarray,
        left_ranks: np.ndarray,
        right_ranks: np.ndarray,
    ) -> None:
        removed_nodes = self._next[nodes].astype(np.intp)
        next_nodes = self._next[removed_nodes].astype(np.intp)
        self._token[nodes], self._token[removed_nodes] = token, _MERGED_SENTINEL
        self._next[nodes], self._previous[next_nodes] = next_nodes, nodes
        self._rank[removed_nodes] = NO_MERGE
        # Enqueue a pair of adjacent merged nodes only once, as the second node's left pair.
        right_ranks[:-1][next_nodes[:-1] == nodes[1:]] = NO_MERGE
        prev_nodes = self._previous[nodes]
        self._rank[nodes] = right_ranks
        self._rank.put(prev_nodes, left_ranks)
        updated_nodes = np.concatenate([prev_nodes, nodes], dtype=np.int32)
        self._queue.push_each(np.concatenate([left_ranks, right_ranks]), updated_nodes)
