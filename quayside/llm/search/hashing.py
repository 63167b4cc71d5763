"""p-stable locality-sensitive hashing (LSH) tables with multi-probe lookup.

Each hash function splits a Gaussian projection into equal-width slots (Datar et al., SoCG 2004),
and a bucket combines one slot from each function of a table. A query also probes buckets that are
one slot away in some functions (Lv et al., "Multi-Probe LSH", VLDB 2007). Probes are ordered across
all tables by the estimated probability of containing a neighbour (Joly and Buisson, ACM Multimedia
2008).

Inner product search is reduced to distance search by scaling rows into the unit ball and adding one
component that places them on the unit sphere (Neyshabur and Srebro, ICML 2015).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np

MAX_HASH_FUNCTIONS = 24
MAX_PROBES = 2048
_MIN_HASH_FUNCTIONS = 4
# Slot width in standard deviations of a neighbour's projection, so three slots nearly cover it.
_SLOT_WIDTH = 3.0


@dataclass(frozen=True)
class HashTables:
    """Parameters of a set of multi-probe LSH tables.

    ``projections`` and ``offsets`` are in units of slot width, and ``functions`` is the number of
    hash functions in use. A query's neighbours are expected near ``pull`` times its unit vector
    plus ``centre``. ``recall`` and ``scanned`` (the fraction of rows scanned per query) are
    measured during fitting.
    """

    projections: np.ndarray
    offsets: np.ndarray
    mixers: np.ndarray
    radius: float
    pull: float
    centre: np.ndarray
    functions: int = 0
    probes: int = 1
    recall: float = 1.0
    scanned: float = 1.0

    def exhaustive(self) -> HashTables:
        """Return a single table with a single bucket, so that every query scans all rows."""
        per_table_fields = ("projections", "offsets", "mixers")
        first_table = {name: getattr(self, name)[..., :1] for name in per_table_fields}
        return replace(
            self, **first_table, functions=0, probes=1, recall=1.0, scanned=1.0
        )

    def buckets(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's bucket key in each table."""
        slots = np.floor(self._project(_lift_to_unit_sphere(rows, self.radius))).astype(
            np.int64
        )
        return self.mixers[-1] + (slots * self.mixers[: self.functions, None]).sum(
            axis=0
        )

    def probed_buckets(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query, most probable first."""
        keys, costs = next(islice(self.likeliest(queries), self.functions, None))
        return np.take_along_axis(keys, costs.argsort(axis=1), axis=1)[:, : self.probes]

    def likeliest(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the most probable bucket keys and their costs for 0, 1, 2, ... hash functions.

        Costs are negative log probabilities. Probabilities multiply, so the best buckets for n
        functions always extend the best buckets for n - 1.
        """
        expected = self._project(self.pull * _normalize_queries(queries) + self.centre)
        keys = np.tile(self.mixers[-1], (len(queries), 1))
        table_indices = np.indices(keys.shape)[1]
        costs = np.zeros(keys.shape)
        query_indices = np.arange(len(queries))[:, None]
        slots = np.floor(expected)[..., None] + (-1, 0, 1)
        lower_bounds = slots - expected[..., None]
        slot_costs = -np.log(
            _normal_cdf(_SLOT_WIDTH * (lower_bounds + 1))
            - _normal_cdf(_SLOT_WIDTH * lower_bounds)
        )
        # Add each table's minimum cost up front, so partial costs are comparable across tables.
        min_costs = slot_costs.min(axis=3, keepdims=True)
        costs += min_costs.sum(axis=(0, 3))
        yield keys, costs
        for slot, extra_costs, mixer in zip(
            slots.astype(np.int64), slot_costs - min_costs, self.mixers
        ):
            flat_shape = (len(queries), -1)
            costs = (
                costs[..., None] + extra_costs[query_indices, table_indices]
            ).reshape(flat_shape)
            keys = (
                keys[..., None] + (slot * mixer[:, None])[query_indices, table_indices]
            ).reshape(flat_shape)
            table_indices = table_indices.repeat(3, axis=1)
            if costs.shape[1] > self.probes:
                best = costs.argpartition(self.probes - 1, axis=1)[:, : self.probes]
                keys = keys[query_indices, best]
                costs = costs[query_indices, best]
                table_indices = table_indices[query_indices, best]
            yield keys, costs

    def _project(self, points: np.ndarray) -> np.ndarray:
        """Return the projections of ``points`` with shape (functions, points, tables)."""
        return (
            points @ self.projections[: self.functions]
            + self.offsets[: self.functions, None]
        )


@dataclass(frozen=True)
class TuningSet:
    """Tuning ``queries``, their ground-truth ``neighbours``, and a ``sample`` of all rows."""

    queries: np.ndarray
    neighbours: np.ndarray
    sample: np.ndarray


def fit_hash_tables(
    tuning_set: TuningSet,
    radius: float,
    num_rows: int,
    num_tables: int,
    target_recall: float,
    seed: int = 0,
) -> HashTables:
    """Tune the slot width, function count and probe count for ``target_recall`` at minimum cost.

    ``radius`` is the maximum norm over all rows. Cost is buckets probed plus rows scored.
    """
    directions = _normalize_queries(tuning_set.queries)[:, None]
    neighbours = _lift_to_unit_sphere(tuning_set.neighbours, radius)
    centred = directions - directions.mean(axis=0)
    slope = float((centred * neighbours).mean() / max((centred**2).mean(), 1e-12))
    intercept = (neighbours - slope * directions).mean(axis=(0, 1))
    residual_rms = np.sqrt(
        ((neighbours - slope * directions - intercept) ** 2).sum(axis=2).mean()
    )

    rng = np.random.default_rng(seed)
    width = _SLOT_WIDTH * max(residual_rms, 1e-3)
    family = HashTables(
        rng.normal(size=(MAX_HASH_FUNCTIONS, len(intercept), num_tables)) / width,
        rng.random((MAX_HASH_FUNCTIONS, num_tables)),
        rng.integers(2**62, size=(MAX_HASH_FUNCTIONS + 1, num_tables)),
        radius,
        slope,
        intercept,
    )
    best, best_cost = family.exhaustive(), np.inf
    for num_functions in range(_MIN_HASH_FUNCTIONS, MAX_HASH_FUNCTIONS + 1, 2):
        candidate = replace(family, functions=num_functions, probes=MAX_PROBES)
        neighbour_probes, sample_probes = _first_hit_probes(candidate, tuning_set)
        num_probes = (
            int(np.quantile(neighbour_probes, target_recall, method="higher")) + 1
        )
        hits_per_row = (sample_probes < num_probes).sum(axis=2).mean()
        if (
            num_probes > MAX_PROBES
            or num_probes + hits_per_row * num_rows > 1.5 * best_cost
        ):
            break
        if num_probes + hits_per_row * num_rows < best_cost:
            best_cost = num_probes + hits_per_row * num_rows
            scanned = float((sample_probes < num_probes).any(axis=2).mean())
            best = replace(
                candidate,
                probes=num_probes,
                recall=(neighbour_probes < num_probes).mean(),
                scanned=scanned,
            )
    return best


def _first_hit_probes(
    tables: HashTables, tuning_set: TuningSet
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per query, the index of the first probe to hit each neighbour and each sampled row.

    Sampled rows get one index per table. A miss is reported as ``MAX_PROBES``.
    """
    sample_keys = tables.buckets(tuning_set.sample)
    neighbour_probes, sample_probes = [], []
    for probed_keys, neighbours in zip(
        tables.probed_buckets(tuning_set.queries), tuning_set.neighbours
    ):
        keys = np.vstack([tables.buckets(neighbours), sample_keys])
        order = probed_keys.argsort()
        probe_indices = order.take(probed_keys[order].searchsorted(keys), mode="clip")
        probe_indices[probed_keys[probe_indices] != keys] = MAX_PROBES
        neighbour_probes.append(probe_indices[: len(neighbours)].min(axis=1))
        sample_probes.append(probe_indices[len(neighbours) :])
    return np.array(neighbour_probes), np.array(sample_probes)


def _lift_to_unit_sphere(rows: np.ndarray, radius: float) -> np.ndarray:
    scaled = rows / radius
    extra_component = np.sqrt(
        np.maximum(0, 1 - (scaled**2).sum(axis=-1, keepdims=True))
    )
    return np.concatenate([scaled, extra_component], axis=-1)


def _normalize_queries(queries: np.ndarray) -> np.ndarray:
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
    return np.pad(
        scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
    )


def _normal_cdf(values: np.ndarray) -> np.ndarray:
    """Approximate the standard normal CDF with a logistic function, accurate to within 0.01."""
    return 1 / (1 + np.exp(-1.702 * values))
