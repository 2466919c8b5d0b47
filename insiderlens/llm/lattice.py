"""Locality-sensitive hashing (LSH) of unit vectors using the E8 lattice.

The decoder follows Conway and Sloane, "Fast Quantizing and Decoding Algorithms for Lattice
Quantizers and Codes" (1982). Its use for hashing follows Jégou et al., "Query-Adaptive Locality
Sensitive Hashing" (2008).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import Self

import numpy as np

from insiderlens.llm.arrays import mix_hashes

# The 240 shortest vectors of E8: the offsets from a lattice point to its nearest neighbours.
E8_ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if np.count_nonzero(root) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

# Approximate per-coordinate variance of the lattice quantisation error.
_CELL_VARIANCE = 0.09

# Spreads in this range best separate unrelated vectors with the fewest tables. For finer cells,
# add lattices instead.
_MIN_SPREAD, _MAX_SPREAD = 0.3, 0.5

# A vector in a shared cell costs about ten times as much to process as one in a singleton cell.
_FALSE_CANDIDATES_PER_CELL = 0.15
_MIN_VECTORS = 20_000
_TRIALS = 5000
_TABLE_BITS = 11

# Each refinement roughly triples the number of cells. Above the table limit, too few simulated
# pairs collide to estimate recall.
_REFINEMENT = 1.3
_MAX_REFINED_TABLES = 400
_COSINE_STEP = 0.05


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each point. The last axis holds the eight coordinates."""
    integer_points = _round_to_even_sum(points)
    half_integer_points = _round_to_even_sum(points - 0.5) + 0.5
    distances = [
        ((points - candidate) ** 2).sum(axis=-1, keepdims=True)
        for candidate in (integer_points, half_integer_points)
    ]
    return np.where(distances[0] <= distances[1], integer_points, half_integer_points)


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to integers with an even sum.

    If the sum would be odd, the coordinate with the largest rounding error is rounded the other way.
    """
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.arange(8) == np.abs(error).argmax(axis=-1, keepdims=True)
    is_odd = rounded.sum(axis=-1, keepdims=True) % 2
    return rounded + is_odd * is_max_error * np.where(error < 0, -1, 1)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH in which each table randomly projects unit vectors onto `lattices` copies of E8.

    `spread` is the standard deviation of a projected coordinate; higher values give smaller cells.
    Each vector is assigned to `probes` cells per table: its own and the nearest neighbouring cells.
    """

    tables: int
    lattices: int
    spread: float
    probes: int = 4
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.tables <= 1 << _TABLE_BITS:
            raise ValueError(
                f"{self.tables} tables are too many; ask for a higher cosine or less recall"
            )

    @classmethod
    def plan(
        cls,
        num_vectors: int,
        min_cosine: float,
        recall: float,
        background_cosines: Sequence[float] = (),
    ) -> Self:
        """Choose a cell size with few false candidates, and enough tables for `recall` at `min_cosine`.

        A pair's collision probability depends only on its angle, so it is estimated by simulation.
        `background_cosines` are the cosine similarities of a sample of unrelated pairs. The further
        these are from orthogonal, the finer the cells become, as long as the comparisons saved
        outweigh the cost of the extra tables.
        """
        cosine_bins, pair_counts = np.unique(
            np.round(np.divide(background_cosines, _COSINE_STEP)), return_counts=True
        )
        volume = (
            max(num_vectors, _MIN_VECTORS) * cls.probes / _FALSE_CANDIDATES_PER_CELL
        ) ** (1 / 4)
        costs, false_candidates = {}, math.inf
        while false_candidates > _FALSE_CANDIDATES_PER_CELL:
            single_table = cls._with_volume(volume)
            miss_rate = np.clip(
                1 - single_table._meeting_rate(min_cosine), 1 / _TRIALS, 1 - 1 / _TRIALS
            )
            num_tables = math.ceil(math.log(1 - recall) / math.log(miss_rate))
            if costs and num_tables > min(_MAX_REFINED_TABLES, *costs.values()):
                break
            collision_rates = [
                single_table._sharing_rate(cosine_bin * _COSINE_STEP)
                for cosine_bin in cosine_bins
            ]
            false_candidates = (
                num_vectors
                * cls.probes
                * np.dot(collision_rates, pair_counts)
                / max(1, len(background_cosines))
            )
            costs[replace(single_table, tables=num_tables)] = num_tables * (
                1 + false_candidates
            )
            volume *= _REFINEMENT
        return min(costs, key=costs.get)

    @classmethod
    def _with_volume(cls, volume: float) -> Self:
        """Build a single table with volume ** 4 cells. Each lattice uses about (4 pi variance) ** 4."""
        num_lattices = math.ceil(
            math.log(volume, 4 * math.pi * (_MAX_SPREAD**2 + _CELL_VARIANCE))
        )
        variance = volume ** (1 / num_lattices) / (4 * math.pi) - _CELL_VARIANCE
        return cls(1, num_lattices, spread=math.sqrt(max(variance, _MIN_SPREAD**2)))

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the sorted cell keys of each unit vector, with shape (vectors, tables, probes)."""
        keys = []
        for table in range(self.tables):
            rng = np.random.default_rng([self.seed, unit_vectors.shape[1], table])
            projection = rng.standard_normal((unit_vectors.shape[1], self.lattices * 8))
            points = unit_vectors @ projection * self.spread + rng.uniform(
                0, 2, self.lattices * 8
            )
            hashes = self._probe(
                points.reshape(len(unit_vectors), self.lattices, 8), rng
            )
            keys.append(
                table << 63 - _TABLE_BITS | (hashes >> 1 + _TABLE_BITS).astype(np.int64)
            )
        return np.sort(np.stack(keys, axis=1))

    def _probe(self, points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Hash the cells to probe. The hash is linear before mixing, so each neighbour costs one addition."""
        weights = rng.integers(1 << 63, size=(self.lattices, 8))
        centres = nearest_points(points)
        base_hashes = ((2 * centres).astype(np.int64) * weights).sum(axis=(1, 2))[
            :, None
        ]
        hash_deltas = (weights @ (2 * E8_ROOTS).astype(np.int64).T).ravel()
        distance_scores = ((centres - points).reshape(-1, 8) @ E8_ROOTS.T).reshape(
            len(points), len(hash_deltas)
        )
        nearest = np.argpartition(distance_scores, self.probes - 1)[
            :, : self.probes - 1
        ]
        return mix_hashes(
            np.hstack([base_hashes, base_hashes + hash_deltas[nearest]]).view(np.uint64)
        )

    def _meeting_rate(self, cosine: float) -> float:
        """Estimate the probability that a pair collides in any probed cell of one table."""
        pairs = self._projected_pairs(cosine, self.lattices)
        left, right = (
            self._probe(points, np.random.default_rng(self.seed)) for points in pairs
        )
        return (left[:, :, None] == right[:, None, :]).any(axis=(1, 2)).mean()

    def _sharing_rate(self, cosine: float) -> float:
        """Estimate the probability that both vectors of a pair quantise to the same cell.

        Such collisions are rare, so the rate is simulated on one lattice and extrapolated.
        """
        left, right = map(nearest_points, self._projected_pairs(cosine, 1))
        return (left == right).all(axis=2).mean() ** self.lattices

    def _projected_pairs(
        self, cosine: float, num_lattices: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        base, orthogonal = (
            rng.standard_normal((2, _TRIALS, num_lattices, 8)) * self.spread
        )
        shift = rng.uniform(0, 2, base.shape)
        return (
            base + shift,
            cosine * base + math.sqrt(1 - cosine**2) * orthogonal + shift,
        )
