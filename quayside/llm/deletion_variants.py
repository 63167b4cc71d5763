"""Hashed deletion variants of a line, as column expressions.

Two lines are within edit distance ``edits`` if and only if they produce the same variant when each
deletes at most one character at each of the same ``edits`` gaps of that variant: a substitution
deletes in both lines, an insertion in one (Bocek et al., "Fast Similarity Search in Large
Dictionaries", 2007). Keys include the gap positions, so all lines that share a key are within that
distance of each other.

A line has at least as many variants as characters, so they are generated coarse to fine. A *cell*
represents all variants whose gaps lie in given segments of some width, and its key hashes the text
outside those segments. Lines that share a variant share its cell at every width, so only cells
shared by two lines need to be subdivided. A cell of width one is a single variant.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_PARTS = 256


@dataclass(frozen=True)
class DeletionNeighbourhood:
    """Builds and subdivides cells: structs with a segment start and a deletion flag per gap."""

    edits: int

    def widest_cells(self, line_length: Column) -> list[Column]:
        """Return a line's coarsest cells, which split its variants into ``edits + 1`` segments."""
        cells = []
        for deletions in itertools.product((0, 1), repeat=self.edits):
            width = self._width(line_length - sum(deletions), 1.0)
            for segments in itertools.combinations_with_replacement(
                range(self.edits + 1), self.edits
            ):
                cells.append(
                    _build_cell(
                        [segment * width for segment in segments],
                        list(map(F.lit, deletions)),
                    )
                )
        return cells

    def widest_keys(self, line: Column, line_length: Column) -> Column:
        return F.array(
            *(
                self._key(line, line_length, cell, 1.0)
                for cell in self.widest_cells(line_length)
            )
        )

    def narrowing_steps(self, max_length: int) -> list[tuple[float, float]]:
        """Return the steps from coarsest cells to variants, as exponents of the maximum width."""
        num_steps = max(
            2, math.ceil(math.log(1 + max_length / (self.edits + 1), _MAX_PARTS))
        )
        return list(
            itertools.pairwise(step / num_steps for step in range(num_steps, -1, -1))
        )

    def divided(self, lines: DataFrame, step: tuple[float, float]) -> DataFrame:
        """Subdivide the ``cells`` of each ``line`` into rows of ``place``, ``cell`` and ``key``.

        Deleting anywhere in a run of a repeated character gives the same variant. So that only the
        leftmost deletion is expanded, ``can_lead`` flags cells where the line may delete the first
        character of a run.
        """
        line = F.col("line")
        line_length = F.col("chars")
        cell = F.col("cell")
        df = lines.withColumn("chars", F.length(line)).withColumn(
            "cell", F.explode("cells")
        )
        variant_length = line_length - sum(self._deleted(cell))
        cell_width, subcell_width = (
            self._width(variant_length, exponent) for exponent in step
        )
        starts: list[Column] = []
        for gap, start in enumerate(self._starts(cell)):
            subcell_starts = F.sequence(start, start + cell_width - 1, subcell_width)
            df = df.withColumn(f"start{gap}", F.explode(subcell_starts))
            df = df.where(
                F.col(f"start{gap}").between(
                    starts[-1] if starts else 0, variant_length
                )
            )
            starts.append(F.col(f"start{gap}"))
        subcell = _build_cell(starts, self._deleted(cell))
        has_run_boundary = F.substr(line, starts[0], subcell_width) != F.substr(
            line, starts[0] + 1, subcell_width
        )
        return df.select(
            "place",
            subcell.alias("cell"),
            self._key(line, line_length, subcell, step[1]).alias("key"),
            (
                (self._deleted(cell)[0] == 1) & ((starts[0] == 0) | has_run_boundary)
            ).alias("can_lead"),
        )

    def is_within_bound(self, line: Column, other: Column, variant: Column) -> Column:
        """Verify the edit distance of two lines whose keys match for a ``variant`` of ``line``.

        Only the text between the outermost gaps needs the quadratic Levenshtein algorithm. The
        prefix and suffix must match exactly.
        """
        starts = self._starts(variant)
        prefix_len = starts[0]
        suffix_len = F.length(line) - sum(self._deleted(variant)) - starts[-1]
        middles = (
            F.substr(text, prefix_len + 1, F.length(text) - prefix_len - suffix_len)
            for text in (line, other)
        )
        return (
            (F.length(other) >= prefix_len + suffix_len)
            & (F.left(line, prefix_len) == F.left(other, prefix_len))
            & (F.right(line, suffix_len) == F.right(other, suffix_len))
            & (F.levenshtein(*middles, self.edits) >= 0)
        )

    def _key(
        self, line: Column, line_length: Column, cell: Column, exponent: float
    ) -> Column:
        starts = self._starts(cell)
        deletions = self._deleted(cell)
        variant_length = line_length - sum(deletions)
        fixed_starts = [
            F.lit(0),
            *(start + self._width(variant_length, exponent) - 1 for start in starts),
        ]
        shifts = itertools.accumulate(deletions, initial=F.lit(0))
        fixed_substrings = (
            F.substr(line, begin + shift + 1, F.greatest(end - begin, F.lit(0)))
            for begin, end, shift in zip(
                fixed_starts, [*starts, variant_length], shifts
            )
        )
        return F.xxhash64(variant_length, *starts, *fixed_substrings)

    def _width(self, variant_length: Column, exponent: float) -> Column:
        """Return the cell width for a variant, which has ``variant_length + 1`` gap positions."""
        max_width = F.ceil((variant_length + 1) / (self.edits + 1))
        return (
            max_width if exponent == 1 else F.ceil(F.pow(max_width, exponent))
        ).cast("int")

    def _starts(self, cell: Column) -> list[Column]:
        return [cell[f"start{gap}"] for gap in range(self.edits)]

    def _deleted(self, cell: Column) -> list[Column]:
        return [cell[f"deleted{gap}"] for gap in range(self.edits)]


def _build_cell(starts: list[Column], deletions: list[Column]) -> Column:
    return F.struct(
        *(start.alias(f"start{gap}") for gap, start in enumerate(starts)),
        *(count.alias(f"deleted{gap}") for gap, count in enumerate(deletions)),
    )
