"""Multi-index hashing (Norouzi et al., 2012) over signatures of b-bit symbols.

A signature is split into chunks. If two signatures differ in fewer than ``chunks * (errors + 1)``
symbols, then by the pigeonhole principle some chunk holds at most ``errors`` of the differences.
Each combination of error positions is one *probe*, which hashes the chunk's other symbols to a key.
Two signatures within the Hamming radius are therefore guaranteed to share a key.
"""

import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_CHUNKS = 150


@dataclass(frozen=True)
class HammingIndex:
    """Defines the chunk layout of a signature and the keys it is indexed under."""

    chunks: int
    chunk_symbols: int = 5
    chunk_errors: int = 1

    @classmethod
    def for_similarity(
        cls, similarity: float, max_false_negative_rate: float
    ) -> "HammingIndex":
        """Return the smallest index within ``max_false_negative_rate`` at ``similarity``."""
        for errors in (1, 2, 3):
            for chunks in range(1, _MAX_CHUNKS):
                index = cls(chunks, chunk_errors=errors)
                if index.miss_chance(similarity) <= max_false_negative_rate:
                    return index
        raise ValueError(
            f"a similarity of {similarity} is too low for signatures to tell"
        )

    @property
    def symbols(self) -> int:
        """The length of a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which a shared key is guaranteed."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that sets with ``similarity`` get signatures beyond the radius."""
        return sum(
            math.comb(self.symbols, n_matches)
            * similarity**n_matches
            * (1 - similarity) ** (self.symbols - n_matches)
            for n_matches in range(self.symbols - self.radius)
        )

    def entries(self, signatures: DataFrame) -> DataFrame:
        """Explode to one row per ``probe``, replacing ``signature`` with the probe's ``key``."""
        exploded = signatures.select(
            "*", F.posexplode(self._probes()).alias("probe", "places")
        )
        symbols = [
            F.col("signature")[position] for position in self._places(F.col("places"))
        ]
        return exploded.withColumn("key", F.xxhash64("probe", *symbols)).drop(
            "signature", "places"
        )

    def within_radius(self, left: Column, right: Column) -> Column:
        """Return whether two signatures differ in at most ``radius`` symbols."""
        differences = F.zip_with(left, right, lambda x, y: x != y)
        return F.size(F.array_remove(differences, False)) <= self.radius

    def first_shared_probe(self, left: Column, right: Column) -> Column:
        """Return the first probe on which two signatures match, so only one key emits the pair."""

        def probe_matches(probe: Column) -> Column:
            left_symbols, right_symbols = (
                [sig[i] for i in self._places(probe)] for sig in (left, right)
            )
            return F.array(*left_symbols) == F.array(*right_symbols)

        return F.array_position(F.transform(self._probes(), probe_matches), True) - 1

    def _probes(self) -> Column:
        """Return the signature positions that must match for each probe."""
        starts = range(0, self.symbols, self.chunk_symbols)
        chunks = [range(start, start + self.chunk_symbols) for start in starts]
        probe_size = self.chunk_symbols - self.chunk_errors
        probes = [
            ", ".join(map(str, combo))
            for chunk in chunks
            for combo in combinations(chunk, probe_size)
        ]
        return F.expr(
            f"array({', '.join(f'array({positions})' for positions in probes)})"
        )

    def _places(self, probe: Column) -> list[Column]:
        return [probe[i] for i in range(self.chunk_symbols - self.chunk_errors)]
