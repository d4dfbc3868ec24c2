"""Sequence fingerprints that support concatenation and prefix removal without rehashing the items.

A fingerprint is a struct of the sequence's item count (``depth``), its size (``bytes``) and several polynomial
rolling hashes, in which item i is weighted by the i-th power of a radix. Concatenation is an associative product
with the empty sequence as its identity. Every fingerprint also has an inverse, which removes a known prefix.
"""

import random
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The largest prime whose square fits in a long. Three hashes give 10**11 sequences a collision probability of 10**-6.
PRIME, N_HASHES = 2**31 - 1, 3


@dataclass(frozen=True)
class FingerprintExpressions:
    """SQL expression builder for fingerprints. Arguments are column names; each ``seed`` gives independent hashes."""

    seed: int = 0
    prime: int = PRIME
    n_hashes: int = N_HASHES

    def _struct(self, depth: str, size: str, hash_expr_fn: Callable[[int], str]) -> str:
        hash_fields = "".join(
            f", 'hash{n}', pmod({hash_expr_fn(n)}, {self.prime}L)"
            for n in range(self.n_hashes)
        )
        return f"named_struct('depth', bigint({depth}), 'bytes', bigint({size}){hash_fields})"

    def _moved(self, fingerprint: str, n: int, offset: str) -> str:
        """Shift hash ``n`` by ``offset`` positions, which may be negative, using exponentiation by squaring."""
        prime = self.prime
        radix = random.Random(f"{self.seed}:{n}").randrange(2, self.prime)
        step = f"(power, digit) -> power * power % {prime} * if(digit = '1', {radix}, 1) % {prime}"
        power = f"aggregate(split(bin(pmod({offset}, {prime - 1})), ''), 1L, {step})"
        return f"({fingerprint}.hash{n} * {power} % {prime})"

    def empty(self) -> str:
        """Return the fingerprint of the empty sequence."""
        return self._struct("0", "0", lambda n: "0")

    def of_item(self, size: str, *columns: str) -> str:
        """Return the fingerprint of a single item of ``size`` bytes, made up of the non-NULL ``columns``."""
        return self._struct(
            "1", size, lambda n: f"xxhash64({self.seed}, {n}, {', '.join(columns)})"
        )

    def product(self, left: str, right: str) -> str:
        """Return the fingerprint of the concatenation of ``left`` and ``right``."""
        depth, size = (f"{left}.{name} + {right}.{name}" for name in ("depth", "bytes"))
        return self._struct(
            depth,
            size,
            lambda n: f"{left}.hash{n} + {self._moved(right, n, f'{left}.depth')}",
        )

    def inverse(self, prefix: str) -> str:
        """Return the inverse of ``prefix``; left-multiplying a sequence by it removes that prefix."""
        return self._struct(
            f"-{prefix}.depth",
            f"-{prefix}.bytes",
            lambda n: f"-{self._moved(prefix, n, f'-{prefix}.depth')}",
        )

    def running_products(
        self, df: DataFrame, column: str, window: str, frame_end: str = "CURRENT ROW"
    ) -> DataFrame:
        """Replace each fingerprint in ``column`` with the cumulative product over ``window``, up to ``frame_end``."""

        def running_sum(expr: str, bound: str = frame_end) -> str:
            return f"sum({expr}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND {bound})"

        with_offsets = df.selectExpr(
            "*",
            f"coalesce({running_sum(f'{column}.depth', '1 PRECEDING')}, 0) AS _before",
        )
        depth, size = (running_sum(f"{column}.{name}") for name in ("depth", "bytes"))
        product = self._struct(
            depth, size, lambda n: running_sum(self._moved(column, n, "_before"))
        )
        return with_offsets.withColumn(column, F.expr(product)).drop("_before")
