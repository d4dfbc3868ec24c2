"""N-gram tables for a corpus, sharded by pivot (the second-to-last word).

N-gram columns are numbered backwards from the predicted word ``w0``, so an n-gram's context, its suffix and
their contexts all contain the pivot ``w1``. A shard holding all n-grams of a set of pivots therefore has all
the data a backoff model needs for them. A pivot too frequent for one shard is salted across several by a hash
of the full n-gram, and the statistics those shards share are aggregated and joined as regular rows.

Each shard is one row. Each of its tables is a struct with one field per column, sorted by context, then word.
Fields store their values as packed binary, because Parquet would process array elements one at a time.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import changes, hash_rows, sizes_to_offsets
from barloom.llm.exchange import Block, Columns, count_keys
from barloom.llm.vocabulary import (
    END,
    PACKED_TYPES,
    START,
    UNKNOWN,
    get_vocabulary_size,
    get_token_id_type,
)

# Spark types of the value (non-ID) columns.
_VALUE_TYPES = {"times": "int", "count": "long", "total": "long"}
_VALUE_TYPES |= dict.fromkeys(["freed", "kept_below", "backoff"], "double")

# Number of low bits in a search key that hold a token ID. The high bits hold a row index within the shard.
_ID_BITS = 35


def ngram_columns(order: int) -> list[str]:
    """Return the token ID column names of an n-gram, from last word to first."""
    return [f"w{lag}" for lag in range(order)]


def context_columns(order: int) -> list[str]:
    """Return the token ID column names of an n-gram's context (all words but the last)."""
    return ngram_columns(order)[1:]


def _stable_argsort(keys: np.ndarray, index_bits: int) -> np.ndarray:
    """Return the indices that sort unsigned ``keys``, ignoring their low ``index_bits``. Overwrites ``keys``.

    Storing each index in those bits and sorting the keys is several times faster than ``np.argsort``.
    """
    index_mask = np.uint64((1 << index_bits) - 1)
    keys &= ~index_mask
    keys |= np.arange(len(keys), dtype=np.uint32)
    keys.sort()
    keys &= index_mask
    return keys.view(np.int64)


def sort_and_mark_runs(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort rows of IDs lexicographically, and a mask of where runs of equal rows start.

    Uses a radix sort in which each digit packs as many adjacent columns as fit in a key alongside a row index.
    """
    index_bits = len(columns[0]).bit_length()
    digits = []
    used_bits = 0
    for column in reversed(columns):
        column_bits = int(column.max(initial=1)).bit_length()
        if not digits or used_bits + column_bits > 64:
            digits.append(np.zeros(len(column), np.uint64))
            used_bits = index_bits
        digits[-1] |= np.left_shift(
            column, used_bits, dtype=np.uint64, casting="unsafe"
        )
        used_bits += column_bits
    sort_indices = _stable_argsort(digits[0].copy(), index_bits)
    for digit in digits[1:]:
        sort_indices = sort_indices[_stable_argsort(digit[sort_indices], index_bits)]
    return sort_indices, is_run_start([digit[sort_indices] for digit in digits])


def is_run_start(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    return reduce(np.logical_or, map(changes, columns))


class BlockNgrams(NamedTuple):
    """A block's n-grams, sorted by ``shards``. The token at ``ends[i]`` ends the n-gram in row ``places[i]``."""

    ngrams: pa.Table
    shards: np.ndarray
    ends: np.ndarray
    places: np.ndarray


@dataclass(frozen=True)
class ShardLayout:
    """Assigns n-grams to shards, each expected to receive at most twice ``shard_tokens`` training tokens.

    The pivot with ID ``i`` is salted across ``salts[i]`` dedicated shards, which are numbered first. Unsalted
    pivots are assigned round-robin, in frequency order, to the remaining ``n_whole`` shards.
    """

    order: int
    n_ids: int
    shard_tokens: int
    salts: Sequence[int]
    n_whole: int

    @classmethod
    def of(cls, vocabulary: DataFrame, order: int, shard_tokens: int) -> Self:
        """Build the layout from a corpus vocabulary. Collects fewer tokens to the driver than there are shards."""
        pivots = vocabulary.where(F.col("token") != END)
        is_frequent = F.col("count") > shard_tokens
        hot_counts = dict(pivots.where(is_frequent).select("token", "count").collect())
        salts = [
            ceil(hot_counts.get(token, 0) / shard_tokens)
            for token in range(max(hot_counts, default=0) + 1)
        ]
        unsalted_tokens = pivots.where(~is_frequent).agg(F.sum("count")).first()[0] or 1
        return cls(
            order,
            get_vocabulary_size(vocabulary),
            shard_tokens,
            salts,
            ceil(unsalted_tokens / shard_tokens),
        )

    @property
    def n_split(self) -> int:
        """The number of salted shards, each of which holds a subset of one pivot's n-grams."""
        return sum(self.salts)

    @property
    def n_shards(self) -> int:
        """The total number of shards."""
        return self.n_split + self.n_whole

    @property
    def orders(self) -> range:
        """The n-gram orders that have a pivot (bigrams and up)."""
        return range(2, self.order + 1)

    @property
    def id_bytes(self) -> int:
        """The size of a packed token ID in bytes."""
        return np.dtype(PACKED_TYPES[get_token_id_type(self.n_ids)]).itemsize

    def _type(self, column: str) -> str:
        return _VALUE_TYPES.get(column, get_token_id_type(self.n_ids))

    def schema(self, columns: Sequence[str]) -> str:
        """Return the DDL schema of unpacked rows with the given ID and value columns."""
        return ", ".join(f"{column} {self._type(column)}" for column in columns)

    def tokens(self, block: Block) -> np.ndarray:
        """Return the token IDs of a block produced by ``encode_blocks``."""
        return np.frombuffer(
            block["tokens"].as_py(), PACKED_TYPES[get_token_id_type(self.n_ids)]
        )

    def unpacked(self, tables: pa.ChunkedArray) -> pa.Table:
        """Unpack and concatenate the tables in a column produced by ``pack_table``, skipping NULLs."""
        fields = zip(tables.type.names, tables.flatten())
        return pa.table(
            {name: unpack_numbers(cells, self._type(name)) for name, cells in fields}
        )

    def sizes(self, tables: pa.ChunkedArray) -> np.ndarray:
        """Return the row count of each packed n-gram table."""
        return (
            pc.binary_length(pc.struct_field(tables, "w0")).to_numpy() // self.id_bytes
        )

    def _located(self, tokens: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the ``UNKNOWN``-padded n-gram ending at each token, and its shard (-1 if it has no pivot)."""
        ids, is_start = [tokens], tokens == START
        for _ in self.orders:
            ids.append(np.where(is_start, UNKNOWN, np.roll(ids[-1], 1)))
        pivots, salts = ids[1], np.array([*self.salts, 0])
        shards = np.where(
            pivots == UNKNOWN, -1, self.n_split + pivots % self.n_whole
        ).astype(np.int32)
        salted = np.flatnonzero(np.take(salts > 0, pivots, mode="clip"))
        hashes = hash_rows([column[salted] for column in ids]).view(np.int64)
        shards[salted] = (
            sizes_to_offsets(salts)[pivots[salted]] + hashes % salts[pivots[salted]]
        )
        return ids, shards

    def distinct_ngrams(
        self, tokens: np.ndarray, shard_slice: slice = slice(None)
    ) -> BlockNgrams:
        """Deduplicate a block's n-grams for the shards in ``shard_slice``. Order within a shard is deterministic.

        A single sort by shard, pivot and hash groups equal n-grams, and adjacent rows are merged if their IDs
        match. A hash collision can therefore only leave a duplicate row, which is aggregated later in its shard.
        """
        ids, shards = self._located(tokens)
        is_selected = np.zeros(self.n_shards + 1, bool)
        is_selected[:-1][shard_slice] = True
        ends = np.flatnonzero(is_selected[shards])
        pivot_bits = (self.n_ids // self.n_whole).bit_length()
        prefix_bits = self.n_shards.bit_length() + pivot_bits
        prefixes = (
            shards[ends].astype(np.int64) << pivot_bits | ids[1][ends] // self.n_whole
        )
        keys = (
            prefixes.view(np.uint64) << 64 - prefix_bits
            | hash_rows([x[ends] for x in (ids[0], *ids[2:])]) >> prefix_bits
        )
        ends = ends[_stable_argsort(keys, len(tokens).bit_length())]
        sorted_ids = [column[ends] for column in ids]
        is_first = is_run_start(sorted_ids)
        ngrams = pa.table(
            [column[is_first] for column in sorted_ids], ngram_columns(self.order)
        )
        return BlockNgrams(
            ngrams, shards[ends[is_first]], ends, np.cumsum(is_first) - 1
        )

    def by_shard(
        self,
        blocks: DataFrame,
        shard_slice: slice = slice(None),
        weight: int | None = None,
    ) -> DataFrame:
        """Return the packed ``ngrams`` for each encoded ``block`` and each ``shard`` in ``shard_slice``.

        If ``weight`` is given, each n-gram also has ``times``: its occurrence count multiplied by the weight.
        """
        with_counts = weight is not None

        def partition_block(block: Block) -> pa.Table:
            ngrams, shards, _, ngram_indices = self.distinct_ngrams(
                self.tokens(block), shard_slice
            )
            if with_counts:
                ngrams = ngrams.append_column(
                    "times",
                    pa.array(np.bincount(ngram_indices).astype(np.int32) * weight),
                )
            starts = np.flatnonzero(changes(shards))
            block_ids = pa.repeat(block["block"], len(starts))
            return pa.table(
                {
                    "block": block_ids,
                    "shard": shards[starts],
                    "ngrams": pack_table(ngrams, starts),
                }
            )

        ngrams_type = packed_type(ngram_columns(self.order) + ["times"] * with_counts)
        return map_rows(
            blocks.select("block", "tokens"),
            partition_block,
            f"block long, shard int, ngrams {ngrams_type}",
        )

    def loads(self, blocks: DataFrame) -> DataFrame:
        """Return the token ``count`` per ``shard`` for the encoded blocks, omitting empty shards."""

        def count_shard_tokens(block: Block) -> Columns:
            _, shards = self._located(self.tokens(block))
            return np.unique_counts(shards[shards >= 0])

        return count_keys(blocks, count_shard_tokens, ["shard"]).withColumn(
            "shard", F.col("shard").cast("int")
        )


@dataclass(frozen=True)
class Shard:
    """A task-local view of one shard, backed by the ``rows`` that hold its packed tables."""

    layout: ShardLayout
    rows: pa.Table

    @classmethod
    def of(cls, layout: ShardLayout, row: pa.StructScalar) -> Self:
        """Build a shard from a single row that holds all of its tables."""
        return cls(layout, pa.Table.from_struct_array(pa.repeat(row, 1)))

    def __contains__(self, name: str) -> bool:
        return name in self.rows.column_names and self.rows[name].null_count < len(
            self.rows
        )

    def __getitem__(self, name: str) -> pa.Table:
        return self.layout.unpacked(self.rows[name])

    @cached_property
    def ngrams(self) -> dict[int, pa.Table]:
        """The n-grams of each order, with their ``count`` in this shard.

        Only the highest order is stored, padded at the start of each text. Lower orders are aggregated from it.
        N-grams of three or more words also carry the count of their suffix as ``suffix_count``.
        """
        tables = {self.layout.order: self["ngrams"]}
        for order in reversed(self.layout.orders[1:]):
            suffixes, suffix_indices = distinct_rows(
                tables[order].select(ngram_columns(order - 1))
            )
            counts = np.bincount(
                suffix_indices, tables[order]["count"].to_numpy()
            ).astype(np.int64)
            tables[order] = tables[order].append_column(
                "suffix_count", pa.array(counts[suffix_indices])
            )
            tables[order - 1] = suffixes.append_column("count", pa.array(counts))
        return {
            n: select_rows(padded, padded[f"w{n - 1}"].to_numpy() != UNKNOWN)
            for n, padded in tables.items()
        }

    def labelled(
        self, table: pa.Table, shard_keys: Sequence[str] = ("shard",)
    ) -> pa.Table:
        """Prepend the ``shard_keys`` columns, which identify this shard, to ``table``."""
        key_columns = [pa.repeat(self.rows[name][0], len(table)) for name in shard_keys]
        return pa.table(
            [*key_columns, *table.columns], [*shard_keys, *table.column_names]
        )


def map_rows(
    df: DataFrame, func: Callable[[pa.StructScalar], pa.Table], schema: str
) -> DataFrame:
    """Flat-map ``func`` over individual rows. Intended for large rows, such as blocks or shards."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield from func(row).to_batches()

    return df.mapInArrow(map_batches, schema)


def packed_type(columns: Sequence[str]) -> str:
    """Return the Spark type of a packed table with the given columns."""
    return f"struct<{', '.join(f'{column}: binary' for column in columns)}>"


def pack_numbers(values: np.ndarray, starts: Sequence[int]) -> pa.BinaryArray:
    """Split ``values`` at ``starts`` and pack each slice into one binary cell."""
    offsets = np.append(starts, len(values)).astype(np.int32) * values.itemsize
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def unpack_numbers(cells: pa.ChunkedArray, kind: str) -> np.ndarray:
    """Unpack cells produced by ``pack_numbers`` into one array of values of the Spark type ``kind``."""
    buffers = [cell.as_buffer() for cell in cells if cell.is_valid]
    return np.frombuffer(
        buffers[0] if len(buffers) == 1 else b"".join(buffers), PACKED_TYPES[kind]
    )


def pack_table(table: pa.Table, starts: Sequence[int] = (0,)) -> pa.StructArray:
    """Split the rows of ``table`` at ``starts`` and return a column with one packed table per slice."""
    packed_columns = [
        pack_numbers(column.to_numpy(), starts) for column in table.columns
    ]
    return pa.StructArray.from_arrays(packed_columns, table.column_names)


def _get_sort_columns(table: pa.Table, keys: Sequence[str]) -> list[np.ndarray]:
    """Return the ID columns in shard sort order: the pivot first and the predicted word last."""
    return [table[key].to_numpy() for key in sorted(keys, key=lambda key: key == "w0")]


def sum_by_key(table: pa.Table, keys: Sequence[str], values: Sequence[str]) -> pa.Table:
    """Group one shard's rows by ``keys`` and sum the ``values`` columns. The result is sorted by key."""
    sort_indices, is_first = sort_and_mark_runs(_get_sort_columns(table, keys))
    starts = np.flatnonzero(is_first)
    first_indices = sort_indices[starts]
    sums = {
        name: np.add.reduceat(table[name].to_numpy()[sort_indices], starts)
        for name in values
    }
    return pa.table({key: table[key].to_numpy()[first_indices] for key in keys} | sums)


def select_rows(table: pa.Table, selector: np.ndarray) -> pa.Table:
    """Select rows by boolean mask or indices. Uses NumPy, as Arrow's kernels would retain memory in its pool."""
    if selector.dtype == bool and selector.all():
        return table
    return pa.table(
        [column.to_numpy()[selector] for column in table.columns], table.column_names
    )


def distinct_rows(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the sorted, distinct rows of a table of IDs, and the index of each input row among them."""
    sort_indices, is_first = sort_and_mark_runs(
        _get_sort_columns(table, table.column_names)
    )
    inverse_indices = np.empty(len(table), np.int32)
    inverse_indices[sort_indices] = np.cumsum(is_first) - 1
    return select_rows(table, sort_indices[is_first]), inverse_indices


def find_row_indices(
    table: pa.Table, queries: pa.Table, keys: Sequence[str]
) -> np.ndarray:
    """Return each query row's index in the sorted ``table``, or -1, by binary search on each of ``keys`` in turn."""
    if not len(table):
        return np.full(len(queries), -1)
    table_keys = np.zeros(len(table), np.int64)
    indices = np.zeros(len(queries), np.int64)
    is_found = np.ones(len(queries), bool)
    for table_ids, query_ids in zip(
        _get_sort_columns(table, keys), _get_sort_columns(queries, keys)
    ):
        table_keys = (
            np.maximum.accumulate(np.arange(len(table_keys)) * changes(table_keys))
            << _ID_BITS
            | table_ids
        )
        query_keys = indices << _ID_BITS | query_ids
        indices = np.searchsorted(table_keys[:-1], query_keys)
        is_found &= table_keys[indices] == query_keys
    return np.where(is_found, indices, -1)


def take_or_default(
    table: pa.Table, name: str, places: np.ndarray, default: int
) -> np.ndarray:
    """Return a column's values at the indices from ``find_row_indices``, using ``default`` for missing rows."""
    return np.append(table[name].to_numpy(), default)[places]


def lookup_shard_rows(
    table: DataFrame, lookup_keys: DataFrame, shard_keys: Sequence[str], name: str
) -> DataFrame:
    """Join ``lookup_keys`` to ``table`` and pack the matches into column ``name``, grouped by ``shard_keys``.

    The other columns of ``lookup_keys`` form the key of ``table``, so a shard gets no more rows than it requests.
    """
    join_keys = lookup_keys.drop(*shard_keys).columns
    value_columns = table.drop(*join_keys).columns

    def pack_group(group: pa.Table) -> pa.Table:
        return group.select(shard_keys)[:1].append_column(
            name, pack_table(sum_by_key(group, join_keys, value_columns))
        )

    # Force a sort-merge join: Spark estimates the lookup keys' size from their packed source and would broadcast them.
    matched = lookup_keys.hint("merge").join(table, join_keys)
    schema = f"{matched.select(*shard_keys).schema.toDDL()}, {name} {packed_type([*join_keys, *value_columns])}"
    return matched.groupBy(*shard_keys).applyInArrow(pack_group, schema)
