"""Pack tokenised documents into training sequences with little padding and few splits.

A document is split only if it exceeds the sequence capacity. The pieces are randomly partitioned
into pools of bounded size, which also mixes sources and duplicates, and each pool is packed with the
minimum bin slack heuristic.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.pandas.types import to_arrow_type

from cellcohort.functions.quoting import identifier
from cellcohort.llm.bin_slack import pack_bins
from cellcohort.llm.tables import stored
from cellcohort.llm.text import TOKEN_ID_DTYPE
from cellcohort.llm.tokenizing import tokenize
from cellcohort.operators.grouping import aggregate

SEQUENCE_CAPACITY = 4096
EOS_ID = 2
PAD_ID = 0
PIECES_PER_POOL = 4096
ID_BYTES = TOKEN_ID_DTYPE.itemsize


def split_documents(
    docs: DataFrame,
    tokenizer_path: str,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = EOS_ID,
) -> DataFrame:
    """Tokenise each text, append ``eos_id`` and split it into pieces of at most ``capacity`` ids.

    Each piece has its document's ``key``, ``start`` (its token offset), ``length``, packed ``ids``
    and ``doc_tokens``. A null or empty text yields one piece containing only ``eos_id``. Null keys
    and duplicate rows are kept, and other columns are ignored.
    """
    eos = lit(np.array([eos_id], TOKEN_ID_DTYPE).tobytes())
    ids = concat(tokenize(docs.sparkSession, text, tokenizer_path), eos)
    piece_bytes = capacity * ID_BYTES
    split_expr = f"transform(sequence(1, length(ids), {piece_bytes}), at -> substr(ids, at, {piece_bytes}))"
    pieces = (
        docs.select(col(key).alias("id"), ids.alias("ids"))
        .selectExpr("id", "ids", f"length(ids) DIV {ID_BYTES} AS doc_tokens")
        .selectExpr("id", "doc_tokens", f"posexplode({split_expr}) AS (place, piece)")
    )
    return pieces.selectExpr(
        f"id AS {identifier(key)}",
        f"place * {capacity}L AS start",
        f"length(piece) DIV {ID_BYTES} AS length",
        "piece AS ids",
        "doc_tokens",
    )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows whose ``length`` is from 1 to ``capacity``.

    The pieces of a sequence are contiguous from offset 0. Sequence ids are unique but not
    consecutive. Every row is assigned exactly once, including duplicates and rows of equal length.
    Other columns pass through, but existing assignments are overwritten. Empty input gives empty
    output, and a null or out-of-range length raises an error.
    """
    pooled, n_pools = _assign_pools(pieces, pool_pieces)
    schema = pooled.selectExpr("row", "0L AS sequence_id", "0L AS offset").schema
    packed = pooled.groupBy("pool").applyInArrow(
        lambda pool: _place(pool, capacity, n_pools), schema
    )
    return packed.select("row.*", "sequence_id", "offset")


def pack_sequences(
    pieces: DataFrame,
    pad_id: int = PAD_ID,
    capacity: int = SEQUENCE_CAPACITY,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Combine ``pack`` and ``assemble_sequences``, shuffling the token ids once instead of twice.

    A sequence never spans pools, so it is assembled in the task that packs it. Each entry in
    ``pieces`` has its ``offset`` and all its input columns except ``ids``.
    """

    def build_sequences(pool: pa.Table) -> pa.Table:
        packed = _place(pool, capacity, n_pools)
        packed = packed.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        piece_table = pa.Table.from_struct_array(packed["row"]).add_column(
            0, "offset", packed["offset"]
        )
        starts = np.flatnonzero(packed["offset"].to_numpy() == 0)
        bounds = np.append(starts, len(piece_table))
        lengths = np.add.reduceat(
            piece_table["length"].to_numpy(), starts, dtype=np.int64
        )
        ids = [
            b"".join(piece_table["ids"][start:end].to_pylist())
            + pad_bytes * (0 if length.bit_count() == 1 else capacity - length)
            for start, end, length in zip(
                starts, bounds[1:], lengths.tolist(), strict=True
            )
        ]
        fields = list(pieces_type.value_type)
        columns = [piece_table[field.name].combine_chunks() for field in fields]
        piece_structs = pa.StructArray.from_arrays(columns, fields=fields)
        piece_lists = pa.ListArray.from_arrays(bounds, piece_structs, pieces_type)
        return pa.table(
            [packed["sequence_id"].take(starts), lengths, ids, piece_lists],
            schema.names,
        )

    pad_bytes = np.array([pad_id], TOKEN_ID_DTYPE).tobytes()
    pooled, n_pools = _assign_pools(pieces, pool_pieces)
    piece_metadata = (
        pooled.selectExpr("0L AS offset", "row.*")
        .drop("ids")
        .selectExpr("struct(*) AS piece")
    )
    schema = piece_metadata.selectExpr(
        "0L AS sequence_id", "0L AS length", "X'' AS ids", "array(piece) AS pieces"
    ).schema
    pieces_type = to_arrow_type(schema["pieces"].dataType)
    return pooled.groupBy("pool").applyInArrow(build_sequences, schema)


def assemble_sequences(
    packed: DataFrame,
    pad_id: int,
    key: str = "doc_id",
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with ``length``, ``ids`` and ``pieces``.

    The ids are padded to ``capacity`` with ``pad_id``, unless the length is a power of two.
    """
    fields = f"offset, {identifier(key)}, start, length"
    sequences = aggregate(
        packed,
        ["sequence_id"],
        "sum(length) AS length",
        f"sort_array(collect_list(struct({fields}))) AS pieces",
        "sort_array(collect_list(struct(offset, ids))).ids AS parts",
    )
    pad_hex = np.array([pad_id], TOKEN_ID_DTYPE).tobytes().hex()
    padding_expr = (
        f"unhex(repeat('{pad_hex}', if(bit_count(length) = 1, 0, {capacity} - length)))"
    )
    ids_expr = f"aggregate(parts, X'', (joined, part) -> joined || part) || {padding_expr} AS ids"
    return sequences.selectExpr("sequence_id", "length", ids_expr, "pieces")


def _assign_pools(pieces: DataFrame, pool_pieces: int) -> tuple[DataFrame, int]:
    """Return each piece as ``row``, ``length``, ``draw`` and ``pool``, plus the pool count."""
    # Materialise the random keys before use, so a retried task assigns its rows to the same pools.
    random_key_expr = "xxhash64(monotonically_increasing_id()) AS draw"
    keyed = pieces.drop("sequence_id", "offset").selectExpr(
        "struct(*) AS row", "length", random_key_expr
    )
    keyed = stored(keyed)
    n_pools = max(1, math.ceil(keyed.count() / pool_pieces))
    return keyed.selectExpr("*", f"pmod(draw, {n_pools}) AS pool"), n_pools


def _place(pool: pa.Table, capacity: int, n_pools: int) -> pa.Table:
    lengths = pool["length"].to_pylist()
    if not all(0 < (length or 0) <= capacity for length in lengths):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    order = np.argsort(pool["draw"].to_numpy())
    bin_ids, offsets = np.array(pack_bins([lengths[i] for i in order], capacity))
    sequence_ids = bin_ids * n_pools + pool["pool"][0].as_py()
    columns = {
        "row": pool["row"].take(order),
        "sequence_id": sequence_ids,
        "offset": offsets,
    }
    return pa.table(columns)
