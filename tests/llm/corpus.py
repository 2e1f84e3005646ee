"""Small test corpora. All text is synthetic, including the malformed examples."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import get_shared_data_dir, tuples

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
# Added to every table to test name collisions with the operators' internal and output columns.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "ids",
        "row",
        "key",
        "words",
        "length",
        "vector",
        "shard",
        "language",
        "payload",
    ),
    *("score", "fingerprint", "held_out", "kept", "host", "verdict", "offset", "a.b c"),
)
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne", "sa", "ri", "po"],
    "bb": ["sch", "ung", "ber", "ein", "tz", "ä", "ich", "pf"],
    "cc": ["да", "не", "ро", "ст", "ви", "жу"],
}
EDGE_CASE_TEXTS = [
    *(None, "", " ", "\n\t\v\f\r ", "x", "Two Words", "12345 !!!", "\0 nul\0"),
    "It's  they'll\n\n  I'M 'quoted' don't'",
    "no\N{NO-BREAK SPACE}break\x85next\x1cfile\N{LINE SEPARATOR}line \N{IDEOGRAPHIC SPACE} end ",
    "ÉCOLE e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}İß ΟΔΟΣ \N{KELVIN SIGN} 日本語。🙂🙂",
    "a<|endoftext|> b <|startoftext|><|ENDOFTEXT|> x\u0558y \U00011de0 \U0010ffff",
    "same line.\nsame line.\n\n\nsame line.\r\n \n ",
]


def prose(seed: int, n_words: int = 120, language: str = "aa") -> str:
    """Generate sentences of random synthetic words, with a few sentences per line."""
    rng, syllables = Random(seed), SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [24, 2, 3, 1], k=n_words - 1)
    return "".join(
        word + sep for word, sep in zip(words, [*separators, "."], strict=True)
    )


def make_edge_case_documents() -> list[tuple]:
    """Build edge-case, normal and very long documents, plus a duplicate row and id and null ids."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *map(prose, range(12)), prose(99, 40_000)])
    )
    return [*rows, rows[-2], (rows[-3][0], prose(50)), (None, prose(51)), (None, None)]


def write_corpus(corpus_dir: Path, table_name: str, rows: Iterable[Sequence]) -> str:
    """Write a table as two Parquet files, filling missing trailing columns with nulls."""
    schema = SCHEMAS[table_name]
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=False)) for r in rows], schema
    )
    for column in CONFLICTING_COLUMNS:
        table = table.append_column(
            column, pa.array(["extra"] * len(table), pa.string())
        )
    table_dir = corpus_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True)
    midpoint = len(table) // 2
    for index, part in enumerate([table[:midpoint], table[midpoint:]]):
        pq.write_table(part, table_dir / f"part-{index}.parquet")
    return str(corpus_dir)


def read_shared_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    return tuples(
        pq.read_table(
            f"{get_shared_data_dir(scale)}/{table_name}.parquet", columns=list(columns)
        )
    )
