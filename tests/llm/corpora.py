"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import duckdb
import pyarrow as pa

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that collide with those the operators use, including intermediate columns.
CONFLICTING_COLUMNS = (
    "doc key_id key_hash hashes pos col lines dropped anchors lone cut ids hash position "
    "fingerprint component_id node score verdict original measures license digest place start "
    "length offset group piece n_words n_lines kept settled open context _salt _metadata a.b"
).split()


def make_random_text(seed: int, n_words: int, alphabet: str = "aeinorst") -> str:
    """Generate random words. The output is deterministic for the given arguments."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with nulls, blanks, duplicates, non-Latin and very long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, "Two  WORDS\n"),
        (6, "ÉCOLE İstanbul ΟΔΟΣ no gap\x1c\x85here é ́x 日本語 🙂 \x00"),
        (7, "it's 12,345 #*$%&|<> <|endoftext|>\r\n\r\n\n  x\n  x\n"),
        (8, make_random_text(8, 60)),
        (8, make_random_text(8, 60)),
        (9, make_random_text(9, 70)),
        (9, make_random_text(10, 70)),
        (None, make_random_text(11, 80)),
        (None, make_random_text(12, 5)),
        (None, None),
        (0, make_random_text(12, 5)),
        (-(2**63), "\n".join(make_random_text(seed, 12) for seed in range(100, 9100))),
        (2**63 - 1, "b" + "a" * 30_000),
    ]


def split_words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples, sorted by `repr` so that nulls can be ordered."""
    return sorted(map(tuple, rows), key=repr)


def to_arrow_table(rows) -> pa.Table:
    ids, texts = zip(*rows) if rows else ((), ())
    return pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )


def run_reference_sql(sql: str, data_dir: str, table_name: str) -> pa.Table:
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return pa.table(connection.sql(sql))
