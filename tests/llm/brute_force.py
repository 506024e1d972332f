"""Brute-force reference implementations and synthetic text generators for operator tests."""

import os
import random
import re
from collections.abc import Callable, Iterable

import pyarrow.parquet as pq
import sentencepiece
import tokenizers


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def generate_random_words(
    rng: random.Random, n_words: int, vocabulary: int = 5000
) -> list[str]:
    """Generate random words containing only letters, so they trigger no digit-based rules."""
    digits_to_letters = str.maketrans("0123456789", "bcdfghjkmn")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    ]


def load_reference_encoder(filename: str) -> Callable[[str], list[int]]:
    """Return a function that encodes a whole text with the tokenizer file's native library."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], filename)
    if filename.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def read_column_by_id(extract_dir: str, table_name: str, column: str) -> dict:
    """Read a column of a sample table into a dict keyed by the table's first column."""
    table = pq.read_table(f"{extract_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))


def reference_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node to its degree and the minimum ID in its connected component."""
    adjacency = {node: set() for node in node_ids}
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    component_ids = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack.extend(adjacency[node])
    return {
        node: (len(neighbours), component_ids[node])
        for node, neighbours in adjacency.items()
    }
