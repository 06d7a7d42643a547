"""Test data helpers and pure-Python reference implementations for the corpus operators."""

import os
import random
import re
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq

SAMPLE_DIR = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
DOCUMENT_SCHEMA = "doc_id long, text string"
# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00",
    "😀 é́ 漢字 x y",
    "12 34 ... !!",
    "x" * 70_000,
]


def read_sample_rows(table_name):
    return pq.read_table(f"{SAMPLE_DIR}/{table_name}.parquet").to_pylist()


def documents(spark, texts, n_partitions=2):
    """Create a ``doc_id, text`` DataFrame with IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA).coalesce(
        n_partitions
    )


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with operator columns, plus a map column whose name needs quoting."""
    names = (
        "original",
        "score",
        "size",
        "count",
        "spans",
        "blob",
        "kept",
        "_shard",
        *names,
    )
    return df.selectExpr(
        "*", *(f"'{name}!' AS {name}" for name in names), "map('a', 1) AS `odd name.x`"
    )


def index_by_id(df, key_col="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed, n_words, alphabet="abcdefghiklmnoprstu"):
    """Generate sentences of random words from a seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)
    ]
    return " ".join(
        word + "." * (i % 9 == 8 or i == n_words - 1) for i, word in enumerate(words)
    )


def get_shingles(text, n=5):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + n])
        for i in range(max(len(words) - n + 1, min(len(words), 1)))
    }


def brute_force_components(texts, min_jaccard_percent):
    """Return the smallest ID in each text's connected component, using all-pairs Jaccard similarity."""
    shingle_sets = [get_shingles(text) for text in texts]
    neighbours = defaultdict(list)
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if left and 100 * len(left & right) >= min_jaccard_percent * len(
                left | right
            ):
                neighbours[i].append(j)
                neighbours[j].append(i)
    roots = {}
    for root in range(len(texts)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return [roots[doc_id] for doc_id in range(len(texts))]
