"""Synthetic documents in two artificial languages, and edge cases every operator must handle."""

import random
from itertools import accumulate, product

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

SYLLABLES = {"aa": "ka lo mi ne tu ra so pe", "bb": "zhö vrü gly dwä fyx qub jöb öst"}
SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())},
}
# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key kept score shard slot size count words lines length position number node parent grade"
    " tiles edges original digest group ids text_hash row id a.b"
).split()


def generate_text(seed, num_words, lang="aa"):
    """Generate ``num_words`` Zipf-distributed words, deterministically for a given seed."""
    syllables = SYLLABLES[lang].split()
    words = [
        "".join(parts)
        for size in (1, 2, 3)
        for parts in product(syllables, repeat=size)
    ]
    weights = list(accumulate(1 / (rank + 5) for rank in range(len(words))))
    return " ".join(
        random.Random(seed).choices(words, cum_weights=weights, k=num_words)
    )


def replace_words(text, *positions, mark="edit"):
    """Replace the word at each given position with ``mark`` followed by that position."""
    return " ".join(
        f"{mark}{i}" if i in positions else w for i, w in enumerate(text.split())
    )


def table(name, rows):
    columns = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def create_df(spark, name, rows):
    """Create a dataset table's DataFrame with conflicting extra columns; null-pad short rows."""
    extra_columns = (lit("clutter").alias(column) for column in CONFLICTING_COLUMNS)
    return spark.createDataFrame(table(name, rows)).select("*", *extra_columns)


def documents(spark, rows):
    return create_df(spark, "documents", rows)


def write_dataset(data_dir, **tables):
    """Write a Parquet dataset and return its directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def index_by_id(df):
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def min_component_ids(ids, edges):
    """Map each id to the minimum id in its connected component."""
    roots = {node: node for node in ids}
    for edge in edges:
        low, high = sorted(roots[endpoint] for endpoint in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


NULL, EMPTY, BLANK, LONG, REPEATED = range(9001, 9006)
EDGE_CASE_ROWS = [
    (NULL, None, "aa"),
    (EMPTY, "", None),
    (BLANK, " \n\t ", "aa"),
    (LONG, generate_text("long", 60_000) + " " + "x" * 5000, None),
    *[(REPEATED, generate_text("repeated", 70), "aa")] * 2,
    (None, generate_text("no id", 70), "aa"),
]
