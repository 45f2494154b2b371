"""Manifests and proofs against a plain Python tree."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import merkle

COLUMNS = ("key", "source", "text")
SCHEMA = "key long, source string, text string, proof string, root int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_digest(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root over digests, and each one's siblings on the way."""
    if len(nodes) < 2:
        return (nodes or [None])[0], ["" for _ in nodes]
    runs = [nodes[k:k + 16] for k in range(0, len(nodes), 16)]
    root, above = climb([sha("".join(run)) for run in runs])
    return root, ["".join(run[:k] + run[k + 1:]) + above[i]
                  for i, run in enumerate(runs) for k in range(len(run))]


def manifest(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, plain_digest(*r[:3]))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: climb([plain_digest(*row[:3]) for row in groups[name]]) for name in names}
    root, tops = climb([trees[name][0] for name in names])
    return sorted((str(row[0]), plain_digest(*row[:3]), trees[name][0], root, siblings + top)
                  for name, top in zip(names, tops, strict=True)
                  for row, siblings in zip(groups[name], trees[name][1], strict=True))


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 16, "b": 17, None: 3}, {"a": 256, "é": 257, "": 1, "Z": 255},
    {"hot": 4200, **{f"s{i}": 1 + i % 3 for i in range(300)}}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rng = random.Random(len(sizes))
    rows = [(rng.randrange(10**6), source, rng.choice(["", None, "Text é", "x" * 5000]), "p", 7)
            for source, n in sizes.items() for _ in range(n)]
    rows += [rows[0], rows[0], (None, "a", "without a key", None, None)]
    records = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = merkle.prove_records(records, "source", "key", merkle.record_digest(*COLUMNS),
                                 F.col("text").alias("carried")) \
        .withColumn("siblings", merkle.siblings(F.col("proof"))) \
        .withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))) \
        .withColumn("tampered", merkle.fold(F.sha2("carried", 256), F.col("proof"))).collect()
    assert sorted((str(r.key), r.leaf, r.subroot, r.root, r.siblings) for r in found) \
        == manifest(rows)
    assert all(r.folded == r.root != r.tampered for r in found)


def test_an_empty_table_has_no_manifest(spark):
    records = spark.createDataFrame([], SCHEMA)
    assert merkle.prove_records(records, "source", "key",
                                merkle.record_digest(*COLUMNS)).count() == 0
