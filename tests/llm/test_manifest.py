"""The manifest against hashing every level directly."""

import hashlib

import pytest
from pyspark.sql import functions as F

from marquee.llm import manifest as M


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def up(digests):
    return [sha("".join(digests[i:i + 2])) for i in range(0, len(digests), 2)]


def top(digests):
    while len(digests) > 1:
        digests = up(digests)
    return digests[0]


ROWS = ([(i, "a", "x" * (i % 5)) for i in range(23)] + [(i, None, None) for i in range(100, 105)]
        + [(200, "è", "one"), (None, "b", ""), (201, "b", "long" * 5000), (202, "b", "long" * 5000)])


@pytest.mark.parametrize("levels", [2, 8])
def test_digests_proofs_and_changes(spark, monkeypatch, levels):
    monkeypatch.setattr(M, "LINK_LEVELS", levels)  # short links make the climb take several steps
    table = spark.createDataFrame(ROWS, "id long, name string, text string").withColumn("tree", F.lit("an extra column"))
    built = M.build_manifest(table.repartition(3), "id", "name", M.row_digest(F.col("id"), F.col("text")))
    groups = {}
    for i, name, text in sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(name, []).append(leaf(i, text))
    tops = [top(groups[name]) for name in (None, "a", "b", "è")]
    assert built.root == top(tops)

    changed = F.when(F.col("id") == 7, "other").otherwise(F.col("text"))
    claimed = table.select("id", M.row_digest(F.col("id"), changed).alias("folded"))
    found = {r.id: r for r in M.check_rows(built, claimed).collect()}
    assert set(found) == {r[0] for r in ROWS}
    assert {i for i, r in found.items() if not r.verified} == {7}
    assert all(r.folded_root == built.root for i, r in found.items() if i != 7)
    a = groups["a"]
    wrong = a[:7] + [leaf(7, "other")] + a[8:]
    assert found[7].folded_root == top([tops[0], top(wrong), *tops[2:]]) and found[7].subroot == tops[1]
    assert found[200].proof == tops[2] + up(tops)[0]  # the only row of its group


def test_one_row_is_its_own_root_and_no_rows_have_none(spark):
    one = spark.createDataFrame([(1, None)], "id long, name string")
    built = M.build_manifest(one, "id", "name", M.row_digest(F.col("id")))
    assert built.root == leaf(1)
    (row,) = M.check_rows(built, one.select("id", M.row_digest(F.col("id")).alias("folded"))).collect()
    assert row.verified and row.proof == ""
    none = M.build_manifest(one.where("id = 2"), "id", "name", M.row_digest(F.col("id")))
    assert none.root is None and none.leaves.count() == 0
