import hashlib

from pyspark.sql import functions as F

from clicktrail.llm.merkle import fold_proof, merkle_manifest, proof_text, row_digest

FAN = 8


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grown(leaves):
    """Root of the tree over ``leaves`` and the siblings of each, level by level."""
    nodes, under, siblings = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(i, min(i + FAN, len(nodes))) for i in range(0, len(nodes), FAN)]
        for run in runs:
            for node in run:
                for leaf in under[node]:
                    siblings[leaf] += [nodes[i] for i in run if i != node]
        nodes = [digest(*[nodes[i] for i in run]) for run in runs]
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
    return nodes[0], siblings


def expected(rows):
    """(id, subroot, root, siblings) of (id, group, leaf) rows."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    trees = [(own, *grown([r[2] for r in own])) for own in groups.values()]
    root, above = grown([subroot for _, subroot, _ in trees])
    return sorted(
        (str(row[0]), subroot, root, "".join(beside + over))
        for (own, subroot, siblings), over in zip(trees, above, strict=True)
        for row, beside in zip(own, siblings, strict=True)
    )


def found(manifest):
    rows = manifest.select("id", "subroot", "root", proof_text(F.col("proof")).alias("p")).collect()
    return sorted((str(r.id), r.subroot, r.root, r.p) for r in rows)


def test_trees_of_all_heights(spark):
    # 5,000 leaves need more than one sweep; the others one leaf, one run, one more.
    sizes = {"a": 5000, "é": 1, "b": 8, None: 9, "": 65}
    rows = [(i, group, digest(str(i), str(group))) for group, n in sizes.items() for i in range(n)]
    manifest = merkle_manifest(spark.createDataFrame(rows, "id long, lang string, leaf string").repartition(7), "lang", "id", "leaf")
    assert found(manifest) == expected(rows)
    assert manifest.where(fold_proof(F.col("leaf"), F.col("proof")) == F.col("root")).count() == len(rows)
    assert manifest.where(fold_proof(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).count() == 0


def test_odd_rows(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "w"), (None, "a", "v"), (None, None, "u")]
    table = spark.createDataFrame(rows, "id long, lang string, leaf string")
    clashing = table.selectExpr("*", "1 AS root", "2 AS index", "3 AS height", "4 AS tree")
    manifest = merkle_manifest(clashing, "lang", "id", "leaf")
    assert manifest.columns == ["id", "lang", "leaf", "index", "height", "tree", "subroot", "root", "proof"]
    assert found(manifest) == expected(rows)
    assert merkle_manifest(table.limit(0), "lang", "id", "leaf").count() == 0
    alone = merkle_manifest(table.where("lang IS NULL"), "lang", "id", "leaf").first()
    assert (alone.subroot, alone.root, alone.proof) == ("u", "u", [])


def test_rows_read_unambiguously(spark):
    def of(*values):
        return spark.range(1).select(row_digest(*[F.lit(v).cast("string") for v in values])).first()[0]

    assert of("é", None, "") == digest("2:é", "-", "0:")
    assert len({of("ab", "c"), of("a", "bc"), of("-", "c"), of(None, "c")}) == 4
