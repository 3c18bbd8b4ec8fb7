"""Judging documents by their text and by the site they come from."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.tables import stored

#: Labelled documents that the classifier is fitted on, at most.
SAMPLE_DOCUMENTS = 20_000
#: A word is telling if it multiplies the odds of a label by e at least, and if
#: chance would bring about such counts with a probability of at most e^-12.
TELLING_WEIGHT, TELLING_EVIDENCE = 1.0, 12.0

FAULTS = ("poor", "toxic")
_WORD = re.compile(r"\w+")
_SYMBOLS = re.compile(r"[^\w\s.,;:'\"()-]+")


def traits(text: str | None, telling: dict[str, dict[str, float]]) -> list[float]:
    """What the classifier sees of a text; all zero for a text without words.

    The shape of its words, and for each fault the weights of the telling
    words in it.
    """
    words = (text or "").split()
    n = len(words)
    if not n:
        return [0.0] * (6 + 2 * len(FAULTS))
    own = set(map(str.lower, _WORD.findall(text)))
    shape = [
        np.log(n),
        np.log(len(set(words))) / np.log(n + 1),
        1 - sum(map(str.isalpha, words)) / n,
        sum(map(str.isupper, words)) / n,
        sum(map(operator.eq, words, words[1:])) / n,
        len(_SYMBOLS.findall(text)) / n,
    ]
    found = [[weights[w] for w in own & weights.keys()] for weights in (telling.get(f, {}) for f in FAULTS)]
    return [*shape, *(x for w in found for x in (sum(w), max(w, default=0.0)))]


def _spread(x: np.ndarray) -> np.ndarray:
    """Traits, their roots (small shares count too) and a constant."""
    return np.hstack([x, np.sqrt(np.abs(x)), np.ones((len(x), 1))])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _trait_column(text: Column, telling: dict[str, dict[str, float]]) -> Column:
    @F.pandas_udf("array<double>")
    def seen(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(partial(traits, telling=telling))

    return seen(text)


def _telling_words(sample: DataFrame, fault: str) -> dict[str, float]:
    """Words that are much more common in documents with a fault than without."""
    totals = sample.agg(F.sum(fault), F.sum(1 - F.col(fault))).first()
    bad, good = (float(t or 0) for t in totals)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)(\w+)"), F.lit(1)))
    share, usual = F.col("bad") / F.col("n"), (bad + 0.5) / (bad + good + 1)
    weight = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("n") - F.col("bad") + 0.5) / (good + 1))
    evidence = F.col("bad") * F.log(share / usual) + F.when(
        share < 1, (F.col("n") - F.col("bad")) * F.log((1 - share) / (1 - usual))
    ).otherwise(0)
    found = (
        sample.select(fault, F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.sum(fault).alias("bad"), F.count(F.lit(1)).alias("n"))
        .where("bad > 0")
        .select("word", weight.alias("weight"), evidence.alias("sure"))
        .where((F.col("weight") >= TELLING_WEIGHT) & (F.col("sure") >= TELLING_EVIDENCE))
    )
    return {row.word: row.weight for row in found.collect()}


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(groups: DataFrame, fault: str, prior: Column) -> Column:
    """A group's share of faulty documents, drawn towards ``prior``.

    The prior counts as many documents as the groups' distance from it tells:
    many if they hardly differ from it, few if they do. ``groups`` has ``n``
    documents and their summed probability per group.
    """
    n, share = F.col("n"), F.col(fault) / F.col("n")
    stats = groups.agg(
        (F.sum(n * prior * (1 - prior)) / F.sum(n)).alias("within"),
        (F.sum(n * (share - prior) ** 2) / F.sum(n)).alias("between"),
        (F.count(F.lit(1)) / F.sum(n)).alias("chance"),
    ).first()
    within, between, chance = (x or 0.0 for x in stats)
    weight = min(max(within / max(between - within * chance, 1e-9) - 1, 1.0), 1e6)
    return (F.col(fault) + weight * prior) / (n + weight)


def judge_documents(
    docs: DataFrame,
    labels: DataFrame,
    host: str = "source",
    section: str = "lang",
    sample_documents: int = SAMPLE_DOCUMENTS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Estimate whether documents are poor or toxic, and which to keep.

    docs: any columns, among them ``doc_id``, ``text``, the ``host`` and the
    ``section``, which is the first step of the path below the host. labels:
    ``doc_id``, ``quality`` (1 good, 0 poor) and ``toxic`` (0 or 1) for some
    documents. Returns one row per document row: ``doc_id``, ``poor`` and
    ``toxic`` (probabilities), ``host_poor``, ``host_toxic``, ``section_poor``
    and ``section_toxic`` (shares expected there), ``keep``, and the columns
    named in ``carried``.

    A classifier judges each text; it is fitted on at most
    ``sample_documents`` labelled documents. Its probabilities for all
    documents are then summed by host and by section. A section's share is
    drawn towards its host's and a host's towards the overall share, the more
    so the fewer documents it has, and shifts the odds of its documents.

    Null, empty and wordless texts are judged as documents without traits.
    Null hosts and sections are groups of their own. Labels without a
    document, with a null, or repeated with another value do no harm (the
    worse value counts). Without labels nothing is known and all are kept.
    """
    labelled = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg((1 - F.min("quality")).alias("poor"), F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_documents)
    )
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(labelled), "doc_id").drop("doc_id"), "quality")
    telling = {fault: _telling_words(sample, fault) for fault in FAULTS}
    seen = sample.select(*FAULTS, _trait_column(F.col("text"), telling).alias("traits")).toPandas()
    width = len(traits(None, telling))
    x = _spread(np.array(seen["traits"].tolist(), float).reshape(-1, width))
    weights = np.column_stack([fit_logistic(x, seen[f].to_numpy(float)) for f in FAULTS])

    @F.pandas_udf(", ".join(f"{f} double" for f in FAULTS))
    def odds(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = np.array([traits(t, telling) for t in texts], float).reshape(-1, width)
            yield pd.DataFrame(np.clip(_spread(rows) @ weights, -15, 15), columns=list(FAULTS))

    judged = stored(
        docs.select(
            "doc_id", F.struct(*carried, F.lit(0)).alias("carried"), F.col(host).alias("host"), F.col(section).alias("section"),
            odds(F.col("text")).alias("odds"),
        ).select("doc_id", "carried", "host", "section", *[F.col(f"odds.{f}") for f in FAULTS]),
        "quality",
    )
    sections = judged.groupBy("host", "section").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(1 / (1 + F.exp(-F.col(f)))).alias(f) for f in FAULTS]
    )
    sections = stored(sections, "quality")
    overall = sections.agg(F.sum("n").alias("n"), *[F.sum(f).alias(f) for f in FAULTS]).first()
    shares = {f: (overall[f] + 0.5) / (overall["n"] + 1) if overall["n"] else 0.5 for f in FAULTS}
    by_host = sections.groupBy("host").agg(F.sum("n").alias("n"), *[F.sum(f).alias(f) for f in FAULTS])
    hosts = by_host.select(
        F.col("host").alias("parent"), *[_shrunk(by_host, f, F.lit(shares[f])).alias(f"host_{f}") for f in FAULTS]
    )
    places = sections.join(hosts, F.col("host").eqNullSafe(F.col("parent")))
    places = places.select(
        F.col("host").alias("at_host"),
        F.col("section").alias("at_section"),
        *[f"host_{f}" for f in FAULTS],
        *[_shrunk(places, f, F.col(f"host_{f}")).alias(f"section_{f}") for f in FAULTS],
    )

    def combined(fault: str) -> Column:
        shift = _logit(F.col(f"section_{fault}")) - float(np.log(shares[fault] / (1 - shares[fault])))
        return (1 / (1 + F.exp(-(F.col(fault) + shift)))).alias(fault)

    here = F.col("host").eqNullSafe(F.col("at_host")) & F.col("section").eqNullSafe(F.col("at_section"))
    final = judged.join(places, here).select(
        "doc_id", *[f"carried.{c}" for c in carried], *[combined(f) for f in FAULTS], *[f"{level}_{f}" for level in ("host", "section") for f in FAULTS]
    )
    return final.withColumn("keep", F.greatest(*FAULTS) <= 0.5)
