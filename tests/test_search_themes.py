"""Search themes, on made-up searches and graphs with known groups."""

import random

import pytest
from pyspark.sql import functions as F

from clicktrail.operators.communities import communities
from clicktrail.plans.run import Run
from clicktrail.plans.search import search_themes, search_words, themed_searches, word_pairs


@pytest.fixture(scope="module")
def run(spark, sf0001):
    return Run(spark, sf0001)


def test_communities_of_a_graph_with_planted_groups(spark, run):
    draw = random.Random(0)
    nodes = [f"{group}{i}" for group in "abcd" for i in range(12)]
    edges = [(x, y, 1.0) for i, x in enumerate(nodes) for y in nodes[:i] if draw.random() < (0.7 if x[0] == y[0] else 0.03)]
    table = spark.createDataFrame(edges, "node string, other string, weight double")
    found = {r.node: r.community for r in communities(table, run.stage).collect()}
    assert found.keys() == set(nodes)
    assert len({(n[0], c) for n, c in found.items()}) == len(set(found.values())) == 4
    assert communities(table.limit(0), run.stage).count() == 0


def test_searches_made_of_two_subjects(spark, run):
    # Made-up searches: each takes words of one subject, and all may add "cheap".
    subjects = {"flight": "flight airport luggage pilot runway terminal", "garden": "garden soil roses hedge lawn seeds"}
    draw = random.Random(1)
    searches = {}
    for subject, words in subjects.items():
        for _ in range(60):
            own = draw.sample(words.split(), 3) + ["cheap"] * (draw.random() < 0.3)
            searches[" ".join(own)] = subject
    rows = [(q, q.split(), 1) for q in searches] + [("", [], 5), ("alone", ["alone"], 1)]
    table = spark.createDataFrame(rows, "query string, words array<string>, searches long")
    found = {r.query: r.theme for r in themed_searches(table, run.stage).collect()}
    assert found.pop("") is None and found.pop("alone") == "alone"
    assert len({(searches[q], theme) for q, theme in found.items()}) == len(set(found.values())) == 2


def test_words_and_pairs(spark):
    stop = F.array(F.lit("the"), F.lit("to"))
    words = spark.range(1).select(search_words(F.lit("Café, the 2026 café's bar to BAR"), stop)).first()[0]
    assert words == ["café", "café's", "bar"]
    table = spark.createDataFrame([(["b", "a", "c"], 4), (["a", "b"], 1), (["a"], 9), ([], 9)], "words array<string>, searches long")
    pairs = {(r.node, r.other): r.weight for r in word_pairs(table).collect()}
    assert pairs == {("a", "b"): 3.0, ("a", "c"): 2.0, ("b", "c"): 2.0}


def test_every_search_is_counted_once(spark, run):
    rows = search_themes(spark, run).collect()
    assert sum(r.percent for r in rows) == pytest.approx(100)
    assert len({r.theme for r in rows}) == len(rows) and all(r.queries for r in rows)
