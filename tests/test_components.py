import random

from panelflow.operators.components import connected_components


def test_long_chain_star_and_odd_edges(spark):
    chain = [(i, i + 1) for i in range(100, 300)]
    random.Random(1).shuffle(chain)
    edges = chain + [(7, x) for x in range(1000, 1050)] + [(5, 5), (None, 3), (2, None), (9, 8), (8, 9), (9, 8)]
    df = spark.createDataFrame(edges, "a long, b long").repartition(5)
    found = {r.node: r.component for r in connected_components(df, "a", "b").collect()}
    expected = {i: 100 for i in range(100, 301)} | {x: 7 for x in range(1000, 1050)} | {7: 7, 5: 5, 8: 8, 9: 8}
    assert found == expected


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string"), "a", "b").count() == 0
