"""Connected components against hand-worked graphs."""

from spokeyard.operators.components import components


def labels(spark, edges, kind="long"):
    return {r.id: r.label for r in components(spark.createDataFrame(edges, f"src {kind}, dst {kind}")).collect()}


def test_long_chain_is_one_component(spark):
    chain = [(i * 37 % 1501, (i + 1) * 37 % 1501) for i in range(1500)]
    assert set(labels(spark, chain).values()) == {0}


def test_separate_components_loops_and_nulls(spark):
    edges = [("b", "a"), ("c", "b"), ("b", "a"), ("x", "y"), ("z", "z"), ("q", None), (None, None)]
    assert labels(spark, edges, "string") == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x", "z": "z"}


def test_no_edges(spark):
    assert labels(spark, []) == {}
