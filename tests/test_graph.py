from docketflow.operators.graph import _least_labels, connected_components


def test_long_chain_in_the_slowest_order_settles(spark):
    """Labels start 1, n, n-1, ..., 2 along the chain, so plain propagation would take n rounds."""
    order = [1, *range(2500, 1, -1)]
    edges = [(node, hub) for hub, pair in enumerate(zip(order, order[1:])) for node in pair]
    got = connected_components(spark.range(1, 2503).toDF("node"), spark.createDataFrame(edges, "node long, hub long"))
    assert {r["component"]: r["count"] for r in got.groupBy("component").count().collect()} == {1: 2500, 2501: 1, 2502: 1}


def test_nulls_and_edges_of_unknown_nodes_are_left_out(spark):
    edges = spark.createDataFrame([(1, "a"), (2, "a"), (None, "a"), (3, None), (9, "b"), (3, "b")], "node long, hub string")
    got = connected_components(spark.createDataFrame([(1,), (2,), (3,), (None,), (3,)], "node long"), edges)
    assert sorted(map(tuple, got.collect())) == [(1, 1), (2, 1), (3, 3)]


def test_a_hub_of_most_nodes(spark):
    nodes = spark.range(1000).withColumnRenamed("id", "node")
    edges = nodes.selectExpr("node", "if(node % 10 = 0, node, 5) as hub")
    sizes = {r["component"]: r["count"] for r in connected_components(nodes, edges).groupBy("component").count().collect()}
    assert sizes[1] == 900 and len(sizes) == 101


def test_labels_of_hubs_are_joined_after_a_shuffle_of_their_own(spark):
    """Adaptive execution can't split a hub's rows if one side of the join keeps the partitions of its group-by."""
    labelled = spark.range(1000).selectExpr("id as node", "id as label", "id % 7 as hub")
    joined = labelled.hint("merge").join(_least_labels(labelled).hint("merge"), "hub")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(hub#") == 3  # both sides of the join, and the group-by with its further column
