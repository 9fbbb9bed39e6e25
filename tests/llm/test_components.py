import random
from collections import defaultdict

from tallyhouse.llm.components import connected_components
from tests.helpers import inject_task_failure, table
from tests.llm import brute_force


def test_chains_hubs_and_cycles_match_reference_despite_task_failures():
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 400)]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(50)]
    degenerate_edges = [(700, 700), (701, None), (1, 0)]

    rows = connected_components(
        inject_task_failure(table("x int, y int", edges + degenerate_edges), "x")
    ).collect()

    components = defaultdict(set)
    for node, component_id in rows:
        components[component_id].add(node)
    connected_nodes = {node for edge in edges if edge[0] != edge[1] for node in edge}
    assert len(rows) == len(connected_nodes)
    assert set(map(frozenset, components.values())) == set(
        brute_force.find_connected_components(connected_nodes, edges).values()
    )
    assert all(component_id in members for component_id, members in components.items())


def test_empty_edge_list_returns_empty_dataframe():
    result_df = connected_components(table("x string, y string", []))
    assert (
        result_df.dtypes == [("node", "string"), ("component", "string")]
        and result_df.isEmpty()
    )
