import random
from itertools import pairwise

from quayside.operators.components import connected_components
from quayside.session import create_local_dataframe
from tests.support import values


def test_labels_chains_stars_and_cycles_with_min_node_id(spark):
    nodes = random.Random(4).sample(range(-500, 500), 400)
    chain, star, cycle, (isolated,) = (
        nodes[:250],
        nodes[250:380],
        nodes[380:399],
        nodes[399:],
    )
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *pairwise([*cycle, *cycle]),
        (isolated, isolated),
    ]
    result_df = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    )
    components = (chain, star, cycle)
    assert values(result_df) == sorted(
        (n, min(c)) for c in components for n in c if n != min(c)
    )
