import math

import numpy as np
import pytest

from loamlab.operators.components import connected_components
from loamlab.operators.nearest import find_nearest_other_site
from tests.helpers import assert_same_rows, table

MAX_RECORDS_PER_BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture(params=[10_000, 5])
def edges_per_batch(spark, request):
    spark.conf.set(MAX_RECORDS_PER_BATCH_KEY, request.param)
    yield
    spark.conf.unset(MAX_RECORDS_PER_BATCH_KEY)


def test_connected_components_of_shuffled_chain_and_star(spark, edges_per_batch):
    chain = (2**62 + np.random.default_rng(1).permutation(120)).tolist()
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(-leaf, 5) for leaf in range(80)],
        (7, 7),
        (8, None),
    ]
    actual_df = connected_components(
        table(spark, "a bigint, b bigint", *edges, *edges[:9]), "a", "b"
    )
    expected = [(node, 2**62) for node in chain if node != 2**62] + [
        (node, -79) for node in [5, *range(-78, 1)]
    ]
    assert_same_rows(actual_df, expected)


def distance_km(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, [*a, *b])
    h = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("donors_per_cube", [128, 4])
def test_nearest_site_matches_brute_force(spark, donors_per_cube):
    rng = np.random.default_rng(2)
    locations = [
        *(rng.normal(size=(300, 2)) / 200 + [40, -90]),
        *(rng.normal(size=(300, 2)) * 2 + [40, -90]),
        *[(rng.normal() / 9, sign * rng.uniform(179.8, 180)) for sign in (1, -1) * 6],
        *[(rng.uniform(89.8, 90), rng.uniform(-180, 180)) for _ in range(20)],
        *[(10.0, 10.0)] * 40,
    ]
    sites = [
        (kind, site_id, *map(float, coords))
        for site_id, coords in enumerate(locations)
        for kind in "ac"
    ]
    query_sites = [site for site in sites if rng.random() < 0.4]
    donor_sites = [site for site in sites * 2 if rng.random() < 0.4]
    donors = [
        (*site, int(donor_id))
        for site, donor_id in zip(
            donor_sites, rng.permutation(len(donor_sites)), strict=True
        )
    ]

    expected = []
    for kind, site_id, *coords in query_sites:
        candidates = [
            (distance_km(coords, d[2:4]), d[4])
            for d in donors
            if d[0] == kind and d[1] != site_id
        ]
        if min(candidates)[0] <= 50:
            expected.append((kind, site_id, *reversed(min(candidates))))

    schema = "kind string, site bigint, latitude double, longitude double"
    actual_df = find_nearest_other_site(
        table(spark, schema, *query_sites),
        table(spark, f"{schema}, donor_id bigint", *donors),
        50,
        donors_per_cube,
    )
    assert 0 < len(expected) < len(query_sites)
    assert_same_rows(actual_df, expected, tolerance=1e-7)
