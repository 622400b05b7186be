import collections
import math
import random

from rosterflow.operators.map_clusters import nested_clusters


def plain_clusters(points, zooms, radius=40):
    """The same rule by comparing all clusters: {zoom: {cluster: its points}}."""
    place = {}
    for i, lat, lon in points:
        s = math.sin(math.radians(lat))
        place[i] = (math.floor((lon + 180) / 360 * 2**32), math.floor((0.5 - math.log((1 + s) / (1 - s)) / (4 * math.pi)) * 2**32))
    clusters, out = {i: [i] for i in place}, {}
    for zoom in sorted(zooms, reverse=True):
        size = radius * 2**24 / 2**zoom
        centre = lambda c: [sum(place[i][k] for i in c) / len(c) for k in (0, 1)]
        cells = collections.defaultdict(list)
        for name, c in clusters.items():
            cells[tuple(math.floor(v / (size / 4)) for v in centre(c))].append(name)
        merged = {min(names): [i for n in names for i in clusters[n]] for names in cells.values()}
        middle, rank = {n: centre(c) for n, c in merged.items()}, {n: (len(c), n) for n, c in merged.items()}
        larger = {n: [m for m in merged if rank[m] > rank[n] and math.dist(middle[m], middle[n]) <= size] for n in merged}
        clusters = collections.defaultdict(list)
        for n, c in merged.items():
            clusters[max((m for m in larger[n] if not larger[m]), key=rank.get, default=n)] += c
        out[zoom] = dict(clusters)
    return out


def test_clusters_equal_a_plain_reading_and_nest(spark):
    rng = random.Random(4)
    points = [(f"p{i:03d}", 40 + rng.gauss(0, 0.05), -111 + rng.gauss(0, 0.05)) for i in range(150)]
    points += [(f"same{i}", 40.01, -111.01) for i in range(20)] + [("far", -33.0, 151.0)]
    df = spark.createDataFrame([*points, ("none", None, None), ("zero", 0.0, 0.0)], "id string, latitude double, longitude double")
    got = nested_clusters(df, (10, 11, 12, 13)).collect()
    want = plain_clusters(points, (10, 11, 12, 13))
    assert {(r.zoom, r.cluster_id, r.point_count) for r in got} == {(z, n, len(c)) for z, cs in want.items() for n, c in cs.items()}
    size, inside = {(r.zoom, r.cluster_id): r.point_count for r in got}, collections.Counter()
    for r in got:
        assert (r.parent_id is None) == (r.zoom == 10)
        inside[r.zoom - 1, r.parent_id] += r.point_count
    assert all(inside[z, n] == count for (z, n), count in size.items() if z < 13)
    assert len({n for z, n in size if z == 10}) < len({n for z, n in size if z == 13})


def test_no_points_give_no_clusters(spark):
    assert nested_clusters(spark.createDataFrame([], "id string, latitude double, longitude double"), (3, 4)).count() == 0
