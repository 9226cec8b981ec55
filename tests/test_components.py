import random

from tillroll.operators.components import connected_components


def plain(links):
    root = {x: x for link in links for x in link}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def test_chains_stars_and_random_links(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 260)] + [(399, i) for i in range(300, 340)]
    links += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(110)] + [(7, 7), (8, 9), (9, 8), (8, 9)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(plain([x for x in links if x[0] != x[1]]).items())


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
