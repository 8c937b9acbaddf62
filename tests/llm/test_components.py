import random

from folioscope.llm.components import connected_components


def test_components_of_paths_stars_and_random_links(spark, tmp_path):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (61, 60), (61, 60)]
    links += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    want = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in range(len(want)):
        for a, b in links:
            if a != b:
                want[a] = want[b] = min(want[a], want[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long"), str(tmp_path / "work"))
    assert sorted(map(tuple, found.collect())) == sorted(want.items())


def test_no_links_give_no_components(spark, tmp_path):
    assert connected_components(spark.createDataFrame([], "a long, b long"), str(tmp_path / "work")).count() == 0
