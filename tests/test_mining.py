"""Rules, linked titles and estimated ratings against plain Python and their stated bounds."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from reelhouse.operators.itemsets import association_rules
from reelhouse.operators.linked import linked_groups
from reelhouse.plans import jobs, mining


def plain_rules(baskets, min_percent, min_confidence):
    baskets = [frozenset(item for item in basket or () if item is not None) for basket in baskets]
    held = {}
    for basket in baskets:
        for size in range(1, len(basket) + 1):
            for items in combinations(sorted(basket), size):
                held[items] = held.get(items, 0) + 1
    for items, n in held.items():
        if len(items) > 1 and 100 * n >= min_percent * len(baskets):
            for item in items:
                given = tuple(i for i in items if i != item)
                if n >= min_confidence * held[given]:
                    yield (given, item, n, round(n / held[given], 9),
                           round(n / held[given] / (held[item,] / len(baskets)), 9))


@pytest.mark.parametrize("seed, percent", [(1, 1), (2, 7), (3, 14), (4, 30)])
def test_rules_equal_brute_force(spark, seed, percent):
    pick = random.Random(seed)
    letters = "abcdefé漢"
    baskets = [pick.sample(letters, pick.randrange(len(letters))) for _ in range(100)]
    baskets += [["a", "a", None, "b"]] * 40 + [None, [], list(letters)]  # equal, repeated, null and empty ones
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    got = [(tuple(r.antecedent), r.consequent, r.n_rows, round(r.confidence, 9), round(r.lift, 9))
           for r in association_rules(df, "items", percent / 100, 0.5).collect()]
    assert sorted(got) == sorted(plain_rules(baskets, percent, 0.5)) and got


def test_no_rules_without_baskets(spark):
    assert association_rules(spark.createDataFrame([], "items array<string>"), "items", 0.01, 0.5).count() == 0


def plain_groups(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in root}


def test_groups_of_chains_stars_and_random_links(spark):
    pick = random.Random(5)
    names = [f"n{i:04d}" for i in range(900)]
    pick.shuffle(names)
    chain, star, rest = names[:300], names[300:600], names[600:]
    links = list(zip(chain, chain[1:])) + [(star[0], other) for other in star[1:]]
    links += [(pick.choice(rest), pick.choice(rest)) for _ in range(200)] + links[:20]
    df = spark.createDataFrame(links + [(None, "alone"), ("alone", None)], "a string, b string")
    assert {r.node: r.root for r in linked_groups(df, "a", "b").collect()} == plain_groups(links)
    assert linked_groups(df.limit(0), "a", "b").count() == 0


def _titles(spark, rows):
    # made-up titles for the test
    return spark.createDataFrame(rows, "imdb_id string, title string, type string, released string") \
        .withColumn("released_at", F.to_date("released"))


def test_same_titles_over_several_ids(spark):
    day, later = "2001-02-03", "2011-02-03"
    rows = [("t3", " The Lake ", "Movie", day), ("t1", "the lake", "movie", day), ("t1", "Lake", "movie", later),
            ("t9", "LAKE", "movie ", later), ("t9", "LAKE", "movie", later), ("t4", "the lake", "series", day),
            ("t5", "the lake", "movie", later), (None, "the lake", "movie", day), ("t6", None, "movie", day),
            ("t7", None, "movie", day), ("t8", "lake", "movie", None)]
    rows += [(f"x{i:03d}", "Untitled", "episode", day) for i in range(400)]
    got = {r.imdb_id: (r.title_id, r.n_ids) for r in mining.same_titles(_titles(spark, rows)).collect()}
    assert got == {"t1": ("t1", 3), "t3": ("t1", 3), "t9": ("t1", 3)} | {f"x{i:03d}": ("x000", 400) for i in range(400)}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_estimates_keep_their_error_bounds(spark, data_root, tables):
    staging = jobs.staging_from_exports(spark, f"{data_root}/{tables}")
    test = F.col("imdb_id").endswith("7")
    learned = staging.where(F.col("imdb_rating").isNotNull() & ~F.coalesce(test, F.lit(False)))
    line = learned.agg(F.regr_slope("imdb_rating", "metascore"), F.regr_intercept("imdb_rating", "metascore"),
                       F.avg("imdb_rating"), F.min("imdb_rating"), F.max("imdb_rating")).first()
    found = mining.estimated_ratings(staging.withColumn("title", F.col("metascore").cast("string")), test).collect()
    assert len(found) == staging.count() - learned.count()
    assert all(line[3] <= r.predicted_rating <= line[4] for r in found)

    def error(pairs):
        return (sum((a - b) ** 2 for a, b in pairs) / len(pairs)) ** 0.5

    scored = [r for r in found if r.held_out and r.title]
    others = [r for r in found if r.held_out and not r.title]
    assert min(len(scored), len(others)) >= 200
    assert error([(r.predicted_rating, r.imdb_rating) for r in scored]) <= \
        1.1 * error([(line[0] * float(r.title) + line[1], r.imdb_rating) for r in scored])
    assert error([(r.predicted_rating, r.imdb_rating) for r in others]) <= \
        1.1 * error([(line[2], r.imdb_rating) for r in others])


def test_held_out_ratings_change_no_estimate(spark, sf0001):
    staging = jobs.staging_from_exports(spark, sf0001)
    test = F.col("imdb_id").endswith("7")
    other = staging.withColumn("imdb_rating", F.when(test & F.col("imdb_rating").isNotNull(), 1.0).otherwise(F.col("imdb_rating")))

    def estimates(rows):
        return sorted((r.imdb_id or "", r.title or "", round(r.predicted_rating, 9))
                      for r in mining.estimated_ratings(rows, test).collect())

    assert estimates(staging) == estimates(other)
    unrated = staging.withColumn("imdb_rating", F.lit(None).cast("double"))
    assert {r.predicted_rating for r in mining.estimated_ratings(unrated, test).collect()} == {None}


def test_rules_of_the_catalogue_have_known_counts(spark, sf001):
    rules = jobs.catalogue_association_rules(spark, sf001).collect()
    staging = jobs.staging_from_exports(spark, sf001).where("type IS NOT NULL AND imdb_rating IS NOT NULL")
    movies = [r for r in rules if r.consequent == "type=movie" and r.antecedent == ["genre=Drama"]]
    drama = staging.where(F.expr("exists(split(genre, ','), name -> trim(name) = 'Drama')"))
    assert [r.n_rows for r in movies] == [drama.where("type = 'movie'").count()]
    assert movies[0].confidence == pytest.approx(movies[0].n_rows / drama.count())
