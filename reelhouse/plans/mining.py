"""Patterns in the catalogue: what occurs together, titles listed twice, and estimated ratings."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.stats import band
from reelhouse.operators.itemsets import association_rules
from reelhouse.operators.linked import linked_groups
from reelhouse.operators.tokens import first_token, split_tokens


def _item(kind: str, value: Column) -> Column:
    return F.concat(F.lit(f"{kind}="), value)


def _genre_items() -> Column:
    return F.coalesce(F.transform(split_tokens("genre"), lambda name: _item("genre", name)), F.array())


def catalogue_rules(staging: DataFrame, min_support: float = 0.01, min_confidence: float = 0.5) -> DataFrame:
    """Association rules between type, rating band, primary country and genres of rated, typed titles."""
    items = F.concat(F.array(_item("type", F.col("type")), _item("band", band("imdb_rating")),
                             _item("country", first_token("country"))), _genre_items())
    baskets = staging.where(F.col("type").isNotNull() & F.col("imdb_rating").isNotNull()) \
        .select(items.alias("items"))
    return association_rules(baskets, "items", min_support, min_confidence)


def same_titles(staging: DataFrame) -> DataFrame:
    """Ids that stand for the same title as another id: `imdb_id`, `title_id`, the title's least id, and
    `n_ids`, the number of its ids.

    Two ids are linked by rows of equal title, type and release date, whatever the case and outer spaces
    of title and type; links carry over. Rows that lack one of the four values take no part. Each id is
    linked to the least one with its values, so many ids of one title make no pairs.
    """
    values = ["title", "type", "released_at"]
    rows = staging.select("imdb_id", F.lower(F.trim("title")).alias("title"), F.lower(F.trim("type")).alias("type"),
                          "released_at").dropna().distinct()
    shared = rows.groupBy(*values).agg(F.min("imdb_id").alias("first"), F.max("imdb_id").alias("last")) \
        .where("first < last")
    groups = linked_groups(rows.join(shared, values).where("imdb_id != first"), "imdb_id", "first")
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("n_ids"))
    return groups.join(sizes, "root").select(F.col("node").alias("imdb_id"), F.col("root").alias("title_id"), "n_ids")


def _size(value: Column) -> Column:
    """Grows with the number of digits; negative values count as 0, null stays null."""
    return F.when(value > 0, F.log1p(value)).when(value <= 0, F.lit(0.0))


# Numbers behind a rating, brought to similar scales.
_NUMBERS = {
    "metascore": lambda c: F.when(c > 100, F.lit(10.0)).otherwise(c / 10),
    "imdb_votes": _size,
    "runtime_min": _size,
    "year": lambda c: (c - 2000) / 10,
}


def estimated_ratings(staging: DataFrame, held_out: Column, max_items: int = 500,
                      min_share: float = 0.002) -> DataFrame:
    """`imdb_id`, `title`, `imdb_rating`, `held_out` and `predicted_rating` of every unrated or held-out row.

    A linear model with a small penalty learns from all other rated rows. It reads the numbers of a row,
    each with a mark if it is missing, and its type, age rating, primary country, languages and genres:
    at most the `max_items` commonest of them, on the share `min_share` of the learned rows at least. So its
    sums are of fixed size however large the catalogue. Estimates stay within the ratings learned from.
    They are null if there are none.
    """
    kinds = F.array(_item("type", F.lower("type")), _item("rated", F.col("rated")),
                    _item("country", first_token("country")))
    languages = F.coalesce(F.transform(split_tokens("language"), lambda name: _item("language", name)), F.array())
    numbers = [scaled(F.col(name)).cast("double").alias(f"{name}_") for name, scaled in _NUMBERS.items()]
    rows = staging.select(
        "imdb_id", "title", "imdb_rating",
        (F.col("imdb_rating").isNotNull() & F.coalesce(held_out, F.lit(False))).alias("held_out"),
        F.array_compact(F.array_distinct(F.concat(kinds, languages, _genre_items()))).alias("items"), *numbers)
    learned = rows.where(F.col("imdb_rating").isNotNull() & ~F.col("held_out"))
    names = [f"{name}_" for name in _NUMBERS]
    facts = learned.agg(F.count(F.lit(1)).alias("n"), F.min("imdb_rating").alias("least"),
                        F.max("imdb_rating").alias("most"), F.avg("imdb_rating").alias("mean"),
                        *[F.coalesce(F.avg(name), F.lit(0.0)).alias(name) for name in names]).first()
    asked = rows.where(F.col("imdb_rating").isNull() | F.col("held_out"))
    columns = ["imdb_id", "title", "imdb_rating", "held_out"]
    if not facts["n"]:
        return asked.select(*columns, F.lit(None).cast("double").alias("predicted_rating"))

    def filled(df: DataFrame) -> DataFrame:
        return df.select("*", *[F.coalesce(F.col(name), F.lit(facts[name])).alias(f"{name}value") for name in names],
                         *[F.col(name).isNull().cast("double").alias(f"{name}missing") for name in names])

    inputs = ["known_items", *[f"{name}value" for name in names], *[f"{name}missing" for name in names]]
    model = Pipeline(stages=[
        CountVectorizer(inputCol="items", outputCol="known_items", binary=True, vocabSize=max_items,
                        minDF=float(max(2, min_share * facts["n"]))),
        VectorAssembler(inputCols=inputs, outputCol="features"),
        LinearRegression(labelCol="imdb_rating", regParam=0.01, solver="normal"),
    ]).fit(filled(learned))
    found = F.when(~F.isnan("prediction"), F.col("prediction")).otherwise(facts["mean"])
    return model.transform(filled(asked)).select(
        *columns, F.least(F.greatest(found, F.lit(facts["least"])), F.lit(facts["most"])).alias("predicted_rating"))
