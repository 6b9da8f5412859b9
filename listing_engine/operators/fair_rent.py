"""What a rental would normally ask per month, learned from all others.

The logarithm of a rent is explained by size, rooms, kind and age of the home, and then by
what its city asks beyond that.  Listings are dealt into folds, and each is judged by a model
of the other folds.  The models need no more than sums of products for each fold, so one pass
over the listings fits them all.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
#: Weight of the assumption that a feature has no effect, in listings.
RIDGE = 1.0
#: A city's own level counts half once it has this many listings.
CITY_LISTINGS = 10


def latest_rents(observations: DataFrame) -> DataFrame:
    """The latest monthly rent of each listing, with its features from the same observation."""
    rents = observations.where("offering_type = 'rent' AND rent_price > 0 AND rent_price_condition = 'per_month' AND listing_id <> 0")
    columns = ["rent_price", "address_city", "property_type", "number_of_rooms", "number_of_bedrooms", "construction_year"]
    row = F.struct(*columns, F.coalesce("floor_area", "living_area").alias("area"))
    return rents.groupBy("listing_id").agg(F.max_by(row, F.struct("observed_at", "seq")).alias("row")).select("listing_id", "row.*")


def _features() -> list[Column]:
    """Numbers of about the size of one; an unknown value is 0 and has a mark of its own."""
    area = F.when(F.col("area") > 0, F.ln("area") - 4.3)
    year = F.when(F.col("construction_year").between(1000, 2100), (F.col("construction_year") - 1970) / 50)
    known = [area, (F.col("number_of_rooms") - 3) / 2, (F.col("number_of_bedrooms") - 2) / 2, year]
    marks = [x.isNull().cast("double") for x in known] + [(F.coalesce("property_type", F.lit("")) == kind).cast("double") for kind in ("house", "apartment", "parking", "land")]
    return [F.lit(1.0), *(F.coalesce(x.cast("double"), F.lit(0.0)) for x in known), *marks]


def _fit(rows: DataFrame, size: int) -> list[list[float]]:
    """For each fold, the coefficients that fit all other folds best."""
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    x, y = (lambda i: F.get("features", F.lit(i))), F.ln("rent_price")
    sums = [F.sum(x(i) * x(j)) for i, j in pairs] + [F.sum(x(i) * y) for i in range(size)]
    found = rows.groupBy("fold").agg(F.array(*sums).alias("sums")).collect()
    products, targets = np.zeros((FOLDS, size, size)), np.zeros((FOLDS, size))
    for fold, values in found:
        for (i, j), value in zip(pairs, values):
            products[fold, i, j] = products[fold, j, i] = value
        targets[fold] = values[len(pairs) :]
    penalty = np.diag([1e-9, *[RIDGE] * (size - 1)])
    others = [[k for k in range(FOLDS) if k != fold] for fold in range(FOLDS)]
    # Other folds are added up, not the own one subtracted, so that it leaves no trace in the last digits.
    return [np.linalg.solve(products[rest].sum(axis=0) + penalty, targets[rest].sum(axis=0)).tolist() for rest in others]


def expected_rents(observations: DataFrame) -> DataFrame:
    """The rent of each listing beside what listings like it ask.

    Returns listing_id, rent_price (the latest), expected_rent (in whole cents) and rent_gap, the share
    by which the rent exceeds it.  A listing's own rents never reach its own estimate.  Missing
    features are allowed.  expected_rent is NULL if no other fold has a listing.
    """
    features = _features()
    rows = latest_rents(observations).withColumn("fold", F.pmod(F.xxhash64("listing_id"), F.lit(FOLDS)).cast("int")).withColumn("features", F.array(*features))
    models = _fit(rows, len(features))
    explained = F.array(*[sum((F.get("features", F.lit(i)) * c for i, c in enumerate(model[1:], 1)), F.lit(model[0])) for model in models])
    rows = rows.withColumn("explained", explained)

    # What a city asks beyond its homes, for each fold from the listings of the others.
    rest = lambda k: F.col("fold") != k
    beyond = [F.coalesce(F.sum(F.when(rest(k), F.ln("rent_price") - F.get("explained", F.lit(k)))), F.lit(0.0)) / (F.count_if(rest(k)) + CITY_LISTINGS) for k in range(FOLDS)]
    cities = rows.where("address_city IS NOT NULL").groupBy("address_city").agg(F.array(*beyond).alias("beyond"))
    rows = rows.join(cities, "address_city", "left")
    level = F.get("explained", "fold") + F.coalesce(F.get("beyond", "fold"), F.lit(0.0))
    # Without any other listing all coefficients are 0.
    learned = F.get(F.array(*[F.lit(any(model)) for model in models]), "fold")
    expected = F.when(learned, F.greatest(F.round(F.exp(level), 2), F.lit(0.01)))
    return rows.select("listing_id", "rent_price", expected.alias("expected_rent")).withColumn("rent_gap", F.col("rent_price") / F.col("expected_rent") - 1)
