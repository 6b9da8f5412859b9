from statistics import median

from pyspark.sql import functions as F

from listing_engine.operators.fair_rent import expected_rents
from listing_engine.plans.tables import read_table
from tests.helpers import observations


def test_estimates_beat_the_median_and_ignore_a_listings_own_rents(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = read_table(spark, folder, "observations")
        found = {r.listing_id: r for r in expected_rents(rows).collect()}
        middle = median(r.rent_price for r in found.values())
        error = lambda expected: median(abs(expected(r) - r.rent_price) / r.rent_price for r in found.values())
        assert error(lambda r: r.expected_rent) <= 0.75 * error(lambda r: middle)
        assert all(r.expected_rent > 0 and abs(r.rent_gap - (r.rent_price / r.expected_rent - 1)) < 1e-9 for r in found.values())

        own = sorted(found)[:: len(found) // 3]
        for listing in own:
            changed = rows.withColumns({name: F.when(F.col("listing_id") == listing, F.col(name) * 50 + 7).otherwise(F.col(name)) for name in ("rent_price", "price", "deposit")})
            again = {r.listing_id: r for r in expected_rents(changed.union(changed)).collect()}
            assert again[listing].expected_rent == found[listing].expected_rent and again[listing].rent_price != found[listing].rent_price


def test_a_listing_alone_has_no_estimate(spark):
    row = {"listing_id": 1, "offering_type": "rent", "rent_price": 900.0, "rent_price_condition": "per_month", "seq": 1}
    assert [tuple(r) for r in expected_rents(observations(spark, [row])).collect()] == [(1, 900.0, None, None)]
    assert expected_rents(observations(spark, [])).count() == 0
