"""Phrases that are hard to tell apart; texts made up for the test."""

from listing_engine.llm.repeated_bytes import remove_repeated_bytes


def test_phrases_whose_hashes_share_their_upper_half(spark):
    texts = [f"the same words begin both of these strings {end}" for end in ("eptijau", "gzmwxau", "extowlu", "nashyso")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: bytes(r.kept).decode() for r in remove_repeated_bytes(rows).collect()} == dict(enumerate(texts))
