"""Find passages of test items in a training corpus with a positional index.

A test item is looked up as windows of ten words.  The index lists, for the rarest words
of every window, where each document has them.  A passage could lie where two of them stand
about as far apart as in the item.  Only there are the places of all words of the item
compared, so frequent words are read in documents that rare ones have already found.

The words found there are judged twice: a passage is exact if ten words in a row are the
same, and near if they are but for a word put in, left out or changed here and there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ..plans.tables import stage, table_path

WINDOW_WORDS = 10

#: In a near passage, words may be this much closer together or further apart than in the item,
#: and of every ten words one may be missing.
SLACK_WORDS = 2

#: What lies between words: all ASCII characters but letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """The words of a text in order, with A-Z in lower case; none if it is NULL."""
    # Splitting takes an eighth of the time of extracting.
    return F.coalesce(F.array_remove(F.split(F.translate(text, _UPPER, _UPPER.lower()), BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def _item_words(items: DataFrame) -> DataFrame:
    """(item_id, place, word, size): every word of every item, and the number of its words."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    # Items that share an id are told apart by their words.
    words = words.select(F.struct("item_id", F.xxhash64("words").alias("version")).alias("item"), F.size("words").alias("size"), "words")
    return words.select("item", "size", F.posexplode("words").alias("place", "word"))


def places(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(doc, at, word): every place of the vocabulary's words in the texts (doc, text)."""
    return texts.select("doc", F.posexplode(words_of(F.col("text"))).alias("at", "word")).join(vocabulary, "word").select("doc", "at", "word")


def _missing(size: Column) -> Column:
    """How many words of a window of this size a near passage may lack."""
    return F.floor(size / 10).cast("int")


def _rarest_words(frequency: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """(item, size, place, word): of every window of the items as many of the rarest words as leave two that must be there.

    A window that lacks more words in all documents than may be missing cannot occur and
    is left out.
    """
    counted = items.join(frequency, "word", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    ahead = W.partitionBy("item").orderBy("place").rowsBetween(0, window - 1)
    words = F.array_sort(F.collect_list(F.struct("n", "word", "place")).over(ahead))
    windows = counted.select("item", "size", words.alias("words")).where(F.size("words") == F.least("size", F.lit(window)))
    missing = _missing(F.size("words"))
    possible = windows.where(F.get("words", missing)["n"] > 0)
    return possible.select("item", "size", F.inline(F.slice("words", 1, missing + 2))).where("n > 0").select("item", "size", "place", "word").distinct()


def likely_passages(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc, item, size, shift): where a passage of an item could lie, by its rarest words.

    The shift is the distance between a word's places in the two.
    """
    rare = index.join(wanted, "word").select("doc", "item", "size", "place", (F.col("at") - F.col("place")).alias("shift"))
    nearby = W.partitionBy("doc", "item").orderBy("shift").rangeBetween(-SLACK_WORDS, SLACK_WORDS)
    likely = rare.withColumn("low", F.min("place").over(nearby)).withColumn("high", F.max("place").over(nearby)).where("size = 1 OR low < high")
    around = F.sequence(F.col("shift") - SLACK_WORDS, F.col("shift") + SLACK_WORDS)
    return likely.select("doc", "item", "size", F.explode(around).alias("shift")).distinct()


def find_matches(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """(doc, item, size, shift, at): words that documents share with an item where a passage of it could lie.

    The index is stored for the rarest words only.  All other words are read in the
    documents that the rare ones point to.
    """
    frequency = places(texts, items.select("word").distinct()).groupBy("word").agg(F.count("*").alias("n"))
    wanted = stage(_rarest_words(frequency, items, window), "rarest-words")
    index = stage(places(texts, wanted.select("word").distinct()), "word-index")
    likely = stage(likely_passages(index, wanted), "likely-passages")

    # Each document is read once for all passages that it may have, and only their words are passed on.
    of_doc = likely.groupBy("doc").agg(F.collect_list(F.struct("item", "size", "shift")).alias("passages"))
    found = texts.join(of_doc, "doc").select("doc", words_of(F.col("text")).alias("words"), "passages").select("doc", "words", F.inline("passages"))
    start = F.greatest("shift", F.lit(0))
    found = found.select("doc", "item", "size", "shift", start.alias("start"), F.slice("words", start + 1, F.greatest(F.col("shift") + F.col("size") - start, F.lit(0))).alias("there"))
    whole = items.groupBy("item").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
    same = F.filter("words", lambda x: x["word"] == F.get("there", F.col("shift") + x["place"] - F.col("start")))
    matches = found.join(whole, "item").select("doc", "item", "size", "shift", F.explode(same).alias("match"))
    # Equal rows of the corpus have the same places; each counts once.
    return matches.select("doc", "item", "size", "shift", (F.col("shift") + F.col("match.place")).alias("at")).distinct()


def exact_passages(matches: DataFrame, window: int) -> DataFrame:
    """(doc, at, item): the words of documents inside passages that they share with an item."""
    # Neighbouring words have equal differences between place and rank, so each run of matches is one group.
    run = F.col("at") - F.row_number().over(W.partitionBy("doc", "item", "shift").orderBy("at"))
    runs = matches.withColumn("run", run).groupBy("doc", "item", "shift", "size", "run").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    long_enough = runs.where(F.col("last") - F.col("first") + 1 >= F.least("size", F.lit(window)))
    return long_enough.select("doc", "item", F.explode(F.sequence("first", "last")).alias("at"))


def near_passages(matches: DataFrame, window: int) -> DataFrame:
    """(doc, item): the items of which a document has a passage exactly or nearly."""
    place = (F.col("at") - F.col("shift")).alias("place")
    lowest = F.explode(F.sequence(F.col("shift") - SLACK_WORDS, F.col("shift"))).alias("lowest")
    words = matches.select("doc", "item", "size", place, lowest).distinct()
    ahead = W.partitionBy("doc", "item", "lowest").orderBy("place").rangeBetween(0, window - 1)
    size = F.least("size", F.lit(window))
    return words.withColumn("n", F.count("*").over(ahead)).where(F.col("n") >= size - _missing(size)).select("doc", "item").distinct()


def find_contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Mark the words of documents that lie in a passage of a test item.

    ``items`` has item_id and text.  An item is present in a document if any ten
    words in a row of it are; an item of fewer words must occur whole.

    Returns one row per document: doc_id, n_words, n_hit (words inside any such
    passage), items (the item ids found, as strings, in ascending order), version (a hash
    of the text) and near_items.  These are the ids of ``items`` and of all others of which
    nine of ten words in a row are present, each at most ``SLACK_WORDS`` closer to or further
    from the others than in the item; of fewer than ten words none may be missing.  NULL and
    empty texts have no words and hold no item; items without words are never found.
    Rows that are equal in doc_id and text count as one; rows with a shared or missing
    doc_id but different texts are kept apart.
    """
    doc = F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("version"))
    texts = docs.select(doc.alias("doc"), F.col(text).cast("string").alias("text"))
    wanted = stage(_item_words(items.select(F.col("item_id").cast("string").alias("item_id"), "text")), "item-words")
    matches = stage(find_matches(texts, wanted, window), "matching-words")
    found = stage(exact_passages(matches, window), "passages")
    hits = found.select("doc", "at").distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    names_in = lambda found: found.select("doc", F.col("item.item_id").alias("name")).distinct().groupBy("doc").agg(F.array_sort(F.collect_list("name")).alias("names"))
    exact = hits.join(names_in(found).withColumnRenamed("names", "items"), "doc")
    near = names_in(near_passages(matches, window)).withColumnRenamed("names", "near_items")
    sizes = texts.select("doc", F.size(words_of(F.col("text"))).cast("long").alias("n_words")).distinct()
    none = F.array().cast("array<string>")
    # Exact passages are near ones too.
    return sizes.join(near.join(exact, "doc", "left"), "doc", "left").select(
        F.col("doc.id").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"),
        F.col("doc.version").alias("version"), F.coalesce("near_items", none).alias("near_items"),
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which ones?"""
    tables = [spark.read.parquet(table_path(root, name)) for name in ("documents", "benchmark")]
    return find_contamination(*tables).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
