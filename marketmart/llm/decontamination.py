"""Benchmark contamination by a positional inverted index.

The corpus becomes a stored table of postings (document, term, position) over the terms
that the benchmark uses. For every window of benchmark words the rarest terms are looked
up first. Their postings, shifted by the term's offset in the item, say where the item
would have to begin; beginnings that two rare terms agree on are checked with the postings
of all the item's terms. Runs of matches as long as a window are exact phrase matches.
Everything is a join or an aggregate, so it spreads over the cluster however often a
passage occurs.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.sinks.store import cut_lineage

WINDOW_WORDS = 13
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The end of a document is kept as a posting of this term; its position is the word count.
END = ""


def words(text: Column) -> Column:
    """ASCII letters (lower case), digits and all other characters beyond ASCII, in runs."""
    found = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(found, lambda word: word != "")


def _item_words(benchmark: DataFrame) -> DataFrame:
    """Words of every benchmark row: item (a row number of its own), item_id, place, word, n_words."""
    return (benchmark.select(F.monotonically_increasing_id().alias("item"), F.col("item_id").cast("string"), words(F.col("text")).alias("w"))
            .select("item", "item_id", F.size("w").alias("n_words"), F.posexplode("w").alias("place", "word")))


def build_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings of the vocabulary's words: row (a number for each document row), doc_id, position, term.

    `vocabulary` has word and term, the end mark included.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    placed = numbered.select("row", "doc_id", F.posexplode(
        F.concat(words(F.col("text")), F.array(F.lit(END)))).alias("position", "word"))
    return placed.join(vocabulary, "word").select("row", "doc_id", "position", "term")


def phrase_matches(index: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every maximal match of at least `window` consecutive item words (or of a whole shorter item).

    `items` has item, place, term and n_words. Returns row, item, first and last (positions
    in the document).
    """
    frequency = index.groupBy("term").agg(F.count(F.lit(1)).alias("frequency"))
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, window - 1)
    rare = F.array_sort(F.collect_list(F.struct("frequency", "place", "term")).over(ahead))
    seeds = (items.join(frequency, "term").withColumn("rare", rare)
             .where(F.size("rare") == F.least("n_words", F.lit(window)))  # a word the corpus lacks rules its windows out
             .select("item", F.col("rare")[0].alias("first"), F.coalesce(F.get("rare", F.lit(1)), F.col("rare")[0]).alias("second"))
             .distinct().withColumn("seed", F.xxhash64("item", "first.place", "second.place")))
    seeds = cut_lineage(seeds, "rarest-terms")
    sought = seeds.select("item", "seed", F.explode(F.array_distinct(F.array("first", "second"))).alias("s")).select(
        "item", "seed", "s.term", "s.place", F.lit(1).alias("found"))
    needed = seeds.select("seed", F.when(F.col("first") == F.col("second"), 1).otherwise(2).alias("needed"))
    begins = (index.join(sought, "term")
              .groupBy("row", (F.col("position") - F.col("place")).alias("begin"), "item", "seed").agg(F.sum("found").alias("found"))
              .join(needed, "seed").where("found = needed").select("row", "item", "begin").distinct())
    begins = cut_lineage(begins, "phrase-candidates")
    expected = begins.join(items.select("item", "place", "term"), "item").withColumn("position", F.col("begin") + F.col("place"))
    near = index.join(begins.select("row").distinct(), "row", "left_semi")
    matched = expected.join(near.select("row", "position", "term"), ["row", "position", "term"])
    run = F.col("place") - F.row_number().over(Window.partitionBy("row", "item", "begin").orderBy("place"))
    lengths = items.select("item", "n_words").distinct()
    return (matched.withColumn("run", run).groupBy("row", "item", "begin", "run")
            .agg(F.min("position").alias("first"), F.max("position").alias("last"))
            .join(lengths, "item").where(F.col("last") - F.col("first") + 1 >= F.least("n_words", F.lit(window)))
            .select("row", "item", "first", "last"))


def proximity_matches(index: DataFrame, terms: DataFrame, distance: int) -> DataFrame:
    """Documents where two terms stand at most `distance` words apart, in either order.

    `terms` has left and right. Returns row, left, right, and both positions. Positions are
    dealt to stretches of `distance` words, so only neighbours meet.
    """
    stretch = F.floor(F.col("position") / distance)
    left = index.join(terms, index.term == terms.left).select(
        "row", "left", "right", F.col("position").alias("left_position"), F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("stretch"))
    right = index.select("row", F.col("term").alias("right"), F.col("position").alias("right_position"), stretch.alias("stretch"))
    return (left.join(right, ["row", "right", "stretch"])
            .where((F.abs(F.col("left_position") - F.col("right_position")) <= distance) & (F.col("left_position") != F.col("right_position")))
            .select("row", "left", "right", "left_position", "right_position"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, percent: int = 5) -> DataFrame:
    """How much of every document repeats benchmark items.

    A word is hit when it stands in an occurrence of `window` consecutive item words; an
    item of fewer words counts whole. Returns doc_id, n_words, n_hit, item_ids (sorted
    distinct items with occurrences) and contaminated (`percent` percent or more are hit).
    A null text has no words; repeated documents are judged one by one; repeated item_ids
    count once and a null item_id is not listed. Other columns are not read.
    """
    listed = cut_lineage(_item_words(benchmark), "benchmark-words")
    numbered = listed.select("word").distinct().select("word", F.xxhash64("word").alias("term"))
    vocabulary = cut_lineage(numbered.unionByName(docs.sparkSession.range(1).select(
        F.lit(END).alias("word"), F.xxhash64(F.lit(END)).alias("term"))), "benchmark-terms")
    index = cut_lineage(build_index(docs, vocabulary), "postings")
    end = F.xxhash64(F.lit(END))
    items = listed.withColumn("term", F.xxhash64("word"))
    matches = cut_lineage(phrase_matches(index.where(F.col("term") != end), items, window), "phrase-matches")
    hit = (matches.select("row", F.explode(F.sequence("first", "last")).alias("position")).distinct()
           .groupBy("row").agg(F.count(F.lit(1)).alias("n_hit")))
    named = (matches.select("row", "item").distinct().join(items.select("item", "item_id").distinct(), "item")
             .groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    return (index.where(F.col("term") == end).select("row", "doc_id", F.col("position").cast("long").alias("n_words"))
            .join(hit.join(named, "row"), "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of a folder's documents by its benchmark table."""
    found = find_contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
