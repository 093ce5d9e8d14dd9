"""URL filtering by written rules and by mined token combinations.

Written rules name a host with its subdomains and a path prefix; the longest that fits
decides. All other URLs are judged by association rules: frequent combinations of URL
tokens that mostly occur with pages labelled bad. Matching uses an inverted index from the
rarest token of each rule to the rule, which fits when its other tokens are found as well.
"""
from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.sinks.store import cut_lineage

#: Host and path prefix, written together, with the verdict.
WRITTEN_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
BAD = "label:bad"
#: Bad pages that a mined rule needs at least; fewer can share a token by chance.
MIN_BAD_PAGES = 5
#: Standard errors by which a rule's share of bad pages must exceed the share among all pages.
CLEAR = 3.0


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the path, query or fragment, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """From the end of the host to the query or fragment; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct words of host (``h:``) and path (``p:``), without those of digits alone."""
    found = lambda text, mark: F.transform(F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9]*[a-z][a-z0-9]*"), F.lit(0)),
                                           lambda word: F.concat(F.lit(mark), word))
    return F.array_distinct(F.concat(found(host, "h:"), found(path, "p:")))


def written_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest written rule that fits, or null."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, rest = rule.partition("/")
        fits = F.when(F.concat(F.lit("."), host).endswith(f".{name}") & path.startswith(f"/{rest}"), rule).otherwise(fits)
    return fits


def mine_rules(labelled: DataFrame, min_support: float = 0.001, min_confidence: float = 0.5,
               min_bad: int = MIN_BAD_PAGES) -> DataFrame:
    """Token combinations that point to bad pages, from `tokens` and `bad` of labelled pages.

    A combination is kept when it stands with a bad label in at least `min_support` of all
    labelled pages, on at least `min_bad` of them, and in at least `min_confidence` of those
    that have it, and no shorter combination inside it does as well. The lower Wilson bound of
    that confidence, CLEAR standard errors down, must exceed the share of bad pages among all.

    Tokens on the same pages are mined as one, and a token on bad pages only is a rule by
    itself and not mined: any combination with it would be longer and no better. Tokens on
    fewer bad pages than a rule needs are left out. None of this changes the rules.
    Returns rule (a number), tokens, confidence, alike (for each token all that may stand in its
    place) and rarest (the place in `alike` of the token with the fewest pages, from 1).
    """
    baskets = cut_lineage(labelled.select(F.monotonically_increasing_id().alias("page"), "bad", "tokens"), "url-baskets")
    pages, bad = baskets.agg(F.count(F.lit(1)), F.count_if("bad")).first()
    least_bad = max(min_bad, math.ceil(min_support * pages), 1)
    on_pages = baskets.select("page", "bad", F.explode("tokens").alias("token"))
    terms = (on_pages.groupBy("token")
             .agg(F.count(F.lit(1)).alias("pages"), F.count_if("bad").alias("bad"), F.bit_xor(F.xxhash64("page")).alias("left"),
                  F.bit_xor(F.xxhash64("page", F.lit(1))).alias("right"))
             .where(F.col("bad") >= least_bad).groupBy("pages", "bad", "left", "right")
             .agg(F.min("token").alias("token"), F.sort_array(F.collect_set("token")).alias("alike")))
    terms = cut_lineage(terms.select("token", "alike", "pages", (F.col("pages") == F.col("bad")).alias("sure")), "url-terms")
    mixed = cut_lineage(on_pages.join(terms.where("NOT sure").select("token"), "token").groupBy("page", "bad")
                        .agg(F.collect_list("token").alias("items"))
                        .select(F.when(F.col("bad"), F.array_append("items", F.lit(BAD))).otherwise(F.col("items")).alias("items")), "url-items")
    found = terms.where("sure").select(F.array("token").alias("tokens"), F.lit(1.0).alias("confidence"), F.col("pages").cast("double").alias("having"))
    if baskets_left := mixed.count():
        model = FPGrowth(itemsCol="items", minSupport=(least_bad - 0.5) / baskets_left, minConfidence=min_confidence).fit(mixed)
        found = found.unionByName(model.associationRules.where(F.array_contains("consequent", BAD)).select(
            F.sort_array("antecedent").alias("tokens"), "confidence", (F.col("support") * baskets_left / F.col("confidence")).alias("having")))
    having, share = F.col("having"), F.col("confidence")
    spread = CLEAR * F.sqrt(share * (1 - share) / having + CLEAR ** 2 / (4 * having ** 2))
    least = (share + CLEAR ** 2 / (2 * having) - spread) / (1 + CLEAR ** 2 / having)
    # by the token with the fewest pages, rules meet only those that can lie inside them
    described = (found.where(least > bad / max(pages, 1)).withColumn("rule", F.xxhash64("tokens"))
                 .select("rule", "tokens", "confidence", F.explode("tokens").alias("token")).join(terms, "token")
                 .groupBy("rule", "tokens", "confidence").agg(F.sort_array(F.collect_list(F.struct("token", "alike"))).alias("terms"),
                                                              F.min(F.struct("pages", "token")).alias("fewest")))
    rules = cut_lineage(described.select("rule", "tokens", "confidence", F.col("terms.alike").alias("alike"),
                                         F.array_position("tokens", F.col("fewest.token")).cast("int").alias("rarest")), "url-rules")
    inner = rules.select(F.element_at("tokens", F.col("rarest")).alias("token"), F.col("tokens").alias("inside"), F.col("confidence").alias("as_good"))
    covered = (rules.select("rule", "tokens", "confidence", F.explode("tokens").alias("token")).join(inner, "token")
               .where("size(inside) < size(tokens) AND as_good >= confidence AND size(array_except(inside, tokens)) = 0")
               .select("rule").distinct())
    return rules.join(covered, "rule", "left_anti")


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str] | None = None,
                min_support: float = 0.001, min_confidence: float = 0.5) -> DataFrame:
    """Verdict of every page's URL.

    `pages` has page_id and url, `labelled` url and bad (boolean). Returns page_id, host,
    path, rule (the written rule that decided, or null), matched (tokens of the strongest
    mined rule, or null) and verdict. A null URL or one without ``://`` has no host, path or
    tokens and is allowed. Rows of equal page_id and URL are judged alike; other columns are
    not read.
    """
    rules = WRITTEN_RULES if rules is None else rules
    parts = lambda df, *more: df.select(*more, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    tokens = url_tokens(F.col("host"), F.col("path"))
    mined = mine_rules(parts(labelled, F.coalesce("bad", F.lit(False)).alias("bad")).select("bad", tokens.alias("tokens")),
                       min_support, min_confidence)
    index = cut_lineage(mined.select("confidence", "tokens", "alike", F.explode(F.element_at("alike", F.col("rarest"))).alias("token")), "url-rule-index")
    judged = parts(pages, "page_id").withColumn("rule", written_rule(F.col("host"), F.col("path"), rules))
    fits = F.forall("alike", lambda words: F.arrays_overlap(words, F.col("held")))
    hits = (judged.where("rule IS NULL").select("host", "path").distinct().withColumn("held", tokens)
            .select("*", F.explode("held").alias("token")).join(index, "token").where(fits)
            .groupBy("host", "path").agg(F.max(F.struct("confidence", "tokens")).alias("best")))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.lit(None).cast("map<string,string>")
    return judged.join(hits, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.when(F.col("rule").isNull(), F.col("best.tokens")).alias("matched"),
        F.when(F.col("rule").isNotNull(), verdicts[F.col("rule")]).when(F.col("best").isNotNull(), "block").otherwise("allow").alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of a folder's pages; rules come from pages whose URL ends in a labelled document's number."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    number = F.expr("try_cast(regexp_extract(url, '://[^?#]*/([0-9]+)', 1) AS bigint)")
    return filter_urls(pages, pages.withColumn("doc_id", number).join(labels, "doc_id")).drop("matched")
