"""Filter web pages by their URL: explicit rules first, and a classifier over character n-grams for the rest."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
# Lengths of the character n-grams, and the numbers that they are hashed to.
GRAMS, BUCKETS = (3, 4, 5), 1 << 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Made-up names of sites to keep out of a corpus (gambling, drugs, pornography, advertising, spam), and of ordinary ones.
BLOCKED_SITES = """
    casino casino-royal online-casino mega-casino poker-room pokerstars slots-bonus jackpot-slots sports-bets bets
    bet-live best-betting roulette lotto-win cheap-meds pills buy-pills pillshop viagra-online pharma-discount diet-pills
    adult adult-chat adultvideo porn-tube free-porn xxx xxx-movies sexcams hot-sex escort-girls nude-pics spam spamlink
    seo-spam link-farm farm-links ads ads-server adserver ad-click track-click tracker web-tracking popup-ads free-prizes
    win-iphone payday-loans cheap-replica crack-warez keygen-free torrent-crack
"""
ORDINARY_SITES = """
    news daily-news weather library university college school museum history science physics biology chemistry maths
    geography travel hotel-garden recipes kitchen bakery garden farmers-market bicycle cars engineering software docs
    developer python-notes linux-help forum photo-club music orchestra theatre cinema books bookshop letters poetry essays
    law-review parliament city-council government health hospital doctors-advice nurses sports football-club tennis chess
    running mountain rivers weatherstation the-herald the-times the-reader thinker theory northern-post other-voices
    together there-and-here trade-union charity church family parents children toys crafts knitting painting gallery
    architecture construction electricity energy climate ocean animals birds horses wine tea-house coffee language
    dictionary translation stories nation action tradition station reader listen winter window wind-power freelance
    address adventure tracks-of-history additional
"""
_SUBDOMAINS, _ENDINGS = ("", "www.", "m.", "blog."), ("com", "org", "net", "info")
_PATHS = ("", "/", "/en/12", "/de/7.html", "/fr/503?page=2", "/es/88#top", "/2019/05/index.html")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """A small labelled table, ``url`` and ``label`` (1: block): the sites above, each under several addresses and paths."""
    sites = spark.createDataFrame([(s, 1.0) for s in BLOCKED_SITES.split()] + [(s, 0.0) for s in ORDINARY_SITES.split()],
                                  "site string, label double")

    def pick(values: tuple[str, ...], salt: str) -> Column:
        return F.array(*map(F.lit, values))[F.pmod(F.hash("site", "turn", F.lit(salt)), F.lit(len(values)))]

    turns = sites.withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(4))))
    return turns.select(F.concat(F.lit("http://"), pick(_SUBDOMAINS, "subdomain"), "site", F.lit("."), pick(_ENDINGS, "ending"),
                                 pick(_PATHS, "path")).alias("url"), "label")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL, both empty without ``://``.

    The host reaches from the first ``://`` to the next ``/``, ``?`` or ``#``,
    with ASCII letters in lower case; the path from there to ``?`` or ``#``.
    """
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    return F.translate(part(1), UPPER, LOWER), part(2)


def _grams(letters: Column, mark: str) -> Column:
    """The n-grams of an array of letters, each behind ``mark``."""
    def starting(n: int):
        return lambda _, i: F.when(i + n <= F.size(letters), F.concat(F.lit(mark), *(F.get(letters, i + k) for k in range(n))))

    return F.filter(F.concat(*(F.transform(letters, starting(n)) for n in GRAMS)), F.isnotnull)


def with_grams(rows: DataFrame) -> DataFrame:
    """Add ``grams``: the character n-grams of ``host`` and ``path`` between end marks, those of each kept apart by a mark."""
    letters = {name: F.split(F.concat(F.lit("^"), F.col(name), F.lit("$")), "") for name in ("host", "path")}
    cut = rows.withColumns({"host_letters": letters["host"], "path_letters": letters["path"]})
    return cut.withColumn("grams", F.concat(_grams(F.col("host_letters"), "h"), _grams(F.col("path_letters"), "p")))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest of ``rules`` (verdict, ``host/path``) that fits, and its verdict; both null without one.

    A rule fits its host and all subdomains, on paths that start with its own.
    """
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda r: len(r[1])):
        site, slash, rest = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + rest)
        found, verdict = F.when(fits, F.lit(rule)).otherwise(found), F.when(fits, F.lit(decision)).otherwise(verdict)
    return found, verdict


def filtered_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[tuple[str, str], ...] = (), threshold: float = 0.5,
                  id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every URL: ``rules`` decide where one fits, a classifier everywhere else.

    Returns per row: ``id_col``, ``host``, ``path``, ``rule`` (the one that
    decided, or null), ``verdict`` (``allow`` or ``block``) and ``score``, the
    classifier's probability of ``block``.  The classifier is a logistic
    regression on hashed character n-grams of host and path, learned from
    ``labelled`` (``url``, ``label``: 1 for block), a table small enough for
    one task.  Null URLs, and those without ``://``, have empty parts and the
    score of a URL that says nothing.  Repeated rows are each returned.
    """
    def split(rows: DataFrame, *keep: Column) -> DataFrame:
        host, path = url_parts(F.col("url"))
        return with_grams(rows.select(*keep, host.alias("host"), path.alias("path")))

    hashing = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="grams", outputCol="features")
    known = hashing.transform(split(labelled.coalesce(1), F.col("label").cast("double").alias("label")))
    model = LogisticRegression(regParam=0.003, maxIter=100).fit(known.select("label", "features"))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    scored = model.transform(hashing.transform(split(rows, F.col("id"))))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    score = vector_to_array("probability")[1]
    return scored.select(F.col("id").alias(id_col), "host", "path", rule.alias("rule"),
                         F.coalesce(verdict, F.when(score >= threshold, BLOCK).otherwise(ALLOW)).alias("verdict"), score.alias("score"))
