"""Judge web addresses: by rules for hosts and paths, and by how they are written where no rule fits.

The model is a logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airpair.sources.tables import table

#: Verdicts for a host with its subdomains, and a path that addresses start with.
RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GRAM_LENGTHS = (3, 4, 5)
BUCKETS = 1 << 14

# Made-up addresses that show what to block (gambling, pills, loans, fakes, adult and tracking pages) and what to keep.
BLOCKED = """casino-royal.test/en/1 www.best-casino.test/win/bonus slots-casino.test/free/spins online-casino-win.test/en/88 m.poker-casino.test/play
free-bets.test/en/7 www.sports-bets.test/odds/today bets-and-odds.test/win live-betting.test/bets/12 win-big-bets.test/de/4
cheap-pills.test/en/3 www.pills-online.test/buy/cheap buy-cheap-pills.test/order/9 diet-pills.test/fr/10 cheap-meds.test/pills/sale
payday-loans.test/apply/now www.fast-loans.test/cash/1 quick-cash-loans.test/en/5 cheap-loans.test/no-credit-check
replica-watches.test/cheap/sale www.replica-bags.test/buy/1 cheap-replica.test/en/2 adult-xxx.test/cam/1 www.adult-cams.test/live hot-xxx.test/en/6 adult-videos.test/de/2
adclick.test/track/pixel www.click-tracker.test/ad/redirect ads.popup-win.test/click/1 win-free-phone.test/claim/prize free-prize.test/win/now""".split()
WANTED = """www.city-news.test/en/2024/council-meets news.harbour.test/de/1204 blog.gardening.test/fr/roses www.library.test/catalogue/512
university.test/physics/lectures/3 docs.database.test/en/manual/indexes weather.coast.test/forecast/today museum.test/es/exhibitions
www.recipes.test/bread/rye m.trains.test/timetable/north blog.thinking.test/en/4821 www.parliament.test/de/minutes/88 history.test/fr/7412.html
hospital.test/en/departments/heart www.football-club.test/results/2023 theatre.test/programme/autumn research.test/papers/1077 atlas.test/maps/rivers
www.school.test/es/timetable books.test/en/reviews/2290.html forum.cycling.test/thread/5512 www.orchestra.test/concerts/may science.test/fr/6034
shop.stationery.test/paper/a4 www.river-trust.test/en/projects archive.test/de/1931/letters the-observer.test/en/3307 www.inthereststation.test/en/1570
translation.test/es/4163 another.tionother.test/en/8423 m.ththereand.test/fr/7376""".split()


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both are empty for null and for text without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://(.*)", 1)
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def grams(host: Column, path: Column) -> Column:
    """All runs of 3, 4 and 5 characters of host and path; looking ahead finds overlapping ones in one scan."""
    return F.concat(*(F.regexp_extract_all(part, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for part in (host, path) for n in GRAM_LENGTHS))


def fit_addresses(labelled: DataFrame, url: str = "url", blocked: str = "blocked") -> PipelineModel:
    """Learn from labelled addresses which ones to block; meant for a table of up to some thousand rows."""
    rows = labelled.select(grams(*address_parts(F.col(url))).alias("grams"), F.col(blocked).cast("double").alias("label"))
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="counts", numFeatures=BUCKETS, binary=True),
        LogisticRegression(featuresCol="counts", labelCol="label", regParam=0.02, standardization=False, maxIter=60),
    ]).fit(rows)


def labelled_addresses(spark: SparkSession) -> DataFrame:
    """The table of labelled addresses that this module brings along."""
    rows = F.explode(F.array(*(F.struct(F.lit(f"https://{u}").alias("url"), F.lit(b).alias("blocked")) for us, b in ((BLOCKED, True), (WANTED, False)) for u in us)))
    return spark.range(1).select(rows.alias("r")).select("r.*")


def judge(pages: DataFrame, model: PipelineModel, url: str = "url", rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row; columns of these names are replaced.

    ``rules`` is a short list of (verdict, host, path).  A rule fits its host and
    all subdomains if the path starts with its own; the longest that fits decides,
    and ``rule`` names it.  Otherwise the model decides, and ``rule`` is null.
    Addresses without host and path are allowed.  Very long addresses are read whole.
    """
    host, path = address_parts(F.col(url))
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    split = pages.select(F.struct(*kept).alias("row"), host.alias("host"), path.alias("path"))
    longest = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    found = F.coalesce(*(F.when(((F.col("host") == h) | F.endswith(F.col("host"), F.lit(f".{h}"))) & F.startswith(F.col("path"), F.lit(p)),
                                F.struct(F.lit(h + p).alias("name"), F.lit(v).alias("verdict"))) for v, h, p in longest))
    scored = model.transform(split.withColumns({"found": found, "grams": grams(F.col("host"), F.col("path"))}))
    empty = (F.col("host") == "") & (F.col("path") == "")
    learned = F.when(~empty & (vector_to_array("probability")[1] > 0.5), "block").otherwise("allow")
    return scored.select("row.*", "host", "path", F.col("found.name").alias("rule"), F.coalesce("found.verdict", learned).alias("verdict"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """A verdict on the address of every page."""
    pages = table(spark, base_dir, "pages").select("page_id", "url")
    return judge(pages, fit_addresses(labelled_addresses(spark))).drop("url")
