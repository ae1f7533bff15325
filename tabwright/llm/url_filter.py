"""URL filter: rules for known places, a small linear model of spelling for all others."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Places by host and path: a rule fits its host and all hosts below it where the path starts with the rule's.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

#: Labelled examples, made up for this purpose. Each host is taken with and without a page behind it, and
#: each path below several hosts of the allowed ones, where it alone decides.
BLOCKED_HOSTS = """
casino-win.test best-casino.test online-casino.test casino-bonus.test lucky-slots.test poker-room.test free-bets.test
sport-bets.test bet-now.test cheap-pills.test pills-online.test buy-pills.test pharma-discount.test viagra-shop.test
adult-x.test adult-video.test xxx-tube.test sexy-cams.test hot-dates.test spam-farm.test link-farm.test seo-spam.test
ads-track.test ad-click.test click-tracker.test popup-ads.test free-money.test quick-loans.test payday-loan.test
crypto-double.test win-prizes.test free-iphone.test warez-crack.test keygen-free.test replica-watches.test
""".split()
ALLOWED_HOSTS = """
library.test university.test city-council.test daily-news.test weather.test museum.test open-data.test science-blog.test
cooking.test gardening.test history.test chess-club.test travel-notes.test school.test hospital.test research.test
encyclopedia.test dictionary.test maps.test music-review.test films.test books.test software-docs.test community.test
football-club.test parliament.test architecture.test mathematics.test kindergarten.test orchestra.test theatre.test
the-herald.test northern-times.test woodland.test riverside.test
""".split()
PAGES = ("/", "/en/1024", "/de/77.html", "/fr/5155/", "/articles/2020/05/first", "/index.html")

BLOCKED_PATHS = """
/casino/bonus /online-casino/ /best-casino-games.html /slots/lucky-spin /play/slot-machine /poker/free-chips /poker-room/join
/free-bets /sports-betting/odds /bet/now /betting-tips.html /jackpot/winner /roulette/live /pills/cheap /buy-pills-online
/pharmacy/discount-viagra /viagra.html /cialis/order /weight-loss-pills /adult/videos /xxx/ /xxx-movies.html /porn/free
/sexy-girls/cams /live-sex-cams /hot-dates/tonight /escort/service /free-money/now /payday-loans /quick-loan/apply
/instant-cash-loan.html /crypto/double-your-coins /win-prizes/claim /free-iphone/winner /warez/download /crack-keygen.html
/serial-keygen/free /replica-watches/sale /cheap-replica-bags /click/ads /popup-ads/track /seo-spam/links /buy-backlinks
""".split()
ALLOWED_PATHS = """
/news/local /news/2021/council-meeting /library/opening-hours /library/books.html /school/timetable /school/teachers
/history/old-town /museum/exhibition /music/concerts /orchestra/programme /weather/forecast /weather-report.html /maps/walking
/travel/train-station /recipes/apple-cake /recipes/bread.html /garden/roses /gardening-tips.html /sports/football-results
/sports/club /health/hospital /health-advice.html /science/planets /research/papers /mathematics/lecture-notes /docs/install
/software/manual /download/documents /contact /about-us /community/events /events/summer-festival /free-entry/museum-night
/jobs/vacancies /housing/permits /parliament/debates /theatre/tickets /films/reviews /play/children-theatre /chess/openings
/order/library-card /live/concert-stream /online-services/ /sale/second-hand-books
""".split()

GRAMS = (3, 4, 5)
N_FEATURES = 1 << 16


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; nulls without one."""
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, says in sorted(rules, key=lambda r: len(r[0])):
        at, slash, below = rule.partition("/")
        fits = ((host == at) | host.endswith("." + at)) & path.startswith(slash + below)
        found, verdict = F.when(fits, rule).otherwise(found), F.when(fits, says).otherwise(verdict)
    return found, verdict


def grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, told apart by a mark and without the last label of the host."""
    def of(text: Column, mark: str, n: int) -> Column:
        return F.when(F.length(text) >= n, F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text) - (n - 1), F.lit(1))), lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))
        ).otherwise(F.array().cast("array<string>"))

    name = F.concat(F.lit("."), F.regexp_replace(host, r"\.[^.]*$", ""), F.lit("."))
    return F.concat(*[of(name, "h", n) for n in GRAMS], *[of(path, "p", n) for n in GRAMS])


def hashed(urls: DataFrame) -> DataFrame:
    terms = urls.withColumn("grams", grams(F.col("host"), F.col("path")))
    return HashingTF(inputCol="grams", outputCol="features", numFeatures=N_FEATURES, binary=True).transform(terms)


def learn(examples: DataFrame) -> LogisticRegressionModel:
    """Fit ``label`` (1: block) on ``url``. Meant for a small table of examples."""
    rows = hashed(examples.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("label").cast("double")))
    return LogisticRegression(regParam=0.01, maxIter=50).fit(rows.coalesce(1))


def example_urls(spark: SparkSession) -> DataFrame:
    hosts = [(h, 1) for h in BLOCKED_HOSTS] + [(h, 0) for h in ALLOWED_HOSTS]
    places = [(h + p, y) for h, y in hosts for p in PAGES]
    for paths, label in ((BLOCKED_PATHS, 1), (ALLOWED_PATHS, 0)):
        places += [(ALLOWED_HOSTS[(i + 5 * k) % len(ALLOWED_HOSTS)] + p, label) for i, p in enumerate(paths) for k in range(5)]
    return spark.createDataFrame([(f"https://{place}", label) for place, label in places], "url string, label int")


def judged_urls(pages: DataFrame, model: LogisticRegressionModel, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Verdict for each row of ``pages`` (page_id, url): the longest rule's, else the model's."""
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, says = matching_rule(F.col("host"), F.col("path"), rules)
    learnt = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return model.transform(hashed(urls)).select("page_id", "host", "path", rule.alias("rule"), F.coalesce(says, learnt).alias("verdict"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the url of every page. A null url, or one without ``://``, has an empty host and path."""
    return judged_urls(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"), learn(example_urls(spark)))
