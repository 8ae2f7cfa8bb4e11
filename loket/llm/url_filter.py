"""Judging URLs by a logistic regression on hashed character n-grams of host and path.

The model learns from a small table of labelled URLs. Rules for single hosts
or parts of them go before it: a rule fits its host and all subdomains, where
the path begins with the rule's, and the longest fitting rule wins.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 17
# Character windows of three to five.
GRAMS = (3, 4, 5)
# Chosen by cross-validation on the labelled table: the penalty with the least log loss, and the limit with the most right verdicts.
PENALTY = 0.01
BLOCK_ABOVE = 0.5

# URLs that were labelled by hand: pages worth reading, and pages that only sell or lure.
GOOD_URLS = """
https://www.city-library.example.org/en/catalogue/history
https://news.morning-post.example.com/en/2021/03/harbour-bridge-opens
https://blog.gardening-notes.example.net/en/pruning-apple-trees
https://docs.open-tools.example.org/en/guide/install.html
https://university.example.org/de/institut/physik/vorlesung
https://museum.example.org/fr/expositions/impressionnistes
https://m.weather-station.example.net/es/pronostico/manana
http://encyclopedia.example.org/en/article/457
https://www.science-journal.example.com/en/papers/812
https://recipes.example.com/en/soups/lentil.html
https://forum.bicycle-repair.example.net/en/thread/99?page=2
https://travel.example.com/es/guia/granada
https://www.parliament.example.org/en/debates/2019/06
https://health.example.org/en/advice/sleep
https://blog.theatre.example.com/fr/642
https://pottery.example.org/en/glazes
https://wanderwege.example.net/de/825?utm_source=feed
https://m.market-hall.example.com/en/25#top
http://blog.lighthouse.example.net/en/369
https://orquesta.example.com/es/533/
https://railway-timetable.example.org/en/stations
https://www.law-reports.example.org/en/case/118
https://music-school.example.net/en/lessons/piano
https://blog.astronomy.example.org/en/moons-of-jupiter
""".split()
BAD_URLS = """
https://spam-farm.example.org/en/728
http://www.spam-links.example.com/en/450?page=2
https://link-farm.example.net/en/backlinks
https://www.cheap-pills.example.com/en/680
https://cheap-meds.example.net/en/order-now
http://pills-online.example.org/en/no-prescription
https://cheap-watches.example.com/en/replica
https://best-casino-bonus.example.com/en/free-spins
https://online-casino.example.net/de/jackpot
http://casino-royal.example.org/en/slots
https://win-free-phone.example.com/en/claim-prize
https://free-prizes.example.net/en/winner
https://www.adult-cams.example.com/en/live
https://hot-singles.example.net/en/join
https://xxx-videos.example.org/en/12
https://payday-loans.example.com/en/instant-cash
https://fast-cash-loan.example.net/en/apply
https://crypto-doubler.example.com/en/invest-now
https://get-rich-quick.example.org/en/secret
https://seo-backlinks-cheap.example.com/en/buy
https://buy-followers.example.net/en/cheap
https://malware-download.example.org/en/crack-keygen
https://free-download-crack.example.com/en/serial
https://viagra-cheap.example.net/en/buy
""".split()
# Names of sites of the same two kinds. They get the same prefixes and endings, which then say nothing.
GOOD_SITES = """
pharmacy-museum adult-education free-software athletics-track address-book river-trust betty-bakes savings-bank-history chess-club
playground-design village-school woodland-walks medical-journal cash-crops linguistics old-maps fire-brigade city-council bird-watching
history-of-games sheep-farm community-garden mathematics philosophy kitchen-table theatre-tickets hospital-trust open-data small-boats
radio-drama geology-society translation family-doctor bookshop winter-sports textile-arts data-structures national-park court-archive
daily-record train-journeys ocean-research poetry-review electronics home-repairs local-elections stadtarchiv anthropology the-gazette
evening-herald northern-times weather-report other-stories thoughts-on-design another-world earth-science mother-and-child heritage-trust
thermal-physics theology there-and-back things-to-read the-third-way station-master nation-builders education-research information-theory
conservation restoration-works action-for-rivers tradition fiction-review election-results transport-history interior-design string-quartet
engineering-notes morning-walks spring-flowers inland-waterways wanderers mountain-huts harbour-master hand-tools land-registry island-life
stone-masons potters-guild carpentry blacksmith beekeeping orchard allotments farmers-market dairy-farm wheat-research forest-service
lake-district valley-railway tram-museum bus-timetable cycling-routes sailing-school rowing-club football-history cricket-scores tennis-coach
swimming running-notes yoga-basics nursing dentistry eye-clinic cancer-research public-health nutrition child-care elder-care first-aid
physics chemistry biology astronomy statistics algebra geometry compilers operating-systems networking databases python-tips linux-notes
web-standards typography photography film-archive cinema-club jazz-records opera-house choir folk-songs guitar-lessons piano-tuning
painting sculpture ceramics glass-works embroidery knitting-patterns quilts fashion-history bread-and-butter cheese-makers wine-growers
coffee-roasters tea-house cookery vegetarian-meals restaurant-guide hotel-review camping city-guide embassy customs-office tax-advice
pension-advice consumer-rights tenants-union trade-union law-school police-history army-museum navy-records peace-studies human-rights
refugee-aid food-bank blood-donors scouts youth-club parents-forum homework-help spelling grammar dictionary thesaurus encyclopaedia
biography genealogy parish-registers cathedral monastery synagogue mosque temple-gardens archaeology egyptology roman-roads viking-ships
""".split()
BAD_SITES = """
poker-jackpots sports-betting-tips bet-now lucky-slots roulette-wins lottery-winner bingo-bets casino-vip casino-bonus-codes mega-casino
betting-odds live-bets bets-online win-big win-cash-now jackpot-win blackjack-casino slots-free-spins ads-server adserver ad-click banner-ads
click-tracker popup-ads tracking-pixel ad-tracking ads-network mobile-ads ads-exchange track-clicks user-tracker ad-banners adult-videos
adult-dating xxx-adults adult-tube porn-tube free-porn sex-chat sex-cams escort-girls nude-cams xxx-live hot-adult-clips milf-xxx hookup-tonight
discount-pharmacy-pills diet-pills buy-steroids cialis-online weight-loss-miracle buy-pills-online generic-viagra cheap-cialis pills-no-rx
penis-pills spam-blog article-spam link-exchange-farm content-farm click-farm like-farm spam-mailer bulk-email-spam cheap-traffic cheap-backlinks
auto-links verify-your-account bank-login-secure account-suspended-login wallet-verify paypal-login-update free-gift-cards free-iphone
free-coins-hack free-money free-robux survey-prizes claim-your-prize torrent-cracks warez-download keygen-crack serial-keys free-cracked-games
movie-torrents-free virus-cleaner-download fake-antivirus no-credit-check-loans quick-loans bad-credit-cash binary-options-profit
bitcoin-giveaway forex-profit-robot crypto-pump double-your-bitcoin replica-handbags fake-rolex cheap-designer-bags essay-writing-cheap
buy-essays fake-diploma work-from-home-cash easy-money-online make-money-fast buy-likes buy-instagram-followers cheap-followers
domain-parking-ads cheap-domains-for-sale psychic-love-spells miracle-cure
""".split()


def _addresses(names: list[str]) -> list[str]:
    """Every name as a URL, with prefixes and endings in turn."""
    return [f"https://{('', 'www.', 'm.', 'blog.')[i % 4]}{name}.example.{('com', 'org', 'net')[i % 3]}/en/{i}" for i, name in enumerate(names)]


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The table of hand-labelled URLs: ``url`` and ``label`` (1 for those to block)."""
    good, bad = GOOD_URLS + _addresses(GOOD_SITES), BAD_URLS + _addresses(BAD_SITES)
    return spark.createDataFrame([(u, 0.0) for u in good] + [(u, 1.0) for u in bad], "url string, label double")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without a ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.char_length(host) + 1, F.char_length(rest)), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null. Rules are keyed by host and path: ``net/``."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=len):
        where, slash, start = rule.partition("/")
        fits = ((host == where) | host.endswith("." + where)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))).otherwise(found)
    return found


def _with_grams(urls: DataFrame, url: str) -> DataFrame:
    """``urls`` with ``_grams``, all character windows of host and path; those of the path begin every sign with a slash."""
    host, path = url_parts(F.col(url))
    # The ends are marked, and digits count as one sign: page numbers say nothing.
    signs = lambda c, mark: F.split(F.regexp_replace(F.concat(F.lit(mark), c, F.lit(mark)), r"\d", "0"), "")
    urls = urls.withColumns({"_host": signs(host, "^"), "_path": F.transform(signs(path, "/"), lambda sign: F.concat(F.lit("/"), sign))})
    windows = [(part, n) for part in ("_host", "_path") for n in GRAMS]
    for part, n in windows:
        urls = NGram(n=n, inputCol=part, outputCol=f"{part}{n}").transform(urls)
    return urls.withColumn("_grams", F.concat(*[f"{part}{n}" for part, n in windows]))


def train_url_model(labelled: DataFrame, url: str = "url", label: str = "label", penalty: float = PENALTY) -> PipelineModel:
    """Fit the regression on a small labelled table."""
    # One hashed vector: putting several together describes each of their buckets in the plan of every job.
    steps = [HashingTF(numFeatures=BUCKETS, binary=True, inputCol="_grams", outputCol="_features"),
             LogisticRegression(featuresCol="_features", labelCol=label, predictionCol="_prediction", probabilityCol="_probability",
                                rawPredictionCol="_raw", regParam=penalty, maxIter=50)]
    rows = labelled.filter(F.col(url).isNotNull() & F.col(label).isNotNull()).coalesce(1)
    return Pipeline(stages=steps).fit(_with_grams(rows, url))


def judge_urls(pages: DataFrame, rules: dict[str, str], model: PipelineModel | None = None, url: str = "url", limit: float = BLOCK_ABOVE) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``score`` (that a URL is to be blocked) and ``verdict``.

    Every row comes back once. A URL without ``://``, empty or null has no host
    and no path, and gets the verdict that the model has for those.
    """
    added = ("host", "path", "rule", "score", "verdict")
    pages = pages.drop(*added)
    model = model or train_url_model(labelled_urls(pages.sparkSession))
    scored = model.transform(_with_grams(pages, url))
    host, path = url_parts(F.col(url))
    scored = scored.select(*pages.columns, host.alias("host"), path.alias("path"), vector_to_array("_probability")[1].alias("score"))
    found = fitting_rule(F.col("host"), F.col("path"), rules)
    return scored.withColumn("_rule", found).select(
        *pages.columns, "host", "path", F.col("_rule.rule").alias("rule"), "score",
        F.coalesce("_rule.verdict", F.when(F.col("score") > limit, "block").otherwise("allow")).alias("verdict"))
