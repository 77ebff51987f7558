"""A small seed dataset of labelled URLs. Labels from your own crawl will give better results.

The URLs are synthetic, use reserved domains, and are not drawn from the pages being classified.
Most contain one topic keyword, in the host or only in the path, alongside components common to both
classes. A model therefore learns these keywords and their spellings, but no other topics.
"""

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

URLS_PER_TOPIC = 16
# Allowed URLs with random names, so the model does not learn to block unfamiliar names.
URLS_WITHOUT_TOPIC = 600

# Topic keywords for blocked and allowed pages, by category.
BLOCKED_TOPICS = {
    "gambling": "casino poker bets betting jackpot roulette slots",
    "adult": "xxx porn adult sexcams escort nudes",
    "drugs": "pills viagra cialis steroids no-prescription",
    "piracy": "warez keygen cracked torrents",
    "fraud": "verify-account claim-prize giveaway payday-loans",
    "advertising": "adserver popup-ads tracker backlinks spam",
}
ALLOWED_TOPICS = {
    "news": "news herald weather sports elections zeitung journal noticias",
    "reference": "wiki dictionary archive museum library biblioteca",
    "education": "university courses lectures research schule ecole",
    "software": "developer docs download opensource account",
    "daily life": "recipes garden travel books photos hospital jobs",
    "look-alikes": "essex alphabet diabetes pillow soundtrack crackers roads",
}

# URL components that are independent of the label.
_SUBDOMAINS = ("", "", "www.", "m.", "blog.")
_DOMAINS = ("example.com", "example.org", "example.net", "example", "test")
_SECTIONS = ("", "", "/en", "/de", "/fr", "/es")
_PATH_SUFFIXES = ("", "/", "/index.html", "/7", "/42/", "/318.html", "/2650", "/9104/")
_FILLER_WORDS = "best city club daily free live my new online top world zone".split()


def generate_seed_labels(spark: SparkSession) -> DataFrame:
    """Generate about 1,700 deterministic rows of ``url``, ``blocked`` and ``category``."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(_generate_labelled_urls(random.Random(0))))
    )


def _generate_labelled_urls(draw: random.Random) -> Iterator[dict]:
    for category, topics in (BLOCKED_TOPICS | ALLOWED_TOPICS).items():
        for topic in topics.split():
            for i in range(URLS_PER_TOPIC):
                url = _random_url(topic, in_host=i % 2 == 0, draw=draw)
                yield {
                    "url": url,
                    "blocked": category in BLOCKED_TOPICS,
                    "category": category,
                }
    for i in range(URLS_WITHOUT_TOPIC):
        url = _random_url(_random_name(draw), in_host=i % 2 == 0, draw=draw)
        yield {"url": url, "blocked": False, "category": "other"}


def _random_url(topic: str, in_host: bool, draw: random.Random) -> str:
    words = [
        topic,
        *draw.sample(
            [draw.choice(_FILLER_WORDS), _random_name(draw)], draw.randrange(2)
        ),
    ]
    slug = draw.choice(["", "-"]).join(draw.sample(words, len(words)))
    site, path = (slug, "") if in_host else (_random_name(draw), f"/{slug}")
    host = f"{draw.choice(_SUBDOMAINS)}{site}.{draw.choice(_DOMAINS)}"
    return f"https://{host}{draw.choice(_SECTIONS)}{path}{draw.choice(_PATH_SUFFIXES)}"


def _random_name(draw: random.Random) -> str:
    return "".join(
        draw.choice("bcdfghklmnprstvz") + draw.choice("aeiou") for _ in range(3)
    )
