"""A small labelled seed dataset for bootstrapping a URL model until a team has its own training data.

The URLs are generated from typical keywords under the reserved example domains.
"""

from collections.abc import Iterator, Sequence
from itertools import cycle, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanloom.operators.frames import create_literal_df

# Words typical of gambling, adult content, advertising, scams and piracy, one topic per line.
_BLOCKED_WORDS = """
    casino poker slots bets jackpot bonus
    adult xxx porn cams escort
    ads adserver banner click tracker popup
    spam pills viagra cheap payday giveaway replica
    warez torrent crack keygen
"""

# Words typical of ordinary sites.
_ALLOWED_WORDS = """
    news herald gazette magazine forum wiki encyclopedia docs developer university library museum science
    journal research education history mathematics literature engineering theatre photography weather recipes
    gardening travel nature health council northern nachrichten bibliothek hochschule actualites patrimoine
    noticias universidad ciencia
"""

# Neutral URL components that carry no signal about the label.
_SUBDOMAINS = ("", "www.", "m.", "blog.")
_DOMAINS = ("example.com", "example.net", "example.org")
_PATH_TEMPLATES = (
    "",
    "{}/index.html",
    "en/1024",
    "de/375/",
    "fr/96.html",
    "es/5810",
    "page/{}",
)

_PAIRS_PER_WORD = 5


def build_seed_examples(spark: SparkSession) -> DataFrame:
    """Return about 350 training examples with columns ``url`` and ``blocked``."""
    words_by_label = {True: _BLOCKED_WORDS, False: _ALLOWED_WORDS}
    rows = [
        (url, blocked)
        for blocked, words in words_by_label.items()
        for url in _generate_urls(words.split())
    ]
    # Add negative examples so that URLs without an informative keyword are allowed.
    rows += [
        (f"https://{sub}{domain}/", False)
        for sub, domain in product(_SUBDOMAINS, _DOMAINS)
    ]
    return create_literal_df(
        spark, rows, StructType.fromDDL("url string, blocked boolean")
    )


def _generate_urls(words: Sequence[str]) -> Iterator[str]:
    """Yield URLs with hostnames built from word pairs, cycling through the neutral components."""
    pairs = product(enumerate(words), range(1, _PAIRS_PER_WORD + 1))
    neutral_parts = map(cycle, (_SUBDOMAINS, _DOMAINS, _PATH_TEMPLATES))
    for ((i, word), offset), subdomain, domain, template in zip(pairs, *neutral_parts):
        yield f"https://{subdomain}{word}-{words[i - offset]}.{domain}/{template.format(words[i - 2 * offset])}"
