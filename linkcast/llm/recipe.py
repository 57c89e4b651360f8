"""The standard training mixture: source-to-domain mapping and target weights."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from linkcast.llm.mixing import MixtureLevel

# Unlisted sources default to the web domain.
DOMAIN_SOURCES = {
    "books": ("src10", "src11", "src12", "src13"),
    "news": ("src14", "src15", "src16", "src17"),
    "science": ("src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.55, "books": 0.2, "news": 0.15, "science": 0.1}
LANGUAGE_WEIGHTS = {"en": 0.46, "de": 0.18, "es": 0.18, "fr": 0.18}
OTHER_LANGUAGE_WEIGHT = 0.05


def domain() -> Column:
    """Map a document's ``source`` to its domain."""
    rules = (
        when(col("source").isin(*sources), name)
        for name, sources in DOMAIN_SOURCES.items()
    )
    return coalesce(*rules, lit("web"))


def build_mixture_levels() -> list[MixtureLevel]:
    """Build the mixture hierarchy: domain, then language, then equally weighted sources."""
    return [
        MixtureLevel(domain(), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]
