"""The data mixture recipe shared by the named query and the pipeline."""

from lossbook.llm.mixing import MixtureRecipe

# Source numbers for each domain. Unlisted sources map to the "other" domain.
_SOURCES_BY_DOMAIN = {
    "web": range(0, 8),
    "books": range(8, 13),
    "news": range(13, 18),
    "encyclopedias": range(18, 20),
}

STANDARD_RECIPE = MixtureRecipe(
    corpus_share=0.8,
    domains={
        f"src{number}": domain
        for domain, numbers in _SOURCES_BY_DOMAIN.items()
        for number in numbers
    },
    domain_weights={
        "web": 40,
        "books": 25,
        "news": 15,
        "encyclopedias": 15,
        "other": 5,
    },
    language_weights={"en": 55, "de": 15, "fr": 15, "es": 15},
    max_epochs=2,
)
