"""Coarse keyword-based topic assignment for corpora without topic labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_max, lit, lower, struct, transform

DEFAULT_TOPIC = "general"

# Lowercase keywords and phrases that indicate each topic.
TOPIC_KEYWORDS = {
    "legal": ("license", "copyright", "rights reserved"),
    "technical": ("password", "token", "function", "server"),
    "contact": ("@", "phone", "address"),
}


def topic(
    text: Column, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the topic with the most keywords found anywhere in the text.

    Ties go to the first topic listed. Returns `DEFAULT_TOPIC` if no keyword matches.
    """

    def select_best_topic(lowercase_text: Column) -> Column:
        match_counts = [(DEFAULT_TOPIC, lit(0))] + [
            (
                name,
                sum(lowercase_text.contains(phrase).cast("int") for phrase in phrases),
            )
            for name, phrases in keywords.items()
        ]
        candidates = [
            struct(
                count.alias("cues"), lit(-index).alias("order"), lit(name).alias("name")
            )
            for index, (name, count) in enumerate(match_counts)
        ]
        return array_max(array(*candidates))["name"]

    # Bind the text as a lambda argument so it is lowercased once rather than once per keyword.
    return transform(array(lower(text)), select_best_topic)[0]
