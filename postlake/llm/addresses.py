"""Extract the URL components used to group pages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract,
    rtrim,
    substring_index,
    when,
)

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?+(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
# Common second-level suffixes under country-code TLDs, as in example.co.uk.
_SECOND_LEVEL_PATTERN = r"\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}$"


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info, port or trailing dot; null if there is none."""
    return nullif(
        rtrim(regexp_extract(lower(url), _HOST_PATTERN, 1), lit(".")), lit("")
    )


def extract_domain(host: Column) -> Column:
    """The domain that somebody registered: example.org for blog.example.org."""
    three_labels, two_labels = (
        substring_index(host, ".", -n_labels) for n_labels in (3, 2)
    )
    return when(host.rlike(_SECOND_LEVEL_PATTERN), three_labels).otherwise(two_labels)


def extract_tld(host: Column) -> Column:
    """Return the top-level domain, e.g. org or fr; empty if the host has no dot."""
    return regexp_extract(host, r"\.([^.]*)$", 1)
