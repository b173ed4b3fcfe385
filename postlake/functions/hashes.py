"""Hash expressions for deterministic pseudo-random values and row fingerprints."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    lit,
    md5,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)

from postlake.schema import EXPORTED_POST_SCHEMA


def draw(seed: int, *columns: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1) determined only by the seed and column values.

    Uses the first 32 bits of the MD5 of ``seed:value:value``, so other tools can reproduce it.
    """
    digest = md5(concat_ws(":", lit(str(seed)), *columns))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") / 2**32


def post_fingerprint() -> Column:
    """Return a 32-byte SHA-256 hash of all exported fields of a post, for equality checks.

    Comparing hashes avoids shuffling titles and content. Null and empty values hash differently,
    and the hash is sensitive to case and array order.
    """
    return unhex(sha2(to_json(struct(*EXPORTED_POST_SCHEMA.names)), 256))
