"""Deterministic holdout splits for model evaluation."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod

# Posts and user-blog links are split into this many folds, one of which is held out.
HOLDOUT_FOLDS = 5


def is_held_out_post() -> Column:
    """True for a fifth of the posts. Splitting by id keeps duplicates of a post in the same fold."""
    return _fold_index("post_id") == 0


def is_held_out_link() -> Column:
    """True for a fifth of each user's blogs, which is also a fifth of each blog's users."""
    return _fold_index("user_id") == _fold_index("blog_id")


def _fold_index(id_column: str) -> Column:
    return pmod(id_column, lit(HOLDOUT_FOLDS))
