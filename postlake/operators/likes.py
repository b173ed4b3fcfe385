"""Analysis of likes and likers.

Each element of ``liker_ids`` counts as one like; ``like_count`` is ignored. An author is a user
who wrote any post, not necessarily the liked one. A like with a null id counts as non-author.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from postlake.functions.values import list_length, ids_or_empty, percentage
from postlake.operators.cleaning import cast_posts
from postlake.operators.grouping import top_n_per_group
from postlake.operators.joins import join_lookup
from postlake.schema import POST_KEY


def get_author_ids(posts: DataFrame, output_col: str = "author_id") -> DataFrame:
    """Return the distinct non-null author ids in ``output_col``."""
    return posts.select(col("author_id").alias(output_col)).dropna().distinct()


def liked_posts(posts: DataFrame) -> DataFrame:
    """Return posts with a non-null ``liker_ids`` array, even if it is empty."""
    return posts.filter(col("liker_ids").isNotNull())


def explode_likes(posts: DataFrame) -> DataFrame:
    """Return one row per like: post key, author, 1-based array index ``place`` and ``liker_id``."""
    like = posexplode("liker_ids").alias("place", "liker_id")
    return posts.select(*POST_KEY, "author_id", like).withColumn(
        "place", col("place") + 1
    )


def likes_with_authorship(posts: DataFrame) -> DataFrame:
    """Return the ``explode_likes`` rows with a ``liker_is_author`` flag."""
    authors = get_author_ids(posts, "liker_id").withColumn("liker_is_author", lit(True))
    flagged = join_lookup(explode_likes(posts), authors, ["liker_id"], "left")
    return flagged.fillna({"liker_is_author": False}).select(
        *POST_KEY, "author_id", "place", "liker_id", "liker_is_author"
    )


def likes_by_non_authors(posts: DataFrame) -> DataFrame:
    """Return the ``explode_likes`` rows whose liker is not an author."""
    likes = explode_likes(posts)
    unmatched = join_lookup(
        likes, get_author_ids(posts, "liker_id"), ["liker_id"], "left_anti"
    )
    return unmatched.select(*likes.columns)


def aggregate_user_likes(posts: DataFrame) -> DataFrame:
    """Return ``likes`` given and ``is_author`` per ``user_id``; null ids are grouped into one row.

    Each post's author is prepended to its liker array, so a single scan and aggregation replace
    a join.
    """
    user_ids = concat(array("author_id"), ids_or_empty(col("liker_ids")))
    is_author = (col("position") == 0) & col("user_id").isNotNull()
    return (
        posts.select(posexplode(user_ids).alias("position", "user_id"))
        .groupBy("user_id")
        .agg(
            count_if(col("position") > 0).alias("likes"),
            bool_or(is_author).alias("is_author"),
        )
    )


def compute_like_totals(user_likes: DataFrame) -> DataFrame:
    """Sum ``aggregate_user_likes`` output into one row: ``(likes, non_author_likes, ratio)``."""
    return user_likes.agg(
        zeroifnull(F.sum("likes")).alias("likes"),
        zeroifnull(F.sum(when(~col("is_author"), col("likes")))).alias(
            "non_author_likes"
        ),
    ).withColumn("ratio", try_divide("non_author_likes", "likes"))


def compute_non_author_share(posts: DataFrame) -> DataFrame:
    """Return the share of likes from non-authors as ``ratio`` and ``pct``."""
    pct = percentage(col("non_author_likes"), col("likes"))
    return compute_like_totals(aggregate_user_likes(posts)).withColumn(
        "pct", pct.cast("double")
    )


def find_non_author_likers(posts: DataFrame) -> DataFrame:
    """Return non-author likers with counts of their likes and of distinct posts and blogs liked."""
    return (
        explode_likes(posts)
        .filter(col("liker_id").isNotNull())
        .groupBy("liker_id", "blog_id")
        .agg(count("*").alias("likes"), count_distinct("post_id").alias("posts_liked"))
        .groupBy("liker_id")
        .agg(
            F.sum("likes").alias("likes"),
            F.sum("posts_liked").alias("posts_liked"),
            count("*").alias("blogs_liked"),
        )
        .join(get_author_ids(posts, "liker_id"), "liker_id", "left_anti")
    )


def count_likes_by_source(posts: DataFrame) -> DataFrame:
    """Count likes per year by the liker's relationship to the post.

    ``source`` is 'self' for the post's own author, 'same_blog' for another author on the same blog,
    'other_author' for an author on a different blog, and 'non_author' otherwise. Likes are
    pre-aggregated before each join, so each join key has at most a few rows per year.
    """
    source = col("source")
    likes = F.sum("likes").alias("likes")
    authors = (
        posts.select("blog_id", col("author_id").alias("liker_id")).dropna().distinct()
    )

    def tag_source(counts: DataFrame, users: DataFrame, label: str) -> DataFrame:
        joined = counts.join(
            users.withColumn("label", lit(label)), users.columns, "left"
        )
        return joined.withColumn("source", coalesce(source, "label"))

    by_blog = (
        cast_posts(posts)
        .select("blog_id", "author_id", "year", explode("liker_ids").alias("liker_id"))
        .withColumn("source", when(col("liker_id") == col("author_id"), "self"))
        .groupBy("blog_id", "liker_id", "year", "source")
        .agg(count("*").alias("likes"))
    )
    by_liker = (
        tag_source(by_blog, authors, "same_blog")
        .groupBy("liker_id", "year", "source")
        .agg(likes)
    )
    return (
        tag_source(by_liker, get_author_ids(posts, "liker_id"), "other_author")
        .groupBy("year", coalesce(source, lit("non_author")).alias("source"))
        .agg(likes)
        .withColumn(
            "share", col("likes") / F.sum("likes").over(Window.partitionBy("year"))
        )
    )


def get_like_edges(posts: DataFrame) -> DataFrame:
    """Return one ``(liker_id, author_id)`` edge per like, excluding self-likes and null ids."""
    likes = explode_likes(posts).select("liker_id", "author_id")
    return likes.filter(col("liker_id") != col("author_id"))


def find_mutual_likes(posts: DataFrame) -> DataFrame:
    """Find pairs of authors who like each other's posts, with the like count in each direction.

    Both directions share the same grouping key, which avoids a self-join.
    """
    a_to_b = col("liker_id") < col("author_id")
    return (
        get_like_edges(posts)
        .groupBy(
            least("liker_id", "author_id").alias("author_a"),
            greatest("liker_id", "author_id").alias("author_b"),
        )
        .agg(
            count_if(a_to_b).alias("likes_a_to_b"),
            count_if(~a_to_b).alias("likes_b_to_a"),
        )
        .filter((col("likes_a_to_b") > 0) & (col("likes_b_to_a") > 0))
    )


def rank_posts_by_likes(posts: DataFrame, limit: int = 3) -> DataFrame:
    """Return each blog's top ``limit`` liked posts, with their share of the blog's likes."""
    like_counts = posts.select(
        *POST_KEY, list_length(col("liker_ids")).alias("likes")
    ).filter(col("likes") > 0)
    blog_totals = like_counts.groupBy("blog_id").agg(F.sum("likes").alias("total"))
    top_posts = top_n_per_group(
        like_counts, ["blog_id"], [desc("likes"), "post_id"], limit
    )
    return top_posts.join(blog_totals, "blog_id").select(
        "blog_id",
        "place",
        "post_id",
        "likes",
        (col("likes") / col("total")).alias("share"),
    )


def get_blog_likers(posts: DataFrame) -> DataFrame:
    """Return distinct ``(blog_id, user_id)`` pairs where the user liked a post on the blog."""
    return (
        posts.select("blog_id", explode("liker_ids").alias("user_id"))
        .dropna()
        .distinct()
    )
