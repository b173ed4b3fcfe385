"""User-level aggregations. Authors, likers and commenters share the same user id space."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
    zeroifnull,
)

from postlake.functions.values import list_length, ids_or_empty
from postlake.operators.cleaning import cast_posts
from postlake.operators.joins import join_lookup
from postlake.operators.likes import get_author_ids
from postlake.schema import POST_KEY


def build_author_directory(posts: DataFrame) -> DataFrame:
    """Return each author's name and login from their latest post, with post and blog counts."""
    author_record = struct("published_at", *POST_KEY, "author", "author_login")
    return (
        cast_posts(posts)
        .filter(col("author_id").isNotNull())
        .groupBy("author_id", "blog_id")
        .agg(F.max(author_record).alias("latest"), count("*").alias("posts"))
        .groupBy("author_id")
        .agg(
            F.max("latest").alias("latest"),
            F.sum("posts").alias("posts"),
            count("*").alias("blogs"),
        )
        .select("author_id", "latest.author", "latest.author_login", "posts", "blogs")
    )


def build_user_profiles(posts: DataFrame) -> DataFrame:
    """Count posts written, likes given, posts commented on and likes received per user."""
    one = lit(1)
    authored_posts = posts.select(
        col("author_id").alias("user_id"),
        one.alias("posts_written"),
        list_length(col("liker_ids")).alias("likes_received"),
    )
    likes = posts.select(
        explode("liker_ids").alias("user_id"), one.alias("likes_given")
    )
    commented_posts = posts.select(
        explode(array_distinct("commenter_ids")).alias("user_id"),
        one.alias("posts_commented"),
    )
    metrics = ("posts_written", "likes_given", "posts_commented", "likes_received")
    return (
        authored_posts.unionByName(likes, allowMissingColumns=True)
        .unionByName(commented_posts, allowMissingColumns=True)
        .filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in metrics))
    )


def count_role_combinations(posts: DataFrame) -> DataFrame:
    """Count users for each combination of author, liker and commenter roles."""
    return (
        build_user_profiles(posts)
        .groupBy(
            (col("posts_written") > 0).alias("is_author"),
            (col("likes_given") > 0).alias("is_liker"),
            (col("posts_commented") > 0).alias("is_commenter"),
        )
        .agg(count("*").alias("users"))
        .withColumn(
            "user_share", col("users") / F.sum("users").over(Window.partitionBy())
        )
    )


def summarise_blog_audiences(posts: DataFrame) -> DataFrame:
    """Count each blog's likers and commenters, and its commenting, returning and non-author likers.

    A returning liker has liked at least two distinct posts on the blog. A post with no likers or
    commenters produces a row with a null user id, which keeps its blog in the result.
    """
    likers = ids_or_empty(col("liker_ids"))
    commenters = ids_or_empty(col("commenter_ids"))
    interaction = posexplode_outer(concat(likers, commenters)).alias(
        "position", "user_id"
    )
    interactions = posts.withColumn("likes", size(likers)).select(
        *POST_KEY, "likes", interaction
    )
    has_user_id = col("user_id").isNotNull()
    is_like = col("position") < col("likes")
    liked_post_id = when(has_user_id & is_like, col("post_id"))
    blog_users = interactions.groupBy("blog_id", "user_id").agg(
        bool_or(has_user_id & is_like).alias("liked"),
        bool_or(has_user_id & ~is_like).alias("commented"),
        (F.min(liked_post_id) < F.max(liked_post_id)).alias("returned"),
    )
    authors = get_author_ids(posts, "user_id").withColumn("wrote", lit(True))
    liked = col("liked")
    commented = col("commented")
    return (
        join_lookup(blog_users, authors, ["user_id"], "left")
        .groupBy("blog_id")
        .agg(
            count_if(liked).alias("likers"),
            count_if(commented).alias("commenters"),
            count_if(liked & commented).alias("likers_commenting"),
            count_if("returned").alias("returning_likers"),
            count_if(liked & col("wrote").isNull()).alias("non_author_likers"),
        )
    )
