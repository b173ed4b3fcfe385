"""The graph analyses against brute force."""

import logging
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from postlake.graphs import communities, influence, like_core, networks, similarity
from postlake.queries import graphs
from tests.support import (
    assert_same_rows,
    read_dataset_rows,
    post,
    create_posts_df,
    collect_sorted_rows,
)


def count_like_edges(posts):
    return Counter(
        (liker, row["author_id"])
        for row in posts
        for liker in row["liker_ids"] or []
        if None not in (liker, row["author_id"]) and liker != row["author_id"]
    )


def page_rank(posts, iterations):
    likes, given = count_like_edges(posts), Counter()
    for (liker, _), count in likes.items():
        given[liker] += count
    users = {user for pair in likes for user in pair}
    scores = {user: 1 / len(users) for user in users}
    for _ in range(iterations):
        unclaimed = sum(scores[user] for user in users if user not in given)
        passed = {user: unclaimed / len(users) for user in users}
        for (liker, author), count in likes.items():
            passed[author] += scores[liker] * count / given[liker]
        scores = {user: 0.15 / len(users) + 0.85 * passed[user] for user in users}
    return scores.items()


def core(posts, min_partners):
    likes = count_like_edges(posts)
    partners = defaultdict(set)
    for liker, author in likes:
        if (author, liker) in likes:
            partners[author].add(liker)
    kept = set(partners)
    while dropped := {
        author for author in kept if len(partners[author] & kept) < min_partners
    }:
        kept -= dropped
    return [
        (author, len(partners[author] & kept), len(partners[author])) for author in kept
    ]


def make_mutual_like_posts(pairs):
    both_ways = [pair for a, b in pairs for pair in ((a, b), (b, a))]
    return [post(a, b, author_id=a, liker_ids=[b, b, a, None]) for a, b in both_ways]


def test_influence_is_page_rank(spark, data_dir):
    expected = page_rank(read_dataset_rows(data_dir, "posts"), iterations=20)
    assert_same_rows(graphs.user_influence_rank(spark, data_dir).collect(), expected)


def test_slicing_a_busy_liker_changes_no_score(spark):
    posts = [
        post(n, 1, author_id=n, liker_ids=[0, n // 2, 100 + n % 3]) for n in range(40)
    ]
    posts.append(post(0, 2, author_id=0, liker_ids=[7, 7, 39]))
    scores = influence.compute_influence_scores(
        create_posts_df(spark, posts), iterations=3, links_per_slice=4
    )
    assert_same_rows(scores.collect(), page_rank(posts, iterations=3))


def test_the_core_is_what_remains_of_peeling(spark, data_dir):
    expected = core(read_dataset_rows(data_dir, "posts"), min_partners=3)
    assert_same_rows(graphs.mutual_like_core(spark, data_dir).collect(), expected)


def test_a_long_tail_is_peeled_to_its_end(spark):
    posts = make_mutual_like_posts([(0, 2), *pairwise(range(14))])
    found = like_core.find_mutual_like_core(
        create_posts_df(spark, posts), min_partners=2
    )
    assert collect_sorted_rows(found) == [(0, 2, 2), (1, 2, 2), (2, 2, 3)]


def test_a_long_chain_and_a_busy_author_each_make_one_network(spark):
    chain = random.Random(1).sample(range(-100, 200), 300)
    posts = [
        post(blog, n, author_id=n)
        for n, pair in enumerate(pairwise(chain))
        for blog in pair
    ]
    posts += [post(blog, 1, author_id=-1) for blog in range(1000, 1300)]
    posts += [post(2000, 1), post(2001, 1)]
    assert collect_sorted_rows(
        networks.find_author_networks(create_posts_df(spark, posts))
    ) == [
        *((blog, -100, 300, 598) for blog in sorted(chain)),
        *((blog, 1000, 300, 300) for blog in range(1000, 1300)),
        (2000, 2000, 1, 1),
        (2001, 2001, 1, 1),
    ]


@pytest.mark.parametrize(
    ("min_jaccard", "min_shared"), [("1/5", 3), ("1/2", 1), ("1", 2)]
)
def test_no_similar_pair_is_missed(spark, min_jaccard, min_shared):
    rng = random.Random(2)
    threshold = Fraction(min_jaccard)
    weights = [1 / (1 + user) for user in range(60)]
    audiences = [
        set(rng.choices(range(60), weights, k=rng.choice([2, 4, 9, 40])))
        for _ in range(150)
    ]
    audiences += [{100, 101, 102}, set(range(100, 115)), set(range(100, 116))]
    expected = [
        (a, b, len(one & other), len(one & other) / len(one | other))
        for (a, one), (b, other) in combinations(enumerate(audiences), 2)
        if len(one & other) >= max(min_shared, threshold * len(one | other))
    ]
    posts = [
        post(blog, 1, liker_ids=[*users, None]) for blog, users in enumerate(audiences)
    ]
    found = similarity.find_similar_audiences(
        create_posts_df(spark, posts), threshold, min_shared, 7
    )
    assert expected
    assert_same_rows(found.collect(), expected)


@pytest.mark.parametrize(
    ("busy", "own", "blogs_per_own", "similar"),
    [(2, 1, 2, 500), (3, 9, 1, 0), (3, 9, 2, 500), (10, 40, 1, 0)],
)
def test_people_who_like_every_blog_form_no_pairs(
    spark, monkeypatch, busy, own, blogs_per_own, similar
):
    joined, join = [], similarity.join_in_tiles

    def counting(*arguments):
        joined.append(join(*arguments).count())
        return join(*arguments)

    def likers(blog):
        return [
            *range(-busy, 0),
            *(blog // blogs_per_own * own + n for n in range(own)),
        ]

    monkeypatch.setattr(similarity, "join_in_tiles", counting)
    posts = [post(blog, 1, liker_ids=likers(blog)) for blog in range(1000)]
    assert (
        similarity.find_similar_audiences(create_posts_df(spark, posts)).count()
        == similar
    )
    assert len(joined) == 2 and max(joined) <= 2 * 1000 * (busy + own)


def test_communities_are_sought_until_they_settle(spark, caplog):
    ring = [
        post(blog, 1, liker_ids=[(blog + n) % 40 for n in range(3)])
        for blog in range(40)
    ]

    def count(resolution):
        members = communities.assign_communities(
            create_posts_df(spark, ring), resolution
        )
        return members.select("community_id").distinct().count()

    with caplog.at_level(logging.INFO, communities.__name__):
        broad = count(resolution=1)
    *earlier, last = (record.args[0] - record.args[1] for record in caplog.records)
    assert last < communities.DEFAULT_TOLERANCE <= min(earlier)
    assert count(resolution=12) > broad


def test_planted_communities_are_found_despite_a_user_who_likes_everything(spark):
    rng = random.Random(4)

    def likers(blog):
        own = range(blog // 10 * 100, blog // 10 * 100 + 40)
        return [*rng.sample(own, 15), rng.randrange(4) * 100, -1]

    posts = [post(blog, 1, liker_ids=likers(blog)) for blog in range(40)] + [
        post(99, 1)
    ]
    members = communities.assign_communities(create_posts_df(spark, posts))
    blogs = collect_sorted_rows(
        members.filter("member_kind = 'blog'"), "member_id", "community_id"
    )
    assert blogs == [*((blog, blog // 10 * 10) for blog in range(40)), (99, 99)]


def test_everyone_has_one_community_and_true_link_counts(spark, data_dir, typical_dir):
    posts = read_dataset_rows(data_dir, "posts")
    members = graphs.reader_communities(spark, data_dir).collect()
    home = {(kind, member): community for kind, member, community, *_ in members}
    neighbours = defaultdict(set, {("blog", row["blog_id"]): set() for row in posts})
    for row in posts:
        for user in set(row["liker_ids"] or []) - {None}:
            neighbours["blog", row["blog_id"]].add(("user", user))
            neighbours["user", user].add(("blog", row["blog_id"]))
    expected = [
        (
            *member,
            home[member],
            len(linked),
            sum(home[other] == home[member] for other in linked),
        )
        for member, linked in neighbours.items()
    ]
    assert_same_rows(members, expected)
    if data_dir == typical_dir:
        assert sum(row.links_inside for row in members) > 0.6 * sum(
            row.links for row in members
        )
        assert max(Counter(home.values()).values()) < len(home) / 4
