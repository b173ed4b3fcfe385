"""Small datasets made up almost entirely of edge cases.

All data is synthetic, including the deliberately malformed JSON lines.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from postlake.schema import FEED_POST_SCHEMA, EXPORTED_POST_SCHEMA

_LINES_SCHEMA = pa.schema(
    {"line_id": pa.int64(), "file_name": pa.string(), "line": pa.string()}
)
SCHEMAS = {
    "posts": to_arrow_schema(EXPORTED_POST_SCHEMA),
    "post_feed": to_arrow_schema(FEED_POST_SCHEMA),
    "post_lines": _LINES_SCHEMA,
    "text_lines": _LINES_SCHEMA,
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "range_requests": pa.schema(
        {
            "request_id": pa.int64(),
            "lang": pa.string(),
            "date_from": pa.date32(),
            "date_to": pa.date32(),
        }
    ),
}

IDS = [*range(-3, 22), 2**40, 2**63 - 1, -(2**63)]
LANGS = ["en", "en", "en", "EN", "pt-br", "", None, "007", "a/b=c 'd' ${e}%"]
DATES = [
    None,
    "",
    "0000-00-00 00:00:00",
    "0000-01-01 00:00:00",
    "1500-03-01 12:00:00",
    "1969-12-31 23:59:59",
    "2010-01-01 00:00:00",
    "2010-01-30",
    "2010-02-30 10:00:00",
    "2010-12-31 23:59:59",
    "2011-01-01 00:00:00",
    "2011-12-14 23:59:59",
    "2011-12-15 00:00:00",
    "2012-01-31 00:00:00",
    "2012-01-31 23:59:59",
    "2012-01-31 24:00:00",
    "2012-02-01 00:00:00",
    "2012-03-11 02:30:00",
    "2012-03-11T02:30:00",
    "17/04/2014 21:05",
    "9999-12-31 23:59:59",
]
COMMENT_COUNTS = [
    None,
    "",
    "0",
    "3",
    " 7 ",
    "012",
    "-1",
    "+4",
    "1.0",
    "1,204",
    "n/a",
    "2147483648",
]
WORDS = [
    "a",
    "A.",
    "b,",
    "b,.",
    "B.,",
    "c...",
    ".",
    ",",
    "x\ty",
    "x y",
    "İz",
    "ΟΔΟΣ",
    "🙂",
    "ｚ",
]
WORDS += ["a|b", 'q"\\', "é", "é", "", "\n", "\r\n", "日本語"]

MALFORMED_LINES = [
    "",
    " \t",
    "{}",
    "null",
    "7",
    "[]",
    "not json",
    "{blog_id: 1}",
    "{'blog_id': 1, 'post_id': 900}",
    '[{"blog_id": 1, "post_id": 901}]',
    '{"blog_id": 1, "post_id": 902, "title": "cut of',
    '{"blog_id": 1, "post_id": 903}{"blog_id": 1, "post_id": 904}',
    '{"blog_id": 1, "post_id": 905}, {"blog_id": 1, "post_id": 906}',
    '{"blog_id": 1, "post_id": 907} trailing',
    '{"blog_id": "1", "post_id": 908, "lang": "en"}',
    '{"blog_id": 1, "post_id": 909, "like_count": 2147483648}',
    '{"blog_id": 1, "post_id": 909, "like_count": 2147483647, "comment_count": 5}',
    '{"blog_id": 1, "post_id": 910, "author_id": 1.0, "title": true}',
    '{"blog_id": 1, "post_id": 911, "liker_ids": "58", "lang": "de"}',
    '{"blog_id": 1, "post_id": 912, "liker_ids": [1, "2"], "commenter_ids": [null]}',
    '{"blog_id": 1, "post_id": 913, "liker_ids": null, "tags": [], "geo": {"lat": 1.5}}',
    '{"blog_id": 1, "post_id": null, "Post_Id": 914}',
    '  {"post_id" : 915 , "title" : "\\u00e9\\n\\"" , "blog_id" : 1}  ',
]


def generate_datasets(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all datasets. One hot key has a third of the posts, and many other keys repeat."""
    rng = random.Random(seed)
    posts = [_random_post(rng) for _ in range(160)]
    posts += [_random_post(rng) | {"blog_id": 1, "post_id": 1} for _ in range(40)] * 2
    texts = [_random_text(rng) for _ in range(60)]
    valid_lines = [
        json.dumps(_random_post(rng), ensure_ascii=rng.random() < 0.5)
        for _ in range(40)
    ]
    days = [
        None,
        date(1, 1, 1),
        date(2010, 1, 1),
        date(2011, 12, 15),
        date(2012, 1, 31),
    ]
    ranges = [
        (lang, start, end) for lang in {*LANGS, "xx"} for start in days for end in days
    ]
    return {
        "posts": posts,
        "post_feed": _random_feed(rng, posts),
        "post_lines": _make_line_records(
            valid_lines + MALFORMED_LINES + valid_lines[:3]
        ),
        "text_lines": _make_line_records(
            [line for text in texts for line in (text or "").splitlines()]
        ),
        "documents": [
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts * 2)
        ],
        "range_requests": [
            {"request_id": request_id, "lang": lang, "date_from": start, "date_to": end}
            for request_id, (lang, start, end) in enumerate(ranges)
        ],
    }


def write(directory: Path, datasets: dict[str, list[dict]]) -> str:
    """Write each dataset to the directory as Parquet. Omitted datasets are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(datasets.get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def _random_post(rng: random.Random) -> dict:
    return {
        "blog_id": rng.choice(IDS),
        "post_id": rng.randint(-5, 10),
        "lang": rng.choice(LANGS),
        "url": rng.choice([None, "", "blog.example/1"]),
        "date_gmt": rng.choice(DATES),
        "title": _random_text(rng),
        "content": _random_text(rng),
        "author": rng.choice([None, "", "Ann", "🙂", "ｚ"]),
        "author_login": rng.choice([None, "ann", "bo"]),
        "author_id": rng.choice([None, None, *IDS[::2]]),
        "liker_ids": _random_ids(rng),
        "like_count": rng.choice([None, 0, 1, 2, -3, 2**31 - 1]),
        "commenter_ids": _random_ids(rng),
        "comment_count": rng.choice(COMMENT_COUNTS),
    }


def _random_feed(rng: random.Random, posts: list[dict]) -> list[dict]:
    """Generate a feed whose timestamps tie, span a DST transition and ignore batch order."""
    feed = []
    for feed_id in rng.sample(range(-20, 200), 90):
        existing = rng.choice(posts)
        updated = _random_post(rng) | {
            "blog_id": existing["blog_id"],
            "post_id": existing["post_id"],
        }
        feed.append(
            rng.choice([existing, updated, _random_post(rng)])
            | {
                "feed_id": feed_id,
                "batch_no": rng.choice([-1, 2, 3, 70]),
                "exported_at": datetime(2020, 3, 7, 2, 45)
                + rng.randrange(6) * timedelta(hours=12),
            }
        )
    return [*feed, *feed[:10], feed[0] | {"feed_id": 500, "batch_no": 9}]


def _random_text(rng: random.Random) -> str | None:
    return rng.choice([None, *[" ".join(rng.choices(WORDS, k=rng.randrange(20)))] * 5])


def _random_ids(rng: random.Random) -> list | None:
    return rng.choice([None, *[rng.choices([None, *IDS], k=rng.randrange(6))] * 4])


def _make_line_records(lines: list[str]) -> list[dict]:
    return [
        {"line_id": 3 * index - 9, "file_name": f"file-{index // 25}", "line": line}
        for index, line in enumerate(lines)
    ]
