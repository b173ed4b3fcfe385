"""Small test corpora. All texts, pages and URLs are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from postlake.sources.datasets import create_literal_df

_SYLLABLES = {
    "en": "th er on an ing ed ly wh ea sh ould igh",
    "de": "sch ein ung keit ch ü ver ge tz pf ä zu",
    "fr": "eau ou ai é è que ment oi eux ç elle ier",
}
_COLUMNS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}
# Names that the operators use for their intermediate and output columns.
_CONFLICTING_COLUMNS = """
    band block component component_id content count declared digest file home host key kept lane
    member n_bytes n_shingles n_tokens n_words payload piece place pool row score size slice slot
    start tie tokens value
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO",
    "one two",
    "ÉCOLE école x y \x1c \x85 \x00 😀 𐀀 ﬁ",
    "a <|endoftext|> b<|endoftext|><|endoftext <s> </s> ▁x",
    "it's we'll 'tis x'S '' 're 12 3.5e7 #*$%&|<>",
    "line\n\nline\n line\nline\r\n \n \nline",
    "la " * 70,
    "a b c d e " * 30,
]


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate pseudo-words from syllables typical of the language."""
    syllables = _SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_rows(rng: random.Random) -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case texts, a very long text, duplicates and null IDs."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(rng, 60_000), generate_text(rng, 80)],
            start=-3,
        )
    )
    return [
        *rows,
        rows[-1],
        rows[-1],
        rows[0],
        (None, generate_text(rng, 60)),
        (None, None),
    ]


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        create_literal_df(spark, list(rows), "doc_id long, text string")
    )


def make_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    schema = "page_id long, url string, html string"
    return with_conflicting_columns(create_literal_df(spark, list(rows), schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [name for name in _CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(names, lit("extra")))


def make_edge_case_datasets() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    texts = [
        (generate_text(rng, 120, lang), lang) for lang in _SYLLABLES for _ in range(8)
    ]
    base_text = texts[0][0]
    texts += [
        (base_text, None),
        (base_text.upper(), ""),
        (edited(rng, base_text, 1), "EN"),
    ]
    texts += [
        (generate_text(rng, 12_000), "en"),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    htmls = [
        None,
        "",
        "<p>é 😀",
        "<p>é 😀",
        "plain",
        "\r\n\r\nWARC/1.1\r\n",
        f"<p>{texts[-13][0]}",
    ]
    urls = [None, "", "http://a.example.org/x y\r\n", "nonsense"]
    vectors = [[rng.choice([-1, 0, 0.01, 0.5]) for _ in range(3)] for _ in range(70)]
    vectors[20:25] = [
        None,
        [1, None, 1],
        [float("nan"), 0, 0],
        [float("-inf"), 0, 0],
        [0, 0, 0],
    ]
    return {
        "documents": [
            (
                n - 2,
                text,
                lang,
                [None, "a", "b"][n % 3],
                None if text is None else len(text),
            )
            for n, (text, lang) in enumerate(texts)
        ],
        "pages": [(5 - n, urls[n % 4], html) for n, html in enumerate(htmls)],
        "embeddings": list(enumerate(vectors, start=-20)),
    }


def write(directory: Path, datasets: dict[str, list[tuple]]) -> str:
    """Write all three datasets as Parquet. Omitted datasets are written empty."""
    for name, columns in _COLUMNS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in datasets.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            directory / f"{name}.parquet",
        )
    return str(directory)
