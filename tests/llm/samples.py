"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import data_folder, make_df

# The extra columns deliberately collide with column names the operators use internally.
EDGE_CASE_SCHEMA = """doc_id long, text string, lang string, source string, n_chars long, block string, shard string,
    row string, count string, n_words string, kept string, fold string, digest string, words string"""


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random words. Texts from different seeds share no long word sequence."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_overlapping_texts(
    seed: int, n_texts: int, tokens: list[str], separators: list[str]
) -> dict[int, str]:
    """Generate texts with spans duplicated within and across documents, keyed by ids in random order."""
    rng, texts = random.Random(seed), [[]]
    for _ in range(n_texts):
        text = []
        for _ in range(rng.randrange(6)):
            source = rng.choice([text, *texts])
            start = rng.randrange(len(source) + 1)
            text += source[start : start + rng.randrange(40)] + rng.choices(
                tokens, k=rng.randrange(12)
            )
        texts.append(text)
    ids = rng.sample(range(-500, 500), len(texts))
    return {
        doc_id: "".join(token + rng.choice(separators) for token in text)
        for doc_id, text in zip(ids, texts)
    }


# Expected texts of `edge_case_documents` after null handling and deduplication by id.
EDGE_CASE_TEXTS = {
    -(2**63): random_text(1, 70),
    0: "",
    1: "",
    2: " \t\n\v\f\r ",
    3: "one",
    4: random_text(1, 70),
    5: "Été ÉTÉ \U0001f600 nul\x00byte <|endoftext|> a#b |\n\nline\nline\r\nline "
    + random_text(1, 55),
    6: random_text(2, 30_000) + "\n" + random_text(1, 60).replace(" ", "\t "),
    7: "again " * 300,
    8: "x" * 5000,
    9: random_text(3, 80),
    10: "zebra " + random_text(4, 60),
    2**63 - 1: "again " * 120,
}


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls in every column, empty and long texts, duplicate texts, rows and ids, and column collisions."""
    rows = [
        (doc_id, text, ["en", None][doc_id % 2], None, None, *"abcdefghi")
        for doc_id, text in EDGE_CASE_TEXTS.items()
    ]
    rows = [(0, None, *row[2:]) if row[0] == 0 else row for row in rows]
    duplicate_and_null_rows = [row for row in rows if row[0] == 9] + [
        (10, "aardvark"),
        (10, None),
        (None, "no id"),
        (None, None),
    ]
    return make_df(spark, EDGE_CASE_SCHEMA, rows + duplicate_and_null_rows)


def empty_documents(spark: SparkSession) -> DataFrame:
    return make_df(spark, EDGE_CASE_SCHEMA, [])


def make_documents(spark: SparkSession, texts: dict[int, str]) -> DataFrame:
    return make_df(
        spark,
        "doc_id long, text string, lang string",
        [(*row, "en") for row in texts.items()],
    )


def load_sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{data_folder(scale)}/{table}.parquet").to_pylist()


def load_sample_texts(scale: str = "sf0.001") -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or "" for row in load_sample_rows("documents", scale)
    }


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
