"""Synthetic test data for the LLM tests: text in artificial languages and edge-case inputs."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

SYLLABLES = {
    "north": ["sk", "al", "vi", "ng", "tor", "ø", "hj", "um"],
    "south": ["ma", "lo", "que", "ñi", "za", "be", "rá", "os"],
    "east": ["ка", "ло", "ми", "ст", "ра", "до", "вы", "не"],
    "west": ["wy", "dd", "ff", "gw", "ch", "ŷ", "pp", "cy"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "12 345 +-*/ !!!",
    "no\xa0break space\x85and\x1c\x00control characters in it",
    "ÉCOLE école İstanbul ǅ 漢字かな 😀😀 é \U00020000",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    "it's they'll  we've   spaced   \n\n  out ",
    "a b c a b c a b d",
    "x" * 70_000,
    "7" * 20_000,
    " ".join(f"w{n * n % 9973}" for n in range(150_000)),
]


def words(draw: random.Random, n: int, language: str = "north") -> list[str]:
    return [
        "".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 4)))
        for _ in range(n)
    ]


def prose(draw: random.Random, n_words: int, language: str = "north") -> str:
    sentences = (
        words(draw, min(10, n_words - start), language)
        for start in range(0, n_words, 10)
    )
    return "".join(
        " ".join(sentence).capitalize() + draw.choice([". ", ". ", ".\n"])
        for sentence in sentences
    ).strip()


def junk(draw: random.Random, n_words: int) -> str:
    add_noise = draw.choice(
        [
            lambda word: f"{word.upper()}!!",
            lambda word: f"{word}###",
            lambda word: f"{word} |",
        ]
    )
    return " ".join(map(add_noise, words(draw, n_words)))


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its doc_id."""
    return create_df(
        spark, "doc_id long, text string", list(enumerate(texts))
    ).repartition(2)
