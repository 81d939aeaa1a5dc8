"""Small synthetic corpora with edge cases for testing corpus operators."""

import re
from random import Random

# The extra column names deliberately collide with the operators' internal and output columns.
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, score string, count int, row string, key string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "One",
    "one",
    "ÉTÉ été 🙂\x00 a b",
    "x" * 3_000,
    "ho " * 400,
    "ho " * 90,
]


def generate_words(rng: Random, n_words: int, vocabulary: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = generate_words(
            rng, rng.randint(0, 2)
        )
    return words


def make_edge_case_rows(texts: list[str], seed: int = 0) -> list[tuple]:
    """Assign shuffled ids to the given and edge-case texts, then add a duplicate row, duplicate ids and a null id."""
    texts = [*texts, *EDGE_CASE_TEXTS]
    ids = Random(seed).sample([-(2**62), 2**62, *range(-5, len(texts) - 7)], len(texts))
    rows = list(zip(ids, texts))
    return [
        *rows,
        rows[0],
        (rows[1][0], "a rival text"),
        (rows[2][0], None),
        (None, texts[0]),
    ]


def documents(spark, rows: list[tuple]):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return spark.createDataFrame(
        [(*row, None, None)[:4] + ("mine", 1, "mine", "mine") for row in rows],
        DOCUMENTS_SCHEMA,
    )


def get_text_by_id(rows: list[tuple]) -> dict[int, str]:
    """Return the text that operators keep for each id after deduplication, in ascending id order."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None)
    )


def split_words(
    text: str, pattern: str = r"[^\x20\x09-\x0D]+", fold: bool = False
) -> list[str]:
    return re.findall(pattern, text.encode().lower().decode() if fold else text)


def runs(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def collect_by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
