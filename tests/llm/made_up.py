"""Synthetic text and DataFrame generators for the tests."""

import random

from scrollgauge.sources.literals import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Synthetic languages, each defined as (syllables, stop words).
LANGUAGES = {
    "de": ("sch ung keit ber ach ein ü en er ge", "der die und das mit in"),
    "en": ("th ing ed ble sh wh ly en er tion", "the of and to with in"),
    "fr": ("eau ier aux é è oi que en ment tion", "le la et des pour en"),
}


def prose(words: int, seed: int, lang: str = "en") -> str:
    """Generate sentences in a synthetic language. Different seeds produce unrelated texts."""
    rng = random.Random(f"{lang}{seed}")
    syllables, stop_words = map(str.split, LANGUAGES[lang])
    tokens, at_sentence_boundary = [], True
    for _ in range(words):
        word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = rng.choice(stop_words) if rng.random() < 0.3 else word
        word = word.capitalize() if at_sentence_boundary else word
        at_sentence_boundary = rng.random() < 0.1
        tokens.append(word + "." * at_sentence_boundary)
    return " ".join(tokens)


def junk(words: int, seed: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or a single repeated word."""
    tokens = prose(words, seed).split()
    variants = (
        [f"{t.upper()}!!" for t in tokens],
        [f"{t}$$$" for t in tokens],
        tokens[:1] * words,
    )
    return " ".join(variants[seed % 3])


def make_near_duplicate(text: str, num_edits: int, seed: int) -> str:
    """Return a near-duplicate of ``text`` with ``num_edits`` words replaced."""
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.randrange(50)}"
    return " ".join(tokens)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "12 345 ?!",
    "a\x00b c\x1fd e",
    "漢字かな交じり文 😀 naïve",
    "It's <|endoftext|> we'll   see\n\n\n",
    "x" * 20_000,
    prose(30_000, seed=-1),
]


def make_edge_case_rows() -> list[tuple]:
    """Return rows with edge-case texts, nulls in every column, duplicate rows and duplicate IDs."""
    duplicate_row = (50, prose(80, 50), "en", "b")
    return [
        *((n, text, "en", "a") for n, text in enumerate(EDGE_CASE_TEXTS)),
        duplicate_row,
        duplicate_row,
        (51, prose(80, 51), None, None),
        (51, prose(80, 52, "fr"), "fr", "b"),
        (None, prose(80, 51), "en", None),
        (None, prose(80, 53, "de"), "de", "a"),
        (None, None, None, None),
    ]


def make_documents(spark, rows, partitions: int = 3):
    """Create a documents DataFrame from full rows or from texts, which get IDs starting at 0."""
    rows = [
        r if isinstance(r, tuple) else (n, r, "en", "a") for n, r in enumerate(rows)
    ]
    return create_df(spark, rows, DOCUMENT_SCHEMA).repartition(partitions)


# Names the operators use for output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """key score size copies target kept removed spans node row id data token_ids decoded
slot shard fingerprint first count a.b""".split()


def with_conflicting_columns(df):
    """Add a constant column for each name in ``CONFLICTING_COLUMNS``."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))
