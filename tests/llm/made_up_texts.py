"""Synthetic test data: random text, near-duplicates and edge-case rows."""

import random

SYLLABLES = (
    "ba",
    "ke",
    "li",
    "mo",
    "nu",
    "ra",
    "se",
    "ti",
    "vo",
    "zé",
    "ña",
    "por",
    "den",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "x",
    "ÀÉ 漢字 😀 a b\x00c\x1cd\x85e",
    "a" * 3000,
    "ab " * 900,
]

# Covers a null id, duplicate ids with identical text, duplicate ids with different text, and a negative id.
EDGE_CASE_ID_ROWS = [
    (None, "no id"),
    (900, "twice"),
    (900, "twice"),
    (901, None),
    (901, "lesser"),
    (901, "more"),
    (-5, "low"),
]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word insertions, deletions or substitutions to the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        idx = rng.randrange(len(words))
        words[idx : idx + 1] = rng.choice(
            [[], [generate_text(rng, 1)], [words[idx], generate_text(rng, 1)]]
        )
    return " ".join(words)


def deduplicate_by_id(rows) -> dict[int, str]:
    """Return the max text for each non-null id, sorted by id, as the document comparison operators deduplicate it."""
    texts = {}
    for doc_id, text in (
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ):
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "")
    return dict(sorted(texts.items()))


def collect_by_id(df, *columns: str) -> dict[int, tuple]:
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that ids are unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def inject_toxic_words(rng: random.Random, text: str) -> str:
    """Replace four random words with placeholders for toxic language."""
    words = text.split(" ")
    for idx in rng.sample(range(len(words)), 4):
        words[idx] = rng.choice(("Grumbug", "snorfwit", "blatherskunk!", "QUAGFUZZ"))
    return " ".join(words)
