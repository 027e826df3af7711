"""Small test corpora. All texts, addresses and credentials in these tests are synthetic."""

from random import Random

from tests.support import table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "\ufeff🎂 中文\u00a0É\x00 \x1c\x85 x\r\ny <|endoftext|> it's ▁",
    "x" * 20_000,
    " ".join(f"w{number % 9_973}" for number in range(60_000)),
]

# Intermediate and output column names, used to test for collisions with input columns.
CONFLICTING_COLUMNS = (
    "row text_key identity host host_key found kept score key part origin turn ticket slice place "
    "count size frequent of new_text n_words n_tokens start length position ids spans owner"
).split()


def documents(spark, texts, source="host"):
    """Build one document per text or ``(text, source)`` pair, with IDs starting at 0."""
    pairs = [text if isinstance(text, tuple) else (text, source) for text in texts]
    rows = [
        (doc_id, text, "en", host, text and len(text) or 0)
        for doc_id, (text, host) in enumerate(pairs)
    ]
    return table(spark, DOCUMENTS_SCHEMA, rows)


def edge_case_rows():
    """Return a row per edge-case text, a duplicate row, an ID with two texts and a text-only row."""
    rows = [
        (doc_id, text, "en", "host", 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    normal_text = random_text(1, 30)
    duplicate_row = (50, normal_text, "en", "host", len(normal_text))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (50, random_text(2, 30), "en", "x", 1),
        (None, normal_text, *[None] * 3),
    ]


def edge_case_documents(spark):
    """Build a DataFrame of ``edge_case_rows`` with all ``CONFLICTING_COLUMNS`` added."""
    extra_fields = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    return table(
        spark,
        f"{DOCUMENTS_SCHEMA}, {extra_fields}",
        [(*row, *CONFLICTING_COLUMNS) for row in edge_case_rows()],
    )


def words(seed, count, letters="abcdefghijklmnopqrstuvwxyz"):
    rng = Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(seed, count, **options):
    return " ".join(words(seed, count, **options))


def random_concatenations(fragments, count, max_fragments, seed=1):
    rng = Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]
