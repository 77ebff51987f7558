"""Small test corpora with edge-case rows. All text is synthetic."""

import random
import string

from tests.support.compare import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "row_no",
    "score",
    "leaks",
    "secrets",
    "candidates",
    "text_hash",
    "set_id",
    "class_id",
    "token_ids",
    "n_tokens",
    "n_words",
    "kept",
    "cell",
    "draw",
    "to",
    "label",
    "count",
    "_word",
    "_bits",
    "_row",
    "a.b",
)


def generate_words(seed, num_words):
    """Generate random words, so that texts from different seeds share no word sequences."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


LONG_TEXT = " ".join(generate_words("long", 60_000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "one"),
    (5, LONG_TEXT),
    (6, "x" * 50_000),
    (7, "the same row twice"),
    (7, "the same row twice"),
    (7, "another text under that id"),
    (None, "a row without an id"),
    (None, None),
    (-(2**63), "Ünï 🙂 日本語\u00a0nul\x00 İß"),
    (2**63 - 1, "the same row twice"),
]


def make_documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    rows = [
        (doc_id, text, None, (*source, None)[0], len(text or ""))
        for doc_id, text, *source in rows
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def make_numbered_documents(spark, texts):
    return make_documents(spark, enumerate(texts))


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
