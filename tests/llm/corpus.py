"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from foliowalk.storage.workspace import literal_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Covers blanks, control bytes, Unicode whitespace, combining marks, and characters of every UTF-8 byte length.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "\n\nx\n\nx\n",
    "12345 ... !!!",
    "nul\x00byte \x00\x00 and\x1cfile\x85separators",
    "no break em　wide  line",
    "é ́ İSTANBUL ΟΔΟΣ Straße ﬁn",
    "漢字 かな 한글 🙂🙂 𝔘𝔫𝔦 \U0010fffd",
    "it's I'LL we'Ve ''s '",
    "  two  spaces ▁ and▁marks   ",
]


def prose(seed, n_words, syllables=("ba", "ko", "ti", "mu", "re", "san", "lo", "vé")):
    """Generate text from random pseudo-words, with punctuation and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def texts_table(spark, rows):
    """Create a multi-partition DataFrame from ``doc_id, text`` rows."""
    return literal_table(spark, rows, "doc_id bigint, text string").repartition(3)


def with_clashing_columns(df, *names):
    """Add columns whose names collide with an operator's internal columns, and one whose name needs quoting."""
    return df.withColumns(
        {name: lit(f"my {name}") for name in (*names, "_0", "row", "key", "a.b c")}
    )


def assert_columns_preserved(df, *names):
    """Assert that the columns added by :func:`with_clashing_columns` are unchanged."""
    rows = df.collect()
    assert rows and all(
        row[name] == f"my {name}"
        for row in rows
        for name in (*names, "_0", "row", "key", "a.b c")
    )


def read_rows(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def random_texts(n_texts):
    """Generate short fuzz-test strings from the characters in ``EDGE_CASE_TEXTS`` and a broad Unicode range."""
    rng = random.Random(0)
    edge_case_chars = "".join(filter(None, EDGE_CASE_TEXTS))
    unicode_chars = [
        chr(code_point) for code_point in (*range(0xD800), *range(0xE000, 0x20000))
    ]
    alphabets = edge_case_chars, edge_case_chars, unicode_chars
    return [
        "".join(rng.choice(rng.choice(alphabets)) for _ in range(25))
        for _ in range(n_texts)
    ]
