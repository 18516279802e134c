"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import functions as F

from cliptally.schemas import INT, LONG, TEXT, build_schema
from tests.support import make_dataframe

TEXT_SCHEMA = build_schema(doc_id=LONG, text=TEXT)
DOCUMENT_SCHEMA = build_schema(TEXT_SCHEMA, lang=TEXT, source=TEXT, n_chars=LONG)
LABEL_SCHEMA = build_schema(doc_id=LONG, label=INT)

SYLLABLES = "ba de ki lo mu na pe ri so tu va ze".split()


def generate_text(seed, num_words, syllables=SYLLABLES):
    """Generate `num_words` synthetic words deterministically from `seed`."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def long_text():
    """Return a multi-megabyte text that spans more than one processing chunk."""
    return " ".join([generate_text("long", 20_000)] * 20)


def edge_case_texts():
    """Return rows with null/empty/blank text, rare characters, null ids and duplicate rows/ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "One"),
        (9005, "Two WORDS É ß\x1c\x00 \U0001f600 <|endoftext|> é İ's"),
        (9006, generate_text("repeated", 30)),
        (9006, generate_text("repeated", 30)),
        (9006, generate_text("same id", 30)),
        (-9007, "12 345 !?"),
        (None, generate_text("no id", 30)),
        (None, None),
    ]


def texts(spark, rows):
    return make_dataframe(spark, rows, TEXT_SCHEMA)


def with_conflicting_columns(df, *extra_names):
    """Add columns that collide with operators' internal names, plus one that needs quoting."""
    common_names = ("key", "document", "row", "hash", "count", "label", "a.b `c`")
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in (*common_names, *extra_names))
    )
