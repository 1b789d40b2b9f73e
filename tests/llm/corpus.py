"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

from larder.workspace import create_small_dataframe

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\twords\n",
    "ÉCOLE İstanbul ΟΔΟΣ 漢字 🙂 no break line é \x00 \x1c",
    "same " * 300,
    "x" * 3_000,
]


def generate_prose(n_words, seed):
    """Generate sentences of pseudowords and stop words, in lines of about 30 words."""
    rng = random.Random(seed)
    syllables = "ba ken li mor nu ost pe qui ra sil to ver".split()
    parts = []
    for _ in range(n_words):
        pseudoword = "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        parts.append(
            rng.choice(["the", "of", "and"]) if rng.random() < 0.2 else pseudoword
        )
        parts.append(rng.choices([" ", ". ", ".\n"], [27, 2, 1])[0])
    return "".join(parts).rstrip()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text):
    return words((text or "").translate(_LOWER_CASE))


def make_documents_df(spark, texts):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_documents_df_with_ids(spark, list(enumerate(texts)))


def make_documents_df_with_ids(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id BIGINT, text STRING").coalesce(2)


def collect_records(df):
    return df.toArrow().to_pylist()


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in collect_records(df)}
