"""Helpers for building small test corpora. All text is synthetic, including the toxic and corrupted samples."""

import random
import re

from pyspark.sql import functions as F

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "en": ["th", "ing", "er", "an", "wh", "ly", "ou", "ea"],
    "de": ["sch", "ung", "ei", "ü", "keit", "pf", "ge", "ß"],
    "el": ["κα", "λη", "με", "ρα", "ος", "πο", "τι", "νε"],
}
# Column names the operators use internally, plus two that need special handling in expressions.
CONFLICTING_COLUMNS = (
    "score verdict label weight lot size key block part twins node root links leaf slice epoch domain uses n_words "
    "group row distance kept lines piece digest rank content metadata payload sha1 original coverage item_id a.b _"
).split()


def generate_text(seed, num_words, lang="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def mutate_text(text, num_changes, seed):
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_changes):
        words[position] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def document(doc_id, text, lang="en", source="web"):
    return (doc_id, text, lang, source, None if text is None else len(text))


def create_corpus(spark, rows):
    return spark.createDataFrame(list(rows), DOCUMENT_SCHEMA).coalesce(2)


def with_clashing_columns(rows):
    return rows.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in rows.columns
        ),
    )


def whitespace_tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_tokens(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


NULL_TEXT, EMPTY, BLANK, NO_LETTERS, LONG, REPEATED, NULL_FIELDS, ODD_SPACES = range(
    9001, 9009
)
EDGE_CASE_ROWS = [
    document(NULL_TEXT, None),
    document(EMPTY, ""),
    document(BLANK, " \t\r\n\x0b\x0c\n"),
    document(NO_LETTERS, "12 ... 34 ###"),
    document(LONG, generate_text("long", 30_000)),
    *[document(REPEATED, generate_text("repeated", 80))] * 2,
    document(NULL_FIELDS, generate_text("fields", 70), None, None),
    document(ODD_SPACES, "É é\x1cA a \U0001f600\x00 ZZ\x85zz\r\nZZ\x85zz\r\n"),
    document(None, generate_text("nameless", 60)),
]
