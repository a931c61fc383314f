"""Generate small test corpora. All words, insults and notices are synthetic."""

import random
from functools import cache

import pyarrow as pa
from tokenizers import Tokenizer

from tillstream.llm.queries import resolve_tokenizer_path

SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "pe", "du", "é", "ßa"]
INSULTS = ["grobnik", "snarfle", "dunderhog", "blathermop"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "It's  two\n\nlines,\tisn't it?  ",
    "a\n\n<|endoftext|> b<|startoftext|>c <|endoftext",
    "ΟΔΟΣ İ. e\u0301, \xa0 \u2003x\u3000 中文。\U0001f642 \u0301 <\u0338 \x00\x1c \x85 12345",
    "x" * 3000,
]


def prose(seed, n_words):
    """Generate sentences of synthetic words, where shorter words recur more often."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def junk(seed, n_words):
    words = prose(seed, n_words).split()
    return [
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[:6] for _ in range(n_words // 6)),
    ][seed % 3]


def insulting(seed, n_words):
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for insult in rng.sample(INSULTS, 3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_edge_case_rows():
    """Return rows with unusual, very long and duplicate texts, a duplicate row and a null id."""
    texts = [*EDGE_CASE_TEXTS, prose(1, 60_000), prose(2, 40), prose(2, 40)]
    return [
        *enumerate(texts, -2),
        (50, prose(3, 30)),
        (50, prose(3, 30)),
        (None, prose(4, 30)),
    ]


def documents(spark, rows, *extra_columns, partitions=3):
    """Build a ``(doc_id, text)`` DataFrame with extra dummy columns to test name collisions."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array(["in the way"] * len(rows), pa.string())
            for name in extra_columns
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def encode_with_library(name, text):
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def library_tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))
