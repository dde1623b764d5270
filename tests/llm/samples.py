"""Small test corpora. All text is synthetic."""

import random

SCHEMA = "doc_id long, text string"

_SYLLABLES = [
    "ba",
    "ce",
    "dil",
    "fo",
    "gur",
    "ha",
    "ké",
    "lon",
    "mü",
    "nes",
    "pra",
    "sti",
    "vo",
]
_SHORT_WORDS = ["the", "of", "and", "to", "in", "is", "it", "a"]


def words(seed, count):
    """Generate ``count`` synthetic words deterministically from ``seed``."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_SHORT_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(count)
    ]


def generate_text(seed, count):
    return " ".join(words(seed, count)) + "."


def make_edge_case_rows():
    """Build rows covering nulls, empty text, duplicates, ID collisions and unusual characters."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (None, generate_text("no id", 70)),
        (None, generate_text("no id either", 70)),
        (None, None),
        (9004, generate_text("twice", 80)),
        (9004, generate_text("twice", 80)),
        (9005, generate_text("one id", 60)),
        (9005, generate_text("two texts", 60)),
        (-(2**63), "nul\x00byte  no-break em 梦の中 🙂🙂 é\x1c\x85"),
        (2**63 - 1, "word"),
    ]


def documents(spark, rows, num_partitions=3):
    return spark.createDataFrame(rows, SCHEMA).coalesce(num_partitions)


def to_sorted_tuples(rows):
    """Convert rows to tuples and sort them in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
