"""Small made-up texts with copies, odd rows and clashing columns for the operators' tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, key string, row string, kept int, ids int, band int, start int"
SYLLABLES = "an be co di él fu ga hö in ja ku lo mé no".split()


def low(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def prose(rng: random.Random, words: int) -> str:
    made = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)]
    return "".join(w + rng.choice([" ", " ", " ", ". ", ",\t", "\n"]) for w in made)


def texts(seed: int = 1) -> list[tuple[int | None, str | None]]:
    """Documents: fresh ones, exact and near copies, shared passages, very long and very short ones, nulls."""
    rng = random.Random(seed)
    fresh = [prose(rng, rng.choice([1, 2, 3, 9, 30, 80, 200])) for _ in range(40)]
    shared = prose(rng, 60)
    found = [*fresh, *rng.choices(fresh, k=10), "", None, " \n\t ", "\n\n", "a" * 700, "ab " * 400]
    for text in [f for f in fresh if len(f) > 300][:8]:
        words = text.split(" ")
        words[rng.randrange(len(words))] = "changed"
        found.append(" ".join(words))
    found += [f"{prose(rng, 15)}\n{shared}\n{prose(rng, 10)}" for _ in range(6)]
    found.append(" ".join(prose(rng, 300) for _ in range(12)))
    rng.shuffle(found)
    return list(enumerate(found, 3))


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    return spark.createDataFrame([(i, t, "x", "y", 1, 2, 3, 4) for i, t in rows], SCHEMA).repartition(3)


def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
