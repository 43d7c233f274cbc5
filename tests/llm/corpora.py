"""Helpers for building small test corpora. All words and languages are synthetic."""

import random

from candlewick.session import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "aa": "ka lo mi ta ru ne sho ki".split(),
    "bb": "bré teau ç oin lle ez qué un".split(),
    "cc": "да ко ли ст ов ра ны же".split(),
    "dd": "ka sch tz ung ei ne ber lo".split(),
}


def make_df(spark, rows, schema=DOCUMENTS_SCHEMA, partitions=3):
    return create_local_dataframe(spark, rows, schema).repartition(partitions)


def words(rng: random.Random, num_words: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(words(rng, num_words, language))


def with_conflicting_columns(df, *column_names):
    """Add columns whose names collide with an operator's internal column names."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in column_names))


def uses_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
