"""Synthetic texts and DataFrames for the corpus operator tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shoptrail.session import create_small_dataframe

# Syllables for each synthetic language.
SYLLABLES = {
    "kala": "ka la ma ta ni ko lu pa ki na".split(),
    "orbu": "or bu gro den urg bre od ugh dro eb".split(),
    "zhiv": "жи во ст ра не ду ло ми шк ер".split(),
}

ODD_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "123 456 !?",
    "İstanbul ΣΟΦΟΣ straße 東京は晴れ 👩‍👩‍👧 a\u0301 \x00 \x1c\x85\xa0\u2028end",
    "it's  they'RE   <s> </s> <|endoftext|> ▁marked ▁ \n\n  indented\n",
    "x" * 30_000,
    "ab " * 20_000,
]


def generate_words(seed: int, n_words: int, language: str = "kala") -> list[str]:
    """Generate reproducible random words in a synthetic language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def make_documents_df(spark, texts: Iterable[str | None]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with sequential ids starting at 0."""
    return create_small_dataframe(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and temporary columns."""
    column_names = (
        "SCORE predicted held_out label lang_pred n_tokens spans item_ids contaminated kept doc "
        "component host path rule shape key others rank _fields _doc _key _shape _leaf a.b `c`"
    )
    return df.select("*", *(lit("mine").alias(name) for name in column_names.split()))
