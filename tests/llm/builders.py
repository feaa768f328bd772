"""Builders for small test corpora. All text is synthetic."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that collide with the operators' internal columns, plus some that need quoting.
CLASHING_COLUMNS = (
    *"row_key document kept size draw plan nearest utf8 node component chunk score spans features path value".split(),
    *(
        "start",
        "copies",
        "epochs",
        "vector",
        "row",
        "segment",
        "position",
        "n_tokens",
        "Plan_",
        "a.b",
        "c`d",
    ),
)


def documents_df(spark, *rows: tuple):
    """Build a documents DataFrame from tuples of id, text and optionally language and source."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
        )
    )


def documents_from_texts(spark, texts):
    return documents_df(spark, *enumerate(texts))


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'theirs' AS `{name.replace('`', '``')}`" for name in CLASHING_COLUMNS)
    )


def random_words(
    rng: random.Random,
    count: int,
    syllables: str = "an ber ci do el fa gu hi jo ka lu me",
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_prose(rng: random.Random, num_sentences: int, **options) -> str:
    sentences = (
        " ".join(random_words(rng, rng.randint(4, 14), **options))
        for _ in range(num_sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)
