"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

# Output and intermediate column names used by the operators.
COLLIDING_COLUMNS = (
    "score lang_pred n_words n_hit words start end id variant removed item_id item_ids text_hash "
    "digest node count key toxic spans kept bits length offset host verdict trust _work0 _row0"
).split()


def random_words(seed, length, syllables="ka lo mi nu pe ra si to vu we xa yo".split()):
    """Return a list of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)]


def edge_case_rows():
    """Return rows with null, empty, blank, very long and duplicate texts, and null or extreme IDs."""
    duplicate_text = " ".join(random_words("repeated", 60))
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f "),
        (903, "one"),
        (904, "ONE\n"),
        (905, "Émile\u00a0Ça 🚀\x00 \u2028 日本語"),
        (906, " ".join(random_words("long", 120_000))),
        (907, "x" * 600_000),
        (908, duplicate_text),
        (908, duplicate_text),
        (None, duplicate_text),
        (None, None),
        (-1, " ".join(random_words("negative", 70))),
        (2**63 - 2, "12 345 !!"),
    ]


def documents(spark, rows, clashing=True):
    """Build a three-partition (doc_id, text) DataFrame, adding colliding columns by default."""
    ids, texts = ([row[i] for row in rows] for i in (0, 1))
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    for name in [*COLLIDING_COLUMNS, "odd.name"] if clashing else []:
        columns[name] = pa.array(["extra"] * len(rows), pa.string())
    return spark.createDataFrame(pa.table(columns)).repartition(3)
