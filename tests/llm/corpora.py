"""Small test corpora. All texts are synthetic, including the malformed ones."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "a",
    "a ",
    " a  b   c\n\n d \n",
    "it's I'll we've 'tis O'Neil's don't'",
    "Größe naïve ÀÉÎ αβγ привет мир 你好，世界 🙂🙃 é",
    "no\N{NO-BREAK SPACE} break\N{IDEOGRAPHIC SPACE} wide\x85 next\x1c file \x1f  unit",
    "12345 67.8 ½ ①② ٣٤٥ x²",
    "before <|endoftext|> after<|endoftext|><|endoftext|> <s> </s> <unk>",
    "zero\x00byte \x00\x00 \x7f \N{REPLACEMENT CHARACTER} \N{LOWER ONE EIGHTH BLOCK} x",
    "!!! ### $$$ ... --- (a) [b] <c>|d&e",
    "x" * 3000,
    " " * 700 + "end",
    "ab " * 900,
]

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_NAMES = (
    "__row __id __digest __range anchor block bytes count first ids log_ratios node outcome "
    "rare_ids result root segments spans start weight word words a.b"
).split()


def random_text(seed, n_words, vocabulary=3000):
    """Generate random text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def replace_random_words(text, seed, n_edits):
    """Return the text with up to ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows():
    """Return rows with edge-case texts, a very long text, duplicate texts/rows/IDs and NULL IDs."""
    text = random_text(1, 120)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                text,
                text,
                replace_random_words(text, 2, 1),
                random_text(3, 30_000),
            ]
        )
    )
    rows += [(100, random_text(4, 80))] * 2
    return [
        *rows,
        (101, random_text(5, 40)),
        (101, random_text(6, 40)),
        (None, text),
        (None, None),
    ]


def make_corpus(spark, rows, *extra_columns):
    """Create a three-partition DataFrame with ``doc_id``, ``text`` and extra string columns."""
    string_fields = dict.fromkeys(["text", *extra_columns], pa.string())
    schema = pa.schema({"doc_id": pa.int64(), **string_fields})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(docs):
    """Add the conflicting columns, each set to its own name, and a non-comparable map column."""
    literal_columns = {name: F.lit(name) for name in CONFLICTING_NAMES}
    return docs.withColumns(
        {**literal_columns, "tags": F.create_map(F.lit("k"), F.lit(1))}
    )


def assert_conflicting_columns_preserved(rows):
    """Assert that collected rows retain the values added by ``with_conflicting_columns``."""
    assert rows
    for row in rows:
        assert [
            row[name] for name in CONFLICTING_NAMES
        ] == CONFLICTING_NAMES and row.tags == {"k": 1}
