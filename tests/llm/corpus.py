"""Small synthetic corpora, including the edge cases that every operator must handle."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal temporary columns.
CONFLICTING_COLUMNS = (
    "key",
    "found",
    "text_hash",
    "row",
    "place",
    "verdict",
    "start",
    "count",
    "root",
    "part",
    "odd.name",
)


def generate_text(
    seed: int, words: int, alphabet: str = "abcdefghiklmnoprstuéß"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(words)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(["x", "y"])
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Return documents with null, empty, long and non-BMP text, null, negative and duplicate IDs, and duplicate rows."""
    multiline_text = "\n".join(generate_text(seed, 9) for seed in range(900, 905))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\n\r "),
        (9003, "word"),
        (9004, multiline_text),
        (9004, multiline_text),
        (9005, generate_text(905, 30)),
        (9005, generate_text(906, 30)),
        (None, multiline_text),
        (None, None),
        (-3, "😀𝒜 漢字\x00 " * 12),
        (2**62, "😀𝒜 漢字\x00 " * 12),
        (9006, "\n".join(generate_text(seed, 40) for seed in range(1000, 1600))),
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], **extra_columns: pa.DataType
) -> DataFrame:
    """Build a documents DataFrame that also has `extra_columns` and `CONFLICTING_COLUMNS`."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), **extra_columns})
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    docs = spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_validated_rows(result: DataFrame, input_rows: list[tuple]) -> list[dict]:
    """Collect `result`, asserting that it has one row per input row and that the conflicting columns are unchanged."""
    rows = result.toArrow().to_pylist()
    assert sorted(str(row["doc_id"]) for row in rows) == sorted(
        str(row[0]) for row in input_rows
    )
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node_name in plan for node_name in ("EvalPython", "InPandas", "InArrow"))
