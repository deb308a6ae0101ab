"""Helpers for generating synthetic test documents."""

import math
import random
import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import get_physical_plan

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = "ba de ki lo mu na pe ri so tu va ze".split()


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with three partitions from tuples of Python values."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(arrow_table, struct).repartition(3)


def prose(rng: random.Random, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate random pseudo-words grouped into sentences and paragraphs."""
    parts = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        + rng.choices([" ", ". ", ".\n"], [40, 3, 1])[0]
        for _ in range(num_words)
    )
    return "".join(parts).rstrip()


def write_edge_case_embeddings(spark: SparkSession, data_dir: Path) -> None:
    """Write embeddings with null labels, invalid vectors and few distinct values to force ties."""
    rng = random.Random(4)
    values = [-0.3, -0.001, 0.0, 0.25, 0.5]
    vectors = {vec_id: rng.choices(values, k=4) for vec_id in range(-200, 800)}
    vectors |= {100: None, 200: [0.5, None, 0.5, 0.5], 300: [0.0] * 4}
    vectors |= {1: [math.nan] * 4, 2: [0.5, 0.5, math.inf, 0.5]}
    rows = [
        (vec_id, vector, rng.choice([0, 0, 0, 1, 9, None]))
        for vec_id, vector in vectors.items()
    ]
    embeddings_df = table(spark, "vec_id long, embedding array<float>, label int", rows)
    embeddings_df.write.parquet(str(data_dir / "embeddings.parquet"))


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))
