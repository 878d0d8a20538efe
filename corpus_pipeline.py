"""Build training sequences from raw documents: toxicity filter, quality filter, near-deduplication, packing.

Each stage reads the full output of the previous one. All stages but the last only filter rows.
Intermediate results are checkpointed as Parquet under `spark.checkpoint.dir`, so losing an executor
reruns only that executor's tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.near_duplicates import drop_near_duplicates
from kindred.llm.packing import pack_documents
from kindred.llm.quality import drop_low_quality
from kindred.llm.queries import END_ID, table, tokenizer_path, toxicity_model
from kindred.llm.sketches import Resemblance
from kindred.llm.toxicity import drop_toxic
from kindred.plans.scratch import iterate


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the `labels` table. No-op without labels.

    Null or empty text scores the model's bias, and long text is not truncated. Duplicate rows are kept or
    dropped together. Ids may be null, any extra columns pass through, and empty input gives empty output.
    """
    return drop_toxic(docs, toxicity_model(spark, docs, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, very short and repetitive texts, and outliers within each language and source.

    Long text is not truncated, and a null language or source forms its own group. Duplicate rows are kept or
    dropped together. Ids may be null, any extra columns pass through, and empty input gives empty output.
    """
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and deduplicate rows with the same id and text.

    Null and empty texts never match, and long text is not truncated. A row with a null id is kept only if
    none of its duplicates has an id. Any extra columns pass through, and empty input gives empty output.
    """
    return drop_near_duplicates(docs, Resemblance(shingle_words=5, threshold=0.8))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and their position in a sequence.

    Null or empty text yields only the end token, and long text is split into chunks. Every row is packed,
    including duplicates and rows with null ids. Extra columns are ignored, and empty input gives empty output.
    """
    return pack_documents(docs, tokenizer_path(), END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents` in `sf_dir`. Each stage's input is freed once its output is written."""
    stages = (stage for _, stage in STAGES)

    def run_next_stage(docs: DataFrame) -> DataFrame | None:
        stage = next(stages, None)
        return stage(spark, docs, sf_dir) if stage else None

    return iterate(run_next_stage(table(spark, sf_dir, "documents")), run_next_stage)
