"""From raw documents to a training mix, stage by stage.

Each stage gets the documents that the one before it kept, and its result is
written as Parquet before the next begins, so a lost executor costs no more
than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlens.config import run_folder
from moodlens.llm.mixing import mix_sources
from moodlens.llm.phrase_index import drop_contaminated
from moodlens.llm.quality import keep_good
from moodlens.llm.secret_scan import mask_secrets
from moodlens.llm.similar import keep_one_of_similar
from moodlens.sources.tables import table_path

STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of ``documents``: whole rows, repeated as the mix takes them."""
    folder = run_folder(spark, "pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
