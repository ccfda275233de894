"""The sentiment service as a program: ``spark-submit`` or ``python -m moodlens --help``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from moodlens.streaming.jobs import Service, run_service


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="moodlens", description="Train a classifier once, then score posts as they land.")
    for name, meaning in (("posts", "folder where posts land as Parquet files"), ("corpus", "labelled lines to train on"),
                          ("lexicon", "terms and their polarity"), ("model", "where the classifier is kept"),
                          ("results", "folder for scored posts and reports"), ("checkpoint", "folder for the progress of the stream")):
        parser.add_argument(f"--{name}", required=True, help=meaning)
    parser.add_argument("--wait", type=float, default=100.0, help="seconds after which to stop (default 100)")
    parser.add_argument("--replay", action="store_true", help="stop as soon as all landed posts are scored")
    given = vars(parser.parse_args(arguments))
    wait, replay = given.pop("wait"), given.pop("replay")
    spark = SparkSession.builder.appName("moodlens").getOrCreate()
    run_service(spark, Service(**given), None if replay else wait).show()


if __name__ == "__main__":
    main()
