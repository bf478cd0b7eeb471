"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir``
is the directory containing the labels and the benchmark. All but the last stage preserve the input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from caremill.llm.corpus import read_benchmark, read_documents, read_labels
from caremill.llm.decontamination import drop_contaminated
from caremill.llm.jaccard_join import drop_near_duplicates
from caremill.llm.packing import assemble_sequences, pack_pieces
from caremill.llm.quality_classifier import (
    WELL_FORMED_BUT_TOXIC,
    fit_quality_model,
    labels_to_grades,
)
from caremill.llm.repeats import remove_repeats
from caremill.session import build_session
from caremill.storage import ScratchSpace


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier and drop the documents it predicts to be low quality."""
    model = fit_quality_model(docs, labels_to_grades(read_labels(spark, sf_dir)))
    return model.select(docs, min_grade=WELL_FORMED_BUT_TOXIC)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated substrings of at least 200 bytes, and drop any documents left empty."""
    return remove_repeats(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences. Returns one row per chunk, with its token ids and position."""
    return pack_pieces(docs)


STAGES = [
    ("quality_classifier", select_by_quality),
    ("jaccard_join", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output and then deleting the previous one."""
    *filter_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        docs, previous_outputs = read_documents(spark, sf_dir), []
        for _, stage in filter_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
            scratch.release(*previous_outputs)
            previous_outputs = [docs]
        return scratch.keep(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the documents, labels and benchmark as Parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the sequences of token ids"
    )
    args = parser.parse_args()
    assemble_sequences(run(build_session("corpus pipeline"), args.data)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
