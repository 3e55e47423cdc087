"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
auxiliary tables (labels, benchmark). Its output is materialized as Parquet in the session's shared
directory, so losing an executor only recomputes part of one stage. All stages except the last
preserve the input schema.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starwake.llm.decontamination import drop_contaminated
from starwake.llm.jaccard_join import drop_near_duplicates
from starwake.llm.jobs import read_table, recipe, toxicity_model
from starwake.llm.mixing import sample_mixture
from starwake.llm.substring_dedup import deduplicate_passages
from starwake.llm.toxicity import drop_toxic
from starwake.session import build_session
from starwake.sources.scratch import materialize, release, short_lived_shuffles
from starwake.sources.warehouse import Warehouse


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    Null text is scored as an empty string, and a null language has its own threshold. Duplicate
    rows are either all kept or all dropped.
    """
    return drop_toxic(docs, *toxicity_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group.

    Documents with null or empty text are not grouped and are kept. Duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate passages from all but the first document that contains them.

    n_chars is recomputed for modified documents, and those left empty are dropped. Null, empty and
    short texts pass through unchanged.
    """
    return deduplicate_passages(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark.

    Documents with null or empty text are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the mixture recipe, adding n_tokens, epoch and draw columns.

    The token budget is the input's total token count. Null and empty texts are never sampled. A
    null language or source is treated as its own category.
    """
    return sample_mixture(docs, recipe())


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`.

    Text is never truncated on read, extra columns pass through, and empty input gives empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    with short_lived_shuffles(spark):
        for _, stage in STAGES:
            previous_docs, docs = docs, materialize(stage(spark, docs, sf_dir))
            release(previous_docs)
    return docs


def run_with_checkpoints(
    spark: SparkSession, source: str, target: str
) -> dict[str, DataFrame]:
    """Like `run`, but checkpoint each stage's output as a table in the `target` warehouse.

    Stages whose table already exists are skipped, so a failed run resumes from its last checkpoint.
    A target can therefore be used for only one corpus. Return the outputs keyed by stage name.
    """
    warehouse = Warehouse(spark, target)
    if warehouse.note("corpus") not in (None, source):
        raise ValueError(
            f"{target} holds the stages of another corpus, {warehouse.note('corpus')}"
        )
    warehouse.set_note("corpus", source)

    docs = read_table(spark, source, "documents")
    results = {}
    with short_lived_shuffles(spark):
        for name, stage in STAGES:
            if not warehouse.holds(name):
                warehouse.replace(name, stage(spark, docs, source))
            docs = results[name] = warehouse.table(name)
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "target", help="the warehouse that keeps the result of each stage"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for name, df in run_with_checkpoints(spark, args.source, args.target).items():
        print(f"{name}: {df.count():,} rows")


if __name__ == "__main__":
    main()
