"""Convert raw documents to token ids: filter toxic content, deduplicate, redact secrets, mix sources and tokenise.

Every stage takes the session, the output of the previous stage, and the dataset directory. All stages but the last
preserve the input schema. Null text is treated as empty throughout, and an empty input produces an empty result.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm import bpe, mixing, secret_scan, toxicity, weighted_minhash
from tripwright.llm.datasets import TOXICITY_LABELS, load_documents, load_vocabulary
from tripwright.llm.queries import SOURCE_WEIGHTS
from tripwright.llm.tasks import materialise
from tripwright.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the dataset's labels and drop the rows predicted to be toxic."""
    model = toxicity.fit_toxicity_model(
        docs, TOXICITY_LABELS.training_labels(spark, sf_dir)
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates. Rows with a null id are always kept."""
    return weighted_minhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder, keeping all rows. Update ``n_chars`` where it and the text are non-null."""
    redacted_df = secret_scan.redact_secrets(docs)
    text_length = F.when(F.col("n_chars").isNotNull(), F.length("text"))
    return redacted_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, preserving the total size. Each document appears zero to three times."""
    measured_df = mixing.measure_documents(docs)
    return mixing.apply_mix(
        docs,
        mixing.plan_mix(
            measured_df, mixing.assign_cyclic_weights(measured_df, SOURCE_WEIGHTS)
        ),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and ``n_tokens`` for every row of the mix, including duplicates."""
    return bpe.encode_documents(docs, load_vocabulary()).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the dataset's documents, writing each result as Parquet for the next stage to read."""
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a dataset directory and write the token ids."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
