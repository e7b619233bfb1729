"""From raw documents to packed training sequences, in five stages.

    spark-submit --conf spark.checkpoint.dir=... corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes the session, the previous stage's output and the data directory. All but the last
return the documents table schema. Each result is materialized as Parquet, so losing an executor
recomputes at most part of one stage.

Every stage accepts nulls in any column, texts of any length, duplicate rows and empty tables, and
ignores extra columns. Each stage's docstring describes how it handles these cases.
"""

import argparse
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import tables
from orderloom.llm.frames import materialize_and_cleanup
from orderloom.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from orderloom.llm.language_id import filter_by_language_confidence
from orderloom.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from orderloom.llm.mixing import mix_sources
from orderloom.llm.packing import pack_sequences
from orderloom.llm.queries import SEQUENCE_RULES, TRAINING_MIX
from orderloom.llm.trigram_model import UNDETERMINED, train_trigram_model
from orderloom.session import build_session, size_shuffles
from orderloom.sources.shop import table_path

log = logging.getLogger(__name__)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, and correct ``lang`` in the rest.

    The model is trained on the labelled rows of ``docs``, with source used as a proxy for host.
    Texts that are null, empty or have no letters are dropped. Null labels are imputed, a null
    source contributes no evidence, and duplicate rows get the same prediction. If there is no
    training data, all rows are kept.
    """
    model = train_trigram_model(docs)
    if model.languages == (UNDETERMINED,):
        log.warning(
            "No document has both a language label and letters, so none is rejected."
        )
        return docs.select(*DOCUMENT_COLUMNS)
    return filter_by_language_confidence(docs, model).select(*DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines that appear in five or more documents.

    Each such line is kept only in the document with the largest id. Documents that lose all their
    words are dropped, and ``n_chars`` is recomputed. Null and empty texts are unchanged, a null id
    sorts lowest, and duplicate rows count as one document.
    """
    return (
        apply_bitmaps(docs, build_keep_bitmaps(docs), drop_emptied=True)
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by shingle similarity and keep the one with the smallest id per cluster.

    Documents without words never match and are kept. A null id sorts last, and duplicate rows are
    reduced to one.
    """
    similarity_config = SimilarityConfig(width=5, threshold=0.8)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), similarity_config)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample large sources and upsample small ones; a document sampled twice yields two rows.

    A null source is treated as a separate source, sources without words are dropped, and duplicate
    rows are sampled together.
    """
    return mix_sources(docs, TRAINING_MIX).select(*DOCUMENT_COLUMNS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its ``doc_ids`` and ``texts``.

    Every row with words is packed regardless of id or source, and duplicate rows are assigned to
    different sequences. Only texts that exceed the sequence length are split.
    """
    return pack_sequences(docs, SEQUENCE_RULES)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training sequences."""
    docs = tables.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    size_shuffles(spark, table_path(args.data, "documents"))
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
