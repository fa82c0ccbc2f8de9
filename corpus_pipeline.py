"""Corpus pipeline: language identification, line and near-duplicate deduplication, source mixing and tokenisation.

Each stage takes the Spark session, the output of the previous stage and the input table directory. Every stage except
the last preserves its input columns. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm import bpe, jobs, language, line_dedup, minhash, mixing
from gridloom.llm.staging import stored, working_tables

MIN_LANGUAGE_SCORE = 0.5

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language scores at least `MIN_LANGUAGE_SCORE`, and set `lang` to the prediction.

    The model is trained on the existing `lang` labels. Documents with null text or no letters are dropped. If no row
    is labelled, no model can be trained and all other documents are kept. Duplicate rows and null ids are classified
    like any other row.
    """
    _set_default_arrow_batch_size(spark)
    model = language.fit(docs)
    if not model.trees:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    identified_df = language.identify(_pack_columns(docs), model).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return _unpack_columns(identified_df, docs, lang=F.col("lang_pred"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and line sequences of three or more words, keeping the first occurrence, and update `n_chars`.

    Documents left blank by deduplication are dropped. No text is removed from rows with null or empty text or a null
    id, and exact duplicate rows are not deduplicated against each other.
    """
    deduplicated_df = line_dedup.remove_repeated_lines(_pack_columns(docs))
    filtered_df = deduplicated_df.filter(
        (F.size("removed") == 0) | F.col("text").rlike(r"\S")
    )
    return _unpack_columns(filtered_df, docs, n_chars=F.length("text"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Rows with no words or a null id are kept."""
    _set_default_arrow_batch_size(spark)
    return minhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times by source weight. Null counts as a source; rows with no words are dropped."""
    return mixing.apply_mix(docs, mixing.plan_mix(docs, jobs.SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens` and the SHA-256 of the decoded text for every row, including duplicates.

    Null or empty text yields no tokens. Token ids are materialised before decoding, so each task needs one Python
    worker instead of two.
    """
    _set_default_arrow_batch_size(spark)
    vocabulary = jobs.read_vocabulary()
    return bpe.decode(stored(bpe.encode(docs, vocabulary)), vocabulary).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each stage's output as Parquet in the shared directory."""
    docs = jobs.read_table(spark, sf_dir)
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with working_tables(spark) as materialise:
        for stage in cleaning_stages:
            docs = materialise(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size if unset. The operators process 2 MB at a time, so larger batches only cost memory."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "8m")


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except `text` into a `row` struct so that operator output columns cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))


def _unpack_columns(
    packed_df: DataFrame, reference_df: DataFrame, **overrides: Column
) -> DataFrame:
    columns = {"text": F.col("text"), **overrides}
    return packed_df.select(
        *(
            columns.get(field.name, F.col("row")[field.name])
            .cast(field.dataType)
            .alias(field.name)
            for field in reference_df.schema
        )
    )
