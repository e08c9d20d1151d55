"""Prepare a text corpus for training: filter, deduplicate and pack documents in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder of the input tables. All but the
last return documents with the same columns; the last returns where each piece of a document lies in the training
sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tabfit.llm.language_id import fit_language_model, keep_known_languages
from tabfit.llm.line_rules import keep_content
from tabfit.llm.near_duplicates import link_documents
from tabfit.llm.packing import pack_pieces, token_pieces
from tabfit.llm.storage import stored
from tabfit.llm.suffix_dedup import remove_repeats
from tabfit.llm.texts import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are very short, repeat themselves or consist mostly of boilerplate lines."""
    return keep_content(docs)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are far from every language of the corpus."""
    return keep_known_languages(docs, fit_language_model(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    return docs.join(link_documents(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus out of the texts; a document stays even if nothing of it is left.

    A character that a cut splits goes as well. ``n_chars``, where there is such a column, follows the new text.
    """
    kept = F.col("kept").cast("string")
    own, stand_in = F.lit("\ufffd"), F.lit("\ufdd0\ufdd1")  # the text's own replacement characters step aside while split characters go
    mended = F.replace(F.replace(F.make_valid_utf8(F.replace(kept, own, stand_in)), own, F.lit("")), stand_in, own)
    text = F.when(F.is_valid_utf8(kept), kept).otherwise(mended)
    changed = docs.drop("text").join(remove_repeats(docs).select("doc_id", text.alias("text")), "doc_id")
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 1,024 tokens."""
    return pack_pieces(token_pieces(docs))


STAGES = [
    ("quality rules", quality_rules),
    ("language", known_language),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each writes its result, which the next one reads."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
