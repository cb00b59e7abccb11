"""From raw documents to training sequences, in five stages.

Each stage is a function of (spark, docs, folder of tables) that returns a DataFrame; all
but the last keep the columns of documents. ``run`` writes every stage's result to the
shared folder before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddy.llm import language, mixing, neardup, packing, toxicity
from eddy.llm.splits import with_label
from eddy.llm.tokens import share_tokenizer
from eddy.session import stored
from eddy.sources.tables import read_table

# Below this no language stands out from the others, and the text is taken for noise.
LEAST_LANGUAGE_SCORE = 0.3
TOXIC_SCORE = 0.5
# A training sequence mixes no more pieces than this, and its attention cost (the sum of squared
# piece lengths) stays below that of 2,048 tokens in one piece, so that steps take like time.
# A piece that costs more by itself gets a sequence of its own.
SEQUENCE_PIECES = 64
SEQUENCE_ATTENTION = 3_500_000.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or without a language that stands out."""
    model = language.fit_language(docs)
    found = language.language_scorer(spark, model)(docs["text"])
    return docs.where((found["lang_pred"] != language.UNDETERMINED)
                      & (found["score"] >= LEAST_LANGUAGE_SCORE))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model of the labelled ones takes for toxic."""
    labelled = with_label(docs, read_table(spark, folder, "labels"), "toxic")
    model = toxicity.fit_toxicity(labelled)
    return docs.where(toxicity.toxicity_scorer(spark, model)(docs["text"]) < TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return neardup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, and shuffle the corpus."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents and place their tokens in training sequences."""
    pieces = packing.token_pieces(docs, share_tokenizer(spark, "word_bpe_49k.json"), end_id=0,
                                  with_ids=True)
    return packing.pack(pieces, max_pieces=SEQUENCE_PIECES, max_attention=SEQUENCE_ATTENTION)


STAGES = [
    ("keep known languages", keep_known_languages),
    ("drop toxic documents", drop_toxic),
    ("drop near-duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
