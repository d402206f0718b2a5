"""Prepare a corpus for training: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the documents that the one before it kept. Its result is
written and read back, so a lost executor repeats a stage's work at most.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.llm.decontamination import benchmark_overlap
from liftlog.llm.languages import identify_languages, learn_languages
from liftlog.llm.near_duplicates import BANDING, near_duplicates
from liftlog.llm.secrets import find_secrets, redacted
from liftlog.llm.tokens import encode_texts, read_ranks
from liftlog.llm.work import saved, tidied

# Near copies go from a similarity of 0.8 on. Such a pair misses all bands with probability 3e-6.
NEAR_COPIES = BANDING._replace(bands=42, width=6, link_numerator=80)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit none of the languages the labels teach."""
    model = learn_languages(docs.withColumn("doc_id", F.coalesce("doc_id", F.xxhash64("text"))))
    # The whole row travels along in place of an id, since ids may be null or repeat.
    row = F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(docs.columns)])
    known = identify_languages(docs.select(row.alias("row"), "text"), model, "row").where("NOT rejected")
    return known.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(docs.columns)])


def _identity(docs: DataFrame) -> Column:
    """Tells rows apart whose ids are null or repeat; its order is that of the ids, nulls last."""
    return F.struct(docs["doc_id"].isNull().alias("unnamed"), docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text"))


@tidied
def surplus_copies(docs: DataFrame) -> DataFrame:
    """Rows (id, repeated) that have to go, or of which one may stay because they are equal in id and text."""
    groups = near_duplicates(docs.select(_identity(docs).alias("id"), "text"), "id", banding=NEAR_COPIES)
    repeated = groups.where("kept AND n_shingles > 0").groupBy("id").count().where("count > 1").select("id", F.lit(True).alias("repeated"))
    return groups.where("NOT kept").select("id", F.lit(False).alias("repeated")).distinct().unionByName(repeated)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: that with the smallest id, or any if none has one."""
    surplus = surplus_copies(docs)
    repeated = surplus.where("repeated")
    others = docs.join(surplus, _identity(docs) == surplus["id"], "left_anti")
    return others.unionByName(docs.join(repeated, _identity(docs) == repeated["id"], "left_semi").dropDuplicates(["doc_id", "text"]))


@tidied
def contaminated_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Hashes of the texts that hold a passage of ``benchmark``."""
    found = benchmark_overlap(docs.select(F.xxhash64("text").alias("hash"), "text"), benchmark, id_column="hash")
    return found.where("n_hit > 0").select("hash").distinct()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table."""
    found = contaminated_texts(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found, F.xxhash64(docs["text"]) == found["hash"], "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark; the character count follows, and null texts stay null."""
    # The whole row travels along, so that no join by id is needed.
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = find_secrets(rows, id_column="row").withColumn("text", redacted(F.col("text"), F.col("secrets")))
    changed = {"text": F.when(F.col("row.text").isNotNull(), F.col("text")), "n_chars": F.when(F.size("secrets") > 0, F.length("text").cast("bigint")).otherwise(F.col("row.n_chars"))}
    return found.select(*[changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, by the vocabulary in the folder TOKENIZER_DIR."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return encode_texts(docs, ranks).withColumn("n_tokens", F.size("tokens").cast("bigint"))


STAGES = [
    ("known languages", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; return the token ids of what is left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
