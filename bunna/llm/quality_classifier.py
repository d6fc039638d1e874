"""Keep the documents that read like trusted text of their language.

A Kneser-Ney word model is trained on trusted texts only.  Its counts are sharded by
hash, and the words and word pairs of the documents are joined with the shards to
give each document's log probability per word.  A language's threshold is a low quantile among
trusted texts that the model has not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunna.llm import lm_scoring
from bunna.llm.hashtable import shared_folder
from bunna.llm.rows import passed_through
from bunna.session import ensure_checkpoint_dir
from bunna.sources.tables import read_table

#: Trusted documents of each language that train the model, about and at most.
TRUSTED = 20_000
#: Share of a language's trusted documents that may train the model; the others set its threshold.
TRAINING_SHARE = 0.8
#: Share of unseen trusted texts that may fall under the threshold of their language.
REJECTED_SHARE = 0.002
#: Unseen trusted texts a language needs for a threshold of its own.
LEAST_TEXTS = 100


def classify(docs: DataFrame, trusted_ids: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Add ``perplexity`` and ``kept`` in place of the text.

    ``trusted_ids`` has one column of ids.  Of each language a bounded sample of the
    trusted texts trains the model, and all others set the threshold.  Languages
    without enough of them, null included, share the threshold of all.  Where nothing is trusted, all is kept.
    Null and empty texts are judged by their lone text end.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.col(f"`{f.name}`") for f in passed_through(docs, "kept", "perplexity double, " + lm_scoring.SCORES)))
    ensure_checkpoint_dir(spark)
    ids = trusted_ids.toDF("__id").distinct()
    column = lambda name: F.col(f"`{name}`")
    labelled = docs.select(column(id).alias("__id"), column(lang).alias("__lang")).join(ids, "__id").checkpoint()
    shares = labelled.groupBy(F.col("__lang").alias("__of")).agg(F.least(F.lit(TRAINING_SHARE), TRUSTED / F.count("*")).alias("__share"))
    training = F.crc32(F.col("__id").cast("string")) < F.col("__share") * 2.0**32
    divided = labelled.distinct().join(F.broadcast(shares), F.col("__lang").eqNullSafe(F.col("__of"))).select("__id", "__lang", training.alias("__training")).checkpoint()
    same = (column(id) == F.col("__id")) & column(lang).eqNullSafe(F.col("__lang"))
    trusted = docs.join(F.broadcast(divided.where("__training")), same, "left_semi").select(column(text).alias("text"))
    model = lm_scoring.train(trusted, shared_folder(spark, "trusted_word_model"))
    scored = lm_scoring.score(docs, model, text).withColumn("__mean", F.col("score") / F.col("n_tokens")).checkpoint()

    unseen = scored.join(divided.where("NOT __training"), same, "left_semi")
    low = F.percentile_approx("__mean", F.lit(REJECTED_SHARE), F.lit(10_000)).alias("__low")
    by_lang = unseen.groupBy(column(lang).alias("__lang")).agg(low, F.count("*").alias("__n")).where(F.col("__n") >= LEAST_TEXTS)
    overall = unseen.agg(low).first()[0]
    threshold = F.coalesce("__low", F.lit(overall).cast("double"), F.lit(float("-inf")))
    return (scored.join(by_lang, column(lang) == F.col("__lang"), "left")
            .withColumns({"perplexity": F.pow(F.lit(10.0), -F.col("__mean")), "kept": F.col("__mean") >= threshold})
            .select(*(column(c) for c in docs.columns if c != text), "perplexity", "kept"))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents labelled as good."""
    return read_table(spark, data_dir, "labels").where("quality = 1 AND doc_id IS NOT NULL").select("doc_id")


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return classify(docs, trusted_documents(spark, data_dir))
