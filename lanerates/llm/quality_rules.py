"""Keeping documents that read like trusted text, by rules and n-gram statistics.

Two sets of rules decide.  Base rules drop texts that are very short or repeat
themselves.  The others are weighed as in importance resampling: words and word
pairs are hashed into buckets, their frequencies are counted once over the
trusted documents and once over the whole corpus, and a document scores the
mean log-ratio of the two over its n-grams.  Text whose n-grams are rarer in
trusted documents than in the corpus scores below 0.

Counts cover every document and every document is judged by the same fixed
threshold.  All of it is built-in Spark functions.

Defined cases: a null or empty text has no words and fails the base rules;
without trusted documents all ratios are 0 and the base rules decide alone;
repeated rows are judged alike; other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanerates.operators.lookup import join_lookup
from lanerates.session import cut_lineage
from lanerates.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 10
#: Percent of words in repeated five-word windows beyond which a text fails.
MAX_REPEATED = 20
WINDOW = 5
BUCKETS = 1 << 16
#: Least mean log-ratio of a document that is kept.
MIN_RATIO = -0.15
#: Occurrences added to every bucket, so that rare n-grams weigh little.
SMOOTHING = 20.0


def words_of(text: str | Column) -> Column:
    """The runs of characters other than ASCII white space."""
    bare = F.trim(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[ \t-\r]+"))


def hashes_of(words: str | Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def grams_of(hashes: str) -> Column:
    """Hashes of a text's words and of its pairs of neighbours; the last word's neighbour is the end."""
    return F.concat(hashes, F.transform(hashes, lambda h, k: F.shiftleft(h, 1).bitwiseXOR(F.coalesce(F.get(hashes, k + 1), F.lit(0)))))


def bucket_of(gram: str | Column) -> Column:
    return (F.col(gram) if isinstance(gram, str) else gram).bitwiseAND(BUCKETS - 1).cast("int")


def with_rules(documents: DataFrame) -> DataFrame:
    """The base measures of each document's ``text``, beside ``doc_id``, its words' ``hashes`` and ``base_failed``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    counted = documents.select("doc_id", words_of("text").alias("words"), lines.alias("lines"), F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"))
    n = F.size("hashes")
    window = F.transform("hashes", lambda h, at: F.xxhash64(h, *(F.get("hashes", at + k) for k in range(1, WINDOW))))
    hashed = (counted.withColumns({"hashes": hashes_of("words"), "word_chars": F.char_length(F.array_join("words", ""))}).drop("words")
              .withColumn("windows", F.when(n >= WINDOW, F.slice(window, F.lit(1), n - WINDOW + 1))))
    # Only texts with a repeated window sort their windows, to find where the repeats stand.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.withColumn("windows", F.when(repeats, F.sort_array(F.transform("windows", lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))))
    twice = F.filter("windows", lambda w, k: F.coalesce(F.get("windows", k - 1)["hash"] == w["hash"], F.lit(False))
                     | F.coalesce(F.get("windows", k + 1)["hash"] == w["hash"], F.lit(False)))
    placed = ordered.withColumn("windows", F.sort_array(F.transform(twice, lambda w: w["at"])))
    # Each repeated window adds the words that the one before it doesn't cover.
    covered = F.aggregate("windows", F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
                          lambda acc, at: F.struct((acc["words"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("words"), at.alias("last")),
                          lambda acc: acc["words"])
    measured = placed.select(
        "doc_id", "hashes", n.cast("long").alias("n_words"), F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    return measured.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))


def log_ratios(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row whose array ``ratios`` holds, by bucket, the log of its frequency in trusted text over that in all text.

    ``trusted`` has the doc_ids of the trusted documents.
    """
    ids = trusted.select("doc_id").distinct().withColumn("is_trusted", F.lit(1))
    marked = join_lookup(documents.select("doc_id", "text"), ids, "doc_id", "left")
    hashed = marked.select("is_trusted", hashes_of(words_of("text")).alias("hashes"))
    grams = hashed.select("is_trusted", F.explode(grams_of("hashes")).alias("gram"))
    counts = grams.groupBy(bucket_of("gram").alias("bucket")).agg(F.count("is_trusted").alias("target"), F.count(F.lit(1)).alias("corpus"))
    every = documents.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left").na.fill(0)
    listed = F.transform(F.sort_array(F.collect_list(F.struct("bucket", "target", "corpus"))), lambda b: F.struct(b["target"], b["corpus"]))
    totals = every.agg(listed.alias("counts"), F.sum("target").alias("target"), F.sum("corpus").alias("corpus"))

    def share(count: Column, total: str) -> Column:
        return (count + SMOOTHING * F.col(total) / F.col("corpus")) / F.col(total)

    ratio = F.transform("counts", lambda b: F.log(share(b["target"], "target") / share(b["corpus"], "corpus")))
    none = F.array_repeat(F.lit(0.0), BUCKETS)
    return totals.select(F.when(F.col("target") > 0, ratio).otherwise(none).alias("ratios"))


def judge(documents: DataFrame, trusted: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Measures, mean log-``ratio`` and the verdict ``kept`` of every document (doc_id, text)."""
    # A table of fixed size, whatever the corpus; as a constant it is at hand in every task.
    ratios = log_ratios(documents, trusted).first()["ratios"]
    table = F.split(F.lit(",".join(f"{x:.5f}" for x in ratios)), ",").cast("array<double>")
    total = F.aggregate(grams_of("hashes"), F.lit(0.0), lambda acc, gram: acc + F.get(table, bucket_of(gram)))
    ratio = total / F.greatest(2 * F.size("hashes"), F.lit(1))
    ruled = with_rules(documents).withColumn("ratio", ratio).drop("hashes")
    # Stored, since a caller's filter would otherwise be rewritten into many copies of the measures.
    return cut_lineage(ruled.withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= min_ratio)))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Documents that reviewers marked as good."""
    return labels.where("quality = 1").select("doc_id")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of the documents table; reviewed good documents are the trusted ones."""
    return judge(read_table(spark, folder, "documents"), trusted_documents(read_table(spark, folder, "labels")))
