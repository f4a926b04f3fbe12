"""Quality rules from word counts and from distribution divergence, in DataFrame functions only.

Each document gets two histograms: its characters by class, and its words by a list of
common function words plus one bin for all others. For each language that the table names,
the same histograms, averaged over all its documents that pass the base rules, are a
reference. A document is kept when both of its histograms lie within a Jensen-Shannon
distance of one language's reference; texts too short for a stable histogram are not judged by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehop.session import scratch_dir, table_path

# The most frequent function words of each language.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf ist im dem nicht",
    "en": "the of and to in a is that for it was on are as with be",
    "es": "de la que el en y a los se del las un por con una para",
    "fr": "de la le et les des en un du une que est pour qui dans pas",
}
VOCABULARY = sorted({word for words in COMMON_WORDS.values() for word in words.split()})
BLANKS = r"[\x20\x09-\x0D]+"
# Classes are taken out of a text one after the other; what is left is the last class.
CHARACTER_CLASSES = {
    "lower": r"\p{Ll}+",
    "upper": r"\p{Lu}+",
    "letter": r"[\p{L}\p{M}]+",
    "digit": r"\p{N}+",
    "symbol": r"[#*$%&|<>]+",
    "stop": r"[.,;:!?'\"()\-]+",
}
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_COMPARED_WORDS = 50
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.5


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts of every text: the base figures, ``chars`` (by class) and ``common`` (by word)."""
    rows = docs.select("doc_id", "lang", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.select(
        "doc_id",
        "lang",
        F.array_remove(F.split("text", BLANKS), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.char_length("text").alias("n_chars"),
        F.regexp_replace("text", BLANKS, "").alias("rest_0"),
    )
    for k, pattern in enumerate(CHARACTER_CLASSES.values()):
        rows = rows.withColumn(f"rest_{k + 1}", F.regexp_replace(f"rest_{k}", pattern, ""))
    length = [F.char_length(f"rest_{k}") for k in range(len(CHARACTER_CLASSES) + 1)]
    taken = [a - b for a, b in zip(length, length[1:])]
    known = F.filter("words", lambda word: word.isin(VOCABULARY))
    rows = rows.select(
        "doc_id",
        "lang",
        F.size("words").cast("bigint").alias("n_words"),
        length[0].cast("bigint").alias("word_chars"),
        taken[list(CHARACTER_CLASSES).index("symbol")].cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.array(F.col("n_chars") - length[0], *taken, length[-1]).cast("array<bigint>").alias("chars"),
        F.concat(F.lit("|"), F.array_join(known, "||"), F.lit("|")).alias("known"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    spread = F.sequence(F.lit(0), F.col("n_words").cast("int") - WINDOW)
    window = F.transform(spread, lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))
    found = [(F.char_length("known") - F.char_length(F.replace("known", F.lit(f"|{w}|"), F.lit("")))) / (len(w) + 2) for w in VOCABULARY]
    rows = rows.withColumns(
        {
            "windows": F.when(F.col("n_words") >= WINDOW, window).otherwise(F.array().cast("array<bigint>")),
            "common": F.array(*found).cast("array<bigint>"),
        }
    ).drop("known", "hashes")
    # Only texts with an equal pair of windows pay for finding out where they are.
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed)).drop("windows")
    again = F.filter("placed", lambda x, i: (F.get("placed", i + 1)["h"] == x["h"]) | ((i > 0) & (F.get("placed", i - 1)["h"] == x["h"])))
    rows = rows.withColumn("again", F.sort_array(F.transform(again, lambda x: x["i"]))).drop("placed")
    step = F.transform("again", lambda at, i: F.coalesce(F.least(F.get("again", i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
    covered = F.aggregate(step, F.lit(0).cast("bigint"), lambda total, n: total + n)
    other = F.col("n_words") - F.aggregate("common", F.lit(0).cast("bigint"), lambda total, n: total + n)
    return rows.select(
        *["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines"],
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"),
        "chars",
        F.concat("common", F.array(other)).alias("common"),
    )


def _shares(counts: Column) -> Column:
    total = F.greatest(F.aggregate(counts, F.lit(0).cast("bigint"), lambda t, n: t + n), F.lit(1))
    return F.transform(counts, lambda n: n / total)


def js_distance(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two arrays of shares."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(left, right, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda t, x: t + x) / 2, F.lit(0.0)))


def _references(shares: DataFrame) -> Column | None:
    """An array with the mean histograms of each language; None where no language has texts to learn from."""
    sizes = {"char_shares": len(CHARACTER_CLASSES) + 2, "word_shares": len(VOCABULARY) + 1}
    means = [F.avg(F.col(name)[k]).alias(f"{name}_{k}") for name, n in sizes.items() for k in range(n)]
    known = shares.where(F.col("lang").isNotNull() & ~F.col("base_failed"))
    found = []
    for row in known.where(F.col("n_words") >= MIN_COMPARED_WORDS).groupBy("lang").agg(*means).orderBy("lang").collect():
        parts = [F.lit([row[f"{name}_{k}"] for k in range(n)]).cast("array<double>").alias(name) for name, n in sizes.items()]
        found.append(F.struct(F.lit(row["lang"]).alias("lang"), *parts))
    return F.array(*found) if found else None


def judge_distributions(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, ``base_failed``, its distances and ``kept``.

    ``n_words`` counts runs of characters other than ASCII white space; ``word_chars`` their code
    points; ``n_symbols`` the characters ``#*$%&|<>``; ``n_dup_lines`` lines with a word that equal
    an earlier line; ``n_repeat_words`` the words inside five-word windows that occur twice or
    more. ``base_failed`` marks texts of fewer than 10 words or with over 20 % repeated words.
    ``nearest_lang`` is the reference with the smallest sum of both distances, the first in
    alphabetical order on ties. Null and empty texts count as no words, and fail. Texts of fewer than
    50 words, and all texts where no language has a reference, are judged by the base rules alone.
    """
    path = scratch_dir(docs.sparkSession, "text-counts")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    text_counts(docs).withColumn("base_failed", failed).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    shares = counts.withColumns({"char_shares": _shares(F.col("chars")), "word_shares": _shares(F.col("common"))})
    references = _references(shares)

    def compared(reference: Column) -> Column:
        chars = js_distance(F.col("char_shares"), reference["char_shares"])
        words = js_distance(F.col("word_shares"), reference["word_shares"])
        return F.struct((chars + words).alias("sum"), reference["lang"].alias("lang"), chars.alias("chars"), words.alias("words"))

    nearest = F.lit(None).cast("struct<sum:double,lang:string,chars:double,words:double>")
    if references is not None:
        long = F.col("n_words") >= MIN_COMPARED_WORDS
        nearest = F.when(long, F.array_min(F.transform(references, compared)))
    judged = shares.withColumn("near", nearest)
    near = (F.col("near.chars") <= MAX_CHARACTER_DISTANCE) & (F.col("near.words") <= MAX_WORD_DISTANCE)
    return judged.select(
        *["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"],
        (~F.col("base_failed") & F.coalesce(near, F.lit(True))).alias("kept"),
        F.col("near.lang").alias("nearest_lang"),
        F.col("near.chars").alias("char_distance"),
        F.col("near.words").alias("word_distance"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts for the ``documents`` table."""
    return judge_distributions(spark.read.parquet(table_path(tables_dir, "documents")))
