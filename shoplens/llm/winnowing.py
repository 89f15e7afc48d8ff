"""Document fingerprints by winnowing, in Spark SQL functions alone.

A text's runs of ``GRAM_WORDS`` words are hashed, and from every window of
``WINDOW_GRAMS`` neighbouring hashes the least is kept, the rightmost on ties.
Any passage of ``GRAM_WORDS + WINDOW_GRAMS - 1`` words that two texts share then
gives them a common fingerprint, and the kept positions say where it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM_WORDS = 3
WINDOW_GRAMS = 8
#: The lower half of a kept value: the position, as its distance from this number.
LAST = 0xFFFFFFFF


def winnow(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint column for each text column named in ``{text: fingerprint}``.

    A fingerprint is an array of longs: the hash in the upper half, the position
    in the lower.  Positions count down from ``LAST``, so the least value of a
    window is its least hash and, on ties, the rightmost.  Runs and windows that
    a short text can't fill are as long as the text; NULL gives NULL.

    Each step is a projection of its own, so that Spark evaluates it once.
    """
    step = docs.withColumns({out: F.split(text, r"\s+") for text, out in texts.items()})
    step = step.withColumns({out: _runs(out) for out in texts.values()})
    return step.withColumns({out: _least_of_windows(out) for out in texts.values()})


def _runs(words: str) -> Column:
    """Hash and position of every run of words in the column."""
    hashed = F.transform(words, lambda word, i: F.xxhash64(
        word, *(F.get(words, i + n) for n in range(1, GRAM_WORDS))).bitwiseAND(~LAST) + (LAST - i))
    return F.slice(hashed, 1, F.greatest(F.size(words) - (GRAM_WORDS - 1), F.lit(1)))


def _least_of_windows(runs: str) -> Column:
    """The distinct least values of all windows over the column's runs."""
    least = F.transform(runs, lambda run, i: F.least(
        run, *(F.get(runs, i + n) for n in range(1, WINDOW_GRAMS))))
    return F.array_distinct(F.slice(least, 1, F.greatest(F.size(runs) - (WINDOW_GRAMS - 1), F.lit(1))))


def hashes(fingerprint: str) -> Column:
    """The distinct hashes of a fingerprint, without their positions."""
    return F.array_distinct(F.transform(fingerprint, lambda kept: F.shiftright(kept, 32)))


def likeness(one: str, other: str) -> Column:
    """Share of two texts' distinct hashes that both have."""
    both = F.size(F.array_intersect(one, other))
    return both / (F.size(one) + F.size(other) - both)


def as_text(fingerprint: str) -> Column:
    """``hash@position`` for every kept run of words, in hexadecimal, separated by blanks."""
    return F.array_join(F.transform(fingerprint, lambda kept: F.concat(
        F.hex(F.shiftrightunsigned(kept, 32)), F.lit("@"),
        F.hex(F.lit(LAST) - kept.bitwiseAND(LAST)))), " ")


def with_successor(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` in buckets of neighbouring ids, each with its ``next_text``.

    The first document of a bucket also visits the bucket before it as a
    ``guest``, and the very first one the last, so every text crosses the
    cluster once and no window spans the table.  The driver sees one id for each
    bucket.  ``place`` orders a bucket; guests come last.
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = sorted({int(x) for x in docs.approxQuantile(
        "doc_id", [i / buckets for i in range(1, buckets)], 0.1 / buckets)})
    bucket = F.size(F.filter(F.array(*map(F.lit, edges)).cast("array<long>"),
                             lambda edge: edge <= F.col("doc_id")))
    dealt = docs.select("doc_id", "text", bucket.alias("bucket"))
    firsts = sorted((r["bucket"], r["first"]) for r in
                    dealt.groupBy("bucket").agg(F.min("doc_id").alias("first")).collect())
    hosts = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    # One row for each bucket, however many documents there are.
    guests = F.broadcast(spark.createDataFrame(hosts, "doc_id long, host int"))
    order = Window.partitionBy("bucket").orderBy("guest", "doc_id", "text")
    return (dealt.join(guests, "doc_id", "left")
            .select("doc_id", "text", F.posexplode(F.array_compact(F.array("bucket", "host"))).alias("guest", "bucket"))
            .withColumns({"next_text": F.lead("text").over(order), "place": F.row_number().over(order)}))


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of every row of ``docs(doc_id, text)`` and of an edited copy of its text.

    The copy has the last half of the text's characters, rounded down, replaced
    by as many from the start of the next document, ascending by ``doc_id``; the
    first follows the last.  Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``, the last two
    being the likeness of the document's fingerprint to the copy's and to the
    next document's.  A NULL text counts as empty; texts without words are
    alike.  An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = (with_successor(texts)
              .withColumn("n_chars", F.char_length("text").cast("long"))
              .withColumn("edited", F.concat(F.left("text", F.col("n_chars").cast("int") - half),
                                             F.left("next_text", half))))
    marked = winnow(edited, {"text": "own", "edited": "copy"}).select(
        "bucket", "place", "guest", "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        "own", "copy", hashes("own").alias("own_hashes"), hashes("copy").alias("copy_hashes"))
    following = F.lead("own_hashes").over(Window.partitionBy("bucket").orderBy("place"))
    return marked.withColumn("next_hashes", following).where("guest = 0").select(
        "doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"),
        as_text("copy").alias("edited_fingerprint"),
        likeness("own_hashes", "copy_hashes").alias("near_edited"),
        likeness("own_hashes", "next_hashes").alias("near_next"))
