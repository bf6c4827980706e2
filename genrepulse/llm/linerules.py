"""Quality rules for web documents: shape of the text, and lines a host repeats.

Menus, notices and footers stand on page after page of a host.  Lines are
normalised and hashed, and for every host the documents that hold a line are
counted.  Lines in more documents than allowed are removed, and a document that
loses most of its words with them is rejected.

Copies of one text count as one document: removing copies is the work of a
deduplication, and without this rule a text published often would count as
boilerplate of its host.

Everything runs as SQL functions and joins.  What crosses the network is a
hash for each line, and texts only if the cleaned texts are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genrepulse.llm.common import ScratchTables, as_record, corpus_table, named, unpack

#: A line is removed when more documents of its host hold it.
MOST_DOCUMENTS = 20
#: Share of its words that a document must keep.
LEAST_LEFT = 0.5

SPACES = " \t\n\x0b\f\r"
ANY_SPACE = r"[\x20\x09-\x0D]+"


def _words(text: Column) -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, ANY_SPACE))


def text_shape(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts that tell prose from lists, code and repetition.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, the
    characters that prose rarely has (``#*$%&|<>``); ``n_dup_lines``, the lines
    with a word that equal an earlier line; ``n_repeat_words``, the words inside
    windows of three words that the text has more than once.  A null text counts
    as empty.  Input columns of these names are replaced.

    Windows are compared by a 64-bit hash.
    """
    value = F.coalesce(named(text), F.lit(""))
    split = docs.select(as_record(docs), value.alias("value"), _words(named(text)).alias("words"))

    # Most texts repeat no window.  In the others windows are sorted by hash, so that
    # equal ones are neighbours, and each repeated one covers three words.
    hashes = F.expr(
        """transform(slice(words, 1, greatest(size(words) - 2, 0)),
        (word, i) -> xxhash64(word, words[i + 1], words[i + 2]))"""
    )
    covered = F.expr(
        """CASE WHEN size(array_distinct(hashes)) = size(hashes) THEN 0L ELSE aggregate(
            flatten(transform(
                array(sort_array(transform(hashes, (hash, i) -> struct(hash, i AS at)))),
                windows -> sort_array(transform(
                    filter(windows, (w, i) -> w.hash <=> get(windows, i - 1).hash OR w.hash <=> get(windows, i + 1).hash),
                    w -> w.at)))),
            struct(0 AS upto, 0L AS n),
            (seen, at) -> struct(at + 3 AS upto, seen.n + at + 3 - greatest(at, seen.upto) AS n)).n END"""
    )
    lines = F.filter(F.split("value", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return unpack(
        split.withColumn("hashes", hashes).withColumn("lines", lines),
        docs.columns,
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.char_length(F.array_join("words", "")).cast("long"),
            "n_symbols": (
                F.char_length("value") - F.char_length(F.regexp_replace("value", r"[#*$%&|<>]+", ""))
            ).cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "n_repeat_words": covered,
        },
    )


def _numbered_lines(text: Column) -> Column:
    """(at, hash, words) of every line with a word, whatever its case, spacing and digits."""
    spaced = F.regexp_replace(text, r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]", " ")
    plain = F.lower(F.regexp_replace(spaced, "[1-9]", "0"))
    lines = F.transform(F.split(plain, "\n"), lambda line, at: F.struct(at.alias("at"), F.btrim(line).alias("line")))
    return F.transform(
        F.filter(lines, lambda x: x["line"] != ""),
        lambda x: F.struct(
            x["at"].alias("at"),
            F.xxhash64(x["line"]).alias("hash"),
            (F.char_length(x["line"]) - F.char_length(F.replace(x["line"], F.lit(" "))) + 1).alias("words"),
        ),
    )


def remove_common_lines(
    docs: DataFrame,
    host: str = "host",
    text: str = "text",
    most_documents: int = MOST_DOCUMENTS,
    least_left: float = LEAST_LEFT,
) -> DataFrame:
    """``docs`` with ``cleaned``, ``removed_words`` and ``depleted``.

    ``cleaned`` is the text without the lines that more than ``most_documents``
    different texts of the same host have; lines are compared in lower case,
    with any white space as one space and any digit as 0.  A document is
    ``depleted`` when fewer than ``least_left`` of its words are left.  Null is
    a host like any other.  A null text stays null and is never depleted, nor
    is one without words.  Repeated rows get equal results.  Input columns of
    these names are replaced.
    """
    # 128 bits name a text of a host; equal rows share their result.
    key = F.struct(*[F.xxhash64(F.lit(seed), named(host), named(text)) for seed in (1, 2)])
    read = docs.select(named(host).alias("host"), key.alias("key"), _numbered_lines(named(text)).alias("lines"))
    n_words = F.aggregate("lines", F.lit(0), lambda n, line: n + line["words"])
    lines = ScratchTables(docs.sparkSession, "lines").write(
        read.select("host", "key", n_words.alias("n_words"), F.inline("lines"))
    )
    common = (
        lines.select("host", "hash", "key")
        .distinct()
        .groupBy("host", "hash")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > most_documents)
        .select(F.col("host").alias("its_host"), F.col("hash").alias("its_hash"))
    )
    here = F.col("host").eqNullSafe(F.col("its_host")) & (F.col("hash") == F.col("its_hash"))
    removed = (
        lines.join(common, here, "left_semi")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(F.struct("at", "words"))).alias("removed"), F.first("n_words").alias("n_words"))
    )

    # The kept lines lie between one removed line and the next.
    cleaned = F.expr(
        """array_join(flatten(transform(sequence(0, size(removed)), i -> slice(split(value, '\n'),
        coalesce(get(removed, i - 1).at, -1) + 2,
        coalesce(get(removed, i).at, size(split(value, '\n'))) - coalesce(get(removed, i - 1).at, -1) - 1))), '\n')"""
    )
    lost = F.coalesce(F.aggregate("removed", F.lit(0), lambda n, line: n + line["words"]), F.lit(0)).cast("long")
    joined = docs.select(as_record(docs), key.alias("key")).join(removed, "key", "left")
    value = F.col("record").getField(text)
    return unpack(
        joined.withColumn("value", value),
        docs.columns,
        {
            "cleaned": F.when(F.col("removed").isNull(), F.col("value")).otherwise(cleaned),
            "removed_words": lost,
            "depleted": F.coalesce(F.col("n_words") - lost < least_left * F.col("n_words"), F.lit(False)),
        },
    )


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and verdict of every document; its source stands for the host."""
    shaped = text_shape(corpus_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return remove_common_lines(shaped, host="source").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~F.col("depleted")).alias("kept"),
    )
