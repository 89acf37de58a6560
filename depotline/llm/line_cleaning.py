"""Line-first cleaning: drop bad lines, then reject documents that lost too much of their text.

Every line is judged on its own by three rules: its punctuation (it ends like a sentence and isn't
littered with symbols), navigation (menus and table rows, recognised by their separators) and
boilerplate phrases. What remains is the cleaned text. A document is rejected when too few of its
words remain, or by two checks of the whole text: it is very short, or mostly repeats itself.

Everything is built-in column functions over one row at a time: no shuffle, no Python workers.
NULL and empty texts have no words and are rejected as too short; other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import WHITE_SPACE, WORD, WORD_GAP, count_words, fresh_name, read_documents

#: How a sentence ends, also inside closing quotes and brackets. Thai and Lao write no mark at its end.
SENTENCE_END = (
    r"[.!?:;…。｡！？：；।॥؟؛۔։።፧။។៕།\p{IsThai}\p{IsLao}]"
    r"[\"'”’»)\]」』）]*$"
)
#: Three symbols or separators within a few words: littered prose, a menu or a table row.
LITTER = r"(?:(?:[#*$%&|<>›»•·]|!!)\S*\s+(?:\S+\s+)?\S*?){2}(?:[#*$%&|<>›»•·]|!!)"
#: Phrases that make a line boilerplate, if it is no longer than a notice or a button.
BOILERPLATE = (
    r"\b(all rights reserved|licensed under|terms of (use|service)|privacy policy|cookie policy|"
    r"accept (all )?cookies|enable javascript|read more|click here|sign (in|up)|log in|subscribe to|"
    r"tous droits réservés|alle rechte vorbehalten|todos los derechos reservados)\b"
)
NOTICE_CHARS = 200
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def is_good_line(line: Column) -> Column:
    """True for a line that ends like a sentence and is neither littered, a menu nor boilerplate."""
    notice = (F.length(line) <= NOTICE_CHARS) & F.lower(line).rlike(BOILERPLATE)
    return F.substring(F.rtrim(line), -5, 5).rlike(SENTENCE_END) & ~line.rlike(LITTER) & ~notice


def count_repeated_words(words: Column, position_bits: Column) -> Column:
    """How many of ``words`` lie in a window of three consecutive words that occurs twice or more.

    A window's hash and position share one long, the position in the low ``position_bits``, so that
    sorting longs brings equal windows together; neighbours count as equal only if their words are.
    """
    first_hash = F.call_function("shiftleft", F.expr("1L"), position_bits)
    position = lambda packed: packed.bitwiseAND(first_hash - 1).cast("int")
    word = lambda i: F.get(words, i)

    def pack(i: Column) -> Column:
        window = F.xxhash64(word(i), word(i + 1), word(i + 2))
        return F.call_function("shiftleft", window, position_bits).bitwiseOR(i.cast("long"))

    def same(a: Column, b: Column) -> Column:
        i, j = position(a), position(b)
        close = F.call_function("shiftright", a.bitwiseXOR(b), position_bits) == 0
        return close & (word(i) == word(j)) & (word(i + 1) == word(j + 1)) & (word(i + 2) == word(j + 2))

    def repeated_starts(packed: Column) -> Column:
        followed = lambda k: F.get(packed, k + 1)
        pairs = F.transform(packed, lambda x, k: F.when(same(x, followed(k)), F.array(position(x), position(followed(k)))))
        return F.array_sort(F.array_distinct(F.flatten(F.array_compact(pairs))))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda x, k: F.least(F.get(starts, k + 1) - x, F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    # A one-element array stands for a local variable: its value is computed once per row.
    packed = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), pack))
    starts = F.transform(F.array(packed), repeated_starts)
    return F.when(F.size(words) >= 3, F.get(F.transform(starts, covered), F.lit(0))).otherwise(0).cast("long")


def judge_documents(
    docs: DataFrame,
    text: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_kept_percent: int = 50,
    out: str = "cleaning",
) -> DataFrame:
    """Add ``out``, a struct with each document's counts, its cleaned text and the verdict ``kept``.

    ``base_failed`` tells documents under ``min_words`` words or with over ``max_repeat_percent``
    of them in repeated three-word windows. ``kept`` also needs ``min_kept_percent`` of the words to
    survive line cleaning.
    """
    parts, counts, bits = (fresh_name(docs, name) for name in ("_parts", "_counts", "_bits"))
    column = F.coalesce(docs[text], F.lit(""))
    lines = F.filter(F.split(column, "\n"), lambda line: line.rlike(WORD))
    trimmed = F.btrim(column, F.lit(WHITE_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_GAP))
    split = docs.withColumn(parts, F.struct(lines.alias("lines"), words.alias("words")))
    split = split.withColumn(bits, F.length(F.bin(F.size(F.col(parts)["words"]))))
    lines, words = F.col(parts)["lines"], F.col(parts)["words"]
    good = F.filter(lines, is_good_line)
    found = F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(column, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        count_repeated_words(words, F.col(bits)).alias("n_repeat_words"),
        good.alias("good"),
        F.size(lines).alias("n_lines"),
    )
    # Exploding an array of one keeps a later filter on the verdict from repeating all of this.
    counted = split.select("*", F.explode(F.array(found)).alias(counts))
    c = F.col(counts)
    clean = F.array_join(c["good"], "\n")
    n_kept = F.when(F.size(c["good"]) == c["n_lines"], c["n_words"]).otherwise(count_words(clean))
    failed = (c["n_words"] < min_words) | (100 * c["n_repeat_words"] > max_repeat_percent * c["n_words"])
    return counted.withColumn(
        out,
        F.struct(
            *(c[name].alias(name) for name in COUNTS),
            clean.alias("clean_text"),
            n_kept.alias("n_kept_words"),
            failed.alias("base_failed"),
            (~failed & (100 * n_kept >= min_kept_percent * c["n_words"])).alias("kept"),
        ),
    ).drop(parts, counts, bits)


def clean_documents(docs: DataFrame, **limits: int) -> DataFrame:
    """The documents worth keeping, with their bad lines removed; columns as in ``docs``.

    ``n_chars``, where there is such a column, is the length of the cleaned text.
    """
    verdict = fresh_name(docs, "_cleaning")
    kept = judge_documents(docs, out=verdict, **limits).where(F.col(verdict)["kept"])
    cleaned = {"text": F.col(verdict)["clean_text"]}
    if "n_chars" in docs.columns:
        cleaned["n_chars"] = F.length(cleaned["text"]).cast(docs.schema["n_chars"].dataType)
    return kept.withColumns(cleaned).select(*docs.columns)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text statistics and whether it is worth keeping after line cleaning."""
    judged = judge_documents(read_documents(spark, source_dir).select("doc_id", "text"))
    names = (*COUNTS, "n_kept_words", "base_failed", "kept")
    return judged.select("doc_id", *(F.col("cleaning")[name].alias(name) for name in names))
