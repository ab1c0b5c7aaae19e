"""Quality filters for repetition within a document and boilerplate across a host's documents.

Uses only built-in Spark SQL functions. Corpus-wide aggregations shuffle only line hashes; document
text is shuffled only if the cleaned text is selected.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.joins import join_lookup
from riskframe.llm.words import WORD_PATTERN
from riskframe.llm.workers import text_or_empty
from riskframe.sources.files import ScratchSpace, materialize

REPEAT_WINDOW = 8

_SYMBOL = r"[#*$%&|<>]"
_NOT_LETTERS = r"[^\p{L}\p{M}]+"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters.

    A document needs at least ``min_words`` words before and after cleaning, with at most
    ``max_repeat_percent`` of its words in repeated n-grams. A line is boilerplate for a host when
    it appears in more than ``max_line_documents`` of the host's distinct texts and in more than
    ``max_line_share`` of them. A document that loses more than ``max_removed_percent`` of its
    words is flagged as ``depleted``.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_line_documents: int = 4
    max_line_share: float = 0.005
    max_removed_percent: int = 50


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` once, so Spark does not re-evaluate it on each use in an array function."""
    return F.transform(F.array(value), body)[0]


def _indices(count: Column) -> Column:
    empty = F.array().cast("array<int>")
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(empty)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _count_duplicates(values: Column) -> Column:
    return (F.size(values) - F.size(F.array_distinct(values))).cast("long")


def _find_repeated_starts(ordered: Column) -> Column:
    """Return the sorted starts of repeated hashes, given (hash, start) pairs sorted by hash."""

    def is_repeated(ngram: Column, index: Column) -> Column:
        prev_hash, next_hash = (
            F.get(ordered, index + step)["hash"] for step in (-1, 1)
        )
        return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

    return F.sort_array(F.filter(ordered, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_new_words(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

    return _total(F.transform(starts, count_new_words))


def _count_repeated_words(word_hashes: Column) -> Column:
    """Count words covered by repeated n-grams. Most texts have none and skip the sort."""

    def count_covered(ngram_hashes: Column) -> Column:
        ngrams = F.transform(
            ngram_hashes,
            lambda ngram, start: F.struct(ngram.alias("hash"), start.alias("start")),
        )
        starts = _let(F.sort_array(ngrams), _find_repeated_starts)
        return F.when(
            _count_duplicates(ngram_hashes) > 0, _let(starts, _count_covered_words)
        ).otherwise(0)

    starts = _indices(F.size(word_hashes) - REPEAT_WINDOW + 1)
    return _let(
        F.transform(
            starts, lambda i: F.xxhash64(F.slice(word_hashes, i + 1, REPEAT_WINDOW))
        ),
        count_covered,
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of word, symbol and repetition counts. ``text`` must not be null."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_stats(words: Column) -> Column:
        hashes = F.transform(words, lambda word: F.xxhash64(word))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
            _let(lines, _count_duplicates).alias("n_dup_lines"),
            _let(hashes, _count_repeated_words).alias("n_repeat_words"),
        )

    return _let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_stats)


def _row_key(host_col: str) -> Column:
    return F.struct(
        F.col("doc_id"), F.xxhash64(host_col, text_or_empty()).alias("content")
    )


def _hash_lines(docs: DataFrame, host_col: str) -> DataFrame:
    """Return one row per line containing a letter, hashed on its host and lowercased letters."""
    line_hashes = F.transform(
        F.split(text_or_empty(), "\n"),
        lambda line: _let(
            F.regexp_replace(F.lower(line), _NOT_LETTERS, ""),
            lambda letters: F.struct(
                F.when(letters != "", F.xxhash64(host_col, letters)).alias("line"),
                F.regexp_count(line, F.lit(WORD_PATTERN)).alias("words"),
            ),
        ),
    )
    keyed = docs.select(
        _row_key(host_col).alias("row"),
        F.xxhash64(host_col).alias("host"),
        line_hashes.alias("lines"),
    )
    exploded = keyed.select(
        "row", "host", F.posexplode_outer("lines").alias("number", "hashed")
    )
    return exploded.select("row", "host", "number", "hashed.*").filter(
        "line IS NOT NULL"
    )


def _find_boilerplate(docs: DataFrame, host_col: str, rules: QualityRules) -> DataFrame:
    """Return the boilerplate line ``numbers`` and their total ``words`` per affected document."""
    with ScratchSpace(docs.sparkSession, "line-counts") as scratch:
        lines = scratch.table(_hash_lines(docs, host_col))
        agg_exprs = F.count_distinct("row.content").alias("texts"), F.count("*").alias(
            "uses"
        )
        host_counts = scratch.table(
            lines.groupBy("host").agg(*agg_exprs).toDF("host", "host_texts", "rows")
        )
        repeated = lines.groupBy("host", "line").agg(*agg_exprs)
        repeated = repeated.filter(F.col("texts") > rules.max_line_documents)
        frequent = join_lookup(
            repeated, host_counts, "host", weight="rows", spread="line"
        ).filter(F.col("texts") > rules.max_line_share * F.col("host_texts"))
        frequent = scratch.table(frequent.select("line", "uses"))
        matches = join_lookup(lines, frequent, "line", weight="uses", spread="row")
        matched_lines = F.collect_set(F.struct("number", "words"))
        boilerplate = matches.groupBy("row").agg(
            matched_lines["number"].alias("numbers"),
            _total(matched_lines["words"]).alias("words"),
        )
        return materialize(boilerplate, "boilerplate")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def rebuild_text(lines: Column) -> Column:
        keep_indices = F.array_except(_indices(F.size(lines)), line_numbers)
        return F.array_join(F.transform(keep_indices, lambda i: F.get(lines, i)), "\n")

    return F.when(line_numbers.isNull(), text).otherwise(
        _let(F.split(text, "\n"), rebuild_text)
    )


def assess_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, statistics, flags, ``clean_text`` and original ``document``.

    ``base_failed`` means the original text fails the rules; ``depleted`` means too little remains
    after removing the host's boilerplate; ``kept`` means neither applies. Exact duplicates count
    as one text, so duplicating a document does not turn its lines into boilerplate.

    Null or empty text has no words and fails. Null hosts are grouped together. Texts are never
    truncated. Duplicate rows and null ids each produce an output row, and other columns pass
    through in ``document`` regardless of name. Empty input produces empty output.
    """
    with_stats = docs.select(
        _row_key(host_col).alias("row"),
        # Use a generator so a downstream filter on the flags does not recompute the statistics.
        F.explode_outer(F.array(text_statistics(text_or_empty()))).alias("counts"),
        F.struct("*").alias("document"),
    )
    n_words = F.col("counts.n_words")
    n_removed = F.coalesce("words", F.lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("counts.n_repeat_words") > rules.max_repeat_percent * n_words
    )
    depleted = (n_removed > 0) & (
        (n_words - n_removed < rules.min_words)
        | (100 * n_removed > rules.max_removed_percent * n_words)
    )
    # A shuffle hash join streams the documents, avoiding the sort of a sort-merge join.
    boilerplate = _find_boilerplate(docs, host_col, rules).hint("shuffle_hash")
    return with_stats.join(boilerplate, "row", "left").select(
        "row.doc_id",
        "counts.*",
        F.coalesce(F.array_size("numbers"), F.lit(0))
        .cast("long")
        .alias("n_removed_lines"),
        n_removed.alias("n_removed_words"),
        base_failed.alias("base_failed"),
        depleted.alias("depleted"),
        (~base_failed & ~depleted).alias("kept"),
        _remove_lines(F.col("document.text"), F.col("numbers")).alias("clean_text"),
        "document",
    )


def filter_by_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Keep passing documents and their columns, removing boilerplate and updating ``n_chars``."""
    cleaned = F.col("document").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        length = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withField("n_chars", length)
    passing_docs = assess_quality(docs, host_col, rules).filter("kept")
    return passing_docs.select(cleaned.alias("row")).select("row.*")
