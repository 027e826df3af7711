"""Quality rules that filter out short, repetitive or mostly boilerplate documents.

The first pass computes each normalized line's document frequency per host; only hashes are
shuffled. Frequent lines stay in a DataFrame that is joined to each text's line hashes, so there is
no limit on their number per host. Candidate near duplicates are compared so that one representative
keeps their shared lines. The final pass removes each document's frequent lines and evaluates the
remaining text. Only built-in Spark expressions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from reelchatter.functions.columns import pushdown_barrier
from reelchatter.llm.columns import (
    pack_row,
    let,
    text_key,
    unpack_row_with_text,
    text_or_empty,
)
from reelchatter.operators.joins import lookup_join
from reelchatter.parallel import repartition_if_small
from reelchatter.scratch import materialize, materialize_with_cleanup

# Word delimiters other than the space. Together with it, they match Java's \s.
_OTHER_SPACES = "\t\n\x0b\x0c\r"
_WINDOW_WORDS = 5
# Wide enough for any array index.
_POSITION_BITS = 31
_LINE = ["host_key", "line"]
_TEXT = ["host_key", "text_key"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document quality filter.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated five-word shingles. A line is boilerplate if it
    occurs in more than ``max_line_documents`` distinct texts of one ``host``, regardless of host
    size. Set ``max_line_percent`` to also require more than that percentage of the host's texts. A
    document is ``depleted`` if boilerplate removal leaves fewer than ``min_words`` words, or less
    than ``min_percent_left`` of its words. Texts are near duplicates if the Jaccard similarity of
    their five-word shingles is at least ``copy_percent``.
    """

    host: str = "source"
    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 10
    max_line_percent: float = 0.0
    min_percent_left: int = 25
    copy_percent: int = 75

    def __post_init__(self):
        if self.max_line_percent < 0:
            raise ValueError("max_line_percent must not be negative")


def assess_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, full-text quality metrics and rule results for each row.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``. ``base_failed`` flags a base rule failure. ``kept`` also requires enough
    words (``n_words_left``) after removing boilerplate (``n_removed_lines``). Null or empty text
    has all-zero metrics and fails. Null hosts are grouped as one host. Duplicate rows and exact
    duplicate texts each get a row but count once, so duplicating a document does not turn its lines
    into boilerplate. Near duplicates count separately, but one representative keeps the lines that
    are frequent only because of them. Empty input returns no rows, and other columns are ignored.
    """
    evaluated = _evaluate_rules(
        docs.select("doc_id", "text", col(rules.host).alias("host")), "host", rules
    )
    text = col("text")
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    metrics = {
        "n_words": col("n_words"),
        "word_chars": col("word_chars"),
        "n_symbols": length(text) - length(regexp_replace(text, "[#*$%&|<>]+", "")),
        "n_dup_lines": let(
            non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": col("n_repeat_words"),
    }
    return evaluated.select(
        "doc_id",
        *(metric.cast("bigint").alias(name) for name, metric in metrics.items()),
        "base_failed",
        "kept",
        *(col(name).cast("bigint") for name in ("n_removed_lines", "n_words_left")),
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the documents that pass ``assess_documents``, with boilerplate lines removed.

    ``n_chars`` is updated when the text changes. All other columns pass through.
    """
    return unpack_row_with_text(
        _evaluate_rules(docs, rules.host, rules).where("kept"), col("text_left")
    )


def _find_boilerplate(docs: DataFrame, host_col: str, rules: QualityRules) -> DataFrame:
    """Return one row per distinct (host, text) that has lines to remove.

    ``frequent`` holds the sorted ``_salted_line_hash`` values of those lines.
    """
    keyed_docs = repartition_if_small(
        docs.select("doc_id", _host_key(host_col), text_or_empty().alias("text"))
    )
    keyed_docs = keyed_docs.select("*", text_key())
    texts = materialize(
        keyed_docs.groupBy(*_TEXT, _tokenize_lines().alias("lines")).agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    frequent_lines = materialize(_find_frequent_lines(texts, rules))
    n_words = aggregate("lines.words", lit(0).cast("bigint"), lambda acc, x: acc + x)
    with_word_counts = texts.select(
        *_TEXT, "doc_id", "lines", pushdown_barrier(n_words).alias("n_words")
    )
    lines = with_word_counts.select(*_TEXT, "doc_id", "n_words", inline("lines"))
    removal_stats = materialize(
        lookup_join(lines, frequent_lines, _LINE, ["text_key"], "semi")
        .groupBy(*_TEXT, "doc_id", "n_words")
        .agg(F.sum("words").alias("lost"), collect_set("line").alias("lines"))
    )
    lines_to_remove = coalesce(array_except("lines", "spared"), "lines")
    return (
        removal_stats.join(
            _find_exempt_lines(keyed_docs, removal_stats, frequent_lines, rules),
            _TEXT,
            "left",
        )
        .select(
            *_TEXT,
            sort_array(transform(lines_to_remove, _salted_line_hash)).alias("frequent"),
        )
        .where(size("frequent") > 0)
    )


def _find_frequent_lines(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each host's frequent lines, with their document frequency as ``holders``."""
    # Append a null sentinel line to every text, so its count is the host's total number of texts.
    lines = array_append(array_distinct("lines.line"), lit(None).cast("bigint"))
    counts = materialize(
        texts.select("host_key", explode_outer(lines).alias("line"))
        .groupBy(*_LINE)
        .agg(count("*").alias("holders"))
        .where(col("holders") > rules.max_line_documents)
    )
    host_totals = counts.where("line IS NULL").select(
        "host_key", col("holders").alias("texts")
    )
    return (
        lookup_join(
            counts.where("line IS NOT NULL"), host_totals, ["host_key"], ["line"]
        )
        .where(100 * col("holders") > rules.max_line_percent * col("texts"))
        .drop("texts")
    )


def _find_exempt_lines(
    keyed_docs: DataFrame,
    removal_stats: DataFrame,
    frequent_lines: DataFrame,
    rules: QualityRules,
) -> DataFrame:
    """Return near-duplicate group representatives, with their exempt lines as ``spared``.

    A line's representative (``keeper``) is the text most affected by removal, among those that
    contain the line and pass the base rules. Its group consists of its near duplicates and the
    depleted texts containing the line. The line is exempt unless it is also frequent outside that
    group. A representative with no near duplicate qualifies only if the depleted texts alone make
    the line frequent. A representative that is a near duplicate of another is dropped in its favour.
    """
    candidates = materialize(
        _find_exemption_candidates(removal_stats, frequent_lines, rules)
    )
    if candidates.isEmpty():
        return candidates.select(*_TEXT, array("line").alias("spared")).limit(0)
    candidate_keys = materialize(candidates.select(*_TEXT).distinct())
    candidate_texts = materialize(
        lookup_join(keyed_docs, candidate_keys, _TEXT, ["doc_id"], "semi")
        .dropDuplicates(_TEXT)
        .select(*_TEXT, "text", pushdown_barrier(_word_stats(col("text"))).alias("of"))
        .select(*_TEXT, "text", "of.*")
        .select(*_TEXT, "text", _fails_base_rules(rules).alias("failed"))
    )
    precedence = struct(~col("depleted"), -col("lost"), "doc_id", "text_key")
    representatives = materialize(
        candidates.join(candidate_texts.where("NOT failed"), _TEXT, "semi")
        .groupBy(*_LINE)
        .agg(F.min(precedence).text_key.alias("keeper"))
    )
    candidates = lookup_join(candidates, representatives, _LINE, ["text_key"])
    near_duplicates = materialize(
        _flag_near_duplicates(candidates, candidate_texts, rules)
    )
    in_group = col("is_copy") | col("depleted") | (col("text_key") == col("keeper"))
    is_valid_group = (count("is_copy") > 0) | (
        count_if("depleted") > rules.max_line_documents
    )
    n_outside_group = col("holders") - count_if(in_group)
    exempt_lines = materialize(
        candidates.join(near_duplicates, [*_TEXT, "keeper"], "left")
        .groupBy(*_LINE, "keeper", "holders")
        .agg(
            (is_valid_group & (n_outside_group <= rules.max_line_documents)).alias(
                "is_spared"
            )
        )
        .where("is_spared")
    )
    representative_keys = exempt_lines.select(
        "host_key", col("keeper").alias("text_key")
    )
    superseded = near_duplicates.join(exempt_lines, ["host_key", "keeper"], "semi")
    return (
        candidates.join(representative_keys, _TEXT, "semi")
        .join(superseded, _TEXT, "anti")
        .join(exempt_lines.select(*_LINE), _LINE, "semi")
        .groupBy(*_TEXT)
        .agg(collect_list("line").alias("spared"))
    )


def _find_exemption_candidates(
    removal_stats: DataFrame, frequent_lines: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return a row per heavily affected text and ``line`` that is frequent only due to such texts.

    A text is heavily affected if it is ``depleted`` or retains under ``copy_percent`` of its words.
    """
    n_words = col("n_words")
    n_words_left = col("n_words") - col("lost")
    affected_lines = (
        removal_stats.withColumn(
            "depleted", _has_too_few_words_left(n_words_left, rules)
        )
        .where(col("depleted") | (100 * n_words_left < rules.copy_percent * n_words))
        .select(*_TEXT, "doc_id", "lost", "depleted", explode("lines").alias("line"))
    )
    candidate_lines = materialize(
        frequent_lines.join(affected_lines.groupBy(*_LINE).count(), _LINE)
        .where(col("holders") - col("count") <= rules.max_line_documents)
        .drop("count")
    )
    return lookup_join(affected_lines, candidate_lines, _LINE, ["text_key"])


def _flag_near_duplicates(
    candidates: DataFrame, candidate_texts: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return the candidates that are near duplicates of a ``keeper``, flagged with ``is_copy``."""
    shingles = let(_split_words(lower("text")), _distinct_shingle_hashes)
    pairs = candidates.where("text_key != keeper").select(*_TEXT, "keeper").distinct()
    representative_shingles = materialize(
        candidate_texts.withColumnRenamed("text_key", "keeper")
        .join(
            candidates.select("host_key", "keeper").distinct(),
            ["host_key", "keeper"],
            "semi",
        )
        .select("host_key", "keeper", shingles.alias("original"))
    )

    def is_near_duplicate(hashes: Column) -> Column:
        n_shared = size(array_intersect(hashes, "original"))
        n_total = size(hashes) + size("original")
        threshold = lit(rules.copy_percent).cast("bigint")
        return (100 + threshold) * n_shared >= threshold * n_total

    return (
        lookup_join(
            pairs.join(candidate_texts, _TEXT),
            representative_shingles,
            ["host_key", "keeper"],
            ["text_key"],
        )
        .select(
            *_TEXT,
            "keeper",
            pushdown_barrier(let(shingles, is_near_duplicate)).alias("is_copy"),
        )
        .where("is_copy")
    )


def _distinct_shingle_hashes(words: Column) -> Column:
    """Return the distinct hashes of all full-length shingles. A shorter text is one shingle."""
    starts = sequence(lit(1), greatest(size(words) - _WINDOW_WORDS + 1, lit(1)))
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, _WINDOW_WORDS))
    )
    return array_distinct(hashes)


def _host_key(host_col: str) -> Column:
    return xxhash64(host_col).alias("host_key")


def _normalize_line(line: Column) -> Column:
    """Trim and collapse whitespace, and replace each run of digits with 0."""
    normalized = regexp_replace(
        regexp_replace(line, r"\s{2,}|[\t-\r]", " "), "[0-9]+", "0"
    )
    # Few lines need normalizing, and one regex search is much cheaper than two replacements.
    needs_normalizing = line.contains("  ") | line.rlike(r"[0-9\t-\r]")
    return trim(when(needs_normalizing, normalized).otherwise(line))


def _line_hash(evened: Column) -> Column:
    """Return a case-insensitive hash of a normalized line, or null if the line is blank."""
    return when(evened != "", xxhash64(lower(evened)))


def _tokenize_lines() -> Column:
    """Return the hash (``line``) and word count (``words``) of each non-blank line of ``text``."""

    def to_line_struct(evened: Column) -> Column:
        n_spaces = octet_length(evened) - octet_length(replace(evened, lit(" ")))
        return struct(_line_hash(evened).alias("line"), (n_spaces + 1).alias("words"))

    return transform(
        array_remove(transform(split("text", "\n"), _normalize_line), ""),
        to_line_struct,
    )


def _salted_line_hash(line_hash: Column) -> Column:
    """Salt a line hash with its ``text_key``.

    Repeated hashes would compress so well that a large table could look small enough to broadcast.
    """
    return line_hash.bitwiseXOR(xxhash64("text_key"))


def _evaluate_rules(docs: DataFrame, host_col: str, rules: QualityRules) -> DataFrame:
    boilerplate = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_boilerplate(docs, host_col, rules)
    )
    packed = repartition_if_small(
        docs.select(pack_row(), "doc_id", _host_key(host_col), text_key())
    )
    joined = lookup_join(packed, boilerplate, _TEXT, ["doc_id"], "left")
    text = coalesce("row.text", lit(""))
    metrics = struct(
        _word_stats(text).alias("words"), _remove_frequent_lines(text).alias("removal")
    )
    with_metrics = joined.select(
        "row", "doc_id", pushdown_barrier(metrics).alias("of")
    ).select("row", "doc_id", text.alias("text"), "of.words.*", "of.removal.*")
    n_words_left = col("n_words") - col("n_removed_words")
    base_failed = _fails_base_rules(rules)
    passes_rules = ~base_failed & ~_has_too_few_words_left(n_words_left, rules)
    return with_metrics.withColumns(
        {"n_words_left": n_words_left, "base_failed": base_failed, "kept": passes_rules}
    )


def _fails_base_rules(rules: QualityRules) -> Column:
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    return (n_words < rules.min_words) | is_repetitive


def _has_too_few_words_left(n_words_left: Column, rules: QualityRules) -> Column:
    return (n_words_left < rules.min_words) | (
        100 * n_words_left < rules.min_percent_left * col("n_words")
    )


def _word_stats(text: Column) -> Column:
    def compute_stats(words: Column) -> Column:
        return struct(
            size(words).cast("bigint").alias("n_words"),
            length(concat_ws("", words)).alias("word_chars"),
            _count_repeated_words(words).cast("bigint").alias("n_repeat_words"),
        )

    return let(_split_words(text), compute_stats)


def _split_words(text: Column) -> Column:
    """Split text on whitespace, using a single-character delimiter to avoid regex matching."""
    for space in _OTHER_SPACES:
        text = replace(text, lit(space), lit(" "))
    return array_remove(split(text, " "), "")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by shingles that occur more than once.

    Most texts have no duplicate shingle hashes. In the rest, only shingles that share a hash are
    built as strings and compared. A shingle truncated by the end of the text never matches another.
    """

    def words_after(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(1, _WINDOW_WORDS)]

    def build_shingle(candidate: Column) -> Column:
        start = candidate.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        shingle = concat_ws(" ", get(words, start), *words_after(start))
        return struct(shingle.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(_WINDOW_WORDS))

        return aggregate(
            transform(starts, count_newly_covered), lit(0), lambda acc, x: acc + x
        )

    def count_from_hashes(hashes: Column) -> Column:
        # Pack the hash and position into one integer, which sorts much faster than a struct.
        packed = transform(
            hashes, lambda x, start: shiftleft(x, _POSITION_BITS) + start
        )
        candidates = _entries_with_duplicate_keys(
            packed, lambda x: shiftright(x, _POSITION_BITS)
        )
        repeated = _entries_with_duplicate_keys(
            transform(candidates, build_shingle), lambda x: x.words
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            let(sort_array(repeated.start), count_covered_words)
        )

    return let(
        transform(words, lambda word, start: xxhash64(word, *words_after(start))),
        count_from_hashes,
    )


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose ``key`` is not unique. It must be their leading sort key."""

    def filter_to_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate_key(entry: Column, index: Column) -> Column:
            prev_key = key(get(sorted_entries, index - 1))
            next_key = key(get(sorted_entries, index + 1))
            return (key(entry) == prev_key) | (key(entry) == next_key)

        return F.filter(sorted_entries, has_duplicate_key)

    return let(sort_array(entries), filter_to_duplicates)


def _remove_frequent_lines(text: Column) -> Column:
    """Remove ``frequent`` lines, returning removal counts and ``text_left`` (null if unchanged)."""

    def flag_line(line: Column) -> Column:
        salted_hash = _salted_line_hash(let(_normalize_line(line), _line_hash))
        is_frequent = let(
            salted_hash, lambda x: _sorted_array_contains(x, col("frequent"))
        )
        should_remove = coalesce(
            when(col("frequent").isNotNull(), is_frequent), lit(False)
        )
        return struct(line.alias("line"), should_remove.alias("goes"))

    def remove_flagged(lines: Column) -> Column:
        removed = F.filter(lines, lambda x: x.goes).line
        remaining_text = array_join(F.filter(lines, lambda x: ~x.goes).line, "\n")
        return struct(
            size(removed).alias("n_removed_lines"),
            size(_split_words(array_join(removed, " "))).alias("n_removed_words"),
            when(size(removed) > 0, remaining_text).alias("text_left"),
        )

    return let(transform(split(text, "\n"), flag_line), remove_flagged)


def _sorted_array_contains(value: Column, sorted_array: Column) -> Column:
    """Check for ``value`` by binary search. The array must be non-empty and sorted ascending."""

    def step(index: Column, exponent: Column) -> Column:
        next_index = index + F.pow(2, exponent).cast("int")
        return when(get(sorted_array, next_index) <= value, next_index).otherwise(index)

    exponents = sequence(ceil(log2(size(sorted_array))), lit(0))
    return get(sorted_array, aggregate(exponents, lit(0), step)) == value
