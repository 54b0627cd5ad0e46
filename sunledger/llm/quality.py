"""Document quality rules based on repetition and divergence from per-language references.

Each document has two histograms: one over character classes and one over its language's most
common words. Both vary little across prose in the same language. All-caps text, symbol noise,
tables and keyword lists are outliers, as measured by the Jensen-Shannon distance.

Only DataFrame functions are used. Document text is read twice and never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.values import let
from sunledger.llm.columns import WORD, regex_matches, text_or_empty, word_windows
from sunledger.operators.joins import join_summary
from sunledger.scratch import materialise, scratch_scope

# Each character belongs to the first class it matches. A final catch-all class holds the rest.
_CHARACTER_CLASSES = (
    r"[\p{Ll}]",  # lower-case letters
    r"[\p{Lu}\p{Lt}]",  # upper-case and title-case letters
    r"[.,;:'\"()\-‐-―‘-‟«»…、。，]",  # prose punctuation
    r"[\p{L}\p{M}]",  # caseless letters and combining marks
    r"[\p{N}]",  # digits
    r"[!?¡¿]",  # exclamation and question marks
)
_N_CLASSES = len(_CHARACTER_CLASSES) + 2
_SYMBOLS = r"[#*$%&|<>]"
_UNKNOWN_LANGUAGE = ""
# Scripts that separate words with spaces have about twice this proportion of whitespace.
_MIN_SPACE_SHARE = 0.08

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Distances are in bits, from 0 (identical) to 1 (disjoint)."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_character_distance: float = 0.17
    max_word_distance: float = 0.3
    n_common_words: int = 16
    # Minimum sample sizes. Histograms of fewer characters or words are too noisy to score.
    min_judged_characters: int = 200
    min_judged_words: int = 100
    # Weight, in documents, of the script-level prior in a language's character reference.
    script_weight: int = 20


def assess(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute counts, distances and a pass/fail result for each ``(doc_id, text, lang)`` row.

    - ``n_words`` and ``word_chars``: words delimited by ASCII whitespace, and their code points.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated n-gram of ``repeat_window`` words.
    - ``base_failed``: too few words, or too many repeated words.
    - ``character_distance`` and ``word_distance`` from the language reference; null if not scored.
    - ``kept``: not ``base_failed`` and within the distance thresholds. The thresholds are relaxed
      for short texts to allow for sampling noise.

    A language's reference is the mean histogram of its typical documents in ``docs``, after
    deduplication. Its character histogram is shrunk towards that of all languages in the same
    script, more strongly the fewer documents it has, so languages of any size can be scored.

    Rows with a null language, or all rows if the column is missing, form one group that is scored
    on characters only. Null and empty texts have no words and fail, and long texts are not
    truncated. Duplicate rows and null ids are preserved, and empty input gives empty output. Other
    columns are ignored.
    """
    results = _evaluate_quality(docs, F.struct("doc_id"), rules)
    return results.select("row.doc_id", *results.columns[1:])


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess`, with all their columns.

    Rows are materialised with their metrics until the references are computed, which is cheaper
    than a shuffle join back to the results.
    """
    return _evaluate_quality(docs, F.struct("*"), rules).filter("kept").select("row.*")


def jensen_shannon(left: Column, right: Column) -> Column:
    """Compute the Jensen-Shannon distance, in bits, between two arrays of probabilities."""

    def half_kl_term(share: Column, share_sum: Column) -> Column:
        return F.when(share > 0, share * F.log2(2 * share / share_sum) / 2).otherwise(
            0.0
        )

    terms = F.zip_with(
        left, right, lambda p, q: half_kl_term(p, p + q) + half_kl_term(q, p + q)
    )
    return F.sqrt(F.abs(F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)))


def _language(docs: DataFrame) -> Column:
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    return F.coalesce(lang.cast("string"), F.lit(_UNKNOWN_LANGUAGE))


def _evaluate_quality(
    docs: DataFrame, passthrough: Column, rules: QualityRules
) -> DataFrame:
    rows = docs.select(passthrough, _language(docs), text_or_empty()).toDF(
        "row", "lang", "text"
    )
    with scratch_scope(docs.sparkSession) as materialise_result:
        common_words = _common_words(rows, rules.n_common_words)
        metrics = materialise_result(
            _measure(join_summary(rows, common_words, ["lang"], "left"), rules)
        )
        references = materialise_result(_reference_histograms(metrics, rules))

    def exceeds_threshold(
        distance_col: str, threshold: float, n_bins: int, sample_size_col: str
    ) -> Column:
        # A sample of size n from the reference has an expected divergence of
        # (bins - 1) / (8 ln 2 n). Allow about five times that for sampling noise.
        adjusted_threshold = F.sqrt(
            threshold**2 + F.try_divide(F.lit(n_bins - 1), F.col(sample_size_col))
        )
        return F.coalesce(F.col(distance_col) > adjusted_threshold, F.lit(False))

    has_language = F.col("lang") != _UNKNOWN_LANGUAGE
    distances = {
        "character_distance": F.when(
            F.col("n_chars") >= rules.min_judged_characters,
            jensen_shannon(F.col("class_shares"), F.col("usual_classes")),
        ),
        "word_distance": F.when(
            (F.col("n_words") >= rules.min_judged_words) & has_language,
            jensen_shannon(F.col("word_shares"), F.col("usual_words")),
        ),
    }
    is_rejected = (
        F.col("base_failed")
        | exceeds_threshold(
            "character_distance", rules.max_character_distance, _N_CLASSES, "n_chars"
        )
        | exceeds_threshold(
            "word_distance",
            rules.max_word_distance,
            rules.n_common_words + 1,
            "n_words",
        )
    )
    return (
        metrics.join(references, "lang", "left")
        .withColumns(distances)
        .select(
            "row",
            *COUNT_COLUMNS,
            "base_failed",
            (~is_rejected).alias("kept"),
            *distances,
        )
    )


def _common_words(rows: DataFrame, n_words: int) -> DataFrame:
    """Return each language's top words as a comma-separated string, excluding words with commas.

    Ranking by document frequency instead of term frequency stops one text from skewing the list.
    """
    word = F.explode(F.array_distinct(regex_matches(F.col("text"), WORD)))
    doc_words = rows.select("lang", word.alias("word")).filter(
        ~F.col("word").contains(",")
    )
    doc_freqs = doc_words.groupBy("lang", "word").count()
    # Spark keeps only the top rows of each task before shuffling for this window.
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = doc_freqs.withColumn("place", rank).filter(F.col("place") <= n_words)
    words_csv = F.array_join(F.sort_array(F.collect_list("word")), ",")
    return top_words.groupBy("lang").agg(words_csv.alias("common_words"))


def _measure(rows: DataFrame, rules: QualityRules) -> DataFrame:
    text = F.col("text")

    def compute_word_metrics(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            _count_repeated_words(words, rules.repeat_window).alias("n_repeat_words"),
            let(F.concat_ws("", words), _class_counts).alias("class_counts"),
            _word_counts(words, F.col("common_words"), rules.n_common_words).alias(
                "word_counts"
            ),
        )

    def sum_counts(counts_col: str) -> Column:
        return F.aggregate(counts_col, F.lit(0), lambda acc, count: acc + count)

    def normalise_counts(counts_col: str, total_col: str) -> Column:
        """Append a remainder bin, then divide each count by the total."""
        all_counts = F.array_append(
            counts_col, F.col(total_col) - sum_counts(counts_col)
        )
        return F.transform(
            all_counts, lambda count: count / F.greatest(total_col, F.lit(1))
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = rows.select(
        "row",
        "lang",
        F.length(text).alias("n_chars"),
        F.size(regex_matches(text, _SYMBOLS)).alias("n_symbols"),
        let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))).alias(
            "n_dup_lines"
        ),
        F.inline(F.array(let(regex_matches(text, WORD), compute_word_metrics))),
    ).withColumn("word_chars", sum_counts("class_counts"))
    n_words = F.col("n_words").cast("long")
    n_repeats = F.col("n_repeat_words").cast("long")
    failed = (n_words < rules.min_words) | (
        100 * n_repeats > rules.max_repeat_percent * n_words
    )
    return counts.select(
        "row",
        "lang",
        "n_chars",
        *[F.col(name).cast("long").alias(name) for name in COUNT_COLUMNS],
        failed.alias("base_failed"),
        normalise_counts("class_counts", "n_chars").alias("class_shares"),
        normalise_counts("word_counts", "n_words").alias("word_shares"),
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are compared by a 32-bit hash first, and by their text only when the hashes match.
    """

    def find_candidate_starts(hashes: Column) -> Column:
        packed = F.sort_array(
            F.transform(hashes, lambda high_bits, start: high_bits + start)
        )
        hash_matches = _adjacent_duplicates(
            packed, lambda entry: F.shiftright(entry, 32)
        )
        starts = F.transform(
            hash_matches, lambda entry: entry.bitwiseAND(0xFFFF_FFFF).cast("int")
        )
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(has_duplicates, starts).otherwise(F.array())

    def build_ngram(start: Column) -> Column:
        text = F.array_join(F.slice(words, start + 1, ngram_size), " ")
        return F.struct(text.alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda s, i: F.least(s - F.get(starts, i - 1), F.lit(ngram_size))
        )
        return F.aggregate(increments, F.lit(0), lambda acc, increment: acc + increment)

    hashes = word_windows(
        words, ngram_size, lambda *ngram: F.shiftleft(F.xxhash64(*ngram), 32)
    )
    ngrams = F.sort_array(F.transform(let(hashes, find_candidate_starts), build_ngram))
    repeats = _adjacent_duplicates(ngrams, lambda ngram: ngram["text"])
    return let(F.sort_array(repeats["start"]), count_covered_words)


def _adjacent_duplicates(
    sorted_values: Column, key: Callable[[Column], Column]
) -> Column:
    def find_duplicates(values: Column) -> Column:
        def has_same_key(value: Column, index: Column) -> Column:
            return key(value) == key(F.get(values, index))

        return F.filter(
            values,
            lambda value, i: has_same_key(value, i - 1) | has_same_key(value, i + 1),
        )

    return let(sorted_values, find_duplicates)


def _class_counts(
    text: Column, classes: tuple[str, ...] = _CHARACTER_CLASSES
) -> Column:
    """Count characters per class, stripping each class in turn so later patterns scan less text."""
    if not classes:
        return F.array(F.length(text))
    return let(
        F.regexp_replace(text, f"{classes[0]}+", ""),
        lambda rest: F.array_prepend(
            _class_counts(rest, classes[1:]), F.length(text) - F.length(rest)
        ),
    )


def _word_counts(words: Column, common_words: Column, n_bins: int) -> Column:
    def build_histogram(bins: Column) -> Column:
        bin_ids = F.sequence(F.lit(1), F.lit(n_bins))
        return F.transform(
            bin_ids, lambda n: F.size(bins) - F.size(F.array_remove(bins, n))
        )

    words_csv = F.coalesce(common_words, F.lit(""))
    bins = F.transform(words, lambda word: F.find_in_set(word, words_csv))
    return let(F.array_remove(bins, 0), build_histogram)


def _detect_script(class_shares: Column) -> Column:
    """Classify the script as cased, caseless or unspaced from the character class histogram."""
    lower, upper, caseless, spaces = (
        class_shares[i] for i in (0, 1, 3, _N_CLASSES - 1)
    )
    return (
        F.when(lower + upper >= caseless, "cased")
        .when(spaces >= _MIN_SPACE_SHARE, "caseless")
        .otherwise("unspaced")
    )


def _reference_histograms(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each language's mean histograms over the documents close to its median histogram.

    Like the mean, the median is shrunk towards the script-level value. Otherwise a few junk texts
    would count as typical for a language with no other documents.
    """

    def agg_per_bin(
        agg_func: Callable[[Column], Column], shares_col: str, n_bins: int
    ) -> Column:
        return F.array(*[agg_func(F.col(shares_col)[index]) for index in range(n_bins)])

    def median(share: Column) -> Column:
        # Rounding limits the exact median's aggregation state to 1,001 distinct values.
        return F.median(F.round(share, 3))

    def typical_sum(share: Column) -> Column:
        return F.sum(F.when(F.col("is_typical"), share).otherwise(0.0))

    def typical_mean(share: Column) -> Column:
        return F.coalesce(F.avg(F.when(F.col("is_typical"), share)), F.avg(share))

    def pooled_mean(total: Column) -> Column:
        return F.try_divide(F.sum(total), F.sum("n_docs"))

    def shrink_to_prior(sums: Column, prior: Column) -> Column:
        weight = rules.script_weight
        return F.zip_with(
            sums, prior, lambda s, p: (s + weight * p) / (F.col("n_docs") + weight)
        )

    is_eligible = ~F.col("base_failed") & (
        F.col("n_chars") >= rules.min_judged_characters
    )
    distinct_histograms = materialise(
        metrics.filter(is_eligible)
        .select("lang", "class_shares", "word_shares")
        .distinct()
    )
    median_shares = agg_per_bin(median, "class_shares", _N_CLASSES)
    language_medians = distinct_histograms.groupBy("lang").agg(
        median_shares.alias("mid"), F.count("*").alias("n_docs")
    )
    with_script = join_summary(
        distinct_histograms,
        language_medians.withColumn("script", _detect_script(F.col("mid"))),
        ["lang"],
    )
    script_medians = with_script.groupBy("script").agg(
        median_shares.alias("script_mid")
    )
    centre = shrink_to_prior(
        F.transform("mid", lambda share: share * F.col("n_docs")), F.col("script_mid")
    )
    is_typical = (
        jensen_shannon(F.col("class_shares"), centre) <= rules.max_character_distance
    )
    language_stats = materialise(
        join_summary(with_script, script_medians, ["script"])
        .withColumn("is_typical", is_typical)
        .groupBy("lang", "script", "script_mid")
        .agg(
            agg_per_bin(typical_sum, "class_shares", _N_CLASSES).alias("sums"),
            agg_per_bin(typical_mean, "word_shares", rules.n_common_words + 1).alias(
                "usual_words"
            ),
            F.count_if("is_typical").alias("n_docs"),
        )
    )
    script_means = (
        language_stats.filter(F.col("n_docs") > 0)
        .groupBy("script")
        .agg(agg_per_bin(pooled_mean, "sums", _N_CLASSES).alias("script_mean"))
    )
    reference_shares = shrink_to_prior(
        F.col("sums"), F.coalesce("script_mean", "script_mid")
    ).alias("usual_classes")
    return language_stats.join(script_means, "script", "left").select(
        "lang", reference_shares, "usual_words"
    )
