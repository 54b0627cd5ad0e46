"""Redaction of personally identifiable information (PII) and the terms that could disclose it.

Regex patterns detect protected entities such as addresses and card numbers. Masking these is not
enough when a nearby name or street identifies them just as well. Following Sánchez and
Batet, "C-sanitized" (2016), a term's *disclosure* of an entity is the fraction of the entity's
information content that the term reveals::

    disclosure = PMI(entity; term) / IC(entity) = log(p(entity | term) / p(entity)) / -log p(entity)

Probabilities are estimated from document frequencies over the whole corpus. A term co-occurs with
an entity if both appear anywhere in the same document. A term above the disclosure threshold is
generalised if the broader term is safe, and removed otherwise.

Two lossless optimisations limit the number of entity-term pairs. Entities that occur in exactly the
same documents have the same counts, so they are scored once as a *cohort*. A pair is also pruned if
the term is too frequent to exceed the threshold even if it occurred in all the cohort's documents.

There is no minimum frequency for entities or terms. ``p(entity | term)`` is smoothed to discount
chance co-occurrences, unless the term is part of the entity, such as a name in an email address.

Only DataFrame functions are used. Only documents containing PII are materialised or shuffled.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.values import let
from sunledger.llm.columns import regex_matches, prefix_scan, text_or_empty
from sunledger.operators.joins import join_summary
from sunledger.scratch import materialise, scratch_scope

GENERALISED, REMOVED = "generalised", "removed"

_SPANS_TYPE = "array<struct<kind string, start int, end int, replacement string>>"
_TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
_TERM = f"[{_TERM_CHARACTERS}]+"


@dataclass(frozen=True)
class EntityRule:
    """Detection rule for one kind of entity. Invalid matches are dropped without retrying."""

    pattern: str
    # Cheap prefilter regex that must occur in every match of the full pattern.
    clue: str
    # Normalises a mention so that differently formatted mentions resolve to the same entity.
    identity: Callable[[Column], Column]
    is_valid: Callable[[Column], Column] = lambda mention: F.lit(True)
    # The kind used for the mask and entity prefix. Defaults to the rule's own kind.
    counts_as: str | None = None


def _extract_digits(mention: Column) -> Column:
    return F.regexp_replace(mention, "[^0-9]", "")


def _is_valid_ipv4(mention: Column) -> Column:
    octets = F.split(mention, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _passes_luhn(mention: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(_extract_digits(mention)), ""), weight_digit)
    return F.aggregate(values, F.lit(0), lambda acc, value: acc + value) % 10 == 0


# Lookarounds and possessive quantifiers keep matching linear on very long runs. A card number must
# be a complete digit sequence, never part of a longer one.
BASE_RULES = {
    "email": EntityRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
        identity=F.lower,
    ),
    "ip": EntityRule(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        clue=r"\.[0-9]",
        identity=lambda mention: mention,
        is_valid=_is_valid_ipv4,
    ),
    "card": EntityRule(
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
        clue=r"[0-9][0-9\x20-]{15}",
        identity=_extract_digits,
        is_valid=_passes_luhn,
    ),
    "phone": EntityRule(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        clue=r"\+[0-9]",
        identity=_extract_digits,
        is_valid=lambda mention: F.length(_extract_digits(mention)).between(8, 15),
    ),
}
# Adjacent numbers, such as a card number followed by its expiry date, are too long for the rules
# above. These rules detect the number by its digit grouping instead.
ENTITY_RULES = BASE_RULES | {
    "joined_card": EntityRule(
        r"(?<=[0-9][\x20-])[0-9]{16,19}(?![0-9])|(?<![0-9])[0-9]{16,19}(?=[\x20-][0-9])",
        clue="[0-9]{16}",
        identity=_extract_digits,
        is_valid=_passes_luhn,
        counts_as="card",
    ),
    "joined_phone": EntityRule(
        r"\+[0-9]{1,3}\x20?\([0-9]{2,4}\)\x20?[0-9]{3,4}[\x20-][0-9]{4}(?=[\x20().-]++[0-9])",
        clue=r"\+[0-9]",
        identity=_extract_digits,
        counts_as="phone",
    ),
}


def initials(term: Column) -> Column:
    """Generalise a term to its first two characters, as is common for postcodes and surnames."""
    return F.when(F.length(term) > 3, F.concat(F.substring(term, 1, 2), F.lit("*")))


@dataclass(frozen=True)
class DisclosurePolicy:
    """The disclosure threshold, and how to generalise terms that exceed it."""

    max_disclosure: float = 0.9
    # Pseudocount that discounts chance co-occurrences of rare terms: each term gets this many
    # extra documents, which mention the entity at its prior rate. 0 uses the raw counts.
    smoothing: float = 1.0
    # Maps a lower-case term to a broader term, or to null if there is none.
    generalise: Callable[[Column], Column] = initials


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    rules: Mapping[str, EntityRule] = ENTITY_RULES,
) -> DataFrame:
    """Add the redaction ``spans`` and the ``sanitised`` text to each row.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and its
    ``replacement``. Spans are ordered by kind and then start: first the kinds in ``rules``, then
    ``generalised`` and ``removed`` terms. Entities of different kinds may overlap.

    Every occurrence of a revealing term is replaced in documents that mention its entity.
    Documents without entities keep their text, even if it is null or empty. Long texts are not
    truncated. Every row counts as a document regardless of its id, including duplicates. Empty
    input gives empty output. All columns are preserved, except any named ``spans`` or
    ``sanitised``.
    """
    mentions = F.concat(
        *[_find_mentions(text_or_empty(), kind, rule) for kind, rule in rules.items()]
    )
    rows = docs.drop("spans", "sanitised").select(
        F.struct("*").alias("row"), F.col("text").cast("string").alias("text")
    )
    # Filters on a generator's output are not pushed down, which avoids computing mentions twice.
    rows = rows.withColumn("mentions", F.explode(F.array(mentions)))
    has_mentions = F.size("mentions") > 0
    with scratch_scope(docs.sparkSession) as materialise_result:
        pii_docs = materialise_result(
            rows.filter(has_mentions).withColumn("key", F.monotonically_increasing_id())
        )
        revealing_terms = materialise(_find_revealing_terms(docs, pii_docs, policy))
        edits = materialise_result(_term_spans(pii_docs, revealing_terms))

    empty_spans = F.array().cast(_SPANS_TYPE)
    entity_spans = F.transform("mentions", lambda mention: mention.dropFields("entity"))
    spans = _without_covered_terms(
        F.concat(entity_spans, F.coalesce("edits", empty_spans))
    )
    redacted = (
        pii_docs.join(edits, "key", "left")
        .withColumn("in_order", spans)
        .select(
            "row.*",
            _order_by_kind(F.col("in_order"), [*rules, GENERALISED, REMOVED]).alias(
                "spans"
            ),
            _replace_spans(F.col("text"), F.col("in_order")).alias("sanitised"),
        )
    )
    unchanged = rows.filter(~has_mentions).select(
        "row.*", empty_spans.alias("spans"), F.col("text").alias("sanitised")
    )
    return unchanged.union(redacted)


def _find_match_spans(text: Column, pattern: str) -> Column:
    """Return regex matches as ``(value, start, end)``, with offsets from gap and match lengths."""

    def add_offsets(matches: Column) -> Column:
        def compute_end_offsets(gaps: Column) -> Column:
            lengths = F.transform(
                matches, lambda value, i: F.length(gaps[i]) + F.length(value)
            )
            return prefix_scan(lengths, lambda acc, length: acc + length)

        def build_span(value: Column, end: Column) -> Column:
            start = end - F.length(value)
            return F.struct(
                value.alias("value"), start.alias("start"), end.alias("end")
            )

        return F.zip_with(
            matches, let(F.split(text, pattern), compute_end_offsets), build_span
        )

    return let(regex_matches(text, pattern), add_offsets)


def _find_mentions(text: Column, kind: str, rule: EntityRule) -> Column:
    entity_kind = rule.counts_as or kind

    def build_mention(match: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.lit(f"[{entity_kind.upper()}]").alias("replacement"),
            F.concat(F.lit(f"{entity_kind}:"), rule.identity(match["value"])).alias(
                "entity"
            ),
        )

    valid_matches = F.filter(
        _find_match_spans(text, rule.pattern),
        lambda match: rule.is_valid(match["value"]),
    )
    return F.when(
        text.rlike(rule.clue), F.transform(valid_matches, build_mention)
    ).otherwise(F.array())


def _explode_terms() -> Column:
    return F.explode(
        F.array_distinct(regex_matches(F.lower(text_or_empty()), _TERM))
    ).alias("term")


def _explode_entities(pii_docs: DataFrame) -> DataFrame:
    return pii_docs.select(
        "key", F.explode(F.array_distinct("mentions.entity")).alias("entity")
    )


def _entity_terms(entity: Column) -> Column:
    """Extract the terms in an entity's value, both with and without their digits."""
    value = F.lower(F.regexp_replace(entity, "^[^:]*:", ""))
    return F.array_union(
        regex_matches(value, _TERM), regex_matches(value, r"[\p{L}\p{M}]+")
    )


def _entity_cohorts(pii_docs: DataFrame) -> DataFrame:
    """Return each entity's document count and ``cohort``, a fingerprint of its document keys."""
    cohort = F.concat_ws(":", F.count("*"), F.min("key"), F.bit_xor(F.xxhash64("key")))
    return (
        _explode_entities(pii_docs)
        .groupBy("entity")
        .agg(F.count("*").alias("n_entity"), cohort.alias("cohort"))
    )


def _find_revealing_terms(
    docs: DataFrame, pii_docs: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Find the ``(key, term)`` pairs where the term discloses an entity in that document.

    ``broader`` holds the term's safe generalisation, or null if there is none.
    """
    prior = F.col("n_entity") / max(docs.count(), 1)

    def exceeds_threshold(
        joint_count_col: str, term_count_col: str, smoothing: Column | float = 0.0
    ) -> Column:
        """Check the disclosure threshold. An entity in every document has nothing to disclose."""
        estimate = (F.col(joint_count_col) + prior * smoothing) / (
            F.col(term_count_col) + smoothing
        )
        posterior = F.least(estimate, F.lit(1.0))
        return (prior < 1) & (
            F.log(posterior / prior) > -F.log(prior) * policy.max_disclosure
        )

    vocabulary = materialise(
        docs.select(_explode_terms()).groupBy("term").agg(F.count("*").alias("n_term"))
    )
    cohorts = materialise(_entity_cohorts(pii_docs))
    doc_cohorts = materialise(
        _explode_entities(pii_docs).join(cohorts, "entity").drop("entity").distinct()
    )
    candidates = materialise(
        pii_docs.select("key", _explode_terms())
        .join(vocabulary, "term")
        .join(doc_cohorts, "key")
        .filter(exceeds_threshold("n_entity", "n_term"))
    )
    entity_terms = cohorts.select(
        "cohort",
        F.explode(_entity_terms(F.col("entity"))).alias("term"),
        F.lit(True).alias("spelt"),
    )
    smoothing = F.when(F.col("spelt"), 0.0).otherwise(policy.smoothing)
    generalised = policy.generalise(F.col("term")).cast("string").alias("broader")
    revealing_terms = (
        candidates.groupBy("cohort", "term", "n_entity", "n_term")
        .agg(F.count("*").alias("n_both"))
        .join(entity_terms.distinct(), ["cohort", "term"], "left")
        .filter(exceeds_threshold("n_both", "n_term", smoothing))
        .select("cohort", "term", "n_entity", generalised)
    )
    # A broader term occurs in at least as many documents as any term it generalises, and co-occurs
    # with the entity in at most n_entity documents. This gives an upper bound on its disclosure.
    broader_counts = vocabulary.groupBy(generalised).agg(
        F.max("n_term").alias("n_broader")
    )
    safe_broader = F.when(
        ~exceeds_threshold("n_entity", "n_broader"), F.col("broader")
    ).alias("broader")
    replacements = join_summary(
        revealing_terms, broader_counts, ["broader"], "left"
    ).select("cohort", "term", safe_broader)
    # Remove a term unless its broader term is safe for every entity it reveals in the document.
    broader = F.when(F.count("broader") == F.count("*"), F.min("broader")).alias(
        "broader"
    )
    return (
        join_summary(candidates, replacements, ["cohort", "term"])
        .groupBy("key", "term")
        .agg(broader)
    )


def _term_spans(pii_docs: DataFrame, revealing_terms: DataFrame) -> DataFrame:
    """Collect the replacement spans of revealing terms into ``edits`` for each document ``key``."""
    occurrences = pii_docs.join(
        revealing_terms.select("key"), "key", "left_semi"
    ).select("key", F.inline(_find_match_spans(F.col("text"), _TERM)))
    span = F.struct(
        F.when(F.col("broader").isNull(), REMOVED).otherwise(GENERALISED).alias("kind"),
        "start",
        "end",
        F.coalesce("broader", F.lit("[REMOVED]")).alias("replacement"),
    )
    matched = occurrences.withColumn("term", F.lower("value")).join(
        revealing_terms, ["key", "term"]
    )
    return matched.groupBy("key").agg(F.collect_list(span).alias("edits"))


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset before each span in text order, then the overall maximum."""
    return F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)


def _without_covered_terms(spans: Column) -> Column:
    """Sort spans by start offset, longest first, and drop term spans contained in an entity."""

    def is_term(span: Column) -> Column:
        return span["kind"].isin(GENERALISED, REMOVED)

    def add_sort_key(span: Column) -> Column:
        return F.struct(span["start"], -span["end"], is_term(span), span.alias("span"))

    def drop_covered(sorted_spans: Column) -> Column:
        return let(
            _running_max_ends(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans, lambda s, i: ~is_term(s) | (s["end"] > max_ends[i])
            ),
        )

    return let(F.sort_array(F.transform(spans, add_sort_key))["span"], drop_covered)


def _order_by_kind(spans: Column, kinds: list[str]) -> Column:
    return F.flatten(
        F.transform(
            F.lit(kinds),
            lambda kind: F.filter(spans, lambda span: span["kind"] == kind),
        )
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Apply the replacements in ``spans``, which must be sorted by start offset.

    The text is split into a character array because, unlike a string, it is sliced without a scan.
    """

    def rebuild_text(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.concat_ws(
                "", F.slice(chars, start + 1, F.greatest(end - start, F.lit(0)))
            )

        def build_segment(span: Column, i: Column) -> Column:
            replacement = F.when(span["end"] > max_ends[i], span["replacement"])
            return F.concat_ws("", slice_text(max_ends[i], span["start"]), replacement)

        tail = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat_ws("", F.transform(spans, build_segment), tail)

    return let(
        F.split(text, ""),
        lambda chars: let(
            _running_max_ends(spans), lambda max_ends: rebuild_text(chars, max_ends)
        ),
    )
