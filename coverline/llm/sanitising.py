"""Redact personally identifiable information (PII) and the terms that could re-identify it.

The protected entities are email addresses, IP addresses, card numbers and phone numbers. Masking an
entity is not enough if it can be inferred from other terms in the document. Over ``N`` documents,
an entity ``e`` has information content ``IC(e) = log(N / n_e)``, of which a term ``t`` discloses
``PMI(e, t) = log(N n_et / (n_e n_t))`` (Sánchez and Batet, 2016). A term that reaches the
disclosure threshold is generalised to its stem, or redacted if the stem also reaches it.
PMI is biased towards rare pairs, so their ``n_et`` is discounted; every pair is scored.

Only built-in Spark expressions are used. Documents without PII are never shuffled.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverline.llm.expressions import let, prefix_sums
from coverline.llm.running import stored
from coverline.llm.words import to_valid_utf8

_TERM = r"[\p{L}\p{M}\p{N}]++"
_STEM_LENGTH = 3
_REDACTION_PLACEHOLDER = "<REMOVED>"
_SPANS_TYPE = "array<struct<start:long,order:int,end:long,kind:string,value:string,replacement:string>>"


class _EntityKind(NamedTuple):
    name: str
    hint: Callable[[Column], Column]
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ip_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_valid_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        weighted_digits = F.transform(
            F.split(F.reverse(digits), ""),
            lambda digit, i: digit.cast("int") * (i % 2 + 1),
        )
        total = F.aggregate(
            weighted_digits,
            F.lit(0),
            lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x),
        )
        return F.when(F.length(digits).between(14, 19), total % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), passes_luhn)


# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching linear
# in time and avoid stack overflows on very long runs of letters or digits.
_ENTITY_DEFINITIONS = (
    _EntityKind(
        "email",
        lambda text: text.contains("@"),
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    _EntityKind(
        "ip",
        lambda text: text.rlike(r"\.[0-9]"),
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_valid_ip_address,
    ),
    _EntityKind(
        "card",
        lambda text: text.rlike("[0-9]"),
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_valid_card_number,
    ),
    _EntityKind(
        "phone",
        lambda text: text.contains("+"),
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
)
ENTITY_KINDS = tuple(kind.name for kind in _ENTITY_DEFINITIONS)


def sanitise(
    documents: DataFrame, max_disclosure: float = 0.9, min_support: int = 3
) -> DataFrame:
    """Redact PII from the ``text`` of each row and return ``row``, ``text`` and ``spans``.

    ``row`` is the full input row as a struct. ``spans`` lists ``kind, start, end`` with code point
    offsets into the original text, sorted by start and then by ``ENTITY_KINDS`` order; disclosing
    terms have kind ``term``. In ``text``, an entity is replaced with its kind (e.g. ``<EMAIL>``),
    and a term with its stem (e.g. ``zan*``) or ``<REMOVED>``. Spans of different kinds may
    overlap, in which case their union is redacted.

    A term that discloses at least ``max_disclosure`` of an entity's information content is replaced
    in the documents containing that entity. Co-occurrences get full weight if they appear in at
    least ``min_support`` distinct texts, and are discounted otherwise. A term that occurs nowhere
    else is stronger evidence in a larger corpus: with the defaults, a term and an entity unique to
    the same document reach the threshold once the corpus has about 250 documents.

    Rows without an entity keep their text, even if null, and have no spans. Duplicate rows are
    preserved, texts are scanned in full regardless of length, and empty input gives empty output.
    """
    rows = documents.select(F.struct("*").alias("row"), to_valid_utf8())
    rows = rows.withColumn("spans", _find_entity_spans(F.col("text")))
    pii_rows = stored(
        rows.filter(F.size("spans") > 0).withColumn("text_key", F.md5("text"))
    )
    term_spans = _find_term_spans(
        rows.select("text"), pii_rows, max_disclosure, min_support
    )

    spans = F.sort_array(F.concat("spans", F.coalesce("term_spans", _empty_spans())))
    sanitised_rows = pii_rows.join(term_spans, "text_key", "left").select(
        "row",
        _replace_spans(F.col("text"), spans, lambda span, _: span["replacement"]).alias(
            "text"
        ),
        _to_output_spans(spans).alias("spans"),
    )
    non_pii_rows = rows.filter(F.size("spans") == 0)
    return sanitised_rows.union(
        non_pii_rows.select("row", "row.text", _to_output_spans(_empty_spans()))
    )


def _find_term_spans(
    corpus: DataFrame, pii_rows: DataFrame, max_disclosure: float, min_support: int
) -> DataFrame:
    """Return ``text_key, term_spans`` for texts where a term discloses one of their entities."""
    mentions = stored(
        pii_rows.select(
            "text_key",
            F.explode(_distinct_normalised_entities(F.col("spans"))).alias("entity"),
        )
        .groupBy("text_key", "entity")
        .agg(F.count("*").alias("copies"))
    )
    entity_counts = stored(_count_entities(mentions))
    mentions_by_text = mentions.join(entity_counts, "entity").groupBy(
        "text_key", "copies"
    )
    masked_text = _replace_spans(
        F.col("text"), F.col("spans"), lambda _, n: F.repeat(F.lit(" "), n)
    )
    entity_list = F.collect_list(F.struct("entity", "n_e", "entity_texts")).alias(
        "held"
    )
    texts = stored(
        pii_rows.groupBy("text_key")
        .agg(F.any_value("text").alias("text"), F.any_value("spans").alias("spans"))
        .join(mentions_by_text.agg(entity_list), "text_key")
        .select("text_key", "copies", "held", masked_text.alias("text"))
    )
    disclosing_terms = stored(
        _find_disclosing_terms(corpus, texts, max_disclosure, min_support)
    )

    occurrences = texts.select(
        "text_key", F.inline(_find_regex_matches(F.col("text"), _TERM))
    )
    occurrences = occurrences.withColumn("term", F.lower("value"))
    matches = stored(
        occurrences.join(disclosing_terms, ["text_key", "term"], "left_semi")
    )
    disclosing_stems = disclosing_terms.filter(F.col("term").endswith("*")).select(
        "text_key",
        F.col("term").alias("stem"),
        F.lit(_REDACTION_PLACEHOLDER).alias("removed"),
    )
    span = _build_span(
        F.struct("start", "end", "value"), "term", F.coalesce("removed", "stem")
    )
    return stored(
        matches.select(
            "text_key", "start", "end", "value", _stem(F.col("term")).alias("stem")
        )
        .join(disclosing_stems, ["text_key", "stem"], "left")
        .groupBy("text_key")
        .agg(F.collect_set(span).alias("term_spans"))
    )


def _count_entities(mentions: DataFrame) -> DataFrame:
    """Return ``entity, n_e, entity_texts``: document and distinct text counts per entity.

    Entities that occur in exactly the same texts have identical co-occurrence counts, so only one
    representative is kept. A long list of addresses then costs no more than a single address.
    """
    return (
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("n_e"),
            F.count("*").alias("entity_texts"),
            *(
                F.bit_xor(F.xxhash64(F.lit(salt), "text_key")).alias(f"texts_{salt}")
                for salt in (0, 1)
            ),
        )
        .groupBy("n_e", "entity_texts", "texts_0", "texts_1")
        .agg(F.min("entity").alias("entity"))
        .select("entity", "n_e", "entity_texts")
    )


def _find_disclosing_terms(
    corpus: DataFrame, texts: DataFrame, max_disclosure: float, min_support: int
) -> DataFrame:
    """Return ``text_key, term`` for terms and stems that disclose an entity in the same text."""
    terms = F.explode(_extract_terms_and_stems(F.col("text"))).alias("term")
    doc_frequencies = (
        corpus.select(terms).groupBy("term").agg(F.count("*").alias("n_t"))
    )
    cooccurrences = texts.select("text_key", "copies", "held", terms).select(
        "text_key", "copies", "term", F.inline("held")
    )
    pair_counts = cooccurrences.groupBy("entity", "n_e", "entity_texts", "term").agg(
        F.sum("copies").alias("n_et"), F.count("*").alias("shared_texts")
    )
    information_content = F.log(F.lit(corpus.count()) / F.col("n_e"))
    weight = _support_weight(F.col("shared_texts"), F.col("entity_texts"), min_support)
    # Masking an entity can split a term, leaving a fragment that the corpus counts do not include.
    pmi = information_content + F.log(
        weight * F.col("n_et") / F.greatest("n_t", "n_et")
    )
    disclosing_pairs = stored(
        pair_counts.join(doc_frequencies, "term", "left")
        .filter(F.try_divide(pmi, information_content) >= max_disclosure)
        .select("entity", "term")
    )
    disclosing_terms = cooccurrences.join(
        disclosing_pairs, ["entity", "term"], "left_semi"
    )
    return disclosing_terms.select("text_key", "term").distinct()


def _support_weight(
    shared_texts: Column, entity_texts: Column, min_support: int
) -> Column:
    """Return a weight in (0, 1] that discounts low-support pairs. Duplicate texts add no support.

    The weight is the geometric mean of ``shared_texts / min_support`` and
    ``shared_texts / min(entity_texts, min_support)``, capped at 1. A term is therefore
    down-weighted if it is missing from the entity's other texts.
    """
    full_support = F.lit(float(max(min_support, 1)))
    return F.least(
        shared_texts / F.sqrt(full_support * F.least(entity_texts, full_support)),
        F.lit(1.0),
    )


def _find_entity_spans(text: Column) -> Column:
    def find_spans(kind: _EntityKind, text: Column) -> Column:
        valid_matches = F.filter(
            _find_regex_matches(text, kind.pattern),
            lambda match: kind.is_valid(match["value"]),
        )
        placeholder = F.lit(f"<{kind.name.upper()}>")
        spans = F.transform(
            valid_matches, lambda match: _build_span(match, kind.name, placeholder)
        )
        return F.when(kind.hint(text), spans).otherwise(_empty_spans())

    def find_all_spans(text: Column) -> Column:
        spans = F.sort_array(
            F.concat(*(find_spans(kind, text) for kind in _ENTITY_DEFINITIONS))
        )
        return F.when(text.rlike("[0-9@]"), spans).otherwise(_empty_spans())

    return let(text, find_all_spans)


def _find_regex_matches(text: Column, pattern: str) -> Column:
    """Return ``start, end, value`` for each match, deriving offsets from match and gap lengths."""

    def add_offsets(values: Column) -> Column:
        def build_match(value: Column, end: Column) -> Column:
            start = end - F.length(value)
            return F.struct(
                start.alias("start"), end.alias("end"), value.alias("value")
            )

        segment_lengths = F.zip_with(
            F.split(text, pattern), values, lambda a, b: F.length(a) + F.length(b)
        )
        return let(
            prefix_sums(segment_lengths),
            lambda ends: F.transform(
                values, lambda value, i: build_match(value, ends[i + 1])
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _replace_spans(
    text: Column, spans: Column, replace_fn: Callable[[Column, Column], Column]
) -> Column:
    """Replace each of the sorted ``spans`` in ``text`` with ``replace_fn(span, n_uncovered)``.

    ``n_uncovered`` is the number of characters in the span that no earlier span covers.
    """

    def rewrite(characters: Column, spans: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            length = F.greatest(end - start, F.lit(0)).cast("int")
            return F.array_join(F.slice(characters, start.cast("int") + 1, length), "")

        def append_span(acc: Column, span: Column) -> Column:
            n_uncovered = (span["end"] - F.greatest(span["start"], acc["end"])).cast(
                "int"
            )
            gap = slice_text(acc["end"], span["start"])
            updated_text = F.concat(acc["text"], gap, replace_fn(span, n_uncovered))
            return F.when(
                n_uncovered > 0, build_state(updated_text, span["end"])
            ).otherwise(acc)

        def append_block(acc: Column, block_start: Column) -> Column:
            block = F.aggregate(
                F.slice(spans, block_start, 256),
                build_state(F.lit(""), acc["end"]),
                append_span,
            )
            return let(
                block,
                lambda result: build_state(
                    F.concat(acc["text"], result["text"]), result["end"]
                ),
            )

        def build_state(output_text: Column, end: Column) -> Column:
            return F.struct(output_text.alias("text"), end.cast("long").alias("end"))

        # Each append copies the accumulated text, so concatenate spans in blocks first.
        return F.aggregate(
            F.sequence(F.lit(1), F.greatest(F.size(spans), F.lit(1)), F.lit(256)),
            build_state(F.lit(""), F.lit(0)),
            append_block,
            lambda acc: F.concat(
                acc["text"], slice_text(acc["end"], F.size(characters))
            ),
        )

    return let(
        F.split(text, ""),
        lambda characters: let(spans, lambda s: rewrite(characters, s)),
    )


def _build_span(match: Column, kind: str, replacement: Column) -> Column:
    return F.struct(
        match["start"].alias("start"),
        F.lit((*ENTITY_KINDS, "term").index(kind)).alias("order"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        match["value"].alias("value"),
        replacement.alias("replacement"),
    )


def _distinct_normalised_entities(spans: Column) -> Column:
    """Return the distinct entities, ignoring case and the formatting of card and phone numbers."""

    def normalise_entity(span: Column) -> Column:
        is_number = span["kind"].isin("card", "phone")
        return F.when(is_number, _extract_digits(span["value"])).otherwise(
            F.lower(span["value"])
        )

    return F.array_distinct(F.transform(spans, normalise_entity))


def _extract_terms_and_stems(text: Column) -> Column:
    raw_terms = F.array_distinct(F.regexp_extract_all(text, F.lit(_TERM), 0))
    terms = F.transform(raw_terms, lambda term: F.lower(term))
    return let(terms, lambda values: F.array_union(values, F.transform(values, _stem)))


def _stem(term: Column) -> Column:
    return F.concat(F.substring(term, 1, _STEM_LENGTH), F.lit("*"))


def _to_output_spans(spans: Column) -> Column:
    fields = ("kind", "start", "end")
    return F.transform(
        spans, lambda span: F.struct(*(span[name].alias(name) for name in fields))
    )


def _empty_spans() -> Column:
    return F.array().cast(_SPANS_TYPE)
