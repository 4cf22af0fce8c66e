"""Detect personal data (PII) using regex matching, validators and context-based scoring.

Detection is a single column expression, with no shuffle or Python UDF. The patterns use possessive
quantifiers and lookbehinds to keep matching linear and avoid stack overflows on any input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.llm.columns import (
    let,
    index_range,
    text_or_empty,
    total,
    with_struct_fields,
)

SPANS_SCHEMA = "array<struct<start:long,detector:int,end:long,kind:string,score:double,certain:boolean>>"
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT, DOUBT = 0.35, 0.3
# Words suggesting that a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "isbn",
    "sku",
    "serial",
    "order",
    "invoice",
    "tracking",
    "part",
    "example",
)
_CUMSUM_CHUNK_SIZE = 64


@dataclass(frozen=True)
class Detector:
    """A detection rule for one kind of personal data."""

    kind: str
    pattern: str
    score: float
    context_words: Sequence[str]
    confirms: Callable[[Column], Column] | None = None
    # Cheap prefilter regex that any text with a match must pass; most texts fail it and skip the full search.
    needs: str = "[0-9]"
    # If true, validated matches are reported regardless of score or overlap.
    certain: bool = False
    # For patterns that match a run of character groups: returns the ``start`` and ``length`` of each valid submatch.
    valid_parts: Callable[[Column], Column] | None = None


def passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = F.ascii(digit) - ord("0")
        return (
            F.when(index % 2 == 0, value)
            .when(value < 5, 2 * value)
            .otherwise(2 * value - 9)
        )

    return total(F.transform(F.split(F.reverse(digits), ""), weight_digit)) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Validate the ISO 13616 checksum, moving the first four characters to the end and mapping A-Z to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_card(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: F.length(digits).between(14, 19) & passes_luhn(digits),
    )


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    compact = F.replace(match, F.lit(" "))
    return let(
        compact,
        lambda account: F.length(account).between(15, 34) & passes_mod_97(account),
    )


def _grouped_number_matcher(
    prefix_pattern: str,
    group_counts: Sequence[int],
    validator: Callable[[Column], Column],
) -> Callable:
    """Build a matcher for the longest valid submatch from each four-character group matching ``prefix_pattern``."""

    def get_max_valid_length(groups: Column, start_index: Column) -> Column:
        candidates = F.transform(
            F.lit(list(group_counts)),
            lambda n: F.array_join(F.slice(groups, start_index + 1, n), " "),
        )
        return F.array_max(
            F.transform(
                candidates,
                lambda candidate: F.when(validator(candidate), F.length(candidate)),
            )
        )

    def find_submatches(groups: Column) -> Column:
        def build_submatch(group: Column, start_index: Column) -> Column:
            length = F.when(
                group.rlike(f"^(?:{prefix_pattern})"),
                get_max_valid_length(groups, start_index),
            )
            return F.struct((5 * start_index).alias("start"), length.alias("length"))

        return F.filter(
            F.transform(groups, build_submatch),
            lambda submatch: submatch["length"].isNotNull(),
        )

    return lambda match: let(F.split(match, r"[\x20-]"), find_submatches)


_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_CARD_ISSUER_PATTERN = "2[2-7]|[3-6]"
_CARD_CONTEXT_WORDS = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "credit",
    "debit",
    "carte",
    "karte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "téléphone",
    "telefon",
    "teléfono",
)
DETECTORS = (
    Detector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        ("email", "mail", "contact", "courriel", "correo"),
        needs="@",
        certain=True,
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.6,
        ("ip", "address", "host", "server", "client"),
        _is_ipv4_address,
        certain=True,
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.7,
        _CARD_CONTEXT_WORDS,
        _is_card,
        certain=True,
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.65,
        _PHONE_CONTEXT_WORDS,
        _is_phone,
        certain=True,
    ),
    Detector(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}\b|(?:\x20[A-Z0-9]{4}\b){2,}+(?:\x20[A-Z0-9]{1,3}\b)?+)",
        0.85,
        ("iban", "account", "bank", "compte", "konto", "cuenta"),
        valid_parts=_grouped_number_matcher("[A-Z]{2}[0-9]{2}", range(4, 10), _is_iban),
    ),
    # Catch card numbers adjacent to other digits, where the full digit sequence is not a valid card number.
    Detector(
        "card",
        r"(?<![0-9])(?:[0-9]{15,16}(?![0-9])|[0-9]{4}(?:[\x20-][0-9]{4}(?![0-9])){3,}+)",
        0.55,
        _CARD_CONTEXT_WORDS,
        valid_parts=_grouped_number_matcher(_CARD_ISSUER_PATTERN, [4], _is_card),
    ),
    # The last two detectors have no checksum, so they need a context word to reach the default score threshold.
    Detector(
        "phone",
        r"(?<![0-9])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Detector(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        0.3,
        ("ssn", "social security", "taxpayer"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    text: str = "text",
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``spans``, an array of ``start, end, kind, score, certain`` sorted by start, then by detector.

    Offsets are zero-based code point positions, with an exclusive end. Each detector finds its leftmost
    non-overlapping matches and drops those that fail validation. A span not marked ``certain`` must
    reach ``min_score``, and is dropped if it is contained in the preceding span.

    A null or empty text has no spans. Texts are not truncated, and duplicate rows get identical spans.
    An existing ``spans`` column is overwritten; all others are preserved. Empty input returns an
    empty DataFrame.
    """

    def run_detectors(content: Column) -> Column:
        span_arrays = []
        for prefilter in dict.fromkeys(detector.needs for detector in detectors):
            detector_spans = [
                _detect_spans(content, detector, i)
                for i, detector in enumerate(detectors)
                if detector.needs == prefilter
            ]
            span_arrays.append(
                F.when(content.rlike(prefilter), F.concat(*detector_spans)).otherwise(
                    F.array().cast(SPANS_SCHEMA)
                )
            )
        return F.sort_array(
            F.filter(
                F.concat(*span_arrays),
                lambda span: span["certain"] | (span["score"] >= min_score),
            )
        )

    def drop_contained_spans(spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (
                span["certain"] | (i == 0) | (F.get(spans, i - 1)["end"] < span["end"])
            )

        return F.transform(
            F.filter(spans, should_keep), lambda span: span.dropFields("detector")
        )

    return with_struct_fields(
        docs,
        F.struct(
            let(let(text_or_empty(text), run_detectors), drop_contained_spans).alias(
                "spans"
            )
        ),
    )


def _detect_spans(content: Column, detector: Detector, detector_index: int) -> Column:
    """Return one detector's spans. Spark gives no match offsets, so they are derived from match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        strides = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )

        def build_match_spans(end: Column, i: Column) -> Column:
            def build_span(submatch: Column, start: Column, score: Column) -> Column:
                return F.struct(
                    (start + submatch["start"]).alias("start"),
                    F.lit(detector_index).alias("detector"),
                    (start + submatch["start"] + submatch["length"]).alias("end"),
                    F.lit(detector.kind).alias("kind"),
                    score.alias("score"),
                    F.lit(detector.certain).alias("certain"),
                )

            def score_submatches(submatches: Column) -> Column:
                score = let(
                    _match_context(matches, gaps, i),
                    lambda context: _score(context, detector),
                )
                match = F.struct(
                    (end - F.length(matches[i])).alias("start"), score.alias("score")
                )
                spans = let(
                    match,
                    lambda m: F.transform(
                        submatches,
                        lambda submatch: build_span(submatch, m["start"], m["score"]),
                    ),
                )
                return F.when(F.size(submatches) > 0, spans).otherwise(
                    F.array().cast(SPANS_SCHEMA)
                )

            return let(_valid_submatches(matches[i], detector), score_submatches)

        return F.flatten(F.transform(let(strides, _cumulative_sum), build_match_spans))

    def get_spans_or_empty(matches: Column) -> Column:
        spans = let(
            F.split(content, detector.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(
            F.array().cast(SPANS_SCHEMA)
        )

    return let(
        F.regexp_extract_all(content, F.lit(detector.pattern), 0), get_spans_or_empty
    )


def _valid_submatches(match: Column, detector: Detector) -> Column:
    if detector.valid_parts:
        return detector.valid_parts(match)
    full_match = F.array(
        F.struct(F.lit(0).alias("start"), F.length(match).alias("length"))
    )
    return (
        F.when(detector.confirms(match), full_match)
        if detector.confirms
        else full_match
    )


def _match_context(matches: Column, gaps: Column, i: Column) -> Column:
    """Return the context window before and after match ``i``, including any other matches in it.

    The window is built from adjacent gaps and matches, since a substring would rescan the text from the start
    for each match. Matches are never empty, so one neighbour per context character is always enough.
    """
    chars_before = F.lit(CONTEXT_BEFORE)
    chars_after = F.lit(CONTEXT_AFTER)

    def prepend(context: Column, j: Column) -> Column:
        extended = F.concat_ws(
            "",
            F.right(F.get(matches, j - 1), chars_before),
            F.right(gaps[j], chars_before),
            context,
        )
        return F.when(F.length(context) < chars_before, extended).otherwise(context)

    def append(context: Column, j: Column) -> Column:
        extended = F.concat_ws(
            "",
            context,
            F.left(gaps[j], chars_after),
            F.left(F.get(matches, j), chars_after),
        )
        return F.when(F.length(context) < chars_after, extended).otherwise(context)

    leading = F.aggregate(
        F.sequence(i, F.greatest(i - chars_before, F.lit(0))), F.lit(""), prepend
    )
    trailing = F.aggregate(
        F.sequence(i + 1, F.least(i + chars_after, F.size(matches))), F.lit(""), append
    )
    return F.concat_ws(
        " ", F.right(leading, chars_before), F.left(trailing, chars_after)
    )


def _score(context: Column, detector: Detector) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"
        ).cast("int")

    score = (
        detector.score
        + SUPPORT * contains_any(detector.context_words)
        - DOUBT * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)), 2)


def _cumulative_sum(numbers: Column) -> Column:
    """Compute prefix sums in chunks, since appending to an accumulator array would copy it for every element."""

    def compute_prefix_sums(chunk_sums: Column) -> Column:
        def sum_prefix(_: Column, i: Column) -> Column:
            chunk = (i / _CUMSUM_CHUNK_SIZE).cast("int")
            return total(F.slice(chunk_sums, 1, chunk)) + total(
                F.slice(
                    numbers, chunk * _CUMSUM_CHUNK_SIZE + 1, i % _CUMSUM_CHUNK_SIZE + 1
                )
            )

        return F.transform(numbers, sum_prefix)

    full_chunks = index_range((F.size(numbers) / _CUMSUM_CHUNK_SIZE).cast("int"))
    return let(
        F.transform(
            full_chunks,
            lambda chunk: total(
                F.slice(numbers, chunk * _CUMSUM_CHUNK_SIZE + 1, _CUMSUM_CHUNK_SIZE)
            ),
        ),
        compute_prefix_sums,
    )
