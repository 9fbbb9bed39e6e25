"""PII detection and masking using only Spark built-in functions.

A regex finds candidate spans, a validator such as a checksum confirms them, and context keywords
adjust their scores. All processing is per row, so there is no shuffle. Patterns use possessive
quantifiers, so long runs of digits or letters match in linear time without growing the stack.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, starmap
from operator import add, attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import array_scan
from tallyhouse.functions.columns import ColumnOrName, column, let, make_struct
from tallyhouse.llm import validators
from tallyhouse.llm.frames import with_struct_fields

THRESHOLD = 0.5
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.2
# Number of code points before and after a span to search for context keywords.
CONTEXT_BEFORE, CONTEXT_AFTER = 48, 24


@dataclass(frozen=True)
class Recogniser:
    """Detection rules for one kind of PII.

    `pattern` is matched left to right without overlap. Matches that fail `is_valid` are dropped and
    not retried. `prior` is a span's base score; `support` and `doubt` match context keywords that
    raise and lower it. `clue` is a prefilter pattern: texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    prior: float
    support: str
    doubt: str
    clue: str = "[0-9]"


_NON_PII_CONTEXT = (
    "order|invoice|serial|tracking|isbn|sku|part|version|bestellung|commande|pedido"
)
_PHONE_CONTEXT = (
    "(?:tele)?phone|tel|call|mobile|cell|fax|telefon|téléphone|tél|teléfono|móvil"
)

# The first five kinds are reported regardless of context. The rest require supporting keywords.
# Most patterns put the lookbehind after the first character, since most attempts fail there.
RECOGNISERS = (
    Recogniser(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_valid=F.isnotnull,
        prior=0.9,
        support="e-?mail|mailto|contact|write|kontakt|courriel|correo",
        doubt="placeholder|dummy|ssh|git",
        clue="@",
    ),
    Recogniser(
        kind="ip",
        pattern=r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}",
        is_valid=validators.is_ipv4,
        prior=0.7,
        support="ip|address|host|client|login|adresse|dirección",
        doubt="version|release|build|section|chapter",
    ),
    Recogniser(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9]){12,}+",
        is_valid=validators.is_card_number,
        prior=0.8,
        support="card|credit|debit|visa|mastercard|amex|kreditkarte|karte|carte|tarjeta",
        doubt=_NON_PII_CONTEXT,
    ),
    Recogniser(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        is_valid=validators.is_phone_number,
        prior=0.7,
        support=_PHONE_CONTEXT,
        doubt=_NON_PII_CONTEXT,
    ),
    Recogniser(
        kind="iban",
        pattern=r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: (?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?)"
        r"(?![A-Za-z0-9])",
        is_valid=validators.is_iban,
        prior=0.8,
        support="iban|account|bank|transfer|konto|compte|cuenta",
        doubt=_NON_PII_CONTEXT,
    ),
    Recogniser(
        kind="ssn",
        pattern=r"[0-9](?<![0-9-].)[0-9]{2}([ -])[0-9]{2}\1[0-9]{4}(?!-?[0-9])",
        is_valid=validators.is_social_security_number,
        prior=0.4,
        support="ssn|social security|taxpayer",
        doubt=_NON_PII_CONTEXT,
    ),
    Recogniser(
        kind="nhs_number",
        pattern=r"[0-9](?<![0-9+-].)[0-9]{2}([ -]?)[0-9]{3}\1[0-9]{4}(?!-?[0-9])",
        is_valid=validators.is_nhs_number,
        prior=0.3,
        support="nhs|patient",
        doubt=f"{_NON_PII_CONTEXT}|{_PHONE_CONTEXT}",
    ),
    Recogniser(
        kind="local_phone",
        pattern=r"(?=[(0-9])(?<![0-9+(])(?<![0-9)][ .-])\(?[0-9]{2,5}+\)?(?:[ .-][0-9]{2,8}+){1,4}+"
        r"(?![ .-]?[0-9])",
        is_valid=validators.is_local_phone_number,
        prior=0.3,
        support=_PHONE_CONTEXT,
        doubt=_NON_PII_CONTEXT,
    ),
)

# UTF-32 uses a fixed four bytes per code point, which allows constant-time slicing.
_WIDE = "UTF-32"
_WIDTH = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def detect_pii_spans(
    text: ColumnOrName,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    threshold: float = THRESHOLD,
) -> Column:
    """Return the `kind`, `start`, `end` and `score` of each span scoring at least `threshold`.

    Offsets are zero-based code point indices, with `end` exclusive. Spans are ordered by recogniser
    and then by start; spans of different kinds may overlap. Null or empty text yields no spans.
    """

    def is_valid_match(span: Column) -> Column:
        return _lookup_by_kind(
            span, recognisers, lambda recogniser: recogniser.is_valid(span["match"])
        )

    def score_spans(spans: Column) -> Column:
        def score_in_context(encoded: Column) -> Column:
            return F.transform(
                spans, lambda span: _score_span(encoded, span, recognisers)
            )

        return let(
            F.when(F.size(spans) > 0, _encode_fixed_width(text)), score_in_context
        )

    def find_group_candidates(prefilter: str, group: Iterable[Recogniser]) -> Column:
        matches = F.array(
            *(_find_candidates(column(text), recogniser) for recogniser in group)
        )
        return F.when(
            column(text).rlike(prefilter), F.array_compact(matches)
        ).otherwise(F.array())

    candidates = F.concat(
        *starmap(find_group_candidates, groupby(recognisers, attrgetter("clue")))
    )
    valid_spans = F.filter(
        F.flatten(F.transform(candidates, _add_match_offsets)), is_valid_match
    )
    return F.filter(
        let(valid_spans, score_spans), lambda span: span["score"] >= threshold
    )


def mask_spans(text: ColumnOrName, spans: Column) -> Column:
    """Replace each span in the text with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and take the kind of the earliest span. Null text stays null.
    """

    def build_masked_text(
        encoded: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            prefix = _decode_slice(encoded, max_ends[index], span["start"])
            return F.when(
                span["start"] >= max_ends[index], F.concat(prefix, placeholder)
            )

        suffix = _decode_slice(
            encoded, F.element_at(max_ends, -1), F.length(column(text))
        )
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def mask_sorted_spans(sorted_spans: Column) -> Column:
        running_max_ends = array_scan(sorted_spans["end"], F.lit(0), F.greatest)
        masked_text = let(
            _encode_fixed_width(text),
            lambda encoded: let(
                running_max_ends,
                lambda ends: build_masked_text(encoded, sorted_spans, ends),
            ),
        )
        return F.when(F.size(sorted_spans) > 0, masked_text).otherwise(column(text))

    def to_sort_key(span: Column) -> Column:
        return make_struct(
            start=span["start"],
            longest=-span["end"],
            end=span["end"],
            kind=span["kind"],
        )

    return let(F.sort_array(F.transform(spans, to_sort_key)), mask_sorted_spans)


def redact(
    docs: DataFrame,
    text_col: str = "text",
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Mask PII in `text_col` and add `pii_spans`, with offsets into the original text.

    An existing `pii_spans` column is overwritten. Duplicate rows are preserved, and empty input
    produces empty output.
    """

    def build_result(spans: Column) -> Column:
        return F.struct(
            mask_spans(text_col, spans).alias(text_col), spans.alias("pii_spans")
        )

    return with_struct_fields(
        docs, let(detect_pii_spans(text_col, recognisers, threshold), build_result)
    )


def _find_candidates(text: Column, recogniser: Recogniser) -> Column:
    """Return the recogniser's `matches` and the `gaps` before them, or null if nothing matches."""

    def with_gaps(matches: Column) -> Column:
        gaps = F.slice(F.split(text, recogniser.pattern), 1, F.size(matches))
        return F.when(
            F.size(matches) > 0,
            make_struct(kind=recogniser.kind, matches=matches, gaps=gaps),
        )

    return let(F.regexp_extract_all(text, F.lit(recogniser.pattern), 0), with_gaps)


def _add_match_offsets(proposal: Column) -> Column:
    """Pair each `match` with its `end` offset.

    Spark does not return match offsets, so they are derived from cumulative gap and match lengths.
    """
    kind = proposal["kind"]
    matches = proposal["matches"]
    lengths = F.zip_with(
        proposal["gaps"], matches, lambda gap, m: F.length(gap) + F.length(m)
    )
    ends = F.slice(array_scan(lengths, F.lit(0), add), 2, F.size(matches))
    return F.zip_with(
        matches, ends, lambda match, end: make_struct(kind=kind, match=match, end=end)
    )


def _score_span(
    encoded: Column, span: Column, recognisers: Sequence[Recogniser]
) -> Column:
    start = span["end"] - F.length(span["match"])
    end = span["end"]
    prefix = _decode_slice(encoded, F.greatest(start - CONTEXT_BEFORE, F.lit(0)), start)
    context_text = F.concat_ws(
        " ", prefix, _decode_slice(encoded, end, end + CONTEXT_AFTER)
    )

    def compute_score(context: Column, recogniser: Recogniser) -> Column:
        def score_keywords(keywords: str, weight: float) -> Column:
            has_keyword = context.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})")
            return F.when(has_keyword, weight).otherwise(0.0)

        adjustment = score_keywords(recogniser.support, CONTEXT_BONUS) - score_keywords(
            recogniser.doubt, CONTEXT_PENALTY
        )
        return adjustment + recogniser.prior

    raw_score = let(
        context_text,
        lambda context: _lookup_by_kind(
            span, recognisers, partial(compute_score, context)
        ),
    )
    capped_score = F.round(F.least(raw_score, F.lit(1.0)), 6)
    return make_struct(kind=span["kind"], start=start, end=end, score=capped_score)


def _lookup_by_kind(
    span: Column,
    recognisers: Sequence[Recogniser],
    get_value: Callable[[Recogniser], Column],
) -> Column:
    kind = span["kind"]
    return F.coalesce(*(F.when(kind == r.kind, get_value(r)) for r in recognisers))


def _encode_fixed_width(text: ColumnOrName) -> Column:
    return F.encode(F.make_valid_utf8(column(text)), _WIDE)


def _decode_slice(encoded: Column, start: Column, end: Column) -> Column:
    # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
    slice_bytes = F.substring(encoded, start * _WIDTH + 1, (end - start) * _WIDTH)
    return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), slice_bytes), _WIDE)
