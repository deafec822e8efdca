"""Regex-based generators of candidate PII spans, and the features used to classify them.

Patterns use possessive quantifiers and match only from the start of a character run, so that long
runs of letters or digits cause neither quadratic backtracking nor a stack overflow.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.documents import doc_key_columns, let, text

# This order breaks ties when sorting spans with the same start offset.
PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")

_CONTEXT_CHARS = 32

# Keywords preceding a span: positive cues suggest a given kind, negative cues suggest non-PII.
_POSITIVE_CUES = {
    "email": r"mail|contact|write|reach|courriel|correo",
    "ip": r"\bip|address|host|client|login|from",
    "card": r"card|visa|amex|credit|debit|karte|carte|tarjeta",
    "phone": r"phone|\btel|call|mobil|cell|fax|whatsapp|tél|móvil|handy",
    "national_id": r"\bssn|social security|taxpayer|national id",
    "iban": r"iban|account|bank|transfer|konto|compte|cuenta",
    "secret": r"token|secret|key|passw|pwd|bearer|auth|credential",
}
_NEGATIVE_CUES = (
    r"\b(?:order|invoice|serial|tracking|isbn|sku|part|item|ref|version|build|commit|sha\d*|md5"
    r"|hash|checksum|digest|uuid|total|price|date|time|timestamp|pages?|example|placeholder)\b"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        scaled = (F.ascii(digit) - ord("0")) * (1 + position % 2)
        return F.when(scaled > 9, scaled - 9).otherwise(scaled)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), weight_digit)
    return F.length(_extract_digits(value)).between(12, 19) & (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )


def _has_valid_octets(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _has_phone_length(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


class CandidateGenerator(NamedTuple):
    """Generates candidates from the leftmost non-overlapping matches of a pattern.

    A generator with a validator (``proof``) is strict: valid matches are always treated as PII and
    invalid ones are dropped. Matches from non-strict generators are classified by the model.
    """

    kind: str
    pattern: str
    proof: Callable[[Column], Column] | None = None


_EMAIL_LOCAL_CHAR_PATTERN = "[A-Za-z0-9._%+-]"
_OBFUSCATED_SEPARATOR_TEMPLATE = r"(?: ?[\[({] ?%s ?[\])}] ?)"
_AT = f"(?:@| @ |{_OBFUSCATED_SEPARATOR_TEMPLATE % '(?i:at)'})"
_DOT = rf"(?:\.|{_OBFUSCATED_SEPARATOR_TEMPLATE % '(?i:dot)'})"
_PASSWORD_PREFIX_PATTERN = (
    r"(?i:password|passwd|pwd|secret|token|api_key) ?[=:] ?[\"']?"
)

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR_PATTERN})){_EMAIL_LOCAL_CHAR_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _passes_luhn),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", _has_phone_length),
    CandidateGenerator(
        "email",
        rf"(?<![\p{{L}}\w.%+-])[\p{{L}}\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        r"\d(?<!\w\d)\d{3}(?:\d{9,15}|([ .-])\d{4,6}\1\d{4,5}(?:\1\d{4})?)(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        r"(?=[+(\d])(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ ./-]?)"
        r"(?:\d{3,4}[ .-]?\d{4}|\d\d(?:[ .]\d\d){3})(?!\w)",
    ),
    CandidateGenerator("national_id", r"\d(?<![\w-]\d)\d\d([ -]?)\d\d\1\d{4}(?![\w-])"),
    CandidateGenerator(
        "iban", r"[A-Z](?<!\w[A-Z])[A-Z]\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?(?!\w)"
    ),
    CandidateGenerator(
        "secret", r"(?<![\w/+-])(?=[A-Za-z_/+-]*+\d)[\w/+-]{20,}+={0,2}"
    ),
    CandidateGenerator(
        "secret", rf"(?<=[=: \"'])(?<={_PASSWORD_PREFIX_PATTERN})[^\s\"']{{6,}}+"
    ),
)
# Every match of every generator has one of these characters in or just before it.
_PREFILTER_PATTERN = r"[0-9@=:\[({]"


def find_candidates(docs: DataFrame) -> DataFrame:
    """Return the possibly overlapping candidates of all generators, once per distinct document.

    Each row has the document ``key``, ``kind``, ``strict``, ``start``, ``end``, ``value`` and the
    context ``before`` and ``after`` the match, truncated at the same generator's adjacent matches.
    """
    matches = F.concat(
        *(
            _extract_matches(i, generator)
            for i, generator in enumerate(CANDIDATE_GENERATORS)
        )
    )
    offset_window = Window.partitionBy("key", "generator").orderBy("number")
    return (
        docs.filter(text().rlike(_PREFILTER_PATTERN))
        .select(F.struct(*doc_key_columns()).alias("key"), F.inline_outer(matches))
        .filter("value IS NOT NULL")
        .distinct()
        .repartition("key")
        .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(offset_window))
        .withColumn("start", F.col("end") - F.length("value"))
        .filter("stands")
        .select("key", "kind", "strict", "start", "end", "value", "before", "after")
    )


def features() -> dict[str, Column]:
    """Return format and context features for :func:`find_candidates` rows, as integers 0 to 255."""
    value = F.col("value")
    after = F.col("after")
    kind = F.col("kind")
    before = F.lower(F.substring_index("before", "\n", -1))

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    feature_cols = {
        **{f"is_{name}": kind == name for name in PII_KINDS},
        "n_chars": F.length(value),
        "n_digits": count_matches(r"\d"),
        "n_upper": count_matches("[A-Z]"),
        "n_lower": count_matches("[a-z]"),
        "n_groups": count_matches(r"[A-Za-z\d]+"),
        "n_distinct": F.size(F.array_distinct(F.split(value, ""))),
        "n_switches": count_matches(r"\d[A-Za-z]|[A-Za-z]\d"),
        "luhn": _passes_luhn(value),
        "dialled": value.rlike(r"^[+(]"),
        "hexadecimal": value.rlike(r"^\p{XDigit}+$"),
        "vendor_prefix": value.rlike("^(?:AKIA|AIza|gh[pos]_|sk[-_]|xox[bp]-|eyJ)"),
        "cue": F.coalesce(
            *(F.when(kind == k, before.rlike(cue)) for k, cue in _POSITIVE_CUES.items())
        ),
        "counter_cue": before.rlike(_NEGATIVE_CUES),
        "assigned": before.rlike(r"[=:] ?[\"']?$"),
        "has_unit": before.rlike(r"[$€£#] ?$")
        | after.rlike(r"^ ?(?:[€£]|(?:USD|EUR|km|kg|ms)\b)"),
    }
    return {
        name: F.least(column.cast("int"), F.lit(255))
        for name, column in feature_cols.items()
    }


def _extract_matches(generator_id: int, generator: CandidateGenerator) -> Column:
    """Return an array of a generator's matches, each with the length of the ``gap`` before it.

    Spark extracts regex matches without their offsets. Splitting on the same pattern gives the
    gaps, and the running sum of gap and match lengths gives the offsets.
    """

    def build_match_structs(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, index: F.struct(
                F.lit(generator_id).alias("generator"),
                index.alias("number"),
                F.lit(generator.kind).alias("kind"),
                F.lit(generator.proof is not None).alias("strict"),
                (generator.proof(value) if generator.proof else F.lit(True)).alias(
                    "stands"
                ),
                value.alias("value"),
                F.length(gaps[index]).alias("gap"),
                F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text(), generator.pattern))
        return let(gaps, lambda bound_gaps: build_match_structs(values, bound_gaps))

    return let(F.regexp_extract_all(text(), F.lit(generator.pattern), 0), with_gaps)
