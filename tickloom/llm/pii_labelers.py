"""PII candidate span extraction and labeling functions, implemented as Spark SQL expressions.

Candidate extraction favours recall. A candidate is ``certain`` if it matches one of four strict
formats: an email address, an IPv4 address, a card number that passes the Luhn check, or an
international phone number. All other candidates are classified from the labelers' votes.

The patterns use possessive quantifiers and look-behinds, so that they run in linear time and
constant stack space on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.llm.spans import let, matches

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "account", "national_id", "secret", "name", "address")

# Gazetteers: common given names and surnames, words that indicate non-person entities, street
# types, and top-level domains.
GIVEN_NAMES = """
    adam ahmed alice amy ana andrea andreas andrew angela anna anne anthony antonio barbara bob
    brian camille carlos carmen carol catherine charles chris christopher claire daniel david diego
    elena elizabeth emily emma eric fatima francisco françois george hannah hans helen isabel
    isabelle jack jacques james jane javier jean jennifer jessica john jorge jose josé joseph juan
    julia julie jürgen karen karl kevin klaus laura linda lisa lucas lucía luis manuel margaret
    maria maría marie mark martin mary matthew michael michel miguel mohammed monika nancy nathalie
    nicolas olivia pablo patricia paul pedro peter philippe pierre priya richard robert sabine
    sandra sarah sophie stefan steven susan thomas ursula wei william wolfgang
""".split()
SURNAMES = """
    anderson becker bernard brown chen clark davis doe dubois dupont durand fernández fischer garcia
    garcía gonzalez gonzález harris hernandez jackson johnson jones khan kim kumar lee lewis lopez
    lópez martinez martínez meyer miller moore moreau müller nguyen patel pérez petit robinson
    rodriguez rodríguez sánchez schmidt schneider singh smith taylor thompson wagner walker wang
    weber williams wilson
""".split()
NON_PERSON_WORDS = """
    airport association avenue bank city college company corporation county foundation general hotel
    institute international license museum national public road saint san school software states
    street the united university version
""".split()
STREET_TYPES = """
    allee ave avenida avenue blvd boulevard calle chemin court drive lane place platz plaza rd road
    rue square st strasse straße street terrace way weg
""".split()
TOP_LEVEL_DOMAINS = (
    "at au be ca ch co com de edu es eu fr gov info io it mx net nl org uk us".split()
)

_TITLE = "(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra)"
_SALUTATION = "(?:Ask|Call|Contact|Dear|Email|Hello|Hi|Thanks)"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_OBFUSCATED_SEPARATOR = r" ?[\[(]%s[\])] ?"

_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_OBFUSCATED_EMAIL = (
    rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++{_OBFUSCATED_SEPARATOR % 'at'}[A-Za-z0-9-]++"
    rf"(?:(?:\.|{_OBFUSCATED_SEPARATOR % 'dot'})[A-Za-z0-9-]++)++"
)
_DOTTED_QUAD = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
_DIGIT_SEQUENCE = r"[0-9](?:[ -]?[0-9])++"
_INTERNATIONAL_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_NATIONAL_PHONE = r"(?:\([0-9]{2,4}\) ?[0-9]{3,4}[ .-]?|[0-9](?<![0-9.].)[0-9]{2}\.[0-9]{3}\.)[0-9]{4}\b"
_TOKEN = r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+"
_NAME = (
    rf"\p{{Lu}}(?<![\p{{L}}0-9].)(?:(?<=\b{_TITLE}\.? .)\p{{Ll}}++(?: {_CAPITALISED}){{0,2}}"
    rf"|\p{{Ll}}++(?= \p{{Lu}})(?<!{_TITLE}|{_SALUTATION})(?: {_CAPITALISED}){{1,2}})"
)
_ADDRESS = rf"[0-9](?<![\p{{L}}0-9.,-].)[0-9]{{0,4}}+(?: {_CAPITALISED}){{2,4}}"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add_digit(total: Column, position: Column) -> Column:
        digit = F.substring(digits, -position, F.lit(1))
        doubled = F.translate(digit, "0123456789", "0246813579")
        return total + F.when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    return (
        F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit) % 10
        == 0
    )


def _is_card(value: Column, min_digits: int) -> Column:
    return let(
        _extract_digits(value),
        lambda digits: F.when(
            F.length(digits).between(min_digits, 19), _passes_luhn(digits)
        ).otherwise(False),
    )


def _has_phone_length(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


def _classify_number(value: Column) -> Column:
    return (
        F.when(F.length(value) < 7, F.lit(None))
        .when(_is_card(value, 13), "card")
        .when(value.rlike(r"^[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}$"), "national_id")
        .when(F.length(_extract_digits(value)) <= 11, "phone")
        .otherwise("account")
    )


def _classify_token(value: Column) -> Column:
    is_iban = value.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9]{16,30}$")
    return F.when(is_iban, "account").when(
        value.rlike("[0-9]") & value.rlike("[A-Za-z]"), "secret"
    )


def _classify_name(value: Column) -> Column:
    is_repeated_word = value.rlike(r"^(\p{L}++) \1(?!\p{L})")
    return F.when(~is_repeated_word, "name")


def extract_candidate_spans(text: Column) -> Column:
    """Return an array of candidate PII spans.

    Each span is a struct of ``kind``, ``start``, ``end``, ``certain``, ``value`` and ``before``
    (the preceding text).
    """

    def find_spans(pattern: str, kind, is_certain=lambda value: F.lit(False)) -> Column:
        def build_span(
            value: Column, start: Column, end: Column, before: Column
        ) -> Column:
            return F.struct(
                (kind(value) if callable(kind) else F.lit(kind)).alias("kind"),
                start.alias("start"),
                end.alias("end"),
                is_certain(value).alias("certain"),
                value.alias("value"),
                before.alias("before"),
            )

        return matches(text, pattern, build_span)

    def concat_non_null(*arrays: Column) -> Column:
        return F.flatten(F.array_compact(F.array(*arrays)))

    numeric_spans = concat_non_null(
        find_spans(
            _DOTTED_QUAD,
            "ip",
            lambda value: value.rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$"),
        ),
        find_spans(
            _DIGIT_SEQUENCE, _classify_number, lambda value: _is_card(value, 16)
        ),
        F.when(
            text.contains("+"),
            find_spans(_INTERNATIONAL_PHONE, "phone", _has_phone_length),
        ),
        find_spans(_NATIONAL_PHONE, "phone"),
        find_spans(_TOKEN, _classify_token),
        find_spans(_ADDRESS, "address"),
    )
    # Most texts lack the characters that most patterns require, so run cheap pre-checks first.
    all_spans = concat_non_null(
        F.when(
            text.contains("@"), find_spans(_EMAIL, "email", lambda value: F.lit(True))
        ),
        F.when(text.rlike("[0-9]"), numeric_spans),
        F.when(
            text.contains("[at]") | text.contains("(at)"),
            find_spans(_OBFUSCATED_EMAIL, "email"),
        ),
        find_spans(_NAME, _classify_name),
    )
    return F.filter(all_spans, lambda span: span.kind.isNotNull())


@dataclass(frozen=True)
class Labeler:
    """A labeling function that casts ``vote`` (1: PII, -1: not PII) or abstains.

    It only votes on candidates of the given ``kinds``. ``belief`` is its prior accuracy, which is
    re-estimated from the corpus.
    """

    name: str
    vote: int
    belief: float
    kinds: str
    fires: Callable[[Column], Column]


def _matches_pattern(pattern: str) -> Callable[[Column], Column]:
    return lambda span: span.value.rlike(pattern)


def _preceded_by(cue_pattern: str) -> Callable[[Column], Column]:
    """Return a predicate for spans that follow a cue word, with at most two short words between."""
    return lambda span: span.before.rlike(
        rf"(?<!\p{{L}})(?:{cue_pattern})(?:\W+\w{{1,6}}){{0,2}}\W*$"
    )


def _contains_any_word(words: list[str]) -> Callable[[Column], Column]:
    return lambda span: F.arrays_overlap(
        F.split(F.lower(span.value), r"[^\p{L}]+"), F.split(F.lit(" ".join(words)), " ")
    )


_NUMERIC_KINDS = "ip card phone account national_id"

LABELERS = (
    # Regular expressions and checksums on the span itself.
    Labeler("strict_form", 1, 0.98, "email ip card phone", lambda span: span.certain),
    Labeler("spelled_out", 1, 0.85, "email", _matches_pattern(r"[\[(]at[\])]")),
    Labeler("out_of_range", -1, 0.95, "ip", lambda span: ~span.certain),
    Labeler(
        "card_layout",
        1,
        0.8,
        "card account",
        _matches_pattern(r"(?:^| )(?:[0-9]{4}[ -]?){4}(?: |$)"),
    ),
    Labeler("iban_layout", 1, 0.85, "account", _matches_pattern("^[A-Z]{2}")),
    Labeler(
        "phone_layout",
        1,
        0.8,
        "phone",
        _matches_pattern(r"\)|^[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}$"),
    ),
    Labeler(
        "id_layout", 1, 0.8, "national_id", _matches_pattern("^[0-8][0-9]{2}-[0-9]{2}-")
    ),
    Labeler(
        "date_layout",
        -1,
        0.9,
        "phone account",
        _matches_pattern(r"^[12][0-9]{3}-[01][0-9]-[0-3][0-9]"),
    ),
    Labeler(
        "filler", -1, 0.9, _NUMERIC_KINDS, _matches_pattern(r"^([0-9])(?:[ -]?\1)++$")
    ),
    # Gazetteers.
    Labeler(
        "known_domain",
        1,
        0.8,
        "email",
        _matches_pattern(rf"\W(?:{'|'.join(TOP_LEVEL_DOMAINS)})$"),
    ),
    Labeler(
        "card_issuer", 1, 0.7, "card", _matches_pattern("^(?:4|5[1-5]|3[47]|6011|65)")
    ),
    Labeler(
        "key_prefix",
        1,
        0.9,
        "secret",
        _matches_pattern("^(?:AKIA|AIza|gh[pos]_|xox[abp]-|sk[-_])"),
    ),
    Labeler("given_name", 1, 0.8, "name", _contains_any_word(GIVEN_NAMES)),
    Labeler("surname", 1, 0.75, "name", _contains_any_word(SURNAMES)),
    Labeler("thing_word", -1, 0.92, "name", _contains_any_word(NON_PERSON_WORDS)),
    Labeler("street_type", 1, 0.85, "address", _contains_any_word(STREET_TYPES)),
    # Context cues preceding the span.
    Labeler(
        "mail_cue",
        1,
        0.8,
        "email",
        _preceded_by("e-?mail|mail|contact|write|correo|courriel"),
    ),
    Labeler("network_cue", 1, 0.8, "ip", _preceded_by("ip|host|server|client|login")),
    Labeler(
        "payment_cue",
        1,
        0.85,
        "card account",
        _preceded_by("card|visa|account|iban|konto|tarjeta"),
    ),
    Labeler(
        "phone_cue",
        1,
        0.85,
        "phone",
        _preceded_by("call|phone|tel|tél|telefon|mobile|fax|dial"),
    ),
    Labeler(
        "id_cue",
        1,
        0.9,
        "national_id phone",
        _preceded_by("ssn|social security|passport"),
    ),
    Labeler(
        "secret_cue",
        1,
        0.9,
        "secret",
        _preceded_by("token|secret|password|passwd|key|bearer"),
    ),
    Labeler(
        "person_cue",
        1,
        0.85,
        "name",
        lambda span: span.before.rlike(
            rf"(?i)\b(?:{_TITLE}\.?|dear|name is|name:|signed,?|regards,|sincerely,)\s+$"
        ),
    ),
    Labeler(
        "home_cue",
        1,
        0.8,
        "address",
        _preceded_by("lives?|address|adresse|ship|dirección"),
    ),
    Labeler(
        "catalogue_cue",
        -1,
        0.92,
        f"{_NUMERIC_KINDS} secret",
        _preceded_by(
            "version|order|invoice|isbn|serial|sku|tracking|commit|checksum|sha[0-9]*|md5"
        ),
    ),
)

# Span features that no labeler uses, but that may help the classifier generalise.
SPAN_FEATURES = (
    lambda span: F.length(span.value) >= 12,
    lambda span: F.length(span.value) >= 20,
    _matches_pattern("[ .()-]"),
    lambda span: span.before.rlike(r"[:=]\W*$"),
    lambda span: span.before.rlike(r"(?:^|[.!?\n])\s*$"),
)


def apply_labelers(span: Column) -> Column:
    """Return a boolean array indicating which ``LABELERS`` vote on the span."""
    return F.array(
        *(
            span.kind.isin(labeler.kinds.split()) & labeler.fires(span)
            for labeler in LABELERS
        )
    )


def traits(span: Column) -> Column:
    """Return a boolean array indicating which ``SPAN_FEATURES`` the span has."""
    return F.array(*(feature(span) for feature in SPAN_FEATURES))
