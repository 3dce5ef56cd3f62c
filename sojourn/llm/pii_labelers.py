"""Labeling functions that vote on a candidate span: 1 for PII, -1 for not PII, 0 to abstain.

Individual labelers can be noisy, since their reliability is estimated from the corpus.
A span's ``value`` is not truncated and may be very long, so patterns must match in linear time.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Labeler = Callable[[Column], Column]

# Common English, French, German and Spanish given names and surnames.
GIVEN_NAMES = """
    Alice Ana Andrea Andrew Anna Anne Antonio Barbara Carlos Carmen Catherine Charles Christine
    Claire Daniel David Elena Elizabeth Emily Emma Francisco Hans Isabel James Jane Jean
    Jennifer John José Joseph Juan Julia Karen Klaus Laura Linda Lucas Luis Maria María Marie
    Mark Mary Michael Michel Nathalie Nicolas Patricia Paul Peter Pierre Richard Robert Sarah
    Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()
SURNAMES = """
    Anderson Becker Bernard Brown Davis Dubois Durand Fernández Fischer Garcia García González
    Jackson Johnson Jones Lee Leroy López Martin Martínez Meyer Miller Moore Moreau Müller Nguyen
    Patel Pérez Petit Rodríguez Sánchez Schmidt Schneider Smith Taylor Thompson Wagner Wang Weber
    Williams Wilson
""".split()

# Words indicating that a capitalised phrase is not a person's name.
IMPERSONAL_WORDS = """
    Association Bank City College Commons Company Corporation Council County Department Foundation
    Group Inc Institute Kingdom Lake License Ltd National New North Office Policy Public River Saint
    San School Service South States Street United University
""".split()
STREET_TYPES = """
    Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way
""".split()
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud orange outlook proton yahoo".split()
PLACEHOLDERS = (
    "changeme example hidden none null optional password redacted required your".split()
)

_NUMERIC_KINDS = ("card", "phone", "national_id")

# Context keywords for each PII kind, matched within a few words before the span.
_CONTEXT_CUE_PATTERNS = {
    "email": "e-?mail|contact|write to|courriel|correo",
    "ip": "ip|host|client|login from",
    "card": "card|visa|mastercard|amex|carte|karte|tarjeta",
    "phone": "phone|tel|mobile|fax|call|téléphone|telefon|teléfono",
    "national_id": "ssn|social security|taxpayer",
    "secret": "password|passwd|pwd|token|secret|api.?key|access.?key",
    "address": "address|lives at|living at|ship to|adresse|dirección",
    "name": "mrs?|ms|dr|prof|dear|name|signed|regards|herr|frau|monsieur|madame|señora?",
}


def _make_labeler(
    vote: int, kinds: tuple[str, ...], predicate: Callable[[Column], Column]
) -> Labeler:
    return lambda span: F.when(
        span["kind"].isin(*kinds) & predicate(span), vote
    ).otherwise(0)


def _make_regex_labeler(
    vote: int, kinds: tuple[str, ...], pattern: str, field: str = "value"
) -> Labeler:
    return _make_labeler(vote, kinds, lambda span: span[field].rlike(pattern))


def _make_gazetteer_labeler(
    vote: int, kinds: tuple[str, ...], words: list[str], template: str = "{}"
) -> Labeler:
    return _make_regex_labeler(
        vote, kinds, template.format(rf"(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})")
    )


def _label_by_checksum(span: Column) -> Column:
    return F.when(span["kind"] != "card", 0).when(span["passes_luhn"], 1).otherwise(-1)


def _label_by_context_cue(span: Column) -> Column:
    cue_matches = (
        F.when(
            span["kind"] == kind,
            span["before"].rlike(
                rf"(?iU)(?<!\p{{L}})(?:{cue})\W+(?:\w{{1,6}}\W+){{0,2}}$"
            ),
        )
        for kind, cue in _CONTEXT_CUE_PATTERNS.items()
    )
    return F.coalesce(*cue_matches).cast("int")


REGEX_LABELERS = {
    "strict_format": lambda span: span["is_base"].cast("int"),
    "mail_domain": _make_regex_labeler(1, ("email",), r"(?i)(?:\.|dot\W+)[a-z]{2,4}$"),
    "long_ip": _make_regex_labeler(1, ("ip",), r"^[23][0-9A-Fa-f]{3}:"),
    "card_layout": _make_regex_labeler(
        1, ("card",), r"^[2-6]\d{3}[ -]?(?:(?:\d{4}[ -]?){3}|\d{6}[ -]?\d{5})$"
    ),
    "checksum": _label_by_checksum,
    "phone_layout": _make_regex_labeler(
        1, ("phone",), r"\d{3}\)?[ .-]\d{3}[.-]\d{4}$|^0\d(?:[ .]\d\d){4}$"
    ),
    "id_layout": _make_regex_labeler(
        1, ("national_id",), r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"
    ),
    "key_prefix": _make_regex_labeler(1, ("secret",), r"^(?:AKIA|gh[pousr]_|sk_live_)"),
    "letters_and_digits": _make_regex_labeler(
        1, ("secret",), r"^(?=.*\d)(?=.*\p{L}).{8}"
    ),
    "date": _make_regex_labeler(
        -1, ("phone",), r"^\d{4}-\d\d-\d\d|^\d\d?[.-]\d\d[.-]\d{2,4}$"
    ),
    "thousands": _make_regex_labeler(-1, ("phone",), r"^[1-9]\d{0,2}(?:[ .]\d{3})+$"),
    "repetition": _make_regex_labeler(
        -1, (*_NUMERIC_KINDS, "secret", "name"), r"^(\S{1,50}?)(?:[ .-]?\1)++$"
    ),
}

GAZETTEER_LABELERS = {
    "given_name": _make_gazetteer_labeler(1, ("name",), GIVEN_NAMES, "^{}"),
    "surname": _make_gazetteer_labeler(1, ("name",), SURNAMES, "{}$"),
    "street_type": _make_gazetteer_labeler(1, ("address",), STREET_TYPES),
    "mail_provider": _make_gazetteer_labeler(1, ("email",), MAIL_PROVIDERS),
    "impersonal_word": _make_gazetteer_labeler(-1, ("name",), IMPERSONAL_WORDS),
    "placeholder": _make_gazetteer_labeler(-1, ("secret",), PLACEHOLDERS, "(?i){}"),
}

CONTEXT_LABELERS = {
    "announced": _label_by_context_cue,
    "speaks": _make_regex_labeler(
        1, ("name",), r"^,? (?:said|says|wrote|was born|aged)\b", "after"
    ),
    "reference_number": _make_regex_labeler(
        -1,
        _NUMERIC_KINDS,
        r"(?i)\b(?:version|isbn|doi|order|invoice|serial|build)\W*$",
        "before",
    ),
    "quantity": _make_regex_labeler(
        -1, _NUMERIC_KINDS, r"^ ?(?:€|(?:EUR|USD|km|kg|bytes)\b)", "after"
    ),
}

LABELERS: dict[str, Labeler] = REGEX_LABELERS | GAZETTEER_LABELERS | CONTEXT_LABELERS
