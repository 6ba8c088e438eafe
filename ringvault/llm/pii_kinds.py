"""PII kind definitions: candidate patterns and the signals used to accept or reject a match.

Patterns use possessive quantifiers and only match from the start of a run, so they take linear time
and do not overflow the stack on inputs such as a million digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringvault.llm.arrays import total

# Gazetteers: common given names, street suffixes, email providers, top-level domains, card issuer
# prefixes, country calling codes and IBAN country codes.
GIVEN_NAMES = (
    "ahmed alice ana andreas anna antonio bob carlos carmen claire daniel david elizabeth emily "
    "emma fatima francisco hans isabel ivan james jane jean jennifer john jose josé juan julia "
    "klaus laura linda luis manuel maria maría marie mary michael michel mohammed nathalie olga "
    "patricia paul peter philippe pierre priya robert sabine sarah sophie stefan susan thomas "
    "ursula wei william"
)
STREET_WORDS = (
    "avenue ave boulevard blvd court drive lane place road rd square street st way"
)
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail outlook proton yahoo yandex"
TOP_LEVEL_DOMAINS = "com de edu es fr gov io net org uk"
CARD_ISSUERS = "30 34 35 36 37 38 4 51 52 53 54 55 6011 62 65"
CALLING_CODES = "1 7 31 33 34 39 41 43 44 48 49 52 55 61 81 86 91"
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT NL NO PL PT SE"
# Context words indicating that the following number or name is unlikely to be PII.
NEGATIVE_CUES = (
    "build invoice isbn order part release serial sku ticket tracking version"
)

# Luhn checksum value of each digit after doubling.
_LUHN_DOUBLED = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_TITLES = "Dear Dr Frau Hello Herr Hi Madame Monsieur Mr Mrs Ms Prof Señor Señora"
_PHONE_CUES = "call cell fax mobile phone tel telefon telephone téléphone teléfono"
_MAIL_CUES = "contact correo courriel email mail write"


def any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_card(value: Column) -> Column:
    def luhn_value(digit: Column, index_from_right: Column) -> Column:
        return F.when(index_from_right % 2 == 1, F.lit(_LUHN_DOUBLED)[digit]).otherwise(
            digit
        )

    luhn_values = F.transform(
        F.split(F.reverse(_extract_digits(value)), "").cast("array<int>"), luhn_value
    )
    return F.when(
        F.length(_extract_digits(value)) <= 19, total(luhn_values) % 10 == 0
    ).otherwise(False)


def _is_valid_iban(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rearranged = F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)", "$2$1")
    return F.aggregate(F.split(rearranged, ""), F.lit(0), update_remainder) == 1


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``pattern`` extracts candidates from texts that match the cheaper ``clue`` prefilter.
    ``canonical``, ``valid``, ``gazetteer`` and ``cues`` configure the labellers. A valid candidate
    that also matches ``certain`` is classified as PII regardless of their votes.
    """

    name: str
    pattern: str
    clue: str
    cues: str
    canonical: str | None = None
    valid: Callable[[Column], Column] | None = None
    gazetteer: str | None = None
    certain: str | None = None


KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
        cues=_MAIL_CUES,
        canonical=r"\.[A-Za-z]{2,}$",
        gazetteer=rf"(?i)@{any_of(MAIL_PROVIDERS)}\.|\.{any_of(TOP_LEVEL_DOMAINS)}$",
        certain=".",
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        clue="[0-9]",
        cues="address client from host ip",
        canonical=r"^(?:(?:0|[1-9][0-9]{0,2})(?:\.|$)){4}$",
        valid=lambda value: value.rlike(rf"^(?>{_OCTET}(?:\.|$)){{4}}$"),
        certain=".",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        clue="[0-9]",
        cues="amex card carte credit karte mastercard tarjeta visa",
        canonical=r"^(?:\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|\d{4}([ -]?)\d{6}\2\d{5})$",
        valid=_is_valid_card,
        gazetteer=f"^{any_of(CARD_ISSUERS)}",
        certain=r"^(?:[ -]?[0-9]){16}",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        clue="[0-9]",
        cues=_PHONE_CUES,
        canonical=r"^\+\d{1,3} ?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}$",
        valid=lambda value: F.length(_extract_digits(value)).between(8, 15),
        gazetteer=rf"^\+{any_of(CALLING_CODES)}(?:\D*+\d){{6}}",
        certain=".",
    ),
    PiiKind(
        "local_phone",
        r"(?<![0-9])(?:\(\d{2,5}\) ?|\d{3,5}[ ./-])\d{3,4}[ .-]?\d{4}(?![0-9])",
        clue="[0-9]",
        cues=_PHONE_CUES,
        canonical=r"^(?:\(\d{3}\) \d{3}-|\d{3}([.-])\d{3}\1)\d{4}$",
    ),
    PiiKind(
        "national_id",
        r"(?<![0-9])\d{3}([ -]?)\d{2}\1\d{4}(?![0-9])",
        clue="[0-9]",
        cues="security social ssn taxpayer",
        canonical=r"^(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)",
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3})?+",
        clue="[0-9]",
        cues="account compte cuenta iban konto",
        valid=_is_valid_iban,
        gazetteer=f"^{any_of(IBAN_COUNTRIES)}",
    ),
    PiiKind(
        "birth_date",
        r"(?<![0-9])(?:\d{4}-\d\d-\d\d|\d\d?([./])\d\d?\1\d{4})(?![0-9])",
        clue="[0-9]",
        cues="birth birthday born dob geboren nacimiento naissance",
    ),
    PiiKind(
        "street_address",
        rf"(?<![0-9.-])\d{{1,5}}(?: {_CAPITALISED}){{2,4}}",
        clue="[0-9]",
        cues="address at lives resides",
        gazetteer=rf"(?i) {any_of(STREET_WORDS)}\b",
    ),
    PiiKind(
        "spelled_email",
        r"(?<![\w.-])[\w.-]++ ?[(\[]at[)\]] ?[\w-]++(?:(?: ?[(\[]dot[)\]] ?|\.)[\w-]++)++",
        clue=r"[(\[]at",
        cues=_MAIL_CUES,
        canonical=r"[(\[]dot[)\]]",
        gazetteer=rf"(?i)\b(?:{any_of(MAIL_PROVIDERS)}\b|{any_of(TOP_LEVEL_DOMAINS)}$)",
    ),
    PiiKind(
        "person",
        rf"{_CAPITALISED}(?= \p{{Lu}})(?<!\b{any_of(_TITLES)})(?: {_CAPITALISED}){{1,3}}",
        clue=r"\p{Lu}",
        cues=f"{_TITLES.lower()} name signed",
        gazetteer=rf"(?iu)(?:^| ){any_of(GIVEN_NAMES)} ",
    ),
)
