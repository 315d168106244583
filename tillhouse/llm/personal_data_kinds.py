"""PII types, each with its candidate regex and the features that the labeling functions use.

Repeated groups are possessive and matches are anchored to the start of a character run. This does not change the
results, but prevents deep recursion and repeated scans in Java's regex engine on very long runs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: short lists of common names, words and number prefixes, in lower case.
GIVEN_NAMES = (
    "ahmed alice ana anna carlos carmen claire daniel david elizabeth emma fatima hans isabel james jane jean jennifer"
    " john josé juan julia klaus laura linda luis maria marie mary michael mohammed olivia paul peter pierre priya"
    " robert sarah sophie stefan susan thomas ursula wei william"
).split()
FAMILY_NAMES = (
    "becker bernard brown chen davis dubois dupont durand fernández fischer garcía garcia gonzález johnson jones khan"
    " kumar lópez martin martínez meyer miller moreau müller nguyen patel rodríguez sánchez schmidt schneider singh"
    " smith taylor wagner wang weber williams wilson"
).split()
STREET_WORDS = "avenue ave boulevard court drive lane place rd road square st street terrace way".split()
NAME_STOPWORDS = "bank city college commons company foundation general inc license ltd new public the university".split()
MAIL_DOMAINS = "com de edu es eu fr gov io net org uk".split()
ROLE_MAILBOXES = (
    "abuse admin info no-reply noreply postmaster sales support webmaster".split()
)
CARD_ISSUERS = "30 34 35 36 37 38 4 51 52 53 54 55 6011 62 65".split()
TEST_CARDS = (
    "378282246310005 4111111111111111 4242424242424242 5555555555554444".split()
)
CALLING_CODES = "1 31 32 33 34 39 41 43 44 49 52 54 55 61 81 86 91".split()
LOCAL_NETWORKS = "0 10 127 255".split()
# Context words indicating that the following number or name is not PII.
IMPERSONAL_CUES = "build chapter invoice isbn model order part product release serial sku tracking version".split()

_PHONE_CUES = (
    "call cell fax mobile móvil phone tel telefon teléfono telephone téléphone".split()
)
_MAIL_CUES = "contact correo courriel email kontakt mail reach write".split()
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_MAILBOX = "[A-Za-z0-9._%+-]"
_DIGIT = "[0-9]"


def any_of(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


@dataclass(frozen=True)
class PersonalDataKind:
    """Detection rules for one PII type.

    ``pattern`` finds candidate spans in texts that match the ``hint`` prefilter. Candidates that satisfy ``certain``
    are accepted without a vote.

    The labeling functions use the remaining fields. ``check`` validates the value, ``usual`` matches its typical
    format, and ``known`` and ``harmless`` match gazetteer entries, all against the lowercased value. ``cues`` lists
    context words that may precede it.
    """

    name: str
    pattern: str
    hint: str
    cues: list[str]
    certain: Callable[[Column], Column] | None = None
    check: Callable[[Column], Column] | None = None
    usual: str | None = None
    known: str | None = None
    harmless: str | None = None


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


def _is_card(value: Column, least_digits: int = 16) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )
    return F.length(_extract_digits(value)).between(least_digits, 19) & passes_luhn


KINDS = (
    PersonalDataKind(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        _MAIL_CUES,
        certain=F.isnotnull,
        usual=r"\.[a-z]{2,24}$",
        known=rf"\.{any_of(MAIL_DOMAINS)}$",
        harmless=f"^{any_of(ROLE_MAILBOXES)}@",
    ),
    PersonalDataKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _DIGIT,
        "address client from host ip login".split(),
        certain=_is_ip,
        check=_is_ip,
        usual=r"^[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}$",
        harmless=rf"^{any_of(LOCAL_NETWORKS)}\.",
    ),
    PersonalDataKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        _DIGIT,
        "amex card carte credit debit karte mastercard tarjeta visa".split(),
        certain=_is_card,
        check=lambda value: _is_card(value, 13),
        usual=r"^[0-9]{4}([ -])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?$",
        known=f"^{any_of(CARD_ISSUERS)}",
        harmless=f"^{any_of(TEST_CARDS)}$",
    ),
    PersonalDataKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _DIGIT,
        _PHONE_CUES,
        certain=_is_phone,
        check=_is_phone,
        usual=r"^\+[0-9]{1,3} ",
        known=rf"^\+{any_of(CALLING_CODES)}",
    ),
    PersonalDataKind(
        "local_phone",
        r"(?=[(0-9])(?<![\w+.-]|[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        _DIGIT,
        _PHONE_CUES,
        usual=r"^\([2-9]|^[2-9][0-9]{2}-[0-9]{3}-",
        harmless=r"^\(?8(?:00|66|77|88)",
    ),
    PersonalDataKind(
        "masked_email",
        rf"(?<!{_MAILBOX}){_MAILBOX}++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?: ?[\[(]dot[\])] ?|\.)[A-Za-z0-9-]++)++",
        r"[\[(]at",
        _MAIL_CUES,
        usual=r"[\[(]dot",
        known=rf"\b{any_of(MAIL_DOMAINS)}$",
        harmless=rf"^{any_of(ROLE_MAILBOXES)}\b",
    ),
    PersonalDataKind(
        "national_id",
        r"[0-9](?<![\w-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _DIGIT,
        "insurance security ssn taxpayer".split(),
        check=lambda value: value.rlike("^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    PersonalDataKind(
        "address",
        r"[0-9](?<![\w.-][0-9])[0-9]{0,4}(?: \p{Lu}\p{Ll}++){2,3}+",
        _DIGIT,
        "address deliver live lives resides ship".split(),
        known=f" {any_of(STREET_WORDS)}$",
    ),
    PersonalDataKind(
        "person",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?: \p{Lu}\p{Ll}++){1,3}+",
        r"\p{Lu}",
        "dr frau herr madame monsieur mr mrs ms name patient señor señora signed sincerely".split(),
        known=f"(?:^| ){any_of(GIVEN_NAMES)} | {any_of(FAMILY_NAMES)}$",
        harmless=f"(?:^| ){any_of(NAME_STOPWORDS + STREET_WORDS)}(?: |$)",
    ),
)
