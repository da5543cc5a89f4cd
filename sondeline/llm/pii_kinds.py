"""PII kind definitions: the candidate patterns and labeling rules for each kind.

Every search runs in time linear in the text length, even on long runs of letters or digits.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from sondeline.llm import checksums
from sondeline.llm.spans import Span

# Votes on a candidate's text: True for PII, False for not PII, and None to abstain.
Validator = Callable[[str], bool | None]
SpanFinder = Callable[[str], Iterator[Span]]


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII. Only texts that match the RE2 prefilter ``gate`` are searched.

    Spans found by ``certain`` are PII by format alone. Matches of the ``doubtful`` pattern are voted on by the
    ``strict`` pattern, the ``validity`` check, the ``gazetteer`` and the context words, which may be positive
    (``cues``) or negative (``counter_cues``).
    """

    name: str
    gate: str
    doubtful: str
    cues: frozenset[str]
    counter_cues: frozenset[str]
    certain: SpanFinder | None = None
    strict: str | None = None
    validity: Validator = lambda value: None
    gazetteer: Validator = lambda value: None


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# Gazetteers for English, German, French and Spanish.
_GIVEN_NAMES = _word_set(
    """ahmed alejandro alexander ali alice ana andrea andreas andrew anna anne anthony antonio barbara carlos
    carmen catherine charles christopher claire claudia daniel david diego elena elizabeth emily emma fatima
    françois george hans helen isabel isabelle jacques james jane javier jean jennifer jessica john jorge josé
    joseph juan julia jürgen karen klaus laura linda lisa louis lucía luis lukas manuel margaret maria marie mary
    maría matthew michael michel miguel mohammed monika nancy nicolas olivia pablo patricia paul pedro peter
    philippe pierre priya richard robert sabine sandra sarah sofia sophie stefan steven susan thomas ursula wei
    william wolfgang yuki"""
)
_NAME_STOPWORDS = _word_set(
    """a airport and association avenue bank city college company corporation county das der die east el foundation
    general hospital hotel in inc institute la lake le les license los ltd new north of park public river road saint
    san school software south states street the this united university version west"""
)
_STREET_WORDS = _word_set(
    """allee ave avenida avenue blvd boulevard calle chemin court drive gasse lane paseo place platz plaza rd road rue
    square st strasse straße street terrace way weg"""
)
_TOP_LEVEL_DOMAINS = _word_set(
    "at au be br ca ch cn co com de edu es eu fr gov in info io it jp me mx net nl org ru uk us"
)
_ROLE_MAILBOXES = _word_set(
    "abuse admin contact help info noreply office postmaster press sales support webmaster"
)
_CARD_ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[0456789]|6[0245]")
_IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "DE": 22,
    "ES": 24,
    "FR": 27,
    "GB": 22,
    "IE": 22,
    "IT": 27,
    "NL": 18,
}
# Well-known Social Security numbers from samples and advertisements.
_SAMPLE_SSNS = _word_set("078051120 123456789 219099999")
_REFERENCE_CUES = _word_set(
    "doi ean id invoice isbn item model order part patent serial sku ticket tracking version"
)

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_CAPITALIZED = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}"
_TITLE = r"(?:Mr|Mrs|Ms|Dr|Prof|Mme|Sr|Sra)\."


def extract_words(text: str) -> list[str]:
    """Tokenize the text into lowercase runs of letters."""
    return re.findall(r"[^\W\d_]+", text.lower())


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _matches(pattern: str, is_valid: Callable[[str], bool]) -> SpanFinder:
    """Build a finder for leftmost non-overlapping matches. Invalid matches are dropped without retrying substrings."""
    compiled = re.compile(pattern)
    return lambda text: (
        match.span() for match in compiled.finditer(text) if is_valid(match[0])
    )


def _find_email_addresses(text: str) -> Iterator[Span]:
    """Find email spans by scanning left from each ``@``. A forward search would rescan every long run of letters."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        at_pos = domain.start()
        start = min_start + len(text[min_start:at_pos].rstrip(_MAILBOX_CHARACTERS))
        min_start = domain.end() if start < at_pos else at_pos + 1
        if start < at_pos:
            yield start, domain.end()


def _has_valid_octets(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def _is_card_number(value: str) -> bool:
    return 16 <= len(
        digits := _extract_digits(value)
    ) <= 19 and checksums.is_luhn_valid(digits)


def _is_public_ipv6(value: str) -> bool:
    try:
        return ipaddress.ip_address(value) in ipaddress.ip_network("2000::/3")
    except ValueError:
        return False


def _is_issued_ssn(value: str) -> bool:
    return not re.match(r"000|666|9|...00|.....0000", _extract_digits(value))


def _is_personal_email(value: str) -> bool:
    """Check that the address is not a role mailbox and has a known TLD. Any of its parts may contain no letters."""
    words = extract_words(value)
    return (
        bool(words)
        and words[0] not in _ROLE_MAILBOXES
        and words[-1] in _TOP_LEVEL_DOMAINS
    )


def _has_valid_iban_length(value: str) -> bool | None:
    return (
        len(value.replace(" ", "")) == _IBAN_LENGTHS[value[:2]]
        if value[:2] in _IBAN_LENGTHS
        else None
    )


def _has_title_or_given_name(value: str) -> bool:
    return bool(re.match(_TITLE, value)) or extract_words(value)[0] in _GIVEN_NAMES


def _is_plausible_name(value: str) -> bool | None:
    words = extract_words(value)
    return (
        None
        if _NAME_STOPWORDS.isdisjoint(words) and len(set(words)) == len(words)
        else False
    )


PII_KINDS = (
    PiiKind(
        "email",
        gate=r"@|[\[(]at[\])]",
        certain=_find_email_addresses,
        doubtful=r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z]{2,63}){1,4}",
        gazetteer=_is_personal_email,
        cues=_word_set("contact correo courriel email kontakt mail mailto reach write"),
        counter_cues=_word_set("example format placeholder"),
    ),
    PiiKind(
        "ip",
        gate=r"[0-9]\.[0-9]+\.[0-9]|:[0-9A-Fa-f]{0,4}:",
        certain=_matches(
            r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets
        ),
        doubtful=r"[0-9A-Fa-f](?<![\w:].)[0-9A-Fa-f]{0,3}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        strict=r"\w{4}:.*:.*\w",
        validity=_is_public_ipv6,
        cues=_word_set("address adresse client connection dirección host ip ipv login"),
        counter_cues=_word_set("duration fingerprint mac ratio time timestamp"),
    ),
    PiiKind(
        "card",
        gate=r"[0-9](?:[ -]?[0-9]){12}",
        certain=_matches(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
        doubtful=r"[0-9](?<![\w.+].)(?:[ -]?[0-9]){12,18}(?!\w)",
        strict=r"\d{15,16}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})",
        validity=lambda value: checksums.is_luhn_valid(_extract_digits(value)),
        gazetteer=lambda value: bool(_CARD_ISSUERS.match(value)),
        cues=_word_set(
            "amex card carte credit cvv debit expires karte kreditkarte mastercard payment tarjeta visa"
        ),
        counter_cues=_REFERENCE_CUES | _word_set("imei timestamp"),
    ),
    PiiKind(
        "phone",
        gate=r"\+[0-9]|[0-9]{2}[ )./-]+[0-9]{2}",
        certain=_matches(
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(_extract_digits(value)) <= 15,
        ),
        doubtful=r"[(0-9](?<![\w.+-].)[0-9]{1,4}\)?(?:[ ./-][0-9]{2,8}){1,4}(?![\w-])",
        strict=r"(?:\([2-9]\d\d\) |[2-9]\d\d[ .-])\d{3}[ .-]\d{4}|0\d(?:[ .]\d\d){4}|0\d{2,4}[ /]\d{3,4} ?\d{3,4}",
        validity=lambda value: 10 <= len(_extract_digits(value)) <= 12,
        cues=_word_set(
            "appelez call cell dial fax handy llame mobile móvil phone tel telefon telephone teléfono téléphone"
        ),
        counter_cues=_REFERENCE_CUES | _word_set("eur euros pages pp total usd"),
    ),
    PiiKind(
        "ssn",
        gate=r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}",
        doubtful=r"(?<![\w-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![\w-])",
        strict=r"\d+-\d+-\d+",
        validity=_is_issued_ssn,
        gazetteer=lambda value: (
            False if _extract_digits(value) in _SAMPLE_SSNS else None
        ),
        cues=_word_set("security social ssn taxpayer"),
        counter_cues=_REFERENCE_CUES,
    ),
    PiiKind(
        "iban",
        gate=r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2}",
        doubtful=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        strict=r"(?:\w ?){15,34}",
        validity=checksums.iban,
        gazetteer=_has_valid_iban_length,
        cues=_word_set("account bank bic compte cuenta iban konto transfer virement"),
        counter_cues=_REFERENCE_CUES,
    ),
    PiiKind(
        "address",
        gate=r"[0-9] [A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+ [A-ZÀ-ÖØ-Þ]|(?:straße|strasse|gasse|allee|platz) [0-9]",
        doubtful=rf"\b(?:[0-9]{{1,5}}(?: {_CAPITALIZED}){{2,4}}"
        rf"|{_CAPITALIZED}(?:straße|strasse|gasse|allee|platz) [0-9]{{1,4}}[a-z]?)\b",
        strict=r"\d+ .* (?:Avenue|Ave|Boulevard|Drive|Lane|Road|Rd|Street|St)|\D+ \d+\w?",
        gazetteer=lambda value: not value[0].isdigit()
        or not _STREET_WORDS.isdisjoint(extract_words(value)),
        cues=_word_set(
            "address adresse apartment apt deliver dirección habite home lives resides ship vive wohnt"
        ),
        counter_cues=_word_set("chapter figure headquarters museum page section table"),
    ),
    PiiKind(
        "name",
        gate=rf"(?:{_TITLE}|[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+) [A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]",
        # Without a title, match the last two of several capitalized words, as the first may just start the sentence.
        doubtful=rf"\b(?:{_TITLE}(?: {_CAPITALIZED}){{1,2}}\b|{_CAPITALIZED} {_CAPITALIZED}\b(?! {_CAPITALIZED}))",
        validity=_is_plausible_name,
        gazetteer=_has_title_or_given_name,
        cues=_word_set(
            "author dear frau herr madame monsieur name named patient regards señor señora signed sincerely"
        ),
        counter_cues=_word_set("brand city company near river street town"),
    ),
)
