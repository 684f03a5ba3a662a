"""PII recognizers and the three labeling functions that vote on each candidate span.

The regex labeler checks a span's format, the gazetteer labeler looks it up in reference lists, and
the context labeler checks the preceding words. Each votes yes or no, or abstains, and may be noisy.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

YES, ABSTAIN, NO = 1, 0, -1
LABELERS = ("regex", "gazetteer", "context")
BASE_KINDS = ("email", "ip", "card", "phone")

# Gazetteers: role-based mailboxes, mail providers, private and reserved IPv4 ranges, card issuer
# prefixes, country calling codes, API key prefixes, IBAN country codes, common given names, and
# street suffixes.
_ROLE_MAILBOXES = frozenset(
    "admin contact help info no-reply noreply sales support".split()
)
_MAIL_PROVIDERS = frozenset("aol gmail gmx hotmail icloud outlook proton yahoo".split())
_RESERVED_NETWORKS = ("0.", "10.", "127.", "169.254.", "192.168.", "255.")
_CARD_ISSUERS = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
_CALLING_CODES = (
    "+1",
    "+33",
    "+34",
    "+39",
    "+44",
    "+49",
    "+52",
    "+55",
    "+81",
    "+86",
    "+91",
)
_KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "ghp_",
    "github_pat_",
    "sk-",
    "sk_live_",
    "xoxb-",
)
_IBAN_COUNTRIES = tuple("AT BE CH DE DK ES FI FR GB IE IT NL NO PL PT SE".split())
_GIVEN_NAMES = frozenset(
    """Ahmed Ana Anna Antonio Carlos Carmen Daniel David Elizabeth Emily Emma Fatima Hans Isabel
    James Jane Jean Jennifer John José Juan Julia Laura Linda Lukas Maria Marie Mary Michael
    Mohammed Olivia Patricia Paul Peter Pierre Priya Robert Sarah Sophie Thomas William""".split()
)
_STREET_WORDS = frozenset(
    "Ave Avenue Blvd Boulevard Drive Lane Rd Road St Street Way".split()
)

# Context words that indicate a non-PII number, regardless of its format.
_NON_PII_CUES = frozenset(
    "build checksum commit hash invoice isbn order release section serial sha version".split()
)

_CAPITALISED = "[A-ZÀ-Þ][a-zß-ÿ]+"
_CONTEXT_CHARACTERS = 40
_CONTEXT_WORDS = 3
_LETTERS = re.compile(r"[^\W\d_]+")


class Candidate(NamedTuple):
    """A candidate PII span, with end-exclusive code point offsets.

    A ``base`` span counts as PII regardless of the votes. ``clues`` holds the shape, length and
    context features that the classifier uses in addition to the votes.
    """

    kind: str
    start: int
    end: int
    base: bool
    votes: tuple[int, int, int]
    clues: list[str]


@dataclass(frozen=True)
class Recognizer:
    """Extracts candidates from capture group 1 of ``pattern``, filtered by ``proposes``.

    ``trigger`` is a cheap RE2 prefilter that matches every text with a candidate. The patterns run
    in linear time. For a ``base`` recognizer, a ``YES`` from the regex labeler marks a base span.
    """

    kind: str
    trigger: str
    pattern: str
    regex: Callable[[str], int]
    gazetteer: Callable[[str], int]
    cues: str
    proposes: Callable[[str], bool] = bool
    base: bool = False

    def candidates(self, text: str) -> Iterator[Candidate]:
        """Yield the candidate spans in ``text`` with their labeler votes."""
        cues = set(self.cues.split())
        for match in re.finditer(self.pattern, text):
            span, (start, end) = match[1], match.span(1)
            if not (span and self.proposes(span)):
                continue
            left_context = text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower()
            words = _LETTERS.findall(left_context)[-_CONTEXT_WORDS:]
            context_vote = _vote(
                not cues.isdisjoint(words), not _NON_PII_CUES.isdisjoint(words)
            )
            votes = (self.regex(span), self.gazetteer(span), context_vote)
            is_base = self.base and votes[0] == YES
            yield Candidate(
                self.kind, start, end, is_base, votes, _span_features(span, words)
            )


def vote_feature(labeler: str, vote: int) -> str:
    """Return the feature name for a labeler's vote."""
    return f"{labeler}={vote}"


def build_features(
    kind: str, votes: Sequence[int], span_features: Sequence[str]
) -> list[str]:
    """Build the classifier features. Each vote yields both a global and a per-kind feature."""
    vote_features = list(map(vote_feature, LABELERS, votes))
    return [
        "bias",
        kind,
        *vote_features,
        *(f"{kind}:{feature}" for feature in (*vote_features, *span_features)),
    ]


def _span_features(span: str, preceding_words: list[str]) -> list[str]:
    shape = re.sub(
        "[0-9]+", "9", re.sub("[a-zß-ÿ]+", "a", re.sub("[A-ZÀ-Þ]+", "A", span))
    )
    context_features = (f"after={word}" for word in preceding_words)
    return [
        f"shape={shape[:12]}",
        f"length={len(span).bit_length()}",
        *context_features,
    ]


def _vote(yes: object = False, no: object = False) -> int:
    return YES if yes else NO if no else ABSTAIN


def _binary_vote(yes: object) -> int:
    return YES if yes else NO


def _abstain(_: str) -> int:
    return ABSTAIN


def _digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)


def _passes_luhn(span: str) -> bool:
    digits = list(map(int, reversed(_digits(span))))
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _has_valid_octets(span: str) -> bool:
    octets = (octet.lstrip("0") for octet in span.split("."))
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _passes_mod_97(span: str) -> bool:
    compact = span.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _email_gazetteer_vote(span: str) -> int:
    mailbox, domain = span.lower().split("@")
    has_name = not _GIVEN_NAMES.isdisjoint(_LETTERS.findall(mailbox.title()))
    return _vote(
        has_name or domain.split(".")[0] in _MAIL_PROVIDERS, mailbox in _ROLE_MAILBOXES
    )


def _randomness_vote(span: str) -> int:
    transitions = len(re.findall("[0-9][A-Za-z]|[a-z][A-Z]", span))
    is_low_entropy = len(set(span)) < 8
    return _vote(
        transitions >= 3 and not is_low_entropy, is_low_entropy or span.count("-") > 3
    )


RECOGNIZERS = (
    Recognizer(
        "email",
        trigger="@",
        # The second alternative consumes non-address runs, which keeps the search linear.
        pattern=r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+",
        regex=_binary_vote,
        gazetteer=_email_gazetteer_vote,
        cues="contact correo courriel email mail reach write",
        base=True,
    ),
    Recognizer(
        "ip",
        trigger=r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        pattern=r"(?<![0-9])([0-9]++(?:\.[0-9]++){3})",
        regex=lambda span: _binary_vote(_has_valid_octets(span)),
        gazetteer=lambda span: _vote(no=span.startswith(_RESERVED_NETWORKS)),
        cues="address client host ip login",
        base=True,
    ),
    Recognizer(
        "card",
        trigger="[0-9]([ -]?[0-9]){11}",
        pattern="([0-9](?:[ -]?[0-9])+)",
        proposes=lambda span: 12 <= len(_digits(span)) <= 19,
        regex=lambda span: _binary_vote(_passes_luhn(span)),
        gazetteer=lambda span: _binary_vote(span.startswith(_CARD_ISSUERS)),
        cues="amex card carte credit debit karte mastercard tarjeta visa",
        base=True,
    ),
    Recognizer(
        "phone",
        trigger=r"\+[0-9]",
        pattern=r"(\+[0-9][ ().0-9-]+[0-9])",
        regex=lambda span: _binary_vote(9 <= len(_digits(span)) <= 15),
        gazetteer=lambda span: _vote(span.startswith(_CALLING_CODES)),
        cues="call fax mobile phone tel telefon teléfono téléphone",
        base=True,
    ),
    Recognizer(
        "phone",
        trigger="[0-9]{3}[ .-][0-9]{4}",
        pattern=r"(?<![\w.-])((?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})(?![\w-])",
        regex=lambda span: _vote(span.startswith("(") or span.count("-") == 2),
        gazetteer=_abstain,
        cues="call fax mobile phone tel telefon teléfono téléphone",
    ),
    Recognizer(
        "secret",
        trigger=r"[0-9][\w-]{9}|[\w-]{10}[0-9]|" + "|".join(_KEY_PREFIXES),
        pattern="([A-Za-z0-9_-]{20,})",
        proposes=lambda span: span.startswith(_KEY_PREFIXES)
        or 0 < len(_digits(span)) < len(span),
        regex=_randomness_vote,
        gazetteer=lambda span: _vote(span.startswith(_KEY_PREFIXES)),
        cues="apikey bearer credential key password secret token",
    ),
    Recognizer(
        "ssn",
        trigger="[0-9]{3}-[0-9]{2}-[0-9]{4}",
        pattern=r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
        regex=lambda span: _binary_vote(not re.search("^(000|666|9)|-00-|-0000", span)),
        gazetteer=_abstain,
        cues="security social ssn taxpayer",
    ),
    Recognizer(
        "iban",
        trigger="[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        pattern=r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        regex=lambda span: _binary_vote(_passes_mod_97(span)),
        gazetteer=lambda span: _binary_vote(span.startswith(_IBAN_COUNTRIES)),
        cues="account bank compte cuenta iban konto",
    ),
    Recognizer(
        "address",
        trigger=f"[0-9] {_CAPITALISED} {_CAPITALISED}",
        pattern=rf"\b([0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}})\b",
        regex=lambda span: _vote(no=span.startswith("0")),
        gazetteer=lambda span: _binary_vote(
            not _STREET_WORDS.isdisjoint(span.split()[2:])
        ),
        cues="address home live lives resides",
    ),
    Recognizer(
        "name",
        trigger=f"{_CAPITALISED} {_CAPITALISED}",
        pattern=rf"\b(?=({_CAPITALISED} {_CAPITALISED})\b)",
        regex=lambda span: _vote(no=len(set(span.split())) == 1),
        gazetteer=lambda span: _vote(
            span.split()[0] in _GIVEN_NAMES, span.split()[1] in _STREET_WORDS
        ),
        cues="dear dr frau herr madame monsieur mr mrs ms name señor señora signed",
    ),
)
KINDS = tuple(dict.fromkeys(recognizer.kind for recognizer in RECOGNIZERS))
