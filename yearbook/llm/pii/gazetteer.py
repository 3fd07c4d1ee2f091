"""Lowercase word lists used by the labelers. The defaults are minimal; pass larger lists for better coverage."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


_TITLES = _words("dr frau herr madame mme monsieur mr mrs ms prof señor señora")
# Cue words that typically precede each kind of PII, in English, German, French and Spanish.
_CUES = {
    "email": _words(
        "contact correo courriel email kontakt mail mailto reach reply write"
    ),
    "ip": _words("address client connected host ip ipv login server"),
    "card": _words(
        "amex card carte charged credit debit kreditkarte mastercard paid tarjeta visa"
    ),
    "phone": _words(
        "call cell contact dial fax mobile phone reach tel telefon telephone teléfono téléphone"
    ),
    "national_id": _words("security social ssn taxpayer"),
    "iban": _words("account bank compte cuenta iban konto transfer"),
    "address": _words("address deliver home live lives moved resides ship"),
    "name": _TITLES | _words("dear name patient regards signed"),
    "secret": _words(
        "apikey auth bearer credential credentials key passwd password passwort pwd secret token"
    ),
}


@dataclass(frozen=True)
class Gazetteer:
    """Word lists of common names, address and number components, and positive and negative context cues."""

    given_names: frozenset[str] = _words(
        "ahmed alice ana andreas anna antonio barbara carlos carmen charles daniel david elizabeth emily emma fatima "
        "hans isabel james jane javier jean jennifer john jose josé joseph juan julia karen klaus laura linda lisa "
        "luis manuel maria maría marie mary michael michel mohammed nicolas olivia patricia paul peter philippe "
        "pierre priya richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang"
    )
    family_names: frozenset[str] = _words(
        "anderson becker bernard brown chen davis doe dubois durand fernández fischer garcia garcía gonzález jackson "
        "johnson jones khan kim kumar lee lefebvre lópez martin martínez meyer miller moore moreau müller nguyen "
        "patel pérez rodriguez rodríguez sánchez schmidt schneider singh smith taylor wagner wang weber williams "
        "wilson"
    )
    not_names: frozenset[str] = _words(
        "airport avenue bank call church city college commons company contact dear department foundation general "
        "hospital inc institute lake licence license ltd museum national new north park public road saint school "
        "south state states street the this united university"
    )
    titles: frozenset[str] = _TITLES
    street_types: frozenset[str] = _words(
        "ave avenue blvd boulevard court drive lane place rd road square st street way"
    )
    mail_endings: frozenset[str] = _words(
        "ca ch com de edu es eu fr gov info io it net nl org uk us"
    )
    card_prefixes: frozenset[str] = _words(
        "22 23 24 25 26 27 34 35 36 37 4 51 52 53 54 55 6011 62 65"
    )
    counter_cues: frozenset[str] = _words(
        "build checksum doi invoice isbn model order part serial sku ticket timestamp tracking version"
    )
    cues: Mapping[str, frozenset[str]] = field(default_factory=_CUES.copy)
